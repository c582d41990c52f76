"""Tests for the helpers shared by the corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playtally.llm.corpus import find_duplicate_key_rows
from playtally.llm.words import Words
from playtally.llm.workers import make_arrow_udf, map_batches, map_groups
from playtally.session import create_isolated_session
from tests.support import assert_rows_equal

TEXTS = st.binary() | st.text("ab \n\0", max_size=60).map(str.encode)


@given(st.lists(TEXTS, max_size=5))
def test_words_share_id_and_hash_iff_equal(texts):
    words = Words(texts)
    expected = [word for text in texts for word in text.split()]
    assert words.counts.tolist() == [len(text.split()) for text in texts]
    assert words.distinct().to_pylist() == expected
    expected_hashes = [Words([word]).hashes()[0] for word in expected]
    assert words.hashes().tolist() == expected_hashes and len(
        set(expected_hashes)
    ) == len(set(expected))


def test_groups_are_not_split_across_batches(spark):
    def count_by_key(batch: pa.RecordBatch):
        yield dict(
            zip(["key", "size"], np.unique(batch["key"].to_numpy(), return_counts=True))
        )

    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    )
    df = session.range(900).selectExpr("bigint(sqrt(id)) AS key")
    result_df = map_groups(df, "key", count_by_key, "key long, size long")
    assert_rows_equal(result_df, [(key, 2 * key + 1) for key in range(30)])


def test_skewed_key_is_spread_across_partitions(spark):
    skew_join_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    df = create_isolated_session(spark, skew_join_settings).range(
        60_000, numPartitions=8
    )
    duplicates_df = find_duplicate_key_rows(
        df.selectExpr("id", "if(id % 3 = 0, 0, id) AS key"), "key"
    )
    partition_ids = (
        duplicates_df.select("id", F.spark_partition_id().alias("task")).toPandas().task
    )
    assert len(partition_ids) == 20_000 and partition_ids.value_counts().max() <= 5000


def test_limits_arrow_batch_size_without_changing_session_conf(spark):
    session = create_isolated_session(spark, {})
    original_conf = session.conf.getAll
    df = session.range(200, numPartitions=1).select("id", F.repeat(F.col("id"), 50_000))
    batch_sizes_df = map_batches(
        df, lambda batch: [{"size": [batch.nbytes]}], "size long"
    )
    batch_size_udf = make_arrow_udf(
        session, lambda texts: [texts.nbytes] * len(texts), "long"
    )
    for result_df in (batch_sizes_df, df.select(batch_size_udf(df[1]))):
        assert 1 << 20 < max(size for (size,) in result_df.collect()) <= 2 << 20
    assert session.conf.getAll == original_conf
