"""Tests that the input size per task stays bounded regardless of event log size."""

import random

from pyspark.sql import functions as F

from playtally.plans.landing import land_shards
from playtally.sources.events import read_events
from tests.builders import event, write_file
from tests.support import temporary_setting


def test_read_limits_partition_size_without_changing_session_config(spark, tmp_path):
    # Random padding makes each single-event file 6 to 12 MB.
    padding = random.Random(0).randbytes(6 * 2**20).hex()
    for i in range(5):
        write_file(tmp_path / f"{i}.parquet", [event("x", params={"trace": padding})])
    with temporary_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        original_conf = spark.conf.getAll
        events = read_events(spark, str(tmp_path))
        partition_sizes = [
            row["count"]
            for row in events.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert events.sparkSession is spark and spark.conf.getAll == original_conf
    assert sum(partition_sizes) == 5 and max(partition_sizes) <= 2


def test_landing_sorts_large_shard_across_multiple_tasks(spark, tmp_path):
    # Random padding makes each single-event file 6 to 12 MB.
    padding = random.Random(0).randbytes(6 * 2**20).hex()
    for i in range(5):
        write_file(
            tmp_path / "raw" / f"{i}.parquet", [event("x", params={"trace": padding})]
        )
    with temporary_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        land_shards(spark, str(tmp_path / "raw"), str(tmp_path / "landed"))
    landed_df = read_events(spark, str(tmp_path / "landed"))
    assert landed_df.count() == 5 and len(landed_df.inputFiles()) >= 3


def test_landing_uses_smaller_partitions_than_report_reads(spark, tmp_path):
    # Random padding makes each single-event file 3 to 6 MB.
    padding = random.Random(0).randbytes(3 * 2**20).hex()
    for i in range(2):
        write_file(
            tmp_path / "raw" / f"{i}.parquet", [event("x", params={"trace": padding})]
        )
    with temporary_setting(spark, "spark.sql.files.minPartitionNum", "1"):
        raw_df = read_events(spark, str(tmp_path / "raw"))
        assert raw_df.select(F.spark_partition_id()).distinct().count() == 1
        land_shards(spark, str(tmp_path / "raw"), str(tmp_path / "landed"))
    landed_df = read_events(spark, str(tmp_path / "landed"))
    assert len(landed_df.inputFiles()) == 2
    assert landed_df.collect() == raw_df.collect()
