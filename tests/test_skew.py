"""Test that skew helpers match standard windows and joins and spread hot keys across partitions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from playtally.functions.numbers import magnitude_bucket
from playtally.operators import skew
from tests.support import assert_rows_equal, temporary_setting


@pytest.fixture
def rows(spark):
    return spark.range(900).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', nullif(string(id % 41), '7')) AS key",
        "id * 37 % 101 - 20 AS x",
    )


@pytest.fixture
def fixed_partitions(spark):
    with (
        temporary_setting(spark, "spark.sql.adaptive.enabled", "false"),
        temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        yield


def max_partition_fraction(df):
    partition_counts_df = (
        df.filter("key = 'hot'").groupBy(F.spark_partition_id()).count()
    )
    return partition_counts_df.selectExpr("max(count) / sum(count)").first()[0]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join(rows, fixed_partitions, how):
    lookup_df = rows.filter("key != '5'").groupBy("key").agg(F.max("id").alias("top"))
    joined_df = skew.salted_join(rows, lookup_df, "key", ["id"], how)
    assert_rows_equal(joined_df, rows.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.3


@pytest.mark.parametrize("salts", [1, 64])
def test_group_aggregates(rows, salts):
    actual_df = skew.with_group_aggregates(
        rows, "key", ["id"], {"total": (F.sum, "x")}, salts
    )
    expected_total = F.when(
        F.isnotnull("key"), F.sum("x").over(Window.partitionBy("key"))
    )
    assert_rows_equal(
        actual_df.select("id", "total"),
        rows.select("id", expected_total.alias("total")),
    )


def test_running_aggregates(rows, fixed_partitions):
    rows = rows.filter("key IS NOT NULL").withColumn(
        "mark", F.expr("if(x > 75, x, NULL)")
    )
    actual_df = skew.with_running_aggregates(
        rows, ["key"], [F.expr("id DIV 20")], ["id"], ["x"], ["mark"]
    )
    key_window = Window.partitionBy("key")
    preceding_window = key_window.orderBy("id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = rows.select(
        "*",
        F.zeroifnull(F.sum("x").over(preceding_window)).alias("x_before"),
        F.max("mark").over(preceding_window).alias("mark_before"),
        F.sum("x").over(key_window).alias("x_total"),
    )
    assert_rows_equal(actual_df, expected_df)
    assert max_partition_fraction(actual_df) < 0.4


def test_expanded_ranges_are_complete_across_chunks(spark):
    ranges_df = spark.sql(
        "VALUES ('hot', 1, 2000001), ('one', 5, 5), ('none', 3, 2) AS t(key, a, b)"
    )
    expanded_df = skew.expand_ranges(ranges_df, F.col("a"), F.col("b"), "n")
    summary_df = expanded_df.groupBy("key").agg(
        F.count("*"), F.min("n"), F.max("n"), F.sum("n")
    )
    assert_rows_equal(
        summary_df,
        [("hot", 2000001, 1, 2000001, 2000001 * 1000001), ("one", 1, 5, 5, 5)],
    )
    assert max_partition_fraction(expanded_df) < 0.8


def test_magnitude_buckets_are_non_decreasing(spark):
    ascending = [
        float("-inf"),
        -1e300,
        -5.0,
        -1e-9,
        0.0,
        1e-9,
        0.5,
        4.99,
        5.1,
        1e300,
        float("inf"),
    ]
    df = spark.range(1).select(F.explode(F.lit(ascending)).alias("x"))
    buckets = [row[0] for row in df.select(magnitude_bucket("x", 1e-6)).collect()]
    assert buckets == sorted(buckets) and len(set(buckets)) > 5
