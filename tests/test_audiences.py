"""Tests that stored user sets are exact and can be built from batches in any order."""

from itertools import combinations

from pyspark.sql import functions as F

from playtally.operators import audiences
from playtally.plans.audiences import (
    USER_INDEX_TABLE,
    compute_stored_overlap,
    read_user_sets,
    update_user_sets,
)
from playtally.queries import sql
from playtally.queries.folder import load_game_data
from playtally.sources.store import TableStore
from tests.builders import day, event, frame
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    stopped_before_commit,
)


def test_overlap_matches_set_intersection_across_bitmap_blocks(spark):
    user_sets = {
        "even": range(0, 100_000, 2),
        "odd": range(1, 70_000, 2),
        "edge": range(32_767, 32_769),
        "😀": range(0, 100_000, 7),
        "￮": range(65_536, 65_540),
        "alone": range(2**40, 2**40 + 3),
    }
    members_df = None
    for name, user_numbers in user_sets.items():
        audience_df = spark.range(
            user_numbers.start, user_numbers.stop, user_numbers.step, 1
        ).toDF("number")
        audience_df = audience_df.withColumn("audience", F.lit(name))
        members_df = members_df.union(audience_df) if members_df else audience_df
    expected = [
        (
            a,
            b,
            len(user_sets[a]),
            len(user_sets[b]),
            overlap_size,
            union_size,
            overlap_size / union_size,
        )
        for a, b in combinations(sorted(user_sets), 2)
        if (overlap_size := len({*user_sets[a]} & {*user_sets[b]}))
        and (union_size := len({*user_sets[a], *user_sets[b]}))
    ]
    bitmaps = audiences.build_user_bitmaps(members_df, ["audience"])
    assert_rows_equal(audiences.audience_overlap(bitmaps), expected)
    assert_rows_equal(
        audiences.count_distinct_users(bitmaps),
        [(len(set().union(*user_sets.values())),)],
    )


def test_assigns_consecutive_user_numbers(spark):
    user_index = audiences.assign_user_numbers(
        spark.range(50_000).selectExpr("string(id) AS user_id"), 7
    )
    summary = user_index.selectExpr(
        "count(DISTINCT number)", "min(number)", "max(number)"
    )
    assert_rows_equal(summary, [(50_000, 7, 50_006)])


def test_updates_tolerate_overlapping_and_failed_batches(spark, messy_dir, tmp_path):
    data = load_game_data(spark, messy_dir)
    state_dir = str(tmp_path)
    data.keep("installs")
    update_user_sets(
        data.events.filter("shard >= '20260705'"), data.installs, state_dir
    )
    initial_index = set(TableStore(spark, state_dir).read(USER_INDEX_TABLE).collect())
    with stopped_before_commit():
        update_user_sets(
            frame(spark, [event("lost", "nobody")]), data.installs, state_dir
        )
    update_user_sets(data.events.filter("shard < '20260721'"), data.installs, state_dir)

    assert initial_index < set(
        TableStore(spark, state_dir).read(USER_INDEX_TABLE).collect()
    )
    connection = connect_duckdb(messy_dir)
    assert_matches_sql(
        compute_stored_overlap(spark, state_dir),
        connection,
        sql.build_table_sql("audience_overlap"),
    )
    week_bitmaps = read_user_sets(spark, state_dir).filter(
        F.col("d").between(day(3), day(9))
    )
    active_days = connection.sql(sql.build_table_sql("active_days")).fetchall()
    expected_users = {user for user, d in active_days if day(3) <= d <= day(9)}
    assert_rows_equal(
        audiences.count_distinct_users(week_bitmaps), [(len(expected_users),)]
    )
