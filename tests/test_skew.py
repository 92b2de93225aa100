"""Joins and aggregations on skewed keys."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, spark_partition_id

from cartwise.operators import groups
from cartwise.operators.joins import find_hot_keys, lookup_join, bloom_filter_rows
from cartwise.operators.preparation import sale_chunks, sale_transactions
from cartwise.sources.sizing import fits_broadcast
from tests.comparison import assert_rows, physical_plan


@pytest.fixture
def skewed(spark):
    key_expr = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN NULL ELSE id % 101 END AS key"
    )
    return spark.range(8_000, numPartitions=8).selectExpr(key_expr, "id % 3 AS payload")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, no_broadcast, how):
    lookup_df = spark.range(120).selectExpr("id % 60 AS key", "id AS found")
    assert_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_hot_keys_are_spread_across_partitions(
    spark, skewed, no_broadcast, uncoalesced
):
    assert dict(find_hot_keys([skewed], ["key"]).collect()).keys() == {0, None}
    lookup_df = spark.range(101).selectExpr("id AS key", "id AS found")
    joined = lookup_join(skewed, lookup_df, ["key"], "left")
    counts = joined.groupBy(spark_partition_id()).agg(count_if(col("found") == 0))
    assert max(count for _, count in counts.collect()) <= 2_600


def test_hot_key_in_single_input_partition_is_redistributed(
    spark, no_broadcast, uncoalesced
):
    df = spark.range(8_000, numPartitions=1).selectExpr("id", "0L AS key")
    joined = lookup_join(
        df, spark.range(101).selectExpr("id AS key", "id AS found"), ["key"]
    )
    counts = joined.groupBy(spark_partition_id()).agg(F.count("found"))
    assert max(count for _, count in counts.collect()) <= 4_000


def test_hot_key_in_lookup_table_is_redistributed(spark, no_broadcast, uncoalesced):
    lookup_df = spark.range(8_000, numPartitions=1).selectExpr(
        "0L AS key", "array(id) AS found"
    )
    joined = lookup_join(spark.range(101).toDF("key"), lookup_df, ["key"])
    counts = dict(
        joined.groupBy(spark_partition_id()).agg(F.count("found")).collect()
    ).values()
    assert sum(counts) == 8_000 and max(counts) <= 4_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_with_hot_keys_on_both_sides_matches_plain_join(
    spark, skewed, no_broadcast, how
):
    lookup_df = spark.range(12).selectExpr(
        "int(nullif(id DIV 8, 1)) AS key", "id % 5 AS found"
    )
    assert_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    filtered = bloom_filter_rows(
        spark.range(200_000), spark.range(0, 200_000, 10), ["id"]
    )
    assert filtered.filter("id % 10 = 0").count() == 20_000
    assert filtered.count() < 20_100


def test_single_user_sales_are_sorted_in_multiple_chunks(spark, uncoalesced):
    sales = spark.range(4_000).selectExpr(
        "concat('d-', id % 20) AS day_id",
        "'u-0' AS user_id",
        "string(id) AS session_id",
        "concat('f-', id % 20 DIV 2) AS families",
        "'SALE' AS event_type",
    )
    chunks = sale_chunks(sales)
    assert max(len(chunk.transactions) for chunk in chunks.collect()) < 1_000
    assert_rows(
        sale_transactions(chunks),
        [("u-0", [f"f-{n // 400}" for n in range(4_000)], 4_000)],
    )


def test_broadcasts_only_tables_known_to_be_small(spark, skewed):
    small_df = spark.range(10).toDF("key")
    assert "BroadcastHashJoin" in physical_plan(lookup_join(skewed, small_df, ["key"]))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(spark.range(10**9).filter("id % 2 = 0").distinct())


def test_running_totals_carry_across_range_partitions(spark, uncoalesced):
    df = spark.range(3_000).selectExpr(
        "least(id % 5, 2) AS key", "id", "id % 7 AS amount"
    )
    expected = []
    for key in range(3):
        ids = [n for n in range(3_000) if min(n % 5, 2) == key]
        expected += zip(ids, accumulate(n % 7 for n in ids))
    totals = groups.running_totals(df, ["key"], ["id"], ["amount"])
    assert_rows(totals.select("id", "amount_so_far"), expected)


def test_global_position_avoids_single_partition(spark, uncoalesced):
    numbered = groups.with_global_position(spark.range(1_000), [desc("id")])
    assert_rows(numbered, [(n, 1_000 - n) for n in range(1_000)])
    assert "SinglePartition" not in physical_plan(numbered)


def test_top_per_group_limits_before_shuffle(skewed):
    assert "Partial" in physical_plan(
        groups.top_per_group(skewed, ["key"], ["payload"], 2)
    )


def test_repeat_rows_expands_across_blocks(spark):
    num_repeats = 2 * groups.REPEAT_BLOCK + 1
    df = spark.createDataFrame(
        [("few", 2), ("many", num_repeats)], "name string, times long"
    )
    expected = [("few", 1), ("few", 2), *(("many", n + 1) for n in range(num_repeats))]
    assert_rows(groups.repeat_rows(df, "times"), expected)
