"""Tests for the ranking, join and sizing operators that mitigate data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    row_number,
    sort_array,
    spark_partition_id,
    when,
)

from mienframe.functions.randomness import random_key
from mienframe.operators import joins, ranking
from mienframe.operators.sizing import cached, collect_small
from tests.support.compare import get_physical_plan

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Return rows with a hot group key, a few null keys, and clustered IDs with extreme outliers."""
    row_id = when(col("id") % 1000 == 0, col("id") * 10**14).otherwise(-col("id"))
    group = when(col("id") % 10 < 8, 0).when(col("id") % 100 > 8, col("id") % 7)
    return spark.range(N_ROWS).select(row_id.alias("row_id"), group.alias("group"))


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def window_position(*order_by):
    return row_number().over(Window.partitionBy("group").orderBy(*order_by)) - 1


def test_ordered_row_number_matches_window_function(skewed):
    actual = ranking.with_ordered_row_number(
        skewed, "row_id", ["group"], group_size="size"
    )
    group_size = count("*").over(Window.partitionBy("group"))
    expected = skewed.select("row_id", window_position("row_id"), group_size)
    assert set(actual.select("row_id", "pos", "size").collect()) == set(
        expected.collect()
    )


def test_random_row_number_matches_window_function(skewed):
    key = random_key(1, "test", "row_id")
    actual = ranking.with_random_row_number(skewed, key, "row_id", ["group"]).select(
        "row_id", "pos"
    )
    assert set(actual.collect()) == set(
        skewed.select("row_id", window_position(key)).collect()
    )


def test_range_buckets_are_balanced_for_skewed_ids(skewed):
    sizes_df = (
        ranking.with_range_bucket(skewed, "row_id", "bucket").groupBy("bucket").count()
    )
    assert sizes_df.agg(F.max("count")).first()[0] < N_ROWS / 30


def test_ordered_row_number_handles_empty_input(skewed):
    assert ranking.with_ordered_row_number(
        skewed.filter("group = -1"), "row_id"
    ).isEmpty()


def test_keys_at_ranks_match_full_sort(skewed):
    df = skewed.dropna()
    key = random_key(1, "test", "row_id")

    def select_ranks(sizes_df):
        return sizes_df.selectExpr(
            "group", "0L AS first", "n div 3 AS third", "n AS beyond"
        )

    sorted_groups = df.groupBy("group").agg(sort_array(collect_list(key))).collect()
    expected = {
        (group, keys[0], keys[len(keys) // 3], None) for group, keys in sorted_groups
    }
    assert (
        set(ranking.find_keys_at_ranks(df, key, ["group"], select_ranks).collect())
        == expected
    )


def test_medium_lookup_table_is_materialized_and_still_broadcast(spark, skewed):
    lookup_df = spark.range(joins.MAX_LOCAL_ROWS + 1).selectExpr("id AS group")
    assert not joins.materialize_and_cache(lookup_df).isLocal()
    joined_df = joins.lookup_join(skewed, lookup_df, ["group"], "row_id")
    assert "_salt" not in get_physical_plan(joined_df)
    assert joined_df.count() == skewed.dropna().count()


def make_range_with_counter(spark, n_rows):
    """Return a range DataFrame and an accumulator that counts the rows computed."""
    rows_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    return spark.range(n_rows).mapInArrow(count_rows, "id bigint"), rows_computed


def test_table_size_is_measured_uncompressed(spark):
    wide_df = spark.range(40).selectExpr(
        "id", "array(named_struct('x', repeat('a', 2000000))) AS x"
    )
    stored = joins.store(wide_df)
    assert (stored.n_rows, stored.fits_broadcast) == (40, False)
    assert stored.n_bytes == pytest.approx(80_000_000, rel=0.01)


def test_cached_context_unpersists_only_its_own_cache(spark):
    with cached(spark.range(7)) as outer_df:
        with cached(spark.range(7)):
            pass
        assert outer_df.storageLevel.useMemory
    assert not outer_df.storageLevel.useMemory


def test_collect_small_raises_above_row_limit(spark):
    assert len(collect_small(spark.range(3), "ids", 3)) == 3
    with pytest.raises(ValueError, match="at most 3 ids"):
        collect_small(spark.range(4), "ids", 3)
