"""Running totals, quantiles and lookup joins, tested with both small- and large-table plans."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from creditloom.operators.frames import collect_bounded
from creditloom.operators.lookup import lookup_join
from creditloom.operators.matrices import RowBlocks, sum_batch_statistic
from creditloom.operators.ranking import (
    exact_quantiles,
    with_running_totals,
    value_counts,
)
from tests.support import assert_same_rows, get_physical_plan, to_pandas, collect_values


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")
        request.getfixturevalue("uncoalesced")


def get_largest_partition_fraction(df):
    sizes = collect_values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(sizes) / sum(sizes)


def test_running_totals_handle_skewed_and_null_groups(spark, either_size):
    df = spark.range(3_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 40 END AS team",
        "xxhash64(id) AS place",
        "id % 5 AS weight",
    )
    result = to_pandas(with_running_totals(df, ["team"], [F.desc("place")], "weight"))
    team_weights = (
        result.sort_values("place", ascending=False)
        .groupby("team", dropna=False)
        .weight
    )
    assert len(result) == 3_000
    assert (team_weights.cumsum().sort_index() == result.running).all()
    assert (team_weights.transform("sum").sort_index() == result.total).all()


def test_quantiles_match_numpy(spark, either_size):
    rng = np.random.default_rng(1)
    columns = {
        "smooth": rng.normal(size=500),
        "tied": rng.integers(0, 3, 500).astype(float),
        "crowded": 1 - rng.random(500) * 1e-12,
        "single": [4.0] + [None] * 499,
    }
    pdf = pd.DataFrame(columns)
    counts_df = value_counts(
        spark.createDataFrame(pdf).replace(np.nan, None), list(columns)
    )
    actual = to_pandas(exact_quantiles(counts_df, ["column_name"], 7))
    actual = actual.pivot(index="k", columns="column_name", values="quantile")[
        list(columns)
    ]
    np.testing.assert_allclose(actual, pdf.quantile(np.arange(8) / 7), rtol=1e-13)


def test_lookup_join_matches_left_join(spark, either_size):
    df = spark.range(900).selectExpr(
        "IF(id % 3 = 0, 7, nullif(id % 60, 5)) AS key", "id"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS twice")
    assert_same_rows(
        lookup_join(df, lookup_df, "key", 640), df.join(lookup_df, "key", "left")
    )


def test_lookup_join_broadcasts_small_table_without_shuffle(spark):
    plan = get_physical_plan(
        lookup_join(spark.range(99), spark.range(9).selectExpr("id", "1"), "id", 99)
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


@pytest.mark.parametrize("hot_key", ["7", "-1", "NULL"])
def test_lookup_join_salts_matched_unmatched_and_null_hot_keys(
    spark, uncoalesced, hot_key
):
    df = spark.range(0, 8_000, 1, 8).selectExpr(f"IF(id % 4 > 0, {hot_key}, id) AS key")
    lookup_df = spark.range(8_000).selectExpr("id AS key", "id AS value").hint("merge")
    joined_df = lookup_join(df, lookup_df, "key", table_bytes=1 << 40)
    assert get_largest_partition_fraction(joined_df) < 0.4
    assert get_largest_partition_fraction(df.join(lookup_df, "key", "left")) > 0.75


def test_matrix_sums_cover_all_partitions(spark, either_size):
    df = spark.range(0, 1_000, 1, 11).where("id NOT BETWEEN 90 AND 300")
    vector = "array(1D, double(id))"
    total = sum(range(1_000)) - sum(range(90, 301))
    assert list(sum_batch_statistic(df, vector, lambda block: block.sum(axis=0))) == [
        789,
        total,
    ]
    with RowBlocks.of(df, vector, 2) as matrix:
        assert list(matrix.sum_blocks(lambda block: block.sum(axis=0))) == [789, total]
    assert not matrix.blocks.is_cached


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(10), 10, "rows")) == 10
    with pytest.raises(ValueError, match="at most 9 rows"):
        collect_bounded(spark.range(10), 9, "rows")


def test_large_table_is_not_broadcast_when_spark_underestimates_size(spark):
    lookup_df = spark.range(5_000).selectExpr(
        "id", "array_repeat(double(id), 4000) AS vector"
    )
    plan = get_physical_plan(
        lookup_join(spark.range(99), lookup_df, "id", 5_000 * 4_000 * 8)
    )
    (join_node,) = (
        line for line in plan.splitlines() if "Join" in line and "salt" in line
    )
    assert "SortMergeJoin" in join_node


def test_cached_one_hot_blocks_use_fraction_of_dense_size(spark):
    one_hot_expr = (
        "transform(sequence(0, 49), slot -> double(pmod(xxhash64(id), 50) = slot))"
    )
    with RowBlocks.of(spark.range(0, 20_000, 1, 2), one_hot_expr, 50) as matrix:
        assert (
            matrix.blocks.selectExpr("sum(length(block))").first()[0]
            < 20_000 * 50 * 8 / 10
        )
        assert list(
            matrix.sum_blocks(lambda block: (block.sum(axis=1) == 1).sum())
        ) == [20_000]
