"""Seeded sampling that depends only on row keys, not on row order or partitioning."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.numeric import keyed_hash, keyed_uniform
from creditloom.functions.sqltext import literal
from creditloom.operators.frames import aggregate, with_expressions
from creditloom.operators.lookup import ID_BYTES, fits_broadcast
from creditloom.session import checkpointed, run_for_each_key, get_shuffle_partitions

# Unique key of a loan table after `number_duplicates`.
ROW_KEYS = ("loan_id", "copy_no")

SAMPLE_HASH_BITS = 63
BITS_PER_PASS = 12
REPEATS_PER_TASK = 100_000


def bernoulli_sample_condition(
    keys: Sequence[str], probability: float, seed: int
) -> str:
    """Return a SQL predicate that selects each key independently with the given probability."""
    return f"({keyed_uniform(seed, *keys)} < {literal(probability)})"


def exact_sample_condition(
    rows: DataFrame, keys: Sequence[str], size: Callable[[int], int], seed: int
) -> str:
    """Return a SQL predicate that selects a uniform sample of exactly `size(n)` of the n rows.

    `keys` must uniquely identify a row. The rows with the lowest key hashes are selected. Radix
    selection finds the cutoff without a global sort: a histogram of the leading bits reduces the
    candidates 4096-fold per scan, until few enough remain to collect.
    """
    hash_expr = keyed_hash(seed, *keys)
    tiebreak_expr = keyed_hash(seed, "'tiebreak'", *keys)
    candidates_df = rows.selectExpr(
        f"{hash_expr} AS ticket", f"{tiebreak_expr} AS tiebreak"
    )
    remaining = None
    for shift in range(SAMPLE_HASH_BITS - BITS_PER_PASS, -1, -BITS_PER_PASS):
        candidates_df = with_expressions(
            candidates_df, {"bucket": f"shiftright(ticket, {shift})"}
        )
        histogram = sorted(
            aggregate(candidates_df, ["bucket"], tickets="count(1)").collect()
        )
        if remaining is None:
            row_count = sum(row.tickets for row in histogram)
            remaining = size(row_count)
            if not 0 < remaining < row_count:
                return "true" if remaining > 0 else "false"
        for bucket, bucket_size in histogram:
            if remaining <= bucket_size:
                break
            remaining -= bucket_size
        candidates_df = candidates_df.filter(f"bucket = {bucket}")
        if bucket_size <= 1 << BITS_PER_PASS:
            break
    cutoff = candidates_df.orderBy("ticket", "tiebreak").take(remaining)[-1]
    tie_condition = (
        f"{hash_expr} = {cutoff.ticket} AND {tiebreak_expr} <= {cutoff.tiebreak}"
    )
    return f"({hash_expr} < {cutoff.ticket} OR {tie_condition})"


def stratified_fold_sql(
    rows: DataFrame,
    keys: Sequence[str],
    strata: Sequence[str],
    num_folds: int,
    seed: int,
) -> str:
    """Return SQL that assigns a uniformly random 1-based fold, or null outside all `strata`.

    Each stratum is a SQL predicate, within which fold sizes differ by at most one. Fold boundaries
    are the cutoffs of nested exact samples, so the input is never sorted or shuffled.
    """

    def build_predicate(boundary: tuple[str, int]) -> str:
        stratum, fold = boundary
        return exact_sample_condition(
            rows.filter(stratum), keys, lambda count: count * fold // num_folds, seed
        )

    predicates = run_for_each_key(
        rows.sparkSession, list(product(strata, range(1, num_folds))), build_predicate
    )
    cases = [
        f"WHEN ({stratum}) AND {predicate} THEN {fold}"
        for (stratum, fold), predicate in predicates.items()
    ]
    cases += [f"WHEN {stratum} THEN {num_folds}" for stratum in strata]
    return f"(CASE {' '.join(cases)} END)"


def repeat_rows(
    rows: DataFrame, count_col: str, max_count: int, index_col: str
) -> DataFrame:
    """Repeat each row `count_col` times, adding a 0-based copy index as `index_col`.

    `max_count` is the maximum of `count_col`. If it is large, chunks of copies are repartitioned
    across tasks.
    """
    chunk_expr = f"explode(sequence(0L, {count_col} - 1, {REPEATS_PER_TASK})) AS chunk"
    chunked_df = rows.filter(f"{count_col} > 0").selectExpr("*", chunk_expr)
    if max_count > REPEATS_PER_TASK:
        chunked_df = chunked_df.repartition(get_shuffle_partitions(rows.sparkSession))
    index_expr = (
        f"explode(sequence(chunk, least(chunk + {REPEATS_PER_TASK}, {count_col}) - 1))"
    )
    return with_expressions(chunked_df, {index_col: index_expr}).drop(
        "chunk", count_col
    )


def number_duplicates(rows: DataFrame, key: str = "loan_id") -> DataFrame:
    """Add `copy_no` to distinguish exact duplicates so that each can be sampled independently.

    Duplicates are counted before the shuffle, whereas a window would send them all to one task.
    If the duplicate keys are small enough to broadcast, rows with unique keys are not shuffled.
    """
    dup_keys_df = checkpointed(
        aggregate(rows, [key], copies="count(1)").filter("copies > 1")
    )
    num_keys, max_copies = dup_keys_df.selectExpr(
        "count(1)", "coalesce(max(copies), 1)"
    ).first()

    def add_copy_numbers(df: DataFrame) -> DataFrame:
        counts_df = checkpointed(aggregate(df, rows.columns, copies="count(1)"))
        return repeat_rows(counts_df, "copies", max_copies, "copy_no")

    if not fits_broadcast(num_keys * ID_BYTES):
        return add_copy_numbers(rows)
    duplicates_df, unique_df = (
        rows.join(F.broadcast(dup_keys_df), key, how) for how in ("semi", "anti")
    )
    return add_copy_numbers(duplicates_df).unionByName(
        with_expressions(unique_df, {"copy_no": "0L"})
    )
