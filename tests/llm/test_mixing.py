"""Test source mixing against hand-computed targets and the guarantees of dependent rounding."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditloom.llm import mixing
from creditloom.llm.mixing import (
    round_robin_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.llm.corpora import collect_by_id, documents, with_conflicting_columns
from tests.support import get_physical_plan, to_pandas

CYCLING_WEIGHTS = round_robin_weights((1, 2, 3))


def make_sized_documents(source, *sizes):
    return [{"source": source, "text": "w\t" * size} for size in sizes]


def test_redistributes_excess_until_no_target_exceeds_its_cap(spark):
    # Weights: "B" 1, "a" 2, "é" 3, null 1. Only "é" is capped at first; redistribution also caps "a".
    rows = (
        make_sized_documents("B", 400, 380)
        + make_sized_documents("a", 150)
        + make_sized_documents("é", 10, 0)
        + make_sized_documents(None, 60)
    )
    plan = plan_mix(
        with_conflicting_columns(documents(spark, [*rows, {"source": "a"}])),
        CYCLING_WEIGHTS,
    )
    assert {(row.source, row.source_size, row.target) for row in plan.collect()} == {
        ("B", 780, 340.0),
        ("a", 150, 450.0),
        ("é", 10, 30.0),
        (None, 60, 180.0),
    }
    assert [collect_by_id(plan)[n].copies for n in range(2, 7)] == [3, 3, 0, 3, 0]


def test_deep_tree_rounding_error_is_less_than_one_document(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_IN", 6)
    rng = random.Random(1)
    counts = {"hot": 1200, "b": 300, "c": 150, "d": 40}
    rows = [
        r
        for name, n in counts.items()
        for r in make_sized_documents(name, *rng.choices(range(1, 60), k=n))
    ]
    plans = [
        plan_mix(documents(spark, rows, partitions), CYCLING_WEIGHTS)
        for partitions in (1, 7)
    ]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(plans[0]))
    assert collect_by_id(plans[0]) == collect_by_id(plans[1])
    for _, group in to_pandas(plans[0]).groupby("source"):
        target = group.target.iloc[0]
        rate = group.target.iloc[0] / group.source_size.iloc[0]
        assert abs((group["size"] * group.copies).sum() - target) < group["size"].max()
        assert set(group.copies) == {math.floor(rate), math.ceil(rate)}


def reference_targets(sizes, weights):
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        uncapped = {name: weights[name] for name in sizes if name not in targets}
        shares = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            capped := {
                name: 3 * sizes[name]
                for name in uncapped
                if shares[name] > 3 * sizes[name]
            }
        ):
            return targets | shares
        targets |= capped


def reference_rounding(rows, probability):
    """Return the IDs rounded up by sequential dependent rounding, using each row's random draws."""
    mass, pivot = {row.doc_id: row.size * probability for row in rows}, rows[0]
    for candidate in rows[1:]:
        pair_mass = mass[pivot.doc_id] + mass[candidate.doc_id]
        upper = min(pivot.size, pair_mass)
        lower = max(pair_mass - candidate.size, 0)
        pivot_receives = candidate.duel * (upper - lower) < mass[pivot.doc_id] - lower
        receiver, donor = (pivot, candidate) if pivot_receives else (candidate, pivot)
        mass |= {
            receiver.doc_id: min(receiver.size, pair_mass),
            donor.doc_id: max(pair_mass - receiver.size, 0),
        }
        pivot = donor if pair_mass >= receiver.size else receiver
    return {row.doc_id for row in rows if row.last * row.size < mass[row.doc_id]}


def test_plan_matches_reference_targets_and_rounding(spark):
    rng = random.Random(2)
    counts = {"a": 200, "b": 60, "c": 9, "d": 90}
    rows = [
        r
        for name, n in counts.items()
        for r in make_sized_documents(name, *rng.choices(range(1, 60), k=n))
    ]
    plan = plan_mix(documents(spark, rows), CYCLING_WEIGHTS).orderBy(
        F.expr("xxhash64(0, 'order', doc_id)")
    )
    draw_exprs = (
        f"{mixing._uniform_sql(f'0, {n}, doc_id')} {alias}"
        for n, alias in enumerate(["duel", "last"])
    )
    plan_rows = plan.selectExpr("*", *draw_exprs).collect()
    rows_by_source = {
        name: [row for row in plan_rows if row.source == name] for name in counts
    }
    sizes = {
        name: sum(row.size for row in group) for name, group in rows_by_source.items()
    }
    for name, target in reference_targets(sizes, dict(a=1, b=2, c=3, d=1)).items():
        base_copies, probability = divmod(target / sizes[name], 1)
        rounded_up_ids = reference_rounding(rows_by_source[name], probability)
        assert all(
            row.copies == base_copies + (row.doc_id in rounded_up_ids)
            for row in rows_by_source[name]
        )
        assert rows_by_source[name][0].target == pytest.approx(target)


def test_sampling_probability_is_independent_of_document_length(spark):
    docs = documents(spark, make_sized_documents("a", *[1, 40] * 4000))
    plan = to_pandas(plan_mix(docs, named_weights({"a": 1}), share=0.3))
    assert plan.groupby("size").copies.mean().tolist() == pytest.approx(
        [0.3, 0.3], abs=0.025
    )
    reseeded = to_pandas(plan_mix(docs, named_weights({"a": 1}), share=0.3, seed=1))
    assert set(plan.doc_id[plan.copies > 0]) != set(
        reseeded.doc_id[reseeded.copies > 0]
    )


def test_replicates_or_drops_rows_without_modifying_them(spark):
    duplicates = [{"doc_id": None, "source": None, "text": "one two"}] * 2
    docs = with_conflicting_columns(
        documents(
            spark, [*duplicates, *make_sized_documents("unwanted", 4), {"text": ""}]
        )
    )
    mixed_df = mix_sources(docs, named_weights({"unwanted": 0}, otherwise=1))
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == {docs.where("doc_id IS NULL").first(): 4}


@pytest.mark.parametrize("texts", [[], [None, ""], ["w " * 300_000]])
def test_handles_empty_input_blank_texts_and_single_document(spark, texts):
    plan = (
        plan_mix(documents(spark, texts), CYCLING_WEIGHTS).orderBy("doc_id").collect()
    )
    sizes = [len((text or "").split()) for text in texts]
    assert [(row.size, row.target, row.copies) for row in plan] == [
        (n, n, n > 0) for n in sizes
    ]


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="0 or more"):
        plan_mix(
            documents(spark, make_sized_documents("a", 1)), named_weights({"a": -1})
        )
