"""Exact metrics computed from scores packed into sorted arrays."""

import math

import numpy as np
import pytest

from creditloom.operators import ranking
from creditloom.operators.metrics import evaluate_scores
from creditloom.sources.schemas import LABEL


def test_high_cardinality_scores_are_ranked_without_checkpointing_every_row(
    spark, monkeypatch
):
    df = spark.range(600_000, numPartitions=4).selectExpr(
        "id % 3 AS round_no", "id / 6e5 AS score", f"int(id % 7 < id / 1e5) AS {LABEL}"
    )
    checkpointed, checkpoint = [], type(df).checkpoint
    monkeypatch.setattr(
        type(df),
        "checkpoint",
        lambda self: checkpointed.append(checkpoint(self)) or checkpointed[-1],
    )
    metrics = evaluate_scores(df, ["round_no"]).orderBy("round_no").collect()
    assert sum(checkpoint_df.count() for checkpoint_df in checkpointed) < 1_000
    assert [row.round_no for row in metrics] == [0, 1, 2]
    for row in metrics:
        ids = np.arange(row.round_no, 600_000, 3)
        labels = ids % 7 < ids / 1e5
        assert (row.loans, row.defaults) == (len(ids), labels.sum())
        assert row.auc == (~labels).cumsum()[labels].sum() / (
            labels.sum() * (~labels).sum()
        )


@pytest.mark.parametrize("by", [["run", "epoch"], []])
@pytest.mark.parametrize("window_rows", [-1, 10_000])
def test_auc_matches_pairwise_comparison_with_ties_and_edge_cases(
    spark, monkeypatch, by, window_rows
):
    monkeypatch.setattr(ranking, "PLAIN_WINDOW_ROWS", window_rows)
    rng = np.random.default_rng(0)
    scores = [None, -0.0, 0.0, 1.0, math.nan, *np.linspace(0.1, 0.9, 20).tolist()]
    choices = (["a", "b", None], [1, None], scores, [0, 0, 1, 2, None])
    rows = [
        tuple(values[rng.integers(len(values))] for values in choices)
        for _ in range(1_500)
    ]
    rows += [("unscored", 1, None, 1), ("one class", 1, 0.5, 1)]
    scored_df = spark.createDataFrame(
        rows, f"run string, epoch int, score double, {LABEL} int"
    )
    metrics = {row[: len(by)]: row for row in evaluate_scores(scored_df, by).collect()}
    assert set(metrics) == {row[: len(by)] for row in rows}
    for key, row in metrics.items():
        group_rows = [r for r in rows if r[: len(by)] == key and r[2] is not None]
        pos, neg = (
            np.nan_to_num([r[2] for r in group_rows if r[3] == y], nan=2)
            for y in (1, 0)
        )
        concordance = (np.sign(pos[:, None] - neg) + 1) / 2
        assert (row.loans, row.defaults) == (len(pos) + len(neg), len(pos))
        assert row.auc == (concordance.mean() if concordance.size else None)
        assert (row.log_loss is None) == (not row.loans)
    assert evaluate_scores(scored_df.limit(0), by).count() == (0 if by else 1)
