"""Mix sources to target weights by pivotal dependent rounding, using only DataFrame operations.

A source sampled at a rate of 1.4 gets one copy of each document, and a second with probability 0.4.
Independent draws would miss the target by many documents. Instead, pairs of undecided documents
transfer probability, preserving their expected word counts, until one is rounded to 0 or 1
(Deville and Tillé, 1998; Srinivasan, 2001). The other is paired with the next document, in a tree
reduction over small groups. Each document keeps its inclusion probability, and each source misses
its target by less than one document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditloom.functions.sqltext import array_of, case_by_value, literal
from creditloom.llm.groups import join_summary, stored, summarise
from creditloom.llm.texts import word_count
from creditloom.operators.frames import aggregate
from creditloom.operators.ranking import with_rank

FAN_IN = 256

# Adds a `weight` column to a DataFrame with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str, float], otherwise: float = 0.0) -> Weighting:
    """Assign weights by source name; null and unlisted sources get `otherwise`."""
    weight_literals = {name: literal(float(weight)) for name, weight in weights.items()}
    weight_sql = case_by_value("source", weight_literals, literal(float(otherwise)))
    return lambda sources: sources.withColumn("weight", F.expr(weight_sql))


def round_robin_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""
    weights_sql = array_of(literal(float(weight)) for weight in weights)

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_rank(sources, [], [F.asc_nulls_last("source")], "turn")
        return ranked.withColumn(
            "weight", F.expr(f"{weights_sql}[int((turn - 1) % {len(weights)})]")
        )

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return `doc_id`, `source`, `size`, `source_size`, `target` and `copies` for each document.

    Sizes are in words. A budget of `share` times the total word count is allocated to the sources
    by weight. Each target is capped at `max_copies` times its source's size, and the excess is
    redistributed to the other sources in the same way. The result depends on the rows and `seed`,
    not on row order or partitioning.

    Null is a valid source or id. A null or wordless text gets zero copies. Rows with the same
    source and id count as one document with their sizes summed. Texts are never truncated, however
    long, and ties between identical ones are broken by a hash of the id. Other columns are ignored,
    and empty input returns no rows.
    """
    sizes = docs.select(
        _sampling_unit_key().alias("unit"), word_count(F.col("text")).alias("size")
    )
    sizes = aggregate(sizes, ["unit"], size="sum(size)")
    sizes = stored(sizes.selectExpr("unit", "size", "struct(unit.source) AS origin"))
    sources = summarise(
        sizes, ["origin"], source_size="sum(size)", documents="count(*)"
    )
    sources = stored(weighting(sources.withColumn("source", F.col("origin.source"))))
    words_per_weight, max_doc_count = _words_per_weight(sources, share, max_copies)

    targets = sources.selectExpr(
        "origin",
        "lanes",
        "source_size",
        f"least({max_copies} * source_size, {literal(words_per_weight)} * weight) AS target",
        f"least(target / greatest(source_size, 1), {max_copies}) AS rate",
        f"ceil(documents / {FAN_IN}) AS leaves",
    )
    doc_rates = stored(join_summary(sizes, targets, ["origin"]))
    undecided = doc_rates.filter("size > 0 AND rate > floor(rate)").selectExpr(
        "origin",
        f"pmod(xxhash64({seed}, unit), leaves) AS node",
        "struct(unit.doc_id, size, size * (rate - floor(rate)) AS mass) AS item",
    )
    extra_copies = _apply_dependent_rounding(undecided, max_doc_count, seed).withColumn(
        "extra", F.lit(1)
    )
    return doc_rates.join(extra_copies, "unit", "left").selectExpr(
        "unit.doc_id",
        "unit.source",
        "size",
        "source_size",
        "target",
        "IF(size > 0, int(floor(rate)) + coalesce(extra, 0), 0) AS copies",
    )


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return each input row unchanged, repeated by its document's `copies` from `plan_mix`."""
    plan = plan_mix(docs, weighting, share, max_copies, seed)
    sampled = plan.filter("copies > 0").select(
        _sampling_unit_key().alias("unit"), "copies"
    )
    rows = docs.select(
        _sampling_unit_key().alias("unit"), F.struct("*").alias("row")
    ).join(sampled, "unit")
    return rows.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def _sampling_unit_key():
    # A struct makes the join key null-safe: null fields compare equal, unlike bare nulls.
    return F.struct("source", F.col("doc_id").cast("bigint").alias("doc_id"))


def _words_per_weight(
    sources: DataFrame, share: float, max_copies: int
) -> tuple[float, int]:
    """Return the target for an uncapped source of weight 1, and the maximum documents per source."""
    estimate = 0.0
    while True:
        is_capped = f"weight * {literal(estimate)} >= {max_copies} * source_size"
        total_words, capped_words, uncapped_weight, min_weight, max_doc_count = (
            sources.selectExpr(
                "sum(source_size)",
                f"sum(IF({is_capped}, {max_copies} * source_size, 0))",
                f"sum(cast(IF({is_capped}, 0, weight) AS decimal(38, 18)))",
                "min(weight)",
                "coalesce(max(documents), 0)",
            ).first()
        )
        if min_weight is not None and min_weight < 0:
            raise ValueError("Expected weights of 0 or more")
        if (
            not uncapped_weight
            or (
                updated := (share * total_words - capped_words) / float(uncapped_weight)
            )
            <= estimate
        ):
            return estimate, max_doc_count
        estimate = updated


def _apply_dependent_rounding(
    undecided: DataFrame, max_doc_count: int, seed: int
) -> DataFrame:
    """Return the units that are rounded up. An item's `mass` is its size times its probability."""
    depth = 1
    while math.ceil(max_doc_count / FAN_IN**depth) > 1:
        depth += 1
    selected_by_level = []
    for level in range(depth):
        sort_key = f"xxhash64({seed}, 'order', item.doc_id)"
        nodes = aggregate(
            undecided,
            ["origin", "node"],
            items=f"array_sort(collect_list(({sort_key}, item))).item",
        ).selectExpr(
            "origin", "node", f"{_pairwise_rounding_sql(f'{seed}, {level}')} AS outcome"
        )
        selected_by_level.append(
            nodes.selectExpr("origin", "explode(outcome.winners) AS doc_id")
        )
        undecided = nodes.selectExpr(
            "origin", f"node DIV {FAN_IN} AS node", "outcome.item"
        )
    final_draw = _uniform_sql(f"{seed}, {depth}, item.doc_id")
    selected = undecided.filter(f"{final_draw} * item.size < item.mass").select(
        "origin", "item.doc_id"
    )
    for level_df in selected_by_level:
        selected = selected.union(level_df)
    return selected.selectExpr("struct(origin.source, doc_id) AS unit")


def _pairwise_rounding_sql(salt: str) -> str:
    """Build SQL that reduces a node's `items` to rounded-up ids (`winners`) and one undecided `item`."""
    total_mass = "(held.item.mass + rival.mass)"
    upper = f"least(held.item.size, {total_mass})"
    lower = f"greatest({total_mass} - rival.size, 0)"
    # Move the accumulator's mass to its upper or lower bound, with probabilities that preserve its
    # expected value.
    moves_up = f"{_uniform_sql(f'{salt}, rival.doc_id')} * ({upper} - {lower}) < held.item.mass - {lower}"

    def transfer_sql(recipient: str, donor: str) -> str:
        round_up_recipient = f"""named_struct(
            'item', struct({donor}.doc_id, {donor}.size, {total_mass} - {recipient}.size AS mass),
            'winners', held.winners || array({recipient}.doc_id))"""
        round_down_donor = f"""named_struct(
            'item', struct({recipient}.doc_id, {recipient}.size, {total_mass} AS mass),
            'winners', held.winners)"""
        return f"IF({total_mass} >= {recipient}.size, {round_up_recipient}, {round_down_donor})"

    return f"""aggregate(
        slice(items, 2, size(items)),
        named_struct('item', items[0], 'winners', {array_of([], "bigint")}),
        (held, rival) ->
            IF({moves_up}, {transfer_sql("held.item", "rival")}, {transfer_sql("rival", "held.item")}))"""


def _uniform_sql(key: str) -> str:
    return f"(shiftrightunsigned(xxhash64({key}), 11) / {2**53}D)"
