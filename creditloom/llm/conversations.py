"""Repair the turn structure of chat conversations, with fault counts and an audit trail of edits.

Turns are grouped into size-bounded segments, and the editor receives only one symbol per turn.
Almost every conversation fits in one segment and needs a single shuffle. Longer ones are split into
segments whose transition matrices are multiplied in a tree, which gives exactly the same result as
repairing the conversation unsplit.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from creditloom.functions.sqltext import literal
from creditloom.llm.scans import Scan, scan_groups
from creditloom.llm.texts import TEXT_SETTINGS
from creditloom.llm.turn_edits import (
    CLOSING_COSTS,
    OTHER_ROLE,
    START,
    STATES,
    UNUSABLE_SYMBOL,
    TurnEditor,
    costs_before,
    min_plus,
    repaired_order,
)
from creditloom.operators.frames import aggregate, with_expressions
from creditloom.operators.lookup import lookup_join
from creditloom.operators.ranking import with_range_partitioned_totals
from creditloom.session import apply_defaults, checkpointed

SEGMENT_BYTES = 4 << 20
FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_TURN_BYTES = "(64L + octet_length(role) + octet_length(text))"
_WHITESPACE = literal(" \t\n\x0b\x0c\r")
_PLAN_SCHEMA = (
    "audit string, cost bigint, picks array<struct<place: int, role: string>>"
)
_BOUNDARY_TYPE = "struct<turn: bigint, initial: string>"
_REPORTS_PER_BATCH = 4096


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair conversations given as rows of `conv_id`, `turn`, `role` and `text`.

    Return one row per `conv_id` and `segment` with the repaired `turns`, an `audit` of the edits
    (Keep, Rerole, Delete, Insert), their `cost`, and a `whole` flag for unsplit conversations. Each
    row also counts missing turn numbers (`gaps`), turns by their first matching fault (`blank`,
    `duplicate`, `truncated`), and invalid pairs of adjacent roles (`illegal`). Roles are identified
    by their first letter.

    Turns are ordered by turn number, nulls first, with ties broken by role and text. A null role or
    text is replaced with a single space, and an empty text counts as blank. Texts are never
    truncated. Repeated rows count as duplicates, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    # Wrap the id in a struct to make the join key null-safe.
    keyed_df = turns.selectExpr(
        "struct(conv_id) AS key",
        "bigint(turn) AS turn",
        "coalesce(role, ' ') AS role",
        "coalesce(text, ' ') AS text",
    )
    sizes_df = aggregate(
        keyed_df, ["key"], is_long=f"sum({_TURN_BYTES}) > {SEGMENT_BYTES}"
    )
    long_keys_df = checkpointed(sizes_df.where("is_long"))
    if not (
        lookup_bytes := long_keys_df.selectExpr(
            "sum(64 + octet_length(string(key)))"
        ).first()[0]
    ):
        return _apply_edits(_build_single_segments(keyed_df))
    flagged_df = lookup_join(keyed_df, long_keys_df, "key", lookup_bytes)
    short_df, long_df = (
        flagged_df.where(f"is_long IS {value}").drop("is_long")
        for value in ("NULL", "TRUE")
    )
    return _apply_edits(
        _build_single_segments(short_df).unionByName(
            _link_segments(_split_into_segments(long_df))
        )
    )


def explode_repaired_turns(segments_df: DataFrame) -> DataFrame:
    """Return one row per repaired turn, with its order given by `segment` and `place`.

    Inserted turns have a null `turn`.
    """
    exploded_df = segments_df.selectExpr(
        "conv_id", "segment", "posexplode(turns) AS (place, it)"
    )
    return exploded_df.select("conv_id", "segment", "place", "it.*")


def build_repair_report(segments_df: DataFrame) -> DataFrame:
    """Report the `COUNT_COLUMNS`, `audit` and `repaired_sha256` for each `conv_id`.

    The hash covers the repaired `role:text` lines. SHA-256 cannot be computed in parallel, so the
    segments of a long conversation are streamed through a single task in order.
    """
    apply_defaults(segments_df.sparkSession, TEXT_SETTINGS)
    lines_expr = (
        r"array_join(transform(turns, it -> concat(it.role, ':', it.text)), '\n')"
    )
    parts_df = segments_df.selectExpr(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        f"IF(whole, sha2({lines_expr}, 256), NULL) AS repaired_sha256",
        f"IF(whole, NULL, binary({lines_expr})) AS lines",
        "segment",
    )
    schema = parts_df.drop("lines", "segment").schema
    arrow_schema = to_arrow_schema(schema)

    def build_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        reports = (
            _joined(*conversation)
            for conversation in groupby(rows, itemgetter("conv_id"))
        )
        for report_batch in batched(reports, _REPORTS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(report_batch), arrow_schema)

    sorted_df = parts_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return sorted_df.mapInArrow(build_reports, schema)


def _joined(conv_id: object, parts: Iterator[dict]) -> dict:
    counts, audits, digest, separator = (
        dict.fromkeys(COUNT_COLUMNS, 0),
        [],
        hashlib.sha256(),
        b"",
    )
    for part in parts:
        counts = {name: count + part[name] for name, count in counts.items()}
        audits.append(part["audit"])
        if part["lines"]:
            digest.update(separator + part["lines"])
            separator = b"\n"
    sha256 = part["repaired_sha256"] or digest.hexdigest()
    return {
        "conv_id": conv_id,
        **counts,
        "audit": "".join(audits),
        "repaired_sha256": sha256,
    }


def _build_single_segments(rows: DataFrame) -> DataFrame:
    is_duplicate = "row_number() OVER (PARTITION BY key, role, text ORDER BY turn) > 1"
    segments_df = _collect_segment_rows(
        with_expressions(
            rows.repartition("key"), {"seen": is_duplicate, "segment": "0L"}
        )
    )
    boundary_defaults = {
        "previous": f"cast(NULL AS {_BOUNDARY_TYPE})",
        "state": str(START),
        "after": "cast(NULL AS array<double>)",
    }
    return with_expressions(segments_df, boundary_defaults)


def _split_into_segments(rows: DataFrame) -> DataFrame:
    """Split conversations wherever the cumulative size crosses a multiple of `SEGMENT_BYTES`."""
    numbered_df = checkpointed(
        rows.withColumn("row_no", F.monotonically_increasing_id())
    )
    totals_df = with_range_partitioned_totals(
        numbered_df, ["key"], ["turn", "role", "text", "row_no"], _TURN_BYTES
    )
    first_seen_df = aggregate(
        totals_df, ["key", "role", "text"], running="min(running)", is_first="true"
    )
    flagged_df = totals_df.join(
        first_seen_df.drop("role", "text"), ["key", "running"], "left"
    )
    segment_expr = f"(running - {_TURN_BYTES}) DIV {SEGMENT_BYTES}"
    return _collect_segment_rows(
        with_expressions(
            flagged_df, {"seen": "is_first IS NULL", "segment": segment_expr}
        )
    )


def _collect_segment_rows(rows: DataFrame) -> DataFrame:
    """Collect each segment's sorted `rows` with their faults, and encode them as `symbols`."""
    last_char = f"right(rtrim({_WHITESPACE}, text), 1)"
    fault = f"""CASE WHEN {last_char} = '' THEN 'blank' WHEN seen THEN 'duplicate'
        WHEN {last_char} NOT IN ('.', '!', '?') THEN 'truncated' END"""
    role_code = f"IF(initial IN ('s', 'u', 'a'), initial, '{OTHER_ROLE}')"
    symbol = f"""CASE WHEN fault IS NULL THEN {role_code}
        WHEN fault = 'truncated' THEN upper({role_code}) ELSE '{UNUSABLE_SYMBOL}' END"""
    classified_df = with_expressions(rows, {"fault": fault, "initial": "left(role, 1)"})
    row_struct = f"struct(turn, role, text, seen, initial, fault, {symbol} AS symbol)"
    segments_df = aggregate(
        classified_df,
        ["key", "segment"],
        rows=f"sort_array(collect_list({row_struct}))",
    )
    return with_expressions(segments_df, {"symbols": "array_join(rows.symbol, '')"})


def _link_segments(segments_df: DataFrame) -> DataFrame:
    """Add each segment's `previous` turn, entry `state` and remaining costs (`after`)."""
    segments_df = checkpointed(segments_df)
    join_keys = ["key", "segment"]
    max_segment = segments_df.selectExpr("max(segment)").first()[0]

    def run_scan(
        scan: Scan, rows: DataFrame, summary: Column, name: str, order: str
    ) -> DataFrame:
        input_df = rows.select("key", F.expr(order.format("segment")), summary)
        scanned_df = scan_groups(
            scan, input_df.toDF("key", "place", "summary"), max_segment
        )
        return scanned_df.selectExpr(
            "key", f"{order.format('place')} AS segment", f"value AS {name}"
        )

    ascending = "{}"
    descending = f"{max_segment} - {{}}"
    matrix = _apply_editor_udf(_cost_matrix, "array<array<double>>", "symbols")
    cost_scan = Scan("array<double>", None, _costs_before, _compose_cost_matrices)
    costs_df = checkpointed(
        run_scan(cost_scan, segments_df, matrix, "after", descending)
    )

    exit_states = _apply_editor_udf(_exit_states, "array<int>", "symbols", "after")
    state_scan = Scan(
        "int",
        START,
        lambda state, transitions: transitions[state],
        _compose_exit_states,
    )
    states_df = run_scan(
        state_scan,
        segments_df.join(costs_df, join_keys),
        exit_states,
        "state",
        ascending,
    )

    last_turn = "struct(element_at(rows, -1).turn AS turn, element_at(rows, -1).initial AS initial)"
    boundary_scan = Scan(
        _BOUNDARY_TYPE, None, lambda _, turn: turn, lambda _, turn: turn
    )
    boundaries_df = run_scan(
        boundary_scan, segments_df, F.expr(last_turn), "previous", ascending
    )
    return segments_df.join(
        boundaries_df.join(states_df, join_keys).join(costs_df, join_keys), join_keys
    )


def _cost_matrix(editor: TurnEditor, symbols: str) -> list[list[float]]:
    return editor.matrix(symbols).tolist()


def _costs_before(after: list | None, matrix: list) -> tuple[float, ...]:
    return costs_before(np.array(matrix), after or CLOSING_COSTS)


def _compose_cost_matrices(later: list, earlier: list) -> list[list[float]]:
    return min_plus(np.array(earlier), np.array(later)).tolist()


def _exit_states(editor: TurnEditor, symbols: str, after: list | None) -> list[int]:
    return [editor.edit(symbols, state, after).state for state in STATES]


def _compose_exit_states(earlier: list[int], later: list[int]) -> list[int]:
    return [later[state] for state in earlier]


def _plan_edits(
    editor: TurnEditor, symbols: str, state: int, after: list | None
) -> tuple:
    audit, cost, _ = editor.edit(symbols, state, after)
    return audit, cost, list(repaired_order(symbols, audit, state))


def _apply_editor_udf(func: Callable, kind: str, *columns: str) -> Column:
    """Apply `func(editor, *values)` as an Arrow UDF, with one editor and its caches per batch."""
    arrow_type = to_arrow_type(DataType.fromDDL(kind))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        editor = TurnEditor()
        rows = zip(*(array.to_pylist() for array in arrays))
        return pa.array([func(editor, *row) for row in rows], arrow_type)

    return F.arrow_udf(process_batch, kind).asNondeterministic()(*columns)


def _apply_edits(segments_df: DataFrame) -> DataFrame:
    """Count each segment's faults and apply its minimum-cost edits."""
    turn_numbers = (
        "array_distinct(array_compact(array_append(rows.turn, previous.turn)))"
    )
    previous_initial = "IF(i = 0, previous.initial, get(rows, i - 1).initial)"
    is_illegal = (
        f"(it, i) -> concat({previous_initial}, it.initial) NOT IN ('su', 'ua', 'au')"
    )
    source_row = "get(rows, pick.place)"
    repaired_turn = f"""struct({source_row}.turn AS turn, coalesce(pick.role, {source_row}.role) AS role,
        coalesce({source_row}.text, '') AS text)"""
    plan = _apply_editor_udf(_plan_edits, _PLAN_SCHEMA, "symbols", "state", "after")
    return segments_df.withColumns(
        {"plan": plan, "numbers": F.expr(turn_numbers)}
    ).selectExpr(
        "key.conv_id",
        "segment",
        "previous IS NULL AND after IS NULL AS whole",
        "coalesce(array_max(numbers) - (size(numbers) - 1) - array_min(numbers), 0) AS gaps",
        *(
            f"bigint(size(filter(rows.fault, it -> it = '{name}'))) AS {name}"
            for name in FAULT_TYPES
        ),
        f"bigint(size(filter(rows, {is_illegal}))) AS illegal",
        "plan.cost",
        "plan.audit",
        f"transform(plan.picks, pick -> {repaired_turn}) AS turns",
    )
