"""Conversation repair against a search through all edits. The turns are made up for the test."""

import hashlib
import itertools
import operator
import random
import re

import pytest

from creditloom.llm import conversations, scans, turn_edits
from creditloom.llm.conversations import (
    repair_conversations,
    build_repair_report,
    explode_repaired_turns,
)
from creditloom.llm.turn_edits import TurnEditor
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, with_conflicting_columns
from tests.support import get_physical_plan

TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = (
    ["user"] * 4
    + ["assistant"] * 4
    + ["system", "system", "tool", "User", "ui", "", None]
)
LEGAL = re.compile("(s?(ua)+)?")
STILL_LEGAL = re.compile("s?(ua)*u?")


def enumerate_repairs(symbols, audit="", roles="", cost=0):
    """Yield the cost and audit string of each valid repair with at most two consecutive inserts."""
    if not STILL_LEGAL.fullmatch(roles):
        return
    if not symbols and LEGAL.fullmatch(roles):
        yield cost, audit
    if not audit.endswith("II"):
        for role in "ua":
            yield from enumerate_repairs(symbols, audit + "I", roles + role, cost + 2)
    if symbols:
        first, rest = symbols[0], symbols[1:]
        yield from enumerate_repairs(rest, audit + "D", roles, cost + 3)
        if first != "x":
            yield from enumerate_repairs(
                rest, audit + "K", roles + first.lower(), cost + first.isupper()
            )
            for role in "ua":
                yield from enumerate_repairs(
                    rest, audit + "R", roles + role, cost + 2 + first.isupper()
                )


def reference_report(rows):
    """Compute one conversation's report by dynamic programming on the best repair per last role."""
    rows = [
        (n, *(" " if value is None else value for value in rest)) for n, *rest in rows
    ]
    rows.sort(key=lambda row: (row[0] is not None, row))
    defects, seen, best_paths = [], set(), {"": (0, "", ())}

    def extend_paths(paths, edit, edit_cost, role, text):
        return [
            (role[:1], (cost + edit_cost, audit + edit, (*lines, f"{role}:{text}")))
            for last_role, (cost, audit, lines) in paths.items()
            if role and last_role + role[0] in ("s", "u", "su", "ua", "au")
        ]

    def select_best_paths(paths):
        """Keep the minimum-cost path per last role, breaking ties by audit string.

        The audits cover the same number of turns and each ends at a turn, so later edits cannot
        change their order.
        """
        return dict(sorted(paths, key=lambda path: path[1], reverse=True))

    def with_inserts(paths):
        yield paths
        for _ in range(2):
            extended = [
                p
                for role in ("user", "assistant")
                for p in extend_paths(paths, "I", 2, role, "")
            ]
            yield (paths := select_best_paths(extended))

    for _, role, text in rows:
        last_char = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "cut": last_char not in ".!?",
        }
        defects.append(defect := next(filter(checks.get, checks), None))
        seen.add((role, text))
        edits = [("K", 0, role), ("R", 2, "user"), ("R", 2, "assistant")] * (
            defect in (None, "cut")
        )
        candidates = []
        for paths in with_inserts(best_paths):
            candidates += [
                (last_role, (c + 3, a + "D", lines))
                for last_role, (c, a, lines) in paths.items()
            ]
            for edit, edit_cost, new_role in edits:
                candidates += extend_paths(
                    paths, edit, edit_cost + (defect == "cut"), new_role, text
                )
        best_paths = select_best_paths(candidates)
    final_paths = [
        path
        for paths in with_inserts(best_paths)
        for last_role, path in paths.items()
        if last_role in ("", "a")
    ]
    cost, audit, lines = min(final_paths)
    turn_numbers = {row[0] for row in rows} - {None}
    transitions = [
        left[1][:1] + right[1][:1] for left, right in itertools.pairwise(rows)
    ]
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *map(defects.count, ("blank", "duplicate", "cut")),
        sum(transition not in ("su", "ua", "au") for transition in transitions),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def make_edge_case_turns():
    rng, rows = random.Random(3), []
    texts = [*EDGE_CASE_TEXTS, "Fine. \n", "Really? ", "No!"]
    for conv_id in [None, *range(120)]:
        role = "user"
        num_turns = rng.choice([1, 2, 5, 9, 70])
        for turn in range(num_turns):
            role = rng.choice([role, rng.choice(ROLES), rng.choice(ROLES)])
            text = rng.choice(
                [rng.choice(texts), f"Line {turn}.", f"Line {turn}.", f"Cut {turn}"]
            )
            turn_number = rng.choice(
                [turn, turn, turn, turn // 2, 3 * turn, -turn, None]
            )
            rows += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [3])
    return rows + [(500, 7, "user", "Again.")] * 40


def test_editor_returns_lexicographically_first_min_cost_repair():
    editor, rng = TurnEditor(), random.Random(1)
    short_inputs = (
        "".join(chars)
        for n in range(4)
        for chars in itertools.product("suaoSUAOx", repeat=n)
    )
    runs = (
        rng.choice("suaoUx") * 3 + rng.choice("suaA") * rng.randint(1, 3)
        for _ in range(15)
    )
    for symbols in [*short_inputs, *runs]:
        audit, cost, _ = editor.edit(symbols)
        assert (cost, audit) == min(enumerate_repairs(symbols)), symbols


def test_min_plus_call_count_is_logarithmic_in_run_length(monkeypatch):
    calls, original_min_plus = [], turn_edits.min_plus
    monkeypatch.setattr(
        turn_edits,
        "min_plus",
        lambda *args: calls.append(1) or original_min_plus(*args),
    )
    audit, cost, _ = TurnEditor().edit("u" * 1_000_000)
    assert (audit, cost, len(calls)) == ("KR" * 500_000, 1_000_000, 19)


def test_repairs_example_conversation(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 1, "assistant", "Hello."),
        (1, 2, "user", "What is"),
        (1, 2, "user", "What is"),
        (1, 5, "assistant", " "),
        (1, 6, "tool", "Four."),
    ]
    segments = repair_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
    assert build_repair_report(segments).first()[:-1] == (
        1,
        2,
        1,
        1,
        1,
        3,
        11,
        "KIKKDDR",
    )
    assert [
        row[3:] for row in explode_repaired_turns(segments).orderBy("place").collect()
    ] == [
        (0, "system", "Be brief."),
        (None, "user", ""),
        (1, "assistant", "Hello."),
        (2, "user", "What is"),
        (6, "assistant", "Four."),
    ]


@pytest.mark.parametrize(
    ("segment_bytes", "block_rows"),
    [(conversations.SEGMENT_BYTES, 4), (400, scans.BLOCK_ROWS), (400, 6), (1, 300)],
)
def test_edge_cases_match_reference_regardless_of_segmentation(
    spark, monkeypatch, uncoalesced, segment_bytes, block_rows
):
    monkeypatch.setattr(scans, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(conversations, "SEGMENT_BYTES", segment_bytes)
    rows = make_edge_case_turns()
    turns = with_conflicting_columns(
        spark.createDataFrame(rows, TURN_SCHEMA).repartition(5)
    )
    segments = repair_conversations(
        turns.selectExpr("*", "1 AS key", "2 AS segment", "3 AS seen")
    )
    reports = collect_by_id(build_repair_report(segments))
    assert set(reports) == {row[0] for row in rows}
    for conv_id, report in reports.items():
        assert report[1:] == reference_report(
            [row[1:] for row in rows if row[0] == conv_id]
        )
    max_segment_turns = segments.selectExpr("max(length(replace(audit, 'I')))").first()[
        0
    ]
    assert max_segment_turns <= segment_bytes // 64 + 1


def test_scan_preserves_order_and_respects_block_size(spark, monkeypatch):
    def limit_block_size(method):
        return lambda scan, block: method(scan, block) if len(block) <= 5 else []

    monkeypatch.setattr(scans, "BLOCK_ROWS", 5)
    for name in ("total", "carry"):
        monkeypatch.setattr(
            scans.Scan, name, limit_block_size(getattr(scans.Scan, name))
        )
    positions = {1: [*range(40), 99], 2: [7, 60]}
    rows = [
        (key, position, f"{position},")
        for key in positions
        for position in positions[key]
    ]
    df = spark.createDataFrame(rows, "key int, place bigint, summary string")
    result_df = scans.scan_groups(
        scans.Scan("string", ">", operator.add, operator.add), df, 99
    )
    assert sorted(result_df.collect()) == [
        (key, position, ">" + "".join(f"{p}," for p in positions[key] if p < position))
        for key, position, _ in rows
    ]


def test_short_conversations_are_shuffled_once(spark):
    segments = repair_conversations(
        spark.createDataFrame(make_edge_case_turns(), TURN_SCHEMA)
    )
    assert get_physical_plan(segments).count("Exchange") == 1


def test_text_exceeding_segment_size_is_not_split(spark):
    text = "word " * 1_000_000 + "end."
    rows = [(1, 0, "user", text), (1, 1, "assistant", "Yes.")]
    turns = explode_repaired_turns(
        repair_conversations(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    assert [row.text for row in turns.orderBy("segment", "place").collect()] == [
        text,
        "Yes.",
    ]


def test_empty_input_returns_no_rows(spark):
    segments = repair_conversations(spark.createDataFrame([], TURN_SCHEMA))
    assert (
        build_repair_report(segments).count()
        == explode_repaired_turns(segments).count()
        == 0
    )
