"""Test conversation repair against an exhaustive search over edits. All turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from shelfrank.llm import jobs
from shelfrank.llm.conversations import (
    DEFECT_TYPES,
    MAX_SEGMENT_TURNS,
    ConversationRepair,
)
from shelfrank.llm.definitions import definition
from shelfrank.llm.kernels.edit_tables import UNUSABLE, EditCosts, EditTables
from shelfrank.llm.tables import SCHEMAS
from tests.llm.corpus import (
    read_rows,
    run_sql,
    collect_row_counts,
    with_conflicting_columns,
)


def find_min_cost_repair(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> tuple[int, str, tuple]:
    """Return the cheapest (cost, edits, result) for (role, text, defect) turns, breaking ties by edit string."""
    heap, visited = [(0, "", (), 0)], set()
    while True:
        cost, edits, result, position = heapq.heappop(heap)
        role_initials = "".join(role[:1] or "?" for role, _ in result)
        if (role_initials, position) in visited or not re.fullmatch(
            "s?(ua)*u?", role_initials
        ):
            continue
        if position == len(turns) and re.fullmatch("(s?(ua)+)?", role_initials):
            return cost, edits, result
        visited.add((role_initials, position))
        candidates = [
            (costs.insert, "I", [(role, "")]) for role in ("user", "assistant")
        ]
        for role, text, defect in turns[position : position + 1]:
            candidates.append((costs.delete, "D", []))
            if defect in (None, "truncated"):
                penalty = costs.truncated * bool(defect)
                candidates.append((penalty, "K", [(role, text)]))
                candidates += [
                    (penalty + costs.rerole, "R", [(new_role, text)])
                    for new_role in ("user", "assistant")
                ]
        for edit_cost, edit, new_turns in candidates:
            heapq.heappush(
                heap,
                (
                    cost + edit_cost,
                    edits + edit,
                    (*result, *new_turns),
                    position + (edit != "I"),
                ),
            )


def label_turn_faults(rows: list[tuple]) -> list[tuple]:
    """Sort a conversation's (turn, role, text) rows and return (role, text, defect) for each."""
    turns = []
    for *_, role, text in sorted(
        (turn is not None, turn or 0, role or "", text or "")
        for turn, role, text in rows
    ):
        stripped = text.encode().strip()
        flags = (
            not stripped,
            (role, text) in [turn[:2] for turn in turns],
            not stripped.endswith((b".", b"!", b"?")),
        )
        turns.append(
            (
                role,
                text,
                next(
                    (defect for defect, flag in zip(DEFECT_TYPES, flags) if flag), None
                ),
            )
        )
    return turns


def group_by_conversation(rows: list[tuple], expected_ids=()) -> dict:
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return conversations


def reference_report(rows: list[tuple], expected_ids=()) -> Counter:
    report = Counter()
    for conv_id, conv_rows in group_by_conversation(rows, expected_ids).items():
        turns, turn_numbers = label_turn_faults(conv_rows), {
            turn for turn, *_ in conv_rows if turn is not None
        }
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        defect_counts = [
            sum(turn[2] == defect for turn in turns) for defect in DEFECT_TYPES
        ]
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, edits, result = find_min_cost_repair(turns)
        digest = hashlib.sha256("\n".join(map(":".join, result)).encode()).hexdigest()
        report[
            conv_id,
            gaps if gaps < 2**63 else None,
            *defect_counts,
            invalid_transitions,
            cost,
            edits,
            digest,
        ] += 1
    return report


def test_report_matches_exhaustive_search_and_sql_definition(spark, corpus):
    rows = read_rows(corpus, "conversations", "conv_id", "turn", "role", "text")
    sql_report = Counter(
        tuple(row.values())
        for row in run_sql(corpus, definition("conversation_report")).to_pylist()
    )
    assert (
        collect_row_counts(jobs.conversation_report(spark, corpus))
        == reference_report(rows)
        == sql_report
    )


@pytest.mark.parametrize("segment_turns", [1, 7, 512])
def test_repair_is_independent_of_segment_size(
    spark, as_if_large, configure, awkward, segment_turns
):
    configure(MAX_SEGMENT_TURNS.key, segment_turns)
    rng = random.Random(0)
    roles = ["user", "assistant"] * 3 + ["system", "tool", None]
    texts = [
        None,
        " ",
        *(f"Saying {n}{suffix}" for n in range(12) for suffix in (".", "? ", "")),
    ]
    rows = read_rows(awkward, "conversations", "conv_id", "turn", "role", "text")
    for conv_id, length in enumerate([*range(1, 25), 60], 10):
        turn_numbers = rng.choices([None, *range(2 * length)], k=length)
        rows += [
            (conv_id, turn_number, rng.choice(roles), rng.choice(texts))
            for turn_number in turn_numbers
        ]
    turns_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["conversations"])
    )
    repair = ConversationRepair(
        turns_df, expected=spark.createDataFrame([(34,), (99,), (99,)], "conv_id long")
    )

    assert collect_row_counts(repair.report()) == reference_report(rows, [99])
    repaired = group_by_conversation(
        sorted(repair.repaired().collect(), key=lambda row: row.step)
    )
    for conv_id, conv_rows in group_by_conversation(rows).items():
        assert (
            tuple((role, text) for _, role, text in repaired[conv_id])
            == find_min_cost_repair(label_turn_faults(conv_rows))[2]
        )


@pytest.mark.parametrize(
    ("costs", "width"),
    [(EditCosts(), 3), (EditCosts(5, 2, 1, 3), 1), (EditCosts(1, 1, 1, 0), 4)],
)
def test_edit_tables_find_min_cost_repair_for_all_short_conversations(costs, width):
    turns = [
        (role, "", defect)
        for role in ("tool", "system", "user", "assistant")
        for defect in (None, "truncated")
    ]
    turns.insert(UNUSABLE, ("user", "", "blank"))
    tables = EditTables(costs, width)
    for symbols in (
        sequence
        for length in range(5)
        for sequence in product(range(len(turns)), repeat=length)
    ):
        cost, edits = tables.repair(symbols)
        assert (cost, "".join(edit for edit, _ in edits)) == find_min_cost_repair(
            [turns[symbol] for symbol in symbols], costs
        )[:2]
