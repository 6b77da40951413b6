"""Tests for conversation repair. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from hashlib import sha256
from heapq import heappop, heappush
from itertools import pairwise, product

import pytest

from bucketframe.llm.conversations import repair_conversations
from bucketframe.llm.edit_automaton import EditCosts, find_min_cost_edits
from tests.llm.corpora import make_corpus_df
from tests.support import make_arrow_table, assert_same_rows, collect_rows

LOW_INSERT_COSTS = EditCosts(rerole=2, delete=4, insert=2, truncated=2)


def search(rows, faults, costs):
    """Return the cost, audit string and messages of the cheapest repair, breaking ties by audit string."""
    queue = [(0, "", 0, ())]
    visited = defaultdict(list)
    while True:
        cost, audit, pos, messages = heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in messages)
        prior_paths = visited[pos, initials]
        is_dominated = any(
            prev_cost < cost or not audit.startswith(prev_audit)
            for prev_cost, prev_audit in prior_paths
        )
        if is_dominated or not re.fullmatch("s?(ua)*u?", initials):
            continue
        prior_paths.append((cost, audit))
        if pos == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, messages
        for role in ("user", "assistant"):
            heappush(
                queue, (cost + costs.insert, audit + "I", pos, (*messages, (role, "")))
            )
        if pos < len(rows):
            heappush(queue, (cost + costs.delete, audit + "D", pos + 1, messages))
        if pos < len(rows) and faults[pos] in (None, "truncated"):
            (role, text), cost = rows[pos], cost + costs.truncated * bool(faults[pos])
            heappush(queue, (cost, audit + "K", pos + 1, (*messages, (role, text))))
            for role in ("user", "assistant"):
                heappush(
                    queue,
                    (
                        cost + costs.rerole,
                        audit + "R",
                        pos + 1,
                        (*messages, (role, text)),
                    ),
                )


def classify_turn_fault(row, previous_rows):
    text = row[1].rstrip(" \t\n\v\f\r")
    return (
        "blank"
        if not text
        else (
            "duplicate"
            if row in previous_rows
            else None if text[-1] in ".!?" else "truncated"
        )
    )


def brute_force_repair(
    turns, expected_ids=(), costs=EditCosts(rerole=1, delete=2, insert=5, truncated=5)
):
    """Return the expected report rows, including transcript digests, and the repaired messages."""
    conversations = defaultdict(list, {conv_id: [] for conv_id in expected_ids})
    report = []
    messages = []
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            conversations[conv_id].append(
                (turn is not None, turn or 0, role or "", text or "")
            )
    for conv_id, conv_turns in conversations.items():
        turn_numbers = {turn for has_number, turn, *_ in conv_turns if has_number}
        rows = [row[2:] for row in sorted(conv_turns)]
        faults = [classify_turn_fault(row, rows[:i]) for i, row in enumerate(rows)]
        n_illegal = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        )
        cost, audit, repaired = search(rows, faults, costs)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        report.append((conv_id, gaps, *fault_counts, n_illegal, cost, audit, digest))
        messages += [(conv_id, turn, *message) for turn, message in enumerate(repaired)]
    return report, messages


def generate_turns():
    rng = random.Random(1)
    roles = ["user", "assistant"] * 5 + [
        "system",
        "system",
        "tool",
        "User",
        "agent",
        "",
        None,
    ]
    texts = ["Yes.", "No!", "Why? \t\n", "cut off", "é. ", "", " \v", None]
    turns = [
        (
            conv_id,
            rng.choice([None, *range(size + 3)]),
            rng.choice(roles),
            rng.choice([*texts, *[f"Line {n}."] * 9]),
        )
        for conv_id, size in enumerate([*(rng.randint(1, 8) for _ in range(300)), 60])
        for n in range(size)
    ]
    turns += [(400, 1, "user", "Again.")] * 20 + [
        (400, 2, "assistant", "long " * 300_000 + ".")
    ]
    return [
        *turns,
        (None, 0, "user", "Hi."),
        *((401, turn, "user", " ") for turn in range(9)),
    ]


@pytest.mark.parametrize(
    ("piece_rows", "costs", "edits"),
    [(256, EditCosts(), "DKR"), (3, LOW_INSERT_COSTS, "DIKR")],
)
def test_repair_matches_brute_force(spark, piece_rows, costs, edits):
    turns = generate_turns()
    report, messages = brute_force_repair(turns, [1, 777], costs)

    expected_ids_df = make_corpus_df(
        spark, "conversations", [(1,), (777,), (777,), (None,)]
    )
    repair = repair_conversations(
        make_corpus_df(spark, "conversations", turns),
        expected_ids_df,
        costs,
        piece_rows,
    )

    assert {edit for row in report for edit in row[7]} == set(edits)
    assert_same_rows(repair.transcript_digests(), report)
    assert_same_rows(repair.messages().drop("edit"), messages)


def test_repair_matches_hand_computed_example(spark):
    messages = [
        ("system", "Be brief."),
        ("user", "Hi."),
        ("user", "Hi."),
        ("user", "Hello!"),
        ("user", "And"),
    ]
    turns_df = make_corpus_df(
        spark, "conversations", [(1, 2 * i, *row) for i, row in enumerate(messages)]
    )

    repair = repair_conversations(turns_df)
    assert collect_rows(repair.report) == [(1, 4, 0, 1, 1, 3, 5, "KKDRD")]
    assert collect_rows(repair.messages().where("turn = 2")) == [
        (1, 2, "assistant", "Hello!", "R")
    ]
    high_delete_cost_repair = repair_conversations(
        turns_df, costs=EditCosts(delete=20, truncated=0)
    )
    assert collect_rows(high_delete_cost_repair.report.select("cost", "audit")) == [
        (23, "RRDKR")
    ]


def test_gap_count_is_null_on_overflow(spark):
    turns_df = make_corpus_df(
        spark,
        "conversations",
        [(1, -(2**63), "user", "Hi."), (1, 2**63 - 1, "assistant", "Hello.")],
    )
    assert collect_rows(
        repair_conversations(turns_df).report.select("gaps", "audit")
    ) == [(None, "KK")]


def test_empty_input_returns_no_rows(spark):
    repair = repair_conversations(make_corpus_df(spark, "conversations", []))
    assert repair.transcript_digests().isEmpty() and repair.messages().isEmpty()


def test_min_cost_edits_are_optimal_and_solve_each_node_once(spark):
    signatures = [
        "".join(prefix) + "uaua" * 3 for prefix in product("suaoUAx", repeat=3)
    ]
    signatures_df = spark.createDataFrame(
        make_arrow_table(zip(signatures * 2), "signature string")
    )
    solutions = collect_rows(find_min_cost_edits(signatures_df, LOW_INSERT_COSTS))

    suffixes = {text[i:] for text in signatures for i in range(len(text))}
    n_trunk_nodes = len(suffixes) - sum(row[3] for row in solutions)
    assert 12 <= n_trunk_nodes <= 12 + 2 * 7
    assert sorted(row[0] for row in solutions) == sorted(signatures)
    for signature, cost, audit, _ in solutions:
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in signature
        ]
        assert (cost, audit) == search(
            [(symbol.lower(), "") for symbol in signature], faults, LOW_INSERT_COSTS
        )[:2]
