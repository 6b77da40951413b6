"""Find the minimum-cost edits that make conversations well formed, solving each suffix once per corpus.

A conversation's signature has one symbol per row. Merging common suffixes turns all signatures into a single
acyclic automaton. The remaining cost and edits of a repair depend only on the current node and grammar state,
so conversations with a common suffix share that computation.

Signatures are reversed and range-partitioned, which assigns whole branches of the automaton to each task. The
few nodes shared between partitions form the trunk, which is solved first and passed to the tasks that need it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import groupby, pairwise
from math import inf
from operator import itemgetter
from os.path import commonprefix
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, reverse, spark_partition_id

from bucketframe.llm.tasks import map_partitions
from bucketframe.operators.skew import get_shuffle_partitions
from bucketframe.sources.scratch import materialize

# A row's symbol is its role's initial (uppercase if the row is truncated), or UNUSABLE if it must be deleted.
ROLE_SYMBOLS = ("s", "u", "a")
OTHER_ROLE = "o"
UNUSABLE = "x"

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"

# State machine for the grammar (s?(ua)+)?. Each state has exactly one non-system (user or assistant) transition.
_STATES = _START, _INSTRUCTED, _ASKED, _ANSWERED = range(4)
_TRANSITIONS = {
    (_START, "s"): _INSTRUCTED,
    (_START, "u"): _ASKED,
    (_INSTRUCTED, "u"): _ASKED,
    (_ASKED, "a"): _ANSWERED,
    (_ANSWERED, "u"): _ASKED,
}
_NON_SYSTEM_TRANSITIONS = {
    state: next_state
    for (state, symbol), next_state in _TRANSITIONS.items()
    if symbol != "s"
}
_ACCEPTING_STATES = (_START, _ANSWERED)


@dataclass(frozen=True)
class EditCosts:
    """Cost of each edit operation. Keeping a row is free; `truncated` is the penalty for retaining a truncated row."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "no cost may be negative, and an insert must cost something"
            )


class SolutionChain(NamedTuple):
    """Dynamic programming table for the nodes along a reversed signature (`word`), starting at the terminal node.

    For each node and state, `costs` holds the cost-to-go and `edits` holds the first edit of the optimal
    sequence. The sequence continues at the node and state that this edit leads to.
    """

    word: str
    costs: array
    edits: str

    def audit(self) -> tuple[int, str]:
        """Return the total cost and edit sequence for the full signature."""
        node, state, edits = len(self.word), _START, []
        while node or state not in _ACCEPTING_STATES:
            edits.append(edit := self.edits[node * len(_STATES) + state])
            if edit != DELETE:
                state = (
                    _TRANSITIONS[state, self.word[node - 1].lower()]
                    if edit == KEEP
                    else _NON_SYSTEM_TRANSITIONS[state]
                )
            node -= edit != INSERT
        return self.costs[len(self.word) * len(_STATES) + _START], "".join(edits)


def find_min_cost_edits(
    signatures: DataFrame, costs: EditCosts = EditCosts()
) -> DataFrame:
    """Return the `cost` and `audit` of the minimum-cost repair for each distinct `signature`.

    Ties are broken by the lexicographically smallest audit. `n_solved` counts the nodes computed for the
    signature, excluding those reused from the trunk or the previous signature.
    """
    n_partitions = get_shuffle_partitions(signatures.sparkSession)
    words = (
        signatures.select(reverse("signature").alias("word"))
        .distinct()
        .repartitionByRange(n_partitions, "word")
    )
    words = materialize(
        words.select(spark_partition_id().alias("slice"), "word"), "signatures"
    )

    def solve_trunk(bounds: Iterator[tuple]) -> Iterator[tuple]:
        chain = _build_terminal_chain(costs)
        for (prev_id, _, prev_max), (next_id, next_min, _) in pairwise(bounds):
            chain, _ = _extend_chain([chain], commonprefix([prev_max, next_min]), costs)
            yield from (
                (partition_id, chain.word, chain.costs.tobytes(), chain.edits)
                for partition_id in (prev_id, next_id)
            )

    def solve_branches(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, partition_rows in groupby(rows, key=itemgetter(0)):
            trunk, chain = [], _build_terminal_chain(costs)
            for _, word, solved_costs, solved_edits in partition_rows:
                if solved_edits:
                    trunk.append(
                        SolutionChain(word, array("q", solved_costs), solved_edits)
                    )
                else:
                    chain, n_solved = _extend_chain([chain, *trunk], word, costs)
                    yield word[::-1], *chain.audit(), n_solved

    # The trunk consists of the prefixes shared by adjacent partitions, so its task needs only one row per partition.
    partition_bounds = words.groupBy("slice").agg(
        F.min("word").alias("first"), F.max("word").alias("last")
    )
    partition_bounds = partition_bounds.repartition(1).sortWithinPartitions("slice")
    trunks = map_partitions(
        partition_bounds,
        solve_trunk,
        "slice int, word string, costs binary, edits string",
    )
    combined_df = words.unionByName(trunks, allowMissingColumns=True).repartitionById(
        n_partitions, "slice"
    )
    sorted_df = combined_df.sortWithinPartitions("slice", isnull("edits"), "word")
    return map_partitions(
        sorted_df,
        solve_branches,
        "signature string, cost long, audit string, n_solved long",
    )


def _build_terminal_chain(costs: EditCosts) -> SolutionChain:
    """Build the base case: the node after the last row, where only inserts are possible."""
    cost_to_go, edits = _relax_with_inserts(
        [(0 if state in _ACCEPTING_STATES else inf, KEEP) for state in _STATES], costs
    )
    return SolutionChain("", array("q", cost_to_go), "".join(edits))


def _extend_chain(
    solved_chains: Iterable[SolutionChain], word: str, costs: EditCosts
) -> tuple[SolutionChain, int]:
    """Solve `word` from the chain with the longest common prefix. Return the new chain and the number of new nodes."""
    prefix_len, base_chain = max(
        ((len(commonprefix([chain.word, word])), chain) for chain in solved_chains),
        key=itemgetter(0),
    )
    n_values = (prefix_len + 1) * len(_STATES)
    cost_to_go = base_chain.costs[:n_values]
    edits = [base_chain.edits[:n_values]]
    for symbol in word[prefix_len:]:
        node_costs, node_edits = _solve_node(symbol, cost_to_go[-len(_STATES) :], costs)
        cost_to_go.extend(node_costs)
        edits.extend(node_edits)
    return SolutionChain(word, cost_to_go, "".join(edits)), len(word) - prefix_len


def _solve_node(
    symbol: str, next_costs: Sequence[int], costs: EditCosts
) -> Iterator[tuple]:
    """Compute a node's cost and first edit for each state, given the next node's costs.

    Every option starts with a different edit, so the first edit is enough to break ties.
    """
    best = []
    penalty = costs.truncated * symbol.isupper()
    for state in _STATES:
        options = [(costs.delete + next_costs[state], DELETE)]
        if symbol != UNUSABLE:
            options.append(
                (
                    penalty + costs.rerole + next_costs[_NON_SYSTEM_TRANSITIONS[state]],
                    REROLE,
                )
            )
        if (state, symbol.lower()) in _TRANSITIONS:
            options.append(
                (penalty + next_costs[_TRANSITIONS[state, symbol.lower()]], KEEP)
            )
        best.append(min(options))
    return _relax_with_inserts(best, costs)


def _relax_with_inserts(
    best: list[tuple[float, str]], costs: EditCosts
) -> Iterator[tuple]:
    """Prepend inserts where they improve the solution. Two passes suffice, as further inserts reach no new states."""
    for _ in range(2):
        best = [
            min(
                best[state],
                (costs.insert + best[_NON_SYSTEM_TRANSITIONS[state]][0], INSERT),
            )
            for state in _STATES
        ]
    return zip(*best)
