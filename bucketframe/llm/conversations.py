"""Detect defects in logged conversations and repair their structure with minimum-cost edits.

A well-formed conversation has an optional system message followed by alternating user and assistant turns,
ending with the assistant. Rows are grouped into bounded-size chunks, so the text of a very large conversation
is distributed across many tasks. Only its signature and audit string, about one byte per row, are single values.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrays_zip,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    flatten,
    get,
    ifnull,
    inline,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    right,
    rtrim,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from bucketframe.functions.numbers import floor_div
from bucketframe.llm.corpus import text_or_empty
from bucketframe.llm.edit_automaton import (
    DELETE,
    INSERT,
    KEEP,
    OTHER_ROLE,
    ROLE_SYMBOLS,
    UNUSABLE,
    EditCosts,
    find_min_cost_edits,
)
from bucketframe.llm.ranks import with_row_number
from bucketframe.llm.tasks import map_partitions
from bucketframe.operators.skew import skew_safe_join, split_by_group_size
from bucketframe.sources.scratch import materialize

DEFECT_TYPES = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
WHITESPACE = " \t\n\v\f\r"
SENTENCE_TERMINATORS = (".", "!", "?")

_CHUNK_KEYS = ["conv_id", "whole", "piece"]
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"

# Matches the edits for one row: any preceding inserts, the row's own edit, and any inserts at the end of the audit.
_ROW_EDITS_PATTERN = rf"{INSERT}*+[^{INSERT}](?:{INSERT}++\z)?+"


@dataclass(frozen=True)
class RepairResult:
    """Result of `repair_conversations`: the `report` and the chunks of repaired messages (`pieces`)."""

    report: DataFrame
    pieces: DataFrame

    def messages(self) -> DataFrame:
        """Return `conv_id`, `turn` (renumbered from 0), `role`, `text` and the `edit` that produced each message."""
        return self.pieces.select("conv_id", inline("messages"))

    def transcript_digests(self) -> DataFrame:
        """Return the report with `repaired_sha256`, the digest of the newline-joined `role:text` lines.

        SHA-256 cannot be parallelized, so the chunks of a long conversation are hashed incrementally in order.
        """

        def hash_chunks(chunks: Iterator[tuple]) -> Iterator[tuple]:
            for conv_id, conv_chunks in groupby(chunks, key=itemgetter(0)):
                hasher = sha256()
                for index, (_, lines) in enumerate(conv_chunks):
                    hasher.update(b"\n" + lines if index else lines)
                yield conv_id, hasher.hexdigest()

        lines = transform(
            "messages", lambda message: concat_ws(":", message["role"], message["text"])
        )
        chunks = self.pieces.select(
            *_CHUNK_KEYS, array_join(lines, "\n").cast("binary").alias("lines")
        )
        multi_chunk_df = chunks.where("NOT whole AND length(lines) > 0").repartition(
            "conv_id"
        )
        multi_chunk_df = multi_chunk_df.sortWithinPartitions("conv_id", "piece").select(
            "conv_id", "lines"
        )
        digests = map_partitions(
            multi_chunk_df, hash_chunks, "conv_id long, repaired_sha256 string"
        )
        digests = digests.union(
            chunks.where("whole").select("conv_id", sha2("lines", 256))
        )
        return self.report.join(digests, "conv_id", "left").fillna(
            sha256().hexdigest(), "repaired_sha256"
        )


def repair_conversations(
    turns: DataFrame,
    expected_ids: DataFrame | None = None,
    costs: EditCosts = EditCosts(),
    chunk_size: int = 256,
) -> RepairResult:
    """Repair conversations given as `conv_id`, `turn`, `role`, `text`. The report has one row per conversation:

    * `gaps`: the number of missing turn numbers (null if the count overflows a long);
    * `blank`, `duplicate` and `truncated`: the number of rows that are whitespace-only, repeat the role and
      text of an earlier row, or lack a sentence terminator. Each row counts only toward its first defect;
    * `illegal`: the number of invalid role transitions between adjacent rows, based on the role initials;
    * `cost` and `audit`: the minimum-cost edit sequence, made up of Delete, Insert (an empty message), Keep
      and Rerole (to user or assistant). Blank and duplicate rows are always deleted. Ties are broken by the
      lexicographically smallest audit.

    Rows are ordered by turn (nulls first), then by role and text; identical rows are all counted. A null role
    or text is treated as empty, and texts are compared in full regardless of length. Rows with a null `conv_id`
    are dropped, and extra columns are ignored. IDs in `expected_ids` that have no rows are still reported, with
    zero counts and no edits; otherwise empty input gives empty results. `chunk_size` does not affect the results.
    """
    role = ifnull(col("role").cast("string"), lit("")).alias("role")
    df = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        role,
        text_or_empty().alias("text"),
    )
    df = df.where("conv_id IS NOT NULL")
    chunks = _split_into_chunks(df, chunk_size)

    defects = materialize(
        _summarize_defects(chunks).join(_count_turn_gaps(df), "conv_id"),
        "conversation-faults",
    )
    audits = find_min_cost_edits(defects, costs).drop("n_solved")
    report = skew_safe_join(defects, audits, ["signature"], "inner")
    report = materialize(
        report.select("conv_id", "gaps", *DEFECT_TYPES, "illegal", "cost", "audit"),
        "conversation-audits",
    )

    repaired = chunks.join(
        _split_edits_by_chunk(report, chunk_size), _CHUNK_KEYS
    ).select(*_CHUNK_KEYS, _apply_edits().alias("messages"))
    if expected_ids is not None:
        missing_ids = (
            expected_ids.select(col("conv_id").cast("long"))
            .dropna()
            .distinct()
            .join(report, "conv_id", "left_anti")
        )
        defaults = {name: lit(0) for name in report.columns[1:]} | {"audit": lit("")}
        report = report.unionByName(missing_ids.withColumns(defaults))
    return RepairResult(report, repaired)


def _split_into_chunks(df: DataFrame, chunk_size: int) -> DataFrame:
    """Group turns into chunks with a sorted `rows` array. Single-chunk conversations are flagged as `whole`.

    In multi-chunk conversations, a row is flagged as `seen` if an earlier row has the same role and text.
    """
    short_df, long_df = split_by_group_size(df, "conv_id", chunk_size)
    chunked_df = short_df.withColumns(
        {"whole": lit(True), "piece": lit(0).cast("long"), "seen": lit(False)}
    )
    if long_df is not None:
        long_df = with_row_number(
            long_df, ["conv_id"], ["turn", "role", "text"], "place"
        ).withColumn("digest", sha2("text", 256))
        message_keys = ["conv_id", "role", "digest"]
        long_df = skew_safe_join(
            long_df,
            long_df.groupBy(*message_keys).agg(F.min("place").alias("first")),
            message_keys,
            "inner",
        )
        chunk_index = floor_div(col("place"), chunk_size)
        is_duplicate = col("place") > col("first")
        long_df = long_df.withColumns(
            {"piece": chunk_index, "seen": is_duplicate}
        ).select(*df.columns, "piece", "seen")
        chunked_df = chunked_df.unionByName(
            materialize(long_df, "long-conversations").withColumn("whole", lit(False))
        )
    sorted_rows = sort_array(collect_list(struct("turn", "role", "text", "seen")))
    return chunked_df.groupBy(*_CHUNK_KEYS).agg(sorted_rows.alias("rows"))


def _count_turn_gaps(df: DataFrame) -> DataFrame:
    n_missing = (
        F.max("turn").cast("decimal(20, 0)")
        - F.min("turn")
        + 1
        - count_distinct("turn")
    )
    return df.groupBy("conv_id").agg(
        ifnull(n_missing, lit(0)).try_cast("long").alias("gaps")
    )


def _summarize_defects(chunks: DataFrame) -> DataFrame:
    """Return the defect counts and `signature` of each conversation."""

    def classify_row(row: Column, index: Column) -> Column:
        last_char = right(rtrim(row["text"], lit(WHITESPACE)), lit(1))
        is_duplicate = row["seen"] | (
            array_position("messages", get("messages", index)) <= index
        )
        defect = (
            when(last_char == "", BLANK)
            .when(is_duplicate, DUPLICATE)
            .when(~last_char.isin(*SENTENCE_TERMINATORS), TRUNCATED)
        )
        initial = left(row["role"], lit(1))
        initial = when(initial.isin(*ROLE_SYMBOLS), initial).otherwise(OTHER_ROLE)
        return struct(defect.alias("fault"), initial.alias("initial"))

    def to_symbol(row: Column) -> Column:
        role_symbol = when(row["fault"].isNull(), row["initial"]).when(
            row["fault"] == TRUNCATED, upper(row["initial"])
        )
        return role_symbol.otherwise(UNUSABLE)

    def count_defects(defect: str) -> Column:
        return F.sum(size(F.filter("rows", lambda row: row["fault"] == defect))).alias(
            defect
        )

    classified = chunks.withColumn("messages", arrays_zip("rows.role", "rows.text"))
    classified = classified.select(
        "conv_id", "piece", transform("rows", classify_row).alias("rows")
    )
    initials = array_join("rows.initial", "")
    symbols = array_join(transform("rows", to_symbol), "")
    parts = sort_array(
        collect_list(
            struct("piece", initials.alias("initials"), symbols.alias("symbols"))
        )
    )
    aggregated = classified.groupBy("conv_id").agg(
        *map(count_defects, DEFECT_TYPES), parts.alias("parts")
    )

    initials = array_join("parts.initials", "")
    signature = array_join("parts.symbols", "")
    n_illegal = (
        length(initials) - 1 - regexp_count(initials, lit(_VALID_TRANSITION_PATTERN))
    ).cast("long")
    return aggregated.select(
        "conv_id",
        *DEFECT_TYPES,
        n_illegal.alias("illegal"),
        signature.alias("signature"),
    )


def _split_edits_by_chunk(report: DataFrame, chunk_size: int) -> DataFrame:
    """Return each chunk's `edits`, its first output turn number (`first_turn`) and the conversation's `n_turns`."""

    def count_turns(edits_col: str) -> Column:
        return length(replace(edits_col, lit(DELETE)))

    parts = regexp_extract_all(
        "audit", lit(f"(?:{_ROW_EDITS_PATTERN}){{1,{chunk_size}}}+"), 0
    )
    split_audits = report.select(
        "conv_id", count_turns("audit").alias("n_turns"), parts.alias("parts")
    )
    split_audits = split_audits.withColumn("whole", size("parts") == 1)
    chunk_edits = split_audits.select(
        "conv_id", "n_turns", "whole", posexplode("parts").alias("piece", "edits")
    )
    running_window = (
        Window.partitionBy("conv_id")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    first_turn = F.sum(count_turns("edits")).over(running_window) - count_turns("edits")
    return chunk_edits.withColumns(
        {"first_turn": first_turn, "piece": col("piece").cast("long")}
    )


def _apply_edits() -> Column:
    """Apply a chunk's edits to its rows and return the array of repaired messages."""

    def expand_row_edits(row: Column, edits: Column) -> Column:
        non_delete_edits = regexp_extract_all(edits, lit(f"[^{DELETE}]"), 0)
        return transform(non_delete_edits, lambda edit: row.withField("edit", edit))

    def build_message(row: Column, index: Column) -> Column:
        turn = col("first_turn") + index
        # The last turn is always the assistant's, so the expected role follows from the distance to the end.
        expected_role = when((col("n_turns") - turn) % 2 == 0, "user").otherwise(
            "assistant"
        )
        return struct(
            turn.alias("turn"),
            when(row["edit"] == KEEP, row["role"])
            .otherwise(expected_role)
            .alias("role"),
            when(row["edit"] == INSERT, "").otherwise(row["text"]).alias("text"),
            row["edit"].alias("edit"),
        )

    edits_by_row = regexp_extract_all("edits", lit(_ROW_EDITS_PATTERN), 0)
    return transform(
        flatten(zip_with("rows", edits_by_row, expand_row_edits)), build_message
    )
