"""PII detection with regex rules and bootstrapped context patterns. No Python runs on executors.

Identifiers validated by the rules are the seeds, and their surrounding tokens are context patterns. Patterns
and identifiers form a bipartite graph whose two sides are scored alternately, as in Espresso (Pantel and
Pennacchiotti, 2006). A pattern that mostly occurs with known identifiers of one kind propagates that kind
to the unlabelled identifiers it occurs with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    format_string,
    ifnull,
    inline,
    left,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
    xxhash64,
)

from bucketframe.llm.corpus import deduplicate_by_key, deduplicate_texts
from bucketframe.llm.joins import bloom_left_join
from bucketframe.llm.spans import previous_span_end, assign_run_ids
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize, materialize_with_metrics

# Lookbehinds and possessive quantifiers don't change the matches; they keep time linear and avoid deep recursion.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# A candidate identifier is a token containing a digit or an at sign, plus any digit groups that follow it.
_SIGNAL_PATTERN = r"(?:[0-9@]|\[at\])"
_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9@_%+()\[\]]"
_SEPARATOR_PATTERN = r"[./:-]"
CANDIDATE_PATTERN = (
    rf"(?<!{_TOKEN_CHAR_PATTERN})(?<!{_TOKEN_CHAR_PATTERN}{_SEPARATOR_PATTERN})(?=(?:(?!{_SIGNAL_PATTERN}){_TOKEN_CHAR_PATTERN}|{_SEPARATOR_PATTERN}(?={_TOKEN_CHAR_PATTERN}))*+{_SIGNAL_PATTERN})"
    rf"{_TOKEN_CHAR_PATTERN}++(?:{_SEPARATOR_PATTERN}{_TOKEN_CHAR_PATTERN}++|(?<=[0-9)])\x20(?=\(?[0-9]){_TOKEN_CHAR_PATTERN}++)*+"
)

# Additive smoothing: a pattern is scored as if it had also occurred with this many unlabelled identifiers.
CONFIDENCE_SMOOTHING = 2


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    shortest_candidate: int = 6,
    context_chars: int = 64,
) -> DataFrame:
    """Detect PII spans in a DataFrame with `doc_id` and `text` columns.

    Returns one row per span: `doc_id`, `kind`, `start`, `end`, `by_rule`, `confidence`. Offsets are in code
    points. Rule matches are leftmost and non-overlapping within each kind. Those that fail validation are
    dropped, and the rest are always returned with confidence 1. Bootstrapping then adds candidates that
    overlap no valid rule match, iterating until convergence. `seeds` (`kind`, `value`) can supply additional
    known identifiers, including ones of new kinds.

    A candidate is a token with a digit or an at sign and at least `shortest_candidate` characters, which
    excludes years and counts. Its context patterns come from the tokens within `context_chars` on either side.

    Texts are never truncated, null texts are treated as empty, and empty input returns no rows.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Repeated identifiers count once when scoring, and ties between kinds resolve to the last kind
    in alphabetical order.
    """
    mentions = materialize(
        _extract_mentions(deduplicate_texts(docs), shortest_candidate, context_chars),
        "mentions",
    )
    rule_matches = mentions.where(col("kind").isNotNull())
    candidates = mentions.where(col("kind").isNull())

    all_seeds = rule_matches.select("kind", "instance")
    if seeds is not None:
        all_seeds = all_seeds.unionByName(
            seeds.select("kind", "value")
            .dropna()
            .select("kind", _hash_identifier().alias("instance"))
        )
    edges = mentions.select("instance", explode("patterns").alias("pattern")).distinct()
    scores = _bootstrap_instances(
        edges, all_seeds.distinct().withColumn("confidence", lit(1.0)), min_confidence
    )

    bootstrapped = skew_safe_join(
        candidates.drop("kind"), scores, ["instance"], "inner"
    ).withColumn("by_rule", lit(False))
    pii_spans = rule_matches.withColumns(
        {"confidence": lit(1.0), "by_rule": lit(True)}
    ).unionByName(bootstrapped)
    return pii_spans.select("doc_id", "kind", "start", "end", "by_rule", "confidence")


def redact(docs: DataFrame, pii_spans: DataFrame) -> DataFrame:
    """Replace each span from `find_personal_data` with a placeholder such as `[EMAIL]`.

    Overlapping spans are merged and take the kind of the first span. All other text and columns are unchanged,
    including null texts. Rows with a null id are dropped, and duplicate ids keep the maximum text.
    Texts with spans are split into character arrays, which needs about 20 bytes of task memory per character.
    """
    runs = assign_run_ids(
        pii_spans.select("doc_id", "start", "end", "kind"), join_touching=False
    ).groupBy("doc_id", "run")
    merged = runs.agg(
        F.min(struct("start", "kind")).alias("first"), F.max("end").alias("end")
    )
    span = struct(
        col("first.start").alias("start"), "end", col("first.kind").alias("kind")
    )
    doc_spans = materialize(
        merged.groupBy("doc_id").agg(sort_array(collect_list(span)).alias("spans")),
        "redactions",
    )

    docs = deduplicate_by_key(docs)
    joined = bloom_left_join(docs.select("doc_id", struct("*").alias("row")), doc_spans)
    # Slicing a character array is linear in the slice length, whereas `substring` would rescan the text.
    spans, chars = col("spans"), col("chars")
    with_chars = joined.withColumn(
        "chars",
        when(spans.isNotNull(), regexp_extract_all("row.text", lit("(?s)."), 0)),
    )

    def slice_text(start: Column, end: Column) -> Column:
        return array_join(
            F.slice(chars, (start + 1).cast("int"), (end - start).cast("int")), ""
        )

    def redact_segment(span: Column, index: Column) -> Column:
        return format_string(
            "%s[%s]",
            slice_text(previous_span_end(spans, index), span["start"]),
            upper(span["kind"]),
        )

    suffix = slice_text(previous_span_end(spans, size(spans)), size(chars))
    redacted = concat(array_join(transform(spans, redact_segment), ""), suffix)
    return with_chars.select(
        col("row").withField("text", ifnull(redacted, "row.text")).alias("row")
    ).select("row.*")


def _extract_mentions(
    texts: DataFrame, shortest_candidate: int, context_chars: int
) -> DataFrame:
    """Return valid rule matches with their `kind`, plus candidates that overlap none of them with a null `kind`."""

    def extract_matches(kind: str | None, regex: str) -> Column:
        values = regexp_extract_all("text", lit(regex), 0)
        gaps = split("text", regex)
        return struct(
            lit(kind).cast("string").alias("kind"),
            values.alias("value"),
            gaps.alias("before"),
        )

    extractions = array(
        *(
            extract_matches(kind, regex)
            for kind, regex in [*PII_PATTERNS.items(), (None, CANDIDATE_PATTERN)]
        )
    )
    matches_by_kind = texts.where(col("text").rlike(_SIGNAL_PATTERN)).select(
        "doc_id", inline(extractions)
    )
    match_contexts = arrays_zip(
        "value", "before", F.slice("before", 2, size("before")).alias("after")
    )
    matches = matches_by_kind.select(
        "doc_id", "kind", posexplode(match_contexts).alias("ordinal", "piece")
    )
    matches = matches.select("doc_id", "kind", "ordinal", "piece.*").where(
        col("value").isNotNull()
    )

    is_valid = when(
        col("kind").isNull(), length("value") >= shortest_candidate
    ).otherwise(_is_valid_match())
    match_features = matches.select(
        "doc_id",
        "kind",
        "ordinal",
        length("value").alias("length"),
        (length("before") + length("value")).alias("step"),
        _hash_identifier().alias("instance"),
        when(is_valid, _hash_context_patterns(context_chars)).alias("patterns"),
    )
    # A match's end offset is the running sum of gap and match lengths, up to and including that match.
    offset_window = (
        Window.partitionBy("doc_id", "kind")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    spans = match_features.repartition("doc_id").withColumn(
        "end", F.sum("step").over(offset_window)
    )
    spans = spans.where(col("patterns").isNotNull()).withColumn(
        "start", col("end") - col("length")
    )

    is_rule_match = col("kind").isNotNull()
    doc_window = Window.partitionBy("doc_id").rangeBetween(Window.unboundedPreceding, 0)
    prev_end = F.max(when(is_rule_match, col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(when(is_rule_match, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps = ifnull((prev_end > col("start")) | (next_start < col("end")), lit(False))
    mentions = spans.withColumn("overlaps", overlaps).where(
        is_rule_match | ~col("overlaps")
    )
    return mentions.select("doc_id", "kind", "start", "end", "instance", "patterns")


def _hash_identifier() -> Column:
    """Hash the lowercased identifier so that no materialized table stores it in plaintext."""
    return xxhash64(lower("value"))


def _is_valid_match() -> Column:
    value, kind = col("value"), col("kind")
    digits = regexp_replace(value, "[^0-9]+", "")
    weighted_digits = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    passes_luhn = (
        aggregate(
            weighted_digits,
            lit(0),
            lambda acc, n: acc + when(n > 9, n - 9).otherwise(n),
        )
        % 10
        == 0
    )
    octet_regex = r"\A0*+(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"
    return (
        when(
            kind == "ip",
            forall(split(value, r"\."), lambda octet: octet.rlike(octet_regex)),
        )
        .when(
            kind == "card",
            when(length(digits).between(16, 19), passes_luhn).otherwise(False),
        )
        .when(kind == "phone", length(digits).between(8, 15))
        .otherwise(True)
    )


def _hash_context_patterns(context_chars: int) -> Column:
    """Hash a mention's context patterns: the previous token, the previous two, and the token on each side."""

    def extract_tokens(context: Column, regex: str) -> Column:
        return regexp_extract(regexp_replace(lower(context), "[0-9]+", "0"), regex, 1)

    before = right("before", lit(context_chars))
    after = left("after", lit(context_chars))
    prev_token = extract_tokens(before, r"(\S+)\s*\z")
    prev_bigram = extract_tokens(before, r"(\S+\s+\S+)\s*\z")
    next_token = extract_tokens(after, r"\A\s*(\S+)")
    contexts = array(
        when(prev_token != "", xxhash64(lit("before"), prev_token)),
        when(prev_bigram != "", xxhash64(lit("two before"), prev_bigram)),
        when(
            (prev_token != "") & (next_token != ""),
            xxhash64(lit("around"), prev_token, next_token),
        ),
    )
    return array_compact(contexts)


def _bootstrap_instances(
    edges: DataFrame, seeds: DataFrame, min_confidence: float
) -> DataFrame:
    """Return the `kind` and `confidence` of every `instance` that is a seed or occurs with a reliable pattern.

    Scores are never updated once assigned, so an iteration that adds no instances has reached a fixed point.
    """

    def select_top_scores(scored: DataFrame) -> tuple[DataFrame, int]:
        top = scored.groupBy("instance").agg(
            F.max(struct("confidence", "kind")).alias("top")
        )
        materialized, metrics = materialize_with_metrics(
            top.select("instance", "top.*"), "instances", n=count("*")
        )
        return materialized, metrics["n"]

    edges = materialize(
        skew_safe_join(edges, edges.groupBy("pattern").count(), ["pattern"], "inner"),
        "pattern-graph",
    )
    # Prune patterns with too few instances to reach the threshold even if all of them are seeds.
    edges = edges.where(
        col("count") >= min_confidence * (col("count") + CONFIDENCE_SMOOTHING)
    )
    scores, n_known = select_top_scores(seeds)
    while True:
        # Decimal sums are order-independent, so the threshold comparison is deterministic across reruns.
        support = F.sum(col("confidence").cast("decimal(12, 9)")).cast("double")
        patterns = skew_safe_join(edges, scores, ["instance"], "inner").groupBy(
            "pattern", "kind", "count"
        )
        pattern_scores = patterns.agg(
            (support / (col("count") + CONFIDENCE_SMOOTHING)).alias("confidence")
        ).drop("count")
        propagated = skew_safe_join(
            edges,
            pattern_scores.where(col("confidence") >= min_confidence),
            ["pattern"],
            "inner",
        )
        new_scores = skew_safe_join(
            propagated.select(*scores.columns), scores, ["instance"], "left_anti"
        )
        n_before = n_known
        scores, n_known = select_top_scores(scores.unionByName(new_scores))
        if n_known == n_before:
            return scores
