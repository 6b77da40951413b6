"""URL filtering by allow/block rules, falling back to boosted trees. No Python code runs on executors."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrays_overlap,
    avg,
    coalesce,
    col,
    count,
    greatest,
    ifnull,
    length,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from bucketframe.llm.boosting import BoostedTrees, fit_boosted_trees
from bucketframe.llm.corpus import uniform
from bucketframe.operators.skew import skew_safe_join
from bucketframe.sources.scratch import materialize

# Keywords found in the host names of gambling, pharmacy, adult, advertising and spam sites.
ABUSE_WORDS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "track",
    "viagra",
    "xxx",
)

FEATURES = (
    "url_length",
    "host_length",
    "host_labels",
    "host_hyphens",
    "path_depth",
    "digit_ratio",
    "url_entropy",
    "host_entropy",
    "n_parameters",
    "suffix_share",
    "suffix_block_rate",
)

# Pseudocount that smooths each suffix's block rate towards the global rate.
SUFFIX_SMOOTHING = 20


class Rule(NamedTuple):
    """An `allow` or `block` rule that matches a host, including its subdomains, and a path prefix."""

    verdict: str
    host: str
    path: str

    def precedence(self) -> tuple[int, int, bool]:
        """Return the rule's sort key. When several rules match a URL, the highest precedence wins."""
        return len(self.host + self.path), len(self.host), self.verdict == "block"


def extract_host(url: Column) -> Column:
    """Extract the text after the first `://` up to `/`, `?`, `#` or the end, lowercasing A-Z; empty without `://`."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?`, `#` or the end; empty without `://`."""
    return _extract_url_part(url, 2)


def label_by_keywords(
    urls: DataFrame, keywords: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Generate weak labels for an unlabelled crawl: `url`, and `label` 1 if a token of its host is a keyword."""
    has_keyword = arrays_overlap(
        split(extract_host(col("url")), "[^a-z]+"),
        lit(list(keywords)).cast("array<string>"),
    )
    return urls.select("url", has_keyword.cast("int").alias("label"))


@dataclass(frozen=True)
class UrlClassifier:
    """A boosted tree model, with the materialized host suffix statistics that supply two of its features."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float

    def judge(
        self, pages: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Classify each (`page_id`, `url`) row, returning `page_id`, `host`, `path`, `rule`, `verdict` and `score`.

        The longest matching rule wins; ties prefer the longer host, then `block`. If no rule matches, a URL is
        blocked when its score is at least `threshold`. A URL that is null or has no `://` gets an empty host
        and path and is scored as usual. Duplicate rows and null ids are preserved.
        """
        scored = _with_features(
            pages.select("page_id", "url"), self.suffixes, self.block_rate
        )
        scored = scored.withColumns(
            {"score": self.trees.probability(), "ruling": _best_matching_rule(rules)}
        )
        verdict = ifnull(
            "ruling.verdict",
            when(col("score") >= threshold, "block").otherwise("allow"),
        )
        return scored.select(
            "page_id", "host", "path", "ruling.rule", verdict.alias("verdict"), "score"
        )


def fit_url_classifier(
    labelled_urls: DataFrame,
    crawl: DataFrame,
    max_examples: int = 200_000,
    seed: int = 0,
) -> UrlClassifier:
    """Fit a classifier on `url` and `label` (1 = block). Suffix frequencies come from the `url`s in `crawl`.

    The trees are trained on at most `max_examples` distinct URLs, sampled by hash; suffix statistics use all rows.
    Null labels are ignored, and conflicting labels resolve to block. If there are no labels, all URLs are allowed.
    """
    labels = labelled_urls.select(
        "url", (col("label").cast("int") > 0).cast("int").alias("label")
    ).dropna(subset="label")
    labels = materialize(
        labels.groupBy("url").agg(F.max("label").alias("label")), "url-labels"
    )
    block_rate = labels.agg(avg("label")).first()[0] or 0.0

    all_urls = crawl.select("url", lit(1).alias("crawled")).unionByName(
        labels, allowMissingColumns=True
    )
    smoothed_block_count = (
        ifnull(F.sum("label"), lit(0)) + SUFFIX_SMOOTHING * block_rate
    )
    suffix_stats = all_urls.groupBy(_host_suffix(extract_host(col("url")))).agg(
        (count("crawled") / max(crawl.count(), 1)).alias("suffix_share"),
        (smoothed_block_count / (count("label") + SUFFIX_SMOOTHING)).alias(
            "suffix_block_rate"
        ),
    )
    suffix_stats = materialize(suffix_stats, "url-suffixes")

    sample = labels.orderBy(uniform("url", seed=seed), "url").limit(max_examples)
    examples = materialize(
        _with_features(sample, suffix_stats, block_rate).select(*FEATURES, "label"),
        "url-examples",
    )
    return UrlClassifier(
        fit_boosted_trees(examples, FEATURES), suffix_stats, block_rate
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(ifnull(url, lit("")), r"://([^/?#]*)([^?#]*)", group)


def _host_suffix(host: Column) -> Column:
    return substring_index(host, ".", -1).alias("suffix")


def _best_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a (`rule`, `verdict`) struct for the highest-precedence matching rule, or null if none matches."""
    host, path = col("host"), col("path")
    cases = []
    for rule in sorted(rules, key=Rule.precedence, reverse=True):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block, not {rule.verdict!r}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        result = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        cases.append(when(is_match, result))
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float
) -> DataFrame:
    url = ifnull("url", lit(""))
    host = col("host")
    path = col("path")
    parsed = df.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).withColumn("suffix", _host_suffix(host))
    features = {
        "url_length": length(url),
        "host_length": length(host),
        "host_labels": regexp_count(host, lit(r"[^.]+")),
        "host_hyphens": regexp_count(host, lit("-")),
        "path_depth": regexp_count(path, lit("[^/]+")),
        "digit_ratio": regexp_count(url, lit("[0-9]")) / greatest(length(url), lit(1)),
        "url_entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": regexp_count(
            regexp_extract(url, r"\A[^?#]*+\?([^#]*)", 1), lit("[^&]+")
        ),
        "suffix_share": ifnull("suffix_share", lit(0.0)),
        "suffix_block_rate": ifnull("suffix_block_rate", lit(float(block_rate))),
    }
    numeric_features = {name: value.cast("double") for name, value in features.items()}
    return skew_safe_join(parsed, suffix_stats, ["suffix"]).withColumns(
        numeric_features
    )


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - probability * log2(probability)

    return aggregate(
        array_distinct(regexp_extract_all(text, lit("(?s)."), 0)),
        lit(0.0),
        add_entropy_term,
    )
