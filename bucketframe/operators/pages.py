"""Parse raw paginated listing responses and check that their pagination is complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    equal_null,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    split,
    struct,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from bucketframe.functions.keys import percent_decode
from bucketframe.operators.skew import split_by_group_size
from bucketframe.sources.scratch import materialize, materialize_with_metrics

HTTP_OK = 200

# Entry schemas vary by provider and values may have any type, so each entry is parsed as a variant.
PAYLOAD_SCHEMA = "struct<entries: array<variant>, seal: string>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Listings with at most this many pages are traversed with array functions in a single row. That is
# quadratic in the page count, and breaks even with the join-based traversal at about this size.
MAX_PAGES_PER_ARRAY = 100

_PAGES_TYPE = "array<struct<marker: string, next_marker: string>>"


def parse_page_entries(pages: DataFrame) -> DataFrame:
    """Return one row per entry with its decoded `object_key`, and one per fetch without an entries array.

    `problem` is null for valid entries. Otherwise it gives the reason the row is invalid, and
    `raw_text` holds the entry or payload.
    """
    entries = _parse_entries_array(when(col("http_status") == HTTP_OK, col("payload")))
    parsed = pages.withColumn("entries", entries).withColumn(
        "unreadable", isnull("entries")
    )
    # Drop payloads before the explode unless they are needed for error reporting.
    exploded = parsed.select(
        "listing_id",
        "bucket_name",
        "marker",
        "fetched_at",
        "http_status",
        "unreadable",
        when(col("unreadable"), col("payload")).alias("payload"),
        posexplode_outer("entries").alias("position", "entry"),
    ).where("unreadable OR position IS NOT NULL")

    # In a URI, the key follows the scheme, host and bucket, so it starts after the fourth slash.
    encoded_key = get(split(_typed_field("uri", "STRING"), "/", 5), 4)
    extracted = exploded.withColumns(
        {"plain_key": _typed_field("key", "STRING"), "encoded_key": encoded_key}
    )
    decoded = extracted.withColumn(
        "object_key", coalesce("plain_key", percent_decode(col("encoded_key")))
    )
    error_reason = (
        when(~equal_null("http_status", lit(HTTP_OK)), "failed_fetch")
        .when(col("unreadable"), "bad_payload")
        .when(isnull("plain_key") & isnull("encoded_key"), "no_key")
        .when(isnull("object_key"), "bad_encoding")
        .when(col("object_key") == "", "empty_key")
    )
    return decoded.withColumn("problem", error_reason).select(
        "listing_id",
        "bucket_name",
        "marker",
        "fetched_at",
        "object_key",
        _typed_field("size", "BIGINT").alias("size_bytes"),
        "problem",
        when(isnotnull("problem"), coalesce("payload", to_json("entry"))).alias(
            "raw_text"
        ),
    )


def manifest_from_entries(entries: DataFrame) -> DataFrame:
    """Deduplicate the valid rows from `parse_page_entries` by object, keeping the largest size."""
    valid_entries = entries.where("problem IS NULL")
    return valid_entries.groupBy("bucket_name", "object_key").agg(
        F.max("size_bytes").alias("size_bytes")
    )


def _parse_entries_array(payload: Column) -> Column:
    """Return the payload's entries if it is exactly one JSON object, otherwise null.

    Spark stops parsing after the first value and ignores trailing text. To detect it, the payload
    is wrapped in an array whose second element is a sentinel (`seal`) derived from the payload's
    hash. The sentinel is only parsed in that position if there is no trailing content.
    """
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(lit("["), payload, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(wrapped, f"array<{PAYLOAD_SCHEMA}>", STRICT_JSON_OPTIONS)
    return when(get(parsed, 1).seal == sentinel, get(parsed, 0).entries)


def _typed_field(name: str, json_type: str) -> Column:
    """Return an entry field if it has the given type, otherwise null. A plain cast would coerce numbers to keys."""
    has_type = (
        schema_of_variant(try_variant_get("entry", f"$.{name}", "variant")) == json_type
    )
    return when(has_type, try_variant_get("entry", f"$.{name}", json_type))


def trace_page_chains(
    fetches: DataFrame, max_array_size: int = MAX_PAGES_PER_ARRAY
) -> DataFrame:
    """Follow each listing's pagination markers from its first page and classify the outcome.

    `outcome` is `complete`, `broken` (with the `resume_marker` to request next), `loop` or
    `no_first_page`. Short listings are traversed in a single pass and long ones by iterative self-joins.
    """
    latest_success = F.max(
        when(col("http_status") == HTTP_OK, struct("fetched_at", "next_marker"))
    )
    requested_pages = materialize(
        fetches.groupBy("listing_id", "marker").agg(latest_success.alias("latest")),
        "pages",
    )
    pages = requested_pages.where("latest IS NOT NULL").select(
        "listing_id", "marker", "latest.next_marker"
    )
    small_groups, large_groups = split_by_group_size(
        pages, "listing_id", max_array_size
    )
    traversals = (
        _traverse_with_arrays(small_groups)
        if large_groups is None
        else _traverse_with_arrays(small_groups).unionByName(
            _traverse_with_joins(large_groups)
        )
    )

    outcome = (
        when(col("n_pages") == 0, "no_first_page")
        .when(col("ended"), "complete")
        .when(isnotnull("resume_marker"), "broken")
        .otherwise("loop")
    )
    listings = requested_pages.groupBy("listing_id").agg(
        count("latest").alias("n_fetched")
    )
    return (
        listings.join(traversals, "listing_id", "left")
        .fillna({"n_pages": 0})
        .select(
            "listing_id",
            outcome.alias("outcome"),
            "n_pages",
            (col("n_fetched") - col("n_pages")).alias("n_stray"),
            "resume_marker",
        )
    )


def _traverse_with_arrays(pages: DataFrame) -> DataFrame:
    """Return, per listing, the `n_pages` reached, whether the chain `ended`, and the missing page's `resume_marker`."""

    def find_page(page_array: Column | str, marker: Column) -> Column:
        return get(F.filter(page_array, lambda page: page.marker.eqNullSafe(marker)), 0)

    def advance(state: Column, _: Column) -> Column:
        """Advance to the next page unless it is missing or already visited. The first page has a null marker."""
        page = find_page("pages", state.wanted)
        next_state = struct(
            array_append(state.visited, page).alias("visited"),
            page.next_marker.alias("wanted"),
        )
        return when(
            page.isNull() | find_page(state.visited, state.wanted).isNotNull(), state
        ).otherwise(next_state)

    listings = pages.groupBy("listing_id").agg(
        collect_list(struct("marker", "next_marker")).alias("pages")
    )
    initial_state = struct(
        array().cast(_PAGES_TYPE).alias("visited"),
        lit(None).cast("string").alias("wanted"),
    )
    traversed = listings.withColumn("walk", aggregate("pages", initial_state, advance))
    next_marker = col("walk.wanted")
    return traversed.select(
        "listing_id",
        size("walk.visited").cast("long").alias("n_pages"),
        next_marker.isNull().alias("ended"),
        when(find_page("pages", next_marker).isNull(), next_marker).alias(
            "resume_marker"
        ),
    )


def _traverse_with_joins(pages: DataFrame) -> DataFrame:
    """Compute the same result as `_traverse_with_arrays` using pointer doubling.

    Each page points to the page a fixed number of steps ahead, and that distance doubles on every
    iteration. The targets of visited pages are marked as visited until an iteration finds no new ones.
    """
    state = pages.withColumns(
        {"ahead": col("next_marker"), "visited": isnull("marker")}
    )
    n_visited = None
    while True:
        pointers = state.where("marker IS NOT NULL").selectExpr(
            "listing_id", "marker AS ahead", "ahead AS further"
        )
        reached = (
            state.where("visited")
            .selectExpr("listing_id", "ahead AS marker", "true AS marked")
            .distinct()
        )
        next_state = (
            state.join(pointers, ["listing_id", "ahead"], "left")
            .join(reached, ["listing_id", "marker"], "left")
            .selectExpr(
                "listing_id",
                "marker",
                "next_marker",
                "further AS ahead",
                "visited OR marked IS NOT NULL AS visited",
            )
        )
        state, metrics = materialize_with_metrics(
            next_state, "walk", n_visited=count_if("visited")
        )
        if metrics["n_visited"] == n_visited:
            break
        n_visited = metrics["n_visited"]

    fetched_markers = state.selectExpr(
        "listing_id", "marker AS next_marker", "true AS present"
    )
    visited = state.where("visited").join(
        fetched_markers, ["listing_id", "next_marker"], "left"
    )
    return visited.groupBy("listing_id").agg(
        count("*").alias("n_pages"),
        bool_or(isnull("next_marker")).alias("ended"),
        F.max(when(isnull("present"), col("next_marker"))).alias("resume_marker"),
    )
