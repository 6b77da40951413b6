"""Column expressions for object keys. Keys are opaque strings and are never implicitly trimmed or normalized."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    btrim,
    call_function,
    concat,
    concat_ws,
    equal_null,
    exists,
    floor,
    left,
    lit,
    log2,
    lower,
    ltrim,
    md5,
    octet_length,
    pandas_udf,
    regexp_replace,
    replace,
    rlike,
    sequence,
    split,
    startswith,
    substring_index,
    translate,
    try_url_decode,
    when,
)
from pyspark.sql.types import StringType

from bucketframe.functions.styles import (
    ALPHABETS,
    DEFAULT_STYLE,
    PREFIX_LENGTH,
    key_prefix,
)

# Common file system limits for a path segment and for a full path relative to the root, in UTF-8 bytes.
MAX_SEGMENT_BYTES = 255
MAX_PATH_BYTES = 1024

_REPLACEMENT_CHARACTER = "\ufffd"


def skip_reason(key: Column | str) -> Column:
    """Return why a key matches no prefix style, based on its first invalid character, or null if it matches one."""
    invalid_code_point = F.ascii(ltrim(key_prefix(key), lit(ALPHABETS[DEFAULT_STYLE])))
    return (
        when(F.length(key_prefix(key)) < PREFIX_LENGTH, "too_short")
        .when(btrim(key_prefix(key), lit(ALPHABETS[DEFAULT_STYLE])) == "", None)
        .when(invalid_code_point == ord("/"), "slash")
        .when(invalid_code_point == ord(" "), "space")
        .when(invalid_code_point > 0x7F, "non_ascii")
        .otherwise("other")
    )


def last_segment(key: Column | str) -> Column:
    """Return the text after the last slash, or the whole key if it has none."""
    return substring_index(key, "/", -1)


def parent_folder(key: Column | str) -> Column:
    """Return the key up to and including its last slash, or an empty string for a root-level key."""
    return left(key, F.length(key) - F.length(last_segment(key)))


def slash_count(key: Column | str) -> Column:
    """Count the slashes in a key or folder path."""
    return octet_length(key) - octet_length(replace(key, lit("/")))


def folder_at_depth(key: Column | str, depth: Column | str) -> Column:
    """Return the first `depth` segments of a key with a trailing slash, or an empty string at depth zero."""
    prefix = call_function("substring_index", key, lit("/"), depth)
    return when(equal_null(depth, lit(0)), "").otherwise(concat(prefix, lit("/")))


def common_prefix_length(key: Column | str, other_key: Column | str) -> Column:
    """Return the length of the longest common prefix of two keys, using binary search."""
    length = F.length(key)
    highest_bit = floor(log2(length + 1)).cast("int")

    def extend_prefix(acc: Column, bit: Column) -> Column:
        new_len = acc + call_function("shiftleft", lit(1), bit)
        return when(
            (new_len <= length) & startswith(other_key, left(key, new_len)), new_len
        ).otherwise(acc)

    return aggregate(sequence(highest_bit, lit(0), lit(-1)), lit(0), extend_prefix)


def fold_ascii_case(key: Column | str) -> Column:
    """Lowercase the ASCII letters in a key, leaving all other characters unchanged."""
    is_ascii = F.length(key) == octet_length(key)
    return when(is_ascii, lower(key)).otherwise(
        translate(key, ascii_uppercase, ascii_lowercase)
    )


def may_change_under_nfc(key: Column | str) -> Column:
    """Check whether a key could collide with a different key after Unicode NFC normalization.

    NFC leaves ASCII text unchanged, and only three non-ASCII characters normalize to ASCII:
    the Kelvin sign, the Greek question mark and the Greek varia.
    """
    return rlike(key, lit(r"[^\x00-\x7F]|[K;`]"))


def normalize_nfc(key: Column | str) -> Column:
    """Normalize a key to Unicode NFC. Uses a pandas UDF because Spark has no built-in equivalent."""

    def normalize(keys: pd.Series) -> pd.Series:
        return keys.str.normalize("NFC")

    return pandas_udf(normalize, StringType())(key)


def percent_decode(text: Column) -> Column:
    """Decode %XX escapes once as UTF-8, returning null for a malformed escape or invalid UTF-8.

    Spark's decoder follows HTML form encoding: it reads '+' as a space and replaces invalid UTF-8
    with U+FFFD. Plus signs are therefore escaped first, and invalid UTF-8 is detected by decoding
    a copy of the text in which any existing U+FFFD has been masked.
    """
    escaped = replace(text, lit("+"), lit("%2B"))
    masked = regexp_replace(escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_well_formed = ~text.rlike("%(?![0-9A-Fa-f]{2})")
    is_valid_utf8 = ~try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    return when(is_well_formed & is_valid_utf8, try_url_decode(escaped))


def invalid_path_reason(key: Column | str) -> Column:
    """Return why a key is not a valid relative path (`bad_segment` or `too_long`), or null if it is valid."""
    segments = split(key, "/")
    has_bad_segment = exists(
        segments, lambda segment: segment.isin("", ".", "..") | segment.contains("\0")
    )
    has_long_segment = exists(
        segments, lambda segment: octet_length(segment) > MAX_SEGMENT_BYTES
    )
    is_too_long = has_long_segment | (octet_length(key) > MAX_PATH_BYTES)
    return when(has_bad_segment, "bad_segment").when(is_too_long, "too_long")


def deterministic_uuid(*parts: Column | str) -> Column:
    """Derive a UUID in version 4 format from the inputs, so that task retries produce the same value."""
    digest = md5(concat_ws("\n", *parts))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
