"""Prefix styles: named alphabets that determine which keys are in scope for a job.

A key matches a style when its first two characters are both in the style's alphabet. A style's
prefixes are all two-character strings over that alphabet, so a key matches at most one prefix.
"""

from __future__ import annotations

from itertools import combinations_with_replacement
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    create_map,
    expr,
    get,
    lit,
    lower,
    substring,
    try_element_at,
)

PREFIX_LENGTH = 2
DEFAULT_STYLE = "all"

# Alphabets by style, from smallest to largest. Character order determines the prefix IDs.
# The special characters are the punctuation that object stores accept in any key.
SPECIAL_CHARACTERS = "!-_.*'()"
LETTERS = ascii_lowercase + ascii_uppercase
ALPHABETS = {
    "numeric": digits,
    "hex": digits + "abcdef",
    "letters": LETTERS,
    "nonnumeric": LETTERS + SPECIAL_CHARACTERS,
    "alphanumerics": digits + LETTERS,
    "all": digits + LETTERS + SPECIAL_CHARACTERS,
}


def get_alphabet(style: str) -> str:
    """Return the alphabet for a case-insensitive style name."""
    try:
        return ALPHABETS[style.lower()]
    except KeyError:
        raise ValueError(
            f"unknown prefix style {style!r}; use one of {', '.join(ALPHABETS)}"
        ) from None


def count_prefixes(style: str, length: int = PREFIX_LENGTH) -> int:
    """Return the number of prefixes of the given length for a style."""
    if length < 1:
        raise ValueError(f"a prefix needs at least one character, not {length}")
    return len(get_alphabet(style)) ** length


def normalize_style_name(style_col: Column | str) -> Column:
    """Lowercase a column of style names, replacing nulls with the default style."""
    return lower(coalesce(style_col, lit(DEFAULT_STYLE)))


def style_alphabet(style_col: Column | str) -> Column:
    """Look up the alphabet for a column of style names, returning null for unknown styles."""
    alphabet_map = create_map(
        *(lit(text) for entry in ALPHABETS.items() for text in entry)
    )
    return try_element_at(alphabet_map, normalize_style_name(style_col))


def key_prefix(key: Column | str = "object_key", length: int = PREFIX_LENGTH) -> Column:
    """Return the first `length` characters of a key, or the whole key if it is shorter."""
    return substring(key, 1, length)


def has_prefix_in_alphabet(
    alphabet: Column | str,
    key: Column | str = "object_key",
    length: int = PREFIX_LENGTH,
) -> Column:
    """Check whether a key starts with `length` characters that are all in the alphabet column."""
    prefix = key_prefix(key, length)
    return (F.length(prefix) == length) & (btrim(prefix, alphabet) == "")


def is_in_scope(
    style: str | None, key: Column | str = "object_key", length: int = PREFIX_LENGTH
) -> Column:
    """Check whether a key matches a style. If `style` is `None`, every key matches."""
    return (
        lit(True)
        if style is None
        else has_prefix_in_alphabet(lit(get_alphabet(style)), key, length)
    )


def prefix_from_id(
    alphabet: Column, prefix_id: Column, length: int = PREFIX_LENGTH
) -> Column:
    """Convert a prefix ID to its prefix. The first character varies fastest: 00, 10, 20 and so on."""
    base = F.length(alphabet)
    characters = []
    for _ in range(length):
        characters.append(substring(alphabet, (prefix_id % base + 1).cast("int"), 1))
        prefix_id = call_function("div", prefix_id, base)
    return concat(*characters)


def key_class(key: Column | str = "object_key") -> Column:
    """Return a bitmask of the styles a key matches. Every sync treats keys with the same bitmask identically."""
    masks_by_code = [
        sum(
            1 << bit
            for bit, alphabet in enumerate(ALPHABETS.values())
            if chr(code) in alphabet
        )
        for code in range(128)
    ]
    lookup = expr(f"array{tuple(masks_by_code)}")
    first_mask, second_mask = (
        get(lookup, F.ascii(substring(key, position, 1))) for position in (1, 2)
    )
    return coalesce(first_mask.bitwiseAND(second_mask), lit(0))


def get_representative_prefixes() -> list[str]:
    """Return one example prefix for each key class that matches at least one style."""
    prefix_by_class = {}
    for pair in combinations_with_replacement(ALPHABETS[DEFAULT_STYLE], PREFIX_LENGTH):
        style_matches = tuple(
            set(pair).issubset(alphabet) for alphabet in ALPHABETS.values()
        )
        prefix_by_class.setdefault(style_matches, "".join(pair))
    return list(prefix_by_class.values())
