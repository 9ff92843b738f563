"""String functions for trimming, matching, empty-value handling and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    coalesce,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    rlike,
    transform,
)

# All Unicode whitespace characters. Spark's built-in trim only strips the ASCII space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

BYTE_ORDER_MARK = "\ufeff"


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def matches(text: Column | str, pattern: str) -> Column:
    """Return whether the entire string matches a regex."""
    return rlike(text, lit(rf"\A(?:{pattern})\z"))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Return the first capture group if the regex matches the entire string, otherwise null."""
    return get(regexp_extract_all(text, lit(rf"\A(?:{pattern})\z"), 1), 0)


def folded(text: Column | str) -> Column:
    """Trim and lowercase a string to normalize manually entered names for comparison."""
    return lower(trimmed(text))


def blank_to_null(text: Column | str) -> Column:
    """Convert empty strings to null. Whitespace-only strings are left unchanged."""
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether a string is null or empty. The result is never null."""
    return coalesce(text, lit("")) == ""


def first_non_empty(*cols: Column | str) -> Column:
    """Return the first non-null, non-empty string, or null if there is none."""
    return coalesce(*map(blank_to_null, cols), lit(None).cast("string"))


def words(text: Column | str) -> Column:
    """Split a string into distinct lowercase tokens of Unicode letters and digits. Null yields an empty array."""
    tokens = regexp_extract_all(coalesce(text, lit("")), lit(r"[\p{L}\p{Nd}]+"), 0)
    # Tokenize first: lowercasing U+0130 produces a combining dot that would split the word.
    return array_distinct(transform(tokens, lower))
