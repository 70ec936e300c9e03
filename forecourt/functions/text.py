"""Unicode-aware text expressions. All of them run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    initcap,
    java_method,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    transform,
    upper,
    url_decode,
    when,
)

UNKNOWN = "Unknown"

# Unicode whitespace and the four ASCII separator control characters; the highest code point is U+3000.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Regex character classes, without the enclosing brackets.
SPACE = r"\t-\r\x1c-\x20\x85\p{Z}"
WORD = r"\p{L}\p{N}_"
_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def or_unknown(text: Column | str) -> Column:
    """Fill null categories with ``Unknown``. An empty string remains a distinct category."""
    return coalesce(text, lit(UNKNOWN))


def is_missing(text: Column) -> Column:
    return text.isNull() | (text == "")


def strip(text: Column) -> Column:
    """Trim all leading and trailing whitespace; Spark's ``trim`` leaves tabs, newlines and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column) -> Column:
    """Trim the text and apply NFKC normalization. Empty text becomes null.

    Spark has no normalization function, but it bundles ICU. Most text is printable ASCII without
    leading or trailing spaces, and takes a fast path that skips both steps.
    """
    trimmed = null_if_empty(strip(text))
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), trimmed, lit(True)
    )
    return when(text.rlike(r"\A[!-~][ -~]*+(?<! )\z"), text).when(
        trimmed.isNotNull(), normalized
    )


def title_case(text: Column) -> Column:
    """Capitalize each sequence of cased Unicode letters, so ``l'anse`` becomes ``L'Anse``."""
    words = regexp_extract_all(text, lit(f"[{_CASED}]++[^{_CASED}]*+|[^{_CASED}]++"), 0)
    return array_join(transform(words, lambda word: initcap(word)), "")


def upper_first(text: Column) -> Column:
    return concat(upper(substring(text, 1, 1)), substr(text, lit(2)))


def percent_decode(text: Column) -> Column:
    """Decode a URL path segment as UTF-8, preserving ``+`` and any ``%`` that does not start a valid escape."""
    escaped = regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return url_decode(replace(escaped, lit("+"), lit("%2B")))
