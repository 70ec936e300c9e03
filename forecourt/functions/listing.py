"""Column expressions for parsing and normalizing individual listing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    array_size,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    split,
    transform,
    trim,
    try_element_at,
    when,
)

from forecourt.functions.text import (
    SPACE,
    UNKNOWN,
    WORD,
    null_if_empty,
    percent_decode,
    strip,
    title_case,
)

# Characters that separate town, province and country.
LOCATION_SEPARATORS = ",/|-"

# Maps deal badge keywords to tags; the first matching entry takes precedence.
DEAL_TAGS = {"great": "Great", "good": "Good", "fair": "Fair", "over": "Overpriced"}

# Keywords that assign a card's detail text to a field; the first matching field takes precedence.
DETAIL_FIELD_KEYWORDS = {
    "mileage_text": ("km",),
    "transmission": ("automatic", "manual"),
    "fuel": ("gas", "diesel", "electric", "hybrid"),
}


def canonical_location(place: Column, separators: str = LOCATION_SEPARATORS) -> Column:
    """Normalize a location to its first two parts in title case: ``PELBROOK / om / x`` becomes ``Pelbrook, Om``."""
    escaped_separators = "".join(
        f"\\x{{{ord(delimiter):x}}}" for delimiter in separators
    )
    separator_pattern = f"(?<![{SPACE}])[{SPACE}]*+[{escaped_separators}][{escaped_separators}{SPACE}]*+"
    # ``split`` recompiles its pattern for every row unless the pattern is a single character.
    delimiter = separators[0] if separators[0].isalnum() else f"\\{separators[0]}"
    parts = array_remove(
        split(regexp_replace(strip(place), separator_pattern, delimiter), delimiter), ""
    )
    return title_case(null_if_empty(array_join(F.slice(parts, 1, 2), ", ")))


def title_key(clean_title: Column) -> Column:
    """Lowercase a normalized title, remove punctuation and collapse whitespace. Null becomes an empty string."""
    words = regexp_replace(lower(clean_title), f"[^{WORD}{SPACE}]+", "")
    return coalesce(trim(regexp_replace(words, f"[{SPACE}]+", " ")), lit(""))


def fingerprint(key: Column, year: Column, price: Column) -> Column:
    """Concatenate title key, year and price with ``|``. A null or zero number becomes an empty string."""
    numeric_parts = [
        when(number != 0, number.cast("string")).otherwise("")
        for number in (year, price)
    ]
    return concat_ws("|", key, *numeric_parts)


def normalize_ad_url(url: Column) -> Column:
    """Return the trimmed URL used as the key for tracking an ad over time, or null if it is empty."""
    return null_if_empty(trim(url))


def extract_title_year(title: Column, *, require_space: bool) -> Column:
    """Extract the leading four-digit year from a title, optionally requiring whitespace after it."""
    pattern = r"\A([0-9]{4})" + (f"[{SPACE}]" if require_space else "")
    return null_if_empty(regexp_extract(title, pattern, 1)).cast("bigint")


def classify_deal_tags(badge: Column) -> Column:
    """Map a site's deal badge to one of ``DEAL_TAGS``, defaulting to ``Unknown``."""
    matches = [
        when(lower(badge).contains(keyword), tag) for keyword, tag in DEAL_TAGS.items()
    ]
    return coalesce(*matches, lit(UNKNOWN))


def classify_details(details: Column) -> dict[str, Column]:
    """Return the last matching detail text, lowercased, for each field in ``DETAIL_FIELD_KEYWORDS``."""
    lowercase_details = transform(details, lambda detail: lower(detail))

    def classify_detail(text: Column) -> Column:
        matches = [
            when(text.contains(word), field)
            for field, words in DETAIL_FIELD_KEYWORDS.items()
            for word in words
        ]
        return coalesce(*matches)

    def get_last_match(field: str) -> Column:
        return try_element_at(
            F.filter(lowercase_details, lambda text: classify_detail(text) == field),
            lit(-1),
        )

    return {field: get_last_match(field) for field in DETAIL_FIELD_KEYWORDS}


def to_absolute_url(href: Column, origin: str, *, always_prefix: bool) -> Column:
    """Prepend the site's origin to non-empty relative hrefs, or to every href if ``always_prefix`` is set."""
    prefixed_url = concat(lit(origin), href)
    if always_prefix:
        return prefixed_url
    return when((href == "") | href.startswith("http"), href).otherwise(prefixed_url)


def location_from_link(href: Column) -> Column:
    """Extract ``town, province`` from a URL path like ``/a/brand/model/town/province/ad/``."""
    segments = split(href, "/")
    place = concat_ws(", ", F.slice(segments, -4, 2))
    return when(array_size(segments) >= 6, percent_decode(place))
