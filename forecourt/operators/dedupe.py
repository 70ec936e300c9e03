"""Deduplication in two ordered passes: by link, then by fingerprint.

This is not equivalent to a single distinct on both keys. A row dropped by fingerprint still suppresses later rows
with the same link, while a row dropped by link does not suppress later rows with the same fingerprint.

``order_by`` lists the columns that determine which row comes first; rows that tie on all of them must be
exact duplicates. ``scope`` lists grouping columns, and each group is deduplicated independently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, nullifzero, when, xxhash64

from forecourt.functions.listing import canonical_location, fingerprint, title_key
from forecourt.functions.text import normalize_text
from forecourt.operators.grouping import first_per_key

# Sort order of the records in ``feed_listings``.
FEED_ORDER = ("source_rank", "seen_at", "record_id")


def with_fingerprint(listings: DataFrame) -> DataFrame:
    """Add the ``title_key`` and ``fingerprint`` columns used to identify duplicates. Titles must be normalized."""
    keyed = listings.withColumn("title_key", title_key(col("title")))
    return keyed.withColumn(
        "fingerprint", fingerprint(col("title_key"), col("year"), col("price"))
    )


def fingerprint_listings(listings: DataFrame) -> DataFrame:
    """Normalize ``title``, then add ``title_key`` and ``fingerprint``."""
    return with_fingerprint(listings.withColumn("title", normalize_text(col("title"))))


def clean_links(listings: DataFrame) -> DataFrame:
    return listings.withColumn("link", normalize_text(col("link")))


def clean_descriptions(
    listings: DataFrame, *, keep_zero_mileage: bool = False
) -> DataFrame:
    """Normalize the fields not used for deduplication. A mileage of 0 becomes null unless ``keep_zero_mileage`` is set."""
    mileage = col("mileage_km")
    return listings.withColumns(
        {
            "model": normalize_text(col("model")),
            "province_city": canonical_location(col("province_city")),
            "mileage_km": mileage if keep_zero_mileage else nullifzero(mileage),
        }
    )


def link_key(order_by: Sequence[str]) -> list[Column]:
    """Build the link key. Null links are salted with ``order_by``, which avoids skew but still groups exact duplicates."""
    return [
        *_hash_prefixed_sort_key("link"),
        *(when(col("link").isNull(), col(name)) for name in order_by),
    ]


def dedupe_by_link(
    listings: DataFrame, order_by: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per link (exact match), and every distinct row with a null link."""
    return first_per_key(listings, [*link_key(order_by), *scope], order_by)


def dedupe_by_fingerprint(
    listings: DataFrame, order_by: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the first row per ``fingerprint``. Missing values are not filled in from the dropped rows."""
    return first_per_key(
        listings, [*_hash_prefixed_sort_key("fingerprint"), *scope], order_by
    )


def deduplicate(
    clean_listings: DataFrame, order_by: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate canonical listings by link and then by fingerprint, in two shuffles."""
    return dedupe_by_fingerprint(
        with_fingerprint(dedupe_by_link(clean_listings, order_by, scope)),
        order_by,
        scope,
    )


def prepare_link_deduped_listings(
    listings: DataFrame, order_by: Sequence[str] = FEED_ORDER, scope: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate typed listings by normalized link, then normalize their titles and add fingerprints."""
    return fingerprint_listings(dedupe_by_link(clean_links(listings), order_by, scope))


def merge_typed_listings(
    listings: DataFrame,
    order_by: Sequence[str] = FEED_ORDER,
    *,
    keep_zero_mileage: bool = False,
) -> DataFrame:
    """Clean and deduplicate typed listings.

    Each field is cleaned just before it is needed, so most text processing runs only on deduplicated rows.
    """
    deduped = dedupe_by_fingerprint(
        prepare_link_deduped_listings(listings, order_by), order_by
    )
    return clean_descriptions(deduped, keep_zero_mileage=keep_zero_mileage).select(
        *listings.columns
    )


def _hash_prefixed_sort_key(key_col: str) -> list[Column]:
    """Prefix the key with its hash. Spark sorts faster when keys differ in their first eight bytes, which links do not."""
    return [xxhash64(key_col), col(key_col)]
