"""Map listings from different feeds to a canonical schema and normalize their values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    map_filter,
    min_by,
    size,
    struct,
    try_element_at,
    when,
)

from forecourt.functions.json_values import chosen_text
from forecourt.functions.listing import canonical_location
from forecourt.functions.numbers import clean_integers
from forecourt.functions.text import normalize_text
from forecourt.sources.envelopes import envelope_source, header_text, unnest_listings

# Canonical field -> (feed keys in priority order, cleaning function).
# The last key is used even if its value is blank, so a price can be 0. A trailing None disables
# that fallback, so a title of 0 is treated as missing.
CANONICAL_FIELDS = {
    "title": (("title", "name", None), normalize_text),
    "price": (("price",), clean_integers),
    "mileage_km": (("mileage_km", "mileage"), clean_integers),
    "year": (("year",), clean_integers),
    "model": (("model", None), normalize_text),
    "province_city": (("province_city", "location", "city", None), canonical_location),
    "link": (("link", "url"), normalize_text),
}

# Feed keys excluded from extras. "name" and "city" are kept, although they are aliases too.
CONSUMED_KEYS = (
    "title",
    "price",
    "mileage_km",
    "mileage",
    "year",
    "model",
    "province_city",
    "location",
    "link",
    "url",
)

# Sort order of listings within one batch of merged files.
FILE_ORDER = ("source_rank", "file_id", "pos")


def harmonize_listings(envelopes: DataFrame) -> DataFrame:
    """Return one canonical listing per object in the parsed envelopes.

    Each row has its merge order columns, its envelope's ``written_at``, ``source`` and ``brand``, the
    ``CANONICAL_FIELDS`` and ``extra``.
    """
    passthrough_cols = ["batch_id", "source_rank", "file_id", "written_at"]
    unnested = unnest_listings(
        envelopes,
        *passthrough_cols,
        envelope_source().alias("source"),
        header_text("brand").alias("brand"),
    )
    listing = col("listing")
    raw_col_names = {
        key: f"_given_{key}"
        for keys, _ in CANONICAL_FIELDS.values()
        for key in keys
        if key
    }
    extracted = unnested.withColumns(
        {name: try_element_at(listing, lit(key)) for key, name in raw_col_names.items()}
    )
    text_cols = {
        field: chosen_text(*(col(raw_col_names[key]) if key else None for key in keys))
        for field, (keys, _) in CANONICAL_FIELDS.items()
    }
    cleaned_cols = {
        field: clean(col(field)) for field, (_, clean) in CANONICAL_FIELDS.items()
    }
    resolved = extracted.withColumns({**text_cols, "extra": collect_extras(listing)})
    return resolved.drop("listing", *raw_col_names.values()).withColumns(cleaned_cols)


def collect_extras(listing: Column) -> Column:
    """Return a map of the listing's keys and typed values outside the canonical schema, or null if there are none."""
    extras = map_filter(listing, lambda key, _: ~key.isin(*CONSUMED_KEYS))
    return when(size(extras) > 0, extras)


def merge_metadata(envelopes: DataFrame) -> DataFrame:
    """Return the first non-null envelope ``brand`` and ``location`` per batch, each chosen independently."""

    def first_non_null(key: str) -> Column:
        sort_key = when(header_text(key).isNotNull(), struct("source_rank", "file_id"))
        return min_by(header_text(key), sort_key).alias(key)

    return envelopes.groupBy("batch_id").agg(
        first_non_null("brand"), first_non_null("location")
    )


def union_sources(feeds: Sequence[DataFrame]) -> DataFrame:
    """Union feeds by column name, recording their order in ``source_rank`` and filling missing columns with null."""
    ranked = (
        feed.withColumn("source_rank", lit(rank)) for rank, feed in enumerate(feeds)
    )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), ranked)
