"""Jobs that incrementally apply monthly loads of listings to stored tables.

A load covers one UTC calendar month of ``loaded_at``. A rerun with the same ``out_dir`` reads only files that
are new or not yet fully applied, and late-arriving rows are applied as an additional load. Set ``last_month``
(e.g. ``2025-06``) to defer later months to another run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import dedupe
from forecourt.operators.dedupe import FEED_ORDER
from forecourt.operators.harmonize import CANONICAL_FIELDS
from forecourt.operators.incremental import CurrentAds, IncrementalMerge
from forecourt.sources.loads import pending_loads, with_load
from forecourt.sources.storage import output_folder, releases_scratch
from forecourt.sources.tables import read_table, repartition_small_scan


@releases_scratch
def incremental_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Update the merged table incrementally, producing the same result as a full refresh.

    Maintains the keyed tables ``merged``, ``link_holders`` and ``contenders``, and appends to ``loads``.
    """
    folder = output_folder(spark, out_dir)
    schema_template = _dedupe_loads_by_link(
        with_load(read_table(spark, data_dir, "feed_listings"))
    ).drop("load")
    merge = IncrementalMerge(schema_template, folder, FEED_ORDER)
    for version, load in pending_loads(
        data_dir, folder, merge.merged, _dedupe_loads_by_link, last_month
    ):
        merge.apply(version, load)
    return merge.merged.read().select(
        "record_id", "load_month", "source", "brand", *CANONICAL_FIELDS
    )


@releases_scratch
def upsert_current_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    last_month: str | None = None,
) -> DataFrame:
    """Upsert each ad's latest state and its first-seen and last-seen timestamps, one load at a time.

    Maintains the keyed tables ``current`` and ``seen_records``, and appends to ``loads``. Rows without a link
    are written to ``without_link``.
    """
    folder = output_folder(spark, out_dir)
    ads = CurrentAds(read_table(spark, data_dir, "feed_listings"), folder)
    for version, load in pending_loads(
        data_dir, folder, ads.current, DataFrame.distinct, last_month
    ):
        ads.apply(version, load)
    return ads.current.read()


def _dedupe_loads_by_link(listings: DataFrame) -> DataFrame:
    """Return the first row per link in each load, cleaned and fingerprinted. Only these rows are merge candidates."""
    cleaned = dedupe.clean_descriptions(
        dedupe.prepare_link_deduped_listings(
            repartition_small_scan(listings), scope=["load"]
        )
    )
    return cleaned.select(
        "load",
        "load_month",
        *FEED_ORDER,
        "source",
        "brand",
        *CANONICAL_FIELDS,
        "fingerprint",
    )
