"""Streaming jobs over feed files and feed listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from forecourt.functions.numbers import widen_to_decimal
from forecourt.operators.dedupe import (
    FEED_ORDER,
    fingerprint_listings,
    with_fingerprint,
)
from forecourt.operators.harmonize import (
    CANONICAL_FIELDS,
    FILE_ORDER,
    harmonize_listings,
)
from forecourt.operators.history import (
    sightings_to_intervals,
    merge_intervals,
    get_ad_sightings,
)
from forecourt.operators.incremental import IncrementalMerge
from forecourt.sources.envelopes import (
    read_envelopes,
    unusable_files,
    drop_parsed_bodies,
)
from forecourt.sources.state import AppendTable, KeyedTable
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import stream_table
from forecourt.streaming.runner import (
    FILES_PER_BATCH,
    run_micro_batches,
    upsert_aggregates,
)
from forecourt.streaming.spells import sessionize_stream


def stream_merge_feed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update each feed batch's merged listings as its files arrive.

    Maintains the keyed tables ``merged``, ``link_holders`` and ``contenders``, and appends to ``quarantine``.
    """
    job_dir = output_folder(spark, out_dir)
    feed_files = drop_parsed_bodies(
        read_envelopes(stream_table(spark, data_dir, "feed_files", files_per_batch))
    )

    def extract_listings(envelopes: DataFrame) -> DataFrame:
        return with_fingerprint(harmonize_listings(envelopes)).drop(
            "brand", "extra", "title_key"
        )

    incremental_merge = IncrementalMerge(
        extract_listings(feed_files), job_dir, FILE_ORDER, ["batch_id"]
    )
    quarantine_table = AppendTable(
        spark, f"{job_dir}/quarantine", unusable_files(feed_files).schema
    )

    def merge_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        quarantine_table.append(micro_batch_id, unusable_files(batch_df))
        incremental_merge.apply(micro_batch_id, extract_listings(batch_df))

    run_micro_batches(feed_files, job_dir, merge_batch)
    return incremental_merge.merged.read().select(
        "file_id", "pos", "batch_id", *CANONICAL_FIELDS, "source"
    )


def stream_dedupe_by_fingerprint(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Deduplicate listings by title, year and price, regardless of repeated crawls or arrival order.

    Maintains the keyed table ``offers``.
    """
    offers = (
        fingerprint_listings(
            stream_table(spark, data_dir, "feed_listings", files_per_batch)
        )
        .groupBy("fingerprint")
        .agg(
            F.min(struct(*FEED_ORDER, "source")).alias("first"),
            F.max("seen_at").alias("last_seen"),
        )
        .select(
            "fingerprint",
            "first.record_id",
            "first.source",
            "first.seen_at",
            "last_seen",
        )
    )
    return upsert_aggregates(
        offers, output_folder(spark, out_dir), "offers", ["fingerprint"]
    )


def stream_price_drops(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    min_drop_percent: int = 5,
) -> DataFrame:
    """Track ads whose latest price is at least ``min_drop_percent`` percent below their peak price.

    Maintains the keyed table ``price_drops``; an ad's row is deleted when its price recovers.
    """
    ad_prices = (
        get_ad_sightings(
            stream_table(spark, data_dir, "feed_listings", files_per_batch).filter(
                col("price") > 0
            )
        )
        .groupBy("link")
        .agg(
            F.max(struct("seen_at", "record_id", "title", "price")).alias("latest"),
            F.max("price").alias("peak_price"),
        )
        .select("link", "latest.title", "latest.seen_at", "latest.price", "peak_price")
        .withColumn("reduction", col("peak_price") - col("price"))
    )
    is_near_peak = (
        widen_to_decimal("reduction") * 100
        < widen_to_decimal("peak_price") * min_drop_percent
    )
    return upsert_aggregates(
        ad_prices,
        output_folder(spark, out_dir),
        "price_drops",
        ["link"],
        remove_where=is_near_peak,
    )


def stream_on_sale_spells(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    max_gap_hours: int = 240,
) -> DataFrame:
    """Sessionize each ad's sightings into continuous on-sale intervals.

    A late sighting can merge two sessions, which a session window cannot do once it has emitted them, so two
    queries run in sequence. The first pre-aggregates each micro-batch into partial intervals, a few per ad regardless
    of its sighting count, and appends them to ``arrivals/pieces``. The second merges those with each ad's intervals
    in the state store, and maintains the keyed table ``spells``.
    """
    job_dir = output_folder(spark, out_dir)
    sightings = get_ad_sightings(
        stream_table(spark, data_dir, "feed_listings", files_per_batch)
    )
    intervals = sightings_to_intervals(
        sightings.select("record_id", "link", "seen_at", "price").dropDuplicates(
            ["record_id"]
        )
    )
    intervals_table = AppendTable(spark, f"{job_dir}/arrivals/pieces", intervals.schema)

    def append_partial_intervals(batch_df: DataFrame, batch_id: int) -> None:
        intervals_table.append(batch_id, merge_intervals(batch_df, max_gap_hours))

    run_micro_batches(intervals, f"{job_dir}/arrivals", append_partial_intervals)
    return upsert_aggregates(
        sessionize_stream(intervals_table.stream(), max_gap_hours),
        job_dir,
        "spells",
        ["link"],
    )
