"""Streaming jobs over crawled page captures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, when

from forecourt.functions.dates import utc_hour
from forecourt.operators import pages
from forecourt.operators.cards import LISTING_FIELDS, type_source_listings
from forecourt.operators.harmonize import union_sources
from forecourt.operators.joins import lookup_join
from forecourt.operators.pages import HTTP_OK
from forecourt.sources.sites import SITES
from forecourt.sources.state import AppendTable, KeyedTable
from forecourt.sources.storage import output_folder
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.runner import (
    FILES_PER_BATCH,
    run_micro_batches,
    upsert_aggregates,
)

HTTP_TOO_MANY_REQUESTS = 429


def stream_pages_to_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally parse page captures from both sites into typed listings.

    Appends parsed rows to ``listings`` and captures without status 200 to ``failed_captures``.
    """
    job_dir = output_folder(spark, out_dir)
    catalog = read_table(spark, data_dir, "model_catalog")
    captures = stream_table(spark, data_dir, "result_pages", files_per_batch)
    is_success = col("status").eqNullSafe(HTTP_OK)
    html = col("html")
    routed_df = captures.withColumns(
        {"html": when(is_success, html), "response": when(~is_success, html)}
    )
    parsed_df = pages.parse_pages(routed_df, SITES).dropDuplicates(["capture_id"])

    def extract_listings(batch_df: DataFrame) -> DataFrame:
        context_cols = ["capture_id", "pos", "layout", "brand"]
        card_dfs = [
            pages.unnest_cards(batch_df, site, "capture_id", "layout", "brand")
            for site in SITES
        ]
        listing_dfs = [
            type_source_listings(df, catalog, site, *context_cols)
            for site, df in zip(SITES, card_dfs)
        ]
        return union_sources(listing_dfs).select(*context_cols, *LISTING_FIELDS)

    listings_table = AppendTable(
        spark, f"{job_dir}/listings", extract_listings(parsed_df).schema
    )
    failures_table = AppendTable(spark, f"{job_dir}/failed_captures", captures.schema)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        failures_table.append(
            batch_id, batch_df.filter(~is_success).withColumnRenamed("response", "html")
        )
        listings_table.append(batch_id, extract_listings(batch_df))

    run_micro_batches(parsed_df, job_dir, append_batch)
    return listings_table.read()


def stream_crawl_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count successful, throttled, no-response and failed fetches per site and hour.

    Maintains the keyed table ``crawl_health``.
    """
    status = col("status")
    hourly_counts = (
        stream_table(spark, data_dir, "result_pages", files_per_batch)
        .select("capture_id", "layout", "status", utc_hour("fetched_at").alias("hour"))
        .dropDuplicates(["capture_id"])
        .groupBy("layout", "hour")
        .agg(
            count("*").alias("captures"),
            count_if(status == HTTP_OK).alias("ok"),
            count_if(status == HTTP_TOO_MANY_REQUESTS).alias("throttled"),
            count_if(status.isNull()).alias("no_response"),
            count_if(~status.isin(HTTP_OK, HTTP_TOO_MANY_REQUESTS)).alias("failed"),
        )
    )
    return upsert_aggregates(
        hourly_counts, output_folder(spark, out_dir), "crawl_health", ["layout", "hour"]
    )


def stream_search_progress(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track fetch metrics for each search's first hour, and flag searches with no successful fetch in that window.

    A capture may arrive before its search, so both are stored in ``arrivals``, and a search's metrics are recomputed
    from its stored events whenever either arrives. Maintains the keyed tables ``arrivals`` and ``search_progress``.
    """
    job_dir = output_folder(spark, out_dir)
    searches = stream_table(spark, data_dir, "searches", files_per_batch).select(
        "search_id", "started_at"
    )
    captures = stream_table(spark, data_dir, "result_pages", files_per_batch)
    events = searches.unionByName(
        captures.select("search_id", "capture_id", "page_no", "status", "fetched_at"),
        allowMissingColumns=True,
    )
    arrivals_table = KeyedTable(
        spark, f"{job_dir}/arrivals", ["search_id", "capture_id"], events.schema
    )
    progress_table = KeyedTable(
        spark,
        f"{job_dir}/search_progress",
        ["search_id"],
        _summarize_first_hour(events).schema,
    )

    def update_progress(batch_df: DataFrame, batch_id: int) -> None:
        arrivals_table.update(batch_id, batch_df)
        history = arrivals_table.read(batch_df.select("search_id"))
        start_times = history.filter(col("started_at").isNotNull()).select(
            "search_id", "started_at"
        )
        progress_table.update(
            batch_id,
            _summarize_first_hour(
                lookup_join(
                    history.drop("started_at"), start_times, ["search_id"], "inner"
                )
            ),
        )

    run_micro_batches(events, job_dir, update_progress)
    return progress_table.read()


def _summarize_first_hour(events: DataFrame) -> DataFrame:
    """Aggregate first-hour metrics per search. Every search and capture row must have the search's ``started_at``."""
    started_at = col("started_at")
    in_first_hour = col("fetched_at").between(
        started_at, started_at + expr("INTERVAL 1 HOUR")
    )
    ok_in_first_hour = in_first_hour & (col("status") == HTTP_OK)
    return (
        events.distinct()
        .groupBy("search_id")
        .agg(
            count_if(in_first_hour).alias("attempts"),
            count_distinct(when(ok_in_first_hour, col("page_no"))).alias("ok_pages"),
            F.min(when(ok_in_first_hour, col("fetched_at"))).alias("first_ok_at"),
        )
        .withColumn("stalled", col("ok_pages") == 0)
    )
