"""Jobs that merge typed listings and report on retained records, dropped duplicates and missed duplicates."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    nullifzero,
    sort_array,
    struct,
    try_divide,
)

from forecourt.functions.listing import canonical_location
from forecourt.functions.text import UNKNOWN, or_unknown
from forecourt.operators import dedupe
from forecourt.operators.cards import LISTING_FIELDS
from forecourt.operators.dedupe import FEED_ORDER
from forecourt.operators.duplicates import (
    audit_duplicates,
    cluster_duplicates,
    find_near_duplicates,
)
from forecourt.operators.grouping import summarize_columns
from forecourt.sources.storage import (
    materialize,
    output_folder,
    write_by_brand,
    write_table,
)
from forecourt.sources.tables import read_table, repartition_small_scan


def merge_listings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    keep_zero_mileage: bool = False,
) -> DataFrame:
    """Clean and deduplicate listings across all sources and crawls to find the distinct cars for sale.

    Writes ``merged``, partitioned by brand, and its row count to ``summary``.
    """
    folder = output_folder(spark, out_dir)
    merged = dedupe.merge_typed_listings(
        _read_listings(spark, data_dir), keep_zero_mileage=keep_zero_mileage
    )
    stored = write_by_brand(
        merged.select("record_id", "source", "brand", *LISTING_FIELDS),
        f"{folder}/merged",
    )
    write_table(
        stored.agg(count("*").alias("total_number_merged")), f"{folder}/summary"
    )
    return stored


def fingerprint_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each listing's normalized title and fingerprint, the deduplication key of title, year and price."""
    records = (
        read_table(spark, data_dir, "feed_listings")
        .select("record_id", "title", "year", "price")
        .distinct()
    )
    fingerprinted = dedupe.fingerprint_listings(records)
    return fingerprinted.select(
        "record_id", col("title").alias("clean_title"), "title_key", "fingerprint"
    )


def dedupe_by_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by link and count the copies of each. Listings without a link are all retained."""
    records = dedupe.clean_links(_read_listings(spark, data_dir)).select(
        *FEED_ORDER, "link", "source", "title", "price"
    )
    return (
        records.distinct()
        .groupBy(*dedupe.link_key(["record_id"]))
        .agg(
            F.min(struct(*records.drop("link").columns)).alias("first"),
            count("*").alias("copies"),
        )
        .select(
            "first.record_id",
            "link",
            "first.source",
            "first.seen_at",
            "first.title",
            "first.price",
            "copies",
        )
    )


def dedupe_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing retained by the merge and the ad count for each fingerprint."""
    return (
        _read_link_deduped_listings(spark, data_dir)
        .groupBy("fingerprint")
        .agg(
            F.min(struct(*FEED_ORDER, "source")).alias("first"), count("*").alias("ads")
        )
        .select("fingerprint", "first.record_id", "first.source", "ads")
    )


def dedupe_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report whether each listing was retained and, if not, which rule dropped it and which listing it duplicates.

    Writes all audit results to ``verdicts``, and the dropped listings with their results to ``dropped``.
    """
    folder = output_folder(spark, out_dir)
    audit_results = write_table(
        audit_duplicates(_read_listings(spark, data_dir)), f"{folder}/verdicts"
    )
    records = read_table(spark, data_dir, "feed_listings").dropDuplicates(["record_id"])
    write_table(
        records.join(audit_results.filter(col("verdict") != "kept"), "record_id"),
        f"{folder}/dropped",
    )
    return audit_results


def merge_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listings ingested, dropped by each deduplication rule, retained and trainable, per source and brand."""
    group_keys = ["source", or_unknown("brand").alias("brand")]
    input_counts = (
        read_table(spark, data_dir, "feed_listings")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("delivered"), count_distinct("record_id").alias("records")
        )
    )
    is_trainable = (
        col("price").isNotNull() & col("year").isNotNull() & (col("mileage_km") != 0)
    )
    required_cols = [
        *FEED_ORDER,
        "source",
        "brand",
        "fingerprint",
        is_trainable.alias("trainable"),
    ]
    link_deduped = materialize(
        _read_link_deduped_listings(spark, data_dir).select(*required_cols)
    )
    link_deduped_counts = link_deduped.groupBy(*group_keys).agg(
        count("*").alias("past_links")
    )
    output_counts = (
        dedupe.dedupe_by_fingerprint(link_deduped, FEED_ORDER)
        .groupBy(*group_keys)
        .agg(count("*").alias("kept"), count_if("trainable").alias("trainable"))
    )
    stage_counts = reduce(
        partial(DataFrame.join, on=["source", "brand"], how="left"),
        [input_counts, link_deduped_counts, output_counts],
    )
    return stage_counts.fillna(0).select(
        *input_counts.columns,
        (col("records") - col("past_links")).alias("link_duplicates"),
        (col("past_links") - col("kept")).alias("fingerprint_duplicates"),
        "kept",
        "trainable",
    )


def fingerprint_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fingerprints with conflicting mileages, which suggest that different cars were merged."""
    return (
        _read_link_deduped_listings(spark, data_dir)
        .groupBy("fingerprint", nullifzero("mileage_km").alias("km"))
        .agg(count("*").alias("listings"), F.min(struct(*FEED_ORDER)).alias("first"))
        .groupBy("fingerprint")
        .agg(
            F.sum("listings").alias("listings"),
            count("km").alias("mileages"),
            F.min("km").alias("min_km"),
            F.max("km").alias("max_km"),
            F.min("first")["record_id"].alias("kept_id"),
        )
        .filter(col("mileages") >= 2)
    )


def missed_duplicates(
    spark: SparkSession, data_dir: str, tolerance_percent: int = 5
) -> DataFrame:
    """Find near-duplicates left after the merge: likely the same car relisted with a new title or a similar price."""
    return find_near_duplicates(
        dedupe.merge_typed_listings(_read_listings(spark, data_dir)), tolerance_percent
    )


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track cars across prices, links and sources as connected components of shared links and fingerprints."""
    return cluster_duplicates(_read_listings(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure inventory overlap between each pair of sources to assess the value of crawling an additional one."""
    # Pre-aggregate by source combination so that pairs are generated from source names, not individual listings.
    source_set_counts = materialize(
        dedupe.fingerprint_listings(_read_listings(spark, data_dir))
        .filter(col("title_key") != "")
        .groupBy("fingerprint")
        .agg(sort_array(collect_set("source")).alias("sources"))
        .groupBy("sources")
        .agg(count("*").alias("offers"))
    )
    all_sources = read_table(spark, data_dir, "feed_listings").agg(
        sort_array(collect_set("source")).alias("sources"), lit(0).alias("offers")
    )
    pairs = (
        source_set_counts.unionByName(all_sources)
        .withColumn("source_1", explode("sources"))
        .withColumn(
            "source_2",
            explode(F.filter("sources", lambda source: source > col("source_1"))),
        )
        .groupBy("source_1", "source_2")
        .agg(F.sum("offers").alias("shared"))
    )
    source_totals = (
        source_set_counts.select(explode("sources").alias("source"), "offers")
        .groupBy("source")
        .agg(F.sum("offers"))
    )
    for side in ("1", "2"):
        pairs = pairs.join(
            source_totals.toDF(f"source_{side}", f"stock_{side}"),
            f"source_{side}",
            "left",
        )
    jaccard = try_divide("shared", col("stock_1") + col("stock_2") - col("shared"))
    return pairs.fillna(0).select(
        "source_1", "source_2", "stock_1", "stock_2", "shared", jaccard.alias("jaccard")
    )


def canonical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw location value in the feeds to its canonical form."""
    return (
        read_table(spark, data_dir, "feed_listings")
        .filter(col("province_city").isNotNull())
        .groupBy(col("province_city").alias("raw"))
        .agg(count_distinct("record_id").alias("records"))
        .select("raw", canonical_location(col("raw")).alias("canonical"), "records")
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null counts, blank counts and fill rate per source and field to identify gaps in the model inputs."""
    listings = read_table(spark, data_dir, "feed_listings")
    fields = ("brand", *LISTING_FIELDS)
    dtypes = dict(listings.dtypes)

    def is_blank(field: str) -> Column:
        return (
            col(field).isin("", UNKNOWN)
            if dtypes[field] == "string"
            else col(field) <= 0
        )

    def build_completeness_aggs(field: str) -> list[Column]:
        return [
            count("*").alias("records"),
            count_if(col(field).isNull()).alias("nulls"),
            count_if(field).alias("blanks"),
            (count_if(~col(field)) / count("*")).alias("filled_share"),
        ]

    blank_flags = listings.select(
        "record_id", "source", *(is_blank(field).alias(field) for field in fields)
    ).distinct()
    return summarize_columns(
        blank_flags, fields, "field", build_completeness_aggs, ["source"]
    )


def _read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "feed_listings"))


def _read_link_deduped_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe.prepare_link_deduped_listings(_read_listings(spark, data_dir))
