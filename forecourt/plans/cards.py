"""Jobs that parse and merge raw cards, and audit the model catalogue and price strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    lower,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    when,
)

from forecourt.functions.listing import extract_title_year
from forecourt.functions.numbers import clean_amounts
from forecourt.functions.text import or_unknown
from forecourt.operators import catalog
from forecourt.operators.cards import (
    LISTING_FIELDS,
    classify_cards,
    type_source_listings,
)
from forecourt.operators.dedupe import merge_typed_listings
from forecourt.operators.grouping import top_per_key
from forecourt.operators.harmonize import union_sources
from forecourt.sources.sites import SITE_A, SITE_B, SITES, Site
from forecourt.sources.storage import output_folder, write_by_brand
from forecourt.sources.tables import read_table, repartition_small_scan


def type_cards_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse site A's cards into typed listings with amounts, year, model, location and absolute link."""
    return type_source_listings(
        _read_cards(spark, data_dir, SITE_A),
        _read_catalog(spark, data_dir),
        SITE_A,
        "card_id",
        "brand",
    )


def type_cards_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse site B's cards into typed listings, which also have transmission, fuel and deal tag."""
    return type_source_listings(
        _read_cards(spark, data_dir, SITE_B),
        _read_catalog(spark, data_dir),
        SITE_B,
        "card_id",
        "brand",
    )


def match_model_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and the first matching catalogue model from each site A title."""
    matched = catalog.match_model_first(
        _read_cards(spark, data_dir, SITE_A), _read_catalog(spark, data_dir)
    )
    return matched.select(
        "card_id",
        extract_title_year(col("title"), require_space=False).alias("year"),
        "model",
    )


def match_model_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year and the longest matching catalogue model from each site B title."""
    matched = catalog.match_model_longest(
        _read_cards(spark, data_dir, SITE_B), _read_catalog(spark, data_dir)
    )
    return matched.select(
        "card_id",
        extract_title_year(col("title"), require_space=True).alias("year"),
        "model",
    )


def classify_card_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each card's detail strings as mileage, transmission or fuel, and map its badge to a deal tag."""
    cards = classify_cards(_read_cards(spark, data_dir, SITE_B))
    return cards.select("card_id", "mileage_text", "transmission", "fuel", "deal_tag")


def merge_cards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse the cards of both sites and deduplicate them together, giving site A priority.

    Writes ``merged``, partitioned by brand.
    """
    models = _read_catalog(spark, data_dir)
    feeds = [
        type_source_listings(
            _read_cards(spark, data_dir, site),
            models,
            site,
            "source",
            "card_id",
            "seen_at",
            "brand",
        )
        for site in SITES
    ]
    merged = merge_typed_listings(
        union_sources(feeds), ("source_rank", "seen_at", "card_id")
    )
    path = f"{output_folder(spark, out_dir)}/merged"
    return write_by_brand(
        merged.select("source", "card_id", "brand", *LISTING_FIELDS), path
    )


def matcher_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the two sites' matching rules assign different models to the same title."""
    models = _read_catalog(spark, data_dir)
    matched = catalog.match_model_first(
        _read_all_cards(spark, data_dir, "brand", "title"), models, "first_model"
    )
    matched = catalog.match_model_longest(matched, models, "longest_model")
    model_cols = [
        or_unknown(name).alias(name) for name in ("first_model", "longest_model")
    ]
    return (
        matched.groupBy("brand", *model_cols)
        .agg(count("*").alias("cards"))
        .withColumn(
            "share", col("cards") / F.sum("cards").over(Window.partitionBy("brand"))
        )
        .filter(col("first_model") != col("longest_model"))
    )


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag catalogue entries that match no site A title, or are always shadowed by an earlier entry."""
    models = _read_catalog(spark, data_dir)
    match_counts = (
        catalog.contained_models(_read_cards(spark, data_dir, SITE_A), models)
        .select(
            "brand", posexplode_outer("matches.priority").alias("place", "priority")
        )
        .groupBy("brand", "priority")
        .agg(count("*").alias("contained"), count_if(col("place") == 0).alias("won"))
    )
    status = (
        when(col("contained") == 0, "unused")
        .when(col("won") == 0, "hidden")
        .otherwise("used")
    )
    return (
        models.join(match_counts, ["brand", "priority"], "left")
        .fillna(0, ["contained", "won"])
        .withColumn("status", status)
    )


def catalog_gap_terms(
    spark: SparkSession, data_dir: str, terms_per_brand: int = 5
) -> DataFrame:
    """Suggest models to add: each brand's most frequent terms that appear only in unmatched titles."""
    titles = _read_cards(spark, data_dir, SITE_B).select("brand", "title").distinct()
    terms = array_distinct(regexp_extract_all(lower("title"), lit(r"[\p{L}\p{N}]+"), 0))
    unmatched_terms = (
        catalog.match_model_longest(titles, _read_catalog(spark, data_dir))
        .select("brand", "model", explode(terms).alias("term"))
        .filter(col("term").rlike("[^0-9]"))
        .groupBy("brand", "term")
        .agg(count("*").alias("titles"), count("model").alias("matched"))
        .filter(col("matched") == 0)
    )
    top_terms = top_per_key(
        unmatched_terms, ["brand"], [desc("titles"), "term"], terms_per_brand
    )
    return top_terms.select("brand", "rank", "term", "titles")


def price_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the formats of raw price strings to show which ones parse to wrong or missing prices."""
    price_format = coalesce(regexp_replace("price", "[0-9]+", "9"), lit(""))
    return (
        _read_all_cards(spark, data_dir, "layout", "price")
        .select(
            "layout",
            price_format.alias("shape"),
            clean_amounts(col("price")).alias("amount"),
        )
        .groupBy("layout", "shape")
        .agg(
            count("*").alias("cards"),
            count("amount").alias("parsed"),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_catalog")


def _read_cards(spark: SparkSession, data_dir: str, site: Site) -> DataFrame:
    cards = repartition_small_scan(read_table(spark, data_dir, f"cards_{site.layout}"))
    return cards.withColumns(
        {"brand": lower("brand"), "layout": lit(site.layout), "source": lit(site.host)}
    )


def _read_all_cards(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return union_sources(
        [_read_cards(spark, data_dir, site).select(*columns) for site in SITES]
    )
