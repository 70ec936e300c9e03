"""Audit deduplication results and find the duplicates that deduplication misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    min_by,
    struct,
    transform,
    when,
)

from forecourt.functions.numbers import widen_to_decimal
from forecourt.operators.components import connected_components
from forecourt.operators.dedupe import (
    FEED_ORDER,
    clean_links,
    fingerprint_listings,
    prepare_link_deduped_listings,
)
from forecourt.operators.grouping import (
    max_before,
    min_after,
    top_per_key,
    with_running_aggregates,
)
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize, releases_scratch

_CAR_MATCH_KEYS = ("brand", "model", "year", "mileage_km")


def audit_duplicates(listings: DataFrame) -> DataFrame:
    """Return each record's dedupe ``verdict``, the record that superseded it (``lost_to``) and its final ``survivor_id``."""
    link_deduped = materialize(
        prepare_link_deduped_listings(listings).select(
            *FEED_ORDER, "link", "fingerprint"
        )
    )
    duplicate_fingerprints = (
        link_deduped.groupBy("fingerprint")
        .agg(
            min_by("record_id", struct(*FEED_ORDER)).alias("survivor_id"),
            count("*").alias("rows"),
        )
        .filter(col("rows") > 1)
    )
    link_winners = lookup_join(
        link_deduped, duplicate_fingerprints, ["fingerprint"]
    ).select(
        "link",
        col("record_id").alias("winner_id"),
        coalesce("survivor_id", "record_id").alias("survivor_id"),
    )
    has_link = col("link").isNotNull()
    record_links = clean_links(listings.select("record_id", "link")).distinct()
    linked_records = lookup_join(
        record_links, link_winners.filter(has_link), ["link"], "inner"
    )
    records = linked_records.unionByName(
        link_winners.filter(~has_link).withColumn("record_id", col("winner_id"))
    )

    record_id = col("record_id")
    winner_id = col("winner_id")
    survivor_id = col("survivor_id")
    verdict = when(record_id != winner_id, "link_duplicate").when(
        record_id != survivor_id, "fingerprint_duplicate"
    )
    superseded_by = when(record_id != winner_id, winner_id).when(
        record_id != survivor_id, survivor_id
    )
    return records.select(
        record_id,
        verdict.otherwise("kept").alias("verdict"),
        superseded_by.alias("lost_to"),
        survivor_id,
    )


@releases_scratch
def cluster_duplicates(listings: DataFrame) -> DataFrame:
    """Cluster records transitively by link or fingerprint, and return each record's cluster ID and counts.

    Fingerprints of records without a title are ignored. Records that share a link are collapsed into one
    node before edges are built, and nodes that share a fingerprint connect only to the smallest node ID
    among them. The graph therefore has fewer edges than there are records, regardless of key skew.
    """
    records = materialize(
        fingerprint_listings(clean_links(listings))
        .select(
            "record_id",
            "link",
            when(col("title_key") != "", col("fingerprint")).alias("fingerprint"),
        )
        .distinct()
    )
    link_nodes = (
        records.filter(col("link").isNotNull())
        .groupBy("link")
        .agg(F.min("record_id").alias("ad"))
    )
    record_nodes = materialize(
        lookup_join(records, link_nodes, ["link"]).drop("link")
    ).withColumn("node", coalesce("ad", "record_id"))

    fingerprint_nodes = materialize(
        record_nodes.filter(col("fingerprint").isNotNull())
        .select("fingerprint", "node")
        .distinct()
    )
    node_bounds = fingerprint_nodes.groupBy("fingerprint").agg(
        F.min("node").alias("left"), F.max("node").alias("last")
    )
    edges = lookup_join(
        fingerprint_nodes,
        node_bounds.filter(col("left") != col("last")).drop("last"),
        ["fingerprint"],
        "inner",
    )
    components = connected_components(edges.select("left", col("node").alias("right")))

    members = materialize(
        lookup_join(
            record_nodes.drop("fingerprint"), components, ["node"], stored=True
        ).select(
            "record_id",
            (col("record_id") == col("ad")).alias("is_ad"),
            coalesce("component", "node").alias("component"),
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("record_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if("is_ad").alias("cluster_links"),
    )
    return lookup_join(members, clusters, ["component"]).select(
        "record_id", "cluster_id", "cluster_size", "cluster_links"
    )


def find_near_duplicates(listings: DataFrame, tolerance_percent: int = 5) -> DataFrame:
    """Match each merged listing to the closest in price with the same brand, model, year and mileage.

    Prices must be within ``tolerance_percent`` of the higher one. There are only three candidates: another
    listing at the same price, and the first at the next lower or higher price. They are derived from
    each group's distinct prices, which avoids a pairwise self-join.
    """
    cars = materialize(
        listings.select("record_id", "source", "price", *_CAR_MATCH_KEYS)
        .filter(col("price") > 0)
        .dropna(subset=_CAR_MATCH_KEYS)
    )
    price_keys = [*_CAR_MATCH_KEYS, "price"]
    listing = struct("price", "record_id", "source")
    price_levels = (
        top_per_key(cars, price_keys, ["record_id"], 2)
        .groupBy(*price_keys)
        .agg(F.min(listing).alias("first"), F.max(listing).alias("second"))
    )
    first = col("first")
    with_neighbours = with_running_aggregates(
        price_levels,
        _CAR_MATCH_KEYS,
        ["price"],
        below=max_before(first),
        above=min_after(first),
    )
    candidates = with_neighbours.filter(
        (first != col("second")) | coalesce("below", "above").isNotNull()
    )

    def score_candidate(candidate: Column) -> Column:
        price_gap = candidate["price"] - col("price")
        within_tolerance = (
            widen_to_decimal(F.abs(price_gap)) * 100
            <= widen_to_decimal(greatest(candidate["price"], "price"))
            * tolerance_percent
        )
        scored = struct(
            F.abs(price_gap).alias("distance"),
            candidate["record_id"].alias("twin_id"),
            price_gap.alias("price_gap"),
            (candidate["source"] == col("source")).alias("same_source"),
        )
        return when(
            within_tolerance & (candidate["record_id"] != col("record_id")), scored
        )

    nearest = array_min(
        transform(array("first", "second", "below", "above"), score_candidate)
    )
    matched = (
        lookup_join(cars, candidates, price_keys, "inner")
        .withColumn("twin", nearest)
        .filter(col("twin").isNotNull())
    )
    return matched.select(
        "record_id", "twin.twin_id", "twin.price_gap", "twin.same_source"
    )
