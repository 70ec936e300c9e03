"""Compare listings of the same model without an all-pairs join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
)

from forecourt.operators.grouping import (
    min_before,
    sum_before,
    top_per_key,
    with_running_aggregates,
)
from forecourt.operators.joins import lookup_join
from forecourt.sources.storage import materialize

_MODEL_KEYS = ("brand", "model")
_MODEL_YEAR_KEYS = (*_MODEL_KEYS, "year")
_POINT_KEYS = (*_MODEL_YEAR_KEYS, "mileage")


def nearest_listings(
    requests: DataFrame, listings: DataFrame, k: int, km_per_year: int
) -> DataFrame:
    """Return each request's ``k`` nearest listings of the same brand and model, with ``rank`` and ``distance``.

    Both inputs need non-null ``brand``, ``model``, ``year`` and ``mileage``, the last two as doubles.
    One year of difference counts as ``km_per_year`` of mileage, and ties go to the smaller ``listing_id``.

    Requests and listings are sorted together by mileage within each model and year, so only the ``k``
    distinct mileages on either side of a request are candidates. The result is exact for all
    distances that a double represents exactly, which is up to 2^53.
    """
    listing_points = materialize(
        top_per_key(listings, _POINT_KEYS, ["listing_id"], k)
        .groupBy(*_POINT_KEYS)
        .agg(collect_list(struct("listing_id", "price")).alias("cars"))
    )
    probes = _find_candidate_years(
        requests.select(*_POINT_KEYS).distinct(), listing_points, k, km_per_year
    )

    is_listing = col("cars").isNotNull()
    all_points = listing_points.unionByName(probes, allowMissingColumns=True)
    indexed = materialize(
        with_running_aggregates(
            all_points,
            _MODEL_YEAR_KEYS,
            ["mileage"],
            stop=sum_before(is_listing.cast("int")),
        )
    )
    neighbour_indices = indexed.filter(~is_listing).select(
        *_MODEL_YEAR_KEYS,
        "asked_year",
        col("mileage").alias("asked_mileage"),
        explode(sequence(greatest(col("stop") - k, lit(0)), col("stop") + k - 1)).alias(
            "stop"
        ),
    )
    distance = km_per_year * _years_apart(col("year")) + F.abs(
        col("mileage") - col("asked_mileage")
    )
    candidates = neighbour_indices.join(
        indexed.filter(is_listing).drop("asked_year"), [*_MODEL_YEAR_KEYS, "stop"]
    ).select(
        *_MODEL_KEYS,
        col("asked_year").alias("year"),
        col("asked_mileage").alias("mileage"),
        distance.alias("distance"),
        inline("cars"),
    )
    return lookup_join(
        requests,
        top_per_key(candidates, _POINT_KEYS, ["distance", "listing_id"], k),
        _POINT_KEYS,
        "inner",
    )


def _find_candidate_years(
    query_points: DataFrame, listing_points: DataFrame, k: int, km_per_year: int
) -> DataFrame:
    """Pair each query point with the years that may contain one of its ``k`` nearest listings.

    Mileages are grouped into buckets of width ``km_per_year``. If the point's bucket has ``k`` listings
    within some radius in years, all listings outside that radius are more distant and can be pruned.
    """
    mileage_bucket = (col("mileage") - pmod("mileage", lit(km_per_year))).alias("band")
    bucket_years = (
        listing_points.groupBy(*_MODEL_YEAR_KEYS, mileage_bucket)
        .agg(least(F.sum(array_size("cars")), lit(k)).cast("int").alias("cars"))
        .groupBy(*_MODEL_KEYS, "band")
        .agg(flatten(collect_list(array_repeat("year", "cars"))).alias("band_years"))
    )
    model_years = listing_points.groupBy(*_MODEL_KEYS).agg(
        collect_set("year").alias("years")
    )
    queries = query_points.select(
        *_MODEL_KEYS, col("year").alias("asked_year"), "mileage", mileage_bucket
    )
    queries = lookup_join(
        lookup_join(queries, bucket_years, [*_MODEL_KEYS, "band"]),
        model_years,
        _MODEL_KEYS,
        "inner",
    )
    year_radius = coalesce(
        get(sort_array(transform("band_years", _years_apart)), k - 1), lit(float("inf"))
    )
    probes = queries.withColumn("reach", year_radius).withColumn(
        "year", explode("years")
    )
    return probes.filter(_years_apart(col("year")) <= col("reach")).select(
        *_POINT_KEYS, "asked_year"
    )


def _years_apart(year: Column) -> Column:
    return F.abs(year - col("asked_year"))


def pareto_optimal_listings(listings: DataFrame) -> DataFrame:
    """Return the listings on each brand and model's Pareto frontier of price, mileage and year.

    Within a year, in ascending mileage order, a listing is non-dominated if it sets a new minimum price.
    Those few are then replicated into each older year, where the same filter is applied again.
    """
    min_prices = listings.groupBy(*_MODEL_YEAR_KEYS, "mileage_km").agg(
        F.min("price").alias("price")
    )
    yearly_frontier = materialize(
        _filter_running_price_minima(min_prices.withColumn("native", lit(True)))
    )
    model_years = yearly_frontier.groupBy(*_MODEL_KEYS).agg(
        collect_set("year").alias("years")
    )
    replicated = (
        lookup_join(yearly_frontier, model_years, _MODEL_KEYS)
        .withColumn(
            "against", explode(F.filter("years", lambda year: year <= col("year")))
        )
        .withColumns({"native": col("against") == col("year"), "year": col("against")})
        .select(*yearly_frontier.columns)
    )
    frontier = _filter_running_price_minima(replicated).filter("native").drop("native")
    return lookup_join(listings, frontier, frontier.columns, "inner")


def _filter_running_price_minima(points: DataFrame) -> DataFrame:
    """Keep points that set a new minimum price for their model and year, in mileage order. Replicas from newer years win ties."""
    order = ["mileage_km", "price", "native"]
    with_running_min = with_running_aggregates(
        points, _MODEL_YEAR_KEYS, order, lowest=min_before(col("price"))
    )
    return with_running_min.filter(
        col("lowest").isNull() | (col("price") < col("lowest"))
    ).drop("lowest")
