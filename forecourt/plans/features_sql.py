"""DuckDB reference queries for the feature jobs. Tests compare job output against these."""

TOP_MODELS = """
WITH counts AS (
    SELECT coalesce(model, 'Unknown') AS model, count(*) AS listings
    FROM market_listings WHERE price IS NOT NULL GROUP BY 1
)
SELECT (row_number() OVER ranking)::INT AS rank, model, listings,
       sum(listings) OVER ranking / sum(listings) OVER () AS cumulative_share
FROM counts WINDOW ranking AS (ORDER BY listings DESC, model) QUALIFY rank <= 40
"""

COMPARISON_FRAME = f"""
SELECT listing_id,
       CASE WHEN year > 2025 THEN 0 ELSE 2025 - year::DOUBLE END AS age,
       mileage_km::DOUBLE AS mileage,
       CASE WHEN mileage_km > 0 THEN price / mileage_km END AS price_per_km,
       coalesce(brand, 'Unknown') AS brand,
       CASE WHEN coalesce(model, 'Unknown') IN (SELECT model FROM ({TOP_MODELS}))
            THEN coalesce(model, 'Unknown') ELSE 'Other' END AS model_reduced,
       coalesce(fuel, 'Unknown') AS fuel,
       coalesce(transmission, 'Unknown') AS transmission,
       coalesce(deal_tag, 'Unknown') AS deal_tag,
       coalesce(province_city, 'Unknown') AS province_city,
       coalesce(title, 'Unknown') AS title,
       price::DOUBLE AS price
FROM market_listings WHERE price IS NOT NULL
"""

SPLIT_TRAIN_TEST = """
SELECT listing_id,
       CASE WHEN ('0x' || md5('42:' || listing_id)[:8])::BIGINT % 5 = 0 THEN 'test' ELSE 'train' END AS split,
       CASE WHEN split = 'train' THEN ('0x' || md5('fold:42:' || listing_id)[:8])::BIGINT % 3 END::INT AS fold
FROM market_listings WHERE price IS NOT NULL
"""

_SPLIT_FRAME = f"({COMPARISON_FRAME}) JOIN ({SPLIT_TRAIN_TEST}) USING (listing_id)"
_CATEGORIES = "brand, model_reduced, fuel, transmission, deal_tag, province_city"
_CATEGORY_VALUES = (
    f"(UNPIVOT (FROM {_SPLIT_FRAME}) ON {_CATEGORIES} INTO NAME feature VALUE value)"
)


def _training_aggregate(aggregate: str, column: str) -> str:
    return f"{aggregate}({column}) FILTER (split = 'train') OVER ()"


def _impute_sql(column: str) -> str:
    return f"coalesce({column}, {_training_aggregate('median', column)}) AS {column}_filled"


def _standardize_sql(column: str) -> str:
    mean, stddev = (
        _training_aggregate(aggregate, f"{column}_filled")
        for aggregate in ("avg", "stddev_pop")
    )
    return (
        f"({column}_filled - {mean}) / coalesce(nullif({stddev}, 0), 1) AS {column}_z"
    )


IMPUTE_AND_STANDARDIZE = f"""
SELECT *, {_standardize_sql("age")}, {_standardize_sql("mileage")}, {_standardize_sql("price_per_km")}
FROM (SELECT listing_id, split, {_impute_sql("age")}, {_impute_sql("mileage")}, {_impute_sql("price_per_km")} FROM {_SPLIT_FRAME})
"""

ONE_HOT_VOCABULARY = f"""
WITH counts AS (
    SELECT feature, value, count(*) FILTER (split = 'train') AS train_rows,
           count(*) FILTER (split = 'test') AS test_rows
    FROM {_CATEGORY_VALUES} GROUP BY ALL
)
SELECT feature, value,
       CASE WHEN train_rows > 0
            THEN row_number() OVER (PARTITION BY feature, train_rows > 0 ORDER BY value) - 1 END::INT AS slot,
       train_rows, test_rows
FROM counts
"""

ASSEMBLE_FEATURES = f"""
WITH indicators AS (
    SELECT feature, value,
           2 + row_number() OVER (ORDER BY list_position(string_split('{_CATEGORIES}', ', '), feature), slot) AS place
    FROM ({ONE_HOT_VOCABULARY}) WHERE slot IS NOT NULL
)
SELECT listing_id, unnest([0, 1, 2]) AS position, unnest(['age', 'mileage', 'price_per_km']) AS name,
       unnest([age_z, mileage_z, price_per_km_z]) AS value
FROM ({IMPUTE_AND_STANDARDIZE})
UNION ALL
SELECT listing_id, place::INT, feature || '=' || value, 1 FROM {_CATEGORY_VALUES} JOIN indicators USING (feature, value)
"""

BASELINE_METRICS = f"""
WITH labelled AS (
    SELECT split, price, coalesce(brand, 'Unknown') AS brand, coalesce(model, 'Unknown') AS model,
           unnest(['plain', 'log']) AS target, unnest([price::DOUBLE, ln(1 + price::DOUBLE)]) AS label
    FROM market_listings JOIN ({SPLIT_TRAIN_TEST}) USING (listing_id) WHERE price >= 0
), errors AS (
    SELECT target, split,
           coalesce(avg(label) FILTER (split = 'train') OVER (PARTITION BY target, brand, model),
                    avg(label) FILTER (split = 'train') OVER (PARTITION BY target)) AS mean,
           price - CASE target WHEN 'log' THEN exp(mean) - 1 ELSE mean END AS error
    FROM labelled
)
SELECT target, split, count(*) AS listings, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse
FROM errors GROUP BY ALL
"""

UNSEEN_REQUEST_CATEGORIES = """
WITH known AS (
    SELECT feature, coalesce(given, 'Unknown') AS value, count(*) AS listings
    FROM market_listings UNPIVOT INCLUDE NULLS (given FOR feature IN (brand, model, fuel, transmission, province_city))
    WHERE price IS NOT NULL AND year IS NOT NULL AND mileage_km IS NOT NULL GROUP BY ALL
), asked AS (
    SELECT feature, coalesce(nullif(given, ''), 'Unknown') AS value, count(DISTINCT request_id) AS requests
    FROM price_requests UNPIVOT INCLUDE NULLS (given FOR feature IN (brand, model, fuel, transmission, province_city))
    GROUP BY ALL
)
SELECT *, (SELECT first(k.value ORDER BY k.listings DESC, k.value) FROM known k
           WHERE k.feature = a.feature AND lower(trim(k.value, ' ')) = lower(trim(a.value, ' '))) AS suggestion
FROM asked a ANTI JOIN known USING (feature, value)
"""
