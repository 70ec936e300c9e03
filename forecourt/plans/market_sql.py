"""DuckDB reference queries for the market jobs. Tests compare job output against these."""

PRICE_GUIDE = """
SELECT coalesce(brand, 'Unknown') AS brand, coalesce(model, 'Unknown') AS model, year, count(*) AS listings,
       quantile_cont(price::DOUBLE, 0.25) AS p25, median(price::DOUBLE) AS median_price,
       quantile_cont(price::DOUBLE, 0.75) AS p75, median(mileage_km::DOUBLE) FILTER (mileage_km >= 0) AS median_km
FROM market_listings WHERE price > 0 AND year IS NOT NULL GROUP BY 1, 2, 3
"""

PRICE_PREMIUMS = """
WITH compared AS (
    SELECT *, median(price::DOUBLE) OVER peers AS peer_price
    FROM market_listings WHERE price > 0 AND brand IS NOT NULL AND model IS NOT NULL AND year IS NOT NULL
    WINDOW peers AS (PARTITION BY brand, model, year) QUALIFY count(*) OVER peers > 1
)
SELECT attribute, coalesce(given, 'Unknown') AS value, count(*) AS listings,
       count(*) FILTER (price < peer_price) AS below_peers, median(price / peer_price) AS median_ratio
FROM compared UNPIVOT INCLUDE NULLS (given FOR attribute IN (province_city, fuel, transmission, deal_tag, source))
GROUP BY ALL
"""

PRICE_OUTLIERS = """
SELECT listing_id, price,
       median(price::DOUBLE) FILTER (price > 0)
           OVER (PARTITION BY coalesce(brand, 'Unknown'), coalesce(model, 'Unknown')) AS median_price,
       CASE WHEN price <= 0 THEN 'not_positive'
            WHEN 10 * price::DOUBLE < median_price THEN 'too_low'
            WHEN price > 10 * median_price THEN 'too_high' END AS reason
FROM market_listings QUALIFY reason IS NOT NULL
"""

COMPARABLE_LISTINGS = """
WITH candidates AS (
    SELECT request_id, listing_id, price,
           20000 * abs(floor(r.year) - l.year) + abs(floor(r.mileage) - l.mileage_km) AS distance
    FROM (SELECT DISTINCT * FROM price_requests) r
    JOIN market_listings l ON nullif(lower(trim(r.brand, ' ')), '') = lower(trim(l.brand, ' '))
                          AND nullif(lower(trim(r.model, ' ')), '') = lower(trim(l.model, ' '))
    WHERE isfinite(r.year) AND isfinite(r.mileage) AND price > 0 AND l.year IS NOT NULL AND mileage_km IS NOT NULL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, listing_id)::INT AS rank,
       listing_id, price, distance
FROM candidates QUALIFY rank <= 5
"""

BEST_VALUE_LISTINGS = """
WITH cars AS (
    SELECT listing_id, brand, model, year, mileage_km, price FROM market_listings
    WHERE brand IS NOT NULL AND model IS NOT NULL AND price >= 500 AND year BETWEEN 1980 AND 2026 AND mileage_km >= 0
)
SELECT * FROM cars c WHERE NOT EXISTS (
    SELECT 1 FROM cars r
    WHERE r.brand = c.brand AND r.model = c.model
      AND r.price <= c.price AND r.mileage_km <= c.mileage_km AND r.year >= c.year
      AND (r.price < c.price OR r.mileage_km < c.mileage_km OR r.year > c.year))
"""
