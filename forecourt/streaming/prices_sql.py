"""DuckDB reference query that the tests use to verify the final output of the market price streaming job."""

MARKET_PRICES = """
WITH placed AS (
    SELECT brand, price::DOUBLE AS price, date_trunc('week', listed_at AT TIME ZONE 'UTC') AS monday,
           unnest([0, 7, 14, 21]) AS days_back
    FROM market_listings WHERE price > 0
)
SELECT (monday - to_days(days_back)) AT TIME ZONE 'UTC' AS window_start, coalesce(brand, 'Unknown') AS brand,
       count(*) AS listings, avg(price) AS mean_price, geomean(price) AS typical_price
FROM placed GROUP BY 1, 2
"""
