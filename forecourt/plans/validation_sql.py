"""DuckDB SQL reference queries for the validation jobs that do not train a model."""

FEATURE_DRIFT = """
WITH listings AS (
    SELECT CAST(date_trunc('month', make_timestamp(epoch_us(listed_at))) AS DATE) AS own_month, price, year, mileage_km,
           coalesce(COLUMNS('^(brand|model|fuel|transmission|deal_tag|province_city)$'), 'Unknown') AS '\\1'
    FROM market_listings
    WHERE price IS NOT NULL AND year IS NOT NULL AND mileage_km IS NOT NULL),
months AS (SELECT DISTINCT own_month AS month FROM listings WHERE own_month > (SELECT min(own_month) FROM listings)),
sides AS (SELECT *, CAST(own_month = month AS INT) AS is_own FROM months JOIN listings ON own_month <= month),
sizes AS (
    SELECT month, CAST(sum(is_own) AS BIGINT) AS listings, CAST(sum(1 - is_own) AS BIGINT) AS earlier_listings
    FROM sides GROUP BY month),
numbers AS (
    SELECT month, feature, value, sum(is_own) AS own, sum(1 - is_own) AS earlier
    FROM sides UNPIVOT (value FOR feature IN (price, year, mileage_km)) GROUP BY ALL),
accumulated AS (
    SELECT *, sum(own) OVER upwards AS own_up_to, sum(earlier) OVER upwards AS earlier_up_to,
           min(value) FILTER (earlier > 0) OVER whole AS low, max(value) FILTER (earlier > 0) OVER whole AS high
    FROM numbers
    WINDOW whole AS (PARTITION BY month, feature), upwards AS (PARTITION BY month, feature ORDER BY value)),
categories AS (
    SELECT month, feature, value, sum(is_own) AS own, sum(1 - is_own) AS earlier
    FROM sides UNPIVOT (value FOR feature IN (brand, model, fuel, transmission, deal_tag, province_city)) GROUP BY ALL)
SELECT month, feature, listings, earlier_listings,
       max(abs(own_up_to / listings - earlier_up_to / earlier_listings)) AS distance,
       CAST(sum(CASE WHEN value NOT BETWEEN low AND high THEN own ELSE 0 END) AS BIGINT) AS unseen
FROM accumulated JOIN sizes USING (month) GROUP BY ALL
UNION ALL
SELECT month, feature, listings, earlier_listings, sum(abs(own / listings - earlier / earlier_listings)) / 2,
       CAST(sum(CASE WHEN earlier = 0 THEN own ELSE 0 END) AS BIGINT)
FROM categories JOIN sizes USING (month) GROUP BY ALL
"""
