"""DuckDB reference queries for the history jobs. Tests compare job output against these."""

AD_SIGHTINGS = "SELECT DISTINCT * REPLACE (trim(link, ' ') AS link) FROM feed_listings WHERE trim(link, ' ') <> ''"

PRICE_HISTORY = f"""
WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY link ORDER BY seen_at, record_id) AS starts
    FROM ({AD_SIGHTINGS}) WHERE price IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY link ORDER BY seen_at, record_id)::INT AS version
    FROM marked
), runs AS (
    SELECT link, version, price, min(seen_at) AS valid_from, count(*) AS sightings FROM numbered GROUP BY ALL
)
SELECT link, version, price, valid_from, lead(valid_from) OVER ad AS valid_to, sightings,
       TRY_CAST(price::HUGEINT - lag(price) OVER ad AS BIGINT) AS change
FROM runs WINDOW ad AS (PARTITION BY link ORDER BY version)
"""

WEEKLY_TURNOVER = f"""
WITH stock AS (
    SELECT source, date_trunc('week', seen_at AT TIME ZONE 'UTC')::DATE AS week, link,
           last(price ORDER BY seen_at, record_id) AS price
    FROM ({AD_SIGHTINGS}) GROUP BY ALL
)
SELECT source, week, count(now.link) AS ads,
       count(*) FILTER (earlier.link IS NULL) AS added, count(*) FILTER (now.link IS NULL) AS removed,
       count(*) FILTER (now.price < earlier.price) AS cheaper, count(*) FILTER (now.price > earlier.price) AS dearer
FROM stock now FULL JOIN (SELECT * REPLACE (week + 7 AS week) FROM stock) earlier USING (source, week, link)
GROUP BY ALL HAVING ads > 0
"""

TIME_ON_MARKET = f"""
WITH ads AS (
    SELECT coalesce(first(brand ORDER BY seen_at, record_id), 'Unknown') AS brand,
           coalesce(first(model ORDER BY seen_at, record_id), 'Unknown') AS model,
           date_trunc('week', max(seen_at) AT TIME ZONE 'UTC')::DATE
               - date_trunc('week', min(seen_at) AT TIME ZONE 'UTC')::DATE AS days,
           max(seen_at) + INTERVAL 240 HOUR < (SELECT max(seen_at) FROM feed_listings) AS has_ended
    FROM ({AD_SIGHTINGS}) GROUP BY link
), counts AS (
    SELECT brand, model, (days // 7 + 1)::INT AS weeks,
           count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS still_open
    FROM ads GROUP BY ALL
), risks AS (
    SELECT *, sum(ended + still_open) OVER (PARTITION BY brand, model ORDER BY weeks DESC)::BIGINT AS at_risk
    FROM counts
)
SELECT brand, model, weeks, at_risk, ended, still_open,
       product(1 - ended / at_risk) OVER (PARTITION BY brand, model ORDER BY weeks) AS remaining_share
FROM risks
"""
