"""DuckDB reference queries that the tests use to verify the final output of the listing streaming jobs."""

from forecourt.plans.history_sql import AD_SIGHTINGS

PRICE_DROPS = f"""
SELECT link, title, seen_at, price, max(price) OVER ad AS peak_price, peak_price - price AS reduction
FROM ({AD_SIGHTINGS}) WHERE price > 0 WINDOW ad AS (PARTITION BY link)
QUALIFY row_number() OVER (ad ORDER BY seen_at DESC, record_id DESC) = 1
    AND 100 * price::HUGEINT <= 95 * peak_price::HUGEINT
"""

ON_SALE_SPELLS = f"""
WITH marked AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY link ORDER BY seen_at) + INTERVAL 240 HOUR AS after_gap
    FROM ({AD_SIGHTINGS})
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY link ORDER BY seen_at) AS spell FROM marked
)
SELECT link, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS sightings,
       min(price) FILTER (price > 0) AS low_price
FROM numbered GROUP BY link, spell
"""
