"""DuckDB reference queries for the load jobs. Tests compare job output against these."""

from forecourt.plans.history_sql import AD_SIGHTINGS

CURRENT_LISTINGS = f"""
SELECT link, record_id, source, title, price, mileage_km,
       min(seen_at) OVER ad AS first_seen, max(seen_at) OVER ad AS last_seen, count(*) OVER ad AS sightings
FROM ({AD_SIGHTINGS}) WINDOW ad AS (PARTITION BY link)
QUALIFY row_number() OVER (ad ORDER BY seen_at DESC, record_id DESC) = 1
"""
