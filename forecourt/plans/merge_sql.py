"""DuckDB reference queries for the merge reports. Tests compare job output against these.

DuckDB does not support NFKC normalization, so jobs that normalize titles or links have no reference query.
"""

FIELD_COMPLETENESS = """
WITH flags AS (
    SELECT source, COLUMNS('^(brand|title|transmission|fuel|model|deal_tag|province_city|link)$') IN ('', 'Unknown'),
           price <= 0 AS price, mileage_km <= 0 AS mileage_km, year <= 0 AS year
    FROM (SELECT DISTINCT * FROM feed_listings)
)
SELECT source, field, count(*) AS records, count(*) FILTER (blank IS NULL) AS "nulls",
       count(*) FILTER (blank) AS blanks, count(*) FILTER (NOT blank) / count(*) AS filled_share
FROM flags UNPIVOT INCLUDE NULLS (blank FOR field IN (COLUMNS(* EXCLUDE (source))))
GROUP BY ALL
"""
