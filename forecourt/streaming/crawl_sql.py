"""DuckDB reference queries that the tests use to verify the final output of the crawl streaming jobs."""

CRAWL_HEALTH = """
SELECT layout, date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, count(*) AS captures,
       count(*) FILTER (status = 200) AS ok, count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status IS NULL) AS no_response, count(*) FILTER (status NOT IN (200, 429)) AS failed
FROM (SELECT DISTINCT capture_id, layout, fetched_at, status FROM result_pages) GROUP BY ALL
"""

SEARCH_PROGRESS = """
SELECT s.search_id, count(DISTINCT capture_id) AS attempts,
       count(DISTINCT page_no) FILTER (status = 200) AS ok_pages,
       min(fetched_at) FILTER (status = 200) AS first_ok_at, ok_pages = 0 AS stalled
FROM searches s LEFT JOIN result_pages p
  ON p.search_id = s.search_id AND fetched_at BETWEEN started_at AND started_at + INTERVAL 1 HOUR
GROUP BY s.search_id
"""
