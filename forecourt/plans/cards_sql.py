"""DuckDB reference queries for the card jobs. Tests compare job output against these."""

_SPACE = r"[\t-\r\x1c-\x20\x85\p{Z}]"
_WORD = r"[\p{L}\p{N}_]"
_NOT_WORD = r"[^\p{L}\p{N}_]"


def _parse_amount(column: str) -> str:
    return f"TRY_CAST(regexp_replace({column}, '[^0-9]', '', 'g') AS BIGINT)"


# Both matching rules are correlated subqueries that expect the cards table to be aliased as c.
_FIRST_MODEL = """(
    SELECT arg_min(m.model, m.priority) FROM model_catalog m
    WHERE m.brand = lower(c.brand) AND contains(lower(c.title), lower(m.model)))"""

_LONGEST_MODEL = rf"""(
    SELECT first(m.model ORDER BY length(m.model) DESC, m.priority) FROM model_catalog m
    WHERE m.brand = lower(c.brand) AND regexp_matches(
        lower(split_part(CASE WHEN regexp_matches(c.title, '^[0-9]{{4}}{_SPACE}')
                              THEN regexp_extract(c.title, '^[0-9]{{4}}{_SPACE}+([^\n]*)', 1)
                              ELSE c.title END, '|', 1)),
        CASE WHEN regexp_matches(m.model, '^{_WORD}') THEN '(^|{_NOT_WORD})' ELSE '{_WORD}' END
        || '\Q' || lower(m.model) || '\E'
        || CASE WHEN regexp_matches(m.model, '{_WORD}$') THEN '($|{_NOT_WORD})' ELSE '{_WORD}' END))"""

MATCH_MODEL_FIRST = f"""
SELECT card_id, TRY_CAST(regexp_extract(title, '^[0-9]{{4}}') AS BIGINT) AS year, {_FIRST_MODEL} AS model
FROM cards_a c
"""

MATCH_MODEL_LONGEST = f"""
SELECT card_id, TRY_CAST(regexp_extract(title, '^([0-9]{{4}}){_SPACE}', 1) AS BIGINT) AS year,
       {_LONGEST_MODEL} AS model
FROM cards_b c
"""

CLASSIFY_CARD_DETAILS = """
WITH texts AS (
    SELECT card_id, lower(unnest(details)) AS text, generate_subscripts(details, 1) AS place FROM cards_b
), routed AS (
    SELECT *, upper(text[1]) || text[2:] AS label,
           CASE WHEN contains(text, 'km') THEN 1
                WHEN regexp_matches(text, 'automatic|manual') THEN 2
                WHEN regexp_matches(text, 'gas|diesel|electric|hybrid') THEN 3 END AS slot
    FROM texts
)
SELECT card_id,
       arg_max(text, place) FILTER (slot = 1) AS mileage_text,
       arg_max(label, place) FILTER (slot = 2) AS transmission,
       arg_max(label, place) FILTER (slot = 3) AS fuel,
       CASE WHEN deal_text ILIKE '%great%' THEN 'Great' WHEN deal_text ILIKE '%good%' THEN 'Good'
            WHEN deal_text ILIKE '%fair%' THEN 'Fair' WHEN deal_text ILIKE '%over%' THEN 'Overpriced'
            ELSE 'Unknown' END AS deal_tag
FROM cards_b LEFT JOIN routed USING (card_id)
GROUP BY card_id, deal_text
"""

TYPE_CARDS_B = f"""
SELECT card_id, lower(brand) AS brand, title, {_parse_amount("price")} AS price, {_parse_amount("mileage_text")} AS mileage_km,
       transmission, fuel, year, model, deal_tag, province_city,
       CASE WHEN href <> '' AND href NOT LIKE 'http%' THEN 'https://lot-b.example' || href ELSE href END AS link
FROM cards_b JOIN ({CLASSIFY_CARD_DETAILS}) USING (card_id) JOIN ({MATCH_MODEL_LONGEST}) USING (card_id)
"""

MATCHER_DISAGREEMENTS = f"""
WITH matched AS (
    SELECT lower(brand) AS brand, count(*) OVER (PARTITION BY lower(brand)) AS of_brand,
           coalesce({_FIRST_MODEL}, 'Unknown') AS first_model,
           coalesce({_LONGEST_MODEL}, 'Unknown') AS longest_model
    FROM (SELECT brand, title FROM cards_a UNION ALL SELECT brand, title FROM cards_b) c
)
SELECT brand, first_model, longest_model, count(*) AS cards, count(*) / max(of_brand) AS share
FROM matched WHERE first_model <> longest_model GROUP BY ALL
"""

CATALOG_COVERAGE = """
WITH hits AS (
    SELECT m.brand, m.priority, m.priority = min(m.priority) OVER (PARTITION BY card_id) AS wins
    FROM cards_a c JOIN model_catalog m ON m.brand = lower(c.brand) AND contains(lower(title), lower(model))
)
SELECT brand, priority, model, count(wins) AS contained, count(*) FILTER (wins) AS won,
       CASE WHEN contained = 0 THEN 'unused' WHEN won = 0 THEN 'hidden' ELSE 'used' END AS status
FROM model_catalog LEFT JOIN hits USING (brand, priority)
GROUP BY brand, priority, model
"""

CATALOG_GAP_TERMS = rf"""
WITH terms AS (
    SELECT lower(brand) AS brand, title, model, unnest(regexp_extract_all(lower(title), '[\p{{L}}\p{{N}}]+')) AS term
    FROM cards_b JOIN ({MATCH_MODEL_LONGEST}) USING (card_id)
), gaps AS (
    SELECT brand, term, count(DISTINCT title) AS titles
    FROM terms WHERE NOT regexp_full_match(term, '[0-9]+') GROUP BY ALL HAVING count(model) = 0
)
SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY titles DESC, term)::INT AS rank, term, titles
FROM gaps QUALIFY rank <= 5
"""

PRICE_TEXT_AUDIT = f"""
WITH prices AS (
    SELECT layout, regexp_replace(coalesce(price, ''), '[0-9]+', '9', 'g') AS shape, {_parse_amount("price")} AS amount
    FROM (SELECT 'a' AS layout, price FROM cards_a UNION ALL SELECT 'b', price FROM cards_b)
)
SELECT layout, shape, count(*) AS cards, count(amount) AS parsed, min(amount) AS min_amount, max(amount) AS max_amount
FROM prices GROUP BY ALL
"""
