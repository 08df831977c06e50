"""DuckDB queries for the parts of the corpus jobs that can be expressed in SQL."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

EXACT_DUPLICATE_DOCUMENTS = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(folded) AS text_sha256
FROM (SELECT doc_id, {_ASCII_LOWER.format("coalesce(text, '')")} AS folded FROM documents)
WINDOW copies AS (PARTITION BY folded)
"""

REVISITED_PAGES = """
SELECT page_id, payload_bytes, IF(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS original
    FROM pages
)
"""

LONGEST_URL_RULES = f"""
WITH rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
), urls AS (
    SELECT page_id, {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

FILTER_INTERACTIONS = r"""
WITH RECURSIVE letters(letter) AS (SELECT unnest(['A', 'B', 'C', 'D', 'E'])),
orders(filter_order) AS (
    SELECT '' UNION ALL SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)
), texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part, quality, toxic, concat(
        IF(len(words) < 50, 'A', ''),
        IF(100 * len(list_distinct(words)) < 65 * len(words), 'B', ''),
        IF(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', ''),
        IF(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        IF(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)
), fates AS (
    SELECT *, strpos(filter_order, letter) AS step, contains(failed, letter) AS fails,
        translate(failed, filter_order[:step - 1], '') != failed AS is_gone
    FROM (SELECT *, count(*) AS n FROM judged GROUP BY ALL), orders, letters
    WHERE length(filter_order) = 5
)
SELECT part, filter_order, step::INT AS step,
    sum(IF(NOT is_gone AND NOT fails, n, 0))::BIGINT AS kept,
    sum(IF(NOT is_gone AND fails, n, 0))::BIGINT AS removed,
    sum(IF(is_gone AND fails, n, 0))::BIGINT AS redundant,
    sum(IF(failed = letter, n, 0))::BIGINT AS unique_fails,
    sum(IF(NOT is_gone AND fails AND quality = 1, n, 0))::BIGINT AS good_lost,
    sum(IF(NOT is_gone AND fails AND toxic = 1, n, 0))::BIGINT AS toxic_lost,
    sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley,
    letter AS "filter"
FROM fates
GROUP BY part, filter_order, step, letter
"""
