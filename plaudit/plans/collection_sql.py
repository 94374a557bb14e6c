"""DuckDB reference queries for the collection jobs."""

from plaudit.functions.text_sql import trim, utc_timestamp

_STATE_SCRIPT_PATTERN = r"""(?s)<script\s(?:[^>]*\s)?id\s*=\s*["'']?__NEXT_DATA__["'']?(?:\s[^>]*)?>(.*?)</script"""

PARSED_PAGES = f"""
SELECT *, CASE WHEN outcome = 'ok' THEN listed::JSON[] ELSE [] END AS entries
FROM (
    SELECT * EXCLUDE (html),
           regexp_extract_all(html, '{_STATE_SCRIPT_PATTERN}', 1)[1] AS state,
           json_extract(CASE WHEN json_valid(state) THEN state END, '$.props.pageProps.reviews') AS listed,
           CASE WHEN status_code IS DISTINCT FROM 200 THEN 'failed'
                WHEN state IS NULL THEN 'no_state'
                WHEN NOT json_valid(state) THEN 'bad_json'
                WHEN json_type(listed) IS DISTINCT FROM 'ARRAY' THEN 'no_list'
                ELSE 'ok' END AS outcome
    FROM (SELECT DISTINCT * FROM review_pages))
"""

PAGE_ENTRIES = f"""
SELECT fetch_id, (place - 1)::INT AS entry_no, business_id, source, (entry ->> 'rating')::INT AS rating,
       {trim("concat(entry ->> 'title', '. ', entry ->> 'text')")} AS text,
       entry ->> 'id' AS site_review_id, {utc_timestamp("fetched_at")} AS seen_at
FROM (SELECT fetch_id, business_id, source, fetched_at,
             unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
      FROM ({PARSED_PAGES}))
"""

COLLECTED_REVIEWS = f"""
SELECT fetch_id, entry_no, business_id, source, rating, text
FROM ({PAGE_ENTRIES})
WHERE length(text) > 10
QUALIFY row_number() OVER (PARTITION BY text ORDER BY fetch_id, entry_no) = 1
"""

PAGE_AUDIT = f"""
SELECT fetch_id, url, outcome, len(entries)::INT AS n_entries, coalesce(usable, 0)::INT AS n_usable
FROM ({PARSED_PAGES})
LEFT JOIN (SELECT fetch_id, count(*) AS usable FROM ({PAGE_ENTRIES}) WHERE length(text) > 10 GROUP BY 1) USING (fetch_id)
"""

CURRENT_REVIEWS = f"""
SELECT source, site_review_id, business_id, rating, text,
       min(seen_at) OVER review AS first_seen_at, max(seen_at) OVER review AS last_seen_at
FROM ({PAGE_ENTRIES})
WHERE site_review_id IS NOT NULL
WINDOW review AS (PARTITION BY source, site_review_id)
QUALIFY row_number() OVER (PARTITION BY source, site_review_id ORDER BY seen_at DESC, fetch_id DESC, entry_no DESC) = 1
"""

CSV_ROUND_TRIP_REVIEWS = "SELECT review_id, nullif(source, '') AS source, rating, nullif(text, '') AS text FROM reviews"
