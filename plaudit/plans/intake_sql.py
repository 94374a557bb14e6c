"""DuckDB SQL for loading lexical resources and for profiling and validating input data."""

from plaudit.functions.text_sql import NON_SPACE, matches, trim, split_words

LABELLED_REVIEWS = (
    "SELECT * FROM reviews WHERE gold_label IN ('Negative', 'Neutral', 'Positive')"
)

OPINION_LEXICON = f"""
SELECT term, max(CASE list_name WHEN 'positive' THEN 1 ELSE -1 END) AS polarity,
       count(DISTINCT list_name) = 2 AS in_both
FROM (SELECT list_name, {trim("line")} AS term FROM opinion_lines WHERE line NOT LIKE ';%')
WHERE term <> '' AND list_name IN ('positive', 'negative')
GROUP BY term
"""

WORD_VECTORS = f"""
SELECT fields[1] AS term, line_no, vector
FROM (SELECT line_no, fields, list_transform(fields[2:], lambda field: TRY_CAST(field AS FLOAT)) AS vector
      FROM (SELECT line_no, {matches("line", NON_SPACE + "+")} AS fields FROM vector_lines))
WHERE len(vector) = 100 AND len(list_filter(vector, lambda number: isfinite(number))) = 100
QUALIFY line_no = max(line_no) OVER (PARTITION BY fields[1])
"""

VALIDATED_REQUESTS = f"""
SELECT request_id, CASE WHEN decoded IS NULL THEN 422 WHEN {trim("decoded")} = '' THEN 400 ELSE 200 END AS status,
       CASE WHEN status = 200 THEN decoded END AS text
FROM (SELECT request_id, CASE WHEN json_type(document, '$.text') = 'VARCHAR' THEN document ->> '$.text' END AS decoded
      FROM (SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS document FROM predict_requests))
"""

REVIEW_PROFILE = f"""
SELECT business_id, count(*) AS n_reviews,
       count(*) - count(source) AS null_source, count(*) - count(rating) AS null_rating,
       count(*) - count(text) AS null_text, count(*) - count(gold_label) AS null_gold_label,
       count(*) - count(posted_at) AS null_posted_at,
       avg(len({split_words("text")})) AS mean_words, max(len({split_words("text")}))::INT AS max_words
FROM reviews
GROUP BY business_id
"""

RATING_DISTRIBUTION = """
SELECT business_id, rating, count(*) AS n_reviews, count(*) / sum(count(*)) OVER (PARTITION BY business_id) AS share
FROM reviews
WHERE rating IS NOT NULL
GROUP BY business_id, rating
"""

FIRST_AND_LAST_REVIEWS = """
SELECT business_id, edge,
       row_number() OVER (
           PARTITION BY business_id, edge ORDER BY CASE edge WHEN 'first' THEN review_id ELSE -review_id END
       )::INT AS place,
       review_id, rating, text
FROM (SELECT *, unnest(['first', 'last']) AS edge FROM reviews)
QUALIFY place <= 10
"""

REVIEWS_DEDUPLICATED_BY_TEXT = """
SELECT review_id, business_id, source, rating, text, count(*) OVER (PARTITION BY text) AS copies
FROM reviews
QUALIFY review_id = min(review_id) OVER (PARTITION BY text)
"""
