"""DuckDB SQL for spelling correction, lemmatization and POS tagging, with query builders for any review table."""

from plaudit.functions.text_sql import (
    NON_SPACE,
    SPACE,
    WORD_CHARACTER,
    split_normalized_words,
    matches,
    explode_tokens,
    word_class,
    split_words,
)
from plaudit.operators.morphology import PLURAL_SUFFIX_RULES


def _deletion_variants_sql(source: str, column: str) -> str:
    return f"""
    SELECT DISTINCT {column}, unnest([once[:cut] || once[cut + 2:] FOR cut IN range(length(once) + 1)]) AS variant
    FROM (SELECT {column},
                 unnest([{column}[:cut] || {column}[cut + 2:] FOR cut IN range(length({column}) + 1)]) AS once
          FROM {source} WHERE length({column}) <= 2 + (SELECT max(length(term)) FROM spelling_terms))"""


def suggest_corrections_sql(source: str) -> str:
    """Build the query that suggests corrections for out-of-vocabulary words.

    A recursive CTE computes edit distance by aligning words left to right and trying each edit at a mismatch.
    """
    return f"""
    WITH RECURSIVE strangers AS (
        SELECT word AS token, count(*) AS occurrences FROM ({explode_tokens(source, split_normalized_words("text"))})
        WHERE word NOT IN (SELECT term FROM spelling_terms) GROUP BY word),
    alignments(token, term, typed, meant, edits) AS (
        SELECT DISTINCT token, term, token, term, 0
        FROM ({_deletion_variants_sql("strangers", "token")})
        JOIN ({_deletion_variants_sql("spelling_terms", "term")}) USING (variant)
        UNION ALL
        SELECT token, term, typed[move[1] + 1:], meant[move[2] + 1:], edits + move[3]
        FROM (SELECT *, unnest(CASE WHEN typed[1] = meant[1] THEN [[1, 1, 0]]
                                    WHEN edits = 2 THEN []
                                    WHEN typed[1:2] = meant[2] || meant[1]
                                        THEN [[2, 2, 1], [1, 1, 1], [1, 0, 1], [0, 1, 1]]
                                    ELSE [[1, 1, 1], [1, 0, 1], [0, 1, 1]] END) AS move
              FROM alignments WHERE typed || meant <> ''))
    SELECT token, occurrences, coalesce(term, token) AS correction, edits AS distance
    FROM strangers
    LEFT JOIN (FROM alignments JOIN spelling_terms USING (term) WHERE typed || meant = '') USING (token)
    QUALIFY row_number() OVER (PARTITION BY token ORDER BY edits, frequency DESC, term) = 1"""


def correct_spelling_sql(source: str) -> str:
    return f"""
    SELECT review_id, coalesce(string_agg(coalesce(correction, word), ' ' ORDER BY place), '') AS text,
           count(distance)::INT AS n_corrected, (count(token) - count(distance))::INT AS n_unknown
    FROM (SELECT review_id FROM {source})
    LEFT JOIN ({explode_tokens(source, split_normalized_words("text"))}) USING (review_id)
    LEFT JOIN ({suggest_corrections_sql(source)}) ON word = token
    GROUP BY review_id"""


def most_frequent_analyses_sql(tag_pattern: str = "%") -> str:
    return f"""
    SELECT form, pos_tag, lemma FROM word_forms WHERE pos_tag LIKE '{tag_pattern}'
    QUALIFY row_number() OVER (PARTITION BY form ORDER BY tag_count DESC, pos_tag) = 1"""


def lemmatize_sql(source: str) -> str:
    return f"""
    SELECT review_id, coalesce(string_agg(coalesce(lemma, word), ' ' ORDER BY place), '') AS text,
           (count(*) FILTER (lemma <> word))::INT AS n_changed
    FROM (SELECT review_id FROM {source})
    LEFT JOIN ({explode_tokens(source, split_words("text"))}) USING (review_id)
    LEFT JOIN ({most_frequent_analyses_sql("N%")}) ON word = form
    GROUP BY review_id"""


SPELLING_SUGGESTIONS = suggest_corrections_sql("reviews")
CORRECTED_REVIEWS = correct_spelling_sql("reviews")
LEMMATIZED_REVIEWS = lemmatize_sql("reviews")

REVIEWS_LEMMATIZED_BY_SUFFIX = f"""
WITH tokens AS ({explode_tokens("reviews", split_words("text"))}),
singulars AS (
    SELECT word, first(term ORDER BY rule_no) AS lemma
    FROM (SELECT word, unnest({list(PLURAL_SUFFIX_RULES)}) AS plural, unnest({list(PLURAL_SUFFIX_RULES.values())}) AS singular,
                 unnest(range({len(PLURAL_SUFFIX_RULES)})) AS rule_no
          FROM (SELECT DISTINCT word FROM tokens))
    JOIN spelling_terms ON term = left(word, -length(plural)) || singular
    WHERE ends_with(word, plural) AND length(term) >= 3
    GROUP BY word)
SELECT review_id, coalesce(string_agg(coalesce(lemma, word), ' ' ORDER BY place), '') AS text,
       count(lemma)::INT AS n_changed
FROM reviews LEFT JOIN tokens USING (review_id) LEFT JOIN singulars USING (word)
GROUP BY review_id
"""

FREQUENCY_DICTIONARY = rf"""
SELECT term, sum(seen)::BIGINT AS corpus_count, sum(seen + listed)::BIGINT AS frequency
FROM (SELECT word AS term, 1 AS seen, 0 AS listed FROM ({explode_tokens("reviews", split_normalized_words("text"))})
      WHERE regexp_full_match(word, '\pL+')
      UNION ALL
      SELECT term, 0, frequency FROM spelling_terms WHERE term <> '' AND NOT regexp_matches(term, '{SPACE}'))
GROUP BY term
"""

REPAIRED_WORD_BREAKS = f"""
WITH tokens AS ({explode_tokens("reviews", split_normalized_words("text"))}),
joinable AS (
    SELECT a.review_id, a.place, a.word || b.word AS merged,
           a.place - row_number() OVER (PARTITION BY a.review_id ORDER BY a.place) AS chain
    FROM tokens a JOIN tokens b ON a.review_id = b.review_id AND a.place + 1 = b.place
    WHERE a.word || b.word IN (SELECT term FROM spelling_terms)
      AND NOT (a.word IN (SELECT term FROM spelling_terms) AND b.word IN (SELECT term FROM spelling_terms))),
merges AS (FROM joinable QUALIFY row_number() OVER (PARTITION BY review_id, chain ORDER BY place) % 2 = 1),
cuts AS (
    SELECT word, a.term || ' ' || b.term AS halves
    FROM (SELECT word, unnest(range(1, length(word))) AS cut
          FROM (SELECT word FROM tokens EXCEPT SELECT term FROM spelling_terms))
    JOIN spelling_terms a ON a.term = word[:cut]
    JOIN spelling_terms b ON b.term = word[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY word ORDER BY a.frequency::HUGEINT * b.frequency DESC, cut) = 1),
remaining AS (FROM tokens t ANTI JOIN merges m ON t.review_id = m.review_id AND t.place = m.place + 1)
SELECT review_id, coalesce(string_agg(coalesce(merged, halves, word), ' ' ORDER BY place), '') AS text,
       count(merged)::INT AS n_merged, (count(halves) FILTER (merged IS NULL))::INT AS n_split
FROM reviews LEFT JOIN remaining USING (review_id) LEFT JOIN merges USING (review_id, place) LEFT JOIN cuts USING (word)
GROUP BY review_id
"""

TAGGED_TOKENS = f"""
SELECT *, {word_class("pos_tag")} AS word_class
FROM (SELECT review_id, (place - 1)::INT AS token_no, word AS token,
             coalesce(pos_tag, CASE WHEN regexp_matches(word, '{WORD_CHARACTER}') THEN 'NN' ELSE 'SYM' END) AS pos_tag,
             coalesce(lemma, lower(word)) AS lemma
      FROM ({explode_tokens("reviews", matches("text", f"{WORD_CHARACTER}+|{NON_SPACE}"))})
      LEFT JOIN ({most_frequent_analyses_sql()}) ON lower(word) = form)
"""
