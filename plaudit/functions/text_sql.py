"""DuckDB equivalents of the column functions, used in the reference SQL for job results."""

SPACE = r"[\t-\r\x{85}\p{Z}]"
NON_SPACE = r"[^\t-\r\x{85}\p{Z}]"
WORD_CHARACTER = r"[\p{L}\p{N}_]"
NON_WORD_CHARACTER = r"[^\p{L}\p{N}_]"
CLASS_LIST = "['Negative', 'Neutral', 'Positive']"


def matches(text: str, pattern: str) -> str:
    return f"regexp_extract_all(coalesce({text}, ''), '{pattern}')"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def strip_punctuation(text: str) -> str:
    return f"regexp_replace({text}, '[[:punct:]]', '', 'g')"


def split_words(text: str) -> str:
    return matches(f"lower({text})", f"{NON_SPACE}+")


def split_normalized_words(text: str) -> str:
    return split_words(strip_punctuation(text))


def extract_terms(text: str) -> str:
    return matches(f"lower({text})", f"{WORD_CHARACTER}{{2,}}")


def topics(text: str) -> str:
    return f"""string_split(coalesce(nullif(concat_ws(', ',
        CASE WHEN regexp_matches(lower({text}), 'loan|mortgage|heloc|bridge|rates|refinancing') THEN 'Loans' END,
        CASE WHEN regexp_matches(lower({text}), 'teller|staff|personnel|manager|helpful|polite|employee|service')
             THEN 'Customer Service' END,
        CASE WHEN regexp_matches(lower({text}), 'app|online|web|site|atm|debit|card|face id')
             THEN 'Digital Banking' END), ''), 'General'), ', ')"""


def subject_tag(text: str) -> str:
    return f"array_to_string({topics(text)}, ', ')"


def label_by_sign(score: str) -> str:
    return f"CASE WHEN {score} > 0 THEN 'Positive' WHEN {score} < 0 THEN 'Negative' ELSE 'Neutral' END"


def reply_label_or_neutral(reply: str) -> str:
    normalized_reply = f"lower({trim(reply)})"
    return f"""CASE WHEN {normalized_reply} LIKE 'positive%' THEN 'Positive'
                    WHEN {normalized_reply} LIKE 'negative%' THEN 'Negative' ELSE 'Neutral' END"""


def label_counts(label: str) -> str:
    return f"""count(*) FILTER ({label} = 'Negative') AS n_negative,
               count(*) FILTER ({label} = 'Neutral') AS n_neutral,
               count(*) FILTER ({label} = 'Positive') AS n_positive"""


def word_class(pos_tag: str) -> str:
    return f"CASE left({pos_tag}, 1) WHEN 'J' THEN 'a' WHEN 'V' THEN 'v' WHEN 'N' THEN 'n' WHEN 'R' THEN 'r' END"


def utc_timestamp(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def explode_tokens(source: str, tokens: str) -> str:
    """Build a query returning ``(review_id, word, place)``, where ``place`` is the 1-based token position."""
    return f"""SELECT review_id, unnest(tokens) AS word, generate_subscripts(tokens, 1) AS place
               FROM (SELECT review_id, {tokens} AS tokens FROM {source})"""
