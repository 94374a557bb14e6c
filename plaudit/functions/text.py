"""Text normalization and tokenization. Null text yields no tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    arrays_zip,
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    map_from_arrays,
    map_values,
    map_zip_with,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    sequence,
    size,
    when,
)

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"
NON_SPACE = r"\P{IsWhite_Space}"
WORD_CHARACTER = r"[\p{L}\p{N}_]"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def trim(text: Column | str) -> Column:
    """Strip Unicode whitespace from both ends; Spark's built-in ``trim`` strips only ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def strip_punctuation(text: Column | str) -> Column:
    """Remove the 32 ASCII punctuation characters."""
    return regexp_replace(text, r"\p{Punct}+", "")


def normalize_white_space(text: Column | str) -> Column:
    """Replace each whitespace character with an ASCII space. Cheaper than splitting, as most texts need no change."""
    return regexp_replace(null_to_empty(text), f"[^ -~](?<={SPACE})", " ")


def pieces(text: Column | str) -> Column:
    """Split text on whitespace without normalizing the tokens."""
    return _extract_matches(text, f"{NON_SPACE}+")


def collapse_white_space(text: Column | str) -> Column:
    """Collapse each run of whitespace to one space and trim both ends."""
    return array_join(pieces(text), " ")


def word_count(text: Column | str) -> Column:
    """Count whitespace-delimited tokens."""
    return size(pieces(text))


def split_words(text: Column | str) -> Column:
    """Lowercase the text and split it on whitespace, keeping punctuation."""
    return pieces(lower(text))


def normalize_text(text: Column | str) -> Column:
    """Lowercase the text and strip ASCII punctuation to produce the spell checker's input."""
    return strip_punctuation(lower(text))


def split_normalized_words(text: Column | str) -> Column:
    """Normalize the text and split it on whitespace."""
    return pieces(normalize_text(text))


def extract_word_tokens(text: Column | str) -> Column:
    """Extract lowercase tokens made of letters, numbers and underscores."""
    return _extract_matches(lower(text), f"{WORD_CHARACTER}+")


def extract_terms(text: Column | str) -> Column:
    """Extract lowercase word tokens of two or more characters, used as the vocabulary for count features and IDF."""
    return _extract_matches(lower(text), f"{WORD_CHARACTER}{{2,}}")


def extract_words_and_symbols(text: Column | str) -> Column:
    """Extract word tokens and one token for each remaining non-whitespace character, preserving case."""
    return _extract_matches(text, f"{WORD_CHARACTER}+|{NON_SPACE}")


def is_alphabetic(token: Column | str) -> Column:
    """Check whether the token consists only of letters."""
    return regexp_like(token, lit(r"\A\p{L}+\z"))


def contains_letter(token: Column | str) -> Column:
    """Check whether the token contains at least one letter."""
    return regexp_like(token, lit(r"\p{L}"))


def with_neighbours(tokens: Column) -> Column:
    """Convert tokens to ``(previous, word, following)`` structs, padded with null at the text boundaries."""
    null_padding = array(lit(None).cast("string"))
    return arrays_zip(
        F.slice(concat(null_padding, tokens), 1, size(tokens)).alias("previous"),
        tokens.alias("word"),
        F.slice(tokens, 2, size(tokens)).alias("following"),
    )


def apply_token_edits(tokens: Column, edits: Column) -> Column:
    """Apply a position-to-replacement map and join the tokens with spaces. An empty replacement drops the token."""
    tokens_by_position = map_from_arrays(sequence(lit(0), size(tokens) - 1), tokens)
    edited = map_values(
        map_zip_with(tokens_by_position, edits, lambda _, old, new: coalesce(new, old))
    )
    return array_join(
        when(edits.isNull(), tokens).otherwise(array_remove(edited, "")), " "
    )


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(null_to_empty(text), lit(pattern), 0)
