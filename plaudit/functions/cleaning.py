"""Review text cleaning: site noise removal and emoji replacement."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    from_json,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
)

from plaudit.functions.text import NON_SPACE, null_to_empty, trim

# Review sites generate a title from the start of the body, duplicating those words, and end it with this marker.
REPEATED_TITLE_MARKER = "…."
LINK = rf"(?:https?://|www\.){NON_SPACE}+"
# Speech-to-text artefacts mapped to the intended text.
DICTATED_PHRASES = {"exclamation mark": "!"}


def strip_repeated_title(
    text: Column | str, marker: str = REPEATED_TITLE_MARKER
) -> Column:
    """Return the text after the last marker, or the whole text if there is no marker."""
    return substring_index(null_to_empty(text), marker, -1)


def remove_links(text: Column) -> Column:
    """Remove each URL up to the next whitespace. Most texts have none, so a substring check skips the regex."""
    return when(
        text.contains("://") | text.contains("www."), regexp_replace(text, LINK, "")
    ).otherwise(text)


def replace_phrases(text: Column, phrases: Mapping[str, str]) -> Column:
    """Apply literal phrase replacements in order."""
    for phrase, replacement in phrases.items():
        text = replace(text, lit(phrase), lit(replacement))
    return text


def remove_noise(text: Column | str) -> Column:
    """Strip the repeated title, links and dictation artefacts, then trim. The result is never null."""
    return trim(
        replace_phrases(remove_links(strip_repeated_title(text)), DICTATED_PHRASES)
    )


def count_emoji(text: Column, emoji_names: Mapping[str, str]) -> Column:
    """Count the emoji that :func:`replace_emoji_with_names` would replace."""
    if not emoji_names:
        return lit(0)
    return when(
        _may_contain_emoji(text, emoji_names),
        regexp_count(text, lit(_emoji_pattern(emoji_names))),
    ).otherwise(0)


def replace_emoji_with_names(text: Column, emoji_names: Mapping[str, str]) -> Column:
    """Replace each emoji in ``emoji_names`` with ``:name:``, left to right, preferring the longest match."""
    if not emoji_names:
        return text
    shortcodes = {emoji: f":{name}:" for emoji, name in emoji_names.items()}
    lookup = from_json(lit(json.dumps(shortcodes)), "map<string, string>")
    segments = regexp_extract_all(
        text,
        lit(
            f"(?s)[^{_emoji_start_chars(emoji_names)}]+|{_emoji_pattern(emoji_names)}|."
        ),
        0,
    )
    replaced = array_join(
        transform(segments, lambda segment: coalesce(lookup[segment], segment)), ""
    )
    return when(_may_contain_emoji(text, emoji_names), replaced).otherwise(text)


def _may_contain_emoji(text: Column, emoji_names: Mapping[str, str]) -> Column:
    """Check only for each emoji's highest code point, as a cheap prefilter."""
    return text.rlike(f"[{_covering_char_class(map(max, emoji_names))}]")


def _emoji_pattern(emoji_names: Mapping[str, str]) -> str:
    """Build the emoji regex. The lookahead avoids trying every alternative on ordinary characters."""
    longest_first = sorted(emoji_names, key=len, reverse=True)
    return f"(?=[{_emoji_start_chars(emoji_names)}])(?:{'|'.join(map(_escape_code_points, longest_first))})"


def _emoji_start_chars(emoji_names: Mapping[str, str]) -> str:
    return _covering_char_class(emoji[0] for emoji in emoji_names)


def _covering_char_class(characters: Iterable[str]) -> str:
    """Build a character class body matching at least these characters. One wide range is much faster than many."""
    sorted_chars = sorted(set(characters))
    non_ascii = [character for character in sorted_chars if not character.isascii()]
    non_ascii_range = (
        rf"{_escape_code_points(non_ascii[0])}-{_escape_code_points(non_ascii[-1])}"
        if non_ascii
        else ""
    )
    return _escape_code_points(filter(str.isascii, sorted_chars)) + non_ascii_range


def _escape_code_points(characters: Iterable[str]) -> str:
    return "".join(rf"\x{{{ord(character):x}}}" for character in characters)
