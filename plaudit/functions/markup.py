"""Strict JSON parsing and extraction of JSON embedded in HTML pages."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    schema_of_variant,
    when,
    xxhash64,
)

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Repeated groups are possessive: Java matches other kinds recursively, so a pathological page would overflow the stack.
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>=]++(?>\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_ID_NAME = r"[\s/]*+id\s*+=\s*+"
_SCRIPT_START = rf"<script(?=[\s/>])(?:{_ATTRIBUTE})*+[^>]*+(?:>|\z)"
_SCRIPT_CONTENT = r"(?:[^<]++|<(?!/script[\s/>]))*+"


def is_strict_json(document: Column) -> Column:
    """Check whether the string is exactly one valid JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the document is parsed as
    the first element of an array whose only other element must be a sentinel derived from the document's hash.
    """
    sentinel = xxhash64(document).cast("string")
    parsed = from_json(
        concat(lit("["), document, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        STRICT_JSON,
    )
    return F.slice(parsed, 2, 2).eqNullSafe(array(sentinel))


def json_string_field(document: Column, field_name: str) -> Column:
    """Extract a top-level string field from a JSON object. Return null for other types or if strict parsing fails."""
    value = from_json(document, f"`{field_name}` variant", STRICT_JSON)[field_name]
    return when(
        is_strict_json(document) & (schema_of_variant(value) == "STRING"),
        value.cast("string"),
    )


def script_content(html: Column | str, element_id: str) -> Column:
    """Extract the content of the first script element with this ID, regardless of attribute order or quoting.

    Comments and scripts are matched whole, so tag-like text inside either is not mistaken for the element.
    """
    elements = regexp_extract_all(
        html, lit(rf"(?is)<!--.*?(?:-->|\z)|{_SCRIPT_START}{_SCRIPT_CONTENT}"), 0
    )
    id_regex = f"(?-i:{re.escape(element_id)})"
    tag_regex = rf"""(?i)\A<script(?:(?!{_ID_NAME}){_ATTRIBUTE})*+{_ID_NAME}(?:"{id_regex}"|'{id_regex}'|{id_regex}[\s>])"""
    element = get(F.filter(elements, lambda candidate: candidate.rlike(tag_regex)), 0)
    return regexp_extract(element, rf"(?is)\A{_SCRIPT_START}(.*)", 1)
