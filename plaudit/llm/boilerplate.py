"""Removing the lines that many different sites share, with built-in functions only.

How often a line occurs says little, since one site may repeat its own words without end. What marks boilerplate is
its spread over sites. Each line hash gets a HyperLogLog sketch of its sites, which merges before the shuffle and stays
small however common the line. Only lines whose estimate is too near the threshold to trust are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    xxhash64,
)

from plaudit.cluster import checkpoint
from plaudit.llm.scaling import row_key, materialize
from plaudit.operators.lookups import join_vocabulary

MIN_SITES = 10
SKETCH_BITS = 10
# An estimate within this many standard errors of the threshold is not trusted.
SKETCH_MARGIN_STD_ERRORS = 6
LINE_TRIM_CHARS = " \t\r\x0b\x0c\xa0"


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Delete from the ``text`` of ``(doc_id, text)`` every line that occurs on at least ``min_sites`` sites.

    With ``keep_first``, such a line stays in the document with the least id, so that an article which many sites
    reprint is not lost altogether.

    Lines end at line feeds and are compared without their padding. Blank lines stay, and so does every row, with
    ``n_lines`` and ``n_removed`` added. A null text stays null and has no lines; a text of boilerplate alone becomes
    empty. Null sites count as one site, and repeated rows or ids add no spread. Other columns are kept, unless they
    bear the added names. No rows give no rows.
    """
    lines = docs.select(row_key(), xxhash64(site).alias("site"), _split_lines("text"))
    lines = lines.select("key", "site", posexplode("lines").alias("place", "line"))
    unpadded = btrim("line", lit(LINE_TRIM_CHARS))
    sightings = materialize(
        lines.filter(unpadded != "").select(
            "key", "site", "place", xxhash64(unpadded).alias("term")
        )
    )
    hits = join_vocabulary(
        sightings, find_boilerplate_lines(sightings, min_sites, sketch_bits)
    )
    if keep_first:
        hits = hits.filter("NOT key.doc_id <=> first_id")
    unwanted = checkpoint(
        hits.groupBy("key").agg(collect_set("place").alias("unwanted"))
    )

    joined = docs.select(row_key(), struct("*").alias("row")).join(
        unwanted, "key", "left"
    )
    n_lines = array_size("lines")
    wanted = array_except(sequence(lit(0), n_lines - 1), "unwanted")
    kept = transform(wanted, lambda place: col("lines")[place])
    split = joined.select("*", _split_lines("row.text")).select(
        "row", n_lines.alias("n_lines"), kept.alias("kept")
    )
    columns = {
        name: col("row")[name] for name in docs.drop("n_lines", "n_removed").columns
    } | {
        "text": coalesce(array_join("kept", "\n"), "row.text"),
        "n_lines": coalesce("n_lines", lit(0)),
        "n_removed": coalesce(col("n_lines") - array_size("kept"), lit(0)),
    }
    return split.select(*(column.alias(name) for name, column in columns.items()))


def find_boilerplate_lines(
    sightings: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """From stored sightings of a line hash, ``term``: the widespread ones with ``n_seen`` and ``first_id``."""
    figures = count("*").alias("n_seen"), F.min("key.doc_id").alias("first_id")
    estimate = hll_sketch_estimate(hll_sketch_agg("site", sketch_bits))
    doubt = math.ceil(
        min_sites * SKETCH_MARGIN_STD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    spread = sightings.groupBy("term").agg(*figures, estimate.alias("estimate"))
    possible = checkpoint(
        spread.filter(
            (col("n_seen") >= min_sites) & (col("estimate") >= min_sites - doubt)
        )
    )
    is_certain = col("estimate") > min_sites + doubt
    doubtful = join_vocabulary(
        sightings, possible.filter(~is_certain).select("term", "n_seen")
    )
    counted = doubtful.groupBy("term").agg(
        *figures, count_distinct("site").alias("n_sites")
    )
    confirmed = counted.filter(col("n_sites") >= min_sites).drop("n_sites")
    return checkpoint(
        possible.filter(is_certain).drop("estimate").unionByName(confirmed)
    )


def _split_lines(text: str) -> Column:
    return F.split(text, "\n").alias("lines")
