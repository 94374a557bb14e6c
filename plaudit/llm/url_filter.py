"""Classify URLs with allow/block rules, falling back to host scores from the link graph when no rule matches.

Trust propagates along links from trusted hosts, as personalised PageRank. Distrust propagates along reversed links
from blocked hosts, since good sites rarely link to bad ones. Every seed starts with a mass of one, so thresholds are
independent of graph size.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    arrays_overlap,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    get,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from plaudit.cluster import checkpoint
from plaudit.llm.scaling import look_up, materialize
from plaudit.operators.lookups import join_skewed

RULE_SCHEMA = "verdict string, host string, path string"
# A host is a blocked seed if any of its dot- or hyphen-separated tokens is in this list.
BLOCKED_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "malware",
    "pills",
    "porn",
    "spam",
    "xxx",
)
DAMPING = 0.85
MAX_STEPS = 20
TOLERANCE = 1e-4
MIN_DISTRUST = 0.1
LINKS_PER_SALT = 256
LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = BLOCKED_WORDS,
    min_distrust: float = MIN_DISTRUST,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Classify each ``(page_id, url, html)`` row as allow or block using ``(verdict, host, path)`` rules.

    A rule matches its host and all subdomains by path prefix. The longest rule takes precedence, then the one with
    the longer host, then block. Blocked seeds are hosts whose root path is blocked or that contain a blocked word.
    Trusted seeds are the remaining hosts covered by an allow rule. If no rule matches, a seed keeps its verdict, and
    any other host is blocked if its distrust is at least ``min_distrust`` and exceeds its trust.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``. A null url, or one
    without ``://``, has an empty host and path and is allowed; null html has no links. Duplicate rows are preserved,
    and links are deduplicated. Rules containing nulls and extra columns are ignored. Empty input gives empty output.
    """
    linked_hosts = array_distinct(
        transform(regexp_extract_all("html", lit(LINK_HOST_PATTERN)), _ascii_lower)
    )
    parsed = materialize(
        pages.select(
            "page_id", *_parse_host_and_path(col("url")), linked_hosts.alias("linked")
        )
    )
    outlinks = parsed.filter("host <> ''").select(
        col("host").alias("source"), explode("linked").alias("target")
    )
    links = checkpoint(outlinks.filter("source <> target").distinct())
    hosts = (
        parsed.filter("host <> ''")
        .select("host")
        .union(links.select("target"))
        .distinct()
    )
    hosts = checkpoint(
        _with_rules(checkpoint(hosts), rules).withColumn(
            "seed", _seed_verdict(blocked_words)
        )
    )
    seeds = hosts.filter(col("seed").isNotNull()).select(
        "host", (col("seed") == "allow").alias("is_trust")
    )
    scored_hosts = checkpoint(
        hosts.join(propagate_trust(links, seeds, max_steps=max_steps), "host", "left")
    )

    joined = join_skewed(parsed.drop("linked"), scored_hosts, ["host"], "left").fillna(
        0.0, ["trust", "distrust"]
    )
    rule = _first_matching_rule(col("path"))
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    verdict = coalesce(
        rule.verdict, "seed", when(is_distrusted, "block").otherwise("allow")
    )
    rule_name = concat(rule.host, rule.path)
    return joined.select(
        "page_id",
        "host",
        "path",
        rule_name.alias("rule"),
        verdict.alias("verdict"),
        "trust",
        "distrust",
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = DAMPING,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Propagate scores from ``(host, is_trust)`` seeds over ``(source, target)`` links.

    Returns ``host``, ``trust`` and ``distrust`` for every host reached. Each iteration propagates the previous one's
    damped mass, stopping early once all updates are below ``TOLERANCE``. Scores are summed over all iterations.
    To handle skew, the edges of high-degree hosts are salted once, and their mass is replicated to each salt.
    """
    bidirectional = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, receiver)"
    )
    sender = struct("is_trust", "host").alias("sender")
    edges = bidirectional.select(sender, "receiver")
    out_degrees = checkpoint(edges.groupBy("sender").agg(count("*").alias("degree")))
    n_salts = ceil(col("degree") / LINKS_PER_SALT)
    salt = pmod(xxhash64("receiver"), n_salts).alias("salt")
    edges = checkpoint(
        look_up(edges, out_degrees, "sender", spread_by="receiver").select(
            "sender", "receiver", salt
        )
    )

    deltas = [seeds.select("is_trust", "host", lit(1.0).alias("mass"))]
    for _ in range(max_steps):
        frontier = deltas[-1].select(sender, "mass").join(out_degrees, "sender")
        messages = frontier.withColumn(
            "salt", explode(sequence(lit(0), n_salts - 1))
        ).join(edges, ["sender", "salt"])
        by_receiver = messages.groupBy(
            col("sender.is_trust").alias("is_trust"), col("receiver").alias("host")
        )
        deltas.append(
            checkpoint(
                by_receiver.agg(
                    F.sum(damping * col("mass") / col("degree")).alias("mass")
                )
            )
        )
        if not deltas[-1].filter(col("mass") >= TOLERANCE).count():
            break
    totals = (
        F.sum(when(col("is_trust") == is_trust, col("mass")).otherwise(0.0))
        for is_trust in (True, False)
    )
    return (
        reduce(DataFrame.unionByName, deltas)
        .groupBy("host")
        .agg(*totals)
        .toDF("host", "trust", "distrust")
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return _ascii_lower(host).alias("host"), path.alias("path")


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``rules`` of each host and its parent domains, highest priority first. Scales to any number of rules."""
    rules = rules.select(
        _ascii_lower(col("host")).alias("host"), "path", "verdict"
    ).dropna()
    priority = array(length(concat("host", "path")), length("host")).alias("strength")
    rule_set = collect_set(struct(priority, "verdict", "host", "path")).alias("rules")
    rules_by_domain = checkpoint(
        rules.groupBy(col("host").alias("domain")).agg(rule_set)
    )
    max_depth = rules_by_domain.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    domains = array_distinct(
        array(
            *(substring_index("host", ".", -depth) for depth in range(1, max_depth + 1))
        )
    )
    host_rules = join_skewed(
        hosts.withColumn("domain", explode(domains)),
        rules_by_domain,
        ["domain"],
        "left",
    )
    return host_rules.groupBy("host").agg(
        sort_array(flatten(collect_list("rules")), asc=False).alias("rules")
    )


def _first_matching_rule(path: Column) -> Column:
    return get(F.filter("rules", lambda rule: path.startswith(rule.path)), 0)


def _seed_verdict(blocked_words: Sequence[str]) -> Column:
    words = array(*map(lit, blocked_words)).cast("array<string>")
    is_blocked = (_first_matching_rule(lit("/")).verdict == "block") | arrays_overlap(
        split("host", "[.-]"), words
    )
    return when(is_blocked, "block").when(
        array_contains("rules.verdict", "allow"), "allow"
    )
