"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A URL is expanded into every (host suffix, path prefix) expression that a rule
could name; expressions meet rules on a short hash prefix, the full digest
confirms them, and the longest rule decides.  Distinct addresses are judged once.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
HASH_PREFIX = 8  # hexadecimal digits: 32 bits


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, ADDRESS, 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def host_suffixes(host: Column, most_labels: int) -> Column:
    """The host and its parent domains of up to ``most_labels`` labels."""
    labels = F.slice(F.reverse(F.split(host, r"\.")), 1, most_labels)
    return F.transform(labels, lambda _, i: F.array_join(F.reverse(F.slice(labels, 1, i + 1)), "."))


def path_prefixes(path: Column, most_slashes: int) -> Column:
    """The empty prefix and the path's prefixes up to each of its first ``most_slashes`` slashes."""
    closed = F.slice(F.split(path, "/"), 1, F.least(F.size(F.split(path, "/")) - 1, F.lit(most_slashes)))
    return F.concat(F.array(F.lit("")), F.transform(closed, lambda _, i: F.concat(F.array_join(F.slice(closed, 1, i + 1), "/"), F.lit("/"))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``verdict`` of every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  A rule fits its host and
    all subdomains when the page's path starts with the rule's.  The longest
    rule wins; of equally long ones, the longer host, then block, then the last
    by name.  A page that no rule fits, such as one with a NULL or relative URL,
    has a NULL rule and the verdict ``otherwise``.  Rules with a NULL part are
    void.  Repeated pages each get their row.
    """
    rules = rules.select(lower_ascii(F.col("host")).alias("host"), "path", "verdict").dropna()
    depth = rules.agg(
        F.coalesce(F.max(F.size(F.split("host", r"\."))), F.lit(1)), F.coalesce(F.max(F.size(F.split("path", "/"))), F.lit(1))
    ).first()
    # A rule's path may end inside a segment; its last slash is where a page can meet it.
    met = F.sha2(F.concat("host", F.regexp_extract("path", r"(?s)^(.*/)?", 0)), 256)
    hashed = rules.select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"),
        met.alias("rule_digest"), F.substring(met, 1, HASH_PREFIX).alias("prefix"),
    )
    pages = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    addresses = pages.select("host", "path").distinct()
    expressions = addresses.select("host", "path", F.explode(host_suffixes(F.col("host"), depth[0])).alias("suffix")).select(
        "host", "path", F.explode(F.transform(path_prefixes(F.col("path"), depth[1]), lambda p: F.sha2(F.concat(F.col("suffix"), p), 256))).alias("digest")
    )
    fits = (F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path"))
    strength = F.struct(
        F.length(F.concat("rule_host", "rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
        (F.col("rule_verdict") == "block").alias("blocks"), F.concat("rule_host", "rule_path").alias("rule"), F.col("rule_verdict").alias("verdict"),
    )
    found = (
        expressions.withColumn("prefix", F.substring("digest", 1, HASH_PREFIX)).join(hashed, "prefix").where(fits)
        .groupBy("host", "path").agg(F.max(strength).alias("best"))
    )
    return pages.join(found, ["host", "path"], "left").select(
        "page_id", "url", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")
    )
