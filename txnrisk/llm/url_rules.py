"""Allow and block rules for URLs, looked up by hash.

Every URL is expanded into the host suffixes and path prefixes that a rule can name.  These
expressions meet the rules in an equi-join on a short prefix of their SHA-256 digest; full
digest and path then confirm a match, and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.runtime import checkpoint

PREFIX_HEX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), folder), 256)


def _host_suffixes(host: Column, most: int) -> Column:
    """The host and its parent domains, up to ``most`` labels."""
    labels = F.split(host, r"\.", -1)
    first = F.greatest(F.size(labels) - most + 1, F.lit(1))
    return F.when(
        first <= F.size(labels),
        F.transform(F.sequence(first, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")),
    )


def _folders(path: Column, most: int) -> Column:
    """The empty path and the prefixes of the path that end in one of its first ``most`` slashes."""
    parts = F.split(path, "/", most + 2)
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(most + 1))),
        lambda i: F.when(i == 1, F.lit("")).otherwise(F.concat(F.array_join(F.slice(parts, 1, i - 1), "/"), F.lit("/"))),
    )


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Verdict on every page's URL: page_id, host, path, rule and verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all subdomains when the
    URL's path starts with the rule's; of those that fit, the longest (host and path together,
    then host) decides, and equal rules with different verdicts block.  A URL that no rule fits
    gets the verdict ``otherwise``.

    A null URL, or one without ``://``, has empty host and path and fits no rule.  Rules with a
    null in any column are ignored.  Repeated pages give repeated rows; an empty table gives none.
    """
    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    # A rule is looked up by its path up to the last slash; the rest is compared as text.
    folder = F.regexp_extract("rule_path", r"(?s)^(.*/)?", 1)
    keyed_rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict")
    )
    keyed_rules = keyed_rules.withColumn("rule_digest", _digest(F.col("rule_host"), folder)).withColumn(
        "prefix", F.substring("rule_digest", 1, PREFIX_HEX_DIGITS)
    )
    # URLs are expanded only as far as some rule reaches, so a long one costs no more than a short one.
    labels, folders = keyed_rules.agg(
        F.coalesce(F.max(F.size(F.split("rule_host", r"\.", -1))), F.lit(0)), F.coalesce(F.max(F.size(F.split(folder, "/", -1)) - 1), F.lit(0))
    ).first()
    expressions = (
        urls.filter("host != ''")
        .select("host", "path")
        .distinct()
        .withColumn("suffix", F.explode(_host_suffixes(F.col("host"), labels)))
        .withColumn("digest", F.explode(F.transform(_folders(F.col("path"), folders), lambda f: _digest(F.col("suffix"), f))))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX_DIGITS))
    )
    rule = F.concat("rule_host", "rule_path")
    best = (
        expressions.join(keyed_rules, "prefix")
        .filter((F.col("digest") == F.col("rule_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("host", "path")
        .agg(
            F.max(
                F.struct(
                    F.length(rule).alias("length"),
                    F.length("rule_host").alias("host_length"),
                    (F.col("rule_verdict") == "block").alias("blocks"),
                    rule.alias("rule"),
                    F.col("rule_verdict").alias("verdict"),
                )
            ).alias("best")
        )
    )
    # Written out, so that Spark can split the join when one URL holds a large part of all rows.
    return urls.join(checkpoint(best), ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce(F.col("best.verdict"), F.lit(otherwise)).alias("verdict"),
    )
