"""Judge URLs by allow and block rules for hosts and paths.

Each URL is expanded into expressions: every suffix of its host joined with
every leading folder of its path.  A rule is filed under the same kind of
expression.  URLs and rules meet in an equi-join on the first 4 bytes of the
expressions' SHA-256 digests; the full digest and the rule's whole path confirm
a match.  A URL thus costs a few hash lookups, however long the rule list is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.llm.common import fold_case, small

#: Hex digits of the digest on which URLs and rules are joined.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """Lower-case host: from the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return fold_case(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _folder(path: Column) -> Column:
    """The path up to its last slash, which it keeps."""
    return F.regexp_extract(path, r"^(.*/)?", 0)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict and deciding rule for every (page_id, url) of ``pages``.

    ``rules`` has host, path and verdict (``allow`` or ``block``).  A rule fits its
    host and all subdomains where the URL's path starts with the rule's path.  The
    longest fitting rule wins, then the longer host, then ``block``; without one the
    verdict is ``default`` and the rule null.

    A null URL, or one without ``://``, has an empty host and path and fits no rule.
    Repeated rows give one result.  Other columns are ignored.
    """
    rules = rules.select(
        F.col("host").alias("rule_host"),
        F.col("path").alias("rule_path"),
        F.col("verdict").alias("rule_verdict"),
        F.sha2(F.concat("host", _folder(F.col("path"))), 256).alias("rule_digest"),
    ).withColumn("key", F.substring("rule_digest", 1, PREFIX_DIGITS))
    # No rule needs longer expressions than these.
    labels, folders = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))), F.max(F.size(F.split("rule_path", "/")) - 1)
    ).first()

    urls = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    names, steps = F.split("host", r"\."), F.split("path", "/", -1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels or 1))),
        lambda n: F.array_join(F.slice(names, -n, n), "."),
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(folders or 0))),
        lambda n: F.array_join(F.transform(F.slice(steps, F.lit(1), n), lambda s: F.concat(s, F.lit("/"))), ""),
    )
    expressions = F.flatten(F.transform(suffixes, lambda h: F.transform(prefixes, lambda p: F.concat(h, p))))

    fits = (F.col("digest") == F.col("rule_digest")) & F.startswith("path", "rule_path")
    rank = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("size"),
        F.length("rule_host").alias("host_size"),
        (F.col("rule_verdict") == "block").alias("blocks"),
        F.concat("rule_host", "rule_path").alias("rule"),
        F.col("rule_verdict").alias("verdict"),
    )
    return (
        urls.select("*", F.explode(expressions).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("key", F.substring("digest", 1, PREFIX_DIGITS))
        .join(small(rules), "key", "left")
        .groupBy("page_id", "url", "host", "path")
        .agg(F.max(F.when(fits, rank)).alias("best"))
        .select(
            "page_id", "url", "host", "path", F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
