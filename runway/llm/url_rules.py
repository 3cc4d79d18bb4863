"""Allow and block rules for URLs, matched by hash joins.

A rule names a host and a path prefix (``example.org`` + ``/es/``) and fits that host,
its subdomains, and every path that starts with the prefix. Each URL is expanded into
the host-suffix and path-prefix expressions a rule could have, these are joined with the
rules on a short prefix of their SHA-256 digest, and the whole digest confirms a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_PREFIX = 8  # hex digits of the digest that the join compares
SPREAD = 16  # tasks over which the rows of one very common URL are spread

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Text between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def _expressions(path_lengths: list[int]) -> Column:
    """Every (host suffix, path prefix) of a URL, with prefixes of the given lengths."""
    labels = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."),
    )
    lengths = F.filter(
        F.array(*[F.lit(n) for n in path_lengths]), lambda n: n <= F.length("path")
    )
    prefixes = F.transform(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    url: str = "url",
    spread_by: str = "page_id",
    default: str = "allow",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    The longest fitting rule decides, then the one with the longer host; of equal rules
    with different verdicts, ``block`` wins. Without a fitting rule ``rule`` is null and
    the verdict is ``default``. A null URL, or one without ``://``, has an empty host and
    path. Repeated rows are judged one by one; existing columns of the added names are
    replaced. Distinct URLs are matched once; ``spread_by`` names a column whose values
    differ between the rows of a common URL, so that they don't meet in one task.

    Only the distinct lengths of the rules' paths are brought to the driver: at most as
    many small numbers as the longest path has characters.
    """
    lengths = [row[0] for row in rules.select(F.length("path")).where("path IS NOT NULL").distinct().collect()]
    keys = ["host", "path", "_spread"]
    placed = pages.drop("rule", "verdict").withColumns(
        {
            "host": url_host(F.col(url)),
            "path": url_path(F.col(url)),
            "_spread": F.pmod(F.xxhash64(spread_by), F.lit(SPREAD)),
        }
    )
    digest = F.sha2(F.col("expression"), 256)
    expanded = (
        placed.select(*keys)
        .distinct()
        .select(*keys, F.explode(_expressions(sorted(lengths))).alias("expression"))
        .withColumn("digest", digest)
        .withColumn("prefix", F.substring("digest", 1, HASH_PREFIX))
    )
    known = rules.select(
        F.concat(F.translate("host", _UPPER, _LOWER), "path").alias("rule"),
        F.length("host").alias("host_length"),
        "verdict",
        F.sha2(F.concat(F.translate("host", _UPPER, _LOWER), "path"), 256).alias("rule_digest"),
    ).withColumn("prefix", F.substring("rule_digest", 1, HASH_PREFIX))
    rank = F.struct(F.length("rule"), "host_length", F.col("verdict") == "block")
    decided = (
        expanded.join(known, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy(*keys)
        .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("_decided"))
    )
    return (
        placed.join(decided, keys, "left")
        .withColumn("rule", F.col("_decided.rule"))
        .withColumn("verdict", F.coalesce("_decided.verdict", F.lit(default)))
        .drop("_spread", "_decided")
    )
