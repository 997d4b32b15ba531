"""Allow and block rules for URLs, looked up by hashed host and path expressions.

A rule is a host, which covers its subdomains, and the beginning of a path. Every URL is expanded
into the (host suffix, path prefix) expressions that a rule could have, an equi-join on
short hash prefixes finds candidate rules, full digests confirm them, and the longest wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import lower_ascii, table
from claimlens.operators.joins import join_back

#: (host, start of the path, verdict)
RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end; else empty."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def url_path(url: Column) -> Column:
    """From the end of the host to the next ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expression(host: Column, path: Column) -> Column:
    """Hosts hold no slash and paths begin with one, so joining them is unambiguous."""
    return F.sha2(F.concat(host, path), 256)


def _short(digest: Column) -> Column:
    """The first 32 bits of a digest."""
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row of ``pages``.

    ``rules`` has host, path (starting with ``/``) and verdict. A URL that no rule fits gets
    ``default`` and a null rule. The longest fitting rule wins; between equally long ones
    that with the longer host, then ``block`` before ``allow``. Null or malformed URLs have an
    empty host and path. Rules with a null part are ignored. Columns of ``pages`` with the names of the four
    results are replaced; repeated rows stay.

    Distinct (host, path) values are judged once, so a host that holds much of the input
    costs one lookup per distinct path, and the join back can be split on a hot value.
    """
    found = ("host", "path", "rule", "verdict")
    listed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    listed = listed.drop("rule", "verdict")
    book = (
        rules.dropna(subset=["host", "path", "verdict"])
        .select(lower_ascii(F.col("host")).alias("host"), "path", "verdict")
        .distinct()
        .withColumn("labels", F.size(F.split("host", r"\.")))
    )
    # The forms rules take: so many host labels with so many path characters. Their number is
    # bounded by the lengths that rules can have, not by the number of rules or pages.
    shapes = [(r[0], r[1]) for r in book.select("labels", F.length("path")).distinct().collect()]
    if not shapes:
        return listed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)}).select(
            *[c for c in pages.columns if c not in found], *found
        )
    digest = _expression(F.col("host"), F.col("path"))
    book = book.select(
        digest.alias("full"),
        _short(digest).alias("short"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.length("host").alias("host_length"),
            (F.col("verdict") == "block").alias("blocks"),
            F.concat("host", "path").alias("rule"),
            F.col("verdict").alias("verdict"),
        ).alias("found"),
    )
    labels = F.size(F.split("host", r"\."))
    expressions = F.array(
        *[
            F.when(
                (labels >= n) & (F.length("path") >= size),
                _expression(F.substring_index("host", ".", -n), F.substring("path", 1, size)),
            )
            for n, size in sorted(shapes)
        ]
    )
    seen = listed.select("host", "path").distinct()
    asked = seen.select("host", "path", F.explode(F.array_compact(expressions)).alias("asked"))
    asked = asked.withColumn("short", _short(F.col("asked")))
    best = (
        asked.join(book, "short")
        .where(F.col("asked") == F.col("full"))
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
        .select("host", "path", F.col("found.rule").alias("rule"), F.col("found.verdict").alias("verdict"))
    )
    judged = join_back(listed, best, ["host", "path"], "left")
    return judged.withColumn("verdict", F.coalesce("verdict", F.lit(default))).select(
        *[c for c in pages.columns if c not in found], *found
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict of the standard rules on every page's URL."""
    parts = ("host", "path", "verdict")
    listed = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(parts, rule, strict=True)]) for rule in RULES])
    rules = spark.range(1).select(F.inline(listed))
    return judge_urls(table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")
