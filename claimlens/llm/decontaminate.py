"""Benchmark passages in training texts, found by winnowing.

Of all k-gram hashes in a sliding window only the smallest is kept. Any shared passage as long as
a window and its k-gram therefore shares a kept hash. Training and benchmark fingerprints are joined, and
every hit is extended to the benchmark windows around it, which are confirmed by their own hashes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import lower_ascii, saved, table, text_key
from claimlens.operators.joins import join_back

#: Runs of what is neither an ASCII letter or digit nor beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Benchmark words in a row that count as contamination.
WINDOW = 13


def word_hashes(text: Column) -> Column:
    """The hash of every word of a text, in order; null has none."""
    words = F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _gram(words: Column, at: Column, size: int) -> Column:
    return F.xxhash64(F.slice(words, at, size))


def _grams(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; none when there are fewer words."""
    starts = F.sequence(F.lit(1), F.size(words) - size + 1)
    return F.when(F.size(words) >= size, F.transform(starts, lambda i: _gram(words, i, size))).otherwise(
        F.array().cast("array<bigint>")
    )


def gram_size(window: int) -> int:
    return window // 2 + 1


def fingerprints(words: Column, window: int) -> Column:
    """The smallest k-gram hash of every run of ``window`` words, each once."""
    k = gram_size(window)
    span = window - k + 1
    return F.transform(
        F.array(_grams(words, k)),
        lambda grams: F.when(
            F.size(grams) >= span,
            F.array_distinct(
                F.transform(F.sequence(F.lit(1), F.size(grams) - span + 1), lambda i: F.array_min(F.slice(grams, i, span)))
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )[0]


def _covered(spans: Column) -> Column:
    """How many positions a set of (first, last) spans covers."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        F.array_sort(spans),
        start,
        lambda acc, s: F.struct(
            F.greatest(acc["end"], s["last"]).alias("end"),
            (acc["total"] + F.greatest(F.lit(0), s["last"] - F.greatest(acc["end"], s["first"] - 1))).alias("total"),
        ),
        lambda acc: acc["total"],
    )


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", window: int = WINDOW
) -> DataFrame:
    """One row per row of ``docs``: id, key, n_words, n_hit, items, contaminated.

    A benchmark window is ``window`` words in a row; an item of fewer words is one window of its own length
    and an item without words has none. n_hit counts words inside any occurrence of a window, items lists
    the ids with occurrences, sorted as strings. A text is contaminated when at least one in 20 of its words is hit. Null texts have no
    words. Repeated rows each get their result; items with a null id hit words but are not listed.

    Work is keyed by a fingerprint of the text, so copies of a text share their hits.
    """
    items = saved(benchmark.select(F.col(item_col).cast("string").alias("item"), word_hashes(F.col("text")).alias("words")), "items")
    # At most one value for each length up to the window's.
    lengths = [r[0] for r in items.where(F.size("words") > 0).select(F.least(F.size("words"), F.lit(window)).alias("n")).distinct().collect()]
    base = docs.select(F.col(id_col).alias("id"), text_key(F.col(text_col)).alias("key"), word_hashes(F.col(text_col)).alias("words"))
    marks = {n: f"marks_{n}" for n in sorted(lengths)}
    found = saved(
        base.select("id", "key", F.size("words").alias("n_words"), *[fingerprints(F.col("words"), n).alias(c) for n, c in marks.items()]),
        "fingerprints",
    )
    spans = None
    for n, mark in marks.items():
        of = items.where(F.least(F.size("words"), F.lit(window)) == n)
        known = saved(of.select(F.explode(fingerprints(F.col("words"), n)).alias("mark")).distinct(), "benchmark-fingerprints")
        passages = saved(of.select("item", F.explode(_grams(F.col("words"), n)).alias("passage")).distinct(), "benchmark-windows")
        # Marks per text are bounded by its length.
        hits = found.select("key", F.explode(mark).alias("mark")).join(known, "mark")
        hits = saved(hits.groupBy("key").agg(F.collect_set("mark").alias("hits")), "hits")
        k = gram_size(n)
        texts = docs.select(text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text"))
        near = join_back(texts, hits, "key").select("key", "hits", word_hashes(F.col("text")).alias("words"))
        last = F.size("words") - n + 1
        at = F.filter(F.sequence(F.lit(1), F.size("words") - k + 1), lambda i: F.array_contains("hits", _gram(F.col("words"), i, k)))
        starts = F.array_distinct(
            F.flatten(F.transform(at, lambda i: F.filter(F.sequence(i - (n - k), i), lambda s: (s >= 1) & (s <= last))))
        )
        tried = near.select("key", F.explode(F.transform(starts, lambda s: F.struct(s.alias("first"), _gram(F.col("words"), s, n).alias("passage")))).alias("t"))
        part = tried.select("key", "t.*").join(passages, "passage").select("key", "item", "first", (F.col("first") + n - 1).alias("last"))
        spans = part if spans is None else spans.unionByName(part)
    if spans is None:
        none = F.array().cast("array<string>")
        return found.select("id", "key", "n_words", F.lit(0).alias("n_hit"), none.alias("items"), F.lit(False).alias("contaminated"))
    totals = spans.groupBy("key").agg(
        _covered(F.collect_set(F.struct("first", "last"))).alias("n_hit"), F.array_sort(F.collect_set("item")).alias("items")
    )
    out = join_back(found.select("id", "key", "n_words"), totals, "key", "left").withColumns(
        {"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", F.array().cast("array<string>"))}
    )
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit").cast("long") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without contaminated texts, all columns unchanged."""
    hits = benchmark_hits(docs, benchmark, docs.columns[0], text_col)
    bad = saved(hits.where("contaminated").select("key").distinct(), "contaminated")
    return docs.join(bad, text_key(docs[text_col]) == bad["key"], "left_anti")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document stands in the benchmark."""
    hits = benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select(
        F.col("id").alias("doc_id"),
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
