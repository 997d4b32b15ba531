"""Language model scores of texts by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimate after the word before it with a smoothed estimate by itself. How
much each counts depends on how often the word before was seen: contexts are put into buckets by frequency, and
expectation-maximisation finds each bucket's weight on a part of the training texts that the estimates leave out.

Counts of all word pairs are far too many for one machine. Texts are dealt to blocks. Each block asks, by hash range, for
the counts of its distinct words and pairs; each range adds up what all blocks have and answers; the blocks then score their texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import saved, table
from claimlens.llm.words import hashed_words, mix

#: Bytes of text in a block, and of text for each range of hashes.
BLOCK_BYTES, RANGE_BYTES = 8 << 20, 8 << 20
START, END = np.uint64(0x5DEECE66D1234567), np.uint64(0x2545F4914F6CDD1D)
#: Bits by which hashes are shortened before they are sent.
SPARED = np.uint64(8)
#: What a text is used for: scored only, counted, or counted after the weights are learned on it.
ONLY_SCORED, COUNTED, LEFT_OUT = 0, 1, 2
BUCKETS = 40


def planes(numbers: np.ndarray) -> bytes:
    """Numbers as bytes, all lowest bytes first, so that Spark compresses the higher ones to almost nothing."""
    return np.ascontiguousarray(numbers.view(np.uint8).reshape(len(numbers), numbers.itemsize).T).tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(size, -1).T).view(kind).ravel()


def distinct_words_and_pairs(words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct hashes of both, which have none in common, and where each word and pair stands among them.

    Each kind is sorted by itself, which takes half the memory of sorting both at once.
    """
    single, word = np.unique(words, return_inverse=True)
    double, pair = np.unique(pairs, return_inverse=True)
    asked = np.concatenate([single, double])
    asked.sort()
    word, pair = np.searchsorted(asked, single).astype(np.int32)[word], np.searchsorted(asked, double).astype(np.int32)[pair]
    return asked, word, pair


class Block:
    """The words and pairs of a block's texts, as 56-bit hashes: odd for single words, even for pairs."""

    def __init__(self, texts: pa.Table):
        words, at = hashed_words(texts.column("text").combine_chunks() if texts.num_rows else pa.array([], pa.string()))
        words = np.insert(words, at[1:], END)
        self.firsts = at[:-1] + np.arange(len(at) - 1)
        self.sizes = np.diff(at) + 1
        before = np.r_[START, words[:-1]][: len(words)]
        before[self.firsts] = START
        one = np.uint64(1)
        pairs = (mix(before * np.uint64(0x9E3779B97F4A7C15) + words) >> SPARED) & ~one
        n, start = len(words), before[self.firsts] >> SPARED | one
        words = words >> SPARED | one
        del before
        self.asked, places, self.pair = distinct_words_and_pairs(np.r_[words, start], pairs)
        self.word = places[:n]
        self.start = places[n : n + 1]
        self.before = np.r_[self.start, self.word[:-1]][:n]
        self.before[self.firsts] = self.start
        self.use = np.repeat(texts.column("use").to_numpy(), self.sizes)

    def counts(self, use: int) -> np.ndarray:
        chosen = self.use == use
        starts = int(chosen[self.firsts].sum())
        out = np.bincount(self.word[chosen], minlength=len(self.asked)) + np.bincount(self.pair[chosen], minlength=len(self.asked))
        out[self.start] += starts
        return out


def _ranges(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> (np.uint64(32) - SPARED)) * np.uint64(ranges)) >> np.uint64(32)


def _ask(ranges: int):
    def ask(texts: pa.Table) -> pa.Table:
        block = Block(texts)
        cuts = np.searchsorted(_ranges(block.asked, ranges), np.arange(ranges + 1))
        counted, left = (block.counts(use).astype("<u4") for use in (COUNTED, LEFT_OUT))
        some = [(r, i, j) for r, (i, j) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if j > i]
        return pa.table(
            {
                "block": pa.array([texts.column("block")[0].as_py()] * len(some), pa.int64()),
                "range": pa.array([r for r, _, _ in some], pa.int64()),
                "hashes": [planes(np.diff(block.asked[i:j], prepend=np.uint64(0))) for _, i, j in some],
                "counted": [planes(counted[i:j]) for _, i, j in some],
                "left_out": [planes(left[i:j]) for _, i, j in some],
            }
        )

    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """Total counts for every block that asked; the first row has the range's sums over single words."""
    lists = [np.cumsum(from_planes(h, "<u8"), dtype=np.uint64) for h in asked.column("hashes").to_pylist()]
    known, places = np.unique(np.concatenate(lists), return_inverse=True)
    totals = []
    for name in ("counted", "left_out"):
        own = np.concatenate([from_planes(c, "<u4") for c in asked.column(name).to_pylist()])
        totals.append(np.bincount(places, own, len(known)).astype("<i8"))
    counted, every = totals[0], totals[0] + totals[1]
    single = (known & np.uint64(1) == 1) & (known != (START >> SPARED | np.uint64(1)))
    sums = {"n_counted": counted[single].sum(), "v_counted": (counted[single] > 0).sum(), "n_all": every[single].sum(), "v_all": (every[single] > 0).sum()}
    cuts = np.cumsum([0, *map(len, lists)])
    parts = [places[i:j] for i, j in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.table(
        {
            "block": asked.column("block"),
            "range": asked.column("range"),
            "counted": [planes(counted[p]) for p in parts],
            "every": [planes(every[p]) for p in parts],
        }
        | {k: pa.array([int(v)] + [0] * (len(parts) - 1), pa.int64()) for k, v in sums.items()}
    )


def _totals(answers: pa.Table, name: str) -> np.ndarray:
    order = np.argsort(answers.column("range").to_numpy())
    lists = answers.column(name).to_pylist()
    return np.concatenate([from_planes(lists[i], "<i8") for i in order])


def _estimates(block: Block, counts: np.ndarray, n: int, v: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its estimate by itself, that after the word before it, and the context's bucket (0: never seen)."""
    alone = (counts[block.word] + 0.5) / (n + 0.5 * (v + 1))
    context = counts[block.before]
    after = counts[block.pair] / np.maximum(context, 1)
    return alone, after, np.minimum(np.frexp(context.astype(float))[1], BUCKETS - 1)


def _ratios(n: int, v: int):
    def ratios(texts: pa.Table, answers: pa.Table) -> pa.Table:
        """How often each ratio of the two estimates occurs in left-out texts, to a hundredth of its logarithm."""
        block = Block(texts)
        alone, after, bucket = _estimates(block, _totals(answers, "counted"), n, v)
        chosen = (block.use == LEFT_OUT) & (bucket > 0)
        steps = np.full(len(after), -(1 << 20))
        steps[after > 0] = np.round(100 * np.log(after[after > 0] / alone[after > 0]))
        kinds, times = np.unique(np.c_[bucket[chosen], steps[chosen]], axis=0, return_counts=True)
        return pa.table({"bucket": pa.array(kinds[:, 0], pa.int64()), "step": pa.array(kinds[:, 1], pa.int64()), "times": pa.array(times, pa.int64())})

    return ratios


def learn_weights(bucket: np.ndarray, step: np.ndarray, times: np.ndarray, turns: int = 50) -> np.ndarray:
    """Each bucket's weight of the estimate in context, by expectation-maximisation; 0 for buckets without data."""
    weights = np.zeros(BUCKETS)
    for b in np.unique(bucket):
        ratio = np.where(step[bucket == b] > -(1 << 20), np.exp(step[bucket == b] / 100), 0.0)
        n, w = times[bucket == b], 0.5
        for _ in range(turns):
            w = float((n * w * ratio / (w * ratio + 1 - w)).sum() / n.sum())
            w = min(max(w, 1e-6), 1 - 1e-6)
        weights[b] = w
    return weights


def _score(n: int, v: int, weights: np.ndarray):
    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts)
        counts = _totals(answers, "every")
        alone, after, bucket = _estimates(block, counts, n, v)
        mixed = weights[bucket] * after + (1 - weights[bucket]) * alone
        add = lambda x: np.add.reduceat(x, block.firsts)
        return pa.table(
            {
                "id": texts.column("id"), "use": texts.column("use"), "n_tokens": pa.array(block.sizes.astype(np.int64)),
                "n_known": pa.array(add((counts[block.word] > 0).astype(np.int64))),
                "base_score": pa.array(add(np.log10(alone))), "score": pa.array(add(np.log10(mixed))),
            }
        )

    return score


def score_texts(docs: DataFrame, use: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, use, n_tokens, n_known, train_tokens, base_score, score.

    ``use`` says what each text is for (see the constants). Tokens are words between ASCII white space with A-Z lower-cased, and an end for each text.
    Scores are log10 probabilities of whole texts: base_score by single-word estimates alone. Null texts are empty.
    Other columns are ignored; repeated rows are counted and scored each. ``docs`` is read four times; save it if it is costly. Without training texts all words are equally unknown.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks, ranges = 1 + size // BLOCK_BYTES, 1 + size // RANGE_BYTES
    rows = docs.select(
        F.pmod(F.xxhash64(id_col, text), F.lit(blocks)).alias("block"), F.col(id_col).alias("id"), use.cast("int").alias("use"), text.alias("text")
    )
    kind = docs.schema[id_col].dataType.simpleString()
    # Three passes deal the texts anew. Each removes its shuffle files, so there is never more than one copy of the texts.
    dealt = rows.repartition(blocks, "block")
    asked = dealt.groupBy("block").applyInArrow(_ask(ranges), "block long, range long, hashes binary, counted binary, left_out binary")
    sums = ("n_counted", "v_counted", "n_all", "v_all")
    answers = asked.groupBy("range").applyInArrow(
        _answer, "block long, range long, counted binary, every binary, " + ", ".join(f"{s} long" for s in sums)
    )
    answers = saved(answers, "counts")
    n_counted, v_counted, n_all, v_all = (x or 0 for x in answers.agg(*[F.sum(s) for s in sums]).first())
    both = dealt.groupBy("block").cogroup(answers.select("block", "range", "counted").groupBy("block"))
    seen = both.applyInArrow(_ratios(n_counted, v_counted), "bucket long, step long, times long")
    # At most a few thousand steps for each bucket.
    seen = saved(seen.groupBy("bucket", "step").agg(F.sum("times").alias("times")), "ratios").toPandas()
    weights = learn_weights(*(seen[c].to_numpy() for c in ("bucket", "step", "times")))
    both = dealt.groupBy("block").cogroup(answers.select("block", "range", "every").groupBy("block"))
    scored = both.applyInArrow(
        _score(n_all, v_all, weights), f"id {kind}, use int, n_tokens long, n_known long, base_score double, score double"
    )
    return saved(scored.withColumn("train_tokens", F.lit(n_all).cast("long")), "scores")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is under a model of four fifths of them."""
    part = F.crc32(F.col("doc_id").cast("string"))
    use = F.when(part % 5 == 1, ONLY_SCORED).when(part % 50 < 5, LEFT_OUT).otherwise(COUNTED)
    found = score_texts(table(spark, folder, "documents"), use)
    return found.select(
        F.col("id").alias("doc_id"), (F.col("use") == ONLY_SCORED).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
