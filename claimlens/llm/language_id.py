"""Language identification with averaged hashed subword embeddings.

A text is the average of the embeddings of its 3- and 4-byte subwords, and a linear softmax names the language.
Both are trained by stochastic gradient descent in numpy on a bounded sample of labelled texts. Because the layers are
linear, their product is one small table of scores per subword, which is all that tasks need.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimlens.llm.common import sample_by_label, table
from claimlens.llm.words import text_bytes

BUCKETS, WIDTH, SIZES = 1 << 16, 16, (3, 4)
#: Distinct texts of each language to learn from, which are read whole. It bounds what the driver holds for a language.
SAMPLE_ROWS = 1000
UNKNOWN = "und"
#: Share of correctly identified texts that calibration lets rejection lose.
LOSS = 0.001
_LETTER = regex.compile(r"\p{L}")
_FOLD = np.where(np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)]), np.arange(256) | 32 * (np.arange(256) < 128), 32).astype(np.uint32)


def subwords(data: np.ndarray) -> list[np.ndarray]:
    """For each size the bucket of the subword that begins at each byte; what isn't a letter is a blank."""
    x = _FOLD[data]
    out = []
    for size in SIZES:
        if len(x) < size:
            out.append(np.zeros(0, np.uint32))
            continue
        h = np.full(len(x) - size + 1, size, np.uint32)
        for k in range(size):
            h = h * np.uint32(0x01000193) ^ x[k : len(x) - size + 1 + k]
        out.append(((h * np.uint32(0x9E3779B1)) >> np.uint32(16)) % np.uint32(BUCKETS))
    return out


@dataclass
class LanguageModel:
    languages: list[str]
    scores: np.ndarray  # by subword and language
    bias: np.ndarray
    sharpness: float = 1.0
    least: float = 0.0  # probability under which a text is rejected

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """By text and language. A text too short for a subword has the languages' shares."""
        data, at = text_bytes(texts)
        by_language = np.ascontiguousarray(self.scores.T, np.float32)
        out = np.zeros((len(at) - 1, len(self.languages)))
        for i in range(len(out)):
            total, n = 0.0, 0
            for low in range(at[i], at[i + 1], 1 << 20):  # blocks overlap, so no subword is lost
                grams = subwords(data[low : min(low + (1 << 20) + SIZES[-1] - 1, at[i + 1])])
                for ids in grams:
                    ids = ids[: 1 << 20]
                    total, n = total + by_language.take(ids, 1).sum(1, dtype=np.float64), n + len(ids)
            out[i] = total / max(n, 1)
        return softmax((out + self.bias) * self.sharpness)


def softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _snippets(texts: list[str], labels: list[int], rng: np.random.Generator) -> list[tuple[str, int]]:
    """Each text and a short piece of it, so that short texts are learned too."""
    out = []
    for text, label in zip(texts, labels, strict=True):
        words = text.split()
        at, n = int(rng.integers(0, max(1, len(words) - 3))), int(rng.integers(2, 20))
        out += [(text, label), (" ".join(words[at : at + n]), label)]
    return out


def fit(texts: list[str], languages: list[str], epochs: int = 3, seed: int = 5) -> LanguageModel:
    """Train on texts and their languages; a tenth is set aside to calibrate probabilities and rejection."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0))
    rng = np.random.default_rng(seed)
    rows = []
    for text, y in _snippets(texts, [names.index(x) for x in languages], rng):
        ids, times = np.unique(np.concatenate(subwords(np.frombuffer(text.encode(), np.uint8))), return_counts=True)
        if len(ids):
            rows.append((ids, (times / times.sum()).astype(np.float32), y))
    order = rng.permutation(len(rows))
    aside, learn = order[: len(rows) // 10], order[len(rows) // 10 :]
    embed = rng.normal(0, 0.1, (BUCKETS, WIDTH)).astype(np.float32)
    weights, bias = rng.normal(0, 0.1, (WIDTH, len(names))).astype(np.float32), np.zeros(len(names), np.float32)
    steps = max(1, epochs * len(learn))
    for step in range(epochs * len(learn)):
        if step % len(learn) == 0:
            rng.shuffle(learn)
        ids, share, y = rows[learn[step % len(learn)]]
        rate = 0.5 * (1 - step / steps)
        hidden = share @ embed[ids]
        error = softmax(hidden @ weights + bias)
        error[y] -= 1
        back = weights @ error
        weights -= rate * np.outer(hidden, error)
        bias -= rate * error
        embed[ids] -= np.outer(rate * 20 * share, back)
    model = LanguageModel(names, embed @ weights, bias)
    if len(aside):
        logits = np.array([rows[i][1] @ model.scores[rows[i][0]] + bias for i in aside])
        truth = np.array([rows[i][2] for i in aside])
        loss = {s: -np.log(softmax(logits * s)[np.arange(len(truth)), truth] + 1e-12).mean() for s in (0.25, 0.5, 0.7, 1.0, 1.4, 2.0)}
        model.sharpness = min(loss, key=loss.get)
        p = softmax(logits * model.sharpness)
        right = p.max(1)[p.argmax(1) == truth]
        model.least = float(min(0.5, np.quantile(right, LOSS))) if len(right) else 0.0
    return model


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit on at most ``rows`` distinct texts of each language, chosen by a hash of the text, so that rare languages are learned too."""
    text, order = F.col(text_col), F.xxhash64(text_col).alias("order")
    known = docs.where(F.col(lang_col).isNotNull() & text.rlike(r"\p{L}"))
    few = sample_by_label(known.select(F.col(lang_col).alias("label"), order), known.select(order, text.alias("text")), rows)
    return fit(list(few["text"]), list(few["label"]))


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (its probability) and accepted to every row; columns so named are replaced.

    Whole texts are read. Null texts and texts without a letter get ``und``, 0 and not accepted. Other
    texts get the likeliest language and are accepted at the calibrated probability or more.
    Without any labelled text every result is ``und``.
    """
    added = ("lang_pred", "score", "accepted")
    docs = docs.drop(*added)
    place = docs.columns.index(text_col)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place)
            known = np.array([bool(t and _LETTER.search(t)) for t in texts.to_pylist()], bool)
            best, p = np.full(len(known), UNKNOWN, object), np.zeros(len(known))
            if model.languages and len(known):
                likely = model.probabilities(texts)
                best[known] = np.array(model.languages, object)[likely.argmax(1)[known]]
                p[known] = likely.max(1)[known]
            accepted = (best != UNKNOWN) & (p >= model.least)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(p), pa.array(accepted)], names=[*batch.schema.names, *added]
            )

    schema = StructType(list(docs.schema)).add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return docs.mapInArrow(label, schema)


def held_out(id_col: str, parts: int, part: int) -> Column:
    """Whether a row belongs to the part that models never learn from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    aside = held_out("doc_id", 4, 2)
    model = train(docs.where(~aside))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", aside.alias("held_out"), "lang_pred", "score", "accepted")
