"""Toxic language, found by a support vector machine with a string kernel.

The kernel counts the letter sequences of length 3 and 4 that two words share, gaps allowed but discounted, so that
``idi-ot`` and ``idiioot`` stay close to ``idiot``. Nyström landmarks turn the kernel into a finite feature map, on which a linear
machine is trained in numpy from a bounded sample of labelled texts. A kernel machine over landmarks is linear in the shared sequences, so the
trained machine is one table of weights by sequence: tasks look up each distinct word's sequences and take the worst word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import sample_by_label, table
from claimlens.llm.language_id import held_out
from claimlens.llm.words import hash_spans, text_bytes, word_spans

#: Distinct texts of each class to learn from, which are read whole. It bounds what the driver holds.
SAMPLE_ROWS = 2000
LANDMARKS, ROUNDS = 300, 3
#: Of the sampled texts' words the machine is trained on so many of the most frequent witnesses, and against so many of the
#: worst clean words and as many random ones.
WITNESSES, CLEAN = 6000, 4000
#: Longest reach of a sequence, and the discount for each letter it skips.
REACH, DISCOUNT = 6, 0.5
#: Longer words are scored in pieces of WIDTH bytes that overlap by REACH.
WIDTH = 18
TOXIC_FROM = 0.3

#: Letters have 5 bits: a-z are 1 to 26, beyond ASCII 27 to 30, all else 31, none 0. Digits and signs that stand for letters are read as these.
_CODES = np.full(256, 31, np.uint32)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27 + np.arange(128) % 4
for _sign, _letter in zip(b"013457@$", b"oieastas", strict=True):
    _CODES[_sign] = _letter - 96
_SEQUENCES = [(0, *rest) for n in (2, 3) for rest in combinations(range(1, REACH), n)]
_SIZE = 1 << 20


def sequences(words: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each pattern of gaps: the sequence that begins at every letter of every word (0: none), and its weight."""
    width = words.shape[1]
    padded = np.pad(words, ((0, 0), (0, REACH)))
    for places in _SEQUENCES:
        code, whole = np.zeros(words.shape, np.uint32), True
        for p in places:
            letters = padded[:, p : p + width]
            code = code << np.uint32(5) | letters
            whole = whole & (letters > 0)
        yield np.where(whole, code, 0), DISCOUNT ** (places[-1] + 1 - len(places))


def pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The letters of every word's pieces, and the index of each word's first piece."""
    step = WIDTH - REACH + 1
    counts = 1 + np.maximum(0, -(-(ends - starts - WIDTH) // step))
    firsts = np.cumsum(counts) - counts
    at = np.repeat(starts, counts) + step * (np.arange(counts.sum()) - np.repeat(firsts, counts))
    places = at[:, None] + np.arange(WIDTH)
    inside = places < np.repeat(ends, counts)[:, None]
    return np.where(inside, _CODES[data[np.minimum(places, max(len(data) - 1, 0))]], 0), firsts


def _lengths(words: np.ndarray) -> np.ndarray:
    """The scale that makes kernel values of long and short words comparable."""
    return np.sqrt(np.maximum((words > 0).sum(1), 4.0))


@dataclass
class ToxicityModel:
    weights: np.ndarray  # by sequence
    bias: float
    slope: float = 0.0  # of the calibrated probability
    shift: float = -3.0

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        total = np.zeros(len(words), np.float32)
        for codes, weight in sequences(words):
            total += np.float32(weight) * self.weights[codes].sum(1)
        return total / _lengths(words) + self.bias

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """The worst word's decision value; a text without words has that of no sequence at all."""
        data, at = text_bytes(texts)
        starts, ends, firsts = word_spans(data, at)
        out = np.full(len(at) - 1, self.bias)
        if not len(starts):
            return out
        _, once, same = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        worst = np.empty(len(once))
        for i in range(0, len(once), 20_000):
            part = once[i : i + 20_000]
            letters, begins = pieces(data, starts[part], ends[part])
            worst[i : i + 20_000] = np.maximum.reduceat(self.word_scores(letters), begins)
        some = firsts[1:] > firsts[:-1]
        out[some] = np.maximum.reduceat(worst[same], firsts[:-1][some])
        return out

    def probabilities(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -30, 30)))


def _machine(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """A linear machine with squared hinge loss, by Newton steps; y is 1 or -1."""
    x = np.c_[x, np.ones(len(x))]
    w = np.zeros(x.shape[1])
    for _ in range(20):
        wrong = y * (x @ w) < 1
        a = x[wrong] * cost[wrong, None]
        new = np.linalg.solve(a.T @ x[wrong] + ridge * np.eye(len(w)), a.T @ y[wrong])
        if np.allclose(new, w, atol=1e-5):
            break
        w = new
    return w


def _kernel(words: np.ndarray, landmarks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel values of words and landmarks; the landmarks' sequences, and how much each landmark has of them."""
    known = np.unique(np.concatenate([codes.ravel() for codes, _ in sequences(landmarks)]))
    place = np.zeros(_SIZE, np.int64)
    place[known] = np.arange(len(known))
    place[0] = 0
    has = np.zeros((len(known), len(landmarks)), np.float32)
    for codes, weight in sequences(landmarks):
        np.add.at(has, (place[codes], np.arange(len(landmarks))[:, None]), np.float32(weight))
    has[place[0]] = 0
    has /= _lengths(landmarks).astype(np.float32)
    out = np.zeros((len(words), len(landmarks)), np.float32)
    for i in range(0, len(words), 1000):
        part = np.zeros((min(1000, len(words) - i), len(known)), np.float32)
        for codes, weight in sequences(words[i : i + 1000]):
            np.add.at(part, (np.arange(len(part))[:, None], place[codes]), np.float32(weight))
        out[i : i + 1000] = part @ has
    return out / _lengths(words)[:, None], known, has


def fit(texts: list[str], toxic: list[int], seed: int = 3) -> ToxicityModel:
    """Train on texts and their labels.

    Labels are of whole texts, so which words make a text toxic is learned too: each toxic text's witnesses are first the words with the
    sequences most typical of toxic texts, then those that the machine finds worst. All words of clean texts are clean.
    """
    model = ToxicityModel(np.zeros(_SIZE, np.float32), -1.0)
    once = dict(zip(texts, toxic, strict=True))  # copies would make their own words look typical
    texts, labels = list(once), np.array(list(once.values()), bool)
    if not labels.any() or labels.all():
        return model
    rng = np.random.default_rng(seed)
    data, at = text_bytes(pa.array(texts, pa.string()))
    starts, ends, firsts = word_spans(data, at)
    _, once, same = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
    # Long words are learned by their pieces, as they are scored. A piece is a word from here on.
    letters, begins = pieces(data, starts[once], ends[once])
    counts = np.diff(np.append(begins, len(letters)))
    by_text = []
    for i, j in zip(firsts[:-1], firsts[1:], strict=True):
        words = np.unique(same[i:j])
        n = counts[words]
        by_text.append(np.repeat(begins[words] - (np.cumsum(n) - n), n) + np.arange(n.sum()))
    clean_words = np.zeros(len(letters), bool)
    seen = np.zeros((2, _SIZE), np.float32)
    for label, words in zip(labels, by_text, strict=True):
        clean_words[words] |= not label
        codes = np.unique(np.concatenate([c.ravel() for k, (c, _) in enumerate(sequences(letters[words])) if _SEQUENCES[k][-1] < 4])) if len(words) else []
        seen[int(label), codes] += 1
    n = np.array([(~labels).sum(), labels.sum()])[:, None]
    odds = np.log((seen[1] + 0.2) / (n[1] + 1)) - np.log((seen[0] + 0.2) / (n[0] + 1))
    odds[(seen[1] < 2)] = 0
    odds[0] = 0
    score = np.zeros(len(letters))
    for k, (codes, _) in enumerate(sequences(letters)):
        if _SEQUENCES[k][-1] < 4:
            score = np.maximum(score, odds[codes].max(1))
    clean = np.flatnonzero(clean_words)
    for turn in range(ROUNDS):
        suspects = [w[~clean_words[w]] for w, label in zip(by_text, labels, strict=True) if label]
        chosen = [w[(score[w] >= score[w].max()) | (turn > 0) & (score[w] > 0.5)] for w in suspects if len(w)]
        witness, texts_with = np.unique(np.concatenate(chosen or [np.zeros(0, int)]), return_counts=True)
        if not len(witness):
            return model
        worst = clean[np.argsort(-score[clean])[:CLEAN]]
        against = np.unique(np.concatenate([worst, rng.choice(clean, min(len(clean), CLEAN), replace=False)]))
        common = np.argsort(-texts_with, kind="stable")[:WITNESSES]
        witness, texts_with = witness[common], texts_with[common]
        marks = np.concatenate([witness[: LANDMARKS * 2 // 3], rng.choice(against, min(len(against), LANDMARKS // 3), replace=False)])
        rows = np.concatenate([witness, against])
        y = np.r_[np.ones(len(witness)), -np.ones(len(against))]
        values, known, has = _kernel(letters[np.concatenate([rows, marks])], letters[marks])
        between = values[len(rows) :].astype(float)
        power, axes = np.linalg.eigh((between + between.T) / 2)
        good = power > 1e-4 * power.max()
        to_features = axes[:, good] / np.sqrt(power[good])
        w = _machine(values[: len(rows)] @ to_features, y, np.r_[texts_with, np.full(len(against), 1.0)].astype(float))
        model.weights[:] = 0
        model.weights[known] = has @ (to_features @ w[:-1])
        model.weights[0] = 0
        model.bias = float(w[-1])
        score = model.word_scores(letters)
    scores = model.text_scores(pa.array(texts, pa.string()))
    fitted = _calibrate(scores, labels)
    model.slope, model.shift = fitted
    return model


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the probability of being toxic, by Newton steps."""
    x, w = np.c_[scores, np.ones(len(scores))], np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (labels - p) - 0.01 * w
        w += np.clip(np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2), slope), -2, 2)
    return float(max(w[0], 0.0)), float(w[1])


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit on at most ``rows`` distinct whole texts of each class, chosen by a hash of the text."""
    texts = docs.select(id_col, F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("order", F.xxhash64("text"))
    marked = labels.where("toxic in (0, 1)").select(F.col(id_col), F.col("toxic").alias("label")).distinct()
    few = sample_by_label(texts.select(id_col, "order").join(marked, id_col).select("label", "order"), texts.select("order", "text"), rows)
    few = few.sort_values("label", kind="stable")  # a text labelled both ways counts as toxic
    return fit(list(few["text"]), list(few["label"]))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id of every row with the probability that its text is toxic; null counts as empty.

    Whole texts are read. Other columns are ignored, repeated rows get equal results. Without toxic or without clean
    texts to learn from, every text has the same low score.
    """
    few = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = [model.probabilities(model.text_scores(batch.column(1).slice(i, 2000))) for i in range(0, len(batch), 2000)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.concatenate([np.zeros(0), *p]))], names=[id_col, "score"])

    return few.mapInArrow(score, few.select(id_col).schema.add("score", "double"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    aside = held_out("doc_id", 4, 2)
    model = train(docs.where(~aside), table(spark, folder, "labels"))
    found = score_toxicity(docs, model)
    return found.select("doc_id", aside.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
