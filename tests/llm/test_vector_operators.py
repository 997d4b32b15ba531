"""Whitening, exact search and spelling variants against brute force, on small made-up rows with odd ones among them."""

from __future__ import annotations

import itertools
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimlens.llm import knn_search, spelling, whitening

NAN, INF = float("nan"), float("inf")


def _vectors(spark, rows, kind="long"):
    # Columns named like the operators' own must not disturb them.
    data = [(i, v, i, "x", 0) for i, v in rows]
    return spark.createDataFrame(data, f"id long, vector array<{kind}>, cell long, part string, sums int")


def _made_up(n: int, d: int, seed: int, offset: int = 0) -> np.ndarray:
    """Whole-numbered rows whose directions differ in spread."""
    rng = np.random.default_rng(seed)
    return np.floor(rng.standard_normal((n, d)) * np.linspace(40, 9, d)).astype(int) + offset


@pytest.mark.parametrize("d, k", [(90, 12), (6, 32)])
def test_whitening_equals_a_direct_eigendecomposition(spark, d, k):
    x = _made_up(400, d, 3, offset=1_000_000)
    x[50:150] = x[50]  # repeated rows
    odd = [(1000, None), (1001, []), (1002, [None] * d), (1003, [5])]
    rows = _vectors(spark, [*enumerate(x.tolist()), *odd])
    fit = whitening.fit_whitening(rows, "vector", k)
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    assert fit.n == 400 and fit.sums.tolist() == x.sum(axis=0).tolist() and fit.identity_error < 1e-10
    assert np.allclose(fit.variances, values, rtol=1e-12) and np.isclose(fit.total_variance, centred.var(axis=0).sum())
    got = rows.where("id < 400").select("id", whitening.whitened(fit, F.col("vector")).alias("w")).orderBy("id").toPandas()
    want = centred @ vectors / np.sqrt(values)
    got = np.array(got["w"].tolist())
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)


def test_whitening_of_doubles_few_directions_and_nothing(spark):
    flat = _vectors(spark, [(i, [float(i), 2.0 * i, 7.0]) for i in range(9)] + [(9, [NAN, 1.0, 1.0]), (10, [1.0, INF, 1.0])], "double")
    fit = whitening.fit_whitening(flat)
    assert fit.n == 9 and fit.components.shape == (3, 1)
    assert np.allclose(np.abs(fit.components[:, 0]), np.array([1, 2, 0]) / 5**0.5)
    same = _vectors(spark, [(1, [3, 4]), (2, [3, 4])])
    fit = whitening.fit_whitening(same)
    assert fit.variances.tolist() == [] and same.select(whitening.whitened(fit, F.col("vector")).alias("w")).first()["w"] == []
    assert whitening.fit_whitening(_vectors(spark, [(1, None)])) is None


def _best(rows, asks, k):
    """All scores, sorted."""
    out = Counter()
    for q, v in rows:
        if asks(q):
            found = sorted((-int(np.dot(v, w)), i) for i, w in rows if i != q)[:k]
            out.update((q, rank, i, -s) for rank, (s, i) in enumerate(found, 1))
    return out


@pytest.mark.parametrize("size", [1, 20, 4000])
def test_search_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(knn_search, "BLOCK", 16)
    monkeypatch.setattr(knn_search, "SAMPLE", 40)
    x = _made_up(300, 8, 5) * size
    x[100:200] = x[100]  # ties between a third of the rows
    x[200:250] += 300 * size  # a group of its own, so that others needn't be searched
    rows = [(i, v) for i, v in enumerate(x.tolist())] + [(7, x[7].tolist()), (299, [0] * 8)]
    odd = [(None, [1] * 8), (600, None), (603, [1, None] + [1] * 6), (606, [1]), (609, [])]
    got = knn_search.nearest_rows(_vectors(spark, rows + odd), F.col("id") % 3 == 0, 5)
    assert Counter(map(tuple, got.collect())) == _best(rows, lambda i: i % 3 == 0, 5)


def test_search_among_few_rows_and_none(spark):
    few = _vectors(spark, [(1, [2, 0]), (2, [1, 1]), (3, [1, 5])])
    got = knn_search.nearest_rows(few, F.col("id") == 1, 5).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 2, 2), (1, 2, 3, 2)]
    assert knn_search.nearest_rows(few, F.lit(None).cast("boolean")).count() == 0
    assert knn_search.nearest_rows(few.where("id > 3"), F.lit(True)).count() == 0


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    # Made-up words with typing errors, some with letters outside the usual ones.
    base = ["".join(rng.choice(list("abcdeéxß7ж𝒳"), rng.integers(2, 9))) for _ in range(120)]
    words = [w for w in base for _ in range(rng.choice([1, 2, 30, 400]))]
    for w in rng.choice(words, 1500):
        i = rng.integers(len(w))
        words.append(str(w[:i] + rng.choice(["", "a", "ж"]) + w[i + rng.integers(2) :]))
    words += ["xxddxxdd"] * 500 + ["xxddxxd"] * 40 + ["xxddxx"] * 3 + ["xxddx"] * 2  # forms of forms
    rows = spark.createDataFrame([(w, 1, "x") for w in words] + [(None, 1, "x"), ("", 1, "x")], "word string, n int, form string")
    count = {w: n for w, n in Counter(words).items() if len(w) >= 3 and n >= 2}
    near = {w: [] for w in count}
    for a, b in itertools.combinations(count, 2):
        if _one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {w: min(near[w], key=lambda v: (-count[v], v.encode())) for w in count if near[w]}
    form = {w: f for w, f in form.items() if count[f] >= 10 * count[w]}

    def root(word):
        return root(form[word]) if word in form else word

    got = spelling.spelling_variants(rows, min_length=3).select("word", "n", "n_near", "form", "form_n", "root").collect()
    assert sorted(map(tuple, got)) == sorted((w, n, len(near[w]), form.get(w), count.get(form.get(w)), root(w)) for w, n in count.items())
    assert any(form.get(f) for f in form.values())
    assert spelling.spelling_variants(rows.where("false")).count() == 0


def test_letter_runs_of_whole_texts(spark):
    texts = ["Ünïted-ABC, naïve×x Straße" + " 1" * 50_000 + "lastword", None, "", "ab"]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    want = [(0, w.translate({c: c + 32 for c in range(65, 91)})) for w in re.findall("[A-Za-zÀ-ÿ]{3,}", texts[0])]
    assert sorted(map(tuple, spelling.letter_runs(docs, 3).collect())) == sorted(want)
