"""Dropping near duplicates by row, whatever the table's ids, and the whole corpus pipeline on a small odd table."""

from __future__ import annotations

import random

import numpy as np

import corpus_pipeline
from claimlens.llm import near_dedup
from claimlens.llm.common import let_workers_import


def _text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(words))


def test_short_sketches_never_differ_by_more_than_the_sets():
    rng = np.random.default_rng(1)
    for _ in range(200):
        a = np.unique(rng.integers(0, 600, rng.integers(1, 500)).astype(np.uint64))
        b = np.unique(np.r_[a[: rng.integers(1, len(a) + 1)], rng.integers(0, 600, rng.integers(0, 40)).astype(np.uint64)])
        bits = sum(bin(int(x) & (2**64 - 1)).count("1") for x in near_dedup.short_sketch(a) ^ near_dedup.short_sketch(b))
        assert bits <= len(np.setxor1d(a, b))


def test_similar_rows_are_dropped_one_by_one(spark):
    """Ids are repeated and missing on purpose."""
    let_workers_import(spark)
    a, b, c = _text(1), _text(2), _text(3)
    rows = [
        (1, a, "first"), (2, a + " more", "near"), (2, b, "other text, same id"), (3, c, "twice"), (3, c, "twice"), (None, c + " end", "no id"),
        (4, None, "null"), (4, None, "null"), (5, " ", "blank"), (6, "two words", "short"), (7, "Two Words", "short copy"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = near_dedup.drop_similar(docs)
    assert got.columns == docs.columns
    kept = sorted(map(tuple, got.collect()), key=repr)
    assert kept == sorted([rows[0], rows[2], rows[3], rows[6], rows[7], rows[8], rows[9]], key=repr)
    assert near_dedup.drop_similar(docs.limit(0)).count() == 0


def test_large_and_small_groups_equal_brute_force(spark):
    """Groups below and above the size up to which texts are compared with each other directly."""
    let_workers_import(spark)
    rng = random.Random(4)
    texts = []
    for group, size in enumerate((2, 5, near_dedup.FEW, near_dedup.FEW + 1, 60)):
        base = _text(100 + group, 150).split()
        for _ in range(size):
            words = list(base)
            for _ in range(rng.randrange(9)):
                words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    got = near_dedup.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["id"]: r["component_id"] for r in got.collect()} == {i: find(i) for i in range(len(texts))}
    assert len({find(i) for i in range(len(texts))}) > 5


def test_all_stages_on_odd_rows(spark, tmp_path):
    words = {"en": "the river and house with morning light over", "de": "der fluss und das haus mit licht am morgen"}
    rng = random.Random(9)
    prose = lambda lang, n=80: " ".join(rng.choice(words[lang].split()) + rng.choice(["", "", "s", "t"]) for _ in range(n))
    rows = [(i, prose(lang), lang, f"s{i % 3}", 0) for i, lang in enumerate(["en", "de"] * 60)]
    item = prose("en", 30)
    copies = [(200, rows[0][1], "en", "s", 0), (201, rows[0][1] + "  ", None, None, None), (202, rows[1][1] + " ende", "de", "s", 0), (203, item, "en", "s", 0)]
    odd = [(204, None, None, None, None), (205, "", "en", "s", 0), (206, "½ ²", "de", "s", 0)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows + copies + odd, columns).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("b1", item), ("b2", None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    ids = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert not ids & {202, 203, 204, 206} and len(ids & {0, 200, 201}) == 1
    assert len(ids & set(range(2, 120))) > 105


def test_copies_are_compared_with_a_leader_rather_than_each_other(spark, monkeypatch):
    let_workers_import(spark)
    compared, own = set(), near_dedup._compared

    def noted(pairs, *rest):
        compared.update(map(tuple, pairs.select("u", "v").collect()))
        return own(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_compared", noted)
    words = _text(7, 150).split()
    texts = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in range(0, 140, 7)]
    got = near_dedup.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["component_id"] for r in got.collect()} == {0}
    assert len(compared) < 3 * len(texts)


def test_partners_share_a_first_shingle_that_neither_skips():
    rng = np.random.default_rng(5)
    for percent in (80, 90):
        for _ in range(500):
            a = rng.integers(1, 1 << 60, rng.integers(1, 300)).astype(np.uint64)
            lost = int(rng.integers(0, len(a) * (100 - percent) // 100 + 1))
            b = np.r_[a[lost:], rng.integers(1, 1 << 60, rng.integers(0, 20)).astype(np.uint64)]
            a, b = np.unique(a), np.unique(b)
            if 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
                continue
            # Some order by which both skip, such as how common shingles are.
            left = [sorted(first.tolist(), key=lambda x: x % 1009)[spare:] for first, spare in (near_dedup.first_shingles(s, percent) for s in (a, b))]
            assert set(left[0]) & set(left[1])


def test_loose_near_copies_are_compared_in_full_once_each(spark, monkeypatch):
    """Most of these texts are too far from any one leader, and they fill several blocks."""
    let_workers_import(spark)
    monkeypatch.setattr(near_dedup, "MEETING", 30)
    monkeypatch.setattr(near_dedup, "MEETING_SHINGLES", 30 * 150)
    compared, own = [], near_dedup._compared

    def noted(pairs, *rest):
        compared.extend(pairs.select("u", "v").collect())
        return own(pairs, *rest)

    monkeypatch.setattr(near_dedup, "_compared", noted)
    rng, base = random.Random(8), _text(8, 150).split()
    texts = [" ".join(f"y{rng.randrange(3)}" if rng.random() < 0.02 else w for w in base) for _ in range(120)]
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    assert 10 < len(set(component)) < 110
    got = near_dedup.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), size=3, percent=90)
    assert {r["id"]: r["component_id"] for r in got.collect()} == dict(enumerate(component))
    assert len(compared) <= len(texts)
