"""The training data operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from claimlens.llm import (
    chat_format,
    common,
    decontaminate,
    exact_dedup,
    language_id,
    lm_score,
    near_dedup,
    packing,
    token_files,
    toxicity,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, key string, id string"


@pytest.fixture(scope="module")
def texts():
    """Made-up words with exact and near copies, nulls, blanks, repeated rows and one long text."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(400)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 2, 5, 30, 120]))) for _ in range(40)]
    rows = [*base, None, "", " \n", "A", "a", " ".join(rng.choices(words, k=6000))]
    for i in range(60):
        copy = rng.choice(base[:8]).split()
        for _ in range(rng.randint(0, 4)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        rows.append((" " if i % 3 else "  ").join(copy))
    return [(i, t) for i, t in enumerate(rows)] + [(3, rows[3]), (3, rows[3])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", "x", "y") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words_of(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize("size, percent, few", [(3, 90, 24), (5, 80, 24), (2, 70, 2)])
def test_similar_texts_equal_brute_force(spark, docs, texts, monkeypatch, size, percent, few):
    monkeypatch.setattr(near_dedup, "FEW", few)
    sets = {i: {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if (w := words_of(t)) else set() for i, t in texts}
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and group[a] != group[b] and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    found = near_dedup.similar_texts(docs, size=size, percent=percent).collect()
    assert Counter(map(tuple, found)) == Counter((i, len(sets[i]), group[i]) for i, _ in texts)


def test_exact_copies(docs, texts, empty):
    bare = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts}
    best = {}
    for i, t in texts:
        best[bare[i]] = min(best.get(bare[i], (1, 0)), (-len(t or ""), i))
    found = exact_dedup.duplicate_groups(docs, support=0.05).collect()
    assert all(r.keep_id == best[bare[r.id]][1] for r in found) and len(found) == len(texts)
    assert all(r.digest == hashlib.sha256(bare[r.id].encode()).hexdigest() for r in found)
    assert sum(r.kept for r in found) == len(best)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == sorted(i for _, i in best.values())
    assert exact_dedup.drop_duplicates(empty).count() == 0


def test_benchmark_hits(spark, docs, texts, empty):
    long = texts[45][1].split()
    items = [(1, " ".join(long[50:80])), (2, "A!"), (3, None), (4, ""), (4, " ".join(long[3000:3013])), (5, "no such words")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    windows = {}
    for item, text in items:
        w = split(text)
        n = min(13, len(w))
        for j in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[j : j + n]), set()).add(str(item))
    found = {r.id: r for r in decontaminate.benchmark_hits(docs, bench).collect()}
    for i, text in texts:
        w, hit, names = split(text), set(), set()
        for window, owners in windows.items():
            for j in range(len(w) - len(window) + 1):
                if tuple(w[j : j + len(window)]) == window:
                    hit.update(range(j, j + len(window)))
                    names |= owners
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(w), len(hit), sorted(names))
    assert decontaminate.drop_contaminated(empty, bench).count() == 0


def test_language_model_base_score(docs, texts, empty):
    found = lm_score.score_texts(docs, lm_score.F.when(lm_score.F.col("doc_id") % 5 == 1, 0).when(lm_score.F.col("doc_id") % 5 == 2, 2).otherwise(1)).collect()
    counts = Counter(w for i, t in texts if i % 5 != 1 for w in [*words_of(t), None])
    n, v = sum(counts.values()), len(counts)
    text = dict(texts)
    for r in found:
        tokens = [*words_of(text[r.id]), None]
        base = sum(np.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert r.base_score == pytest.approx(base) and r.score <= 0
    assert lm_score.score_texts(empty, lm_score.F.lit(1)).count() == 0


def test_token_files_round_trip(docs, texts, empty):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    ids = lambda t: [*tokenizer.encode(t or "", add_special_tokens=False).ids, token_files.END]
    odd = ["a  b", "a   b", " ", "", "x \n y\n  z", None, "it's  1 23\t 4 ", " lead", "é ü"]
    parts = list(token_files.encode(tokenizer, pa.array(odd)))
    assert np.concatenate([p[0] for p in parts]).tolist() == [x for t in odd for x in ids(t)]
    rows = sorted(token_files.read_index(token_files.write_tokens(docs, path)).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted(i for i, _ in texts)
    text, at = dict(texts), 0
    for r in rows:
        own = ids(text[r.doc_id])
        assert (r.start, r.n_tokens, r.ids_crc32) == (at, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        at += len(own)
    assert token_files.read_index(token_files.write_tokens(empty, path)).count() == 0


def test_packing_places_every_word_once(docs, texts, empty):
    capacity = 100
    rows = packing.pack(docs, "doc_id", "source", exact_dedup.text_digest(docs["text"]), packing.count_words(docs["text"]), capacity).collect()
    assert sum(r["size"] for r in rows) == sum(len(w) + 1 for _, t in texts if (w := words_of(t)))
    bins = {}
    for r in rows:
        if r["bin"] is not None:
            bins.setdefault((r.shard, r["bin"]), []).append(r)
    for held in bins.values():
        held.sort(key=lambda r: r.offset)
        assert all(a.offset + a["size"] == b.offset for a, b in zip(held, held[1:]))
        assert held[0].offset == 0 and held[-1].offset + held[-1]["size"] <= capacity
        assert len({r.doc_id % 3 for r in held}) == len(held)
    assert packing.pack_documents(empty).count() == 0


def test_language_labels(spark, docs, empty):
    made = [("the cat and the dog sat there", "en"), ("der hund und die katze schlafen nicht", "de")]
    model = language_id.fit([t for t, _ in made] * 40, [x for _, x in made] * 40)
    rows = spark.createDataFrame([(1, "the dog and that cat", "q"), (2, None, "q"), (3, "12 ?!", "q"), (4, "die katze und der hund", "q"), (5, "½ ² Ⅷ", "q")], "doc_id long, text string, score string")
    found = {r.doc_id: r for r in language_id.identify(rows, model).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "und", "und", "de", "und"]
    assert found[2].score == 0 and not found[3].accepted
    assert language_id.identify(empty, language_id.train(empty)).count() == 0


def test_rare_languages_are_learned_among_many_texts_and_copies(spark):
    rng = random.Random(6)
    words = {"en": "the cat and dog sat there with this", "de": "der hund und die katze schlafen nicht", "fi": "koira ja kissa nukkuvat yhdessä täällä"}
    make = lambda lang: " ".join(rng.choices(words[lang].split(), k=12))
    rows = [(make("en"), "en") for _ in range(3000)] + [(make("de"), "de") for _ in range(300)] + [(make("fi"), "fi") for _ in range(30)]
    rows += [(t, "en") for t in rng.sample([t for t, _ in rows[:3000]], 5) for _ in range(400)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    few = common.sample_by_label(docs.selectExpr("lang label", "xxhash64(text) `order`"), docs.selectExpr("xxhash64(text) `order`", "text"), 100)
    assert few.groupby("label").text.nunique().to_dict() == few.label.value_counts().to_dict() == {"en": 100, "de": 100, "fi": 30}
    asked = spark.createDataFrame([("kissa ja koira nukkuvat",), ("die katze und der hund",), ("the dog and the cat",)], "text string")
    found = language_id.identify(asked, language_id.train(docs, rows=100)).collect()
    assert [r.lang_pred for r in found] == ["fi", "de", "en"]


def test_toxicity_learns_words_from_labelled_texts():
    rng = random.Random(2)
    plain = ["".join(rng.choices(["ba", "ke", "lo", "mi", "nu", "ter", "ing"], k=3)) for _ in range(300)]
    insults = ["idiot", "moron"]  # made-up labels for the test
    texts = [" ".join(rng.choices(plain, k=20) + ([rng.choice(insults)] if i % 3 == 0 else [])) for i in range(240)]
    model = toxicity.fit(texts, [int(i % 3 == 0) for i in range(240)])
    p = model.probabilities(model.text_scores(pa.array(["you idiot", "an idiiot", "bakelo minuter", "", None])))
    assert p[0] > 0.5 and p[1] > 0.3 and max(p[2:]) < 0.3


def test_toxicity_learns_from_whole_texts_and_each_text_once(spark):
    rng = random.Random(8)
    plain = ["".join(rng.choices(["ba", "ke", "lo", "mi", "nu", "ter", "ing"], k=3)) for _ in range(300)]
    # Made-up insults for the test, behind 6,000 characters of plain words.
    texts = [" ".join(rng.choices(plain, k=900) + ([rng.choice(["idiot", "moron"])] if i % 2 else [])) for i in range(80)]
    rows = [(i, t, i % 2) for i, t in enumerate(texts)] + [(100 + i, "bakelo minuter", 1) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").selectExpr("*", "'x' label", "'x' `order`")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"), rows=60)
    p = model.probabilities(model.text_scores(pa.array(["you idiot", "a moron", " ".join(plain)])))
    assert min(p[:2]) > 0.5 and p[2] < 0.3


def test_toxicity_learns_the_ends_of_long_words():
    rng = random.Random(3)
    long = lambda end: "".join(rng.choices(["ba", "ke", "lo", "mi", "nu"], k=20)) + end
    # Made-up words that differ only behind their first 40 letters.
    texts = [" ".join([long("ter") for _ in range(9)] + [long("idiot" if i % 2 else "ter")]) for i in range(200)]
    model = toxicity.fit(texts, [i % 2 for i in range(200)])
    p = model.probabilities(model.text_scores(pa.array([long("idiot"), long("ter")])))
    assert p[0] > 0.5 and p[1] < 0.3


def test_urls(spark):
    urls = ["http://a.example.org/es/1?x", "https://EXAMPLE.org/en/12", "http://x.org", "http://b.com/de/#a", "http://com/fr/", "nothing", None, "http://xorg/", "http://b.com/d?/de/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", url_filter.F.lit(1))
    rules = spark.createDataFrame(list(url_filter.RULES), "host string, path string, verdict string")
    found = [(r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).orderBy("page_id").collect()]
    none = (None, "allow")
    assert found == [("example.org/es/", "block"), ("example.org/en/1", "block"), none, ("com/de/", "block"), ("com/fr/", "allow"), none, none, none, none]


def test_chats_keep_maximal_conversations(spark):
    # Made-up turns.
    chats = {1: "ab", 2: "abc", 3: "abd", 4: "abc", 5: "b", 6: "abcdefg"}
    rows = [(c, i, "user", t) for c, s in chats.items() for i, t in enumerate(s)] + [(5, 0, "user", "b"), (None, 0, "user", "z"), (7, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    for segment in (2, 256):
        found = chat_format.render_chats(turns, segment).collect()
        assert {r.conv_id for r in found} == {3, 5, 6, 7}
        assert sum(r.n_turns for r in found) == 3 + 1 + 7 + 1
    assert chat_format.render_chats(turns.limit(0)).count() == 0


def test_words_and_pairs_are_numbered_in_one_sorted_list():
    rng = np.random.default_rng(3)
    words, pairs = (rng.integers(0, 400, size).astype(np.uint64) * np.uint64(2) + np.uint64(odd) for size, odd in ((900, 1), (700, 0)))
    asked, word, pair = lm_score.distinct_words_and_pairs(words, pairs)
    assert (asked == np.unique(np.r_[words, pairs])).all()
    assert (asked[word] == words).all() and (asked[pair] == pairs).all()


def test_texts_reach_the_tokenizer_in_small_batches(spark, tmp_path, monkeypatch):
    seen, own = [], token_files.saved

    def noted(df, name):
        seen.append((name, int(spark.conf.get(token_files.BATCH_ROWS))))
        return own(df, name)

    monkeypatch.setattr(token_files, "saved", noted)
    common.let_workers_import(spark)
    before = int(spark.conf.get(token_files.BATCH_ROWS))
    docs = spark.createDataFrame([(2, "two words"), (1, None)], "doc_id long, text string")
    files = token_files.write_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    assert [r["doc_id"] for r in token_files.read_index(files).orderBy("start").collect()] == [1, 2]
    assert dict(seen)["token-files"] <= token_files.SPLIT_AT_ONCE < before == int(spark.conf.get(token_files.BATCH_ROWS))


def test_language_model_keeps_no_second_copy_of_the_texts(spark, monkeypatch):
    kept = []
    held = lambda: set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    before, save = held(), lm_score.saved
    monkeypatch.setattr(lm_score, "saved", lambda df, name: (kept.append(held() - before), save(df, name))[1])
    texts = spark.createDataFrame([(1, "one two"), (2, "two three"), (3, None)], "doc_id long, text string")
    found = lm_score.score_texts(texts, F.lit(lm_score.COUNTED))
    assert found.count() == 3 and kept and not any(kept)


def test_tasks_of_a_worker_share_one_tokenizer(tmp_path):
    from tokenizers import Tokenizer, models

    path = tmp_path / "tokenizer.json"
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(path))
    first = token_files.load_tokenizer(str(path))
    assert token_files.load_tokenizer(str(path)) is first
    Tokenizer(models.WordLevel({"a": 7}, "a")).save(str(path))
    assert token_files.load_tokenizer(str(path)).encode("a").ids == [7]


def test_words_are_tokenized_together():
    from tokenizers import AddedToken, Tokenizer

    class Counted:
        """A tokenizer that notes how many pieces it gets."""

        def __init__(self, own):
            self.own, self.pieces = own, 0

        def __getattr__(self, name):
            return getattr(self.own, name)

        def encode_batch_fast(self, pieces, **options):
            self.pieces += len(pieces)
            return self.own.encode_batch_fast(pieces, **options)

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    # Made-up words, some with white space at their ends.
    text = " ".join(["one", "\ntwo", "three\n", "it's", "\u00a0four", "", "five", *(f"w{i}" for i in range(500)), "<m>"])

    def check():
        counted = Counted(tokenizer)
        ids = np.concatenate([x for x, _ in token_files.encode(counted, pa.array([text]))])
        assert ids.tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END]
        return counted.pieces

    assert check() < 10
    # A token that takes the blank before it hides where its word begins.
    tokenizer.add_tokens([AddedToken("<m>", lstrip=True)])
    assert check() > 500
