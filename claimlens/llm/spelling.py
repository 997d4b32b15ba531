"""Spelling variants: words one edit apart, and the common form that each rare one goes back to.

Words are compared through a reduced alphabet: letters are hashed to a few symbols, which leaves so few strings that all
one-edit neighbours of a reduced word can be listed. They are joined with the reduced vocabulary, and the words that meet are verified
on their real letters. The number of symbols follows the vocabulary, so that words meet by chance about as rarely in a large one.
Each pair is found from one side: by a deletion from the longer word, or by raising one symbol of the lower of two equally long ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.common import lower_ascii, saved
from claimlens.operators.joins import join_back

#: Letters of words besides A-Z, which count as a-z.
LETTERS = "a-zÀ-ÿ"
#: Roughly from the most to the least frequent.
BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xFF, 0xBF, -1)))
#: Reduced alphabets have 2 to so many symbols, which are characters from "0" on.
SYMBOLS, ZERO = 64, ord("0")
#: Words whose neighbours are listed in one task.
WORDS = 30_000
#: A form is at least so many times as frequent as its variant.
RATIO = 10


def letter_runs(docs: DataFrame, min_length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every unbroken run of at least ``min_length`` letters in the whole texts, A-Z in lower case, as (id, word)."""
    runs = F.regexp_extract_all(lower_ascii(F.col(text_col)), F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    return docs.select(F.col(id_col).alias("id"), F.explode(runs).alias("word"))


def vocabulary(words: DataFrame, min_length: int = 7, min_count: int = 2) -> DataFrame:
    """Each distinct ``word`` that is long and frequent enough, with its count ``n``; null is no word."""
    counts = words.where(F.length("word") >= min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def _symbols(words: int, length: int) -> int:
    """So many symbols that there are more reduced words of this length than words."""
    return next(k for k in range(2, SYMBOLS + 1) if k == SYMBOLS or k**length > 2 * words)


def _by_length(length: Column, words: int, value: Callable[[int], Column]) -> Column:
    """``value`` of the number of symbols used for words of a length, which falls with the length to 2."""
    out = value(2)
    for n in range(63, 0, -1):
        if _symbols(words, n) != _symbols(words, n + 1):
            out = F.when(length <= n, value(_symbols(words, n))).otherwise(out)
    return out


def _hashed(word: Column, symbols: int) -> Column:
    """``word`` with every character replaced by one of so many symbols."""
    # Dealt out forwards and backwards in turn, so that symbols are about equally frequent.
    dealt = [i % symbols if i // symbols % 2 == 0 else symbols - 1 - i % symbols for i in range(len(BY_FREQUENCY))]
    known = F.translate(word, BY_FREQUENCY, "".join(chr(ZERO + i) for i in dealt))
    return F.regexp_replace(known, f"[^0-\\x{{{ZERO + symbols - 1:x}}}]", "0")  # other characters


def _neighbours() -> Column:
    """The one-edit neighbours of a reduced word by which it finds others.

    ``own`` is the word in the alphabet of its length, which has ``symbols``, and ``shorter`` in that of words shorter by one.
    """
    places = F.sequence(F.lit(1), F.length("own"))

    def raised(i: Column) -> Column:
        symbol = F.ascii(F.substring("own", i, F.lit(1)))
        higher = F.filter(F.sequence(F.lit(ZERO + 1), F.lit(ZERO - 1) + F.col("symbols")), lambda s: s > symbol)
        return F.transform(higher, lambda s: F.overlay("own", F.char(s), i))

    deleted = F.transform(places, lambda i: F.overlay("shorter", F.lit(""), i, F.lit(1)))
    return F.concat(F.flatten(F.transform(places, raised)), F.array_distinct(deleted))


def near_pairs(vocabulary: DataFrame) -> DataFrame:
    """Every two words one inserted, deleted or replaced code point apart, once: (word, n, other, other_n).

    ``vocabulary`` has distinct words of at least two code points and their counts ``n``, and is read more than once.
    """
    words = vocabulary.count()
    size = F.length("word")
    # A word's neighbours take far more room than the word: a task gets few enough of them.
    dealt = vocabulary.repartition(words // WORDS + 1, "word")
    reduced = dealt.select(
        "word",
        "n",
        _by_length(size, words, F.lit).alias("symbols"),
        _by_length(size, words, lambda k: _hashed(F.col("word"), k)).alias("own"),
        _by_length(size - 1, words, lambda k: _hashed(F.col("word"), k)).alias("shorter"),
    )
    own = F.array(F.struct(F.xxhash64("own").alias("key"), F.lit(True).alias("same")))
    keys = F.concat(own, F.transform(_neighbours(), lambda v: F.struct(F.xxhash64(v).alias("key"), F.lit(False).alias("same"))))
    sent = reduced.select("word", "n", F.explode(keys).alias("by")).select("word", "n", "by.key", "by.same")
    known = reduced.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.xxhash64("own").alias("other_key"))
    one_edit = F.levenshtein("word", "other", 1) == 1
    once = ~F.col("same") | (F.col("word") < F.col("other"))
    return sent.join(known, (F.col("key") == F.col("other_key")) & once & one_edit).select("word", "n", "other", "other_n")


def _roots(forms: DataFrame) -> DataFrame:
    """For links (word, form) without circles, the last form that each word leads to. Every turn doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(join_back(roots, onward, "root", "left"), "roots")
        roots = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where(F.col("next").isNotNull()).isEmpty():
            return roots


def spelling_variants(words: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = RATIO) -> DataFrame:
    """For every word of the vocabulary: word, n, n_near, form, form_n, root.

    ``words`` has one row per occurrence in its column ``word``; other columns and null words are ignored. ``n_near`` counts the
    words one edit away. The most frequent of them (of equals the first in code point order) is the word's form if it is
    at least ``ratio`` times as frequent, else form is null. Forms have forms themselves; the last one is the root, or the word itself.
    """
    counted = saved(vocabulary(words, min_length, min_count), "vocabulary")
    pairs = near_pairs(counted)
    both = F.array(
        F.struct("word", F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("form")).alias("near")),
        F.struct(F.col("other").alias("word"), F.struct((-F.col("n")).alias("n"), F.col("word").alias("form")).alias("near")),
    )
    near = pairs.select(F.explode(both).alias("p")).groupBy("p.word").agg(F.count(F.lit(1)).alias("n_near"), F.min("p.near").alias("best"))
    enough = -F.col("best.n") >= ratio * F.col("n")
    found = saved(
        counted.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(enough, F.col("best.form")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n")
        ),
        "forms",
    )
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
