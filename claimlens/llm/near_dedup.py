"""Exact Jaccard similarity join of texts by their smallest shingles.

A text is a set of word shingles in the order of their hashes. Sets as similar as asked have their smallest common shingles near the
beginning of both, so texts meet in an equi-join on their first shingles and are then compared in full.
As each names a few more than needed, it can skip its most common ones, which a passage in many texts brings about.

Each text is first compared with the one it most likely copies. That links most copies, and only texts not yet linked are of interest to each other.
Where few of them meet, each is compared with each, if sizes and a short sketch of the whole set don't already differ too much.
Where many texts meet, one task holds the sketches of up to MEETING texts, and more are split into blocks that meet two by two. Texts close to none but
those they are linked with drop out. The others are read again and compared in the same way, nearest first, and only until they are linked, so that links
and comparisons in full grow with the number of texts rather than of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from claimlens.llm.common import Scratch, broadcast_if_few, saved, table, text_key
from claimlens.llm.components import components
from claimlens.llm.words import hashed_runs, hashed_words, mix
from claimlens.operators.joins import exclude_null_safe, join_back

#: So many texts that meet are compared with each other directly.
FEW = 24
#: Sketches, and shingles of texts, that one task holds of a larger meeting's block.
MEETING, MEETING_SHINGLES = 1 << 14, 1 << 20
#: Bits of the short sketch that tells most texts apart without reading them again.
SHORT = 1 << 10


def first_shingles(shingles: np.ndarray, percent: int) -> tuple[np.ndarray, int]:
    """Of a sorted set, the shingles by which it meets its partners, and how many of them it can skip if all skip by the same order.

    Partners have at least ``percent`` hundredths of either set in common, so the k-th common shingle comes at most k - 1 places after
    those that may be missing from the other. With k growing with the set, what can be skipped is one less than the smallest partner's k.
    """
    n = len(shingles)
    more = lambda size: size * (100 - percent) // 400
    least = -(-n * percent // 100)
    return shingles[: n - least + 1 + more(n)], more(least)


def short_sketch(shingles: np.ndarray) -> np.ndarray:
    """The XOR sketch of SHORT bits in longs. Two of them differ in no more bits than the sets have shingles not in common."""
    odd = np.bincount((mix(shingles + np.uint64(2)) % np.uint64(SHORT)).astype(np.int64), minlength=SHORT) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _sketch(size: int, percent: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 1000):
                part = batch.slice(i, 1000)
                words, at = hashed_words(part.column("text"))
                n, a, b, keys, spare, short = [], [], [], [], [], []
                for j, k in zip(at[:-1], at[1:], strict=True):
                    s = np.unique(hashed_runs(words[j:k], size))
                    n.append(len(s))
                    a.append(int(np.add.reduce(mix(s)).view(np.int64)) if len(s) else 0)
                    b.append(int(np.bitwise_xor.reduce(mix(s + np.uint64(1))).view(np.int64)) if len(s) else 0)
                    first, skipped = first_shingles(s, percent) if len(s) else (s, 0)
                    keys.append(first.view(np.int64))
                    spare.append(skipped)
                    short.append(short_sketch(s))
                stops = np.cumsum([0, *map(len, keys)])
                lists = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(np.concatenate(keys)))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("key"), pa.array(n, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()), lists]
                    + [pa.array(spare, pa.int64()), pa.array(short, pa.list_(pa.int64()))],
                    names=["id", "key", "n", "a", "b", "first", "spare", "short"],
                )

    return sketch


def _compare(size: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, leader = None, None
        for batch in batches:
            linked = []
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                own, heads = _shingle_sets(part.column("text"), size), part.column("leader_text")
                for r, v in enumerate(part.column("v").to_pylist()):
                    if v != last:
                        last, leader = v, _shingle_sets(heads.slice(r, 1), size)[0]
                    linked.append(_linked(own[r], leader, percent))
            yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v"), pa.array(linked, pa.bool_())], names=["u", "v", "linked"])

    return compare


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    words, at = hashed_words(texts)
    return [np.unique(hashed_runs(words[i:j], size)) for i, j in zip(at[:-1], at[1:], strict=True)]


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


def _compared(pairs: DataFrame, bodies: DataFrame, turn: int, turns: int, size: int, percent: int) -> DataFrame:
    """The result of comparing each text with its leader, for the leaders whose turn it is."""
    mine = F.pmod(F.xxhash64("v"), F.lit(turns)) == turn
    leaders = bodies.select(F.col("node").alias("v"), F.col("text").alias("leader_text")).where(mine)
    both = join_back(pairs.where(mine), bodies.withColumnRenamed("node", "u"), "u")
    both = join_back(both, leaders, "v")
    return both.mapInArrow(_compare(size, percent), "u long, v long, linked boolean")


def _led(meeting: DataFrame) -> DataFrame:
    """Each text (u) with the leader (v) of each key it has: the text of the highest weight, then node."""
    leaders = meeting.groupBy("key").agg(F.max(F.struct("weight", "node")).alias("leader"))
    return join_back(meeting, leaders, "key").withColumnsRenamed({"node": "u"}).withColumn("v", F.col("leader.node"))


def _likeliest(meeting: DataFrame) -> DataFrame:
    """Each text with the one leader that it shares most keys with."""
    shared = _led(meeting).where("u != v").groupBy("u", "v").agg(F.count("*").alias("shared"))
    return shared.groupBy("u").agg(F.max(F.struct("shared", "v")).alias("best")).select("u", "best.v")


def _few(meeting: DataFrame, percent: int) -> DataFrame:
    """Where at most FEW meet, every two texts that may be linked and aren't yet."""
    few = meeting.where(F.col("times") <= FEW)
    other = few.select("key", *[F.col(c).alias(f"v_{c}") for c in ("node", "n", "class")])
    wanted = f"node > v_node and class != v_class and 100 * least(n, v_n) >= {percent} * greatest(n, v_n)"
    return few.join(other, "key").where(wanted).select(F.col("node").alias("u"), F.col("v_node").alias("v")).distinct()


def _close(pairs: DataFrame, short: DataFrame, percent: int) -> DataFrame:
    """Pairs without those that can't be linked, as their sizes or short sketches differ too much."""
    for side in ("u", "v"):
        pairs = join_back(pairs, short.select(F.col("node").alias(side), F.col("n").alias(f"n_{side}"), F.col("short").alias(f"short_{side}")), side)
    bits = F.aggregate(F.zip_with("short_u", "short_v", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, x: total + x)
    apart = F.greatest(bits, F.abs(F.col("n_u") - F.col("n_v")))  # at least so many shingles aren't in common
    return pairs.where(apart * (100 + percent) <= (F.col("n_u") + F.col("n_v")) * (100 - percent)).select("u", "v")


def _blocks(members: DataFrame, load: Column, most: int) -> GroupedData:
    """Texts (node) of each meeting (v) in groups of two blocks, each of a load of about ``most``, so that every two texts are in a group.

    ``side`` tells the blocks of a group apart. A meeting that fits into one block is one group.
    """
    parts = members.groupBy("v").agg((1 + F.floor(F.sum(load) / most)).alias("parts"))
    rows = join_back(members, parts, "v").withColumn("side", F.expr("pmod(xxhash64(node), parts)"))
    rows = rows.withColumn("other", F.explode(F.expr("sequence(0, parts - 1)"))).drop("parts")
    return rows.withColumns({"low": F.least("side", "other"), "high": F.greatest("side", "other")}).drop("other").groupBy("v", "low", "high")


def close_texts(n: np.ndarray, short: np.ndarray, side: np.ndarray, kind: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """For texts in turn, those of the other side (of their own, if it is the only one) that may be linked with them, nearest first.

    Rows are in order of side and size n; ``short`` has their sketches. Texts of the most frequent ``kind`` have no turn: they needn't meet each other, and meet the others in theirs.
    """
    words = np.ascontiguousarray(short.view(np.uint64).T)
    edge = int(np.searchsorted(side, side[0], "right"))
    for i in np.flatnonzero(kind != np.bincount(kind).argmax()):
        start, stop = (0, edge) if i >= edge or edge == len(n) else (edge, len(n))
        low = start + np.searchsorted(n[start:stop], -(-n[i] * percent // 100))
        high = start + np.searchsorted(n[start:stop], n[i] * 100 // percent, "right")
        most = (n[low:high] + n[i]) * (100 - percent) // (100 + percent)
        # A quarter of the sketch tells most texts apart.
        apart = np.bitwise_count(words[:4, low:high] ^ words[:4, i, None]).sum(0, np.int64)
        found = np.flatnonzero(apart <= most)
        apart = apart[found] + np.bitwise_count(words[4:, low + found] ^ words[4:, i, None]).sum(0, np.int64)
        near = apart <= most[found]
        yield int(i), low + found[near][np.argsort(apart[near], kind="stable")]


def _ordered(group: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """The group in the order of side and n, with these, and its classes numbered from 0."""
    group = group.sort_by([("side", "ascending"), ("n", "ascending")])
    return group, group.column("n").to_numpy(), group.column("side").to_numpy(), np.unique(group.column("class").to_numpy(), return_inverse=True)[1]


def _undecided(percent: int):
    def undecided(group: pa.Table) -> pa.Table:
        """Texts that may be linked with one of another class."""
        group, n, side, kind = _ordered(group)
        short = group.column("short").combine_chunks().flatten().to_numpy().reshape(len(n), -1)
        chosen = np.zeros(len(n), bool)
        for i, near in close_texts(n, short, side, kind, percent):
            near = near[kind[near] != kind[i]]
            chosen[near] = True
            chosen[i] |= len(near) > 0
        return group.select(["v", "node", "n", "class"]).filter(pa.array(chosen))

    return undecided


def _join_up(size: int, percent: int):
    def join_up(group: pa.Table) -> pa.Table:
        """As many links as it takes to bring together all texts that are linked."""
        group, n, side, kind = _ordered(group)
        texts = group.column("text")
        sets = [s for i in range(0, len(n), 500) for s in _shingle_sets(texts.slice(i, 500).combine_chunks(), size)]
        links = []
        for i, near in close_texts(n, np.stack([short_sketch(s) for s in sets]), side, kind.copy(), percent):
            near = near[kind[near] != kind[i]]
            while len(near):
                j, near = near[0], near[1:]
                if _linked(sets[i], sets[j], percent):
                    links.append((i, j))
                    kind[kind == kind[j]] = kind[i]
                    near = near[kind[near] != kind[i]]
        at = np.array(links, np.int64).reshape(-1, 2)
        nodes = group.column("node").to_numpy()
        return pa.table({"u": nodes[at[:, 0]], "v": nodes[at[:, 1]]})

    return join_up


def _crowds(meeting: DataFrame, short: DataFrame, percent: int) -> DataFrame:
    """Where more than FEW meet, the texts (node) of each meeting (v) that may be linked with others and aren't yet. Keys of one leader are one meeting."""
    members = _led(meeting.where(F.col("times") > FEW)).select("v", F.col("u").alias("node"), "n", "class").distinct()
    members = join_back(members, short.select("node", "short"), "node")
    return _blocks(members, F.lit(1), MEETING).applyInArrow(_undecided(percent), "v long, node long, n long, class long").distinct()


def _shared(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """Rows whose key has nodes that aren't all linked already, with the nodes' sizes and classes."""
    rows = join_back(rows, nodes, "node")
    times = rows.groupBy("key").agg(F.count("*").alias("times"), (F.min("class") != F.max("class")).alias("apart"))
    return join_back(rows, times.where("apart").select("key", "times"), "key")


def _uncrowded(met: DataFrame, spare: DataFrame) -> DataFrame:
    """The shingles that texts meet in, without the most common ones that each can skip."""
    own = Window.partitionBy("node").orderBy(F.desc("times"), F.desc("key"))  # holds first shingles of one text
    return met.withColumn("rank", F.row_number().over(own)).join(spare, "node").where(F.col("rank") > F.col("spare"))


def _classes(nodes: DataFrame, links: list[DataFrame]) -> DataFrame:
    """``nodes`` with the class that the links put each in."""
    roots = components(reduce(DataFrame.unionByName, links)).select(F.col("u").alias("node"), F.col("v").alias("root"))
    return join_back(nodes, roots, "node", "left").withColumn("class", F.coalesce("root", "node")).drop("root")


def _members(docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """Rows with words as (id, key, n, node), where linked ones have the same node, and others with a null node. ``key`` is the text's fingerprint."""
    texts = docs.select(F.col(id_col).alias("id"), text_key(F.coalesce(F.col(text_col), F.lit(""))).alias("key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    columns = "key struct<a:bigint,b:bigint>, n long, a long, b long, first array<bigint>, spare long, short array<bigint>"
    made = texts.mapInArrow(_sketch(size, percent), f"id {kind}, {columns}")
    scratch = Scratch(docs.sparkSession)
    rows = scratch.save(made.withColumn("row", F.monotonically_increasing_id()), "sketches")  # row is fixed by saving
    # Equal sets are one node from here on.
    sets = scratch.save(rows.where("n > 0").groupBy("a", "b").agg(F.min("row").alias("node"), F.min_by("key", "row").alias("key")), "sets")
    first = rows.join(sets.select("node"), F.col("row") == F.col("node"), "left_semi").select(F.explode("first").alias("key"), F.col("row").alias("node"))
    # Most shingles are of one text only. Saving the others first means that the two large shuffles never fill the disks together.
    times = scratch.save(first.groupBy("key").agg(F.count("*").alias("times")).where("times > 1"), "repeated")
    met = scratch.save(join_back(first, times, "key"), "shared")
    met = _uncrowded(met, rows.select(F.col("row").alias("node"), "spare"))
    met = scratch.save(met.select("key", "node", "times"), "met")
    short = rows.select(F.col("row").alias("node"), "n", "short").join(met.select("node").distinct(), "node", "left_semi")
    short = scratch.save(short, "short")
    rows = scratch.save(rows.select("id", "key", "n", "a", "b"), "sizes")
    scratch.remove("sketches", "repeated", "shared")
    total = max(1, rows.count())

    def bodies(nodes: DataFrame) -> DataFrame:
        wanted = sets.join(nodes.distinct(), "node", "left_semi").select("key", "node")
        found = join_back(texts.select("key", "text"), broadcast_if_few(scratch.save(wanted, "wanted")), "key")
        return scratch.save(found.groupBy("node").agg(F.first("text").alias("text")), "bodies")

    def linked(pairs: DataFrame, read: DataFrame) -> DataFrame:
        # Each pair carries a text through a shuffle. So many turns keep that below the size of the corpus.
        turns = 1 + 2 * pairs.count() // total
        found = [scratch.save(_compared(pairs, read, turn, turns, size, percent).where("linked"), "links") for turn in range(turns)]
        return reduce(DataFrame.unionByName, found).select("u", "v")

    both = F.explode(F.array("u", "v")).alias("node")
    # Who meets most others leads.
    weights = met.groupBy("node").agg(F.sum("times").alias("weight"))
    meeting = join_back(met.drop("times"), weights, "node")
    meeting = scratch.save(_shared(meeting, short.select("node", "n", F.col("node").alias("class"))), "meetings")
    scratch.remove("met")
    links = []
    pairs = scratch.save(_close(_likeliest(meeting), short, percent), "pairs")
    if not pairs.isEmpty():
        links.append(linked(pairs, bodies(pairs.select(both))))
        nodes = scratch.save(_classes(short.select("node", "n"), links), "classes")
        meeting = scratch.save(_shared(meeting.select("key", "node", "weight"), nodes), "meetings-left")
        scratch.remove("pairs", "bodies", "wanted", "meetings")
    pairs = scratch.save(_close(_few(meeting, percent), short, percent), "pairs")
    crowds = scratch.save(_crowds(meeting, short, percent), "crowds")
    scratch.remove("meetings", "meetings-left")
    read = bodies(pairs.select(both).unionByName(crowds.select("node")))
    if not pairs.isEmpty():
        links.append(linked(pairs, read))
    if not crowds.isEmpty():
        met_again = _blocks(join_back(crowds, read, "node"), F.col("n"), MEETING_SHINGLES)
        links.append(scratch.save(met_again.applyInArrow(_join_up(size, percent), "u long, v long"), "links"))
    member = sets.select("a", "b", "node")
    if links:
        member = _classes(member, links).select("a", "b", F.col("class").alias("node"))
    placed = join_back(rows.where("n > 0"), member, ["a", "b"]).select("id", "key", "n", "node")
    alone = rows.where("n = 0").select("id", "key", "n", F.lit(None).cast("long").alias("node"))
    placed = scratch.save(placed.unionByName(alone), "members")
    scratch.remove("sets", "bodies", "short", "links", "sizes", "meetings", "meetings-left", "pairs", "crowds", "wanted", "classes")
    return placed


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: id, n_shingles, component_id.

    Texts are linked when their sets of ``size``-word shingles (A-Z lower-cased, words between ASCII white space) have at
    least ``percent`` hundredths of their union in common. component_id is the smallest id reachable by links. A text of fewer words is one shingle;
    null texts and texts without words have none and are linked with nothing. Repeated rows are linked; null ids
    are the component of others only if these have no id either. Other columns are ignored.
    """
    placed = _members(docs, id_col, text_col, size, percent)
    smallest = placed.where("n > 0").groupBy("node").agg(F.min("id").alias("component_id"))
    alone = placed.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    return join_back(placed.where("n > 0"), smallest, "node").select("id", "n", "component_id").unionByName(alone).withColumnRenamed("n", "n_shingles")


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts; its columns are unchanged.

    The row of the smallest id stays, null ids coming last. Rows are told apart by id and text: different texts under one id are
    judged each by itself, and of a row repeated with both one stays. Null texts and texts without words are similar to nothing and all stay.
    """
    placed = _members(docs, id_col, text_col, size, percent).where("n > 0")
    order = F.struct(F.col("id").isNull().alias("none"), "id", "key")
    best = placed.groupBy("node").agg(F.min(order).alias("best"))
    named = join_back(placed, best, "node").select("id", "key", F.struct("id", "key").eqNullSafe(F.struct("best.id", "best.key")).alias("stays"))
    rows = named.groupBy("id", "key", "stays").agg(F.count("*").alias("times")).where("not stays or times > 1")
    rows = saved(rows.select("id", "key.a", "key.b", "stays"), "similar")
    key = text_key(F.coalesce(F.col(text_col), F.lit("")))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col(id_col).alias("id"), key["a"].alias("a"), key["b"].alias("b"))
    kept = exclude_null_safe(keyed, broadcast_if_few(rows), ["id", "a", "b"])
    repeated = rows.where("stays").select(*[F.col(c).alias(f"r_{c}") for c in ("id", "a", "b")])
    if not repeated.isEmpty():
        same = F.col("id").eqNullSafe(F.col("r_id")) & (F.col("a") == F.col("r_a")) & (F.col("b") == F.col("r_b"))
        again = keyed.join(repeated, same, "left_semi").groupBy("id", "a", "b").agg(F.first("doc").alias("doc"))
        kept = kept.unionByName(again.select(*keyed.columns))
    return kept.select("doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that have nine tenths of their 3-word shingles in common."""
    found = similar_texts(table(spark, folder, "documents"), size=3, percent=90)
    return found.withColumnRenamed("id", "doc_id")
