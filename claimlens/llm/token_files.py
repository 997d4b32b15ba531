"""Token ids of a corpus as flat binary files with 64-bit document offsets.

Documents are range-partitioned by id, and every task writes the ids of its part as one flat
file of unsigned integers. The files' token counts, summed in order, are the bases from
which the offsets of every file count, so a document's place in the whole corpus is known and
a trainer can memory-map the files. The shared folder must be mounted on all executors.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.feather as feather
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.llm.common import new_folder, saved, table

END = 2
#: Distinct words tokenized at once, and texts whose ids are put together at once.
WORDS_AT_ONCE, TEXTS_AT_ONCE = 10_000, 1000
#: Texts sent to a task and split into words at once, which bounds its memory.
SPLIT_AT_ONCE = 5000
#: How byte-level vocabularies write a blank.
BLANK = "\u0120"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_UNSAFE = re.compile(r"\s \s|\s $")


def mounted(uri: str) -> str:
    """The local path of a folder that all machines mount."""
    parts = urlparse(uri)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"token files are memory-mapped and need a mounted folder, not {uri}")
    return unquote(parts.path)


@lru_cache(maxsize=1)
def _tokenizer(definition: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def load_tokenizer(path: str):
    """The tokenizer of a file, made once in a process as long as the file stays the same.

    A used tokenizer doesn't give all its memory back, so a new one for each task would fill up a worker that runs many.
    """
    return _tokenizer(Path(path).read_text(encoding="utf-8"))


def _flat(tokenizer, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all pieces after each other, and how many each has."""
    ids, sizes = [], []
    for i in range(0, len(pieces), WORDS_AT_ONCE):
        found = [x.ids for x in tokenizer.encode_batch_fast(pieces[i : i + WORDS_AT_ONCE], add_special_tokens=False)]
        sizes.append(np.fromiter(map(len, found), np.int64, len(found)))
        ids.append(np.fromiter((x for y in found for x in y), np.uint32, int(sizes[-1].sum())))
    return np.concatenate([np.zeros(0, np.uint32), *ids]), np.concatenate([np.zeros(0, np.int64), *sizes])


def _flat_words(tokenizer, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """As ``_flat``, for words without white space at their ends, each with a blank before it.

    Many words are tokenized as one text, as single ones take much longer. Only the first token of a word begins with a blank.
    """
    blanks = np.array([i for token, i in tokenizer.get_vocab(with_added_tokens=False).items() if token.startswith(BLANK)], np.uint32)
    ids, sizes = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
    for i in range(0, len(words), WORDS_AT_ONCE):
        pieces = [f" {w}" for w in words[i : i + WORDS_AT_ONCE]]
        found = np.array(tokenizer.encode_batch_fast(["".join(pieces)], add_special_tokens=False)[0].ids, np.uint32)
        starts = np.flatnonzero(np.isin(found, blanks))
        each = np.diff(starts, append=len(found))
        if len(starts) != len(pieces):  # an added token has taken a blank
            found, each = _flat(tokenizer, pieces)
        ids.append(found)
        sizes.append(each)
    return np.concatenate(ids), np.concatenate(sizes)


def encode(tokenizer, texts: pa.Array, end: int = END) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids of successive texts, with ``end`` after each text, and each text's number of ids.

    The tokenizer must be a byte-level one, which never joins a blank to the word before it. A text can then be
    cut before its blanks, and each distinct word is tokenized once. Texts where a blank
    stands among other white space are tokenized whole.
    """
    texts = pc.fill_null(texts, "")
    whole = pa.array([bool(_UNSAFE.search(t)) for t in texts.to_pylist()], pa.bool_())
    cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    counts = pc.list_value_length(cut).to_numpy(zero_copy_only=False).astype(np.int64)
    words = cut.flatten().dictionary_encode()
    firsts = np.cumsum(counts) - counts
    beginnings = pc.if_else(whole, texts, words.dictionary.take(words.indices.take(pa.array(firsts))))
    # Words with white space at an end could join that of their neighbours, so they come after the others, one by one.
    plain = pc.and_(pc.equal(pc.utf8_trim_whitespace(words.dictionary), words.dictionary), pc.not_equal(words.dictionary, ""))
    odd = [f" {w}" for w in words.dictionary.filter(pc.invert(plain)).to_pylist()]
    parts = _flat_words(tokenizer, words.dictionary.filter(plain).to_pylist()), _flat(tokenizer, odd + beginnings.to_pylist())
    ids, sizes = (np.concatenate(x) for x in zip(*parts, strict=True))
    ids, sizes = np.append(ids, np.uint32(end)), np.append(sizes, 1)  # the last piece is the end
    places = np.cumsum(sizes) - sizes
    order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    pieces = ranks[words.indices.to_numpy()]
    pieces[firsts] = len(words.dictionary) + np.arange(len(firsts))
    for i in range(0, len(firsts), TEXTS_AT_ONCE):
        part = counts[i : i + TEXTS_AT_ONCE]
        stops = np.cumsum(part)
        used = np.insert(pieces[firsts[i] : firsts[i] + stops[-1]], stops, len(sizes) - 1)
        of = sizes[used]
        out = ids[np.repeat(places[used] - (np.cumsum(of) - of), of) + np.arange(of.sum())]
        yield out, np.add.reduceat(of, np.append(0, stops[:-1] + np.arange(1, len(stops))))


def write_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end: int = END) -> DataFrame:
    """Write all texts in ascending order of their id; return a row for each file.

    Rows: part, path (without ending), n_docs, n_tokens, base (tokens in all files before). ``path``.ids has unsigned 16-bit ids, or
    32-bit ones for vocabularies over 65,536; .offsets has the 64-bit start of every document in the corpus and the end of
    the last; .docs is an Arrow file of document ids. Null ids come first, equal ids are ordered by a hash of the
    text, null texts are empty, other columns are ignored. No rows give no files. A task that
    runs again writes to new names, and only files of finished tasks are listed.
    """
    spark = docs.sparkSession
    folder = mounted(new_folder(spark, "tokens"))
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("order"), F.col(text_col).alias("text"))
    rows = rows.repartitionByRange("id", "order").sortWithinPartitions("id", "order").drop("order")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        path = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}"
        os.makedirs(folder, exist_ok=True)
        tokenizer = load_tokenizer(tokenizer_file)
        kind = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end + 1) <= 1 << 16 else "<u4")
        sizes, names = [], []
        with open(f"{path}.ids", "wb") as out:
            for batch in batches:
                # A copy: the column itself would hold on to its whole batch, texts included.
                names.append(batch.column(0).take(pa.array(np.arange(len(batch)))))
                for i in range(0, len(batch), SPLIT_AT_ONCE):
                    for ids, each in encode(tokenizer, batch.column(1).slice(i, SPLIT_AT_ONCE), end):
                        out.write(ids.astype(kind).tobytes())
                        sizes.append(each)
        if names:
            feather.write_feather(pa.table({"id": pa.chunked_array(names)}), f"{path}.docs", compression="uncompressed")
            sizes = np.concatenate(sizes)
            np.append(0, np.cumsum(sizes)).astype("<u8").tofile(f"{path}.starts")
            yield pa.RecordBatch.from_pylist(
                [{"part": task.partitionId(), "path": path, "width": kind.itemsize, "n_docs": len(sizes), "n_tokens": int(sizes.sum())}]
            )

    before = spark.conf.get(BATCH_ROWS)
    # Spark holds a whole batch of texts on its side and sends it to Python, where it is held again.
    spark.conf.set(BATCH_ROWS, str(min(size for size in (int(before), SPLIT_AT_ONCE) if size > 0)))
    try:
        files = saved(rows.mapInArrow(write, "part long, path string, width long, n_docs long, n_tokens long"), "token-files")
    finally:
        spark.conf.set(BATCH_ROWS, before)
    # One row for each partition, however many documents there are.
    listed = files.orderBy("part").toPandas()
    listed["base"] = listed["n_tokens"].cumsum() - listed["n_tokens"]
    if listed.empty:
        return files.withColumn("base", F.lit(0).cast("long"))

    def shift(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("base").to_pylist(), strict=True):
                starts = np.fromfile(f"{path}.starts", "<u8") + np.uint64(base)
                starts.tofile(f"{path}.offsets.part")
                os.replace(f"{path}.offsets.part", f"{path}.offsets")
            yield batch

    based = spark.createDataFrame(listed).repartition(len(listed), "part")
    return saved(based.mapInArrow(shift, based.schema), "token-index")


def open_tokens(path: str, width: int) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Memory-map one file: its ids, its documents' offsets in the corpus, its document ids."""
    ids = np.memmap(f"{path}.ids", f"<u{width}", "r") if os.path.getsize(f"{path}.ids") else np.zeros(0, f"<u{width}")
    return ids, np.memmap(f"{path}.offsets", "<u8", "r"), feather.read_table(f"{path}.docs")


def read_index(files: DataFrame, id_type: str = "long") -> DataFrame:
    """Read the files back: doc_id, start, n_tokens and the CRC-32 of each document's ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, width in zip(batch.column("path").to_pylist(), batch.column("width").to_pylist(), strict=True):
                ids, offsets, names = open_tokens(path, width)
                at = np.asarray(offsets - offsets[0], np.int64)
                sums = [zlib.crc32(ids[i:j].astype("<u4").tobytes()) for i, j in zip(at[:-1], at[1:], strict=True)]
                found = {"doc_id": names["id"], "start": offsets[:-1].astype(np.int64), "n_tokens": np.diff(at), "ids_crc32": pa.array(sums, pa.int64())}
                yield from pa.table(found).to_batches(max_chunksize=10_000)

    spread = files.repartition("part")
    return spread.mapInArrow(read, f"doc_id {id_type}, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize all documents to files and list every document as read back from them."""
    docs = table(spark, folder, "documents")
    files = write_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    return read_index(files, docs.schema["doc_id"].dataType.simpleString())
