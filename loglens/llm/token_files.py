"""Token ids of a corpus in compact binary files.

Documents are written in ascending ``doc_id`` order. A file holds whole
documents: a header of readable text, the table of its documents, an index of
blocks and the blocks. A block has 128 ids. Its least id is taken off, the rest
is packed in the fewest bits that hold nine tenths of it, and the few ids that
need more bits stand in a list of exceptions. The index says where each block
starts, so a reader decodes only the blocks of the documents it wants.

Spark writes and reads the files, so they can lie in any store that Spark knows.
All numbers are little-endian.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm.textarrays import IS_SPACE, Texts, release_memory, releasing, text_slices
from loglens.session import scratch_path

BLOCK = 128
"""Ids in a block; the last one of a file is filled up with its last id."""

FITTING = 0.9
"""Part of a block's ids that its width must hold."""

FILE_IDS = 1 << 23
"""A file is closed when it has this many ids, which take about 15 MB."""

KNOWN_WORDS = 1 << 20
"""Words whose ids a Python worker remembers at most; beyond that it starts anew."""

STEP_IDS = BLOCK << 13
"""Ids packed or unpacked at a time, as the arrays for it take many times their size."""

EXCEPTION = [("place", "u1"), ("value", "<u4")]
HEADER = 128
MAGIC = "token-blocks"


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers from each start on, so many for each, one after another."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum())) + np.repeat(starts - before, counts)


def _packed(values: np.ndarray, width: int) -> np.ndarray:
    """Rows of ``BLOCK`` values below 2**width as rows of 32-bit words."""
    out = np.zeros((len(values), BLOCK * width // 32), np.uint32)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 32)
        out[:, word] |= values[:, i] << np.uint32(shift)
        if shift + width > 32:
            out[:, word + 1] |= values[:, i] >> np.uint32(32 - shift)
    return out


def _unpacked(packed: np.ndarray, width: int) -> np.ndarray:
    """The rows of values that :func:`_packed` made."""
    out = np.empty((len(packed), BLOCK), np.uint32)
    for i in range(BLOCK):
        word, shift = divmod(i * width, 32)
        out[:, i] = packed[:, word] >> np.uint32(shift)
        if shift + width > 32:
            out[:, i] |= packed[:, word + 1] << np.uint32(32 - shift)
    return out & np.uint32((1 << width) - 1)


def _blocks(ids: np.ndarray) -> list[np.ndarray]:
    """Least ids, widths, numbers of exceptions, packed words and exceptions of some ids."""
    rows = np.append(ids, np.full(-len(ids) % BLOCK, ids[-1], np.uint32)).reshape(-1, BLOCK)
    least = rows.min(axis=1)
    rest = rows - least[:, None]
    at = int(np.ceil(FITTING * BLOCK)) - 1
    width = np.ceil(np.log2(np.partition(rest, at, axis=1)[:, at].astype(np.float64) + 1)).astype(np.uint8)
    size = width.astype(np.int64) * (BLOCK // 32)
    first, packed = np.cumsum(size) - size, np.zeros(int(size.sum()), "<u4")
    beyond = rest > ((np.uint64(1) << width.astype(np.uint64)) - np.uint64(1))[:, None]
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        fitting = np.where(beyond[own], np.uint32(0), rest[own])
        packed[first[own][:, None] + np.arange(int(w) * (BLOCK // 32))] = _packed(fitting, int(w))
    exceptions = np.zeros(int(beyond.sum()), EXCEPTION)
    exceptions["place"], exceptions["value"] = np.nonzero(beyond)[1], rest[beyond]
    return [least.astype("<u4"), width, beyond.sum(axis=1), packed, exceptions]


def encode_blocks(ids: np.ndarray) -> list[np.ndarray]:
    """Six arrays for ids below 2**32: least id, width, first word and first exception of each block, words, exceptions.

    An exception is its place in the block and the id less the block's least one.
    The first words and exceptions have one number more than there are blocks.
    """
    steps = [_blocks(ids[i : i + STEP_IDS].astype(np.uint32)) for i in range(0, len(ids), STEP_IDS)]
    none = [np.zeros(0, kind) for kind in ("<u4", "u1", "i8", "<u4", EXCEPTION)]
    least, width, exceptions, packed, beyond = (np.concatenate(x) for x in zip(none, *steps))
    starts = [np.append(0, np.cumsum(x)).astype("<u4") for x in (width.astype(np.int64) * (BLOCK // 32), exceptions)]
    return [least, width, *starts, packed, beyond]


class TokenFile:
    """Reads one file. ``doc_ids`` and ``known`` (false: null) name its documents; document i has the ids from ``starts[i]`` on."""

    def __init__(self, content: bytes):
        self.header = dict(part.split("=") for part in content[:HEADER].decode("ascii").split()[1:])
        documents, blocks, at = int(self.header["documents"]), -(-int(self.header["ids"]) // BLOCK), HEADER

        def section(kind, count: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, count, at)
            at += found.nbytes
            return found

        self.doc_ids, self.known, self.starts = section("<i8", documents), section("u1", documents), section("<i8", documents + 1)
        self._least, self._width = section("<u4", blocks), section("u1", blocks)
        self._word_start, self._exception_start = section("<u4", blocks + 1), section("<u4", blocks + 1)
        self._words = section("<u4", int(self._word_start[-1]))
        self._exceptions = section(EXCEPTION, int(self._exception_start[-1]))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` to before ``stop``, counted over the whole file."""
        first, last = start // BLOCK, -(-stop // BLOCK)
        rest, width = np.zeros((last - first, BLOCK), np.uint32), self._width[first:last]
        for w in np.unique(width[width > 0]):
            own = np.flatnonzero(width == w)
            places = self._word_start[first + own].astype(np.int64)[:, None] + np.arange(int(w) * (BLOCK // 32))
            rest[own] = _unpacked(self._words[places], int(w))
        bounds = self._exception_start[first : last + 1].astype(np.int64)
        found = self._exceptions[bounds[0] : bounds[-1]]
        rest[np.repeat(np.arange(last - first), np.diff(bounds)), found["place"]] = found["value"]
        return (rest + self._least[first:last, None]).ravel()[start - first * BLOCK : stop - first * BLOCK]


def file_content(shard: int, part: int, doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """The bytes of a file with the given documents; files are ordered by shard, then part."""
    header = f"{MAGIC} shard={shard} part={part} documents={len(doc_ids)} ids={len(ids)}".ljust(HEADER)
    keys = [np.array([x or 0 for x in doc_ids], "<i8"), np.array([x is not None for x in doc_ids], np.uint8)]
    starts = np.append(0, np.cumsum(np.array(lengths, np.int64))).astype("<i8")
    return b"".join([header.encode("ascii"), *(x.tobytes() for x in [*keys, starts, *encode_blocks(ids)])])


IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = True
IS_MARK = np.isin(np.arange(256), np.frombuffer(b".,;:!?", np.uint8))


def word_parts(texts: Texts) -> tuple[pa.Array, np.ndarray]:
    """All parts of texts between white space, also cut where a punctuation mark follows a letter, and their texts."""
    kept = ~IS_SPACE[texts.data]
    begins = kept.copy()
    begins[1:] &= ~kept[:-1] | (IS_MARK[texts.data[1:]] & IS_LETTER[texts.data[:-1]])
    edges = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    begins[edges] = kept[edges]
    data, start = np.ascontiguousarray(texts.data[kept]), np.flatnonzero(begins[kept])
    offsets = pa.py_buffer(np.append(start, len(data)))
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(start), [None, offsets, pa.py_buffer(data)])
    return parts, np.searchsorted(texts.offsets, np.flatnonzero(begins), "right") - 1


class WordEncoder:
    """Token ids of texts, for which each distinct part between white space is encoded once and looked up afterwards."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._codes: dict[bytes, int] = {}
        self._ids, self._start, self._count = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _learn(self, new: list[bytes]) -> None:
        found = []
        for i in range(0, len(new), 5000):  # an encoding takes far more memory than its ids
            found += [x.ids for x in self._tokenizer.encode_batch_fast([w.decode() for w in new[i : i + 5000]], add_special_tokens=False)]
        count = np.array([len(x) for x in found], np.int64)
        self._start = np.append(self._start, len(self._ids) + np.cumsum(count) - count)
        self._count = np.append(self._count, count)
        self._ids = np.append(self._ids, np.array([i for x in found for i in x], np.uint32))
        self._codes.update(zip(new, range(len(self._codes), len(self._codes) + len(new))))

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, number of ids of each text) for consecutive texts; a null counts as an empty text."""
        for _, texts in text_slices(column):
            parts, text = word_parts(texts)
            coded = parts.dictionary_encode()
            distinct = coded.dictionary.to_pylist()
            if len(self._codes) + len(distinct) > KNOWN_WORDS:
                self._forget()
            self._learn([w for w in distinct if w not in self._codes])
            own = np.array([self._codes[w] for w in distinct], np.int64)[coded.indices.to_numpy()]
            count = self._count[own]
            yield self._ids[spread(self._start[own], count)], np.bincount(text, count, len(texts)).astype(np.int64)


class TextEncoder:
    """Token ids of texts for any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(ids, number of ids) of one text after another; a null counts as an empty text."""
        for text in column:
            ids = np.array(self._tokenizer.encode(text.as_py() or "", add_special_tokens=False).ids, np.uint32)
            yield ids, np.array([len(ids)])


@lru_cache(maxsize=2)
def _encoder(tokenizer: str, by_word: bool):
    """Kept from task to task, with the words that it knows."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    return (WordEncoder if by_word else TextEncoder)(Tokenizer.from_str(tokenizer))


def _with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> np.ndarray:
    out = np.full(len(ids) + len(counts), end_id, np.uint32)
    out[np.arange(len(ids)) + np.repeat(np.arange(len(counts)), counts)] = ids
    return out


def _files(tokenizer, end_id: int, by_word: bool, file_ids: int):
    """Turns the documents of a partition into the contents of its files."""

    def run(batches):
        from pyspark import TaskContext

        shard, part = TaskContext.get().partitionId(), 0
        keys, lengths, ids, held = [], [], [], 0

        def closed():
            joined = np.concatenate(ids)
            ids.clear()
            release_memory()
            return pa.RecordBatch.from_arrays([pa.array([file_content(shard, part, keys, lengths, joined)], pa.binary())], ["content"])

        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for own, counts in _encoder(tokenizer.value, by_word).encode(batch.column(1)):
                keys += names[at : at + len(counts)]
                lengths += (counts + 1).tolist()
                ids.append(_with_end(own, counts, end_id))
                at, held = at + len(counts), held + len(ids[-1])
                if held >= file_ids:
                    yield closed()
                    part, keys, lengths, ids, held = part + 1, [], [], [], 0
        if keys:
            yield closed()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, by_word: bool = False, file_ids: int = FILE_IDS) -> None:
    """Write the token ids of every text, each followed by ``end_id``, to a new folder.

    ``tokenizer_file`` is read once by the driver. ``by_word`` is much faster, but
    right only for tokenizers that drop white space and never join text across it
    or across a letter and a following punctuation mark. Null texts count as empty. Documents are ordered by ``doc_id``, nulls
    first, and those with one ``doc_id`` by a hash of their text; rows that are
    equal in both are all written. An empty table gives no file with content.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = [F.col("doc_id"), F.xxhash64("text")]
    files = docs.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(releasing(_files(tokenizer, end_id, by_word, file_ids)), "content binary")
    # A text file takes the bytes of a string as they are; each file gets one row and ends with a line break after it.
    files.select(F.col("content").cast("string").alias("value")).write.option("maxRecordsPerFile", 1).text(path)


def _checksums(file: TokenFile) -> list[int]:
    out, starts = [], file.starts
    while len(out) < len(starts) - 1:
        first = len(out)
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + STEP_IDS, "right")) - 1)
        ids, cuts = file.ids(int(starts[first]), int(starts[last])).astype("<u4"), (starts[first : last + 1] - starts[first]).tolist()
        out += [zlib.crc32(ids[i:j]) for i, j in zip(cuts, cuts[1:])]
    return out


def _documents(batches):
    names = ["shard", "part", "doc_id", "start", "n_tokens", "ids_crc32"]
    for batch in batches:
        for content in batch.column(0):
            file = TokenFile(content.as_py())
            place = [pa.array(np.full(len(file.doc_ids), int(file.header[x])), pa.int32()) for x in ("shard", "part")]
            doc_id = pa.array(file.doc_ids, pa.int64(), mask=file.known == 0)
            columns = [doc_id, pa.array(file.starts[:-1]), pa.array(np.diff(file.starts)), pa.array(_checksums(file), pa.int64())]
            yield pa.RecordBatch.from_arrays([*place, *columns], names)


def read_token_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files that :func:`write_token_files` wrote.

    ``start`` is the number of ids in all documents before it, ``ids_crc32`` the
    checksum of its ids as unsigned 32-bit numbers.
    """
    content = spark.read.format("binaryFile").load(path).where("length > 0").select("content")
    header = F.substring("content", 1, HEADER).cast("string")
    fields = [F.regexp_extract(header, f" {name}=([0-9]+)", 1).cast(kind).alias(name) for name, kind in (("shard", "int"), ("part", "int"), ("ids", "long"))]
    # One row a file, each with millions of ids.
    before = F.coalesce(F.sum("ids").over(Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = content.select(*fields).select("shard", "part", before.alias("before"))
    documents = content.mapInArrow(releasing(_documents), "shard int, part int, doc_id long, start long, n_tokens long, ids_crc32 long")
    return documents.join(files, ["shard", "part"]).select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")


def run_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents written as token files and read back."""
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer, end_id=1, by_word=True)
    return read_token_documents(spark, path)
