"""Similarity join of documents on word shingles through parity sketches.

Two sets whose Jaccard similarity is at least t differ in at most
(1 - t) / (1 + t) of their summed sizes. A parity sketch has a bit for every
position that a hash can take, and each shingle flips the bit at its own
position, so two sketches differ in at most as many bits as the sets have
different shingles. Sets of similar size form a band with one bound d on that
number. The sketch is cut into more than d blocks; of two linked sets at least
one block is then equal, and equal blocks are found with a hash shuffle.

Blocks hit by hardly any shingle are equal in many unlinked sets, so they are not
joined on. To lose no link by this, a band has some spare blocks, and
a set with more such light blocks than that is sketched again with other
positions until it has few enough.

Sets that share a block meet in groups. In a large corpus, chance matches chain
unlike sets to very large groups. Linked sets share a block in every sketch, so
such groups are sketched again with other positions and fall apart without
losing a link. Within a group, a narrower parity sketch of each
set rules out most pairs, and the shingles themselves decide on the rest.
Pairs that other links connect already are skipped, so a group of thousands of
near copies yields a few thousand links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.components import connected_components, in_tiles
from loglens.llm.textarrays import TO_LOWER, distinct_per_text, mix, shingles, span_hashes, text_slices, words
from loglens.session import written

MAX_SKETCHES = 16
"""The last of these uses its light blocks too, which makes the join exact for every set."""

FLUSH_KEYS = 2_000_000
"""A task sends on its block keys whenever it has gathered so many."""

TILE_BYTES = 8_000_000
"""A group's sets are compared in tiles of about this size, each pair of tiles in a task of its own."""

MOST_COPIES = 6
"""Groups whose tiles are sent more often than this are split further before they are compared."""


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, hashes, row of each hash) of the distinct shingles of consecutive texts."""
    for first, texts in text_slices(column):
        found = words(texts)
        hashes = span_hashes(TO_LOWER[texts.data], found.start, found.end)
        yield first, len(texts), *distinct_per_text(*shingles(hashes, found.text, size))


def set_ids(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A 63-bit id of each non-empty set, given the sets' elements one set after the other."""
    starts = np.cumsum(counts) - counts
    return (mix(np.add.reduceat(mix(hashes + np.uint64(1)), starts) + counts.astype(np.uint64)) >> np.uint64(1)).astype(np.int64)


def _bands(sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Each size's band. Linked sets lie in one band or in neighbouring ones."""
    return np.floor(np.log(sizes) / -math.log(threshold) + 1e-9).astype(np.int64)


def _least_held(threshold: float) -> int:
    """Shingles that a block must hold to be joined on; lower thresholds need more and so emptier blocks."""
    return 2 if threshold >= 0.82 else 1


def _blocks(band: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(blocks, spare blocks) of each band; the smallest sets of most bands have about as many light blocks."""
    largest = threshold ** -(band + 1.0)
    differ = np.floor((1 - threshold) / (1 + threshold) * 2 * largest + 1e-6)
    blocks = differ + 2
    for _ in range(4):
        held = threshold**2 * largest / blocks
        light = np.exp(-held) * (1 + held * (_least_held(threshold) - 1))
        blocks = differ + 2 + np.ceil(np.minimum(light, 0.2) * blocks)
    return blocks.astype(np.int64), (blocks - differ - 1).astype(np.int64)


def block_keys(hashes: np.ndarray, counts: np.ndarray, band: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(key, set) of the sketch blocks of sets given by their elements, each sketched for its ``band``."""
    keys, owners = [], []
    which = np.arange(len(counts))
    for sketch in range(MAX_SKETCHES):
        blocks, spare = _blocks(band, threshold)
        position = mix(hashes + np.uint64(sketch * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
        ends = np.cumsum(blocks)
        base = ends - blocks
        block = (position >> np.uint64(32)).astype(np.int64) % np.repeat(blocks, counts) + np.repeat(base, counts)
        order = np.argsort(block, kind="stable")
        block = block[order]
        begins = np.flatnonzero(np.append(True, block[1:] != block[:-1]))
        held = np.diff(np.append(begins, len(block)))
        pattern = np.bitwise_xor.reduceat(mix(position[order]), begins)
        block = block[begins]
        owner = np.searchsorted(ends, block, "right")
        full = held >= _least_held(threshold)
        light = blocks - np.bincount(owner[full], minlength=len(blocks))
        if sketch == MAX_SKETCHES - 1:
            full[:] = True
            whole = np.setdiff1d(np.arange(ends[-1]), block)
            block, owner = np.append(block, whole), np.append(owner, np.searchsorted(ends, whole, "right"))
            pattern, full = np.append(pattern, np.zeros(len(whole), np.uint64)), np.ones(len(block), bool)
        place = mix(((block - base[owner]) << 24 | band[owner] << 8 | sketch).astype(np.uint64))
        keys.append(mix(pattern[full] + place[full]))
        owners.append(which[owner[full]])
        again = light > spare
        if not again.any():
            break
        hashes, counts, band, which = hashes[np.repeat(again, counts)], counts[again], band[again], which[again]
    return np.concatenate(keys), np.concatenate(owners)


def _grouped(keys: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys with the smallest set that has each, and (set, smallest set) for the other sets."""
    order = np.argsort(keys, kind="stable")
    keys, sets = keys[order], sets[order]
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    least = np.minimum.reduceat(sets, begins) if len(keys) else sets
    leader = np.repeat(least, np.diff(np.append(begins, len(keys))))
    other = leader != sets
    a, b = sets[other], leader[other]
    _, once = np.unique(mix(a.astype(np.uint64)) ^ b.astype(np.uint64), return_index=True)
    return keys[begins], least, a[once], b[once]


_KEYS = "bucket int, keys binary, sets binary, a binary, b binary"


def _sketched(size: int, threshold: float, buckets: int, turn: int):
    """Maps (text, grp) to block keys, packed by bucket; sets of a task that share a key are linked at once.

    Only sets of one group share keys. Each ``turn`` has positions of its own.
    """

    def packed(keys, sets):
        keys, sets, a, b = _grouped(np.concatenate(keys), np.concatenate(sets))
        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        keys, sets, bucket = keys[order], sets[order], bucket[order]
        cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
        ends = np.append(cuts[1:], len(keys))
        rows = [(int(bucket[i]), keys[i:j].tobytes(), sets[i:j].tobytes(), b"", b"") for i, j in zip(cuts, ends)]
        step = 100_000
        rows += [(k % buckets, b"", b"", a[k : k + step].tobytes(), b[k : k + step].tobytes()) for k in range(0, len(a), step)]
        names = [f.split()[0] for f in _KEYS.split(", ")]
        kinds = [pa.int32()] + [pa.binary()] * 4
        for k in range(0, len(rows), 256):
            columns = zip(*rows[k : k + 256])
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    def run(batches):
        keys, sets, gathered = [], [], 0
        seen = np.zeros(0, np.int64)
        for batch in batches:
            groups = batch.column(1).to_numpy().astype(np.uint64)
            for first, rows, hashes, row in shingle_sets(batch.column(0), size):
                counts = np.bincount(row, minlength=rows)
                group = groups[first : first + rows][counts > 0]
                counts = counts[counts > 0]
                if not len(counts):
                    continue
                ids = set_ids(hashes, counts)
                _, once = np.unique(ids, return_index=True)
                new = np.zeros(len(ids), bool)
                new[once] = True
                new &= ~np.isin(ids, seen)
                if not new.any():
                    continue
                hashes, counts, ids, group = hashes[np.repeat(new, counts)], counts[new], ids[new], group[new]
                seen = np.append(seen, ids)
                hashes = mix(hashes + np.uint64(turn << 48))
                for band in (_bands(counts, threshold), _bands(counts, threshold) + 1):
                    key, owner = block_keys(hashes, counts, band, threshold)
                    keys.append(mix(key + group[owner]))
                    sets.append(ids[owner])
                    gathered += len(key)
                if gathered >= FLUSH_KEYS:
                    yield from packed(keys, sets)
                    keys, sets, gathered = [], [], 0
        if keys:
            yield from packed(keys, sets)

    return run


def _meeting(batches):
    """Links between sets that share a key, from the packed keys of a partition."""
    parts = [[], [], [], []]
    for batch in batches:
        for part, column, kind in zip(parts, batch.columns[1:], (np.uint64, np.int64, np.int64, np.int64)):
            part += [np.frombuffer(x, kind) for x in column.to_pylist() if x]
    keys, sets, a, b = [np.concatenate(p) if p else np.zeros(0, np.int64) for p in parts]
    _, _, c, d = _grouped(keys.astype(np.uint64), sets)
    a, b = np.append(a, c), np.append(b, d)
    _, once = np.unique(mix(a.astype(np.uint64)) ^ b.astype(np.uint64), return_index=True)
    for k in range(0, len(once), 100_000):
        own = once[k : k + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(a[own]), pa.array(b[own])], ["a", "b"])


def _parities(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """A parity sketch of so many bits for each set, as 64-bit words."""
    out = np.zeros((len(sets), bits // 8), np.uint8)
    for i, s in enumerate(sets):
        out[i] = np.packbits((np.bincount((s % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(np.uint8))
    return out.view(np.uint64)


def similar_links(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all sets which pairs with at least ``threshold`` Jaccard similarity connect.

    With two values in ``side``, only pairs across the two sides are looked at.
    Returns each linked set with the first set of its component.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, side, sets = ids[order], side[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    widths = np.clip(2 ** np.ceil(np.log2(2.0 * np.maximum(sizes, 1))), 128, 8192).astype(np.int64)
    # Half of a sketch flipped by its other half is the sketch of half the width: small sets are compared in narrow ones.
    sketches = {int(widths[-1]): _parities(sets, int(widths[-1]))}
    while min(sketches) > 128:
        wide = sketches[min(sketches)]
        half = wide.shape[1] // 2
        sketches[min(sketches) // 2] = wide[:, :half] ^ wide[:, half:]
    across = side.min() != side.max()
    label = np.arange(len(ids))
    factor = (1 - threshold) / (1 + threshold)
    for i in range(1, len(ids)):
        low = int(np.searchsorted(sizes, threshold * sizes[i] - 1e-6))
        if low >= i:
            continue
        sketch = sketches[int(widths[i])]
        differ = np.bitwise_count(sketch[low:i] ^ sketch[i]).sum(1, dtype=np.int64)
        near = differ <= factor * (sizes[low:i] + sizes[i]) + 1e-6
        near &= label[low:i] != label[i]
        if across:
            near &= side[low:i] != side[i]
        near = np.flatnonzero(near) + low
        near = near[np.argsort(differ[near - low], kind="stable")]
        while len(near):
            j = near[0]
            both = np.concatenate([sets[i], sets[j]])
            both.sort()
            common = int(np.count_nonzero(both[1:] == both[:-1]))
            if common >= threshold * (sizes[i] + sizes[j] - common) - 1e-6:
                one, two = sorted((label[i], label[j]))
                label[label == two] = one
                near = near[label[near] != one]
            else:
                near = near[1:]
    linked = label != np.arange(len(ids))
    return ids[linked], ids[label[linked]]


def _compared(size: int, threshold: float):
    """Links among the texts of one group, or across two of its tiles."""

    def run(table: pa.Table) -> pa.Table:
        sets, ids = [], []
        for _, rows, hashes, row in shingle_sets(table["text"], size):
            counts = np.bincount(row, minlength=rows)
            sets += np.split(hashes, np.cumsum(counts)[:-1])
            ids.append(set_ids(hashes, counts))
        a, b = similar_links(np.concatenate(ids), sets, table["tile"].to_numpy(), threshold)
        return pa.table({"a": a, "b": b})

    return run


def _measured(size: int):
    """doc_id, number of distinct shingles and set id of each text."""

    def run(batches):
        for batch in batches:
            n, ids = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for first, rows, hashes, row in shingle_sets(batch.column(1), size):
                counts = np.bincount(row, minlength=rows)
                n[first : first + rows] = counts
                if len(hashes):
                    ids[first + np.flatnonzero(counts)] = set_ids(hashes, counts[counts > 0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n), pa.array(ids, mask=n == 0)], ["doc_id", "n_shingles", "set_id"])

    return run


def _sketch_groups(texts: DataFrame, size: int, threshold: float, turn: int) -> DataFrame:
    """(set_id, grp) of the sets of ``texts`` (text, grp) that blocks connect within their present group."""
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = texts.select("text", "grp").mapInArrow(_sketched(size, threshold, buckets, turn), _KEYS)
    meeting = written(keys.repartition("bucket").mapInArrow(_meeting, "a long, b long").distinct(), "shared-blocks")
    return connected_components(meeting).select(F.col("node").alias("set_id"), F.col("component").alias("grp"))


def _bytes_held_and_sent(texts: DataFrame) -> tuple[float, float]:
    """Bytes of all sets, and of their copies when each tile of a group meets every other."""
    groups = texts.groupBy("grp").agg((F.sum("n") * 8.0).alias("held"))
    return groups.select(F.sum("held"), F.sum(F.col("held") * F.ceil(F.col("held") / TILE_BYTES))).first()


def _split_groups(texts: DataFrame, size: int, threshold: float) -> DataFrame:
    """``texts`` (set_id, grp, n, text) in smaller groups that still hold every link.

    Groups are sketched again while their tiles would be sent more than
    ``MOST_COPIES`` times on average and the last turn took away a fifth of that.
    """
    turn, before = 1, float("inf")
    held, sent = _bytes_held_and_sent(texts)
    while sent and sent > MOST_COPIES * held and sent < 0.8 * before:
        groups = _sketch_groups(texts, size, threshold, turn)
        texts = written(texts.drop("grp").join(groups.hint("merge"), "set_id"), "split-groups")
        turn, before = turn + 1, sent
        held, sent = _bytes_held_and_sent(texts)
    return texts


def similar_documents(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Two documents link when the Jaccard similarity of their sets of distinct
    ``shingle_words``-word shingles, A-Z lower-cased, is at least ``threshold``.
    ``component_id`` is the smallest doc_id that links reach. A text with fewer
    words has its whole word sequence as one shingle. A null or wordless text
    has no shingle and links with nothing. Repeated rows stay and share their
    component. A row with a null doc_id links only with texts that have the
    same shingles; its component_id is null if no other row has them. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    measured = written(docs.mapInArrow(_measured(shingle_words), "doc_id long, n_shingles long, set_id long"), "shingle-counts")
    groups = _sketch_groups(docs.select("text", F.lit(0).cast("long").alias("grp")), shingle_words, threshold, 0)
    firsts = measured.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n"))
    members = firsts.join(groups, "set_id").select(F.col("first").alias("doc_id"), "set_id", "grp", "n")
    # Members grow with the corpus, so this join shuffles at any size.
    texts = written(docs.join(members.hint("merge"), "doc_id").select("set_id", "grp", "n", "text"), "grouped-texts")
    paired = in_tiles(_split_groups(texts, shingle_words, threshold), "grp", "set_id", F.col("n") * 8, TILE_BYTES).select("grp", "low", "high", "tile", "text")
    links = paired.groupBy("grp", "low", "high").applyInArrow(_compared(shingle_words, threshold), "a long, b long")
    components = connected_components(written(links, "similar-links")).select(F.col("node").alias("set_id"), "component")
    labelled = firsts.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    least = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    reached = labelled.join(least, "component").select("set_id", "component_id")
    return measured.join(reached, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def one_per_component(docs: DataFrame, shingle_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the documents that links connect to one with a smaller doc_id.

    Of several rows with one doc_id one stays. Documents without words and rows
    with a null doc_id all stay.
    """
    found = similar_documents(docs, shingle_words, threshold)
    kept = found.where("doc_id = component_id").select("doc_id").distinct()
    once = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    named = docs.join(kept, "doc_id", "left_semi").select("*", once.alias("__copy")).where("__copy = 1")
    return named.select(docs.columns).unionByName(docs.where("doc_id is null"))


def run_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with four-word shingles that are at least 85% alike, by component."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=4, threshold=0.85)
