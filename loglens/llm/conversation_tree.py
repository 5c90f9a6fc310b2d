"""The tree of shared beginnings of conversations.

Conversations that begin with the same turns share nodes, and what they share
needs to be processed or stored only once. Turns are compared by 128-bit hashes
of role and text, so no text is shuffled, and equal conversations become one row
with a count before the tree is built.

The tree is cut into shards by the first turns of the conversations: by one turn
where that is enough, by more where very many conversations begin alike. Each
shard is packed as a double-array trie, which is then walked by all of its
conversations at once. Nodes above the cuts belong to several shards; their sums
are merged over all shards afterwards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.textarrays import mix
from loglens.session import written

SHARD_TURNS = 1_000_000
"""Turns in a trie. Beginnings with more turns below them are cut further down, so this bounds the memory of a task."""

PIECE_BITS = 16
"""Ids are joined to text for 2**PIECE_BITS neighbouring ids at a time."""

NO_MEMBERS = hashlib.sha256(b"").hexdigest()

TURN = "struct<a:bigint,b:bigint,bytes:bigint>"
ROW = f"turns array<{TURN}>, conv_id long, n long, ends string, cut int"
NODE = (
    "path array<string>, parent_key string, conv_id long, depth long, parent_conv_id long, n_convs long, "
    "n_children long, n_leaves long, saved long, ends string, bytes long"
)


class DoubleArray:
    """A trie in two arrays: the child of node s by code c is ``base[s] + c`` if ``check`` there is s. The root is node 0."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, -1, np.int64)
        self.check[0] = 0
        self._low, self._last = 1, 0  # no free place before the first, no node behind the last

    def step(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The child of each node by its code, -1 where there is none."""
        to = self.base[nodes] + codes
        inside = (to > 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == nodes), to, -1)

    def _reach(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1))

    def _free(self, count: int) -> np.ndarray:
        """The first ``count`` free places."""
        window = 2 * count + 1000
        while True:
            self._reach(self._low + window)
            found = self._low + np.flatnonzero(self.check[self._low : self._low + window] == -1)[:count]
            if len(found) == count:
                self._low = int(found[0])
                return found
            window *= 2

    def add(self, parents: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Places all children of nodes that have none yet; ``parents`` is sorted. Returns the new nodes."""
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        count, nodes = np.diff(np.append(first, len(parents))), np.empty(len(parents), np.int64)
        for i, n in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            own = codes[i : i + n]
            least, span = int(own.min()), int(np.ptp(own))
            tries = self._free(max(1, 4096 // n))
            self._reach(int(tries[-1]) + span + 1)
            fits = (self.check[tries[:, None] + (own - least)] == -1).all(axis=1)
            # Where none fits, the children go behind all others; places left between them are filled later.
            place = int(tries[fits.argmax()]) if fits.any() else self._last + 1
            self._reach(place + span + 1)
            self.base[parents[i]] = place - least
            nodes[i : i + n] = place - least + own
            self.check[nodes[i : i + n]] = parents[i]
            self._last = max(self._last, place + span)
        only = first[count == 1]
        if len(only):
            places = self._free(len(only))
            self.base[parents[only]], self.check[places], nodes[only] = places - codes[only], parents[only], places
            self._low, self._last = int(places[-1]) + 1, max(self._last, int(places[-1]))
        return nodes


def packed_trie(turns: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[DoubleArray, np.ndarray]:
    """The trie of sequences and the code of each turn.

    ``turns`` are numbers from 0 without gaps; sequence i has ``length[i]`` of them
    from ``start[i]`` on, the longest sequence first. Turns are coded in the order
    in which the tree meets them, so that siblings mostly get neighbouring codes.
    """
    trie, many = DoubleArray(), int(turns.max()) + 1 if len(turns) else 1
    code, coded, state = np.full(many, -1, np.int64), 0, np.zeros(len(start), np.int64)
    for depth in range(int(length.max(initial=0))):
        live = int(np.searchsorted(-length, -depth))
        pairs, own = np.unique(state[:live] * many + turns[start[:live] + depth], return_inverse=True)
        parents, children = pairs // many, pairs % many
        new, at = np.unique(children[code[children] < 0], return_index=True)
        code[new[np.argsort(at)]] = coded + np.arange(len(new))
        coded += len(new)
        state[:live] = trie.add(parents, code[children])[own]
    return trie, code


def _shard_nodes(table: pa.Table) -> pa.RecordBatch:
    """The nodes of a shard; sums of those above the cuts lack what other shards add."""
    turns = table["turns"].combine_chunks()
    length = np.diff(turns.offsets.to_numpy())
    order = np.argsort(-length, kind="stable")
    length, start = length[order], (turns.offsets.to_numpy()[:-1] - turns.offsets[0].as_py())[order]
    flat = turns.flatten()
    a, b, size = (flat.field(x).to_numpy(zero_copy_only=False) for x in ("a", "b", "bytes"))
    conv, n, cut = (table[x].to_numpy()[order] for x in ("conv_id", "n", "cut"))
    by = np.lexsort((b, a))
    differs = (np.diff(a[by], prepend=0) != 0) | (np.diff(b[by], prepend=0) != 0)
    differs[:1] = False
    turn = np.empty(len(by), np.int64)
    turn[by] = np.cumsum(differs)
    trie, code = packed_trie(turn, start, length)

    places = len(trie.check)
    n_convs, least, below_cut = np.zeros(places, np.int64), np.full(places, np.iinfo(np.int64).max), np.zeros(places, bool)
    bytes_, keys, ends = np.zeros(places, np.int64), np.zeros((2, places), np.uint64), np.full(places, -1)
    state, levels = np.zeros(len(order), np.int64), [np.zeros(1, np.int64)]
    n_convs[0], least[0] = n.sum(), conv.min()
    ends[state[length == 0]] = order[length == 0]
    for depth in range(1, int(length.max(initial=0)) + 1):
        live = int(np.searchsorted(-length, -depth, "right"))
        at, before = start[:live] + depth - 1, state[:live].copy()
        now = state[:live] = trie.step(before, code[turn[at]])
        np.add.at(n_convs, now, n[:live])
        np.minimum.at(least, now, conv[:live])
        below_cut[now], bytes_[now] = cut[:live] <= depth, size[at]
        for key, part in zip(keys, (a, b)):
            key[now] = mix(key[before] * np.uint64(0x9E3779B97F4A7C15) + part[at].view(np.uint64) + np.uint64(depth))
        last = length[:live] == depth
        ends[now[last]] = order[:live][last]
        levels.append(np.unique(now))

    children, leaves, saved = (np.zeros(places, np.int64) for _ in range(3))
    for nodes in reversed(levels[1:]):  # upwards, as far as the cuts
        own = nodes[below_cut[nodes]]
        leaves[own] += children[own] == 0
        saved[own] += (n_convs[own] - 1) * bytes_[own]
        for total, part in ((children, 1), (leaves, leaves[own]), (saved, saved[own])):
            np.add.at(total, trie.check[own], part)

    nodes, depth = np.concatenate(levels), np.repeat(np.arange(len(levels)), [len(x) for x in levels])
    parents = trie.check[nodes]
    paths = {0: ["root"]}
    for node, parent in zip(nodes[1:].tolist(), parents[1:].tolist()):
        if not below_cut[node]:
            paths[node] = [*paths[parent], f"{keys[0][node]:016x}{keys[1][node]:016x}"]
    below, under_cut = below_cut[nodes], below_cut[parents]
    columns = {
        "path": pa.array([None if x else paths[i] for x, i in zip(below, nodes.tolist())], pa.list_(pa.string())),
        "parent_key": pa.array([paths[p][-1] if x and not y else None for x, y, p in zip(below, under_cut, parents.tolist())], pa.string()),
        "conv_id": pa.array(least[nodes]),
        "depth": pa.array(depth),
        "parent_conv_id": pa.array(least[parents], mask=~under_cut),
        "n_convs": pa.array(n_convs[nodes]),
        "n_children": pa.array(children[nodes]),
        "n_leaves": pa.array(leaves[nodes]),
        "saved": pa.array(saved[nodes]),
        "ends": table["ends"].combine_chunks().take(pa.array(ends[nodes], mask=ends[nodes] < 0)),
        "bytes": pa.array(bytes_[nodes]),
    }
    return pa.RecordBatch.from_arrays(list(columns.values()), list(columns))


def _tries(limit: int):
    """Packs whole shards of a sorted partition together until they have ``limit`` turns."""

    def run(batches):
        held, turns = [], 0
        for batch in batches:
            shard, ends = batch.column("shard").to_numpy(), batch.column("turns").offsets.to_numpy()
            first = 0
            for i in [*np.flatnonzero(np.diff(shard)) + 1, len(shard)]:
                new = first > 0 or not held or held[-1].column("shard")[-1].as_py() != shard[0]
                if new and turns >= limit:
                    yield _shard_nodes(pa.Table.from_batches(held))
                    held, turns = [], 0
                if i > first:
                    held.append(batch.slice(first, i - first))
                    turns += int(ends[i] - ends[first])
                first = i
        if held:
            yield _shard_nodes(pa.Table.from_batches(held))

    return run


def _members(batches):
    """One row for each run of equal keys, with a digest of its pieces of text; a run may go on over many batches."""
    names, open_key, head, digest, n = ["turns", "conv_id", "n", "ends"], None, None, None, 0

    def closed():
        return pa.RecordBatch.from_arrays([*head.columns, pa.array([n]), pa.array([digest.hexdigest()])], names)

    for batch in batches:
        rows = []
        for i, (*key, ids, count) in enumerate(zip(*(batch.column(x).to_pylist() for x in ("a", "b", "ids", "n")))):
            if key == open_key:
                digest.update(b",")
            else:
                if open_key is not None:
                    rows.append(closed())
                open_key, digest, n = key, hashlib.sha256(), 0
                head = batch.select(["turns", "conv_id"]).slice(i, 1)
            digest.update(ids.encode())
            n += count
        if rows:
            yield pa.Table.from_batches(rows).combine_chunks().to_batches()[0]
    if open_key is not None:
        yield closed()


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns) with the turns of each conversation in order, as hashes of role and text and the text's bytes.

    Turns are ordered by ``turn``, nulls first, and by their hashes where that is
    equal. A null role or text counts as empty; rows without a conv_id are left out.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    hashes = F.xxhash64(role, text).alias("a"), F.xxhash64(F.lit(1), text, role).alias("b")
    turn = F.struct("turn", *hashes, F.octet_length(text).cast("long").alias("bytes")).alias("turn")
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn)
    turns = F.transform(F.sort_array(F.collect_list("turn")), lambda x: F.struct(x["a"], x["b"], x["bytes"]).cast(TURN))
    return rows.groupBy("conv_id").agg(turns.alias("turns"))


def distinct_sequences(sequences: DataFrame) -> DataFrame:
    """(turns, conv_id, n, ends): each distinct sequence with its least conversation, their number and a digest of their ids.

    The digest is the SHA-256 of the ids in ascending order, joined by commas. The
    text for it is made in pieces, so equal conversations may be any number.
    """
    keyed = sequences.select("conv_id", "turns", F.xxhash64("turns").alias("a"), F.xxhash64(F.lit(1), "turns").alias("b"))
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda x: x.cast("string")), ",")
    pieces = keyed.groupBy("a", "b", F.shiftright("conv_id", PIECE_BITS).alias("piece")).agg(
        F.first("turns").alias("turns"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), ids.alias("ids")
    )
    pieces = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    return pieces.mapInArrow(_members, ROW.removesuffix(", cut int"))


def _sharded(sequences: DataFrame, limit: int) -> DataFrame:
    """``sequences`` with the number of first turns that a shard has in common (``cut``), and the shard."""
    sequences = sequences.withColumn("cut", F.lit(1))
    while True:
        keyed = sequences.withColumn("shard", F.xxhash64(F.expr("slice(turns, 1, cut)")))
        sizes = keyed.groupBy("shard").agg(F.sum(F.size("turns")).alias("all"), F.max(F.size("turns") - F.col("cut")).alias("deeper"), F.count(F.lit(1)).alias("rows"))
        heavy = written(sizes.where((F.col("all") > limit) & (F.col("deeper") > 0) & (F.col("rows") > 1)).select("shard", F.lit(2).alias("times")), "large-shards")
        if heavy.isEmpty():
            return keyed
        deeper = keyed.join(heavy, "shard", "left").withColumn("cut", F.col("cut") * F.coalesce("times", F.lit(1)))
        sequences = written(deeper.drop("shard", "times"), "cut-sequences")


def prefix_tree(sequences: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """The nodes of the tree of all beginnings of ``sequences`` (conv_id, turns), as :func:`turn_sequences` makes them.

    A node of depth d stands for the conversations that begin with the same d
    turns; the root has depth 0 and stands for all. Columns:

    * ``conv_id``: the smallest conversation of the node; ``parent_conv_id``: that of its parent, null for the root.
    * ``n_convs``, ``n_children``; ``n_leaves``: nodes without children at or below the node.
    * ``saved_tokens``: summed over the nodes at or below it, the bytes of a node's last text for each conversation but one.
    * ``ends_sha256``: SHA-256 of the ids, joined by commas, of the conversations that end at the node.

    Conversations without turns end at the root. An empty table has no nodes. A
    conversation's turns are held together, 24 bytes each.
    """
    distinct = written(distinct_sequences(sequences), "distinct-conversations")
    columns = [x.split()[0] for x in ROW.split(", ")]
    sharded = _sharded(distinct, shard_turns).select("shard", *columns)
    parts = sharded.repartition("shard").sortWithinPartitions("shard").mapInArrow(_tries(shard_turns), NODE)
    parts = written(parts, "tree-shards")

    sums = [F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved")]
    shared = parts.where("path is not null").groupBy("path", "depth").agg(F.min("conv_id").alias("conv_id"), *sums, F.max("ends").alias("ends"), F.max("bytes").alias("bytes"))
    shared = written(shared.withColumns({"key": F.element_at("path", -1), "parent_key": F.get("path", F.size("path") - 2)}), "shared-nodes")
    inner = shared.groupBy(F.col("parent_key").alias("key")).agg(F.count(F.lit(1)).alias("inner"))
    shared = shared.join(inner, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0)))
    own = F.col("n_leaves") + (F.col("n_children") == 0).cast("long"), F.col("saved") + (F.col("n_convs") - 1) * F.col("bytes")
    totals = shared.select(F.explode("path").alias("key"), own[0].alias("n_leaves"), own[1].alias("saved"))
    totals = totals.groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"))
    shared = written(shared.drop("n_leaves", "saved", "inner").join(totals, "key"), "shared-sums")

    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens")]
    names.append(F.coalesce("ends", F.lit(NO_MEMBERS)).alias("ends_sha256"))
    above = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    lower = parts.where("path is null").join(above, "parent_key", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    upper = shared.join(above, "parent_key", "left").withColumn("parent_conv_id", F.col("above"))
    return lower.select(names).unionByName(upper.select(names))


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """:func:`prefix_tree` of a table with columns conv_id, turn, role and text."""
    return prefix_tree(turn_sequences(conversations))
