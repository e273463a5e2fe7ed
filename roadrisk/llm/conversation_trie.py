"""Prefix trie of conversations: how many share their first turns, and what caching those would save.

Each turn becomes a 16-byte id, so a conversation is a row of ids.  The rows are dealt to range
shards in the order of these ids, which puts the conversations of every trie node side by side,
even if a node holds most of them.

A shard is worked off in blocks of bounded size.  A block is a matrix of turn ids, padded with
zeros and sorted.  Where a row differs from the one before in some column, it starts a new node
at that depth and at all deeper ones, so node starts are an OR running along the columns.  All
figures of a node are sums over its rows, taken for a whole depth at once.

Only the nodes that touch the first or last row of a block can go on in a neighbouring one.
Their parts are added up afterwards; all others are final.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadrisk.llm.tables import staged

ID_BYTES = 16
FIGURES = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, parent_key binary, " + ", ".join(f"{f} bigint" for f in FIGURES)
# Parts of nodes carry the node's key and the ids that end in this part; shards also report their first and last row.
PART = f"{NODE}, ends_sha256 string, key binary, ends string, shard int, block int, first binary, first_words array<int>, last binary"
NAMES = [column.split()[0] for column in PART.split(", ")]
NOTHING = hashlib.sha256(b"").hexdigest()


@dataclass(frozen=True)
class TrieSpec:
    """Turns per range shard, and cells of the padded matrix that a task holds at a time."""

    shard_turns: int = 1_000_000
    block_cells: int = 500_000


@dataclass(frozen=True)
class Rows:
    """Conversations in trie order: ids, turns per conversation, and turn ids and word counts one after the other."""

    convs: np.ndarray
    sizes: np.ndarray
    turns: bytes
    words: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch) -> Rows:
        words = batch.column("words")
        return cls(
            batch.column("conv_id").to_numpy(),
            words.value_lengths().to_numpy().astype(np.int64),
            b"".join(batch.column("path").to_pylist()),
            words.flatten().to_numpy(zero_copy_only=False).astype(np.int64),
        )

    def blocks(self, cells: int) -> Iterator[Rows]:
        """Consecutive runs of rows whose padded matrix has at most ``cells`` cells, or one row."""
        at = np.append(0, np.cumsum(self.sizes))
        first = 0
        while first < len(self.convs):
            widths = np.maximum.accumulate(np.maximum(self.sizes[first:], 1))
            end = first + max(1, int(np.searchsorted(widths * np.arange(1, len(widths) + 1), cells, "right")))
            a, b = at[first], at[end]
            yield Rows(self.convs[first:end], self.sizes[first:end], self.turns[a * ID_BYTES : b * ID_BYTES], self.words[a:b])
            first = end

    def path(self, row: int) -> bytes:
        at = int(self.sizes[:row].sum())
        return self.turns[at * ID_BYTES : (at + int(self.sizes[row])) * ID_BYTES]


def prefix_keys(path: bytes) -> list[bytes]:
    """A key for each prefix of a conversation, the empty one first."""
    state = hashlib.md5(usedforsecurity=False)
    keys = [state.digest()]
    for at in range(0, len(path), ID_BYTES):
        state.update(path[at : at + ID_BYTES])
        keys.append(state.copy().digest())
    return keys


def shared_turns(a: bytes, b: bytes) -> int:
    """Number of first turns that two conversations have in common."""
    size = min(len(a), len(b)) // ID_BYTES
    x, y = (np.frombuffer(p[: size * ID_BYTES], np.uint8).reshape(size, ID_BYTES) for p in (a, b))
    return int(np.logical_and.accumulate((x == y).all(axis=1)).sum())


def _joined(convs: np.ndarray) -> str:
    return ",".join(map(str, convs.tolist()))


def block_nodes(rows: Rows, before: bytes | None, shard: int, block: int) -> pa.RecordBatch:
    """All nodes of a block; ``before`` is the conversation before its first row, None at the start of a shard."""
    n, depth = len(rows.convs), int(rows.sizes.max(initial=0))
    filled = np.arange(depth) < rows.sizes[:, None]
    ids, words = np.zeros((n, depth, 2), ">u8"), np.zeros((n, depth), np.int64)
    ids[filled] = np.frombuffer(rows.turns, ">u8").reshape(-1, 2)
    words[filled] = rows.words
    order = np.lexsort([rows.convs, *ids.reshape(n, -1).T[::-1]]) if n > 1 else np.zeros(1, np.int64)
    ids, words, convs, sizes = ids[order], words[order], rows.convs[order], rows.sizes[order]

    # starts[i, j]: row i starts a node of depth j + 1.
    starts = np.ones((n, depth), bool)
    starts[1:] = np.logical_or.accumulate((ids[1:] != ids[:-1]).any(axis=2), axis=1)
    common, previous = np.zeros(n, np.int64), np.append(-1, sizes[:-1])
    if before is not None:
        common[0], previous[0] = shared_turns(before, ids[0, : sizes[0]].tobytes()), len(before) // ID_BYTES
        starts[0, : common[0]] = False
    common[1:] = np.minimum((~starts[1:]).sum(axis=1), sizes[1:])
    # A row that repeats or continues the one before takes back the leaf that ended there.
    continues = previous == common
    saved = np.zeros((n, depth + 2), np.int64)
    saved[:, 1:-1] = np.cumsum((words * ~starts)[:, ::-1], axis=1)[:, ::-1]
    saved[:, 0] = saved[:, 1]

    edge_keys = [prefix_keys(ids[i, : sizes[i]].tobytes()) for i in (0, n - 1)]
    out: dict[str, list] = {name: [] for name in NAMES}
    upper, upper_convs, upper_keys = np.zeros(1, np.int64), np.array([0]), [None]
    for d in range(depth + 1):
        new = np.zeros(n, bool) if d == 0 else starts[:, d - 1].copy()
        new[0] = True
        at = np.flatnonzero(new)
        until = np.append(at[1:], n)
        lowest = np.minimum.reduceat(convs, at)
        ending = np.add.reduceat((sizes == d).astype(np.int64), at)
        children = (starts[:, d] & (sizes > d)) if d < depth else np.zeros(n, bool)
        leaves = 1 - (continues & (common >= d))
        keys: list[bytes | None] = [None] * len(at)
        if sizes[0] >= d:
            keys[0] = edge_keys[0][d]
        if sizes[-1] >= d:
            keys[-1] = edge_keys[1][d]
        real = np.flatnonzero(sizes[at] >= d)
        parents = np.searchsorted(upper, at, "right") - 1
        out["conv_id"].append(lowest[real])
        out["depth"].append(np.full(len(real), d))
        out["parent_conv_id"] += [None if d == 0 or upper_keys[p] else int(upper_convs[p]) for p in parents[real].tolist()]
        out["parent_key"] += [upper_keys[p] for p in parents[real].tolist()]
        for name, values in zip(FIGURES, (np.ones(n, np.int64), children, leaves, saved[:, d])):
            out[name].append(np.add.reduceat(values.astype(np.int64), at)[real])
        for i in real.tolist():
            ends = _joined(convs[at[i] : at[i] + ending[i]]) if ending[i] else ""
            out["key"].append(keys[i])
            out["ends"].append(ends if keys[i] else None)
            out["ends_sha256"].append(None if keys[i] else hashlib.sha256(ends.encode()).hexdigest() if ends else NOTHING)
        upper, upper_convs, upper_keys = at, lowest, keys
    return _part_batch(out, shard, block)


def _part_batch(out: dict[str, list], shard: int, block: int) -> pa.RecordBatch:
    """Node parts as a batch; columns without values are null."""
    size = len(out["key"])
    schema = {"string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "array<int>": pa.list_(pa.int32())}
    columns = []
    for name, kind in (column.split() for column in PART.split(", ")):
        values = out.get(name) or [None] * size
        if name in ("shard", "block"):
            values = [shard if name == "shard" else block] * size
        elif isinstance(values[0], np.ndarray):
            values = np.concatenate(values)
        columns.append(pa.array(values, schema[kind]))
    return pa.RecordBatch.from_arrays(columns, names=NAMES)


def _shard_nodes(cells: int):
    """The nodes of one range shard, block by block, and a last row with the shard's ends."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, last, first = TaskContext.get().partitionId(), 0, None, {}
        for batch in batches:
            for rows in Rows.read(batch).blocks(cells) if batch.num_rows else ():
                yield block_nodes(rows, last, shard, block)
                if last is None:
                    first = {"first": [rows.path(0)], "first_words": [rows.words[: rows.sizes[0]].tolist()]}
                last, block = rows.path(-1), block + 1
        if last is not None:
            yield _part_batch({"key": [None], "last": [last], **first}, shard, block)

    return run


def _seam_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the first row of a shard changes once the row before it is known: those nodes had started already."""
    for batch in batches:
        for row in batch.to_pylist():
            common = shared_turns(row["before"], row["first"])
            again = len(row["before"]) == common * ID_BYTES
            words = np.array([0, *row["first_words"][:common]])
            saved = words[::-1].cumsum()[::-1]
            depths = range(common + 1)
            keys = prefix_keys(row["first"][: common * ID_BYTES])
            yield _part_batch(
                {
                    "depth": list(depths),
                    "n_convs": [0] * len(keys),
                    "n_children": [-int(d < common) for d in depths],
                    "n_leaves": [-int(again)] * len(keys),
                    "saved_tokens": saved.tolist(),
                    "key": keys,
                    "parent_key": [None, *keys[:-1]],
                    "ends": [""] * len(keys),
                },
                row["shard"],
                -1,
            )


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of nodes, sorted by key and place, added up; the digest of a node's ends is fed part by part."""
    schema = pa.schema([(name, MERGED_TYPES[name]) for name in NAMES[: NAMES.index("ends")]])
    node: dict | None = None
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if node is None or node["key"] != part["key"]:
                done += [node] if node else []
                node = {n: part[n] for n in ("key", "depth", "parent_key")} | dict.fromkeys(FIGURES, 0)
                node |= {"conv_id": None, "digest": hashlib.sha256(), "comma": ""}
            for name in FIGURES:
                node[name] += part[name]
            if part["conv_id"] is not None:
                node["conv_id"] = part["conv_id"] if node["conv_id"] is None else min(node["conv_id"], part["conv_id"])
            if part["ends"]:
                node["digest"].update((node["comma"] + part["ends"]).encode())
                node["comma"] = ","
        yield _merged_batch(done, schema)
    if node:
        yield _merged_batch([node], schema)


def _merged_batch(nodes: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([node | {"ends_sha256": node["digest"].hexdigest()} for node in nodes], schema)


MERGED_TYPES = {
    **dict.fromkeys(["conv_id", "depth", "parent_conv_id", *FIGURES], pa.int64()),
    **dict.fromkeys(["parent_key", "key"], pa.binary()),
    "ends_sha256": pa.string(),
}


def gather_turns(messages: DataFrame, *keys: str) -> DataFrame:
    """``(*keys, conv_id, turns)`` of a table with one row per turn, in the order of ``turn``, nulls first.

    Equal turn numbers go by role and text.  A null role or text is empty.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    gathered = messages.groupBy(*keys, "conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    return gathered.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def conversation_trie(conversations: DataFrame, spec: TrieSpec = TrieSpec()) -> DataFrame:
    """One row per distinct sequence of first turns, the empty one included.

    ``conversations`` needs ``conv_id`` and ``turns``, an array of ``role, text``; other columns
    are ignored.  Returns ``conv_id`` (the smallest that starts so) and ``depth``, which name the
    node, ``parent_conv_id`` (null for the root), ``n_convs``, ``n_children``, ``n_leaves``,
    ``saved_tokens`` (words that a prompt cache would not have to read again, over the subtree)
    and ``ends_sha256`` (a digest of the ids of the conversations that end there).

    Null roles and texts are empty, and a null or empty list of turns belongs to the root alone.
    Rows without ``conv_id`` are left out; each other row counts, repeated ones too.  No rows give
    no nodes.  A conversation has to fit into a task's memory with 20 bytes per turn.
    """
    turn_id = F.transform(
        "turns",
        lambda t: F.md5(F.concat(F.length(F.coalesce(t["role"], F.lit(""))).cast("string"), F.lit(":"), F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit("")))),
    )
    words = F.transform("turns", lambda t: F.coalesce(F.regexp_count(t["text"], F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)))
    paths = staged(
        conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("bigint"),
            F.coalesce(F.unhex(F.array_join(turn_id, "")), F.lit(b"")).alias("path"),
            F.coalesce(words, F.array().cast("array<int>")).alias("words"),
        ),
        "turn-ids",
    )
    turns = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    shards = max(1 + turns // spec.shard_turns, paths.sparkSession.sparkContext.defaultParallelism)
    ranges = paths.repartitionByRange(shards, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    parts = staged(ranges.mapInArrow(_shard_nodes(spec.block_cells), PART), "trie-parts")

    # One row per shard, so a single window over them stays small.
    seams = parts.where("last is not null").select("shard", "first", "first_words", F.lag("last").over(Window.orderBy("shard")).alias("before"))
    split = parts.where("key is not null").union(seams.where("before is not null").mapInArrow(_seam_parts, PART))
    ordered = split.repartition("key").sortWithinPartitions("key", "shard", "block")
    merged = staged(ordered.mapInArrow(_merged, f"{NODE}, ends_sha256 string, key binary"), "trie-seams")

    columns = ["conv_id", "depth", "parent_conv_id", *FIGURES, "ends_sha256"]
    final = parts.where("key is null and last is null").select(*columns, "parent_key").union(merged.select(*columns, "parent_key"))
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    below = final.where("parent_key is not null").join(above, "parent_key").withColumn("parent_conv_id", F.col("above"))
    return final.where("parent_key is null").select(*columns).union(below.select(*columns))
