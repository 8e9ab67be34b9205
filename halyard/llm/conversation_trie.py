"""The prefix tree of a table of conversations.

Every distinct opening (the first d turns) is a node, and its members are the
conversations that start with it. Conversations travel as lists of turn hashes,
sorted so that members of a node lie side by side. Within a block of sorted
conversations, the common openings of neighbours (their LCPs) and a sparse table
of range minima give every node's members: each opening binary-searches its left
and right end by itself, and all openings are searched at once.

A block's border may cut through the nodes on the path of its first and its last
conversation. Those few come back in parts, which are added up afterwards; all
other nodes are complete within their block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from halyard.llm.symbols import running_hash, span_hashes
from halyard.session import fresh_path

#: Turns that one block takes in, unless a single conversation has more.
BLOCK_TURNS = 1 << 18
NOTHING = hashlib.sha256(b"").hexdigest()
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, key long, parent_key long, last_bytes long")


def numbered_turns(conversations: DataFrame, *also: str) -> DataFrame:
    """Add ``position`` (from 1) within each ``conv_id``: by ``turn``, nulls
    first, then role and text. A null role or text becomes empty. ``also``
    names columns that are constant within a conversation and that the rows
    are already spread by."""
    filled = conversations.withColumns({c: F.coalesce(c, F.lit("")) for c in ("role", "text")})
    order = Window.partitionBy(*also, "conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return filled.withColumn("position", F.row_number().over(order))


def minima(values: np.ndarray) -> list[np.ndarray]:
    """Sparse table: entry ``i`` of row ``j`` is the least of the 2**j values
    from ``i`` on."""
    rows = [values]
    while 2 << len(rows) - 1 <= len(values):
        half = 1 << len(rows) - 1
        rows.append(np.minimum(rows[-1][:-half], rows[-1][half:]))
    return rows


def extents(table: list[np.ndarray], at: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last-plus-one sequence that share the first ``depth`` symbols
    of sequence ``at``; ``table`` holds the minima of each one's LCP with the
    sequence before it."""
    n = len(table[0])
    left, right = at.copy(), at + 1
    for j in range(len(table) - 1, -1, -1):
        width, row = 1 << j, table[j]
        fits = right + width <= n
        fits &= row[np.minimum(right, n - width)] >= depth
        right[fits] += width
        start = left - width + 1
        fits = (start >= 0) & (row[np.maximum(start, 0)] >= depth)
        left[fits] -= width
    return left, right


def common_openings(flat: np.ndarray, at: np.ndarray) -> np.ndarray:
    """LCP of each sequence with the one before it, -1 for the first."""
    length = np.diff(at)
    shorter = np.minimum(length[1:], length[:-1])
    pair = np.repeat(np.arange(len(shorter)), shorter)
    place = np.arange(len(pair)) - (np.cumsum(shorter) - shorter)[pair]
    differs = np.flatnonzero(flat[at[:-2][pair] + place] != flat[at[1:-1][pair] + place])
    lcp = np.concatenate(([-1], shorter))
    which, first = np.unique(pair[differs], return_index=True)
    lcp[which + 1] = place[differs[first]]
    return lcp


def block_nodes(turns: Sequence[np.ndarray], sizes: Sequence[np.ndarray], convs: Sequence[int],
                least: Sequence[int], ends: Sequence[str]) -> pa.RecordBatch:
    """All nodes of a block of distinct, sorted conversations. ``convs`` counts
    the copies of each, ``least`` is the smallest id among them and ``ends`` the
    hash of all their ids."""
    at = np.concatenate(([0], np.cumsum([len(t) for t in turns])))
    flat, lcp = np.concatenate(turns), common_openings(np.concatenate(turns), at)
    table, k = minima(lcp), len(turns)
    new = np.diff(at) - lcp
    offset = np.concatenate(([0], np.cumsum(new)))
    entry = np.repeat(np.arange(k), new)
    depth = np.arange(len(entry)) - offset[entry] + lcp[entry] + 1
    left, right = extents(table, entry, depth)

    total = np.concatenate(([0], np.cumsum(convs)))
    n_convs = total[right] - total[left]
    ids = minima(np.array(least, np.int64))
    level = np.frexp(right - left)[1] - 1
    smallest = np.empty(len(entry), np.int64)
    for j in np.unique(level):
        here = level == j
        smallest[here] = np.minimum(ids[j][left[here]], ids[j][right[here] - (1 << int(j))])

    # the nodes are in depth-first order: a subtree is a stretch of them
    stop = offset[right]
    parent = np.arange(len(entry)) - 1
    branch = np.flatnonzero((depth == lcp[entry] + 1) & (depth > 0))
    above, _ = extents(table, entry[branch], depth[branch] - 1)
    parent[branch] = offset[above] + depth[branch] - 1 - lcp[above] - 1
    weight = np.concatenate(sizes).astype(np.int64)
    last_bytes = np.where(depth > 0, weight[np.minimum(at[entry] + depth - 1, len(weight) - 1)] if len(weight) else 0, 0)
    leaf = stop == np.arange(len(entry)) + 1

    cut = (entry == 0) | (right == k)  # on the path of the first or the last conversation
    whole_children = np.bincount(parent[1:][~cut[1:]], minlength=len(entry))
    saved = np.concatenate(([0], np.cumsum((n_convs - 1) * last_bytes)))
    saved = saved[stop] - saved[:-1]
    leaves = np.concatenate(([0], np.cumsum(leaf)))
    leaves = leaves[stop] - leaves[:-1]
    # a cut node adds up its complete children only
    crown = np.flatnonzero(~cut & cut[parent])
    for sums in (saved, leaves):
        parts = np.zeros(len(entry), np.int64)
        np.add.at(parts, parent[crown], sums[crown])
        sums[cut] = parts[cut]

    first, last = (span_hashes(running_hash(t.view(np.uint64)), np.zeros(len(t) + 1, np.int64), np.arange(len(t) + 1))
                   .view(np.int64) for t in (turns[0], turns[-1]))
    key = np.zeros(len(entry), np.int64)
    on_first, on_last = cut & (entry == 0), cut & (entry > 0)
    key[on_first], key[on_last] = first[depth[on_first]], last[depth[on_last]]
    own_end = np.full(len(entry), NOTHING, object)
    own_end[offset[1:] - 1] = ends
    return pa.RecordBatch.from_pydict({
        "conv_id": smallest, "depth": depth, "parent_conv_id": pa.array(smallest[parent], mask=cut[parent] | (depth == 0)),
        "n_convs": n_convs, "n_children": whole_children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": pa.array(own_end, pa.string()), "key": pa.array(key, mask=~cut),
        "parent_key": pa.array(key[parent], mask=~cut[parent] | (depth == 0)), "last_bytes": last_bytes})


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Merge neighbouring rows with the same turns; their ids are hashed as
    they pass, so that a conversation with any number of copies fits."""
    before = None
    for batch in batches:
        turns, sizes = batch.column("turns"), batch.column("sizes")
        at, flat, weight = turns.offsets.to_numpy(), turns.values.to_numpy(), sizes.values.to_numpy()
        start = sizes.offsets.to_numpy()
        for i, (ids, n, least) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("ids", "n", "least")))):
            own = flat[at[i]:at[i + 1]]
            raw = own.tobytes()
            if raw != before:
                if before is not None:
                    yield current[0], current[1], copies, lowest, digest.hexdigest()
                before, digest, copies, lowest = raw, hashlib.sha256(), 0, least
                current = own, weight[start[i]:start[i + 1]]
            else:
                digest.update(b",")
            digest.update(ids.encode())
            copies, lowest = copies + n, min(lowest, least)
    if before is not None:
        yield current[0], current[1], copies, lowest, digest.hexdigest()


def _nodes(block_turns: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for row in _distinct(batches):
            rows.append(row)
            held += len(row[0]) + 1
            if held >= block_turns:
                yield block_nodes(*zip(*rows))
                rows, held = [], 0
        if rows:
            yield block_nodes(*zip(*rows))
    return run


def _finish(table: pa.Table) -> pa.Table:
    """Add up the cut nodes from the deepest to the root."""
    table = table.sort_by([("depth", "descending")])
    rows = table.to_pylist()
    place = {r["key"]: r for r in rows}
    for r in rows:
        r["n_leaves"] = r["n_leaves"] or int(r["n_children"] == 0)
        r["saved_tokens"] += (r["n_convs"] - 1) * r["last_bytes"]
        above = place[r["parent_key"]] if r["depth"] else None
        r["parent_conv_id"] = above and above["conv_id"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += r["n_leaves"]
            above["saved_tokens"] += r["saved_tokens"]
    return pa.Table.from_pylist(rows, table.schema)


def conversation_trie(turns: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """Every distinct opening of the conversations, one row each.

    ``turns`` has ``conv_id``, ``position`` (from 1, without gaps), ``role`` and
    ``text``; a row at position 0 only names its conversation, so that one
    without turns can be given. Returns ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of turns that need
    not be stored or computed again if every opening is kept once) and
    ``ends_sha256`` (hash of the ids of the conversations that end here).

    Null roles and texts count as empty. Rows without a conv_id are left out, an
    empty table has no nodes, and other columns are ignored. A text takes 8
    bytes here, whatever its length; all turns of one conversation meet in one
    task in that form."""
    spark = turns.sparkSession
    real = F.col("position") > 0
    turn = F.when(real, F.struct("position", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("h"),
                                 F.coalesce(F.octet_length("text"), F.lit(0)).alias("b")))
    sequences = (turns.where("conv_id is not null").select("conv_id", turn.alias("turn"))
                 .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("all")))
    # copies of a conversation become one row for each range of 4,096 ids
    copies = (sequences.select("conv_id", F.col("all.h").alias("turns"), F.col("all.b").alias("sizes"))
              .groupBy("turns", F.shiftright("conv_id", 12).alias("range"))
              .agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"),
                   F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    path = fresh_path(spark, "trie")
    (copies.repartitionByRange("turns").sortWithinPartitions("turns", "range")
     .select("turns", "sizes", "n", "least", "ids").mapInArrow(_nodes(block_turns), NODE).write.parquet(path))
    nodes = spark.read.parquet(path)

    cut = (nodes.where("key is not null").groupBy("key", "depth", "parent_key")
           .agg(F.min("conv_id").alias("conv_id"), F.max("last_bytes").alias("last_bytes"),
                *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
                F.coalesce(F.max(F.when(F.col("ends_sha256") != NOTHING, F.col("ends_sha256"))), F.lit(NOTHING)).alias("ends_sha256"))
           .withColumn("parent_conv_id", F.lit(None).cast("long")).select(nodes.columns))
    # two paths for each block of many conversations, so one task holds them all
    path = fresh_path(spark, "trie-spine")
    cut.groupBy().applyInArrow(_finish, NODE).write.parquet(path)
    cut = spark.read.parquet(path)

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    above = cut.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    whole = (nodes.where("key is null").join(above, "parent_key", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")))
    return whole.select(columns).unionAll(cut.select(columns))
