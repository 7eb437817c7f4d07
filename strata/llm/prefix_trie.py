"""The trie of conversation prefixes, with totals of every subtree.

Conversations that begin with the same turns share those turns' nodes, so the
trie shows what a cache of prefixes saves. Conversations are sorted by their turns
and cut into equal shards, wherever the cuts fall, so that a very common first
turn or conversation is spread like any other. Within a shard, nodes are sorted
by falling depth, and each passes its subtree's totals to its parent through a
priority queue. Nodes on the path of a shard's first or last conversation may go
on in other shards: their totals are added up over all shards, and then passed
on in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.forward_queue import SpillingQueue
from strata.llm.shared import in_order, stored
from strata.session import workspace

HELD = 100_000  # messages, or ids of equal conversations, that a task keeps in memory
ROWS = 8192  # that a task returns at a time
ROOT = bytes(16)
NOTHING = sha256().digest()
# An open node may have members in other shards. A row with ``ids`` is a piece of
# a node's list of ended conversations and no node.
NODE = {"node": pa.binary(), "parent": pa.binary(), "depth": pa.int32(), "words": pa.int64(), "conv_id": pa.int64(),
        "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(),
        "saved_tokens": pa.int64(), "ends": pa.binary(), "open": pa.bool_(), "ids": pa.string()}
NODE_SCHEMA = ("node binary, parent binary, depth int, words long, conv_id long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, ends binary, open boolean, ids string")


class _Rows:
    """Rows on their way out, turned into batches."""

    def __init__(self, columns: dict[str, pa.DataType]) -> None:
        self._schema, self._held = pa.schema(columns), []

    def add(self, **row) -> None:
        self._held.append(row)

    def ready(self, least: int = ROWS) -> Iterator[pa.RecordBatch]:
        if len(self._held) >= least:
            yield pa.RecordBatch.from_pylist(self._held, self._schema)
            self._held.clear()


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each turn's role and text, and the words of the text."""
    for batch in batches:
        content, words = [], []
        for role, text, said in zip(*(batch.column(c).to_pylist() for c in ("role", "text", "said")), strict=True):
            role, text = (role or "").encode(), (text or "").encode()
            content.append(blake2b(b"%d %b%b" % (len(role), role, text), digest_size=16).digest() if said else None)
            words.append(len(text.split()))
        yield pa.RecordBatch.from_arrays([*batch.select(["conv_id", "turn"]).columns, pa.array(content, pa.binary()), pa.array(words, pa.int64())],
                                         ["conv_id", "turn", "content", "words"])


class _Node:
    """A node on the path of the current conversation."""

    def __init__(self, node: bytes, parent: bytes, depth: int, words: int, open_: bool) -> None:
        self.node, self.parent, self.depth, self.words, self.open = node, parent, depth, words, open_
        self.ended, self.least, self._ids, self._hash = 0, None, [], sha256()

    def end(self, conv_id: int, out: _Rows, held: int) -> None:
        """Count a conversation that ends here; they come by rising id."""
        self.least = conv_id if self.least is None else self.least
        self._ids.append(conv_id)
        if len(self._ids) == held:
            self._flush(out, True)

    def _flush(self, out: _Rows, keep: bool) -> None:
        ids = ",".join(map(str, self._ids))
        self._hash.update(("," * bool(self.ended) + ids).encode())
        if keep:
            out.add(node=self.node, conv_id=self._ids[0], ids=ids)
        self.ended += len(self._ids)
        self._ids = []

    def close(self, out: _Rows) -> None:
        if self._ids:
            self._flush(out, self.open)
        out.add(node=self.node, parent=self.parent, depth=self.depth, words=self.words, conv_id=self.least, n_convs=self.ended,
                n_children=0, n_leaves=0, saved_tokens=0, ends=self._hash.digest() if self.ended else None, open=self.open)


def _nodes(held: int):
    """The nodes of a shard's conversations, which come sorted by their turns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, before = _Rows(NODE), [], []
        for batch in batches:
            for conv_id, steps, words in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "steps", "words")), strict=True):
                first = not path
                if first:
                    path.append(_Node(ROOT, b"", 0, 0, True))
                same = next((i for i, (a, b) in enumerate(zip(before, steps, strict=False)) if a != b), min(len(before), len(steps)))
                while len(path) > same + 1:
                    path.pop().close(out)
                for depth in range(same, len(steps)):
                    parent = path[-1].node
                    path.append(_Node(blake2b(parent + steps[depth], digest_size=16).digest(), parent, depth + 1, words[depth], first))
                path[-1].end(conv_id, out, held)
                before = steps
                yield from out.ready()
        while path:
            path[-1].open = True
            path.pop().close(out)
            yield from out.ready()
        yield from out.ready(1)
    return run


def _totals(folder: str, held: int):
    """Pass the totals of all subtrees to their parents. Nodes come by falling
    depth. A node is returned once its parent has its smallest member; without
    that, when the parent is open, ``parent`` stays to look it up later."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, queue = _Rows(NODE), SpillingQueue(folder, held)
        for batch in batches:
            for row in batch.to_pylist():
                if row.get("ids") is not None:
                    out.add(**row)
                    continue
                least, convs, saved = row["conv_id"], row["n_convs"], row["saved_tokens"]
                children, leaves, open_ = row["n_children"], row["n_leaves"], row.get("open")
                # The child with the smallest member comes first.
                for _, _, conv_id, totals in queue.pop_upto((-row["depth"], row["node"])):
                    least = conv_id if least is None else min(least, conv_id)
                    out.add(**totals, conv_id=conv_id, **({"parent": row["node"]} if open_ else {"parent_conv_id": least}))
                    convs, children = convs + totals["n_convs"], children + 1
                    leaves, saved = leaves + totals["n_leaves"], saved + totals["saved_tokens"]
                    yield from out.ready()
                totals = {"node": row["node"], "depth": row["depth"], "n_convs": convs, "n_children": children, "ends": row.get("ends")}
                if open_:
                    out.add(**totals, parent=row["parent"], words=row["words"], conv_id=least, n_leaves=leaves, saved_tokens=saved, open=True)
                else:
                    totals |= {"n_leaves": leaves or 1, "saved_tokens": saved + (convs - 1) * row["words"]}
                    queue.push((1 - row["depth"], row["parent"], least, totals))
                yield from out.ready()
        for _, _, conv_id, totals in queue.pop_upto((1,)):
            out.add(**totals, conv_id=conv_id)
        yield from out.ready(1)
    return run


def _hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's ended conversations, whose pieces come in order."""
    out, node, total = _Rows({"node": pa.binary(), "ends": pa.binary()}), None, sha256()
    for batch in batches:
        for own, ids in zip(*(batch.column(c).to_pylist() for c in ("node", "ids")), strict=True):
            if own != node:
                if node is not None:
                    out.add(node=node, ends=total.digest())
                node, total = own, sha256()
                total.update(ids.encode())
            else:
                total.update(f",{ids}".encode())
            yield from out.ready()
    if node is not None:
        out.add(node=node, ends=total.digest())
    yield from out.ready(1)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_id: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text", held: int = HELD) -> DataFrame:
    """All distinct beginnings of conversations, and what they share.

    A conversation is its rows in the order of ``turn``, NULL first; rows that
    tie stand in a fixed order of their content. NULL roles and texts are empty.
    ``conversations`` may list more ids, of conversations without turns. Rows
    without an id take no part.

    Returns a row per node: ``conv_id``, its smallest member; ``depth`` in turns,
    0 for the root; ``parent_conv_id``; ``n_convs``, the members that begin with
    these turns; ``n_children``; ``n_leaves`` of its subtree; ``saved_tokens``, the
    words that its subtree's members need not repeat when each node is kept once;
    ``ends_sha256`` of the sorted ids of the members that end here. Without
    conversations there is no row.
    """
    said = turns.select(F.col(f"`{conv_id}`").cast("long").alias("conv_id"), F.col(f"`{turn}`").cast("long").alias("turn"),
                        F.col(f"`{role}`").cast("string").alias("role"), F.col(f"`{text}`").cast("string").alias("text"), F.lit(True).alias("said"))
    if conversations is not None:
        listed = conversations.select(F.col(f"`{conv_id}`").cast("long").alias("conv_id"), F.lit(False).alias("said")).distinct()
        said = said.unionByName(listed, allowMissingColumns=True)
    hashed = said.where("conv_id IS NOT NULL").mapInArrow(_turns, "conv_id long, turn long, content binary, words long")
    whole = stored(hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list(
        F.when(F.col("content").isNotNull(), F.struct("turn", "content", "words")))).alias("turns"))
        .select("conv_id", F.col("turns.content").alias("steps"), F.col("turns.words").alias("words")), "trie-conversations")

    spill = workspace(turns.sparkSession, "trie-messages")
    order = [F.desc("depth"), F.asc("node")]
    shards = stored(in_order(whole, "steps", "conv_id").select("conv_id", "steps", "words").mapInArrow(_nodes(held), NODE_SCHEMA)
                    .sortWithinPartitions(*order).mapInArrow(_totals(spill, held), NODE_SCHEMA), "trie-shards")
    parts = shards.where("open").groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "words")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    # A few nodes per shard are left: the paths of its first and last conversation.
    top = stored(parts.coalesce(1).sortWithinPartitions(*order).mapInArrow(_totals(spill, held), NODE_SCHEMA), "trie-top")
    ends = (shards.where("ids IS NOT NULL").join(top.select("node"), "node", "left_semi").select("node", "conv_id", "ids")
            .repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(_hash_pieces, "node binary, ends binary"))
    inner = shards.where("open IS NULL AND ids IS NULL")
    below = inner.where("parent IS NOT NULL").drop("parent_conv_id").join(
        top.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id")), "parent")
    return (inner.where("parent IS NULL").unionByName(below).unionByName(top.drop("ends").join(ends, "node", "left"))
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.lower(F.hex(F.coalesce("ends", F.lit(NOTHING)))).alias("ends_sha256")))
