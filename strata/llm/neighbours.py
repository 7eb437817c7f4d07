"""Approximate nearest neighbours by inner product, over a graph per shard.

Vectors are dealt into shards, each as large as one task can hold, and each
shard is indexed as a small-world graph, kept as a table of flat neighbour
arrays. Every query visits every shard, streaming past its graph, and the
shards' results are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm import graph
from strata.llm.shared import stored

SHARD_ROWS = 500_000  # vectors that one task indexes at most, on average
LEAST_SHARDS = 12
INDEX = "shard int, layer int, node int, vec_ids array<bigint>, vector array<double>, links array<int>"


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that take part: with an id, all
    components finite and some not zero, and the usual length."""
    own = vectors.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    own = own.where(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    usual = own.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return own.where(F.size("vector") == (usual.size if usual else 0)).dropDuplicates(["vec_id"])


def _vectors(column: pa.Array) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors whose order by inner product with a query is that of the
    originals: one more component makes up for each vector's length."""
    scaled = vectors / np.sqrt((vectors ** 2).sum(axis=1).max())
    rest = np.sqrt(np.maximum(0, 1 - (scaled ** 2).sum(axis=1)))
    return np.column_stack([scaled, rest]).astype(np.float32)


def build_index(vectors: DataFrame, neighbours: int) -> tuple[DataFrame, int]:
    """The graphs of all shards, a row per node and layer, and the number of shards.

    Equal vectors share a node, which keeps the ``neighbours`` + 1 smallest of
    their ids: no others can be among a query's nearest.
    """
    rank = F.row_number().over(W.partitionBy("vector").orderBy("vec_id"))
    nodes = stored(vectors.withColumn("rank", rank).where(F.col("rank") <= neighbours + 1)
                   .groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("vec_ids")), "neighbour-nodes")
    shards = max(LEAST_SHARDS, -(-nodes.count() // SHARD_ROWS))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [batch for batch in batches if batch.num_rows]
        if not parts:
            return
        rows = pa.Table.from_batches(parts).combine_chunks()
        layers = graph.build(_unit(_vectors(rows["vector"].combine_chunks())))
        for layer, links in enumerate(layers):
            for at in range(0, len(links), 10_000):
                own, part = links[at:at + 10_000], rows.slice(at, 10_000)
                n = len(own)
                held = ([part["vec_ids"].combine_chunks(), part["vector"].combine_chunks()] if layer == 0
                        else [pa.nulls(n, pa.list_(pa.int64())), pa.nulls(n, pa.list_(pa.float64()))])
                yield pa.RecordBatch.from_arrays(
                    [part["shard"].combine_chunks()[:n], pa.array(np.full(n, layer, np.int32)),
                     pa.array(np.arange(at, at + n, dtype=np.int32)), *held,
                     pa.ListArray.from_arrays(np.arange(0, own.size + 1, own.shape[1], dtype=np.int32), pa.array(own.reshape(-1)))],
                    ["shard", "layer", "node", "vec_ids", "vector", "links"])

    key = F.xxhash64("vector")
    index = (nodes.select(F.pmod(key, F.lit(shards)).cast("int").alias("shard"), F.xxhash64(key).alias("mixed"), "vec_ids", "vector")
             .repartitionById(shards, "shard").sortWithinPartitions("mixed").drop("mixed").mapInArrow(build, INDEX))
    return stored(index, "neighbour-index"), shards


def _answers(neighbours: int):
    def answer(nodes: pa.Table, layers: list[np.ndarray], unit: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, queries = batch["query_id"].to_numpy(), _vectors(batch["vector"])
        probe = np.column_stack([queries / np.linalg.norm(queries, axis=1)[:, None], np.zeros(len(queries))])
        found = graph.nearest(layers, unit, probe.astype(np.float32), neighbours + 8)
        query, at = np.nonzero(found >= 0)
        node = found[query, at]
        vectors, members = nodes["vector"].combine_chunks(), nodes["vec_ids"].combine_chunks()
        score = np.einsum("nd,nd->n", _vectors(vectors.take(pa.array(node))), queries[query])
        own = members.take(pa.array(node))
        times = own.value_lengths().to_numpy()
        query, score, vec_id = np.repeat(query, times), np.repeat(score, times), own.flatten().to_numpy()
        other = vec_id != ids[query]
        query, score, vec_id = query[other], score[other], vec_id[other]
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        keep = np.arange(len(query)) - np.searchsorted(query, query) < neighbours
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[query[keep]]), pa.array(vec_id[keep]), pa.array(score[keep])], ["query_id", "vec_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ready = [], None
        for batch in batches:
            asked = batch["query_id"].is_valid()
            if (index := batch.filter(pc.invert(asked))).num_rows:
                held.append(index)
            if not (queries := batch.filter(asked)).num_rows or not held:
                continue
            if ready is None:
                table = pa.Table.from_batches(held)
                layer = table["layer"].to_numpy()
                cuts = np.searchsorted(layer, np.arange(layer.max() + 2))
                layers = [_vectors(table["links"].slice(a, b - a).combine_chunks()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                nodes = table.slice(0, cuts[1]).select(["vec_ids", "vector"])
                ready = nodes, layers, _unit(_vectors(nodes["vector"].combine_chunks()))
            yield answer(*ready, queries)
    return run


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 20) -> DataFrame:
    """The nearest found among ``vectors`` for each of ``queries``, both as ``usable_vectors`` returns them.

    Nearness is the largest inner product. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score``, the inner product in double precision. Ties go to
    the smaller id, and a query never finds its own. With fewer candidates, all
    are returned; without any, nothing.
    """
    index, shards = build_index(vectors, neighbours)
    asked = queries.select(F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"),
                           F.col("vec_id").alias("query_id"), "vector")
    # Each task reads its shard's graph first, and then the queries in batches.
    found = (index.unionByName(asked, allowMissingColumns=True).repartitionById(shards, "shard")
             .sortWithinPartitions("query_id", "layer", "node")
             .mapInArrow(_answers(neighbours), "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", "vec_id", "score"))
