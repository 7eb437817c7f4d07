"""Hard negatives for contrastive training, found in multiway hyperplane trees.

An anchor's positives are the vectors of its own label that score highest with
it. A hard negative has another label and scores within a window below a
positive, so the training pair is hard but the negative is not a hidden copy.
Vectors are dealt into shards, each with its own tree, and every anchor visits
every shard: first for its positives and then, with the windows known, for the
negatives. The leaves are compared exactly, so no vector of a window is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from strata.llm.hyperplane_tree import Index, Probes
from strata.llm.shared import stored

STEPS = 256  # whole numbers that a component between 0 and 1 is rounded down to
SHARD_VALUES = 16_000_000  # components of the vectors in one shard, on average
LEAST_SHARDS = 12
LARGEST = float(1 << 53)  # doubles hold all whole numbers up to here
FOUND = "anchor_id long, positive_id long, positive_score long, vec_id long, score long"


def labelled_vectors(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, in whole steps, of the rows that take part.

    Rows without an id, label or vector take no part, nor do those with a NULL or
    non-finite component, another length than most, or so large that scores would
    lose digits. Of rows that repeat an id, the one with the largest label and vector counts.
    """
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = (rows.select(F.col(f"`{vec_id}`").cast("long").alias("vec_id"), F.col(f"`{label}`").cast("long").alias("label"),
                          F.col(f"`{vector}`").cast("array<double>").alias("vector"))
              .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite))
    usual = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    steps = F.transform("vector", lambda x: F.floor(F.lit(float(STEPS)) * x).cast("double"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    return (usable.where(F.size("vector") == (usual.size if usual else 0)).withColumn("vector", steps).where(square < LARGEST)
            .groupBy("vec_id").agg(F.max(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*"))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _positives(ids: np.ndarray, labels: np.ndarray, index: Index, anchors: pa.Table, count: int) -> pa.RecordBatch:
    """The ``count`` best rows of each anchor's own label, without itself."""
    own, own_labels = anchors["anchor_id"].to_numpy(), anchors["label"].to_numpy()
    unbounded = np.full(len(own), np.inf)
    probes = Probes(_matrix(anchors["vector"]), -unbounded, unbounded, count)
    found = index.search(probes, lambda at, rows: (own_labels[at][:, None] == labels[rows]) & (own[at][:, None] != ids[rows]))
    return _best(found, ids, count, own, np.zeros(len(own), np.int64), np.zeros(len(own), np.int64))


def _negatives(ids: np.ndarray, labels: np.ndarray, index: Index, anchors: pa.Table, count: int,
               window: tuple[int, int]) -> pa.RecordBatch:
    """For each anchor and positive, the ``count`` best rows of other labels whose
    scores are within ``window``, in percent of the positive's."""
    positives = anchors["positives"].combine_chunks()
    at = np.repeat(np.arange(len(anchors)), positives.value_lengths().to_numpy())
    positive, score = (positives.flatten().field(c).to_numpy() for c in ("vec_id", "score"))
    own_labels = anchors["label"].to_numpy()[at]
    probes = Probes(_matrix(anchors["vector"])[at], -(-window[0] * score // 100).astype(np.float64),
                    (window[1] * score // 100).astype(np.float64), count)
    found = index.search(probes, lambda own, rows: own_labels[own][:, None] != labels[rows])
    return _best(found, ids, count, anchors["anchor_id"].to_numpy()[at], positive, score)


def _best(found: tuple[np.ndarray, np.ndarray, np.ndarray], ids: np.ndarray, count: int, anchor: np.ndarray,
          positive: np.ndarray, positive_score: np.ndarray) -> pa.RecordBatch:
    probe, row, score = found
    order = np.lexsort((ids[row], -score, probe))
    probe, row, score = probe[order], row[order], score[order]
    keep = np.arange(len(probe)) - np.searchsorted(probe, probe) < count
    probe = probe[keep]
    columns = [anchor[probe], positive[probe], positive_score[probe], ids[row[keep]], score[keep].astype(np.int64)]
    return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor_id", "positive_id", "positive_score", "vec_id", "score"])


def _visit_shards(vectors: DataFrame, anchors: DataFrame, shards: int, answer, *args) -> DataFrame:
    """What ``answer`` finds in each shard for all anchors. A task reads its
    shard's vectors first, builds their tree, and then takes the anchors in batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, ready = [], None
        for batch in batches:
            asked = batch["anchor_id"].is_valid()
            if (part := batch.filter(pc.invert(asked))).num_rows:
                held.append(part.select(["vec_id", "label", "vector"]))
            if not held or not (part := batch.filter(asked)).num_rows:
                continue
            if ready is None:
                table = pa.Table.from_batches(held)
                ready = table["vec_id"].to_numpy(), table["label"].to_numpy(), Index(_matrix(table["vector"]))
            yield answer(*ready, pa.Table.from_batches([part]), *args)

    asked = anchors.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    return (vectors.unionByName(asked, allowMissingColumns=True).repartitionById(shards, "shard")
            .sortWithinPartitions("anchor_id", F.xxhash64("vec_id")).mapInArrow(run, FOUND))


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   window: tuple[int, int] = (30, 90)) -> DataFrame:
    """The hardest negatives of each of ``anchors`` and each of its positives.

    Both tables are as ``labelled_vectors`` returns them. Scores are inner
    products, higher ones first, ties by the smaller id. An anchor's positives
    are its first ``positives`` other rows of the same label. A positive's
    negatives are the first ``negatives`` rows of other labels that score from
    ``window[0]`` to ``window[1]`` percent of the positive's score. With fewer
    candidates, all are returned; pairs without any have no row. Returns
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score``, ``negative_score``.
    """
    # Of equal vectors with one label, only those with the smallest ids can be among the first.
    copy = F.row_number().over(W.partitionBy("label", "vector").orderBy("vec_id"))
    vectors = vectors.withColumn("copy", copy).where(F.col("copy") <= max(positives, negatives) + 1).drop("copy")
    values = vectors.agg(F.sum(F.size("vector"))).first()[0] or 0
    shards = max(LEAST_SHARDS, -(-values // SHARD_VALUES))
    dealt = stored(vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")), "negative-vectors")
    anchors = stored(anchors.select(F.col("vec_id").alias("anchor_id"), "label", "vector"), "negative-anchors")

    found = _visit_shards(dealt, anchors, shards, _positives, positives)
    rank = F.row_number().over(W.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id"))
    best = (found.withColumn("rank", rank).where(F.col("rank") <= positives)
            .groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    windows = stored(anchors.join(best, "anchor_id"), "negative-windows")

    found = _visit_shards(dealt, windows, shards, _negatives, negatives, window)
    rank = F.row_number().over(W.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= negatives)
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
