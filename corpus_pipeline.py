"""Turn raw documents into packed training sequences, stage by stage.

Every stage takes ``(spark, docs, sf_dir)`` and works on all that the stage
before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import mixing, near_dups, packing, repetition
from strata.llm.shared import remove_stored, stored, stored_so_far

_finished: list[tuple[int, int]] = []  # work tables of earlier stages, as marks


def frees_disk(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Before a stage starts, remove the work tables of earlier ones that ``docs`` doesn't read."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        while _finished:
            remove_stored(*_finished.pop(), unless_read_by=docs)
        first = stored_so_far()
        result = stage(spark, docs, sf_dir)
        _finished.append((first, stored_so_far()))
        return result
    return run_stage


def keep_sound_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    _finished.clear()  # the result of an earlier run may still be read
    # The whole row travels as one value, whatever its columns are called.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "text")
    measured = repetition.with_verdict(repetition.repetition_measures(rows, carry=("document",)))
    return measured.where("kept").select("document.*")


@frees_disk
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates."""
    kept = near_dups.near_duplicates(docs).where("kept").select("doc_id")
    with_id = docs.join(stored(kept.where("doc_id IS NOT NULL").distinct(), "kept-ids"), "doc_id", "left_semi")
    return with_id.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id IS NULL")).select(*docs.columns)


@frees_disk
def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target shares: a document stands once for every
    pass of the mix that takes it, with the words that the pass takes."""
    return mixing.mixed_documents(docs)


@frees_disk
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack(docs)


STAGES = [
    ("quality rules", keep_sound_texts),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``, each stage's result stored for the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
