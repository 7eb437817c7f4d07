"""The corpus operators over a folder of tables, one function each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import archive, lattice, licenses, mixing, near_dups, neighbours, packing, repetition, shards, simhash, training_order
from strata.llm.shared import stored
from strata.session import workspace


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token sequences on disk in training order: each
    sequence's slot and place, its documents, and the CRC-32 of the ids read back."""
    path = workspace(spark, "training-order")
    sequences = training_order.token_sequences(_documents(spark, tables_dir))
    index = training_order.write_training_order(sequences, path)
    back = training_order.read_training_order(index, path).select("slot", F.crc32("ids").alias("ids_crc32"))
    return index.join(back, "slot")


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 equal shards along a curve through language, source and length."""
    docs = _documents(spark, tables_dir)
    return shards.shard_digest(shards.write_shards(docs, workspace(spark, "shards"), ["lang", "source", "n_chars"]))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one."""
    vectors = stored(neighbours.usable_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet")), "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices in every document."""
    return licenses.license_scan(_documents(spark, tables_dir)).drop("notices")


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of every document under a word and a subword lattice model."""
    return lattice.lattice_scores(_documents(spark, tables_dir))


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is kept."""
    return repetition.with_verdict(repetition.repetition_measures(_documents(spark, tables_dir)))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to compressed web archives and read back."""
    path = workspace(spark, "archives")
    written = archive.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path)
    return archive.read_archives(written, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "problem")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens along a curve of similarity."""
    return packing.with_checksum(packing.pack(_documents(spark, tables_dir)))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles."""
    return near_dups.near_duplicates(_documents(spark, tables_dir), shingle_words=3, percent=85)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources by weight takes from every document."""
    return mixing.words_taken(*mixing.mix_sources(_documents(spark, tables_dir)))


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most two bits."""
    return simhash.similar_fingerprints(_documents(spark, tables_dir))
