"""Operators that place documents, pages and vectors: exact round trips and laws."""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import os
import re
import time
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm import archive, graph, mixing, training_order
from strata.llm.hilbert import hilbert_index
from strata.llm.neighbours import nearest_neighbours, usable_vectors
from strata.llm.packing import SEQUENCE, pack
from strata.llm.shards import shard_digest, write_shards


@pytest.fixture(scope="module")
def token_ids(odd_documents) -> dict[int, list[int]]:
    """Ids of each document by the published tokenizer, and the closing id."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return {r.doc_id: [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0] for r in odd_documents.collect()}


def test_hilbert_steps_reach_a_neighbour():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    order = np.argsort(hilbert_index(cells, 3))
    assert sorted(hilbert_index(cells, 3)) == list(range(512))
    assert (np.abs(np.diff(cells[order], axis=0)).sum(axis=1) == 1).all()


def test_packing_holds_every_id_once(odd_documents, token_ids):
    pieces, filled = defaultdict(list), defaultdict(int)
    for r in sorted(pack(odd_documents).collect(), key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
        pieces[r.doc_id].append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert {i: [x for _, ids in sorted(own) for x in ids] for i, own in pieces.items()} == token_ids
    assert [filled[i] for i in range(len(filled) - 1)] == [SEQUENCE] * (len(filled) - 1)


def test_training_order_reads_back_and_resumes(odd_documents, token_ids, tmp_dir):
    sequences = training_order.token_sequences(odd_documents, length=64)
    index = training_order.write_training_order(sequences, tmp_dir, key=3, record_bytes=128, shard_bytes=4096)
    back = {r.slot: r.ids for r in training_order.read_training_order(index, tmp_dir, record_bytes=128).collect()}
    rows = {r.slot: r for r in index.collect()}
    assert sorted(rows) == sorted(back) == list(range(len(rows)))
    assert sum(r.n_tokens for r in rows.values()) == sum(map(len, token_ids.values()))
    assert {i for r in rows.values() for i in r.doc_ids} == set(token_ids)
    first = len(rows) // 2
    later = training_order.read_training_order(index, tmp_dir, first, record_bytes=128).collect()
    assert {r.slot: r.ids for r in later} == {s: ids for s, ids in back.items() if s >= first}
    single = next(r for r in rows.values() if len(r.doc_ids) == 1 and r.n_tokens == 64)
    assert np.frombuffer(back[single.slot], "<u2").tolist() in [
        token_ids[single.doc_ids[0]][i:i + 64] for i in range(len(token_ids[single.doc_ids[0]]))]


def test_training_order_shuffles_half_at_a_time(spark, tmp_dir, monkeypatch):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
    shuffled = lambda: {f for d in folders for f in Path(d).rglob("shuffle_*.data")}
    parts, store = [], training_order.stored
    monkeypatch.setattr(training_order, "stored", lambda df, label: parts.append(store(df, label)) or parts[-1])
    sequences = spark.range(0, 1000, 1, 3).selectExpr("id", "CAST(lpad(id, 128, '0') AS BINARY) AS ids")
    before = shuffled()
    index = training_order.write_training_order(sequences, tmp_dir, record_bytes=128, shard_bytes=1280)
    assert [p.count() for p in parts] == [1000, 500, 500]
    assert {r.slot: r.id for r in index.collect()} == {
        r.slot: int(r.ids) for r in training_order.read_training_order(index, tmp_dir, record_bytes=128).collect()}
    wide = lambda: sum(f.stat().st_size for f in shuffled() - before if f.exists())
    end = time.time() + 20
    while wide() > 20_000 and time.time() < end:  # removed in the background
        time.sleep(0.2)
    assert wide() <= 20_000


@pytest.mark.parametrize("total", [1, 2, 3, 17, 1000, 1025])
def test_permutation(total):
    orders = [training_order.permuted(np.arange(total), total, key).tolist() for key in (0, 1, 0)]
    assert sorted(orders[0]) == sorted(orders[1]) == list(range(total))
    assert orders[0] == orders[2]
    assert total < 10 or orders[0] != orders[1]


def test_files_can_be_skipped_by_values_that_begin_alike(spark, tmp_dir):
    """Made-up sources whose names differ only at their ends, or not at their beginnings."""
    names = ["common_crawl_2023", "common_crawl_2024", "common_crawl_2025", "wiki"]
    docs = spark.createDataFrame([(i, f"text {i}", names[i % 4], i * 37 % 400) for i in range(400)],
                                 "doc_id long, text string, source string, n_chars int")
    rows = write_shards(docs, tmp_dir, ["source", "n_chars"]).collect()
    for column, value in [("source", n) for n in names]:
        assert len({r.shard for r in rows if r[column] == value}) <= 6
    assert len({r.shard for r in rows if r.n_chars < 100}) <= 8


def test_shards_are_even_and_gapless(odd_documents, tmp_dir):
    docs = odd_documents.union(odd_documents.where("doc_id < 20"))  # repeated rows
    rows = shard_digest(write_shards(docs, tmp_dir, ["lang", "source", "n_chars"])).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(slots) == list(range(16))
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = sorted((r.doc_id, zlib.crc32((r.text or "").encode()), len((r.text or "").encode()) + 1) for r in docs.collect())
    assert sorted((r.doc_id, r.text_crc32, r["size"]) for r in rows) == texts


def test_pages_survive_the_archive(spark, tmp_dir):
    """Made-up pages, some with equal, empty or missing contents."""
    htmls = ["<p>one</p>", "", None, "<p>one</p>", "é" * 5000, "a\r\n\r\nb", "<p>one</p>", "\r\n"]
    pages = spark.createDataFrame([(i, None if i == 1 else f"http://x.test/{i} é\n", h) for i, h in enumerate(htmls)],
                                  "page_id long, url string, html string")
    rows = {r.page_id: r for r in archive.read_archives(archive.write_archives(pages, tmp_dir), tmp_dir).collect()}
    assert len(rows) == len(htmls)
    for i, html in enumerate(htmls):
        payload, r = (html or "").encode(), rows[i]
        last = max(k for k, other in enumerate(htmls) if (other or "") == (html or ""))
        assert r.problem is None
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", last))
        assert r.payload == (payload if i == last else None)


def test_damaged_records_are_reported():
    good = archive.record(5, "http://x.test", b"<p>text</p>", None, "2024-01-01T00:00:00Z")
    assert archive.parsed(good)["problem"] is None
    assert "length" in archive.parsed(good.replace(b"text", b"longer text"))["problem"]
    assert "payload" in archive.parsed(good.replace(b"text", b"tent"))["problem"]
    assert archive.parsed(good.replace(b"WARC-Date", b"X-Date"))["problem"] == "no warc-date"
    assert archive.parsed(b"junk")["problem"] == "no WARC header"
    with pytest.raises(ValueError, match="ends inside"):
        list(archive.frames(io.BytesIO(archive.zstandard.ZstdCompressor().compress(good)[:-8])))


def test_mix_meets_the_targets(odd_documents):
    rows = mixing.words_taken(*mixing.mix_sources(odd_documents)).collect()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in odd_documents.collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    assert all(r.taken <= 2 * r["size"] for r in rows)
    taken = defaultdict(int)
    for r in rows:
        taken[r.target, r.source_size] += r.taken
    assert all(abs(own - target) < 1 for (target, _), own in taken.items())
    assert sum(target for target, _ in taken) == pytest.approx(1.5 * sum(sizes.values()))
    again = mixing.words_taken(*mixing.mix_sources(odd_documents)).collect()
    assert {r.doc_id: r.taken for r in again} == {r.doc_id: r.taken for r in rows}


def test_targets_share_the_excess():
    assert mixing.source_targets([("a", 100), ("b", 100), ("c", 100)]) == [200.0, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert mixing.source_targets([]) == []
    assert mixing.source_targets([("a", 0), (None, 10)]) == [0.0, 15.0]


def test_mixed_documents_keep_their_columns_and_words(odd_documents):
    mixed = mixing.mixed_documents(odd_documents)
    assert mixed.columns == odd_documents.columns
    words = sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in mixed.collect())
    taken = sum(r.taken for r in mixing.words_taken(*mixing.mix_sources(odd_documents)).collect())
    assert words == taken


def test_neighbours_match_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(600, 8)).astype(np.float32)
    vectors[100:130] = vectors[100]  # equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8), (904, [1.0]), (None, [1.0] * 8), (905, [])]
    table = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = defaultdict(list)
    for r in nearest_neighbours(table, table.where("vec_id % 10 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    wide, hits = vectors.astype(float), 0
    assert sorted(found) == list(range(0, 600, 10))
    for query, own in found.items():
        scores = wide @ wide[query]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != query][:20]
        assert [s for _, s in own] == pytest.approx([scores[i] for i, _ in own])
        hits += len({i for i, _ in own} & set(best))
    assert hits >= 0.95 * 20 * len(found)


def test_few_vectors_are_all_found(spark):
    table = usable_vectors(spark.createDataFrame([(i, [1.0, float(i)]) for i in range(7)], "vec_id long, embedding array<double>"))
    assert nearest_neighbours(table, table, 20).count() == 7 * 6
    assert usable_vectors(table.toDF("vec_id", "embedding").where("false")).count() == 0


@pytest.mark.parametrize("n", [1, 2, 40, 700])
def test_graph_reaches_every_node_it_should(n):
    vectors = np.random.default_rng(n).normal(size=(n, 6)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    found = graph.nearest(graph.build(vectors), vectors, vectors, 5)
    assert (found[:, 0] == np.arange(n)).mean() > 0.98
    assert ((found >= 0).sum(axis=1) == min(5, n)).all()


def test_no_documents(no_documents, spark, tmp_dir):
    assert pack(no_documents).count() == 0
    assert mixing.words_taken(*mixing.mix_sources(no_documents)).count() == 0
    assert mixing.mixed_documents(no_documents).count() == 0
    assert write_shards(no_documents, f"{tmp_dir}/s", ["lang", "n_chars"]).count() == 0
    order = training_order.write_training_order(training_order.token_sequences(no_documents), f"{tmp_dir}/o")
    assert training_order.read_training_order(order, f"{tmp_dir}/o").count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert archive.read_archives(archive.write_archives(pages, f"{tmp_dir}/a"), f"{tmp_dir}/a").count() == 0
    table = usable_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert nearest_neighbours(table, table).count() == 0


def test_shards_keep_columns_of_any_name(odd_documents, tmp_dir):
    names = ["_id", "_pos", "_run", "_curve", "_rank", "curve", "document"]
    docs = odd_documents.select("*", *[F.col("doc_id").alias(n) for n in names])
    rows = write_shards(docs, tmp_dir, ["lang"])
    assert rows.columns == [*docs.columns, "slot", "shard"]
    assert sorted(map(repr, rows.drop("slot", "shard").collect())) == sorted(map(repr, docs.collect()))
