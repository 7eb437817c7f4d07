"""Web archives in WARC format, compressed record by record with Zstandard.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record, so that any record can be read alone. A page
whose payload another page also has is written as a revisit that refers to it.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import storage, stored

SKIPPABLE = 0x184D2A5D  # magic number of the frame that carries the dictionary
DICTIONARY_BYTES = 32 << 10
SAMPLE_RECORDS = 200  # the first records of an archive, from which its dictionary is trained
READ_BYTES = 1 << 20
PAGE = "urn:page:"
ARCHIVES = "archive string, records bigint"
RECORDS = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                     ("payload", pa.binary()), ("problem", pa.string())])


def digest_of(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page's response, or a revisit without the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Date", date),
               ("WARC-Record-ID", f"<{PAGE}{'' if page_id is None else page_id}>"),
               ("WARC-Target-URI", quote(url or "", safe=":/?#[]@!$&'()*+,;=%~")),
               ("WARC-Payload-Digest", f"sha1:{digest_of(payload)}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if refers_to is not None:
        headers += [("WARC-Refers-To", f"<{PAGE}{refers_to}>"),
                    ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parsed(data: bytes) -> dict:
    """The fields of one record; ``problem`` says what is wrong with it, if anything."""
    out = dict.fromkeys(RECORDS.names)
    head, gap, block = data.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
    if not gap or not lines[0].startswith("WARC/1."):
        return out | {"problem": "no WARC header"}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if not fields.get(k)]
    if missing:
        return out | {"problem": f"no {', '.join(missing)}"}
    number = lambda key: int(v) if (v := fields.get(key, "").strip("<>").removeprefix(PAGE)).isdigit() or v[1:].isdigit() else None
    out |= {"page_id": number("warc-record-id"), "refers_to": number("warc-refers-to"),
            "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:")}
    if fields["content-length"] != str(len(block) - 4) or not block.endswith(b"\r\n\r\n"):
        return out | {"problem": "the length differs from its header"}
    http, _, payload = block[:-4].partition(b"\r\n\r\n")
    sizes = [v for k, _, v in (line.partition(b":") for line in http.split(b"\r\n")) if k.lower() == b"content-length"]
    out["payload_bytes"] = int(sizes[0]) if sizes else len(payload)
    if fields["warc-type"] == "response":
        out["payload"] = payload
        if out["payload_bytes"] != len(payload) or digest_of(payload) != out["payload_digest"]:
            out["problem"] = "the payload differs from its header"
    return out


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:  # too little to train on: the sample itself serves
        return zstandard.ZstdCompressionDict(b"".join(sample)[:DICTIONARY_BYTES], zstandard.DICT_TYPE_RAWCONTENT)


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                   revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record per page into archives under ``path``, one archive per task.

    Of pages with equal payloads of at least ``revisit_bytes``, the one with the
    largest id is written in full and the others refer to it. A NULL payload is
    empty; a page without an id is written in full. Returns the archives'
    names and record counts.
    """
    own = pages.select(F.col(f"`{page_id}`").cast("long").alias("page_id"), F.col(f"`{url}`").alias("url"),
                       F.encode(F.coalesce(F.col(f"`{html}`"), F.lit("")), "UTF-8").alias("payload"))
    own = own.withColumn("sha", F.sha1("payload"))
    latest = stored(own.where(F.length("payload") >= revisit_bytes).groupBy("sha")
                    .agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n"), "warc-latest")
    linked = own.join(latest, "sha", "left").select(
        "page_id", "url", "payload", F.expr("IF(latest != page_id, latest, NULL)").alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import uuid

        store, folder = storage(path)
        store.create_dir(folder, recursive=True)
        name, count, sample, out = f"{uuid.uuid4().hex}.warc.zst", 0, [], None

        def begin() -> zstandard.ZstdCompressor:
            trained = _dictionary(sample)
            out.write(struct.pack("<II", SKIPPABLE, len(trained.as_bytes())) + trained.as_bytes())
            return zstandard.ZstdCompressor(level=3, dict_data=trained, write_checksum=True)

        compressor = None
        for batch in batches:
            for row in batch.to_pylist():
                out = out or store.open_output_stream(f"{folder}/.{name}")
                data = record(row["page_id"], row["url"], row["payload"], row["refers_to"], date)
                count += 1
                if compressor:
                    out.write(compressor.compress(data))
                    continue
                sample.append(data)
                if len(sample) == SAMPLE_RECORDS:
                    compressor = begin()
                    out.write(b"".join(map(compressor.compress, sample)))
        if out:
            if not compressor:
                compressor = begin()
                out.write(b"".join(map(compressor.compress, sample)))
            out.close()
            store.move(f"{folder}/.{name}", f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"archive": [name], "records": [count]})

    return stored(linked.mapInArrow(write, ARCHIVES), "warc-archives")


def frames(stream) -> Iterator[bytes]:
    """The decompressed records of an archive, read in blocks. The dictionary of a
    leading skippable frame is loaded; later skippable frames are passed over."""
    decompressor, data, first = zstandard.ZstdDecompressor(), b"", True
    while True:
        while len(data) < 8 and (more := stream.read(READ_BYTES)):
            data += more
        if not data:
            return
        magic, size = struct.unpack("<II", data[:8].ljust(8, b"\0"))
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            while len(data) < 8 + size:
                if not (more := stream.read(max(READ_BYTES, 8 + size - len(data)))):
                    raise ValueError("the archive ends inside a skippable frame")
                data += more
            if first and magic == SKIPPABLE:
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
            data, first = data[8 + size:], False
            continue
        first, frame, out = False, decompressor.decompressobj(), []
        while True:
            out.append(frame.decompress(data))
            if frame.eof:
                data = frame.unused_data
                break
            if not (data := stream.read(READ_BYTES)):
                raise ValueError("the archive ends inside a record")
        yield b"".join(out)


def read_archives(archives: DataFrame, path: str) -> DataFrame:
    """One row per record of the named archives: page, type, payload (NULL for a
    revisit), its size and digest, and ``problem`` if a header or length is wrong."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = storage(path)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with store.open_input_stream(f"{folder}/{name}") as stream:
                    rows, held = [], 0
                    for data in frames(stream):
                        rows.append(parsed(data))
                        held += len(data)
                        if held > 8 * READ_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, RECORDS)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, RECORDS)

    n = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return archives.select("archive").repartition(n).mapInArrow(
        read, "page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
              "payload_digest string, payload binary, problem string")
