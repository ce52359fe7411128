"""Web archives (WARC) compressed record by record with a shared dictionary.

Every task writes one archive.  It trains a Zstandard dictionary on the first
records it gets, stores it in a skippable frame at the start of the file, and
compresses each record as a frame of its own, so that single records can be
read.  Files are written under a temporary name and renamed when complete: a task
that runs again leaves the same archive.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.session import fresh_dir
from tarmac.sources.tables import read_table

#: First bytes of the skippable frame that holds a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 32_768
#: Bytes of records that a dictionary is trained on.
SAMPLE_BYTES = 1_500_000
#: Payloads below this size are never replaced by a reference.
LEAST_SHARED_BYTES = 1000

_URN = "urn:record:"


def with_references(records: DataFrame) -> DataFrame:
    """Add ``digest``, ``bytes`` and ``refers_to`` to ``record_id, url, payload``.

    Of records with equal payloads of at least ``LEAST_SHARED_BYTES``, the one with the
    largest id keeps its payload and the others refer to it.  A NULL payload is empty.
    Records that share an id are told apart by their payloads."""
    sized = records.withColumn("payload", F.coalesce(F.col("payload").cast("binary"),
                                                     F.lit(b""))) \
        .withColumn("digest", F.sha1("payload")) \
        .withColumn("bytes", F.octet_length("payload").cast("long"))
    large = sized.where(F.col("bytes") >= LEAST_SHARED_BYTES).select("record_id", "digest", "bytes")
    kept = large.groupBy("digest", "bytes").agg(F.max("record_id").alias("refers_to"),
                                                F.min("record_id").alias("_least")) \
        .where("_least < refers_to").drop("_least")
    repeats = large.join(kept, ["digest", "bytes"]).where("record_id < refers_to") \
        .select("record_id", "digest", "refers_to").distinct()
    return sized.join(repeats, ["record_id", "digest"], "left")


def _record(record_id: int | None, url: str | None, payload: bytes, digest: str, size: int,
            refers_to: int | None, written: str) -> bytes:
    """One WARC record: an HTTP response, or a revisit with the response's header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_URN}{'' if record_id is None else record_id}>",
        f"WARC-Date: {written}",
        "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$%&'()*+,/:;=?@[]~"))
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <{_URN}{refers_to}>", "WARC-Profile: http://netpreserve.org/"
                  "warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary for records like these; None if there are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records)
    except zstandard.ZstdError:
        return None


def _write(records: Iterator[bytes], file) -> int:
    """Write an archive and return how many records it has."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = _dictionary(sample)
    if dictionary:
        data = dictionary.as_bytes()
        file.write(struct.pack("<II", DICTIONARY_MAGIC, len(data)) + data)
    compressor = zstandard.ZstdCompressor(dict_data=dictionary)
    count = 0
    for count, record in enumerate(chain(sample, records), 1):
        file.write(compressor.compress(record))
    return count


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write ``record_id, url, payload`` as archives into ``folder``, which all executors share.

    Returns ``path, records``, one row per archive, read from a table in ``folder``.
    Without records there are no archives."""
    written = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (_record(*(value.as_py() for value in row), written)
                for batch in batches for row in zip(*batch.columns))
        first = next(rows, None)
        if first is None:
            return
        task = TaskContext.get()
        store, top = fs.FileSystem.from_uri(folder)
        name = f"part-{task.partitionId():05d}.warc.zst"
        draft = f"{top}/.{name}-{task.taskAttemptId()}"
        with store.open_output_stream(draft, compression=None) as file:
            count = _write(chain([first], rows), file)
        store.move(draft, f"{top}/{name}")
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    spark = records.sparkSession
    index = f"{folder}/index"
    ordered = with_references(records.select("record_id", "url", "payload")).select(
        "record_id", "url", "payload", "digest", "bytes", "refers_to") \
        .sortWithinPartitions("record_id", "digest")
    store, top = fs.FileSystem.from_uri(folder)
    store.create_dir(top)
    ordered.mapInArrow(write, "path string, records long").write.parquet(index)
    return spark.read.schema("path string, records long").parquet(index)


def _headers(file) -> dict[str, str]:
    """Header fields up to the next empty line, names in lower case."""
    lines = iter(lambda: file.readline().rstrip(b"\r\n"), b"")
    fields = (line.decode().partition(":") for line in lines)
    return {name.lower(): value.strip() for name, _, value in fields}


def _number(urn: str | None) -> int | None:
    digits = (urn or "").strip("<>").removeprefix(_URN)
    return int(digits) if digits else None


def read_records(file) -> Iterator[dict]:
    """The records of an open archive; the payload of a revisit is None."""
    head = file.read(8)
    dictionary = None
    if len(head) == 8 and struct.unpack("<II", head)[0] == DICTIONARY_MAGIC:
        dictionary = zstandard.ZstdCompressionDict(file.read(struct.unpack("<II", head)[1]))
    else:
        file.seek(0)
    frames = zstandard.ZstdDecompressor(dict_data=dictionary) \
        .stream_reader(file, read_across_frames=True)
    stream = io.BufferedReader(frames, 1 << 17)
    while stream.readline():
        fields = _headers(stream)
        block = io.BytesIO(stream.read(int(fields["content-length"])))
        stream.read(4)
        size = int(_headers(block)["content-length"])
        revisit = fields["warc-type"] == "revisit"
        payload = None if revisit else block.read()
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        if not revisit and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
            raise ValueError(f"damaged payload in record {fields['warc-record-id']}")
        yield {"record_id": _number(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
               "record_type": fields["warc-type"], "payload": payload, "payload_bytes": size,
               "payload_digest": digest, "refers_to": _number(fields.get("warc-refers-to"))}


_RECORD = pa.schema([
    ("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("refers_to", pa.int64())])


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in column ``path``; every payload is checked
    against its digest.  ``payloads=False`` leaves column ``payload`` NULL."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in chain.from_iterable(batch.column("path").to_pylist() for batch in batches):
            store, name = fs.FileSystem.from_uri(path)
            with store.open_input_file(name) as file:
                held, size = [], 0
                for record in read_records(file):
                    size += len(record["payload"] or b"")
                    held.append(record if payloads else record | {"payload": None})
                    if size > 4_000_000 or len(held) == 5000:
                        yield pa.RecordBatch.from_pylist(held, _RECORD)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, _RECORD)

    paths = archives.select("path")
    return paths.repartition(max(1, paths.count())).mapInArrow(
        read, "record_id long, url string, record_type string, payload binary, "
              "payload_bytes long, payload_digest string, refers_to long")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload"))
    archives = write_archives(pages, fresh_dir(spark, "archives"))
    return read_archives(archives, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        "refers_to")
