"""Web archives written and read as a table of chunks.

A record's payload travels as rows (record, chunk number, data), so neither writing nor reading
holds a whole payload in one buffer of its own. The reader carries a running SHA-1 from chunk to
chunk: a record's last chunk has the digest of the full payload. Payloads that repeat are written
once; the other records revisit it.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.record_files import as_uri, open_existing, open_new

CHUNK_BYTES = 1 << 20
#: A new archive is begun once one holds so many compressed bytes.
ARCHIVE_BYTES = 256 << 20
#: Smaller payloads are written again each time.
REVISIT_BYTES = 1_000
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_chunks(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Cut each row's payload into chunks: record_id, url, payload_bytes, sha1, refers_to, chunk_no, last, data.

    Of rows with equal payloads of at least REVISIT_BYTES, the one with the largest id keeps it;
    the others get its id in ``refers_to`` and a single empty chunk. A null payload is empty. Rows
    without an id never are what others refer to.
    """
    page = pages.select(
        pages[id_col].alias("record_id"), pages[url_col].cast("string").alias("url"),
        F.encode(F.coalesce(pages[payload_col], F.lit("")), "UTF-8").alias("payload"),
    ).withColumns({"payload_bytes": F.octet_length("payload").cast("long"), "sha1": F.sha1("payload")})
    # One row per repeated payload, combined before the shuffle; a very frequent one is split by the join.
    firsts = page.filter(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("sha1", "payload_bytes").agg(
        F.max("record_id").alias("first"), F.count("*").alias("n")
    ).filter("n > 1").drop("n")
    known = page.join(firsts, ["sha1", "payload_bytes"], "left").withColumn(
        "refers_to", F.when(~F.col("record_id").eqNullSafe(F.col("first")), F.col("first"))
    )
    data = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    last = F.when(F.col("refers_to").isNull(), F.greatest(F.ceil(F.col("payload_bytes") / chunk_bytes) - 1, F.lit(0))).otherwise(0).cast("int")
    return known.withColumns({"data": data, "last_no": last}).select(
        "record_id", "url", "payload_bytes", "sha1", "refers_to",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("last_no")), lambda i: F.struct(
            i.alias("chunk_no"), (i == F.col("last_no")).alias("last"),
            F.substring(F.col("data"), i * chunk_bytes + 1, F.lit(chunk_bytes)).alias("data"),
        ))).alias("chunk"),
    ).select("record_id", "url", "payload_bytes", "sha1", "refers_to", "chunk.*")


def _record_head(row: dict) -> bytes:
    """The WARC header and the HTTP header kept with the record, also by a revisit."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["refers_to"] is not None
    url = "".join(c for c in row["url"] or "" if c not in "\r\n")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if row['record_id'] is None else row['record_id']}>",
        f"WARC-Target-URI: {url}",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row['sha1'])).decode()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(http) + (0 if revisit else row['payload_bytes'])}",
    ]
    if revisit:
        lines[2:2] = [f"WARC-Refers-To: <urn:page:{row['refers_to']}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + http


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write the records of ``payload_chunks`` to gzip archives below ``folder``; returns the table of archives.

    The chunks of a record must follow each other in order, as ``payload_chunks`` makes them.
    """
    target = f"{as_uri(folder)}/archives"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, uri, size, records, packer = None, "", 0, 0, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(j)[i] for j, name in enumerate(batch.schema.names)}
                if row["chunk_no"].as_py() == 0:
                    if out is None or size >= ARCHIVE_BYTES:
                        if out:
                            out.close()
                            yield pa.RecordBatch.from_pydict({"archive": [uri], "records": [records]})
                        uri, out = open_new(target, ".warc.gz")
                        size = records = 0
                    packer = zlib.compressobj(1, zlib.DEFLATED, 31)
                    size += out.write(packer.compress(_record_head({k: v.as_py() for k, v in row.items() if k != "data"}))) or 0
                size += out.write(packer.compress(row["data"].as_buffer())) or 0
                if row["last"].as_py():
                    size += out.write(packer.compress(b"\r\n\r\n") + packer.flush()) or 0
                    records += 1
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"archive": [uri], "records": [records]})

    chunks.mapInArrow(write, "archive string, records long").write.parquet(f"{folder}/list")
    return chunks.sparkSession.read.parquet(f"{folder}/list")


class _Unpacked:
    """A stream of concatenated gzip members, read by line or by bounded pieces."""

    def __init__(self, stream) -> None:
        self.stream, self.unpacker, self.rest, self.held = stream, zlib.decompressobj(31), b"", b""

    def _more(self) -> bool:
        while True:
            if self.unpacker.eof:
                self.rest, self.unpacker = self.unpacker.unused_data + self.rest, zlib.decompressobj(31)
            data = self.rest or self.stream.read(1 << 18)
            if not data:
                return False
            made = self.unpacker.decompress(data, 1 << 20)
            self.rest = self.unpacker.unconsumed_tail
            if made:
                self.held += made
                return True

    def line(self) -> bytes:
        while b"\r\n" not in self.held:
            if not self._more():
                line, self.held = self.held, b""
                return line
        line, _, self.held = self.held.partition(b"\r\n")
        return line

    def up_to(self, n: int) -> bytes:
        """Exactly n bytes."""
        while len(self.held) < n:
            if not self._more():
                raise ValueError("an archive ends inside a record")
        data, self.held = self.held[:n], self.held[n:]
        return data


def _headers(source: _Unpacked) -> dict[str, str]:
    found = {}
    while line := source.line():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _records(stream, chunk_bytes: int) -> Iterator[dict]:
    source = _Unpacked(stream)
    while version := source.line():
        if not version.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        warc = _headers(source)
        name = lambda key: warc.get(key, "").removeprefix("<urn:page:").removesuffix(">") or None
        source.line()  # the HTTP status
        http = _headers(source)
        stated = base64.b32decode(warc["warc-payload-digest"].removeprefix("sha1:")).hex()
        row = {
            "record_id": name("warc-record-id"), "record_type": warc["warc-type"], "refers_to": name("warc-refers-to"),
            "url": warc["warc-target-uri"], "payload_bytes": int(http["content-length"]),
        }
        left, digest, number = row["payload_bytes"] if row["record_type"] == "response" else 0, hashlib.sha1(), 0
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "last": True, "sha1_so_far": stated, "data": b""}
        else:
            while number == 0 or left:
                data = source.up_to(min(left, chunk_bytes))
                digest.update(data)
                left -= len(data)
                yield row | {"chunk_no": number, "last": not left, "sha1_so_far": digest.hexdigest(), "data": data}
                number += 1
            if digest.hexdigest() != stated:
                raise ValueError(f"damaged payload of record {row['record_id']}")
        source.up_to(4)


READ_COLUMNS = (
    "record_id string, record_type string, refers_to string, url string, payload_bytes long, "
    "chunk_no int, last boolean, sha1_so_far string"
)


def read_archives(spark: SparkSession, folder: str, with_data: bool = True, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read archives back as chunk rows; ``sha1_so_far`` covers the payload up to the chunk's end.

    Without ``with_data`` only each record's last row is returned, without its bytes. A revisit has
    one row, with the length and digest of the payload it refers to.
    """
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
        ("payload_bytes", pa.int64()), ("chunk_no", pa.int32()), ("last", pa.bool_()), ("sha1_so_far", pa.string()),
    ] + [("data", pa.binary())] * with_data)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (u for b in batches for u in b.column(0).to_pylist()):
            rows, held = [], 0
            with open_existing(uri) as stream:
                for row in _records(stream, chunk_bytes):
                    if with_data or row["last"]:
                        rows.append(row)
                        held += len(row["data"]) * with_data + 200
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    archives = spark.read.parquet(f"{folder}/list").select("archive")
    return archives.repartition(spark.sparkContext.defaultParallelism * 4, "archive").mapInArrow(
        read, READ_COLUMNS + ", data binary" * with_data
    )
