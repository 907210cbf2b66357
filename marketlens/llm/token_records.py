"""Token ids of a corpus as length-delimited binary records with checksums and a separate offset index.

Record layout, all numbers little-endian::

    uint64 length of the body | uint32 masked CRC-32 of these 8 bytes | body | uint32 masked CRC-32 of the body

    body: int32 length of the key, -1 for none | key in UTF-8 | uint8 bytes per id, 2 or 4 | ids

The mask is the usual rotation by 15 bits plus a constant, which keeps checksums of data that hold
checksums apart. The index is a Parquet table with one row per record (key, file, offset, bytes,
tokens, file order), enough to read records in any order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.arrow_text import byte_slices
from marketlens.llm.record_files import as_uri, open_at_random, open_existing, open_new
from marketlens.llm.token_counts import encode_pieces, read_tokenizer, split_pieces

MASK_DELTA = 0xA282EAD8
#: A file is closed once it holds so many bytes.
FILE_BYTES = 256 << 20


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK_DELTA) & 0xFFFFFFFF


def frame(key: str | None, ids: np.ndarray, width: int) -> bytes:
    name = b"" if key is None else key.encode()
    body = struct.pack("<i", -1 if key is None else len(name)) + name + bytes([width]) + ids.astype(f"<u{width}").tobytes()
    head = struct.pack("<Q", len(body))
    return b"".join([head, struct.pack("<I", masked(head)), body, struct.pack("<I", masked(body))])


def unframe(stream) -> tuple[str | None, np.ndarray] | None:
    """Read one record from a stream; None at its end. A damaged record raises an error."""
    head = stream.read(12)
    if not head:
        return None
    if len(head) < 12 or struct.unpack("<I", head[8:])[0] != masked(head[:8]):
        raise ValueError("damaged record length")
    body = stream.read(struct.unpack("<Q", head[:8])[0])
    if stream.read(4) != struct.pack("<I", masked(body)):
        raise ValueError("damaged record body")
    (size,) = struct.unpack_from("<i", body)
    at = 4 + max(size, 0)
    return None if size < 0 else body[4:at].decode(), np.frombuffer(body, f"<u{body[at]}", offset=at + 1)


def _ids(ids: bytes) -> bytes:
    return ids


def encode_texts(spec: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in one array, and where each text's ids start."""
    words = split_pieces(spec, texts)
    pieces = encode_pieces(spec, words.distinct.to_pylist(), _ids)
    sizes = np.array([len(p) // 4 for p in pieces], np.int64)
    pool, first = np.frombuffer(b"".join(pieces), np.uint32), np.cumsum(sizes) - sizes
    each = sizes[words.codes] if len(sizes) else sizes
    ends = np.cumsum(each)
    ids = pool[np.repeat((first[words.codes] if len(sizes) else first) - (ends - each), each) + np.arange(each.sum())]
    return ids, np.concatenate([[0], ends])[words.starts]


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, append ``end_id`` and write the records in ascending order of ``id_col``.

    Files go below ``folder``/records, the index to ``folder``/index; the index is returned. A null
    or empty text is a record with the end id alone. Rows with equal ids are all written, next to
    each other; rows without an id come first. Other columns are ignored.
    """
    spec, target, vocabulary = read_tokenizer(tokenizer_path), f"{as_uri(folder)}/records", 0
    from tokenizers import Tokenizer

    vocabulary = max(Tokenizer.from_str(spec).get_vocab_size(with_added_tokens=True), end_id + 1)
    width = 2 if vocabulary <= 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, uri, out, at = TaskContext.get().partitionId(), 0, "", None, 0
        for batch in batches:
            for run in byte_slices(batch.column(1)):
                keys, texts = (batch.column(i).slice(run.start, run.stop - run.start) for i in (0, 1))
                ids, starts = encode_texts(spec, texts)
                rows = []
                for key, a, b in zip(keys.to_pylist(), starts[:-1], starts[1:]):
                    if out is None or at >= FILE_BYTES:
                        if out:
                            out.close()
                        number, at = number + bool(out), 0
                        uri, out = open_new(target, ".records")
                    record = frame(key, np.append(ids[a:b], np.uint32(end_id)), width)
                    out.write(record)
                    rows.append((key, uri, part, number, at, len(record), int(b - a) + 1))
                    at += len(record)
                names = ["key", "file", "part", "number", "offset", "bytes", "n_tokens"]
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=schema)
        if out:
            out.close()

    schema = pa.schema([("key", pa.string()), ("file", pa.string()), ("part", pa.int32()), ("number", pa.int32()), ("offset", pa.int64()), ("bytes", pa.int64()), ("n_tokens", pa.int64())])
    ordered = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).repartitionByRange("id").sortWithinPartitions("id")
    index = ordered.select(F.col("id").cast("string"), "text").mapInArrow(
        write, "key string, file string, part int, number int, offset long, bytes long, n_tokens long"
    )
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_token_records(spark: SparkSession, folder: str, with_ids: bool = True) -> DataFrame:
    """Read all records back in file order: key, start, n_tokens, ids_crc32 and, if asked for, the ids.

    ``start`` counts the ids of all records before; ``ids_crc32`` is taken over the ids as
    little-endian 32-bit numbers. Checksums are verified.
    """
    index = spark.read.parquet(f"{folder}/index")
    # One row per file; only these few numbers meet in one task.
    files = index.groupBy("file", "part", "number").agg(F.sum("n_tokens").alias("tokens"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("base"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, start in ((r["file"], r["base"]) for b in batches for r in b.to_pylist()):
            rows, held = [], 0
            with open_existing(uri) as stream:
                while (record := unframe(stream)) is not None:
                    key, ids = record
                    row = {"key": key, "start": start, "n_tokens": len(ids), "ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}
                    rows.append(row | ({"ids": ids.astype(np.int32)} if with_ids else {}))
                    start += len(ids)
                    held += len(ids) * with_ids
                    if len(rows) >= 10_000 or held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("key", pa.string()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * with_ids)
    columns = "key string, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, columns)


def read_one(file: str, offset: int) -> tuple[str | None, np.ndarray]:
    """One record by its place in the index, for reads in shuffled order."""
    with open_at_random(file) as f:
        f.seek(offset)
        return unframe(f)
