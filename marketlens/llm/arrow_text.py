"""Vectorised text handling inside Arrow batches: byte-wise character maps, words and their codes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Upper-case A-Z to lower case; every other byte stays, so UTF-8 text stays valid.
LOWER_ASCII = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Bytes of text worked on at a time, whatever the size of Spark's batches.
SLICE_BYTES = 8 << 20


def translate(texts: pa.Array, table: bytes) -> pa.Array:
    """Map each byte of every text through ``table``, which must leave bytes above 127 as they are; null becomes empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return texts
    data = bytes(memoryview(texts.buffers()[2])[offsets[0] : offsets[-1]]).translate(table)
    return pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))


class Words:
    """The whitespace-separated words of a batch of texts, coded by a dictionary of the distinct ones.

    ``codes`` has one entry per word in reading order, ``starts[i]:starts[i + 1]`` are those of text i.
    Whitespace is the ASCII kind (space and U+0009 to U+000D); a null text has no words.
    """

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        parts = pc.ascii_split_whitespace(trimmed)
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        blank = pc.equal(pc.binary_length(trimmed), 0).to_numpy(zero_copy_only=False)
        flat = parts.flatten()
        if blank.any():
            flat = flat.filter(pc.greater(pc.binary_length(flat), 0))
            counts[blank] = 0
        coded = flat.dictionary_encode()
        self.codes = coded.indices.to_numpy(zero_copy_only=False)
        self.distinct = coded.dictionary
        self.counts = counts
        self.starts = np.concatenate([[0], np.cumsum(counts)])


def sums_by_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's stretch ``starts[i]:starts[i + 1]``, 0 for an empty one."""
    running = np.concatenate([[0], np.cumsum(values)])
    return running[starts[1:]] - running[starts[:-1]]


def byte_slices(texts: pa.Array) -> Iterator[slice]:
    """Runs of rows of about SLICE_BYTES; a longer text is a run of its own or ends one."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES)) + 1
    if len(texts):
        yield from (slice(a, b) for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(texts)]))


def add_columns(
    df: DataFrame,
    text_col: str,
    outputs: str,
    compute: Callable[[pa.Array], dict[str, object]],
    carry: list[str] | None = None,
) -> DataFrame:
    """Run ``compute`` on the texts of each Arrow batch, in bounded slices, and return its columns beside the carried ones.

    ``outputs`` is the schema of the new columns; ``carry`` names the input columns to keep (all by
    default). An input column with the name of a new one is replaced.
    """
    new = T._parse_datatype_string(outputs)
    names = {f.name.lower() for f in new.fields}
    kept = [c for c in (df.columns if carry is None else carry) if c.lower() not in names]
    schema = T.StructType([df.schema[c] for c in kept] + new.fields)
    arrow = {f.name: f.type for f in _arrow_fields(new)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for part in byte_slices(whole.column(text_at)):
                batch = whole.slice(part.start, part.stop - part.start)
                made = compute(batch.column(text_at))
                columns = [batch.column(i) for i in range(len(kept))]
                columns += [x if isinstance(x := made[n], pa.Array) else pa.array(x, arrow[n]) for n in arrow]
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *arrow])
        pa.default_memory_pool().release_unused()  # the worker may idle beside other work for long

    sent = [df[c] for c in kept]
    if text_col in kept:
        text_at = kept.index(text_col)
    else:
        text_at = len(kept)
        sent.append(df[text_col].alias("__text"))
    return df.select(*sent).mapInArrow(run, schema)


def _arrow_fields(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
