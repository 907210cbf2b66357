"""Exact token counts of whole texts by a tokenizer file, as lengths only.

Texts are cut at whitespace and after letters, where the tokenizer's own splitting never joins, so
the pieces can be encoded apart and their lengths added up. Each distinct piece of a batch is encoded once, in
calls of bounded size, and a bounded table of known pieces is kept from batch to batch.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from marketlens.llm.arrow_text import LOWER_ASCII, Words, add_columns, sums_by_text, translate

#: Bytes of text handed to the tokenizer in one call.
CALL_BYTES = 1 << 20
#: Distinct pieces remembered by a worker; further ones are encoded again when they come.
KNOWN_PIECES = 150_000
BORDER = "\x01"


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, to be sent to tasks.

    It must be one whose splitter keeps letters, other characters and whitespace apart.
    """
    with open(path, encoding="utf-8") as f:
        text = f.read()
    spec = json.loads(text)
    steps = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [spec.get("pre_tokenizer") or {}])
    patterns = [s["pattern"].get("Regex", "") for s in steps if s.get("type") == "Split" and s.get("invert")]
    if not any(r"[^\s" in p for p in patterns):
        raise ValueError(f"{path}: this tokenizer's tokens may cross whitespace")
    return text


@lru_cache(maxsize=2)
def _tokenizer(spec: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    made = Tokenizer.from_str(spec)
    made.no_truncation()
    made.no_padding()
    return made, {}


def split_pieces(spec: str, texts: pa.Array) -> Words:
    """The texts cut where no token crosses: at whitespace, and between a letter and a full stop or comma.

    If the tokenizer ignores case, so do the pieces, unless a text may hold a special token's name.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if '"Lowercase"' in spec[: spec.index('"model"')] and not pc.any(pc.match_substring(texts, "<|")).as_py():
        texts = translate(texts, LOWER_ASCII)
    return Words(pc.replace_substring_regex(texts, r"([A-Za-z])([.,])", r"\1 \2"))


def byte_balanced(pieces: list[str], limit: int = CALL_BYTES) -> Iterator[list[str]]:
    """Cut a list of pieces into runs of about ``limit`` characters; a longer piece is a run of its own."""
    run, size = [], 0
    for piece in pieces:
        if run and size + len(piece) > limit:
            yield run
            run, size = [], 0
        run.append(piece)
        size += len(piece)
    if run:
        yield run


def encode_pieces(spec: str, pieces: list[str], keep: Callable[[bytes], object]) -> list:
    """``keep(ids)`` of each piece, ids being 32-bit numbers, from the worker's table or the tokenizer.

    Many pieces go to the tokenizer as one text with a control character between; its token shows
    where a piece ends, since no other text makes it.
    """
    tokenizer, known = _tokenizer(spec)
    made = known.setdefault(keep, {})
    found = [made.get(p) for p in pieces]
    missing = [i for i, x in enumerate(found) if x is None]
    (border,) = tokenizer.encode(BORDER, add_special_tokens=False).ids
    odd = [i for i in missing if BORDER in pieces[i]]
    for i in odd:
        found[i] = keep(np.array(tokenizer.encode(pieces[i], add_special_tokens=False).ids, np.uint32).tobytes())
    plain = [i for i in missing if BORDER not in pieces[i]] if odd else missing
    at = iter(plain)
    for run in byte_balanced([pieces[i] for i in plain]):
        (encoding,) = tokenizer.encode_batch_fast([f" {BORDER} ".join([*run, ""])], add_special_tokens=False)
        ids = np.array(encoding.ids, np.uint32)
        data, start = ids.tobytes(), 0
        for piece, end in zip(run, (4 * np.flatnonzero(ids == border)).tolist()):
            found[next(at)] = value = keep(data[start:end])
            start = end + 4
            if len(made) < KNOWN_PIECES and len(piece) <= 64:
                made[piece] = value
    return found


def _count(ids: bytes) -> int:
    return len(ids) // 4


def count_tokens(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text", limit: int = 2048, carry: list[str] | None = None
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens) to each row.

    A null or empty text has 0 bytes and tokens. Rows are never dropped or merged; input columns
    with the new names are replaced.
    """
    spec = read_tokenizer(tokenizer_path)

    def lengths(texts: pa.Array) -> dict[str, object]:
        words = split_pieces(spec, texts)
        each = np.array(encode_pieces(spec, words.distinct.to_pylist(), _count), np.int64)
        tokens = sums_by_text(each[words.codes] if len(each) else each, words.starts)
        n_bytes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
        return {"n_bytes": n_bytes, "n_tokens": tokens, "over_limit": tokens > limit}

    return add_columns(docs, text_col, "n_bytes long, n_tokens long, over_limit boolean", lengths, carry)
