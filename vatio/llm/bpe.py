"""Byte-level BPE encoding and decoding as a reduction over a tree of text parts.

Token sequences form a monoid: ``join(encode(a), encode(b)) == encode(a + b)``.
A text is halved until its parts are short, the parts are encoded, and
neighbours are joined on the way up.  A join re-encodes a window of text around
the cut.  The window grows until both its ends stand right after a letter and
before another kind of character: the split pattern ends a piece there whatever
surrounds it, so no token outside the window can change.  Decoding concatenates
the bytes of the parts up the same kind of tree.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from vatio.llm.tables import corpus_table

#: Splits a text into pieces that are encoded separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
LEAF_CHARS = 16_384
WINDOW_CHARS = 64


def piece_ends(text: str, i: int) -> bool:
    """Whether a piece of the split pattern surely ends at ``i``."""
    return text[i - 1].isalpha() and not text[i].isalpha()


class TreeCodec:
    """Encodes and decodes texts by the tree reduction."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS, window_chars: int = WINDOW_CHARS):
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.codec = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.digits = [str(i) for i in range(max(table.values()) + 1)]
        self.leaf_chars = max(1, leaf_chars)
        self.window_chars = max(1, window_chars)

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.codec.encode_ordinary(text)
        return self._reduce(text, 0, len(text))

    def _reduce(self, text: str, lo: int, hi: int) -> list[int]:
        """Tokens of ``text[lo:hi]``."""
        if hi - lo <= self.leaf_chars:
            return self.codec.encode_ordinary(text[lo:hi])
        cut = (lo + hi) // 2
        return self._join(text, lo, cut, hi, self._reduce(text, lo, cut), self._reduce(text, cut, hi))

    def _join(self, text: str, lo: int, cut: int, hi: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text[lo:hi]`` from those of ``text[lo:cut]`` and ``text[cut:hi]``."""
        width, begin, end = self.window_chars, None, None
        while begin is None or end is None:
            if begin is None:
                begin = next((i for i in range(cut - 1, max(lo, cut - width), -1) if piece_ends(text, i)), None)
                begin = lo if begin is None and cut - width <= lo else begin
            if end is None:
                end = next((i for i in range(cut + 1, min(hi, cut + width)) if piece_ends(text, i)), None)
                end = hi if end is None and cut + width >= hi else end
            width *= 2
        kept = len(left) - self._count(reversed(left), len(text[begin:cut].encode()))
        skipped = self._count(right, len(text[cut:end].encode()))
        return left[:kept] + self.codec.encode_ordinary(text[begin:end]) + right[skipped:]

    def _count(self, tokens: Iterable[int], n_bytes: int) -> int:
        """How many of the first ``tokens`` make up ``n_bytes``."""
        count = 0
        for token in tokens if n_bytes else ():
            count += 1
            n_bytes -= len(self.codec.decode_single_token_bytes(token))
            if n_bytes <= 0:
                break
        return count

    def decode(self, tokens: list[int]) -> bytes:
        """The bytes of ``tokens``, concatenated up the tree."""
        if len(tokens) <= self.leaf_chars:
            return self.codec.decode_bytes(tokens)
        half = len(tokens) // 2
        return self.decode(tokens[:half]) + self.decode(tokens[half:])

    def id_text(self, tokens: list[int]) -> str:
        """Decimal ids joined by commas."""
        return ",".join(map(self.digits.__getitem__, tokens))


@lru_cache(maxsize=2)
def _codec(ranks: bytes) -> TreeCodec:
    return TreeCodec(ranks)


def encode_documents(docs: DataFrame, ranks: bytes, keep_tokens: bool = True) -> DataFrame:
    """Add the tokens of every whole text to ``docs`` and prove the round trip.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas), ``decoded_sha256`` (of the bytes decoded from the ids) and, with
    ``keep_tokens``, the ids in ``tokens``.  A null text counts as empty and has
    no tokens; repeated rows give repeated results; other columns are ignored.
    ``ranks`` is the content of a rank file (under a megabyte), sent with the task.
    """
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", tokens array<int>" if keep_tokens else ""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks)
        for batch in batches:
            rows: list[list] = [[], [], [], []]
            for text in batch.column("text"):
                tokens = codec.encode(text.as_py() or "")
                rows[0].append(len(tokens))
                rows[1].append(hashlib.sha256(codec.id_text(tokens).encode()).hexdigest())
                rows[2].append(hashlib.sha256(codec.decode(tokens)).hexdigest())
                if keep_tokens:
                    rows[3].append(pa.array(tokens, pa.int32()))
            columns = [batch.column("doc_id"), pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.string()), pa.array(rows[2], pa.string())]
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_tokens:
                ends = [0]
                for n in rows[0]:
                    ends.append(ends[-1] + n)
                values = pa.concat_arrays(rows[3]) if rows[3] else pa.array([], pa.int32())
                columns.append(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values))
                names.append("tokens")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").mapInArrow(encode, schema)


def read_ranks(folder: str | None = None) -> bytes:
    """The rank file in ``folder``, by default the one named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    return encode_documents(corpus_table(spark, tables_dir, "documents"), read_ranks(), keep_tokens=False)
