"""Removal of repeated passages, to the byte, with a sparse suffix array.

Every byte string of a given length that also starts earlier in the corpus is
removed.  Sorting all suffixes would take many times the corpus in memory, so
only suffixes at starting points chosen by the text itself are sorted:

* each window of ``length`` bytes picks the leading token with the smallest hash
  within it; consecutive windows with the same pick form one suffix entry, and
  equal windows always pick the same token at the same place;
* entries are range-partitioned by leading token between sampled splitters and
  sorted in each bucket by token, then body, then place in the corpus;
* neighbours in that order are compared.  An entry with the body of the one
  before it is a repeat in all its windows.  Where bodies differ below one token,
  or a bucket ends, the windows of each different body are compared one by one
  over the whole corpus.  A window reaches far to the left or to the right of its
  token, so those whose far side has no match below the same token are left out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.llm.hashing import blocks, mix, range_hash, running_sum
from vatio.llm.tables import corpus_table, materialize

LENGTH = 100
TOKEN_BYTES = 24
PLACE_BITS = 28


def suffix_entries(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Entries of a block of texts: ``text`` (its number), ``start``, ``windows``,
    ``token``, ``body`` and ``sides``.

    ``sides`` packs the token's place in the entry (7 bits and up) with 12-bit
    hashes of what stands to the right and to the left of the token."""
    sizes = np.array([len(t) for t in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    width = min(TOKEN_BYTES, length)
    total = running_sum(data)
    first = np.arange(len(data) - width + 1)
    tokens = range_hash(total, first, first + width)
    place = np.uint64((1 << PLACE_BITS) - 1)
    best, reach = (tokens & ~place) | (first.astype(np.uint64) & place), 1
    span = length - width + 1
    while reach < span:
        step = min(reach, span - reach)
        best = np.minimum(best[:-step], best[step:])
        reach += step
    picked = best & place
    inside = np.ones(len(picked), bool)
    for begin, size in zip(begins.tolist(), sizes.tolist(), strict=True):
        inside[max(begin, begin + size - length + 1) : begin + size] = False
    windows = np.flatnonzero(inside)
    if not len(windows):
        return tuple(np.zeros(0, np.int64) for _ in range(6))
    opens = np.ones(len(windows), bool)
    opens[1:] = (picked[windows[1:]] != picked[windows[:-1]]) | (np.diff(windows) > 1)
    start = windows[opens]
    count = np.diff(np.append(np.flatnonzero(opens), len(windows)))
    text = np.searchsorted(begins + sizes, start, side="right")
    body = range_hash(total, start, start + count - 1 + length)
    at = picked[start].astype(np.int64)
    half = (length - width) // 2
    right = range_hash(total, at, np.minimum(at + width + half, len(data))) >> np.uint64(52)
    left = range_hash(total, np.maximum(at - half, 0), at + width) >> np.uint64(52)
    sides = (at - start) << 24 | right.astype(np.int64) << 12 | left.astype(np.int64)
    return text, start - begins[text], count, tokens[at].view(np.int64), body.view(np.int64), sides


def sampled_suffixes(docs: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, done = batch.column("doc_id").to_numpy(zero_copy_only=False), 0
            for texts in blocks(t.as_py() or b"" for t in batch.column("text")):
                text, start, windows, token, body, sides = suffix_entries(texts, length)
                columns = [token, body, ids[done + text], start.astype(np.int32), windows.astype(np.int32), sides]
                names = ["token", "body", "doc_id", "start", "windows", "sides"]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=names)
                done += len(texts)

    return docs.where("doc_id is not null").mapInArrow(run, "token long, body long, doc_id long, start int, windows int, sides long")


def matched(token: np.ndarray, side: np.ndarray) -> np.ndarray:
    """Whether another entry has the same token and the same side."""
    _, group, size = np.unique(mix(token.view(np.uint64)) + side.astype(np.uint64), return_inverse=True, return_counts=True)
    return size[group] > 1


def compare_neighbours(entries: DataFrame, length: int) -> DataFrame:
    """Sort ``entries`` and keep those with repeats: ``repeated`` is true where all
    windows are, and false where they must be compared one by one."""
    half = (length - min(TOKEN_BYTES, length)) // 2
    # Windows that start at most this far before the token reach its right side.
    near = length - min(TOKEN_BYTES, length) - half

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            if not batch.num_rows:
                continue
            token, body, doc_id, start = (batch.column(c).to_numpy() for c in ("token", "body", "doc_id", "start"))
            known = before or (token[0], ~body[0], doc_id[0], start[0])
            last = [np.append(known[i], column[:-1]) for i, column in enumerate((token, body, doc_id, start))]
            same_token = token == last[0]
            same_body = same_token & (body == last[1])
            itself = same_body & (doc_id == last[2]) & (start == last[3])
            leads = np.flatnonzero(~same_body)
            # Entries whose token goes on in the next or last batch may match there.
            edge = (token[leads] == token[-1]) | (token[leads] == (token[0] if before is None else before[0]))
            windows, sides = batch.column("windows").to_numpy().astype(np.int64), batch.column("sides").to_numpy()
            right = edge | matched(token[leads], sides[leads] >> 12 & 4095)
            left = edge | matched(token[leads], sides[leads] & 4095)
            # Of each different body keep the windows before the place where the
            # right side comes into reach, those after it, all, or none.
            turn = np.clip((sides[leads] >> 24) - near, 0, windows[leads])
            first, end = np.where(left, 0, turn), np.where(right, windows[leads], turn)
            begin, count = start.astype(np.int64), windows
            begin[leads] += first
            count[leads] = end - first
            before = (token[-1], body[-1], doc_id[-1], start[-1])
            columns = [pa.array(doc_id), pa.array(begin.astype(np.int32)), pa.array(count.astype(np.int32)), pa.array(same_body)]
            kept = pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "windows", "repeated"])
            yield kept.filter(pa.array((count > 0) & ~itself))

    order = ["token", "body", "doc_id", "start"]
    return entries.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "doc_id long, start int, windows int, repeated boolean"
    )


def spans(column: pa.ListScalar) -> np.ndarray:
    """Start, end and kind of a document's entries."""
    values = column.values
    if values is None or not len(values):
        return np.zeros((0, 3), np.int64)
    start, windows, repeated = (values.field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
    return np.stack([start, start + windows, repeated], axis=1)


def covered(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[: size + 1])[:size] > 0


def open_windows(entries: np.ndarray, text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows that are compared one by one: all their starts, and the hashes
    and starts of those that are new within the text."""
    single = entries[entries[:, 2] == 0]
    at = np.flatnonzero(covered(len(text), single[:, 0], single[:, 1]))
    if not len(at):
        return at, np.zeros(0, np.uint64), at
    names, first = np.unique(range_hash(running_sum(np.frombuffer(text, np.uint8)), at, at + length), return_index=True)
    return at, names, at[first]


def remove_repeats(docs: DataFrame, length: int = LENGTH, keep_text: bool = True) -> DataFrame:
    """What is left of every row of ``docs`` without repeated passages.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and, with ``keep_text``, the remaining bytes in ``kept``
    (characters may be cut).  Earlier means a smaller ``doc_id``, or an earlier
    start in the same document; overlaps count, and all strings are judged on the
    input.  Null texts count as empty.  Rows without ``doc_id`` are left whole and
    compared with nothing.  Rows that repeat a ``doc_id`` and text are one document
    and get the same answer.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    marks = materialize(compare_neighbours(sampled_suffixes(texts, length), length), "suffix-neighbours")
    entries = marks.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "repeated")).alias("entries"))
    marked = texts.join(entries, "doc_id", "left")

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, own in zip(*(batch.column(c) for c in ("doc_id", "text", "entries")), strict=True):
                text = text.as_py() or b""
                _, window, at = open_windows(spans(own), text, length)
                if len(at):
                    columns = [pa.array(window.view(np.int64)), pa.array(np.full(len(at), doc_id.as_py())), pa.array(at.astype(np.int32))]
                    yield pa.RecordBatch.from_arrays(columns, names=["window", "doc_id", "start"])

    first = (
        marked.mapInArrow(hash_windows, "window long, doc_id long, start int")
        .groupBy("window")
        .agg(F.min_by("start", "doc_id").alias("start"), F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("first"))
    )
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + (", kept binary" if keep_text else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, own, new in zip(*(batch.column(c) for c in ("doc_id", "text", "entries", "first")), strict=True):
                text, entries = text.as_py() or b"", spans(own)
                repeated = covered(len(text), *entries[entries[:, 2] == 1, :2].T)
                single = np.zeros(len(text), bool)
                single[open_windows(entries, text, length)[0]] = True
                if new.values is not None:
                    single[new.values.to_numpy()] = False
                starts = np.flatnonzero(repeated | single)
                gone = covered(len(text), starts, starts + length)
                kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
                runs = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                rows.append((doc_id.as_py(), len(text), len(text) - len(kept), runs, hashlib.sha256(kept).hexdigest(), kept)[: 5 + keep_text])
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][: 5 + keep_text]
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            columns = list(zip(*rows, strict=True)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=False)], names=names)

    return marked.join(first, "doc_id", "left").mapInArrow(cut, schema)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document because a 100-byte string repeats an earlier one."""
    return remove_repeats(corpus_table(spark, tables_dir, "documents"), keep_text=False)
