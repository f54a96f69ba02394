"""Fingerprints of documents as Merkle trees over sections and paragraphs.

A document consists of sections, a section of paragraphs (lines), a paragraph of
pieces of a few words.  Ends of pieces and sections are set by the text around
them, so an edit changes only the branches it touches.  Pieces can end after any
byte, as not all scripts have spaces, and are shorter near a paragraph's start, so
that short texts have several too.  Only a stretch without ends, such as a
repeated word, is cut by counting from the end before it.  The root
is a digest of the sections' digests: equal roots mean equal texts, and where
roots differ, the branches that differ locate the edits.

A fingerprint reads ``root:section/section/...`` with the digests of a section's
pieces, eight hex digits each, and a dot between paragraphs.  The last digit of a
piece is the logarithm of its length.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm.hashing import MASK, range_hash, running_sum
from vatio.llm.tables import corpus_table, materialize

PIECE_BYTES = 64
LONGEST_PIECE = 2 * PIECE_BYTES
SECTION_PARAGRAPHS = 4


def fingerprint(text: str) -> str:
    """The Merkle tree of ``text``; an empty text is one empty paragraph."""
    data = np.frombuffer(text.encode() + b"\n", np.uint8)
    total = running_sum(data)
    lines = np.flatnonzero(data == 10) + 1
    begins = np.append(0, lines[:-1])
    here, begin = np.arange(1, len(data) + 1), np.repeat(begins, lines - begins)
    # The chance of an end is two in the distance from the paragraph's start.
    limit = np.uint64(MASK) // np.clip((here - begin) // 2, 1, PIECE_BYTES).astype(np.uint64)
    ends = np.union1d(lines, here[range_hash(total, np.maximum(here - 8, begin), here) <= limit])
    starts = np.append(0, ends[:-1])
    long = ends - starts > LONGEST_PIECE
    cuts = [np.arange(a + LONGEST_PIECE, b, LONGEST_PIECE) for a, b in zip(starts[long], ends[long], strict=True)]
    ends = np.union1d(ends, np.concatenate([ends[:0], *cuts]))
    starts = np.append(0, ends[:-1])
    pieces = range_hash(total, starts, ends)
    sizes = np.log2(ends - starts).astype(np.uint64)
    names = ((pieces >> np.uint64(32)) & ~np.uint64(15) | sizes).astype(">u4").tobytes().hex()
    closing = range_hash(total, begins, lines) % np.uint64(SECTION_PARAGRAPHS) == 0
    closing[-1] = True
    sections, paragraphs, first, nodes = [], [], 0, hashlib.sha256()
    opened = 0
    for last, closes in zip((np.searchsorted(ends, lines) + 1).tolist(), closing.tolist(), strict=True):
        paragraphs.append(names[8 * first : 8 * last])
        first = last
        if closes:
            sections.append(".".join(paragraphs))
            nodes.update(hashlib.sha256(pieces[opened:last].tobytes() + sections[-1].encode()).digest())
            paragraphs, opened = [], last
    return f"{nodes.hexdigest()[:32]}:{'/'.join(sections)}"


def branches(print_: str) -> list[str]:
    """The paragraphs of a fingerprint, each as its pieces' digests."""
    return print_.partition(":")[2].replace("/", ".").split(".")


def weight(pieces: Counter) -> int:
    """About how much text the pieces hold, by the logarithms of their lengths."""
    return sum(n << int(piece[-1], 16) for piece, n in pieces.items())


def likeness(one: str, other: str) -> float:
    """About the share of text in pieces that two trees have in common: 1 for equal texts."""
    if one[:32] == other[:32]:
        return 1.0
    a, b = (Counter(p[i : i + 8] for p in branches(x) for i in range(0, len(p), 8)) for x in (one, other))
    return 2 * weight(a & b) / (weight(a) + weight(b))


def changed_paragraphs(before: str, after: str) -> list[int]:
    """Numbers (from 0) of the paragraphs of ``after`` that ``before`` doesn't have."""
    if before[:32] == after[:32]:
        return []
    known = set(branches(before))
    return [i for i, paragraph in enumerate(branches(after)) if paragraph not in known]


RESULT = {
    "doc_id": pa.int64(), "n_chars": pa.int64(), "edited_sha256": pa.string(), "fingerprint": pa.string(),
    "edited_fingerprint": pa.string(), "near_edited": pa.float64(), "near_next": pa.float64(),
}
RESULT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
)


def compare(doc_id: int | None, text: str, own: str, following: str, next_print: str) -> tuple:
    """One result row: the text's last third gives way to the next one's start."""
    third = len(text) // 3
    edited = text[: len(text) - third] + following[:third]
    edited_print = fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    return doc_id, len(text), digest, own, edited_print, likeness(own, edited_print), likeness(own, next_print)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited version of it.

    The next document is the one with the next smaller ``doc_id``, and the first
    after the last.  Null texts count as empty, a null ``doc_id`` comes last,
    repeated rows follow each other, a single row follows itself, and an empty
    table gives no rows.

    Documents are sorted by ranges of ids and each task walks through its range.
    Only the two documents at each border between ranges are matched afterwards.
    """

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        empty = (None,) * len(RESULT)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                text = text.as_py() or ""
                own = fingerprint(text)
                rows.append((*compare(*held, text, own), None, None, None) if held else (doc_id, *empty[1:], part, "first", text))
                held = (doc_id, text, own)
            yield table(rows)
        if held:
            yield table([(held[0], *empty[1:], part, "last", held[1])])

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {**RESULT, "part": pa.int32(), "border": pa.string(), "text": pa.string()}
        columns = list(zip(*rows, strict=True)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [compare(i, a, fingerprint(a), b, fingerprint(b)) for i, a, b in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
            columns = list(zip(*rows, strict=True)) or [()] * len(RESULT)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, RESULT.values(), strict=True)], names=list(RESULT))

    order = F.col("doc_id").desc_nulls_last()
    ranges = docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text").repartitionByRange(order).sortWithinPartitions(order, "text")
    walked = ranges.mapInArrow(walk, f"{RESULT_SCHEMA}, part int, border string, text string")
    # Both fingerprints share most pieces, so they compress well side by side.
    paired = walked.withColumn("fingerprint", F.concat("fingerprint", F.lit(" "), "edited_fingerprint")).drop("edited_fingerprint")
    both = F.split("fingerprint", " ")
    walked = materialize(paired, "fingerprints").withColumns({"fingerprint": F.get(both, F.lit(0)), "edited_fingerprint": F.get(both, F.lit(1))})
    firsts = walked.where("border = 'first'")
    parts = firsts.select("part", F.lead("part").over(Window.orderBy("part")).alias("next_part"), F.min("part").over(Window.partitionBy(F.lit(0))).alias("least"))
    following = firsts.select(F.col("part").alias("next_part"), F.col("text").alias("next_text"))
    borders = (
        walked.where("border = 'last'")
        .join(parts.select("part", F.coalesce("next_part", "least").alias("next_part")), "part")
        .join(following, "next_part")
        .select("doc_id", "text", "next_text")
    )
    return walked.where("border is null").select(*RESULT).union(borders.mapInArrow(match, RESULT_SCHEMA))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, of an edited version of each, and how alike they are."""
    return fingerprint_documents(corpus_table(spark, tables_dir, "documents"))
