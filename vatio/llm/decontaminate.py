"""Finding benchmark passages in training texts, with an FM-index per shard.

Training texts are indexed once, shard by shard; the index can be saved as a table
and searched for any later benchmark.  Every run of ``width`` consecutive words of a
benchmark item is searched from right to left in each shard, its occurrences are
located, and the words they cover are merged into spans to remove.

Words are runs of A-Z, a-z, 0-9 and non-ASCII characters, with A-Z lower-cased, and
are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vatio.llm.hashing import BLOCK_BYTES, range_hash, running_sum
from vatio.llm.tables import corpus_table, materialize
from vatio.llm.word_index import WordIndex

WIDTH = 10
# Words in one index; a longer text is cut into overlapping ones.
SHARD_WORDS = 1 << 19
# Words of benchmark items that are searched for at once.
ITEM_WORDS = 1 << 22

IS_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])

PART = "struct<" + ", ".join(f"{name}: binary" for name in ("names", "first", "levels", "zeros", "marks", "samples")) + ">"
INDEX_SCHEMA = f"doc_ids array<long>, words array<int>, parts array<{PART}>"


def word_hashes(text: bytes) -> np.ndarray:
    """The hashes of the words of ``text``, which is read in stretches that end
    between words."""
    text, out, begin = text.lower(), [np.zeros(0, np.uint64)], 0
    while begin < len(text):
        size = BLOCK_BYTES
        while True:
            data = np.frombuffer(text, np.uint8, min(size, len(text) - begin), begin)
            inside = IS_WORD[data]
            if begin + len(data) == len(text) or not inside.all():
                break
            size *= 2
        if begin + len(data) < len(text):
            data = data[: len(data) - int(np.argmin(inside[::-1]))]
        edge = np.flatnonzero(np.diff(inside[: len(data)], prepend=False, append=False))
        out.append(range_hash(running_sum(data), edge[::2], edge[1::2]))
        begin += len(data)
    return np.concatenate(out)


def index_parts(words: np.ndarray, ends: np.ndarray, width: int, part_words: int) -> list[dict[str, bytes]]:
    """Indexes of consecutive parts of ``words``, which share ``width - 1`` words;
    none if there are no words."""
    parts = []
    for begin in range(0, max(len(words) - width + 1, min(len(words), 1)), part_words):
        end = min(len(words), begin + part_words + width - 1)
        parts.append(WordIndex.build(words[begin:end], part_ends(ends, begin, end)))
    return parts


def part_ends(ends: np.ndarray, begin: int, end: int) -> np.ndarray:
    """Where texts end within a part, or are cut off by its end."""
    return np.append(np.unique(ends[(ends > begin) & (ends < end)]), end) - begin


def index_texts(docs: DataFrame, width: int = WIDTH, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The index of ``docs`` (``doc_id``, ``text``), searchable for phrases of up to
    ``width`` words: one row for each shard of consecutive documents."""

    def row(doc_ids: list, words: list[np.ndarray]) -> pa.RecordBatch:
        counts = np.array([len(w) for w in words], np.int64)
        parts = index_parts(np.concatenate(words), np.cumsum(counts), width, shard_words)
        kind = pa.list_(pa.struct([(n, pa.binary()) for n in ("names", "first", "levels", "zeros", "marks", "samples")]))
        columns = [pa.array([doc_ids], pa.list_(pa.int64())), pa.array([counts], pa.list_(pa.int32())), pa.array([parts], kind)]
        return pa.RecordBatch.from_arrays(columns, names=["doc_ids", "words", "parts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, words, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                found = word_hashes(text.as_py() or b"")
                if doc_ids and held + len(found) > shard_words:
                    yield row(doc_ids, words)
                    doc_ids, words, held = [], [], 0
                doc_ids.append(doc_id.as_py())
                words.append(found)
                held += len(found)
        if doc_ids:
            yield row(doc_ids, words)

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(run, INDEX_SCHEMA)


class Phrases:
    """Windows of ``width`` consecutive words of benchmark items."""

    def __init__(self, items: list, words: Iterable[bytes], width: int):
        hashes = [np.frombuffer(w, np.uint64) for w in words]
        sizes = np.array([len(h) for h in hashes], np.int64)
        self.items, self.words = items, np.concatenate([*hashes, np.zeros(0, np.uint64)])
        windows = np.where(sizes, np.maximum(sizes - width + 1, 1), 0)
        self.item = np.repeat(np.arange(len(sizes)), windows)
        within = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.length = np.minimum(sizes, width)[self.item]
        self.last = (np.cumsum(sizes) - sizes)[self.item] + within + self.length - 1

    def occurrences(self, index: WordIndex) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows that occur, by range; where each range's occurrences start
        and how long they are."""
        low, high = index.search(index.symbols(self.words), self.last, self.length)
        held = np.flatnonzero(low < high)
        # Equal windows share a range of suffixes.
        _, lead, group = np.unique(np.stack([low[held], self.length[held]]), axis=1, return_index=True, return_inverse=True)
        first, count = low[held][lead], (high - low)[held][lead]
        ranges = np.repeat(np.arange(len(lead)), count)
        rows = first[ranges] + np.arange(len(ranges)) - np.repeat(np.cumsum(count) - count, count)
        return np.stack([group.reshape(-1), self.item[held]]), np.stack([ranges, index.locate(rows)]), self.length[held][lead]


def search_shard(doc_words: np.ndarray, parts: list[dict[str, bytes]], phrases: Phrases, width: int, part_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard lie in an occurrence, and the pairs of a document's
    number and an item's number with an occurrence in it."""
    ends = np.cumsum(doc_words)
    total = int(ends[-1])
    change, pairs = np.zeros(total + 1, np.int64), [np.zeros((2, 0), np.int64)]
    for number, part in enumerate(parts):
        begin = number * part_words
        breaks = part_ends(ends, begin, min(total, begin + part_words + width - 1))
        windows, (group, at), length = phrases.occurrences(WordIndex.load(part))
        # Every text end before a place takes one place of its own.
        start = begin + at - np.searchsorted(breaks + np.arange(len(breaks)), at)
        change += np.bincount(start, minlength=total + 1) - np.bincount(start + length[group], minlength=total + 1)
        doc = np.searchsorted(ends, start, side="right")
        doc, group = np.unique(np.stack([doc, group]), axis=1)
        # Each range stands for all windows that share it.
        windows = np.unique(windows, axis=1)
        first, end = np.searchsorted(windows[0], group), np.searchsorted(windows[0], group, side="right")
        spread = np.repeat(np.arange(len(group)), end - first)
        which = first[spread] + np.arange(len(spread)) - np.repeat(np.cumsum(end - first) - (end - first), end - first)
        pairs.append(np.stack([doc[spread], windows[1][which]]))
    return np.cumsum(change)[:total] > 0, np.unique(np.concatenate(pairs, axis=1), axis=1)


def list_array(counts: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


FOUND_SCHEMA = "shard long, place int, doc_id long, n_words long, spans array<struct<start: int, end: int>>, items array<string>"


def search_index(index: DataFrame, phrases: Phrases, width: int, part_words: int) -> DataFrame:
    shared = index.sparkSession.sparkContext.broadcast(phrases)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.array(shared.value.items, pa.string())
        for batch in batches:
            for shard, doc_ids, words, parts in zip(*(batch.column(c) for c in ("shard", "doc_ids", "words", "parts")), strict=True):
                counts = words.values.to_numpy().astype(np.int64)
                hit, (doc, item) = search_shard(counts, parts.as_py(), shared.value, width, part_words)
                begins = np.cumsum(counts) - counts
                # Spans are cut where a text begins.
                fresh = np.zeros(len(hit) + 1, bool)
                fresh[begins] = True
                before, after = np.append(False, hit), np.append(hit, False)
                start = np.flatnonzero(after & (~before | fresh))
                end = np.flatnonzero(before & (~after | fresh))
                owner = np.searchsorted(np.cumsum(counts), start, side="right")
                spans = pa.StructArray.from_arrays([pa.array((x - begins[owner]).astype(np.int32)) for x in (start, end)], names=["start", "end"])
                size = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(size, shard.as_py())),
                        pa.array(np.arange(size, dtype=np.int32)),
                        doc_ids.values,
                        pa.array(counts),
                        list_array(np.bincount(owner, minlength=size), spans),
                        list_array(np.bincount(doc, minlength=size), names.take(pa.array(item))),
                    ],
                    names=["shard", "place", "doc_id", "n_words", "spans", "items"],
                )

    return index.mapInArrow(run, FOUND_SCHEMA)


def merge_spans(spans) -> F.Column:
    """Sorted ``spans`` with those that touch or overlap made one."""
    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        apart = (F.size(done) == 0) | (F.try_element_at(done, F.lit(-1))["end"] < span["start"])
        return F.when(apart, F.concat(done, F.array(span))).otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))

    return F.aggregate(F.array_sort(spans), F.array().cast("array<struct<start: int, end: int>>"), add)


def find_items(index: DataFrame, benchmark: DataFrame, width: int = WIDTH, shard_words: int = SHARD_WORDS, item_words: int = ITEM_WORDS) -> DataFrame:
    """Where the items of ``benchmark`` (``item_id``, ``text``) occur in the texts
    of ``index``, which was built with the same ``width`` and ``shard_words``.

    Returns one row for each indexed one: ``doc_id``, ``n_words``, ``spans`` (runs of
    words to remove, by number from 0, the end excluded) and ``items`` (the ids of the
    items with an occurrence).  Items are searched for in groups of about
    ``item_words`` words, each broadcast on its own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(t.as_py() or b"").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("item"), pa.array(words, pa.binary())], names=["item", "words"])

    texts = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").cast("binary").alias("text"))
    items = materialize(texts.mapInArrow(run, "item string, words binary"), "benchmark-words")
    groups = int(items.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // 8 // item_words + 1
    index = index.withColumn("shard", F.monotonically_increasing_id())
    if groups > 1:
        index = materialize(index, "word-index")
    found = None
    for group in range(groups):
        part = items.where(F.pmod(F.xxhash64("item", "words"), F.lit(groups)) == group).toArrow()
        phrases = Phrases(part["item"].to_pylist(), part["words"].to_pylist(), width)
        rows = search_index(index, phrases, width, shard_words)
        found = rows if found is None else found.union(rows)
    if groups > 1:
        lists = [F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items")]
        found = found.groupBy("shard", "place", "doc_id", "n_words").agg(*lists).withColumn("spans", merge_spans(F.col("spans")))
    named = F.array_sort(F.array_distinct(F.filter("items", lambda item: item.isNotNull())))
    return found.select("doc_id", "n_words", "spans", named.alias("items"))


def contaminated_spans(docs: DataFrame, benchmark: DataFrame, width: int = WIDTH) -> DataFrame:
    """The words of each row of ``docs`` that repeat ``width`` consecutive words of an
    item of ``benchmark``, or all words of a shorter one.

    Columns as in :func:`find_items`, one row for each row of ``docs``.  Null and
    empty texts have no words; items without words occur nowhere, and those without
    an id are found but not listed; repeated rows are searched each; empty tables
    give no rows or no spans; other columns are ignored.
    """
    return find_items(index_texts(docs, width), benchmark, width)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    found = contaminated_spans(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
