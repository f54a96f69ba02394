"""Grouping of spelling variants: each word's usual form, one edit at a time.

Rare words that differ from a common one by a single inserted, deleted or
replaced letter are mostly its misspellings.  Comparing all words with all others
is out of the question, so each word generates its own edits:

* the vocabulary is laid out in blocked Bloom filters, one stretch of blocks for
  each word length, and broadcast in pieces of a fixed size;
* every word probes its edits (one letter deleted, or replaced by a later one; the
  other edits are found from the other side) against the stretch of their length;
* only edits that the filter lets through are shuffled, to an exact join with the
  vocabulary that removes the filter's false positives.

A larger vocabulary needs more pieces, and so more passes, but never a larger
broadcast.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vatio.llm.hashing import mix, powers
from vatio.llm.tables import materialize

MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10
WORDS_PER_BLOCK = 4
# Blocks of 64 bits in one broadcast: 32 MB.
FILTER_BLOCKS = 1 << 22
# Words counted in a task before their counts are passed on.
HELD_WORDS = 300_000
# Letters handled at once while edits are probed.
CHUNK = 1 << 16


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and ``n``, its occurrences in all texts of ``docs``.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, with A-Z
    lower-cased.  Null and empty texts have none.
    """
    run_of_letters = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def rows(held: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            for text in batch.column("text"):
                # Bytes lower-case A-Z only.
                held.update(run_of_letters.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
                if len(held) > HELD_WORDS:
                    yield rows(held)
                    held = Counter()
        yield rows(held)

    texts = docs.select(F.col("text").cast("string").cast("binary").alias("text"))
    counts = texts.mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def letters_by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``words`` with the same length, and their letters as a matrix.
    All letters lie below U+0100, so each is one byte."""
    encoded = [w.encode("latin-1") for w in words.to_pylist()]
    length = np.array([len(w) for w in encoded], np.int64)
    for size in np.unique(length).tolist():
        rows = np.flatnonzero(length == size)
        for part in np.array_split(rows, max(1, len(rows) * size // CHUNK)):
            yield part, np.frombuffer(b"".join(encoded[i] for i in part), np.uint8).reshape(-1, size)


def word_hash(letters: np.ndarray) -> np.ndarray:
    """One unmixed hash for each row of letters: a polynomial in its places."""
    return (letters.astype(np.uint64) * powers(letters.shape[1])[0]).sum(axis=1, dtype=np.uint64)


class Layout:
    """Where the filter holds words of each length: ``blocks`` from ``first``."""

    def __init__(self, words_by_length: dict[int, int]):
        size = max(words_by_length, default=0) + 2
        self.blocks = np.zeros(size, np.uint64)
        for length, n in words_by_length.items():
            self.blocks[length] = n // WORDS_PER_BLOCK + 8
        self.first = np.cumsum(self.blocks, dtype=np.uint64) - self.blocks
        self.total = int(self.blocks.sum())

    def place(self, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """The block of each hash, and the four bits it sets there."""
        h = mix(hashes)
        block = self.first[length] + ((h >> np.uint64(32)) * self.blocks[length] >> np.uint64(32))
        bits = np.zeros_like(h)
        for shift in (0, 6, 12, 18):
            bits |= np.uint64(1) << (h >> np.uint64(shift) & np.uint64(63))
        return block, bits


def filter_blocks(words: DataFrame, layout: Layout) -> DataFrame:
    """The Bloom filter of ``words`` as a table of non-empty blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in letters_by_length(batch.column("word")):
                block, bits = layout.place(word_hash(letters), letters.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(block.view(np.int64)), pa.array(bits.view(np.int64))], names=["block", "bits"])

    return words.select("word").mapInArrow(run, "block long, bits long").groupBy("block").agg(F.bit_or("bits").alias("bits"))


def edits(letters: np.ndarray, alphabet: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, int | None]]:
    """Hashes of the edits of each word in ``letters``: their length, the hashes
    by word and place, which of them are edits to probe, and the new letter."""
    size = letters.shape[1]
    up, down = powers(size + 1)
    weighted = letters.astype(np.uint64) * up[:size]
    total = weighted.sum(axis=1, dtype=np.uint64)[:, None]
    before = np.cumsum(weighted, axis=1, dtype=np.uint64) - weighted
    # Deleting any letter of a run of equal ones gives the same word: take the first.
    new = np.ones(letters.shape, bool)
    new[:, 1:] = letters[:, 1:] != letters[:, :-1]
    yield size - 1, before + (total - before - weighted) * down[1], new, None
    rest = total - weighted
    for letter in alphabet.tolist():
        yield size, rest + np.uint64(letter) * up[:size], letters < letter, letter


def probe_edits(words: DataFrame, layout: Layout, alphabet: str, first: int, bits: np.ndarray) -> DataFrame:
    """``words`` with each edit (``near``) that the filter lets through, for the
    blocks from ``first`` on that ``bits`` holds."""
    shared = words.sparkSession.sparkContext.broadcast(bits)
    codes = np.frombuffer(alphabet.encode("latin-1"), np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            for rows, letters in letters_by_length(batch.column("word")):
                row, near = [], []
                for size, hashes, wanted, letter in edits(letters, codes):
                    if not size or not layout.blocks[size]:
                        continue
                    which, at = np.nonzero(wanted)
                    block, need = layout.place(hashes[which, at], size)
                    inside = np.flatnonzero((block >= first) & (block < first + len(held)))
                    hit = inside[held[block[inside] - np.uint64(first)] & need[inside] == need[inside]]
                    for i, place in zip(which[hit].tolist(), at[hit].tolist(), strict=True):
                        word = letters[i].tobytes()
                        near.append((word[:place] + (b"" if letter is None else bytes([letter])) + word[place + 1 :]).decode("latin-1"))
                        row.append(rows[i])
                found = batch.take(pa.array(row, pa.int64()))
                yield pa.RecordBatch.from_arrays([*found.columns, pa.array(near, pa.string())], names=["word", "n", "near"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, near string")


def near_words(words: DataFrame, filter_blocks_at_once: int = FILTER_BLOCKS) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) that differ by one letter, once
    each: ``word``, ``n``, ``near``, ``near_n``.  ``words`` is read several times."""
    sizes = {r["length"]: r["held"] for r in words.groupBy(F.char_length("word").alias("length")).agg(F.count(F.lit(1)).alias("held")).collect()}
    # At most 90 letters: a-z and U+00C0 to U+00FF.
    letters = words.select(F.explode(F.split("word", "")).alias("letter")).where("letter != ''").distinct().collect()
    alphabet = "".join(sorted(r["letter"] for r in letters))
    layout = Layout(sizes)
    blocks = filter_blocks(words, layout)
    if layout.total > filter_blocks_at_once:
        blocks = materialize(blocks, "word-filter")
    found = None
    for first in range(0, max(1, layout.total), filter_blocks_at_once):
        size = min(filter_blocks_at_once, layout.total - first)
        part = blocks.where(F.col("block").between(first, first + size - 1)).toArrow()
        bits = np.zeros(size, np.uint64)
        bits[part["block"].to_numpy() - first] = part["bits"].to_numpy().view(np.uint64)
        passed = probe_edits(words, layout, alphabet, first, bits)
        found = passed if found is None else found.union(passed)
    return found.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it.  Each step at least
    multiplies the count, so chains are short; every round doubles the reach."""
    roots = materialize(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if roots.join(onward, "root", "left_semi").isEmpty():
            return roots
        roots = materialize(roots.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "word-roots")


def spelling_variants(
    docs: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_count: int = MIN_COUNT,
    ratio: int = FORM_RATIO,
    filter_blocks_at_once: int = FILTER_BLOCKS,
) -> DataFrame:
    """The usual form of every word in the texts of ``docs``.

    Two words are near if they differ by one inserted, deleted or replaced letter.
    Returns for each word of at least ``min_letters`` letters and ``min_count``
    occurrences: ``word``; ``form``, its near word with the most occurrences (ties:
    smallest in code point order) if that has at least ``ratio`` times as many, else
    null; ``root``, the last word reached by following forms, itself if there is
    none; ``n``, its occurrences; ``n_near``, its near words; ``form_n``, the form's
    occurrences.  Null and empty texts have no words, repeated rows count each time,
    an empty table gives no rows, and other columns are ignored.
    """
    words = materialize(count_words(docs, min_letters, min_count), "words")
    pairs = materialize(near_words(words, filter_blocks_at_once), "near-words")
    both = pairs.union(pairs.select("near", "near_n", "word", "n"))
    best = both.groupBy("word", "n").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    formed = -F.col("best.less") >= ratio * F.col("n")
    best = best.select("word", "n_near", F.when(formed, F.col("best.near")).alias("form"), F.when(formed, -F.col("best.less")).alias("form_n"))
    best = materialize(best, "word-forms")
    roots = follow_forms(best.where("form is not null"))
    return (
        words.join(best, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
