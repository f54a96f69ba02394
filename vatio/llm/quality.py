"""Text quality by a generalised additive model with pairwise interactions.

The model adds one number per feature, read from a lookup table over the
feature's bins, and one per chosen pair of features.  Training visits the
features in turn, again and again, and each time adds a small step of a shallow
regression tree over that feature's bins to its table.  The tables can be read
and plotted, and scoring is a handful of vectorised look-ups and additions.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.llm.hashing import IS_SPACE, range_hash, running_sum
from vatio.llm.tables import corpus_table, training_row

MAX_LABELLED = 40_000
MAX_BINS, PAIR_BINS, PAIRS = 32, 8, 6
ROUNDS, RATE = 120, 0.15
THRESHOLD = 0.3

#: Kinds of bytes whose shares of a text are features.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "space": b" \t\r\x0b\x0c",
    "line_end": b"\n",
    "sentence": b".,;:",
    "shout": b"!?",
    "bar": b"|",
    "symbol": b"#$%&*+/<=>@[\\]^_`{}~",
    "quote": b"\"'()-",
}
FEATURES = [*KINDS, "beyond_ascii", "log_bytes", "word_bytes", "different_words", "word_again", "different_lines", "longest_line"]
KIND_OF = np.full(256, len(KINDS), np.uint8)
for _number, _bytes in enumerate(KINDS.values()):
    KIND_OF[list(_bytes)] = _number


def text_features(text: bytes) -> np.ndarray:
    """The values of ``FEATURES`` for one whole text; zeros for an empty one."""
    if not text:
        return np.zeros(len(FEATURES))
    data = np.frombuffer(text, np.uint8)
    edge = np.flatnonzero(np.diff(IS_SPACE[data], prepend=True, append=True))
    start, end = edge[::2], edge[1::2]
    words = range_hash(running_sum(data), start, end)
    lines = text.split(b"\n")
    shape = [
        np.log1p(len(data)),
        (end - start).mean() if len(start) else 0,
        len(np.unique(words)) / max(1, len(words)),
        np.count_nonzero(words[1:] == words[:-1]) / max(1, len(words)),
        len(set(lines)) / len(lines),
        max(map(len, lines)) / len(data),
    ]
    return np.concatenate([np.bincount(KIND_OF[data], minlength=len(KINDS) + 1) / len(data), shape])


def shallow_tree(slope: np.ndarray, weight: np.ndarray, depth: int) -> np.ndarray:
    """The step of a regression tree over ordered bins: one value for each bin."""
    left, load = np.cumsum(slope), np.cumsum(weight)
    if depth and len(slope) > 1:
        a, b, total, full = left[:-1], load[:-1], left[-1], load[-1]
        gain = a**2 / (b + 1) + (total - a) ** 2 / (full - b + 1)
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > total**2 / (full + 1) + 1e-9:
            return np.concatenate([shallow_tree(slope[:cut], weight[:cut], depth - 1), shallow_tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), -left[-1] / (load[-1] + 1))


def pair_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """A tree over two features' bins: a cut in the first, then one in the second
    on each side."""
    left, load = np.cumsum(slope.sum(axis=1)), np.cumsum(weight.sum(axis=1))
    gain = left**2 / (load + 1) + (left[-1] - left) ** 2 / (load[-1] - load + 1)
    cut = int(np.argmax(gain)) + 1
    out = np.zeros_like(slope)
    for side in (slice(0, cut), slice(cut, None)):
        if slope[side].size:
            out[side] = shallow_tree(slope[side].sum(axis=0), weight[side].sum(axis=0), 1)
    return out


@dataclass
class AdditiveModel:
    edges: list[np.ndarray]
    bias: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> list[np.ndarray]:
        return [np.searchsorted(edges, column, side="right") for edges, column in zip(self.edges, values.T, strict=True)]

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of high quality for each row of feature values."""
        bins = self.bins(values)
        total = np.full(len(values), self.bias)
        for table, at in zip(self.tables, bins, strict=True):
            total += table[at]
        for (a, b), table in self.pairs.items():
            total += table[self.coarse[a][bins[a]], self.coarse[b][bins[b]]]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(values: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Boost the tables on labelled rows.  Without any, every score is one half."""
    levels = np.linspace(0, 1, MAX_BINS + 1)[1:-1]
    model = AdditiveModel([np.unique(np.quantile(column, levels)) if len(column) else np.zeros(0) for column in values.T])
    model.tables = [np.zeros(len(edges) + 1) for edges in model.edges]
    model.coarse = [np.arange(len(table)) * PAIR_BINS // len(table) for table in model.tables]
    if not len(values):
        return model
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    model.bias = float(np.log(share / (1 - share)))
    bins = model.bins(values)
    total = np.full(len(values), model.bias)

    def pull() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return p - good, p * (1 - p)

    for _ in range(ROUNDS):
        for table, at in zip(model.tables, bins, strict=True):
            slope, weight = pull()
            n = len(table)
            step = RATE * shallow_tree(np.bincount(at, slope, n), np.bincount(at, weight, n), 2)
            table += step
            total += step[at]

    cell = {}
    for a, b in combinations(range(len(bins)), 2):
        cell[a, b] = model.coarse[a][bins[a]] * PAIR_BINS + model.coarse[b][bins[b]]
    slope, weight = pull()
    squares = PAIR_BINS**2
    gain = {pair: np.sum(np.bincount(at, slope, squares) ** 2 / (np.bincount(at, weight, squares) + 1)) for pair, at in cell.items()}
    for pair in sorted(gain, key=gain.get, reverse=True)[:PAIRS]:
        model.pairs[pair] = np.zeros((PAIR_BINS, PAIR_BINS))
    for _ in range(ROUNDS // 2):
        for pair, table in model.pairs.items():
            slope, weight = pull()
            shape = (PAIR_BINS, PAIR_BINS)
            step = RATE * pair_tree(np.bincount(cell[pair], slope, squares).reshape(shape), np.bincount(cell[pair], weight, squares).reshape(shape))
            table += step
            total += step.ravel()[cell[pair]]
    return model


def feature_rows(texts: Iterable[pa.Scalar]) -> np.ndarray:
    return np.array([text_features(text.as_py() or b"") for text in texts]).reshape(-1, len(FEATURES))


def learn(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> AdditiveModel:
    """Fit the model on up to ``max_labelled`` labelled training rows, drawn by the
    hash of their id."""
    known = labels.where(training_row() & F.col("quality").isNotNull()).select("doc_id", F.col("quality").cast("double").alias("good"))
    known = known.orderBy(F.xxhash64(F.lit("quality"), "doc_id")).limit(max_labelled)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = pa.array(list(feature_rows(batch.column("text"))), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("good"), rows], names=["good", "features"])

    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").selectExpr("good", "cast(text as binary) text")
    sample = sample.mapInArrow(measure, "good double, features array<double>").toArrow()
    values = sample.column("features").combine_chunks().flatten().to_numpy().reshape(-1, len(FEATURES))
    return fit(values, sample.column("good").to_numpy())


def score_documents(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """The rows of ``docs``, packed in ``row``, with the ``quality`` (0 to 1) of each
    whole text.  Null and empty texts have all features zero."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = feature_rows(batch.column("row").field("text").cast(pa.binary()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(model.score(values), pa.float64())], names=["row", "quality"])

    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField("quality", T.DoubleType())]))


def quality_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` and score every row of ``docs``: ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.3).  An empty
    table gives no rows; repeated rows get the same score."""
    return score_documents(docs.select("doc_id", "text"), learn(docs, labels)).select("row.doc_id", "quality").select(
        "doc_id",
        F.coalesce(~training_row(), F.lit(False)).alias("held_out"),
        F.col("quality").alias("score"),
        (F.col("quality") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled ones."""
    return quality_report(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"))
