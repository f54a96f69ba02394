"""Toxicity scores learnt from confirmed toxic texts and unlabelled ones.

Few toxic texts are ever confirmed, and the rest of a corpus is a mixture that
nobody has read.  Non-negative positive-unlabelled learning fits a classifier to
just that: the risk on clean text is the risk of all text minus the share due to
toxic text (the class prior), and it is kept from falling below zero, which
would mean overfitting.  Texts are seen as sets of words and word beginnings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vatio.llm.hashing import blocks, range_hash, running_sum
from vatio.llm.tables import corpus_table, training_row

MAX_CONFIRMED = 4_000
MAX_UNLABELLED = 8_000
MAX_FEATURES = 8_192
MIN_CONTRAST = 4.0
STEM_BYTES = 5
THRESHOLD = 0.5

#: Bytes inside words: ASCII letters and everything beyond ASCII.
IN_WORD = np.zeros(256, bool)
IN_WORD[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def feature_sets(texts: Iterable[bytes]) -> Iterator[np.ndarray]:
    """For each text the distinct hashes of its lower-cased words and of their
    first ``STEM_BYTES`` bytes."""
    for block in blocks(texts):
        data = np.frombuffer(b" ".join(block).lower() + b" ", np.uint8)
        edge = np.flatnonzero(np.diff(IN_WORD[data], prepend=False))
        start, end = edge[::2], edge[1::2]
        total = running_sum(data)
        words = range_hash(total, start, end)
        stems = range_hash(total, start, np.minimum(end, start + STEM_BYTES)) ^ np.uint64(1)
        first = np.searchsorted(start, np.cumsum([0] + [len(text) + 1 for text in block]))
        for a, b in zip(first[:-1], first[1:], strict=True):
            yield np.unique(np.concatenate([words[a:b], stems[a:b]]))


@dataclass
class ToxicityModel:
    """A weight for each known feature, from every member of the ensemble."""

    features: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, found: np.ndarray) -> float:
        known = positions(self.features, found)
        return float(np.mean(sigmoid(self.bias + self.weights[:, known].sum(axis=1))))


def positions(features: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Where the members of ``found`` stand in the sorted ``features``."""
    at = np.searchsorted(features, found)
    inside = at < len(features)
    at = at[inside]
    return at[features[at] == found[inside]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def choose_features(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], most: int) -> np.ndarray:
    """The features whose frequency surely differs between the two kinds of text,
    by ``MIN_CONTRAST`` standard errors, the clearest ``most`` of them."""
    names, at = np.unique(np.concatenate(confirmed + unlabelled), return_inverse=True)
    split = sum(map(len, confirmed))
    in_toxic = np.bincount(at[:split], minlength=len(names)) / len(confirmed)
    in_all = np.bincount(at[split:], minlength=len(names)) / max(1, len(unlabelled))
    spread = np.sqrt((in_toxic + in_all) / 2 * (1 / len(confirmed) + 1 / max(1, len(unlabelled)))) + 1e-9
    contrast = np.abs(in_toxic - in_all) / spread
    clear = np.flatnonzero(contrast >= MIN_CONTRAST)
    return np.sort(names[clear[np.argsort(-contrast[clear], kind="stable")[:most]]])


def fit(confirmed: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, members: int = 3, epochs: int = 300) -> ToxicityModel:
    """Fit an ensemble of linear classifiers by the non-negative risk estimator.

    Each member sees a bootstrap sample.  Without confirmed texts every score is
    the prior.
    """
    prior = min(max(prior, 1e-3), 0.999)
    start = np.log(prior / (1 - prior))
    if not confirmed or not unlabelled:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros((1, 0)), np.array([start]))
    features = choose_features(confirmed, unlabelled, MAX_FEATURES)
    rows, columns = [], []
    for i, found in enumerate(confirmed + unlabelled):
        at = positions(features, found)
        rows.append(np.full(len(at), i))
        columns.append(at)
    row, column = np.concatenate(rows), np.concatenate(columns)
    n_toxic, n = len(confirmed), len(confirmed) + len(unlabelled)
    weights, biases = [], []
    for member in range(members):
        draw = np.random.default_rng(member)
        share = np.concatenate([
            np.bincount(draw.integers(0, n_toxic, n_toxic), minlength=n_toxic) / n_toxic,
            np.bincount(draw.integers(0, n - n_toxic, n - n_toxic), minlength=n - n_toxic) / (n - n_toxic),
        ])
        toxic = np.arange(n) < n_toxic
        w, b = np.zeros(len(features)), start
        mean, square = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
        for step in range(1, epochs + 1):
            p = sigmoid(np.bincount(row, weights=w[column], minlength=n) + b)
            clean_loss = -np.log1p(-np.minimum(p, 1 - 1e-12))
            clean_risk = np.sum(np.where(toxic, -prior, 1.0) * share * clean_loss)
            clean_slope = np.where(toxic, -prior, 1.0) * share * p
            if clean_risk >= 0:
                slope = clean_slope + np.where(toxic, prior * share * (p - 1), 0.0)
            else:
                slope = -clean_slope
            gradient = np.append(np.bincount(column, weights=slope[row], minlength=len(features)) + 1e-5 * w, slope.sum())
            mean = 0.9 * mean + 0.1 * gradient
            square = 0.99 * square + 0.01 * gradient**2
            move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
            w, b = w - move[:-1], b - move[-1]
        weights.append(w)
        biases.append(b)
    return ToxicityModel(features, np.array(weights), np.array(biases))


def text_features(docs: DataFrame) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s.view(np.int64) for s in feature_sets(text.as_py() or b"" for text in batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("confirmed"), pa.array(sets, pa.list_(pa.int64()))], names=["confirmed", "features"]
            )

    return docs.selectExpr("confirmed", "cast(text as binary) text").mapInArrow(found, "confirmed boolean, features array<long>")


def learn(docs: DataFrame, labels: DataFrame, max_confirmed: int = MAX_CONFIRMED, max_unlabelled: int = MAX_UNLABELLED) -> ToxicityModel:
    """Fit the model on a bounded sample of the training rows.

    Up to ``max_confirmed`` documents labelled toxic and ``max_unlabelled``
    documents of any kind are drawn by the hash of their id.  The class prior is
    the toxic share among labelled training rows.
    """
    known = labels.where(training_row() & F.col("toxic").isNotNull())
    prior = known.agg(F.avg("toxic")).first()[0]
    draw = F.xxhash64(F.lit("toxicity"), "doc_id")
    confirmed = known.where("toxic = 1").select("doc_id").distinct().orderBy(draw).limit(max_confirmed)
    unlabelled = docs.where(training_row()).select("doc_id").distinct().orderBy(draw).limit(max_unlabelled)
    chosen = confirmed.withColumn("confirmed", F.lit(True)).union(unlabelled.withColumn("confirmed", F.lit(False)))
    sample = text_features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).toArrow()
    toxic = np.array(sample.column("confirmed").to_pylist(), bool)
    sets = [np.asarray(s.values, np.int64).view(np.uint64) for s in sample.column("features")]
    return fit([s for s, t in zip(sets, toxic, strict=True) if t], [s for s, t in zip(sets, toxic, strict=True) if not t], prior or 0.0)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs``, packed in ``row``, with the ``toxicity`` (0 to 1) of
    each whole text.  Null and empty texts have no features and get the model's
    score for that."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("row").field("text").cast(pa.binary())
            scores = [model.score(found) for found in feature_sets(text.as_py() or b"" for text in texts)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(scores, pa.float64())], names=["row", "toxicity"])

    return rows.mapInArrow(score, T.StructType([*rows.schema.fields, T.StructField("toxicity", T.DoubleType())]))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows scored ``threshold`` or more, all columns unchanged."""
    return score_documents(docs, learn(docs, labels)).where(F.col("toxicity") < threshold).select("row.*")


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from ``labels`` and score every row of ``docs``: ``doc_id``,
    ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5)."""
    scored = score_documents(docs.select("doc_id", "text"), learn(docs, labels))
    return scored.select("row.doc_id", "toxicity").select(
        "doc_id",
        F.coalesce(~training_row(), F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled ones."""
    return toxicity_report(corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels"))
