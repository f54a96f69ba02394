"""Mixing the sources of a corpus to target weights, in words, to the word.

Each source gets a budget of words.  Whole repeats of a source use up most of
it; the rest is a subset-sum problem over the source's documents.  Documents are
counted by exact length, an even share of every length is taken first, and a
bounded knapsack over the remaining counts fits what is left.  The documents of
each length are then picked by a seeded draw, so reruns agree.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm.tables import corpus_table, materialize

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
SEED = 17
# Words that a knapsack fits at most.
MAX_FIT = 1 << 17


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text.cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], weights: Sequence[float], max_repeats: int) -> dict[str | None, float]:
    """Words each source should give, summing to the size of the corpus.

    Sources take ``weights`` in turn, in code point order with null last.  A
    target stops at ``max_repeats`` times its source; the excess is shared anew
    by weight among the others until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets, left, open_sources = {}, float(sum(sizes.values())), list(order)
    while open_sources:
        total = sum(weight[s] for s in open_sources)
        full = [s for s in open_sources if left * weight[s] / total > max_repeats * sizes[s]]
        if not full:
            return targets | {s: left * weight[s] / total for s in open_sources}
        for s in full:
            targets[s] = float(max_repeats * sizes[s])
        left = max(0.0, left - sum(targets[s] for s in full))
        open_sources = [s for s in open_sources if s not in targets]
    return targets


def fit_budget(counts: dict[int, int], budget: int) -> dict[int, int]:
    """How many documents of each length to take so that their words sum to
    ``budget``, or to the largest sum below it that is found.

    An even share of every length uses up all but a small rest, which a knapsack over
    the documents left then fits.  The rest is a few times a length that common
    documents have, so one very long document costs nothing.  Only if it can't be met
    is a larger rest tried, up to ``MAX_FIT`` words, and at last documents longer than
    that are taken first.
    """
    counts = {length: n for length, n in counts.items() if length > 0 and n > 0}
    if budget <= 0 or not counts:
        return {}
    lengths, short, reach = sorted(counts), 0, 0
    for reach in lengths:
        short += reach * counts[reach]
        if short >= 16 * reach:
            break
    rests = [4 * reach]
    while rests[-1] < min(4 * lengths[-1], MAX_FIT):
        rests.append(min(4 * rests[-1], MAX_FIT))
    if budget <= MAX_FIT:
        rests.append(budget)
    best: dict[int, int] = {}
    for rest in rests:
        best = max(best, fit_rest(counts, budget, rest), key=words_taken)
        if words_taken(best) == budget:
            return best
    if lengths[-1] > MAX_FIT:
        long, left = {}, budget
        for length in reversed(lengths):
            if length > MAX_FIT:
                long[length] = min(counts[length], left // length)
                left -= length * long[length]
        others = {length: n for length, n in counts.items() if length <= MAX_FIT}
        best = max(best, long | fit_budget(others, left), key=words_taken)
    return best


def words_taken(taken: dict[int, int]) -> int:
    return sum(length * n for length, n in taken.items())


def fit_rest(counts: dict[int, int], budget: int, rest: int) -> dict[int, int]:
    """Take an even share of every length, which leaves ``rest`` words or more, and
    fit these with a knapsack (``MAX_FIT`` words at most)."""
    even, total, taken, used, seen = max(0, budget - rest), words_taken(counts), {}, 0, 0
    for length in sorted(counts, reverse=True):
        seen += length * counts[length]
        taken[length] = max(0, min(counts[length], (even * seen // total - used) // length))
        used += taken[length] * length
    rest = min(budget - used, MAX_FIT)
    reachable, steps = 1, []
    for length in random.Random(budget).sample(sorted(taken), len(taken)):
        spare, part = counts[length] - taken[length], 1
        while spare > 0 and length <= rest and not reachable >> rest & 1:
            part = min(part, spare)
            steps.append((length, part, reachable))
            reachable |= (reachable << length * part) & ((1 << rest + 1) - 1)
            spare, part = spare - part, part * 2
    best = reachable.bit_length() - 1
    for length, part, before in reversed(steps):
        if not before >> best & 1:
            taken[length] += part
            best -= length * part
    return taken


def draw_rows(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` packed in ``row``, with its source, size and seeded draw."""
    text = F.col("text").cast("string")
    return docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("source_key"),
        word_count(text).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", text).alias("draw"),
    )


def plan_mix(drawn: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """For each source and length: repeats of every document, and the highest
    draw that gets one copy more.

    The driver holds one row per source.  The draw that closes a length's
    selection is found in the slice of draws where the count is reached, so a
    length shared by any number of documents is never sorted in one task.
    """
    sliced = drawn.groupBy("source_key", "size", F.shiftright("draw", 54).alias("slice")).agg(F.count(F.lit(1)).alias("held"))
    sliced = materialize(sliced, "mix-counts")
    sizes = {k[1:] if k else None: int(n) for k, n in sliced.groupBy("source_key").agg(F.sum(F.col("size") * F.col("held"))).collect()}
    targets = source_targets(sizes, weights, max_repeats)

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        key = lengths["source_key"].iloc[0]
        source = key[1:] if key else None
        size, target = sizes[source], targets[source]
        repeats = int(min(max_repeats, target // size)) if size else 0
        budget = round(target - repeats * size) if repeats < max_repeats else 0
        taken = fit_budget(dict(zip(lengths["size"].tolist(), lengths["held"].tolist(), strict=True)), budget)
        return lengths.assign(source_size=size, target=target, repeats=repeats, chosen=[taken.get(n, 0) for n in lengths["size"]])

    lengths = sliced.groupBy("source_key", "size").agg(F.sum("held").alias("held"))
    schema = "source_key string, size long, source_size long, target double, repeats int, chosen long"
    plan = lengths.groupBy("source_key").applyInPandas(lambda pdf: fit(pdf).drop(columns="held"), schema)
    plan = materialize(plan, "mix-plan")

    by_length = Window.partitionBy("source_key", "size").orderBy("slice")
    closing = (
        sliced.withColumn("reached", F.sum("held").over(by_length))
        .join(plan.where("chosen > 0"), ["source_key", "size"])
        .where("reached >= chosen and reached - held < chosen")
        .selectExpr("source_key", "size", "slice", "chosen - reached + held as place")
    )
    in_slice = Window.partitionBy("source_key", "size", "slice").orderBy("draw")
    last = (
        drawn.select("source_key", "size", F.shiftright("draw", 54).alias("slice"), "draw")
        .join(closing, ["source_key", "size", "slice"])
        .withColumn("rank", F.row_number().over(in_slice))
        .where("rank = place")
        .select("source_key", "size", F.col("draw").alias("last_draw"))
    )
    return plan.join(last, ["source_key", "size"], "left")


COPIES = "repeats + int(coalesce(draw <= last_draw, false))"


def mix_report(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """What the mix takes of every row of ``docs``.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (its
    source's, in words) and ``taken`` (words the mix takes, repeats counted).
    Null and empty texts have no words; a null source is a source of its own;
    rows that repeat a ``doc_id`` and text are drawn together; an empty table
    gives no rows.  Other columns are ignored.
    """
    drawn = draw_rows(docs.select("doc_id", "text", "source"), seed)
    drawn = materialize(drawn.select("row.doc_id", "source_key", "size", "draw"), "mix-draws")
    return drawn.join(plan_mix(drawn, weights, max_repeats), ["source_key", "size"]).selectExpr(
        "doc_id", "size", "source_size", "target", f"size * ({COPIES}) as taken"
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each row of ``docs`` as often as the mix takes it, all
    columns unchanged.  Rows without words are in no budget and are left out."""
    drawn = draw_rows(docs, seed)
    narrow = materialize(drawn.select("source_key", "size", "draw"), "mix-draws")
    copies = drawn.where("size > 0").join(plan_mix(narrow, weights, max_repeats), ["source_key", "size"])
    return copies.select("row", F.expr(f"explode(array_repeat(0, {COPIES}))")).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from every document when sources are mixed 1 : 2 : 3 in turn."""
    return mix_report(corpus_table(spark, tables_dir, "documents"))
