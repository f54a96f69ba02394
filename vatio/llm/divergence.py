"""How far the sources of each language differ in the terms they use.

Every pair of sources is compared over the whole vocabulary of its language, which
makes a cube: source by source by term.  The cube is cut along all three axes into
cells.  Each cell is one task's work: it gets the counts of its two blocks of
sources for its block of terms, a slice that is sent to all cells that need it, and
returns a partial divergence for each of its pairs.  Partial divergences are then
summed along the term axis.  A cell holds a bounded number of counts however many
sources and terms there are.

All arithmetic is on whole numbers, so results do not depend on the order of sums.
Shares are in parts of a thousand million, smoothed by two occurrences a term.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm.tables import corpus_table, materialize

MIN_DOCS = 10
TOP_TERMS = 10
SOURCES_PER_BLOCK = 32
TERMS_PER_BLOCK = 8_192
# Terms counted in a task before their counts are passed on.
HELD_TERMS = 400_000

# Letters and all non-ASCII bytes make terms, with A-Z lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def count_terms(docs: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the rows that hold
    it (``docs``).  Each source also has a row with an empty term, so that one
    without terms is known."""

    def rows(counts: dict, held_by: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), count in counts.items():
            terms = list(count)
            in_docs = held_by[lang, source]
            columns = [
                pa.array([lang] * (len(terms) + 1), pa.string()),
                pa.array([source] * (len(terms) + 1), pa.string()),
                pa.array([b"", *terms], pa.binary()).cast(pa.string()),
                pa.array([0, *count.values()], pa.int64()),
                pa.array([0, *(in_docs[t] for t in terms)], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held_by, held = defaultdict(Counter), defaultdict(Counter), 0
        for batch in batches:
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text"), strict=True):
                terms = text.as_py().translate(TERM_BYTES).split()
                distinct = set(terms)
                counts[lang, source].update(terms)
                held_by[lang, source].update(distinct)
                held += len(distinct)
                if held > HELD_TERMS:
                    held = sum(map(len, counts.values()))
                    if held > HELD_TERMS // 2:
                        yield from rows(counts, held_by)
                        counts, held_by, held = defaultdict(Counter), defaultdict(Counter), 0
        yield from rows(counts, held_by)

    read = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("lang", "source", "text")]
    texts = docs.select(read[0].alias("lang"), read[1].alias("source"), read[2].cast("binary").alias("text"))
    counted = texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, exact for any count; at least 1."""
    wide = [c.cast("decimal(28,0)") for c in (count + 2, F.greatest(total + 2 * terms, F.lit(1)))]
    return F.lit(1) + F.call_function("div", wide[0] * F.lit(1_000_000_000).cast("decimal(10,0)"), wide[1])


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def compare_slices(cell: pd.DataFrame) -> pd.DataFrame:
    """Partial divergence of each pair of sources in one cell, over the terms that
    any of its sources uses; ``covered`` counts these."""
    # In order, so that a pair is named alike in every cell.
    source, names = pd.factorize(cell["source"], sort=True)
    term, terms = pd.factorize(cell["term"])
    lead = np.unique(source, return_index=True)[1]
    absent, block = cell["absent"].to_numpy()[lead], cell["block"].to_numpy()[lead]
    shares = np.repeat(absent[:, None], len(terms), axis=1)
    used = term >= 0
    shares[source[used], term[used]] = cell["p"].to_numpy()[used]
    one_block, other_block = cell["one_block"].iloc[0], cell["other_block"].iloc[0]
    found = []
    for one in np.flatnonzero(block == one_block):
        others = np.flatnonzero(block == other_block)
        if one_block == other_block:
            others = others[others > one]
        gap = shares[others] - shares[one]
        value = (gap * gap // (shares[others] + shares[one])).sum(axis=1)
        found.append(pd.DataFrame({"one": names[one], "other": names[others], "one_absent": absent[one], "other_absent": absent[others], "value": value}))
    return pd.concat(found).assign(lang=cell["lang"].iloc[0], terms=cell["terms"].iloc[0], covered=len(terms)) if found else pd.DataFrame(columns=PAIR_COLUMNS)


PAIR_SCHEMA = "lang string, terms long, one string, other string, one_absent long, other_absent long, value long, covered long"
PAIR_COLUMNS = [column.split()[0] for column in PAIR_SCHEMA.split(", ")]


def pair_divergences(shares: DataFrame, sources: DataFrame, per_block: int, terms_per_block: int) -> DataFrame:
    """``lang``, ``one``, ``other`` and their divergence, once for each pair.

    ``shares`` holds the share ``p`` of the terms that a source uses; ``sources``
    the share ``absent`` of all other ``terms`` of its language."""
    blocks = F.ceil(F.col("held") / per_block).cast("long")
    layers = F.greatest(F.ceil(F.col("terms") / terms_per_block), F.lit(1)).cast("long")
    laid = sources.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("lang"))).select(
        "lang", "source", "absent", "terms", F.pmod(F.xxhash64("source"), blocks).alias("block"), blocks.alias("blocks"), layers.alias("layers")
    )
    used = shares.select("lang", "source", "term", "p").join(laid, ["lang", "source"]).withColumn("layer", F.pmod(F.xxhash64("term"), "layers"))
    # One row without a term makes a source known in every layer.
    known = laid.withColumn("layer", F.explode(F.sequence(F.lit(0), F.col("layers") - 1)))
    slices = used.unionByName(known.withColumn("term", F.lit(None).cast("string")).withColumn("p", F.lit(0).cast("long")))
    cells = slices.withColumn("facing", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cells = cells.withColumn("one_block", F.least("block", "facing")).withColumn("other_block", F.greatest("block", "facing"))
    partial = cells.groupBy("lang", "one_block", "other_block", "layer").applyInPandas(lambda cell: compare_slices(cell)[PAIR_COLUMNS], PAIR_SCHEMA)
    sums = partial.groupBy("lang", "terms", "one", "other", "one_absent", "other_absent").agg(
        F.sum("value").alias("value"), F.sum("covered").alias("covered")
    )
    rest = (F.col("terms") - F.col("covered")) * divergence(F.col("one_absent"), F.col("other_absent"))
    return sums.select("lang", "one", "other", (F.col("value") + rest).alias("value"))


def source_divergence(
    docs: DataFrame,
    min_docs: int = MIN_DOCS,
    top_terms: int = TOP_TERMS,
    sources_per_block: int = SOURCES_PER_BLOCK,
    terms_per_block: int = TERMS_PER_BLOCK,
) -> DataFrame:
    """Which sources of a language differ most, and by which terms.

    A language keeps the terms found in at least ``min_docs`` of its rows.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (by falling
    value, then ``item``).  In part ``pair`` the item is each other source of the
    language and the value their divergence over all kept terms; in part ``term`` it
    is one of the ``top_terms`` terms that the source uses more than its language
    does, and the value what it adds to their divergence.

    Null languages, sources and texts are read as empty; a source without terms is
    compared like any other; repeated rows count each time; an empty table gives no
    rows; other columns are ignored.
    """
    counts = materialize(count_terms(docs), "term-counts")
    kept = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = materialize(kept.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    used = materialize(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n"), "used-terms")

    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.na.fill(0, ["total", "terms", "lang_total"])
    sources = materialize(sources.withColumn("absent", share(F.lit(0), F.col("total"), F.col("terms"))), "source-totals")
    shares = used.join(sources, ["lang", "source"]).select(
        "lang", "source", "term",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"),
    )

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pair_divergences(shares, sources.select("lang", "source", "absent", "terms"), sources_per_block, terms_per_block)
    pairs = materialize(pairs, "source-pairs")
    facing = pairs.selectExpr("lang", "one as source", "other as item", "value").union(pairs.select("lang", "other", "one", "value"))
    terms = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    ranked = [rows.withColumn("rank", F.row_number().over(order)) for rows in (facing, terms)]
    return (
        ranked[0].withColumn("part", F.lit("pair")).select(*columns)
        .union(ranked[1].where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns))
    )


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergences between the sources of all documents and their leading terms."""
    return source_divergence(corpus_table(spark, tables_dir, "documents"))
