"""Exact near-duplicate groups by a metric-space join on word shingles.

A document is the set of its word shingles; two documents link when the Jaccard
similarity of their sets reaches a threshold.  The Jaccard distance is a metric,
so sets can be split into regions around pivots, and two sets within reach of
each other always meet in some region:

1. The first pivots are single shingles.  A set lies near each shingle it holds,
   and by the threshold linked sets must share a number of their least common
   ones.  Each set goes to just those regions, and a set that meets others of
   its size in too few of them can't be linked to any.  Frequencies of all
   shingles, counted in a table of fixed size, keep common passages out of these
   regions.
2. Regions that share sets form families.  A large family is cut into blocks of
   bounded size, and a few of its sets, as pivots, join every block.  Sets that
   reach the same pivot are one group by then, so only sets outside the family's
   largest group still meet the other blocks.
3. Within a task, documents act as pivots as well: each set goes to its nearest
   pivot, and also to those which the triangle inequality cannot rule out, and
   regions are split again until they are small or no longer shrink; then all
   pairs are compared.

Equal sets are one member throughout, tasks return no more links than members,
and components of the links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vatio.llm.components import connected_components
from vatio.llm.hashing import mix, shingle_sets
from vatio.llm.tables import corpus_table, materialize

WIDTH, PERCENT = 4, 85
CELL_BITS = 20
ID_BITS = 26
PART_CELLS = 1 << 14
BLOCK_SETS, BLOCK_SHINGLES = 2_048, 2_000_000
LEAF_SETS, PIVOTS = 96, 8


def set_key(shingles: np.ndarray) -> int | None:
    """A 64-bit name for a set; null for the empty one."""
    return int(mix(shingles + np.uint64(len(shingles))).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else None


def cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def binary_texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary").alias("text"))


def sets_of(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    return shingle_sets((text.as_py() or b"" for text in batch.column("text")), width)


def profile(docs: DataFrame, width: int) -> DataFrame:
    """A row for each document (``doc_id``, ``n_shingles``, ``set_key``, ``text_key``),
    and for each task the number of shingles in every cell (``part``, ``counts``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            sizes, keys, seen = [], [], []
            for shingles in sets_of(batch, width):
                sizes.append(len(shingles))
                keys.append(set_key(shingles))
                seen.append(cells(shingles))
            counts += np.bincount(np.concatenate(seen), minlength=len(counts)) if seen else 0
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.list_(pa.int64())), batch.column("text_key")],
                names=["doc_id", "n_shingles", "set_key", "part", "counts", "text_key"],
            )
        parts = list(counts.reshape(-1, PART_CELLS)) if counts.any() else []
        none = pa.nulls(len(parts), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.list_(pa.int64())), none],
            names=["doc_id", "n_shingles", "set_key", "part", "counts", "text_key"],
        )

    keyed = binary_texts(docs).withColumn("text_key", F.xxhash64("text"))
    return keyed.mapInArrow(run, "doc_id long, n_shingles long, set_key long, part int, counts array<long>, text_key long")


def cell_frequencies(profiled: DataFrame) -> np.ndarray:
    """Shingles of the whole corpus per cell, a table of fixed size."""
    counts = profiled.where("part is not null").select("part", F.posexplode("counts").alias("at", "n"))
    counts = counts.groupBy((F.col("part") * PART_CELLS + F.col("at")).alias("cell")).agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << CELL_BITS, np.uint32)
    out[counts.column("cell").to_numpy()] = np.minimum(counts.column("n").to_numpy(), 2**32 - 1)
    return out


def region_entries(docs: DataFrame, frequency: np.ndarray, width: int, percent: int) -> DataFrame:
    """The single-shingle regions each set goes to: ``pivot``, ``set_key`` and in how
    many of them any linked set must meet it (``meetings``), with the logarithm of
    its size to the base 100/percent (``size_class``).

    Linked sets of sizes n and m share at least t = percent/100 * max(n, m)
    shingles.  In any common order, the first n - t + k of one and the first
    m - t + k of the other then share at least k.  Here k is a twentieth of the
    smaller size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        class_width = np.log(100 / percent) + 1e-6  # a little wider, so that rounding can't part linked sizes
        for batch in batches:
            pivots, keys, meetings, classes = ([np.zeros(0, t)] for t in (np.uint64, np.int64, np.int32, np.int32))
            for shingles in sets_of(batch, width):
                key = set_key(shingles)
                if key is None or key in done:
                    continue
                done.add(key)
                shared = (percent * len(shingles) + 99) // 100
                reach = len(shingles) - shared + len(shingles) // 20 + 1
                rarest = np.argsort(frequency[cells(shingles)], kind="stable")[:reach]
                pivots.append(shingles[rarest])
                keys.append(np.full(len(rarest), key))
                meetings.append(np.full(len(rarest), shared // 20 + 1, np.int32))
                classes.append(np.full(len(rarest), np.log(len(shingles)) / class_width, np.int32))
            columns = [np.concatenate(pivots).view(np.int64), *map(np.concatenate, (keys, meetings, classes))]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["pivot", "set_key", "meetings", "size_class"])

    return binary_texts(docs).mapInArrow(run, "pivot long, set_key long, meetings int, size_class int")


def shared_regions(entries: DataFrame) -> DataFrame:
    """``entries`` of regions with several sets, with the region's smallest ``home``."""
    regions = entries.groupBy("pivot").agg(F.min("set_key").alias("home"), F.max("set_key").alias("last")).where("home < last")
    return entries.drop("home").join(regions.select("pivot", "home"), "pivot")


def possible_links(entries: DataFrame) -> DataFrame:
    """Links (``set_key``, ``home``) that connect all sets which may be similar.

    The sizes of linked sets are in the same class or in neighbouring ones, so
    each region is divided by size: a set goes to its own class and the next."""
    sized = shared_regions(entries).select(
        "set_key", "meetings", F.explode(F.array("size_class", F.col("size_class") + 1)).alias("sizes"), "pivot"
    )
    shared = sized.select(F.xxhash64("pivot", "sizes").alias("pivot"), "set_key", "sizes", "meetings")
    for _ in range(2):
        shared = materialize(shared_regions(shared), "shingle-regions")
        enough = shared.groupBy("set_key", "sizes").agg((F.count(F.lit(1)) >= F.first("meetings")).alias("enough")).where("enough")
        shared = shared.join(enough.drop("enough"), ["set_key", "sizes"])
    return shared_regions(shared).where("set_key != home").select("set_key", "home")


def id_bit() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(1 << ID_BITS))


def id_filter(ids: DataFrame) -> np.ndarray:
    """Bits at the hashes of ``ids``: a table of fixed size by which tasks skip most
    other documents.  What it lets through by chance, a join sorts out."""
    bit = F.expr("shiftleft(1L, int(pmod(xxhash64(doc_id), 32)))")
    found = ids.groupBy(F.shiftright(id_bit(), 5).cast("int").alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    out = np.zeros(1 << (ID_BITS - 5), np.uint32)
    out[found.column("word").to_numpy()] = found.column("bits").to_numpy()
    return out


def shared_with(codes: np.ndarray, owner: np.ndarray, m: int, chosen: np.ndarray) -> np.ndarray:
    """Shared shingles of each of ``m`` sets with a few ``chosen`` ones.

    ``codes`` are the shingles of all sets, ``owner`` the set of each."""
    out = np.zeros((m, len(chosen)), np.int64)
    for column, pivot in enumerate(chosen):
        held = np.zeros(int(codes.max(initial=0)) + 1, bool)
        held[codes[owner == pivot]] = True
        out[:, column] = np.bincount(owner[held[codes]], minlength=m)
    return out


def shared_by_all(codes: np.ndarray, owner: np.ndarray, m: int) -> np.ndarray:
    """Shared shingles of every two of ``m`` sets.

    Shingles that many sets hold are counted by a matrix product, the others
    pair by pair."""
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    start = np.flatnonzero(np.diff(codes, prepend=-1))
    holders = np.diff(np.append(start, len(codes)))
    common = np.repeat(holders > max(8, m // 32), holders)
    out = np.zeros((m, m), np.float32)
    names, at = np.unique(codes[common], return_inverse=True)
    for low in range(0, len(names), 2048):
        inside = (at >= low) & (at < low + 2048)
        have = np.zeros((m, min(2048, len(names) - low)), np.float32)
        have[owner[common][inside], at[inside] - low] = 1
        out += have @ have.T
    codes, owner = codes[~common], owner[~common]
    pairs, step = [np.zeros(0, np.int64)], 1
    while len(codes) > step and (same := codes[step:] == codes[:-step]).any():
        pairs.append(owner[:-step][same] * m + owner[step:][same])
        step += 1
    at, times = np.unique(np.concatenate(pairs), return_counts=True)
    out[at // m, at % m] += times
    out[at % m, at // m] += times
    return out


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position it is linked to, through others too."""
    sizes = np.array([len(s) for s in sets], np.int64)
    names, codes = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(codes, minlength=len(names)) > 1
    renumbered = np.cumsum(shared) - 1
    codes, owner = renumbered[codes[shared[codes]]], owner[shared[codes]]
    label = np.arange(len(sets))
    reach = 1 - percent / 100

    def join(members: np.ndarray, codes: np.ndarray, owner: np.ndarray) -> None:
        m, size = len(members), sizes[members]
        if m > LEAF_SETS:
            pivots = np.linspace(0, m - 1, PIVOTS).astype(int)
            common = shared_with(codes, owner, m, pivots)
            distance = 1 - common / (size[:, None] + size[pivots] - common)
            near = distance <= distance.min(axis=1)[:, None] + 2 * reach + 1e-6
            if np.sum(near.sum(axis=0) ** 2.0) <= 0.5 * m**2:
                for region in near.T:
                    inside = np.flatnonzero(region)
                    place = np.cumsum(region) - 1
                    own = region[owner]
                    join(members[inside], codes[own], place[owner[own]])
                return
        common = shared_by_all(codes, owner, m)
        linked = np.empty((m, m), bool)
        strips = [slice(at, at + 256) for at in range(0, m, 256)]  # wide numbers for a few rows at a time
        for rows in strips:
            linked[rows] = (100 + percent) * common[rows].astype(np.int64) >= percent * (size[rows, None] + size)
        np.fill_diagonal(linked, True)
        while True:
            least = np.concatenate([np.where(linked[rows], label[members], len(sets)).min(axis=1) for rows in strips])
            if (least == label[members]).all():
                return
            for old, new in sorted({(o, n) for o, n in zip(label[members].tolist(), least.tolist(), strict=True) if o != n}):
                label[label == label[old]] = label[new]

    join(np.arange(len(sets)), codes, owner)
    return label


def block_count(sets: Column, shingles: Column) -> Column:
    """How many blocks of bounded size hold that many sets."""
    return F.ceil(F.greatest(sets / BLOCK_SETS, shingles / BLOCK_SHINGLES)).cast("int")


def sized_families(members: DataFrame) -> DataFrame:
    """``members`` with the number of ``sets`` and ``blocks`` of their family."""
    sizes = members.groupBy("family").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles"))
    return members.join(sizes.select("family", "sets", block_count(F.col("sets"), F.col("shingles")).alias("blocks")), "family")


def own_block_meetings(members: DataFrame) -> DataFrame:
    """``meetings`` of each set within its own block.

    A few sets of each divided family, its pivots, join all of its blocks.  All
    sets within reach of a pivot are one group, wherever they are.  Pivots fill
    half a block at most."""
    draw = F.pmod(F.xxhash64("set_key"), F.lit(1 << 52)) / (1 << 52)
    pivot = (F.col("blocks") > 1) & (draw < F.least(PIVOTS / F.col("sets"), 0.5 / F.col("blocks")))
    own = F.array(F.expr("int(pmod(set_key, blocks))"))
    blocks = F.when(pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(own)
    return members.withColumn("meetings", F.transform(blocks, lambda b: F.struct(b.alias("one"), b.alias("other"))))


def remaining_meetings(members: DataFrame, groups: DataFrame) -> DataFrame:
    """``meetings`` of the sets that may have links besides those in ``groups``.

    Sets of one group need no further comparison with each other.  So the largest
    group of each divided family meets only the sets outside it, and those meet
    one another.  A family that is one group by now has no meetings."""
    known = groups.select(F.col("node").alias("set_key"), "root")
    found = members.where("blocks > 1").drop("sets", "blocks").join(known, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    sizes = found.groupBy("family", "root").agg(F.count(F.lit(1)).alias("sets"), F.sum("n_shingles").alias("shingles"))
    families = sizes.groupBy("family").agg(
        F.max(F.struct("sets", "root", "shingles")).alias("largest"), F.sum("sets").alias("sets"), F.sum("shingles").alias("shingles")
    )
    outside = block_count(F.col("sets") - F.col("largest.sets"), F.col("shingles") - F.col("largest.shingles"))
    families = families.select(
        "family", F.col("largest.root").alias("largest"), block_count(F.col("largest.sets"), F.col("largest.shingles")).alias("inner"), outside.alias("outer")
    )
    block = F.expr("int(if(root = largest, pmod(set_key, inner), inner + pmod(set_key, outer)))")
    partners = F.expr("filter(sequence(if(root = largest, inner, 0), inner + outer - 1), b -> b != block)")
    meetings = F.transform(partners, lambda b: F.struct(F.least("block", b).alias("one"), F.greatest("block", b).alias("other")))
    found = found.join(families.where("outer > 0"), "family").withColumn("block", block)
    return found.select("family", "doc_id", "set_key", meetings.alias("meetings"))


def meeting_links(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) that connect each group among the sets of each meeting.

    ``members`` names, for each set, one document that has it, and its ``meetings``."""
    wanted = id_filter(members)

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((wanted[bit >> 5] >> (bit & 31).astype(np.uint32)) & 1 == 1))
            found = list(sets_of(batch, width))
            columns = [batch.column("doc_id"), pa.array(map(set_key, found), pa.int64()), pa.array([s.tobytes() for s in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "set_key", "shingles"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
            label = link_sets(sets, percent)
            names = np.array(keys)
            own = label != np.arange(len(label))
            return pa.RecordBatch.from_arrays([pa.array(names[own]), pa.array(names[label[own]])], names=["a", "b"])

        current, keys, sets = None, [], []
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("family", "one", "other", "set_key", "shingles")), strict=True)
            for family, one, other, key, shingles in rows:
                if (family, one, other) != current:
                    if len(keys) > 1:
                        yield links(keys, sets)
                    current, keys, sets = (family, one, other), [], []
                keys.append(key)
                sets.append(np.frombuffer(shingles, np.uint64))
        if len(keys) > 1:
            yield links(keys, sets)

    sets = (
        binary_texts(docs)
        .withColumn("bit", id_bit())
        .mapInArrow(read_sets, "doc_id long, set_key long, shingles binary")
        .join(members.select("family", "doc_id", "set_key", "meetings"), ["doc_id", "set_key"])
        .select("family", F.inline("meetings"), "set_key", "shingles")
    )
    meeting = ["family", "one", "other"]
    return sets.repartition(*meeting).sortWithinPartitions(*meeting, "set_key").mapInArrow(meet, "a long, b long")


def family_groups(docs: DataFrame, members: DataFrame, width: int, percent: int) -> DataFrame:
    """The group (``node``, ``root``) of each linked set within the families."""
    members = sized_families(members)
    links = meeting_links(docs, own_block_meetings(members), width, percent)
    if members.where("blocks > 1").isEmpty():
        return connected_components(links)
    groups = materialize(connected_components(links), "block-groups")
    remaining = materialize(remaining_meetings(members, groups), "remaining-meetings")
    if remaining.isEmpty():
        return groups
    return connected_components(groups.toDF("a", "b").union(meeting_links(docs, remaining, width, percent)))


def group_sets(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The profile of every row, and the group (``root``) of every shingle set."""
    profiled = materialize(profile(docs, width), "shingle-profile")
    documents = profiled.where("part is null").select("doc_id", "n_shingles", "set_key", "text_key")
    usable = docs.where("doc_id is not null")
    sets = documents.where("doc_id is not null and set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles")
    )
    entries = region_entries(usable, cell_frequencies(profiled), width, percent)
    families = connected_components(possible_links(entries)).select(F.col("node").alias("set_key"), F.col("root").alias("family"))
    members = materialize(families.join(sets, "set_key"), "shingle-families")
    groups = family_groups(usable, members, width, percent)
    root = F.coalesce("root", "set_key")
    rooted = sets.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").select("set_key", "doc_id", root.alias("root"))
    return documents, materialize(rooted, "shingle-groups")


def similar_documents(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """The group of near duplicates of every row of ``docs``.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    ``doc_id`` reachable by links.  Documents link when the Jaccard similarity of
    their ``width``-word shingle sets is at least ``percent`` / 100.  A text with
    fewer words is one shingle; null and empty texts, and texts without words,
    have no shingles and link with nothing.  A row without ``doc_id`` links with
    nothing and has no component.  Repeated rows get the same answer.
    """
    documents, rooted = group_sets(docs, width, percent)
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = rooted.join(least, "root").select("set_key", "component_id")
    return documents.join(components, "set_key", "left").select(
        "doc_id", "n_shingles", F.expr("if(doc_id is null, null, coalesce(component_id, doc_id))").alias("component_id")
    )


def drop_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, one with the smallest
    ``doc_id``; rows without ``doc_id`` or words stay.  Columns are unchanged.

    Rows are told apart by ``doc_id`` and text, so texts that share an id are
    judged on their own."""
    documents, rooted = group_sets(docs, width, percent)
    members = documents.where("doc_id is not null").join(rooted.select("set_key", "root"), "set_key")
    row = F.struct("doc_id", "text_key")
    leaders = members.groupBy("root").agg(F.min(row).alias("leader"))
    judged = members.join(leaders, "root").groupBy("doc_id", "text_key").agg(F.first(row == F.col("leader")).alias("leads"), F.count(F.lit(1)).alias("n"))
    judged = materialize(judged.where("not leads or n > 1").select(F.col("doc_id").alias("owner"), "text_key", "leads"), "similar-rows")

    text_key = F.xxhash64(F.col("text").cast("string").cast("binary"))
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("doc_id").cast("long").alias("owner"), text_key.alias("text_key"))
    keys = ["owner", "text_key"]
    kept = rows.join(judged, keys, "left_anti").select("row.*")
    repeated = judged.where("leads")
    if repeated.isEmpty():
        return kept
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(F.lit(0)))
    return kept.union(rows.join(repeated, keys).withColumn("place", place).where("place = 1").select("row.*"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents on four-word shingles at 85 percent."""
    return similar_documents(corpus_table(spark, tables_dir, "documents"))
