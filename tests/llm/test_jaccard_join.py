import random

import numpy as np
import pytest

from tests.llm.rows import documents, odd_texts, words
from vatio.llm import jaccard_join


def shingles(text, width):
    found = (text or "").encode().lower().split()
    return {tuple(found[i : i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def plain_groups(sets, percent):
    """The smallest member each set reaches, by comparing all pairs."""
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return label


def edited(text, changes, seed):
    draw, out = random.Random(seed), text.split()
    for _ in range(changes):
        out[draw.randrange(len(out))] = f"edit{draw.randrange(10**6)}"
    return " ".join(out)


@pytest.mark.parametrize("block_sets", [7, 2_048])
def test_groups_match_all_pairs(spark, monkeypatch, block_sets):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block_sets)
    base = [words(s, n) for s, n in ((10, 200), (11, 40), (12, 9))]
    texts = odd_texts() + [edited(base[i % 3], i % 4, i) for i in range(60)]
    found = {r["doc_id"]: r for r in jaccard_join.similar_documents(documents(spark, texts)).collect()}
    sets = [shingles(t, 4) for t in texts]
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(texts))] == plain_groups(sets, 85)


def test_regions_around_documents_lose_no_link():
    draw = np.random.default_rng(3)
    sets = []
    for _ in range(40):
        base = draw.integers(0, 2**40, 50).astype(np.uint64)
        for _ in range(8):
            copy = base.copy()
            copy[: draw.integers(0, 7)] = draw.integers(0, 2**40)
            sets.append(np.unique(copy))
    order = draw.permutation(len(sets))
    sets = [sets[i] for i in order]
    assert jaccard_join.link_sets(sets, 85).tolist() == plain_groups([set(s.tolist()) for s in sets], 85)


def test_one_document_of_each_group_stays(spark):
    base = words(20, 100)
    docs = documents(spark, [base, edited(base, 1, 1), None, "", words(21, 100), base], [5, 3, 1, None, 2, 9])
    kept = jaccard_join.drop_similar(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 3]


def test_texts_that_share_an_id_are_judged_on_their_own(spark):
    one, two, three, clean = (words(s, 100) for s in (30, 31, 32, 33))
    texts = [one, edited(one, 1, 1), clean, two, edited(two, 1, 2), three, three]
    kept = [r["text"] for r in jaccard_join.drop_similar(documents(spark, texts, [1, 2, 2, 3, 3, 4, 4])).collect()]
    assert len(kept) == 4
    assert {one, clean, three} < set(kept)


def test_empty_table(spark):
    assert jaccard_join.similar_documents(documents(spark, ["a"]).where("false")).count() == 0


def family(spark, sets, parts):
    """One made-up family, its sets dealt over ``parts`` groups."""
    members = spark.range(sets).selectExpr("id * 7919 as set_key", "id as doc_id", "0L as family", "50L as n_shingles")
    groups = spark.range(sets).selectExpr("id * 7919 as node", f"id % {parts} * 7919 as root")
    return jaccard_join.sized_families(members), groups


def test_work_for_a_family_grows_with_its_size(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 50)
    for sets in (1_000, 4_000):
        members, groups = family(spark, sets, 1)
        sent = jaccard_join.own_block_meetings(members).selectExpr("inline(meetings)").count()
        assert sets <= sent < 2 * sets
        assert jaccard_join.remaining_meetings(members, groups).isEmpty()


def test_sets_outside_the_largest_group_meet_all_others(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 10)
    members, groups = family(spark, 90, 3)
    groups = groups.where("node != root")
    root = {r["node"]: r["root"] for r in groups.collect()}
    met = {}
    for r in jaccard_join.remaining_meetings(members, groups).selectExpr("set_key", "inline(meetings)").collect():
        met.setdefault((r["one"], r["other"]), set()).add(r["set_key"])
    together = {(a, b) for sets in met.values() for a in sets for b in sets}
    keys = [i * 7919 for i in range(90)]
    assert all((a, b) in together for a in keys for b in keys if root.get(a, a) != root.get(b, b))
