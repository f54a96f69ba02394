import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, odd_texts, words
from vatio.llm import mixing


def test_targets_stop_at_three_times_the_source():
    targets = mixing.source_targets({"b": 10, "a": 1_000, None: 500, "c": 0}, (1, 2, 3), 3)
    assert targets["b"] == 30 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1_510)
    assert targets[None] == pytest.approx(targets["a"])  # both have weight 1


@pytest.mark.parametrize("budget", [0, 1, 17, 500, 999, 5_000])
def test_budget_is_met_to_the_word(budget):
    counts = {0: 5, 1: 3, 2: 10, 7: 40, 50: 60, 333: 12}
    taken = mixing.fit_budget(counts, budget)
    assert sum(length * n for length, n in taken.items()) == budget
    assert all(0 <= n <= counts[length] for length, n in taken.items())


def test_unreachable_budget_gets_the_best_sum_below():
    assert mixing.fit_budget({10: 2, 4: 1}, 17) == {10: 1, 4: 1}


@pytest.mark.parametrize("seed", range(40))
def test_fit_equals_the_best_of_all_subsets(seed):
    draw = random.Random(seed)
    counts = {draw.choice([1, 2, 3, 5, 8, 13, 40, 90]) * draw.choice([1, 7]): draw.randint(1, 3) for _ in range(5)}
    sums = {0}
    for length, n in counts.items():
        sums = {s + length * k for s in sums for k in range(n + 1)}
    for budget in draw.sample(range(1, max(sums) + 9), min(9, max(sums))):
        taken = mixing.fit_budget(counts, budget)
        assert all(0 <= n <= counts[length] for length, n in taken.items())
        assert sum(length * n for length, n in taken.items()) == max(s for s in sums if s <= budget)


def test_one_very_long_document_costs_little():
    counts = {length: 3 for length in range(5, 900)} | {30_000: 2, 10_000_000: 1}
    for budget in (1_000_003, 9_999_999, 10_700_001):
        tracemalloc.start()
        taken = mixing.fit_budget(counts, budget)
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        reached = sum(length * n for length, n in taken.items())
        assert reached == min(budget, 10_000_000 * (budget > 10_000_000) + sum(n * c for n, c in counts.items() if n < 10_000_000))
        assert peak < 300_000_000


def test_mix_follows_targets_and_reruns_agree(spark):
    texts = [words(i, 1 + i % 23) for i in range(300)] + odd_texts()
    sources = [["big", "small", None, "x"][min(3, i % 7)] for i in range(len(texts))]
    docs = documents(spark, texts, sources=sources)
    first = {r["doc_id"]: r for r in mixing.mix_report(docs).collect()}
    again = {r["doc_id"]: r for r in mixing.mix_report(docs.repartition(7)).collect()}
    assert first == again and len(first) == len(texts)
    by_source = {}
    for i, row in first.items():
        assert row["size"] == len((texts[i] or "").encode().split())
        assert row["taken"] <= 3 * row["size"]
        by_source.setdefault(sources[i], [row["target"], 0])[1] += row["taken"]
    longest = max(r["size"] for r in first.values())
    assert all(abs(target - taken) <= longest for target, taken in by_source.values())
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(r["taken"] for r in first.values())


def test_empty_table(spark):
    assert mixing.mix_report(documents(spark, ["a"]).where("false")).count() == 0
    assert mixing.mix_documents(documents(spark, ["a"]).where("false")).count() == 0
