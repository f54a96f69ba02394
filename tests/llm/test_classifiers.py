"""Accuracy on held-out rows.  All texts, insults included, are made up."""

import random

import pytest

from tests.llm.rows import documents, odd_texts, words
from vatio.llm import quality, toxicity

INSULTS = ["grumblefink", "snotwhistle", "muckbrain"]


@pytest.fixture(scope="module")
def corpus(spark):
    draw, texts, labels = random.Random(5), odd_texts(), []
    texts = texts + [None] * 4
    for i in range(len(texts), 900):
        text, toxic, good = words(i, draw.randint(20, 200)), i % 6 == 0, i % 5 != 0
        if toxic:
            parts = text.split()
            for _ in range(3):
                parts.insert(draw.randrange(len(parts)), draw.choice(INSULTS))
            text = " ".join(parts)
        if not good:
            text = text.upper().replace(" ", "!! ")
        texts.append(text)
        labels.append((i, int(good), int(toxic)))
    labels += [(0, None, None), (10**9, 1, 1)]
    return documents(spark, texts).cache(), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), labels


@pytest.mark.parametrize(("report", "column"), [(toxicity.toxicity_report, 2), (quality.quality_report, 1)])
def test_held_out_accuracy(corpus, report, column):
    docs, labels, truth = corpus
    rows = {r["doc_id"]: r for r in report(docs, labels).collect()}
    assert len(rows) == 900 and all(0 <= r["score"] <= 1 for r in rows.values())
    held = [(rows[t[0]]["predicted"], t[column]) for t in truth if t[0] in rows and rows[t[0]]["held_out"] and t[column] is not None]
    assert len(held) > 100
    assert sum(a == b for a, b in held) / len(held) > 0.95


def test_toxic_rows_go_and_columns_stay(corpus):
    docs, labels, truth = corpus
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    left = {r["doc_id"] for r in kept.select("doc_id").collect()}
    assert {0, 1, 2} <= left
    assert len([t for t in truth if t[2] == 0 and t[0] not in left]) < 20


@pytest.mark.parametrize("report", [toxicity.toxicity_report, quality.quality_report])
def test_empty_tables(corpus, report):
    docs, labels, _ = corpus
    assert report(docs.where("false"), labels).count() == 0
    assert report(docs.limit(5), labels.where("false")).count() == 5
