import random
import re
from collections import Counter

import pytest

from tests.llm.rows import documents, odd_texts
from vatio.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(rows, min_docs, top):
    """Every source compared with every other, term by term."""
    out = set()
    for lang in {r[0] for r in rows}:
        docs = [(source, Counter(TERM.findall(text.translate(LOWER)))) for name, source, text in rows if name == lang]
        held = Counter(t for _, c in docs for t in c)
        kept = {t for t, n in held.items() if n >= min_docs}
        counts = {source: Counter() for source, _ in docs} | {None: Counter()}
        for source, c in docs:
            for t in kept & c.keys():
                counts[source][t] += c[t]
                counts[None][t] += c[t]

        def share(source, t):
            return 1 + 1_000_000_000 * (counts[source][t] + 2) // (counts[source].total() + 2 * len(kept))

        def f(p, q):
            return (p - q) ** 2 // (p + q)

        for source in counts.keys() - {None}:
            pairs = [(-sum(f(share(source, t), share(other, t)) for t in kept), other) for other in counts.keys() - {None, source}]
            terms = [(-f(share(source, t), share(None, t)), t) for t in counts[source] if share(source, t) > share(None, t)]
            out |= {(lang, source, "pair", item, -v, i) for i, (v, item) in enumerate(sorted(pairs), 1)}
            out |= {(lang, source, "term", item, -v, i) for i, (v, item) in enumerate(sorted(terms)[:top], 1)}
    return out


@pytest.mark.parametrize(("min_docs", "per_block", "terms_per_block"), [(10, 32, 8_192), (3, 2, 5)])
def test_divergences_match_all_pairs(spark, min_docs, per_block, terms_per_block):
    draw = random.Random(min_docs)
    terms = ["the", "The", "haus", "élan", "日本", "x1y", "rare"] + [f"{a}{b}" for a in "abcd" for b in "efgh"]
    texts = [" ".join(draw.choices(terms[: 5 + i % 18], k=draw.randint(0, 30))) for i in range(150)] + odd_texts()
    sources = [["big", "b2", None, "c", "é", "none"][min(5, draw.randrange(9))] for _ in texts]
    sources[-1], texts[-1] = "without terms", "12 34"
    langs = [draw.choice(["en", "de", None]) for _ in texts]
    spread = spark.createDataFrame(list(zip(langs, sources, texts, [1] * len(texts), strict=True)), "lang string, source string, text string, term int")
    got = divergence.source_divergence(spread, min_docs, 10, per_block, terms_per_block).collect()
    rows = [(lang or "", source or "", text or "") for lang, source, text in zip(langs, sources, texts, strict=True)]
    assert len(got) == len(set(got)) and set(map(tuple, got)) == plain_divergence(rows, min_docs, 10)


def test_one_source_few_documents_and_empty_table(spark):
    assert divergence.source_divergence(documents(spark, ["a b"], sources=["s"])).count() == 0
    two = divergence.source_divergence(documents(spark, ["a b", "c"], sources=["s", None])).collect()
    assert sorted(map(tuple, two)) == [("en", "", "pair", "s", 0, 1), ("en", "s", "pair", "", 0, 1)]
    assert divergence.source_divergence(documents(spark, ["a"]).where("false")).count() == 0
