import random
import re

import numpy as np
import pytest

from tests.llm.rows import documents, odd_texts, words
from vatio.llm import decontaminate
from vatio.llm.word_index import WordIndex

WORD = re.compile(b"[0-9a-z\x80-\xff]+")


def plain_hits(texts, items, width):
    """Words, covered words and items of each text, window by window."""
    windows = []
    for item, text in items:
        found = WORD.findall((text or "").encode().lower())
        windows += [(item, found[i : i + width]) for i in range(max(1, len(found) - width + 1)) if found]
    out = []
    for text in texts:
        own, hit, seen = WORD.findall((text or "").encode().lower()), set(), set()
        places = {}
        for i, word in enumerate(own):
            places.setdefault(word, []).append(i)
        for item, window in windows:
            for i in places.get(window[0], []):
                if own[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    seen.add(item)
        out.append((len(own), hit, sorted(seen - {None})))
    return out


@pytest.mark.parametrize("seed", range(6))
def test_index_finds_every_place(seed):
    draw = np.random.default_rng(seed)
    text = draw.integers(0, [2, 3, 9, 200, 1, 40][seed], 500).astype(np.uint64)
    ends = np.append(np.unique(draw.integers(1, 500, [1, 0, 20, 90, 7, 3][seed])), 500)
    index = WordIndex.load(WordIndex.build(text, ends))
    shown = np.insert(text.astype(np.int64), ends, -1).tolist()
    for length in (1, 2, 5):
        starts = draw.integers(0, 500 - length, 30)
        phrases = np.concatenate([text[s : s + length] for s in starts])
        low, high = index.search(index.symbols(phrases), np.arange(1, 31) * length - 1, np.full(30, length))
        for i, (a, b) in enumerate(zip(low, high, strict=True)):
            phrase = phrases[i * length : (i + 1) * length].tolist()
            want = [p for p in range(len(shown)) if shown[p : p + length] == phrase]
            assert sorted(index.locate(np.arange(a, b)).tolist()) == want


@pytest.mark.parametrize(("width", "shard_words", "item_words"), [(10, 1 << 19, 1 << 22), (4, 50, 1 << 22), (3, 64, 60)])
def test_spans_match_every_window(spark, width, shard_words, item_words):
    draw = random.Random(width)
    # Made-up benchmark: passages, short items, repeated and missing ones.
    items = [(i, words(50 + i, n)) for i, n in enumerate([30, 12, 10, 4, 1, 25, 0])] + [(7, words(50, 30)), (None, words(90, 15)), (8, None), (1, "One TWO")]
    pool = [text for _, text in items if text] + [words(200 + i, 9) for i in range(6)]
    texts = [" ".join(draw.choices(pool, k=draw.randint(0, 5))) for _ in range(40)] + odd_texts()
    texts += [" ".join(words(51, 12).split()[:-1]).upper(), words(52, 10).replace(" ", ".-\n"), "x" * 600_000 + " " + words(52, 10)]
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, words int")
    index = decontaminate.index_texts(documents(spark, texts), width, shard_words)
    rows = {r["doc_id"]: r for r in decontaminate.find_items(index, benchmark, width, shard_words, item_words).collect()}
    assert len(rows) == len(texts)
    for i, (size, hit, seen) in enumerate(plain_hits(texts, [(None if k is None else str(k), t) for k, t in items], width)):
        covered = [w for s in rows[i]["spans"] for w in range(s["start"], s["end"])]
        assert (rows[i]["n_words"], covered, rows[i]["items"]) == (size, sorted(hit), seen)
        assert all(a["end"] < b["start"] for a, b in zip(rows[i]["spans"], rows[i]["spans"][1:]))


def test_missing_ids_and_empty_tables(spark):
    docs = documents(spark, [words(1, 12), words(1, 12), None], [None, 3, 3])
    benchmark = documents(spark, [words(1, 12)]).withColumnRenamed("doc_id", "item_id")
    rows = decontaminate.contaminated_spans(docs, benchmark).collect()
    assert sorted((r["doc_id"] or 0, len(r["spans"])) for r in rows) == [(0, 1), (3, 0), (3, 1)]
    assert decontaminate.contaminated_spans(docs.where("false"), benchmark).count() == 0
    assert {len(r["spans"]) for r in decontaminate.contaminated_spans(docs, benchmark.where("false")).collect()} == {0}
