import random

import pytest

from tests.llm.rows import documents, odd_texts, words
from vatio.llm import suffix_dedup


def plain_removal(texts, length):
    seen, left = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        left.append((bytes(c for c, g in zip(data, gone, strict=True) if not g), len([r for r in bytes(gone).split(b"\0") if r])))
    return left


def passages(seed):
    """Made-up texts over few letters that share passages in many ways."""
    draw = random.Random(seed)
    parts = [words(s, n) for s, n in ((1, 3), (2, 8), (3, 30))] + ["ab" * 40, "a" * 90]
    return ["".join(draw.choices(parts + ["x", "yz", " "], k=draw.randint(0, 9))) for _ in range(60)]


@pytest.mark.parametrize("length", [10, 30, 100])
def test_removal_matches_all_strings(spark, length):
    texts = odd_texts() + passages(length)
    rows = {r["doc_id"]: r for r in suffix_dedup.remove_repeats(documents(spark, texts), length).collect()}
    for i, (kept, runs) in enumerate(plain_removal(texts, length)):
        assert (bytes(rows[i]["kept"]), rows[i]["n_spans"]) == (kept, runs)
        assert rows[i]["n_removed"] == rows[i]["n_bytes"] - len(kept)


def test_missing_ids_repeated_rows_and_empty_table(spark):
    text = words(9, 60)
    rows = suffix_dedup.remove_repeats(documents(spark, [text, text, text, text], [None, 1, 1, 2])).collect()
    assert sorted(((r["doc_id"] or 0), r["n_removed"]) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert suffix_dedup.remove_repeats(documents(spark, ["a"]).where("false")).count() == 0
