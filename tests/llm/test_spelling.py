import random
import re
from collections import Counter

import pytest

from tests.llm.rows import documents, odd_texts
from vatio.llm import spelling


def one_edit(a, b):
    """Whether two words differ by one inserted, deleted or replaced letter."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    at = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def plain_variants(texts, min_letters, min_count, ratio):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    count = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    count = {w: n for w, n in count.items() if n >= min_count and len(w) >= min_letters}
    near = {w: [v for v in count if one_edit(w, v)] for w in count}
    best = {w: min(vs, key=lambda v: (-count[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if count[v] >= ratio * count[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), count.get(form.get(w))) for w, n in count.items()}


def misspelt_texts(seed):
    """Made-up words with one or two random edits, some of them common."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcéÉ", k=draw.randint(4, 9))) for _ in range(40)] + ["aaaaaaa", "x" * 3_000]
    texts = []
    for word in words:
        texts += [" ".join([word] * draw.choice([1, 2, 30, 400]))] if len(word) < 100 else [word, word]
        for _ in range(12):
            at, new = draw.randrange(len(word)), draw.choice(["", "a", "é", "ab"])
            typo = word[:at] + new + word[at + draw.randint(0, 1) :]
            texts.append(" ".join([typo.upper() if draw.random() < 0.2 else typo] * draw.randint(1, 4)))
    return texts


@pytest.mark.parametrize(("min_letters", "min_count", "ratio", "blocks"), [(7, 2, 10, 1 << 22), (4, 1, 2, 1 << 22), (4, 1, 3, 60)])
def test_variants_match_all_pairs(spark, min_letters, min_count, ratio, blocks):
    texts = [t for t in odd_texts() if len(t or "") < 1_000] + misspelt_texts(min_letters + ratio)
    rows = spelling.spelling_variants(documents(spark, texts), min_letters, min_count, ratio, blocks).collect()
    got = [(r["word"], r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows]
    assert len(got) == len(set(got)) and set(got) == plain_variants(texts, min_letters, min_count, ratio)


def test_chains_of_forms_end_at_their_root(spark):
    texts = ["abcdefg " * 2, "abcdefgh " * 30, "abcdefghi " * 400]
    rows = {r["word"]: r for r in spelling.spelling_variants(documents(spark, texts)).collect()}
    assert rows["abcdefg"]["form"] == "abcdefgh" and rows["abcdefg"]["root"] == "abcdefghi"


def test_tables_without_words(spark):
    assert spelling.spelling_variants(documents(spark, ["a"]).where("false")).count() == 0
    assert spelling.spelling_variants(documents(spark, [None, "", "short words"])).count() == 0
