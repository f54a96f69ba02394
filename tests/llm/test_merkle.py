import hashlib

from tests.llm.rows import documents, odd_texts, words
from vatio.llm import merkle


def test_differing_branches_locate_edits():
    lines = [words(i, 30) for i in range(40)]
    before = merkle.fingerprint("\n".join(lines))
    lines[17] = lines[17].replace(" ", " new ", 1)
    after = merkle.fingerprint("\n".join(lines))
    assert merkle.changed_paragraphs(before, after) == [17]
    assert merkle.changed_paragraphs(before, before) == []
    assert 0.9 < merkle.likeness(before, after) < 1 == merkle.likeness(before, before)


def test_every_small_change_changes_the_root():
    texts = ["", "\n", " ", "a", "a\n", "\na", "a b", "a  b", "b a", "A"]
    assert len({merkle.fingerprint(t)[:32] for t in texts}) == len(texts)


def test_short_paragraphs_keep_their_unchanged_part():
    """Made-up texts of one paragraph: words, one word, a repeated word, no spaces."""
    chinese = ["".join(chr(0x4E00 + ord(c) * 7 + i) for i, c in enumerate(words(seed, 12))) for seed in range(100)]
    texts = [words(seed, n) for seed in range(100) for n in (1, 5, 12, 30)] + chinese + ["word " * n for n in (3, 20, 200)]
    shares = []
    for text in texts:
        kept = text[: len(text) - len(text) // 3]
        shares.append(merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(kept + "X" * (len(text) // 3))))
    assert min(shares) > 0
    assert sum(shares) / len(shares) > 0.4
    late = [merkle.likeness(merkle.fingerprint(t), merkle.fingerprint("X" + t)) for t in chinese]
    assert sum(late) / len(late) > 0.5


def test_next_documents_match_plain_order(spark):
    texts = odd_texts()
    ids = [1_000 - 7 * i for i in range(len(texts))]
    rows = {r["doc_id"]: r for r in merkle.fingerprint_documents(documents(spark, texts, ids)).collect()}
    for i, text in enumerate(texts):
        own, following = text or "", texts[(i + 1) % len(texts)] or ""
        third = len(own) // 3
        edited = own[: len(own) - third] + following[:third]
        row = rows[ids[i]]
        assert (row["n_chars"], row["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        assert (row["fingerprint"], row["edited_fingerprint"]) == (merkle.fingerprint(own), merkle.fingerprint(edited))
        assert row["near_next"] == merkle.likeness(row["fingerprint"], merkle.fingerprint(following))


def test_single_repeated_and_missing_rows(spark):
    assert merkle.fingerprint_documents(documents(spark, ["abc"])).count() == 1
    assert merkle.fingerprint_documents(documents(spark, ["a", "a", "b"], [1, 1, None])).count() == 3
    assert merkle.fingerprint_documents(documents(spark, ["a"]).where("false")).count() == 0
