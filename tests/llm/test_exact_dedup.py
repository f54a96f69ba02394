import hashlib
import re

import pytest

from tests.llm.rows import documents, odd_texts
from vatio.llm import exact_dedup


def bare(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("bucket_entries", [2, 512])
def test_groups_match_plain_grouping(spark, bucket_entries):
    texts = odd_texts()
    found = {r["doc_id"]: r for r in exact_dedup.group_copies(documents(spark, texts), bucket_entries).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        group = [j for j, other in enumerate(texts) if bare(other) == bare(text)]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        row = found[i]
        assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(group), keep == i)
        assert row["text_sha256"] == hashlib.sha256(bare(text).encode()).hexdigest()


def test_one_row_of_each_group_stays_unchanged(spark):
    texts, ids = ["a b", "ab", "ab", "c", "c", None, ""], [1, 2, 2, None, None, 7, 8]
    docs = documents(spark, texts, ids)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r["text"] or "", r["doc_id"] or 0) for r in kept.collect()) == [("", 7), ("a b", 1), ("c", 0)]


def test_empty_table(spark):
    assert exact_dedup.group_copies(documents(spark, ["a"]).where("false")).count() == 0
    assert exact_dedup.drop_copies(documents(spark, ["a"]).where("false")).count() == 0
