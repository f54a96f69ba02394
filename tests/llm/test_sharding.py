import zlib

import numpy as np

from tests.llm.rows import documents, odd_texts
from vatio.llm import sharding


def test_matrix_keeps_rows_and_shard_sizes():
    rows = [0, 1, 7, 1_000, 250]
    counts = sharding.communication_matrix(rows, 6, seed=1)
    assert counts.sum(axis=1).tolist() == rows
    assert np.ptp(counts.sum(axis=0)) <= 1 and counts.min() >= 0


def test_matrix_follows_the_hypergeometric_law():
    drawn = np.array([sharding.communication_matrix([6, 4], 2, seed)[0, 0] for seed in range(6_000)])
    chance = {k: c / 252 for k, c in zip(range(1, 6), (6, 60, 120, 60, 6), strict=True)}
    for value, expected in chance.items():
        assert abs(np.mean(drawn == value) - expected) < 0.03


def test_matrix_is_kept_as_a_table(spark, monkeypatch):
    monkeypatch.setattr(sharding, "MATRIX_ROWS", 2)
    counts = np.arange(15).reshape(5, 3)
    table = sharding.matrix_table(spark, [0, 2, 3, 5, 8], counts)
    assert {r["part"]: r["ends"] for r in table.collect()} == dict(zip([0, 2, 3, 5, 8], np.cumsum(counts, axis=1).tolist(), strict=True))


def test_shards_are_exact_and_gapless(spark):
    texts = odd_texts() * 12
    rows = sharding.shard_documents(documents(spark, texts), shards=7).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    shards = {}
    for r in rows:
        text = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(text) + 16, zlib.crc32(text))
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1 and len(shards) == 7
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_few_rows_and_empty_table(spark):
    assert sharding.shard_documents(documents(spark, ["a", None]), shards=40).count() == 2
    assert sharding.shard_documents(documents(spark, ["a"]).where("false")).count() == 0
