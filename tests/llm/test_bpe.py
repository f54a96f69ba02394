import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import documents, odd_texts
from vatio.llm import bpe

CODEC = bpe.TreeCodec(bpe.read_ranks(), leaf_chars=5, window_chars=1)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="abcst '\n\t1é日!.’\u00a0-", max_size=80) | st.text(max_size=60))
def test_tree_gives_the_library_tokens(text):
    tokens = CODEC.encode(text)
    assert tokens == CODEC.codec.encode_ordinary(text)
    assert CODEC.decode(tokens) == text.encode()


def test_documents_come_back_whole(spark):
    texts = odd_texts() + ["x" * 40_000, " " * 40_000]
    found = {r["doc_id"]: r for r in bpe.encode_documents(documents(spark, texts), bpe.read_ranks()).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = CODEC.codec.encode_ordinary(text or "")
        assert found[i]["tokens"] == expected and found[i]["n_tokens"] == len(expected)
        assert found[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, expected)).encode()).hexdigest()
        assert found[i]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()


def test_empty_table(spark):
    assert bpe.encode_documents(documents(spark, ["a"]).where("false"), bpe.read_ranks()).count() == 0
