"""Encoding, token-id files and shards."""

import os
import zlib

import numpy as np
import pytest
from doorgap.llm import bpe, planes, shards
from tokenizers import Tokenizer


def test_round_trip_and_ids(odd_docs, no_docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    encoding = bpe.load_encoding(path)
    encoded = bpe.encode_documents(odd_docs, path)
    rows = sorted((r["doc_id"] or 0, r["token_ids"]) for r in encoded.collect())
    texts = sorted((r["doc_id"] or 0, encoding.encode_ordinary(r["text"] or "")) for r in odd_docs.collect())
    assert rows == texts
    raw = sorted((r["doc_id"] or 0, bytes(r["content"])) for r in bpe.decode_documents(encoded, path).collect())
    assert raw == sorted((r["doc_id"] or 0, (r["text"] or "").encode()) for r in odd_docs.collect())
    assert bpe.round_trip_digests(no_docs, path).count() == 0


def test_long_texts_are_cut_only_where_no_token_crosses(tokenizers):
    encoding = bpe.load_encoding(os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken"))
    text = "It's  a\t test\n\n of 12 cuts,\x1c of odd   spaces !! and 'quotes' "
    for length in range(1, len(text)):
        parts = list(bpe.safe_parts(text, length))
        assert "".join(parts) == text
        assert sum((encoding.encode_ordinary(p) for p in parts), []) == encoding.encode_ordinary(text)


@pytest.mark.parametrize("kind", ["byte", "bit"])
def test_planes_round_trip(kind):
    ids = np.random.default_rng(1).integers(0, 1 << 32, 1003, dtype=np.uint32)
    assert (planes.from_planes(planes.to_planes(ids, kind), len(ids)) == ids).all()


def test_token_files(odd_docs, no_docs, tokenizers, store, monkeypatch):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    docs = odd_docs.where("doc_id != 12")
    at, want = 0, {}
    for r in docs.orderBy("doc_id").collect():
        ids = [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        want[r["doc_id"]] = (at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    got = planes.document_digests(planes.write_ids(docs, path, 2, store, "ids"))
    assert {r["doc_id"]: tuple(r)[1:] for r in got.collect()} == want
    assert planes.document_digests(planes.write_ids(no_docs, path, 2, store, "none")).count() == 0


def test_shards_hold_the_mixture(spark, odd_docs, no_docs, store):
    docs = spark.range(1000).selectExpr("id as doc_id", "'t' as text", "if(id % 10 < 7, 'large', if(id % 10 < 9, 'small', null)) as source")
    rows = shards.interleaved_shards(docs, 8, 1, store).collect()
    for shard in range(8):
        own = [r for r in rows if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(125))
        assert abs(sum(r["source"] == "large" for r in own) - 87.5) <= 2
    odd = shards.interleaved_shards(odd_docs, 4, 1, store).collect()
    assert len(odd) == odd_docs.count()
    sizes = [sum(r["shard"] == s for r in odd) for s in range(4)]
    assert max(sizes) - min(sizes) <= 1
    assert shards.interleaved_shards(no_docs, 4, 1, store).count() == 0
