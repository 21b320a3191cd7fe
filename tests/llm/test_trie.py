"""The trie encoder against the tokenizers library."""

import os

import pytest
from doorgap.llm import trie
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer


@pytest.fixture(scope="module")
def path(tokenizers):
    return os.path.join(tokenizers, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def both(path):
    return trie.TrieEncoder(path), Tokenizer.from_file(path)


def ids_of(encoder, text):
    (ids,) = encoder.encode([text])
    return [int.from_bytes(ids[i : i + 4], "little") for i in range(0, len(ids), 4)]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*"abcthe  .,'!*\n\t09Éñ日\x85\x1c", "'s", "ing", "<|endoftext|>", "    ", "aaaa"]), max_size=40))
def test_ids_equal_the_library(both, parts):
    encoder, library = both
    text = "".join(parts)
    want = library.encode(text, add_special_tokens=False).ids
    assert ids_of(encoder, text) == want
    (ids,) = encoder.encode([text])
    assert encoder.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_any_character(both):
    encoder, library = both
    for start in range(0, 0x110000, 4096):
        text = "".join(f"a{chr(c)}1 " for c in range(start, start + 4096, 7) if not 0xD800 <= c < 0xE000)
        assert ids_of(encoder, text) == library.encode(text, add_special_tokens=False).ids


def test_decoding_cut_characters(both):
    encoder, library = both
    ids = ids_of(encoder, "日本 🎉")[:-1]
    packed = b"".join(i.to_bytes(4, "little") for i in ids)
    assert encoder.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_documents(odd_docs, no_docs, both, path):
    library = both[1]
    texts = sorted((r["doc_id"] or 0, r["text"] or "") for r in odd_docs.collect())
    encoded = trie.encode_documents(odd_docs, path)
    rows = sorted((r["doc_id"] or 0, r["token_ids"]) for r in encoded.collect())
    assert rows == sorted((i, library.encode(t, add_special_tokens=False).ids) for i, t in texts)
    assert sorted((r["doc_id"] or 0, r["text"]) for r in trie.decode_documents(encoded, path).collect()) == texts
    assert trie.round_trip_digests(no_docs, path).count() == 0
