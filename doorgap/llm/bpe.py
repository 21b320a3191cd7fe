"""Byte-level BPE encoding and decoding with a local rank file.

Each match of the split pattern is merged on its own, so a long text can be cut
wherever no match can cross: between a character that is not white space and a
white-space character after it. Cutting there bounds what one library call holds
and changes no id. Decoding joins the raw bytes of the ids, so any text comes
back byte for byte.

A null text counts as empty and has no ids. Every input row gives one output row;
repeated rows stay, and other columns are not read.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorgap.llm.common import table

#: How texts are split before merging; it belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after which a long text is cut at the next safe place.
LONG_TEXT = 100_000

_SAFE_CUT = re.compile(r"(?<=\S)(?<![\x1c-\x1f])(?=[ \n])")


@lru_cache(maxsize=4)
def load_encoding(ranks_path: str) -> tiktoken.Encoding:
    """The encoding whose ranks are in a local file of ``base64-bytes rank`` lines."""
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(
        os.path.basename(ranks_path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def safe_parts(text: str, length: int = LONG_TEXT) -> Iterator[str]:
    """``text`` in parts of about ``length`` characters, cut only where no token can cross."""
    start = 0
    while len(text) - start > length:
        cut = _SAFE_CUT.search(text, start + length)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def encode_text(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    ids: list[int] = []
    for part in safe_parts(text or ""):
        ids += encoding.encode_ordinary(part)
    return ids


def _encode(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks_path)
    for batch in batches:
        ids = [encode_text(encoding, t.as_py()) for t in batch["text"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"])


def _decode(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks_path)
    for batch in batches:
        raw = [encoding.decode_bytes(ids.as_py() or []) for ids in batch["token_ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(raw, pa.binary())], ["doc_id", "content"])


def encode_documents(docs: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and the token ids of the whole text."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_encode, ranks_path=ranks_path), "doc_id long, token_ids array<int>"
    )


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """doc_id and the raw bytes that the token ids stand for."""
    return encoded.select("doc_id", "token_ids").mapInArrow(
        partial(_decode, ranks_path=ranks_path), "doc_id long, content binary"
    )


def _digests(batches: Iterator[pa.RecordBatch], ranks_path: str) -> Iterator[pa.RecordBatch]:
    encoding = load_encoding(ranks_path)
    decimal = [str(i) for i in range(encoding.n_vocab)]
    for batch in batches:
        counts, of_ids, of_bytes = [], [], []
        for text in batch["text"]:
            ids = encode_text(encoding, text.as_py())
            counts.append(len(ids))
            of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
            of_bytes.append(hashlib.sha256(encoding.decode_bytes(ids)).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(of_ids), pa.array(of_bytes)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per document: number of ids, digest of the ids, and digest of the bytes decoded from them."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_digests, ranks_path=ranks_path),
        "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document, to compare vocabularies and copies of a corpus by digest."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip_digests(table(spark, folder, "documents").select("doc_id", F.col("text")), ranks)
