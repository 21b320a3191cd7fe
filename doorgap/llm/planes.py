"""Token-id files: blocks of ids as compressed byte planes, with a chunk index.

Documents are encoded in ascending doc_id order into one stream of ids, an end id
after each. The stream is cut into blocks of a fixed number of ids. A block is
turned on its side, so that all first bytes stand together, then all second bytes,
and so on; each plane is compressed with zstandard. High bytes are nearly constant
and shrink to almost nothing. ``planes="bit"`` does the same with single bits.

The file set is a Parquet folder with one row per block. Its chunk index stands
beside the planes: ``part`` and ``block`` order the blocks, ``first`` is the place
of the first id in its part, and ``chunks`` lists whose ids the block holds.
A reader finds a document from the index alone and opens only its blocks.

A null text counts as empty and has the end id alone. Null ids come first; rows that
repeat a doc_id are encoded one after the other. Other columns are not read.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from doorgap.llm.common import table
from doorgap.llm.trie import byte_letters
from doorgap.sources.store import Store

BLOCK_IDS = 1 << 16
#: Words whose ids a task remembers.
KNOWN_WORDS = 600_000
#: Characters that are looked up together.
SLICE_CHARS = 4_000_000

#: White space of the tokenizer's split pattern. No token crosses from another character to one of these.
_SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Nor does one cross from a Latin letter to one of these marks, so " word" and " word." share their ids.
_LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_WORD = re.compile(rf"[{_SPACE}]*(?:[{_LATIN}]+(?=[.,;:!?*#$%&])|[^{_SPACE}]+)|[{_SPACE}]+")
#: What the split pattern leaves whole. The tokenizer's model takes it without looking for words first.
_ONE_WORD = re.compile(f" ?[{_LATIN}]+")

CHUNK = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n", pa.int32()), ("whole", pa.bool_())])
BLOCKS = (
    "part int, block int, first long, n int, planes array<binary>, "
    "chunks array<struct<doc_id:bigint,start:bigint,n:int,whole:boolean>>"
)


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> Tokenizer:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


class Encoder:
    """Ids of texts as little-endian 32-bit numbers; a word that was seen before is not encoded again."""

    def __init__(self, path: str) -> None:
        self.tokenizer, self.known = _tokenizer(path), {}
        self.letters = str.maketrans({b: letter for letter, b in byte_letters().items()})

    def encode(self, texts: list[str]) -> list[bytes]:
        words = [_WORD.findall(t) for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        mixed, tokens = [], self.tokenizer.model.tokenize
        for word in {w for own in words for w in own}.difference(self.known):
            if _ONE_WORD.fullmatch(word):
                ids = [t.id for t in tokens(word.encode().decode("latin-1").translate(self.letters))]
                self.known[word] = struct.pack(f"<{len(ids)}I", *ids)
            else:
                mixed.append(word)
        for word, found in zip(mixed, self.tokenizer.encode_batch_fast(mixed, add_special_tokens=False), strict=True):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, own)) for own in words]


@lru_cache(maxsize=2)
def _encoder(path: str) -> Encoder:
    """One encoder for all tasks of a worker, so that they share what it knows."""
    return Encoder(path)


def to_planes(ids: np.ndarray, planes: str = "byte") -> list[bytes]:
    """The ids' first bytes (or bits), second ones, and so on, each compressed."""
    rows = ids.astype("<u4").view(np.uint8).reshape(len(ids), 4)
    if planes == "bit":
        rows = np.unpackbits(rows, axis=1, bitorder="little")
        return [zstandard.compress(np.packbits(p).tobytes(), 3) for p in rows.T]
    return [zstandard.compress(p.tobytes(), 3) for p in rows.T]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids of a block of ``n``."""
    flat = [np.frombuffer(zstandard.decompress(p), np.uint8) for p in planes]
    if len(flat) == 32:
        bits = np.stack([np.unpackbits(p, count=n) for p in flat], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    return np.ascontiguousarray(np.stack(flat, axis=1)).view("<u4").ravel()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= SLICE_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
    yield ids, texts


def _write(batches: Iterator[pa.RecordBatch], path: str, end_id: int, planes: str) -> Iterator[pa.RecordBatch]:
    encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
    part, block, first, at = TaskContext.get().partitionId(), 0, 0, 0
    held, chunks, room = [], [], BLOCK_IDS

    def full() -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(held), "<u4")
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([first], pa.int64()),
                pa.array([len(ids)], pa.int32()), pa.array([to_planes(ids, planes)], pa.list_(pa.binary())),
                pa.array([chunks], pa.list_(CHUNK)),
            ],
            ["part", "block", "first", "n", "planes", "chunks"],
        )

    for doc_ids, texts in _slices(batches):
        for doc_id, own in zip(doc_ids, encoder.encode(texts), strict=True):
            own, start, done = own + end, at, 0
            total = len(own) // 4
            while done < total:
                n = min(room, total - done)
                held.append(own[4 * done : 4 * (done + n)])
                chunks.append({"doc_id": doc_id, "start": start, "n": n, "whole": n == total})
                done, room, at = done + n, room - n, at + n
                if not room:
                    yield full()
                    block, first, held, chunks, room = block + 1, at, [], [], BLOCK_IDS
    if held:
        yield full()


def write_ids(docs: DataFrame, path: str, end_id: int, store: Store, name: str, planes: str = "byte") -> DataFrame:
    """Encode whole texts in doc_id order and write them as file set ``name``; returns its blocks."""
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return store.write(ordered.mapInArrow(partial(_write, path=path, end_id=end_id, planes=planes), BLOCKS), name)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids, at, out = from_planes(row["planes"], row["n"]), 0, []
            for chunk in row["chunks"]:
                out.append(ids[at : at + chunk["n"]].tobytes())
                at += chunk["n"]
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([row["part"]] * len(out), pa.int32()),
                    "block": pa.array([row["block"]] * len(out), pa.int32()),
                    **{f.name: pa.array([c[f.name] for c in row["chunks"]], f.type) for f in CHUNK},
                    "ids": pa.array(out, pa.binary()),
                }
            )


def read_ids(blocks: DataFrame) -> DataFrame:
    """The stored ids, one row per document and block: little-endian 32-bit numbers in ``ids``."""
    return blocks.mapInArrow(
        _read, "part int, block int, doc_id long, start long, n int, whole boolean, ids binary"
    )


def document_digests(blocks: DataFrame) -> DataFrame:
    """Per document, from the files: place of its first id, number of ids and their CRC-32."""
    before, starts = 0, []
    for r in blocks.groupBy("part").agg(F.sum("n").alias("n")).orderBy("part").collect():
        starts.append((r["part"], before))
        before += r["n"]
    parts = blocks.sparkSession.createDataFrame(starts, "part int, before long")
    pieces = F.sort_array(F.collect_list(F.when(~F.col("whole"), F.struct("block", "ids"))))
    joined = F.aggregate(pieces, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return (
        read_ids(blocks)
        .withColumn("crc", F.when(F.col("whole"), F.crc32("ids")))
        .groupBy("part", "start", "doc_id")
        .agg(F.sum("n").alias("n_tokens"), F.coalesce(F.max("crc"), F.crc32(joined)).alias("ids_crc32"))
        .join(F.broadcast(parts), "part")
        .select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token-id files for training, read them back and report each document's ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    store = Store.fresh(spark, "token-files")
    return document_digests(write_ids(table(spark, folder, "documents"), path, 2, store, "ids"))
