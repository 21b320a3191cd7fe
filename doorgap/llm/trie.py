"""BPE encoding and decoding by walking a trie of the words that a text needs.

The BPE encoding of a word's beginning is settled by its last token: take that token
away, and what is left is the encoding of a shorter beginning. So each node of a trie
of words needs one token only, and every beginning that several words share is encoded
once. A token ends a beginning if it fits the last token before it, that is, if merging
the two tokens' letters gives just these two again.

Words in code-point order are the trie in depth-first order: going on to the next word
means stepping back to the letters both share and down from there. Only the path from
the root is held, whatever the number of words.

Texts are cut into words as the tokenizer file says, by the tokenizers library; special
tokens in a text become their ids, as the library does by default. Stretches between
white space that were met before are looked up.

A null text counts as empty and has no ids. Every input row gives one output row;
repeated rows stay, and other columns are not read.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from doorgap.llm.common import table

#: Stretches of text whose ids a task remembers.
KNOWN_STRETCHES = 600_000
#: Token pairs of which a task remembers whether they fit.
KNOWN_PAIRS = 1_000_000
#: Characters that are looked up together; their new words share one trie.
SLICE_CHARS = 4_000_000

#: Stands for the token before a word's first one.
START = -1

#: White space of the split pattern. No word crosses from another character to one of these.
_SPACE = r"\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Nor does one cross from a Latin letter to one of these marks, so " word" and " word." share their ids.
_LATIN = r"A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_STRETCH = re.compile(rf"[{_SPACE}]*(?:[{_LATIN}]+(?=[.,;:!?*#$%&])|[^{_SPACE}]+)|[{_SPACE}]+")
_ONE_WORD = re.compile(f" ?[{_LATIN}]+")


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: itself if it can be seen, else one from U+0100 on."""
    seen = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    unseen = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(unseen)}


class _Lengths(dict):
    """Lengths of the tokens that can end in four given letters (or in a word's first ones), longest first."""

    def __init__(self, tokens: Iterable[str]) -> None:
        self.tokens, self.longer = tokens, {}
        for token in tokens:
            if len(token) > 4:
                self.longer.setdefault(token[-4:], set()).add(len(token))

    def __missing__(self, end: str) -> list[int]:
        if len(self) >= KNOWN_PAIRS:
            self.clear()
        short = (n for n in range(len(end), 0, -1) if end[-n:] in self.tokens)
        self[end] = found = [*sorted(self.longer.get(end, ()), reverse=True), *short]
        return found


class TrieEncoder:
    """Encodes and decodes by the vocabulary and merges of a local tokenizer file."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        plain = model["model"]
        if plain["type"] != "BPE" or model["pre_tokenizer"]["type"] != "ByteLevel" or model["normalizer"]:
            raise ValueError(f"{path} is not a byte-level BPE tokenizer without a normalizer")
        self.split = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str
        self.ids: dict[str, int] = plain["vocab"]
        merges = (m.split(" ") if isinstance(m, str) else m for m in plain["merges"])
        self.ranks = {tuple(m): rank for rank, m in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        self.special_pattern = re.compile("|".join(f"({re.escape(s)})" for s in sorted(self.special, key=len, reverse=True)))

        letters = byte_letters()
        self.content = {i: bytes(map(letters.__getitem__, token)) for token, i in self.ids.items()}
        self.content |= {i: s.encode() for s, i in self.special.items()}
        self.tokens = {i: token for token, i in self.ids.items()} | {START: ""}
        self.byte_letters = str.maketrans({b: letter for letter, b in letters.items()})
        self.lengths = _Lengths(self.ids)
        self.pairs: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, letters: str) -> list[str]:
        """Tokens of a short string by merging, the lowest rank first."""
        parts = list(letters)
        while True:
            ranked = [(self.ranks[p], i) for i, p in enumerate(zip(parts, parts[1:])) if p in self.ranks]
            if not ranked:
                return parts
            _, at = min(ranked)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, pair: tuple[int, int]) -> bool:
        """Whether the second token can follow the first in an encoding; at a word's start the first is ``START``."""
        before, token = self.tokens[pair[0]], self.tokens[pair[1]]
        if len(self.pairs) >= KNOWN_PAIRS:
            self.pairs.clear()
        self.pairs[pair] = found = self.merged(before + token) == ([before, token] if before else [token])
        return found

    def encode_words(self, words: Iterable[str]) -> dict[str, list[int]]:
        """Ids of each distinct word, from a depth-first walk of the words' trie."""
        lengths, get_id, known_pair = self.lengths, self.ids.get, self.pairs.get
        path, encoded = "", {}
        last, start = [START], [0]  # for each beginning of the path: its last token, and where that starts
        for word in sorted(set(words)):
            shared = 0
            for one, other in zip(path, word):
                if one != other:
                    break
                shared += 1
            del last[shared + 1 :], start[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                for length in lengths[word[end - 4 : end] if end > 4 else word[:end]]:
                    begin = end - length
                    if begin >= 0 and (token := get_id(word[begin:end])) is not None:
                        pair = last[begin], token
                        found = known_pair(pair)
                        if self.fits(pair) if found is None else found:
                            break
                last.append(token)
                start.append(begin)
            path, at, ids = word, len(word), []
            while at:
                ids.append(last[at])
                at = start[at]
            encoded[word] = ids[::-1]
        return encoded

    def _learn(self, stretches: set[str]) -> None:
        words = {
            s: [s.encode().decode("latin-1").translate(self.byte_letters)] if _ONE_WORD.fullmatch(s) else [w for w, _ in self.split(s)]
            for s in stretches
        }
        ids = self.encode_words(w for own in words.values() for w in own)
        for stretch, own in words.items():
            found = ids[own[0]] if len(own) == 1 else [i for w in own for i in ids[w]]
            self.known[stretch] = struct.pack(f"<{len(found)}I", *found)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts as little-endian 32-bit numbers."""
        pieces = [
            self.special_pattern.split(t) if any(s in t for s in self.special) else [t] for t in texts
        ]
        cut = [[p if p in self.special else _STRETCH.findall(p) for p in own if p] for own in pieces]
        needed = {s for own in cut for p in own if not isinstance(p, str) for s in p}
        if len(self.known) > KNOWN_STRETCHES:
            self.known.clear()
        self._learn(needed.difference(self.known))
        return [
            b"".join(
                self.special[p].to_bytes(4, "little") if isinstance(p, str) else b"".join(map(self.known.__getitem__, p))
                for p in own
            )
            for own in cut
        ]

    def decode(self, ids: bytes) -> str:
        """The text that ids stand for; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.content.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def load_encoder(path: str) -> TrieEncoder:
    return TrieEncoder(path)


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
    if ids:
        yield ids, texts


def _encode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(path)
    for doc_ids, texts in _slices(batches):
        ids = [np.frombuffer(own, "<i4") for own in encoder.encode(texts)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "token_ids"]
        )


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """doc_id and the token ids of the whole text, by the tokenizer file ``path``."""
    return docs.select("doc_id", "text").mapInArrow(partial(_encode, path=path), "doc_id long, token_ids array<int>")


def _decode(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(path)
    for batch in batches:
        texts = [encoder.decode(np.array(ids.as_py() or [], "<u4").tobytes()) for ids in batch["token_ids"]]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string())], ["doc_id", "text"])


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """doc_id and the text that the token ids stand for, special tokens included."""
    return encoded.select("doc_id", "token_ids").mapInArrow(partial(_decode, path=path), "doc_id long, text string")


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    encoder = load_encoder(path)
    for doc_ids, texts in _slices(batches):
        encoded = encoder.encode(texts)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(doc_ids, pa.int64()),
                pa.array([len(ids) // 4 for ids in encoded], pa.int64()),
                pa.array([hashlib.sha256(ids).hexdigest() for ids in encoded], pa.string()),
                pa.array([hashlib.sha256(encoder.decode(ids).encode()).hexdigest() for ids in encoded], pa.string()),
            ],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document: number of ids, digest of the ids, and digest of the text decoded from them."""
    return docs.select("doc_id", "text").mapInArrow(
        partial(_digests, path=path), "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def trie_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the standard vocabulary, to compare encoders and copies of a corpus."""
    return round_trip_digests(
        table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
