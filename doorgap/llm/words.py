"""Words of raw texts as 64-bit hashes, for operators that work on numpy arrays."""

from __future__ import annotations

import numpy as np
import xxhash

#: Words whose hashes a task remembers.
KNOWN_WORDS = 100_000


class WordHashes(dict):
    """Hash of each word; words are bytes, as texts are split and lower-cased bytewise."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, text: bytes | None) -> np.ndarray:
        """Hashes of the words of ``text``: A-Z in lower case, parted by ASCII white space."""
        words = (text or b"").lower().split()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))
