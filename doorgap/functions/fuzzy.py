"""Ratcliff/Obershelp similarity in Arrow batches.

``ratio(a, b) = 2M / (len(a) + len(b))`` where M counts the characters
matched by taking the longest common block of ``a`` and ``b`` (earliest in
``a``, then earliest in ``b``) and recursing on both sides of it. This is
the standard library's ``difflib.SequenceMatcher`` with the junk heuristic
switched off. The measure is not symmetric.

:func:`best_matches` finds the most similar of many candidates. The matched
blocks are a common subsequence, so its longest length bounds the ratio from
above. That length is cheap for many pairs at once, and so close to M that
hardly more than one candidate per text is left to compare in full. Most pairs
don't even need it: the letters that two texts share in any order bound it in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType


def ratio_py(a: str, b: str) -> float:
    """Similarity of ``a`` to ``b`` (same as the Spark column version)."""
    return SequenceMatcher(None, a or "", b or "", autojunk=False).ratio()


#: Pairs whose blocks are searched together, and the longest text that is searched that way.
_TOGETHER, _LONGEST = 1 << 12, 255


def _codes(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code points of all texts in a row, and the start and length of each text."""
    length = np.array([len(t) for t in texts], np.int64)
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.cumsum(length) - length, length


def _longest_blocks(codes: np.ndarray, a: np.ndarray, n: np.ndarray, b: np.ndarray, m: np.ndarray) -> tuple[np.ndarray, ...]:
    """Longest common block of each ``codes[a : a + n]`` and ``codes[b : b + m]``: its place in both, and its length.

    Of blocks of equal length it is the earliest in the first text, then in the second.
    """
    steps = np.arange(max(int(n.max()), int(m.max())))[:, None]
    first, second = (
        np.where(steps[: size.max()] < size, codes[np.minimum(at + steps[: size.max()], len(codes) - 1)], none)
        for at, size, none in ((a, n, codes.dtype.type(0)), (b, m, codes.dtype.type(1)))
    )
    runs = np.zeros((len(second) + 1, len(a)), np.uint8)  # lengths of the blocks that end at each letter of the second
    length, end = np.zeros(len(a), np.uint8), np.zeros(len(a), np.int64)
    for i, letters in enumerate(first):
        runs[1:] = (runs[:-1] + np.uint8(1)) * (second == letters)
        top = runs.max(axis=0)
        end[top > length] = i + 1
        np.maximum(length, top, out=length)
    place, every = end - length, np.arange(len(a))
    fits = np.ones(second.shape, bool)
    for i in range(int(length.max())):
        letters = first[np.minimum(place + i, len(first) - 1), every]
        fits[: len(second) - i] &= (second[i:] == letters) | (length <= i)
    return place, fits.argmax(axis=0), length.astype(np.int64)


def ratios(a: list[str], b: list[str]) -> np.ndarray:
    """:func:`ratio_py` of many pairs: the blocks of all of them are searched together."""
    codes, start, length = _codes(a + b)
    codes = codes.astype(np.min_scalar_type(int(codes.max(initial=0)) + 2)) + 2  # 0 and 1 stand for no letter
    pairs = len(a)
    both, matched = length[:pairs] + length[pairs:], np.zeros(pairs, np.int64)
    long = np.maximum(length[:pairs], length[pairs:]) > _LONGEST
    todo = np.stack([np.arange(pairs), start[:pairs], length[:pairs], start[pairs:], length[pairs:]])[:, ~long]
    while (todo := todo[:, (todo[2] > 0) & (todo[4] > 0)]).size:
        todo, sides = todo[:, np.argsort(np.maximum(todo[2], todo[4]))], []
        for some in np.split(todo, range(_TOGETHER, todo.shape[1], _TOGETHER), axis=1):
            pair, x, n, y, m = some
            i, j, found = _longest_blocks(codes, x, n, y, m)
            np.add.at(matched, pair, found)
            left, right = [pair, x, i, y, j], [pair, x + i + found, n - i - found, y + j + found, m - j - found]
            sides += [np.stack(side)[:, found > 0] for side in (left, right)]
        todo = np.concatenate(sides, axis=1)
    out = np.where(both == 0, 1.0, 2.0 * matched / np.maximum(both, 1))
    for i in np.flatnonzero(long).tolist():
        out[i] = ratio_py(a[i], b[i])
    return out


@pandas_udf(DoubleType())
def _ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(ratios([x or "" for x in a], [y or "" for y in b]))


def ratio(a: Column, b: Column) -> Column:
    """Column similarity of ``a`` to ``b``."""
    return _ratio(a, b)


#: Characters are told apart by their last six bits; more would match, so the bounds stay bounds.
_KINDS = 64
#: Pairs whose bounds are computed together.
_PAIRS = 1 << 16
#: A text's most promising candidates: their first bounds are this close to its highest one.
_NEAR_TOP = 0.04


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`_codes`, with the kinds of all characters."""
    codes, start, length = _codes(texts)
    return (codes % _KINDS).astype(np.int64), start, length


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the kinds it holds, those it holds twice (as bits of a word), and how many characters are left."""
    kinds, _, length = _letters(texts)
    count = np.bincount(np.repeat(np.arange(len(texts)), length) * _KINDS + kinds, minlength=len(texts) * _KINDS)
    count = count.reshape(len(texts), _KINDS)
    once, twice = (np.packbits(count >= n, axis=1).view(np.uint64).ravel() for n in (1, 2))
    return once, twice, np.maximum(count - 2, 0).sum(axis=1)


def letters_in_common(texts: list[str], candidates: list[str], t: np.ndarray, c: np.ndarray) -> np.ndarray:
    """At least the characters that ``texts[t]`` and ``candidates[c]`` share in any order, for index arrays."""
    (once, twice, left), (c_once, c_twice, c_left) = _bags(texts), _bags(candidates)
    common = np.bitwise_count(once[t] & c_once[c]).astype(np.int64)
    return common + np.bitwise_count(twice[t] & c_twice[c]) + np.minimum(left[t], c_left[c])


def longest_in_common(texts: list[str], candidates: list[str], t: np.ndarray, c: np.ndarray) -> np.ndarray:
    """At least the longest common subsequence of ``texts[t]`` and ``candidates[c]``, for index arrays.

    All pairs at once, one candidate character at a time: a text's characters are the bits
    of a word. Longer texts are cut into words, whose lengths add up.
    """
    kinds, start, length = _letters(candidates)
    text_kinds, text_start, text_length = _letters(texts)
    owner = np.repeat(np.arange(len(texts)), text_length)
    place = np.arange(len(text_kinds)) - text_start[owner]
    common = np.zeros(len(t), np.int64)
    longest_first = np.argsort(-length[c], kind="stable")
    for word in range(-(-int(text_length.max(initial=0)) // 64)):
        at = np.zeros(len(texts) * _KINDS, np.uint64)
        here = place // 64 == word
        np.bitwise_or.at(at, owner[here] * _KINDS + text_kinds[here], np.uint64(1) << (place[here] % 64).astype(np.uint64))
        pairs = longest_first[text_length[t[longest_first]] > 64 * word]
        row, first, left = t[pairs] * _KINDS, start[c[pairs]], length[c[pairs]]
        free = np.full(len(pairs), ~np.uint64(0))
        ends = np.searchsorted(-left, -np.arange(left.max(initial=0)), side="left")
        for step, end in enumerate(ends.tolist()):  # pairs up to ``end`` have a character at this step
            now = free[:end]
            hit = now & at[row[:end] + kinds[first[:end] + step]]
            free[:end] = (now + hit) | (now - hit)
        common[pairs] += np.bitwise_count(~free)
    return common


def _pairs(n_texts: np.ndarray, n_candidates: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of text and candidate for all pairs within groups of these sizes, text by text."""
    size = n_texts * n_candidates
    group = np.repeat(np.arange(len(size)), size)
    text, candidate = np.divmod(np.arange(len(group)) - (np.cumsum(size) - size)[group], n_candidates[group])
    return text + (np.cumsum(n_texts) - n_texts)[group], candidate + (np.cumsum(n_candidates) - n_candidates)[group]


def _best_in_groups(groups: list[tuple[list[str], list[str]]], cutoff: float) -> list[tuple[str | None, float | None]]:
    """For each text of each (texts, candidates) group its best candidate and the ratio."""
    texts = [t for group in groups for t in group[0]]
    candidates = [c for group in groups for c in group[1]]
    t, c = _pairs(*(np.array([len(group[side]) for group in groups], np.int64) for side in (0, 1)))
    both = np.array([len(x) for x in texts])[t] + np.array([len(x) for x in candidates])[c]
    best: list[tuple[float, str] | None] = [None] * len(texts)
    reached = np.full(len(texts), cutoff)

    def most(common: np.ndarray, both: np.ndarray) -> np.ndarray:
        return np.where(both == 0, 1.0, 2.0 * common / np.maximum(both, 1))

    def tighten(pairs: np.ndarray) -> None:
        bound[pairs] = np.minimum(bound[pairs], most(longest_in_common(texts, candidates, t[pairs], c[pairs]), both[pairs]))

    def compare(pairs: np.ndarray) -> None:
        of, found = t[pairs].tolist(), [candidates[j] for j in c[pairs].tolist()]
        for i, ranked in zip(of, zip(ratios(found, [texts[i] for i in of]).tolist(), found)):
            if ranked[0] >= cutoff and (best[i] is None or ranked > best[i]):
                best[i], reached[i] = ranked, ranked[0]

    # the most promising candidate first: few others can still be as good
    bound = most(letters_in_common(texts, candidates, t, c), both)
    starts = np.flatnonzero(np.r_[True, t[1:] != t[:-1]])
    top = np.repeat(np.maximum.reduceat(bound, starts), np.diff(np.r_[starts, len(t)]))
    promising = np.flatnonzero(bound >= np.maximum(top - _NEAR_TOP, cutoff))
    tighten(promising)
    promising = promising[np.lexsort((-bound[promising], t[promising]))]
    first = promising[np.diff(t[promising], prepend=-1) != 0]
    compare(first)
    loose = bound >= reached[t]
    loose[promising] = False
    tighten(np.flatnonzero(loose))
    bound[first] = -1.0
    compare(np.flatnonzero(bound >= reached[t]))
    return [(None, None) if b is None else (b[1], b[0]) for b in best]


def best_matches(lists: DataFrame, texts: str, candidates: str, cutoff: float) -> DataFrame:
    """Best candidate of each text, for rows that hold an array of ``texts`` and one of ``candidates``.

    One row per text that has one, with the other columns of its row, the text, ``best`` and
    ``rank``. ``best`` maximizes ``ratio(candidate, text)``, its ``rank``, which reaches the
    cutoff; ties go to the greatest candidate.
    """
    others = [c for c in lists.columns if c not in (texts, candidates)]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pairs = (batch[texts].str.len() * batch[candidates].str.len()).cumsum()
            for _, rows in batch.groupby(pairs // _PAIRS):
                found = _best_in_groups([(list(t), list(c)) for t, c in zip(rows[texts], rows[candidates])], cutoff)
                out = rows[[*others, texts]].explode(texts)
                out["best"], out["rank"] = [b for b, _ in found], [r for _, r in found]
                yield out[out["best"].notna()]

    kept = ", ".join(f"{c} {lists.schema[c].dataType.simpleString()}" for c in others)
    return lists.mapInPandas(find, f"{kept}, {texts} string, best string, rank double")
