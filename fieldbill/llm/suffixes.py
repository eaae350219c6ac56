"""Suffix arrays by two-stage sorting, and the repeated strings that they show."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray, reach: int) -> np.ndarray:
    """The eight bytes from each place on as one number, so that numbers compare as the bytes do.

    Bytes are raised by one, as the end of the text is smaller than a zero byte;
    UTF-8 has no byte of 255.
    """
    padded = np.concatenate([text + np.uint8(1), np.zeros(reach + 8, dtype=np.uint8)])
    n = len(text) + reach
    out = np.zeros(n, dtype=np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i : i + n]
    return out


def _sort_directly(words: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """``starts`` in the order of the ``depth`` bytes from them on."""
    keys = words[starts]
    order = np.argsort(keys, kind="stable")
    out, keys = starts[order], keys[order]
    group = np.concatenate([[0], np.cumsum(keys[1:] != keys[:-1])]) if len(keys) else keys
    where = np.arange(len(out))
    for at in range(8, depth, 8):
        tied = np.zeros(len(group), dtype=bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        where, group = where[tied], group[tied]
        if not len(where):
            break
        keys = words[out[where] + at]
        order = np.lexsort((keys, group))
        out[where], keys = out[where][order], keys[order]
        group = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]) | (group[1:] != group[:-1]))])
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text``, which is UTF-8, in the order of at least their first ``depth`` bytes.

    Only suffixes smaller than their successors are compared.  Every other suffix
    follows its successor: one scan over the first bytes, from the smallest on,
    meets each successor in order and puts the suffix before it at the next free
    place among those of its first byte.
    """
    n = len(text)
    change = np.flatnonzero(np.append(text[1:] != text[:-1], True)) if n else np.zeros(0, dtype=np.int64)
    after = np.append(text, 0)[change + 1].astype(np.int16)
    falls = after < text[change]
    falls[-1:] = True
    larger = np.repeat(falls, np.diff(np.concatenate([[-1], change])))
    smaller = np.flatnonzero(~larger)
    direct = _sort_directly(_words(text, depth + 8), smaller, depth)
    bounds = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if n:
        waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        scanned, wave = [], np.concatenate([*waiting[byte], np.zeros(0, dtype=np.int64)])
        while len(wave):
            scanned.append(wave)
            before = wave[wave > 0] - 1
            wave = before[larger[before] & (text[before] == byte)]
        scanned.append(direct[bounds[byte] : bounds[byte + 1]])
        own = np.concatenate(scanned)
        out.append(own)
        before = own[own > 0] - 1
        before = before[larger[before] & (text[before] > byte)]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, cuts = before[order], np.searchsorted(first[order], np.arange(257))
        for other in np.unique(first).tolist():
            waiting[other].append(before[cuts[other] : cuts[other + 1]])
    return np.concatenate(out) if n else np.zeros(0, dtype=np.int64)


def repeated_strings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the strings of ``length`` bytes at ``starts`` (a mask over ``text``) also start earlier in ``text``."""
    words = _words(text, length + 8)
    order = suffix_array(text, length)
    order = order[starts[order]]
    same = np.arange(1, len(order))
    for at in range(0, length, 8):  # neighbours whose common prefix is long enough
        rest = np.uint64(64 - 8 * min(8, length - at))
        same = same[words[order[same] + at] >> rest == words[order[same - 1] + at] >> rest]
    opens = np.ones(len(order), dtype=bool)
    opens[same] = False
    out = np.zeros(len(text), dtype=bool)
    if len(order):
        heads = np.flatnonzero(opens)
        first = np.minimum.reduceat(order, heads)
        out[order] = True
        out[first] = False
    return out
