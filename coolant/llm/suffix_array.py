"""Suffix arrays of byte strings by two-stage sorting."""

from __future__ import annotations

import numpy as np


def suffix_order(text: bytes, depth: int) -> list[int]:
    """The starts of all suffixes of ``text``, ordered by their first ``depth`` bytes at least.

    Only suffixes smaller than their successor (the suffix one byte shorter) are sorted directly.
    The others follow from a scan over the byte buckets in ascending order: once a suffix has its
    place, the suffix before it, if larger, takes the next free place at the front of its bucket.
    """
    n = len(text)
    if not n:
        return []
    data = np.frombuffer(text, np.uint8).astype(np.int16)
    # A run of equal bytes has the order of the byte behind it; the end of the text is smallest.
    change = np.flatnonzero(np.append(data[1:] != data[:-1], True))
    behind = np.append(data, -1)[change + 1]
    smaller = np.repeat(behind > data[change], np.diff(np.concatenate([[-1], change])))

    direct = np.flatnonzero(smaller).tolist()
    direct.sort(key=lambda i: text[i:i + depth])
    front = np.concatenate([[0], np.cumsum(np.bincount(data, minlength=256))]).tolist()
    order = [-1] * n
    # Within a bucket, suffixes larger than their successor come before the others.
    sizes = np.bincount(data[smaller], minlength=256).tolist()
    at = 0
    for byte in range(256):
        order[front[byte + 1] - sizes[byte]:front[byte + 1]] = direct[at:at + sizes[byte]]
        at += sizes[byte]

    larger = (~smaller).tolist()
    order[front[text[-1]]] = n - 1  # the last suffix: its successor is empty
    front[text[-1]] += 1
    for place in range(n):
        before = order[place] - 1
        if before >= 0 and larger[before]:
            byte = text[before]
            order[front[byte]] = before
            front[byte] += 1
    return order


def repeated_starts(text: bytes, length: int, starts: np.ndarray) -> np.ndarray:
    """Which of ``starts`` (a mask over ``text``) begin a string of ``length`` bytes that another one begins too.

    Equal strings stand next to each other in the suffix array, so common prefixes of neighbours suffice.
    """
    repeated = np.zeros(len(text), bool)
    order = np.array(suffix_order(text, length), np.int64)
    order = order[starts[order]].tolist() if len(order) else []
    last, previous = b"", -1
    for start in order:
        own = text[start:start + length]
        if own == last:
            repeated[start] = repeated[previous] = True
        last, previous = own, start
    return repeated
