"""Utilities for zero-based, half-open ``[start, end)`` ranges within a text."""

from collections.abc import Iterable

Range = tuple[int, int]


def merge(ranges: Iterable[Range]) -> list[Range]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    merged: list[Range] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def remove_ranges(text: bytes, ranges: Iterable[Range]) -> bytes:
    """Return ``text`` without the given ranges, which must be sorted and disjoint."""
    segments, position = [], 0
    for start, end in ranges:
        segments.append(text[position:start])
        position = end
    return b"".join([*segments, text[position:]])
