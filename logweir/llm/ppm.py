"""A static byte-level model for prediction by partial matching (Cleary and Witten, 1984).

A *gram* of order k is a byte and the k preceding bytes, packed into an integer whose lowest byte
is the predicted one. ``gram >> 8`` is then its context, and masking off the highest byte moves one
level up the context tree. Escapes follow method C, with exclusion, so the probabilities of the 256
byte values sum to 1 in every context.
"""

from dataclasses import dataclass

import numpy as np

MAX_ORDER = 6

# Left padding for the start of a text. 0xFF never occurs in valid UTF-8.
_PADDING = b"\xff" * 7


def mask(order: int) -> int:
    """Return the bitmask for a gram of the given order."""
    return (1 << 8 * (order + 1)) - 1


def grams(
    text: bytes, order: int, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the gram ending at each byte of ``text[start:end]``."""
    history = (_PADDING + text[max(start - 7, 0) : start])[-7:]
    padded = history + text[start:end]
    windows = np.ndarray(len(padded) - 7, ">i8", padded, strides=1)
    return windows.astype(np.int64) & mask(order)


def find_indices(sorted_keys: np.ndarray, lookup_keys: np.ndarray) -> np.ndarray:
    """Return the index of each lookup key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(lookup_keys), -1)
    indices = np.minimum(
        np.searchsorted(sorted_keys, lookup_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[indices] == lookup_keys, indices, -1)


@dataclass(frozen=True)
class _ContextLevel:
    """All contexts of one order, with counts of the bytes that follow each."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    # Number of distinct bytes seen after each context.
    variety: np.ndarray
    # Total count of those bytes in the parent context, where they are excluded after an escape.
    in_parent: np.ndarray


class ContextTree:
    """The PPM context tree of one language, for orders 0 to ``max_order``.

    The input counts must also include every suffix of each gram.
    """

    def __init__(
        self,
        orders: np.ndarray,
        all_grams: np.ndarray,
        all_counts: np.ndarray,
        max_order: int,
    ) -> None:
        self._levels: list[_ContextLevel] = []
        for order in range(max_order + 1):
            indices = np.flatnonzero(orders == order)
            indices = indices[np.argsort(all_grams[indices])]
            ngrams = all_grams[indices]
            counts = all_counts[indices]
            contexts, node, n_distinct = np.unique(
                ngrams >> 8, return_inverse=True, return_counts=True
            )
            parent_counts = np.zeros(len(ngrams))
            if order:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    find_indices(parent.grams, ngrams & mask(order - 1))
                ]
            totals = np.bincount(node, counts)
            parent_totals = np.bincount(node, parent_counts)
            self._levels.append(
                _ContextLevel(
                    ngrams, counts, contexts, totals, n_distinct, parent_totals
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of the last byte of each highest-order gram."""
        bits = np.zeros(len(ngrams))
        excluded_count = np.zeros(len(ngrams))
        excluded_bytes = np.zeros(len(ngrams))
        uncoded = np.ones(len(ngrams), bool)
        for order, level in reversed(list(enumerate(self._levels))):
            rows = np.flatnonzero(uncoded)
            node = find_indices(level.contexts, (ngrams[rows] & mask(order)) >> 8)
            rows, node = rows[node >= 0], node[node >= 0]
            gram_idx = find_indices(level.grams, ngrams[rows] & mask(order))
            # A context that has seen all 256 byte values needs no escape.
            escapes = level.variety[node] % 256
            weight = np.where(gram_idx >= 0, level.counts[gram_idx], escapes)
            bits[rows] += np.log2(
                (level.totals[node] - excluded_count[rows] + escapes) / weight
            )
            excluded_count[rows] = level.in_parent[node]
            excluded_bytes[rows] = level.variety[node]
            uncoded[rows[gram_idx >= 0]] = False
        bits[uncoded] += np.log2(256 - excluded_bytes[uncoded])
        return bits
