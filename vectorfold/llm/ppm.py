"""Prediction by partial matching over bytes, as array operations."""

from __future__ import annotations

import numpy as np

# Context bytes; with the next byte they fit one 64-bit number.
ORDER = 5
MEMO_BITS = 22
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with its context, for texts that end in a zero byte each.

    Returns the packed grams of all texts in turn and where each text starts.
    The context before a text is zero bytes.
    """
    data = np.frombuffer(b"".join(bytes(ORDER) + t + b"\0" for t in texts), np.uint8).astype(np.uint64)
    packed = np.zeros(max(0, len(data) - ORDER), np.uint64)
    for i in range(ORDER + 1):
        packed = packed << np.uint64(8) | data[i : i + len(packed)]
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    # Between texts lie ORDER positions whose byte is padding.
    own = np.ones(len(packed), bool)
    for i in range(ORDER):
        own[(starts + ORDER * np.arange(len(texts)) - ORDER + i)[1:]] = False
    return packed[own], starts


def mask(order: int) -> int:
    """Bits of a gram that has ``order`` context bytes."""
    return (1 << 8 * (order + 1)) - 1


def levels(packed: np.ndarray, counts: np.ndarray, orders: range) -> list[tuple[np.ndarray, np.ndarray]]:
    """Grams with each number of context bytes; shorter ones sum up the longer."""
    out = []
    for order in orders:
        keys, back = np.unique(packed & np.uint64(mask(order)), return_inverse=True)
        out.append((keys, np.bincount(back, counts, len(keys)).astype(np.int64)))
    return out


def find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands in the sorted ``keys``, and whether it does."""
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class ContextTrie:
    """Counts of each byte after each context, for every order up to ``ORDER``.

    Level j is a sorted array of grams with j context bytes.  A byte that a
    context has not seen costs an escape (method D: half a count for each
    distinct byte) and is sought one level lower, without the bytes that the
    longer context has seen: they can no longer come.
    """

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], shorter: ContextTrie | None = None):
        """Build the levels that follow those of ``shorter``, which are shared."""
        self.levels = [*shorter.levels] if shorter else []
        for keys, counts in levels:
            order = len(self.levels)
            by = np.argsort(keys)
            keys, counts = keys[by], counts[by].astype(np.int64)
            contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
            total = np.add.reduceat(counts, first) if len(first) else counts
            distinct = np.diff(np.append(first, len(keys)))
            shared = total * 0
            if order and len(keys):
                lower = self.levels[-1]
                below = lower[1][np.searchsorted(lower[0], keys & np.uint64(mask(order - 1)))]
                shared = np.add.reduceat(below, first)
            self.levels.append((keys, counts, contexts, total, distinct, shared))

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram after the others."""
        out = np.zeros(len(packed))
        left = np.arange(len(packed))
        gone, gone_kinds = np.zeros(len(packed), np.int64), np.zeros(len(packed), np.int64)
        for order in range(len(self.levels) - 1, -1, -1):
            keys, counts, contexts, total, distinct, shared = self.levels[order]
            wanted = packed[left] & np.uint64(mask(order))
            at, known = find(contexts, wanted >> np.uint64(8))
            room = np.where(known, total[at] - gone, 0) if len(total) else np.zeros(len(left), np.int64)
            place, found = find(keys, wanted)
            found &= room > 0
            out[left[found]] += np.log10((2 * counts[place[found]] - 1) / (2 * room[found]))
            escape = ~found & (room > 0)
            out[left[escape]] += np.log10((distinct[at[escape]] - gone_kinds[escape]) / (2 * room[escape]))
            if len(total):
                gone, gone_kinds = np.where(known, shared[at], 0), np.where(known, distinct[at], gone_kinds)
            left, gone, gone_kinds = left[~found], gone[~found], gone_kinds[~found]
        out[left] -= np.log10(np.maximum(1, 256 - gone_kinds))
        return out


class CommonGrams:
    """log10 probabilities of the grams that every task keeps at hand."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        """``keys`` must be sorted."""
        self.keys, self.values = keys, values
        self.memo = (np.full(1 << MEMO_BITS, np.uint64(2**64 - 1)), np.zeros(1 << MEMO_BITS))

    def log10(self, packed: np.ndarray) -> np.ndarray:
        """The probability of each gram, or NaN for those not at hand."""
        keys, values = self.memo
        slot = (packed * SPREAD) >> np.uint64(64 - MEMO_BITS)
        out = values[slot]
        new = np.flatnonzero(keys[slot] != packed)
        some, back = np.unique(packed[new], return_inverse=True)
        at, known = find(self.keys, some)
        found = np.full(len(some), np.nan)
        found[known] = self.values[at[known]]
        out[new] = found[back]
        slot = (some * SPREAD) >> np.uint64(64 - MEMO_BITS)
        keys[slot] = some
        stays = keys[slot] == some  # of grams that share a slot
        values[slot[stays]] = found[stays]
        return out
