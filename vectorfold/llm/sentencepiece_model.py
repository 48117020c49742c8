"""SentencePiece BPE encoding with byte spans in the original text.

Reads a ``.model`` file and gives the ids, spans and decoded text that the
sentencepiece library gives, without calling it.
"""

from __future__ import annotations

import heapq
import re
import struct
from functools import lru_cache

import numpy as np

SPACE = "▁"
WORDS_KEPT = 100_000
SHORT = 48
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


def _fields(data: bytes) -> list[tuple[int, int | bytes]]:
    """(field number, value) pairs of one protobuf message."""
    found, at = [], 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            found.append((tag >> 3, varint()))
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            found.append((tag >> 3, data[at : at + size]))
            at += size
    return found


class CharacterMap:
    """The compiled normalisation rules: a double-array trie over UTF-8 bytes."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if size else []
        self.targets = blob[4 + size :]

    def longest(self, data: bytes, at: int) -> tuple[bytes, int] | None:
        """Replacement and length of the longest rule that matches at ``at``."""
        if not self.units:
            return None
        step = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, best = step(self.units[0]), None
        for i in range(at, len(data)):
            node ^= data[i]
            unit = self.units[node]
            if unit & 0x800000FF != data[i]:
                break
            node ^= step(unit)
            if unit >> 8 & 1:
                best = (self.units[node] & 0x7FFFFFFF, i + 1 - at)
        if best is None:
            return None
        return self.targets[best[0] : self.targets.index(b"\0", best[0])], best[1]


class PieceModel:
    """A BPE model with its normaliser; texts are Python strings."""

    def __init__(self, data: bytes):
        message = _fields(data)
        trainer = dict(_fields(next((v for k, v in message if k == 2), b"")))
        rules = dict(_fields(next((v for k, v in message if k == 3), b"")))
        if trainer.get(3, 1) != 2:
            raise ValueError("only BPE models are supported")
        pieces = [dict(_fields(v)) for k, v in message if k == 1]
        self.pieces = [p.get(1, b"").decode() for p in pieces]
        self.kinds = [p.get(3, NORMAL) for p in pieces]
        if USER_DEFINED in self.kinds or trainer.get(24, 0):
            raise ValueError("user-defined pieces and white space as suffix are not supported")
        scores = [struct.unpack("<f", p.get(2, b"\0\0\0\0"))[0] for p in pieces]
        self.ids = {p: i for i, (p, kind) in enumerate(zip(self.pieces, self.kinds, strict=True)) if kind in (NORMAL, UNUSED)}
        # A lower rank merges first.
        self.rank = {p: -scores[i] for p, i in self.ids.items()}
        self.unknown = self.kinds.index(UNKNOWN)
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(self.pieces) if self.kinds[i] == BYTE}
        self.bos = self.pieces.index("<s>") if "<s>" in self.pieces else None
        self.eos = self.pieces.index("</s>") if "</s>" in self.pieces else None
        self.map = CharacterMap(rules.get(2, b""))
        self.dummy_prefix = bool(rules.get(3, 1))
        self.trim = bool(rules.get(4, 1))
        self.raw = [self._raw(i) for i in range(len(pieces))]
        # Where no piece holds a space after another character, merges stay inside words.
        crosses = any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids)
        self.words = re.compile(r"(?s).+" if crosses else f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        self.seen: dict[str, bytes] = {}
        # Source bytes of each piece where the normaliser changes nothing but spaces; -1 if that takes a closer look.
        plain = [len(p.encode()) - 2 * p.count(SPACE) if kind in (NORMAL, UNUSED) else -(kind == UNKNOWN)
                 for p, kind in zip(self.pieces, self.kinds, strict=True)]
        self.source_sizes = np.array(plain, np.int64)
        # Bytes of the character that a byte piece begins, 0 for other pieces.
        self.begun = np.zeros(len(pieces), np.int64)
        for value, i in self.byte_ids.items():
            self.begun[i] = 0 if value & 0xC0 == 0x80 else 1 + (value >= 0xC0) + (value >= 0xE0) + (value >= 0xF0)

    def _raw(self, i: int) -> bytes:
        """The bytes that piece ``i`` stands for in decoded text."""
        if self.kinds[i] == BYTE:
            return bytes([int(self.pieces[i][3:5], 16)])
        if self.kinds[i] == CONTROL:
            return b""
        return (" ⁇ " if i == self.unknown else self.pieces[i].replace(SPACE, " ")).encode()

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """Normalised text and, for each of its bytes and its end, the source byte."""
        data, out, source, at = text.encode(), [], [], 0
        after_space = self.trim
        if self.dummy_prefix and data:
            out.append(b" ")
            source.append(0)
        first = len(out)
        while at < len(data):
            new, size = self.map.longest(data, at) or (None, 0)
            if new is None:
                size = 1
                while at + size < len(data) and data[at + size] & 0xC0 == 0x80:
                    size += 1
                new = data[at : at + size]
            if after_space:
                new = new.lstrip(b" ")
                if len(out) == first and not new and first:
                    source[0] = at + size
            if new:
                out.append(new)
                source.extend([at] * len(new))
                after_space = self.trim and new.endswith(b" ")
            at += size
        joined = b"".join(out)
        end = at
        if self.trim:
            kept = len(joined.rstrip(b" "))
            if kept < len(joined):
                end = source[kept]
            joined, source = joined[:kept], source[:kept]
        source = np.array([*source, end], np.int64)
        wide = np.where(np.frombuffer(joined, np.uint8) == 32, 3, 1)
        return joined.decode().replace(" ", SPACE), np.concatenate([np.repeat(source[:-1], wide), source[-1:]])

    def _normal(self, text: str) -> str:
        if self.map.units or self.trim:
            return self.normalise(text)[0]
        return (SPACE if text and self.dummy_prefix else "") + text.replace(" ", SPACE)

    def _merge(self, word: str) -> list[str]:
        """Join the neighbours of the best-ranked pair until none is a piece."""
        rank, parts = self.rank.get, list(word)
        if len(parts) <= SHORT:
            none = float("inf")
            ranks = [rank(a + b, none) for a, b in zip(parts, parts[1:], strict=False)]
            while ranks and (best := min(ranks)) != none:
                i = ranks.index(best)
                parts[i] += parts.pop(i + 1)
                del ranks[i]
                if i:
                    ranks[i - 1] = rank(parts[i - 1] + parts[i], none)
                if i < len(ranks):
                    ranks[i] = rank(parts[i] + parts[i + 1], none)
            return parts
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (r := rank(pair := parts[i] + parts[after[i]])) is not None:
                heapq.heappush(queue, (r, i, pair))

        for i in range(len(parts)):
            offer(i)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if not parts[i] or j >= len(parts) or parts[i] + parts[j] != pair:
                continue
            parts[i], parts[j], after[i] = pair, "", after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p]

    def _word(self, word: str) -> bytes:
        ids: list[int] = []
        for part in self._merge(word):
            i = self.ids.get(part)
            if i is not None:
                ids.append(i)
            elif self.byte_ids:
                ids.extend(self.byte_ids[b] for b in part.encode())
            else:
                ids.append(self.unknown)
        packed = np.array(ids, "<u4").tobytes()
        if len(self.seen) >= WORDS_KEPT:
            self.seen.clear()
        if len(word) <= SHORT:
            self.seen[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, with begin and end ids."""
        seen = self.seen.get
        found = [seen(w) or self._word(w) for w in self.words.findall(self._normal(text))]
        return b"".join([struct.pack("<I", self.bos), *found, struct.pack("<I", self.eos)])

    def spans(self, text: str, ids: bytes) -> tuple[np.ndarray, np.ndarray]:
        """First and last byte (exclusive) in ``text`` of every id of ``encode``.

        Of several byte pieces for one character, the last has its span.
        """
        _, source = self.normalise(text)
        begins, ends, at, pending = [], [], 0, 0
        for i in np.frombuffer(ids, "<u4").tolist():
            begin = at
            if self.kinds[i] == BYTE:
                value = self.raw[i][0]
                if not pending:
                    pending = 1 + (value >= 0xC0) + (value >= 0xE0) + (value >= 0xF0)
                    size = pending
                pending -= 1
                at += 0 if pending else size
            elif self.kinds[i] != CONTROL:
                at += len(self.pieces[i].encode())
            begins.append(source[begin])
            ends.append(source[at])
        return np.array(begins, np.int64), np.array(ends, np.int64)

    def span_ends(self, text: str, ids: bytes) -> bytes:
        """Ends of ``spans`` as little-endian unsigned 32-bit integers; each piece begins where the last one ended."""
        numbers = np.frombuffer(ids, "<u4")
        sizes, begun = self.source_sizes[numbers], self.begun[numbers]
        if len(first := np.flatnonzero(begun)):
            sizes[first + begun[first] - 1] = begun[first]
        if self.map.units or self.trim or SPACE in text or (sizes < 0).any():
            ends = self.spans(text, ids)[1]
        else:
            # The space put before the text has no source.
            ends = np.maximum(np.cumsum(sizes) - self.dummy_prefix, 0)
        return ends.astype("<u4").tobytes()

    def decode(self, ids: bytes) -> str:
        """Text of packed ids; a byte that is no valid UTF-8 becomes U+FFFD."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        data = b"".join(map(self.raw.__getitem__, numbers))
        first = next((i for i in numbers if self.kinds[i] != CONTROL), None)
        if first is not None and self.kinds[first] != BYTE and self.pieces[first].startswith(SPACE):
            data = data.lstrip(b" ") if self.trim else data[1:] if self.dummy_prefix else data
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


@lru_cache(maxsize=2)
def load(data: bytes) -> PieceModel:
    """The model of a file's bytes, parsed once in each process."""
    return PieceModel(data)
