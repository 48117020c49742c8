"""Language of documents that may mix languages, word by word."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vectorfold.llm.common import text_slices

# First code point of each range of letters and the script it belongs to.
SCRIPT_STARTS = {
    0x0041: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "other Indic",
    0x0E00: "Thai",
    0x0E80: "other",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xD7B0: "other",
    0xF900: "Han",
    0xFB00: "other",
    0x20000: "Han",
}
STARTS = list(SCRIPT_STARTS)
SCRIPTS = list(SCRIPT_STARTS.values())
LETTERS: list[np.ndarray] = []

GRAM_SLOTS = 1 << 15
SMOOTHING = 0.5
SWITCH_PENALTY = 8.0
# A script counts as a language's own from this share of its words on.
SCRIPT_SHARE = 0.01
# Scores of words are remembered between texts until there are so many.
WORDS_KEPT = 100_000
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """True for the code points that are letters, and for the line break."""
    if not LETTERS:
        table = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
        table[10] = True
        LETTERS.append(table)
    return LETTERS[0]


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Character n-grams (1 to 3, edges marked) of the letters of many words.

    Returns the word and the hashed slot of every n-gram, and for every word
    its number of letters and the script of its first letter (-1: no letters).
    The words stand in one array, parted by line breaks.
    """
    text = "\n".join(["", *words, ""]).lower()
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    codes = codes[letter_table()[codes]]
    edge = codes == 10
    word = np.cumsum(edge) - 1
    letters = np.bincount(word[~edge], minlength=len(words))
    first = np.flatnonzero(edge)[:-1] + 1
    scripts = np.where(letters > 0, np.searchsorted(STARTS, codes[first], side="right") - 1, -1)
    one = codes * 0x9E3779B1
    two = (one[:-1] ^ codes[1:]) * 0x85EBCA6B & 0xFFFFFFFFFFFF
    three = (two[:-1] ^ codes[2:]) * 0xC2B2AE3D & 0xFFFFFFFFFFFFFF
    inner = [~edge, ~(edge[:-1] & edge[1:]), ~edge[1:-1]]
    slots = [h[ok] >> 12 & GRAM_SLOTS - 1 for h, ok in zip((one, two, three), inner, strict=True)]
    owners = [word[: len(ok)][ok] for ok in inner]
    return np.concatenate(owners), np.concatenate(slots), letters, scripts


@dataclass
class LanguageModel:
    """Log-probabilities of n-grams by language, and the scripts of each."""

    names: list[str]
    scores: np.ndarray
    scripts: dict[str, np.ndarray]
    seen: dict[str, int] = field(default_factory=dict, repr=False)
    table: np.ndarray | None = field(default=None, repr=False)

    def learn_words(self, words: list[str]) -> None:
        """Add rows to ``table``: the score in each language (best: 0) and the letters."""
        owner, slots, letters, scripts = features(words)
        total = np.stack([np.bincount(owner, own[slots], len(words)) for own in self.scores.T], axis=1)
        own_script = np.ones((len(SCRIPTS) + 1, len(self.names)), bool)
        for i, kind in enumerate(SCRIPTS):
            own_script[i] = self.scripts.get(kind, True)
        total = np.where(own_script[scripts], total, -1e6)
        rows = np.column_stack([total - total.max(axis=1, keepdims=True), letters]).astype(np.float32)
        self.seen.update(zip(words, range(len(self.seen), len(self.seen) + len(words)), strict=True))
        self.table = rows if self.table is None else np.concatenate([self.table, rows])

    def label_words(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Most likely language of every word of every text, and its letters.

        Viterbi over the word scores, where changing the language costs
        ``SWITCH_PENALTY``.  All texts advance together, longest first, so each
        step is one array operation over the texts that still have words.
        """
        words = [t.split() for t in texts]
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        sizes = np.array([len(words[i]) for i in order])
        steps = int(sizes[0]) if len(sizes) else 0
        active = np.searchsorted(-sizes, -np.arange(steps), side="left")  # texts longer than step t
        at = np.concatenate([[0], np.cumsum(active)])
        if len(self.seen) > WORDS_KEPT:
            self.seen, self.table = {}, None
        if new := list(set().union(*words).difference(self.seen)):
            self.learn_words(new)
        rows = np.empty(at[-1], np.int64)
        for row, i in enumerate(order):
            rows[at[: len(words[i])] + row] = list(map(self.seen.__getitem__, words[i]))
        table = np.zeros((0, len(self.names) + 1), np.float32) if self.table is None else self.table
        scores, letters = table[rows, :-1], table[rows, -1]
        came = np.empty(scores.shape, np.int8 if len(self.names) < 128 else np.int32)
        best = np.zeros((len(order), len(self.names)), np.float32)
        own = np.arange(len(self.names))
        for t in range(steps):
            now = best[: active[t]]
            top = now.argmax(axis=1)
            change = now.max(axis=1, keepdims=True) - SWITCH_PENALTY
            stay = now >= change
            came[at[t] : at[t + 1]] = np.where(stay, own, top[:, None])
            best[: active[t]] = np.where(stay, now, change) + scores[at[t] : at[t + 1]]
        state = best.argmax(axis=1)
        labels = np.empty(at[-1], np.int64)
        for t in range(steps - 1, -1, -1):
            n = active[t]
            labels[at[t] : at[t + 1]] = state[:n]
            state[:n] = came[at[t] : at[t + 1]][np.arange(n), state[:n]]
        out: list = [None] * len(texts)
        for row, i in enumerate(order):
            place = at[: len(words[i])] + row
            out[i] = (labels[place], letters[place])
        return [o[0] for o in out], [o[1] for o in out]

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, list[dict]]]:
        """Language with the most letters in a text, its share of them, and the spans of each language."""
        if not self.names:
            return [(UNKNOWN, 0.0, [])] * len(texts)
        found = []
        for labels, letters in zip(*self.label_words([t or "" for t in texts]), strict=True):
            share = np.bincount(labels, letters, len(self.names))
            total = share.sum()
            top = int(share.argmax())
            if not total:
                found.append((UNKNOWN, 0.0, []))
                continue
            starts = np.flatnonzero(np.append(True, labels[1:] != labels[:-1]))
            sizes = np.diff(np.append(starts, len(labels))).tolist()
            spans = [{"lang": self.names[labels[at]], "first_word": at, "n_words": n} for at, n in zip(starts.tolist(), sizes, strict=True)]
            found.append((self.names[top], float(share[top] / total), spans))
        return found


def fit(docs: DataFrame, text: str = "text", lang: str = "lang", most_rows: int = 4000) -> LanguageModel:
    """Learn a model from the rows of ``docs`` with a text and a language.

    At most about ``most_rows`` rows of each language are used, picked by a hash
    of the text, so the cost does not grow with the table.  Spark counts the
    n-grams; the driver gets at most ``GRAM_SLOTS`` counts per language.
    Without such rows the model knows no language and answers ``und``.
    """
    rows = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    counts = rows.groupBy("lang").count()
    picked = (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("count") < most_rows

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for t, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words[name].update(t.split())
        grams: dict[str, dict[str, int]] = {}
        for name, own in words.items():
            n = np.fromiter(own.values(), np.int64, len(own))
            owner, slots, _, kinds = features(list(own))
            by_slot, by_kind = np.bincount(slots, n[owner]), np.bincount(kinds + 1, n)[1:]
            grams[name] = {str(i): int(by_slot[i]) for i in np.flatnonzero(by_slot)}
            for i in np.flatnonzero(by_kind):
                grams[name][SCRIPTS[i]] = grams[name].get(SCRIPTS[i], 0) + int(by_kind[i])
        cells = [(name, k, n) for name, own in grams.items() for k, n in own.items()]
        columns = [pa.array([c[i] for c in cells], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["lang", "cell", "n"])

    sample = rows.join(F.broadcast(counts), "lang").where(picked).select("text", "lang")
    cells = sample.mapInArrow(count, "lang string, cell string, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    found = cells.toArrow().to_pydict()
    names = sorted(set(found["lang"]))
    place = {name: i for i, name in enumerate(names)}
    grams = np.full((GRAM_SLOTS, len(names)), SMOOTHING)
    kinds: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(names)))
    for name, cell, n in zip(found["lang"], found["cell"], found["n"], strict=True):
        if cell.isdigit():
            grams[int(cell), place[name]] += n
        else:
            kinds[cell][place[name]] += n
    words = sum(kinds.values(), np.zeros(len(names)))
    scripts = {kind: n >= SCRIPT_SHARE * words for kind, n in kinds.items()}
    scores = np.log(grams / grams.sum(axis=0)).astype(np.float32) if names else grams
    return LanguageModel(names, scores, {k: own for k, own in scripts.items() if own.any()})


def predict_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_spans`` to every row.

    Spans cover the text in order: ``lang``, ``first_word`` (from 0) and
    ``n_words``, words being what white space separates.  A text that is null or
    has no letters gets ``und``, 0 and no spans.  Columns of the
    input with these names are replaced; only ``text`` is looked at.
    """
    docs = docs.drop("lang_pred", "lang_score", "lang_spans")
    names = [*docs.columns, "lang_pred", "lang_score", "lang_spans"]
    kinds = pa.string(), pa.float64(), pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
    at = names.index(text)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in text_slices(batches, text):
            found = known.predict(batch.column(at).to_pylist())
            new = [pa.array([f[i] for f in found], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], names=names)

    added = StructType.fromDDL("lang_pred string, lang_score double, lang_spans array<struct<lang:string,first_word:int,n_words:int>>")
    schema = StructType([*docs.schema.fields, *added.fields])
    return docs.mapInArrow(labelled, schema)
