"""Benchmark passages in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders, and
case and punctuation go. Windows of the benchmark's templates are looked up in
every document; those made mostly of slots, and short items, by their exact words.
Hits near each other are then put together, as names of another length move what
follows, and checked slot by slot: where the same filler of the item meets different
fillers in the document, only the commonest counts as found. So a re-parameterised
question is caught and an accidental likeness is not.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterline.llm.hashing import U64, Words, blocks, hash_words, inside, window_hashes

WINDOW_WORDS = 8
LITERAL_WORDS = 4
LEAST_COVERED = 0.5
# How far refilled slots may move the words around a hit, and how many literal words in a row show that they did.
DRIFT, RUN_WORDS = 4, 3
ITEMS_AT_ONCE = 50_000
PUNCTUATION = b"!\"'(),-./:;?[]`{}"
UNITS = ("kg", "g", "mg", "lb", "oz", "km", "m", "cm", "mm", "mi", "miles", "mile", "feet", "ft", "inches", "hours", "hour", "minutes", "minute", "seconds", "days", "dollars", "euros", "cents", "percent", "liters", "litres", "ml", "kilometers", "meters", "metres", "grams", "kilograms", "pounds")
NUMBER, NAME, UNIT = U64(11), U64(12), U64(13)
_FILTER_BITS = 22
_UNIT_HASHES = np.sort(hash_words([" ".join(UNITS).encode()]).hashes)


@dataclass
class Template:
    """A block of texts as templates, beside the words that fill the slots."""

    words: Words
    plain: np.ndarray
    shape: np.ndarray


def _lower(text: bytes) -> bytes:
    """In lower case, with every byte at its place."""
    lower = text.decode().lower().encode()
    return lower if len(lower) == len(text) else text.lower()


def templates(texts: list[bytes]) -> Template:
    """Numbers start with a digit; names are capitalised words (not all capitals) that start no sentence; units are listed."""
    raw = b"\n".join(texts) + b"\n"
    words = hash_words([_lower(t) for t in texts], PUNCTUATION)
    shape = words.hashes.copy()
    if len(shape):
        data = np.frombuffer(raw, np.uint8)
        byte = lambda place: data[np.minimum(words.starts + place, len(data) - 1)]
        first, second, third = byte(0), byte(1), byte(2)
        # Latin letters with accents take two bytes: 0xC3, then 0x80-0x9E in upper and 0xA0-0xBF in lower case.
        small = lambda x, y: ((x >= 97) & (x <= 122)) | ((x == 0xC3) & (y >= 0xA0))
        upper = ((first >= 65) & (first <= 90) & small(second, third)) | (
            (first == 0xC3) & (second >= 0x80) & (second <= 0x9E) & small(third, byte(3))
        )
        stops = np.zeros(256, bool)
        stops[list(b".!?:\"")] = True
        opens = np.ones(len(shape), bool)
        opens[1:] = stops[data[words.ends[:-1] - 1]] | (data[words.starts[1:] - 1] == 10) | (words.text[1:] != words.text[:-1])
        shape[upper & ~opens] = NAME
        digit = lambda x: (x >= 48) & (x <= 57)
        shape[digit(first) | (np.isin(first, np.frombuffer(b"$+-(", np.uint8)) & digit(second))] = NUMBER
        at = np.minimum(np.searchsorted(_UNIT_HASHES, words.hashes), len(_UNIT_HASHES) - 1)
        shape[_UNIT_HASHES[at] == words.hashes] = UNIT
    return Template(words, words.hashes, shape)


def _runs(same: np.ndarray, literal: np.ndarray) -> np.ndarray:
    """Where `same` holds in a row for at least RUN_WORDS literal words."""
    edges = np.flatnonzero(np.diff(same.astype(np.int8), prepend=0, append=0))
    before = np.concatenate([[0], np.cumsum(same & literal)])
    found = np.zeros(len(same), bool)
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        found[start:end] = before[end] - before[start] >= RUN_WORDS
    return found


class Benchmark:
    """Windows of some benchmark items, ready to look up.

    A window with LITERAL_WORDS words that are no slots is looked up as a template,
    any other by its exact words. An item shorter than a window is one window.
    """

    def __init__(self, items: list[tuple[int, str]]):
        made = templates([(t or "").encode() for _, t in items])
        self.items, self.plain, self.shape = [], [], []
        # By size and whether words must be exact.
        self.windows: dict[tuple[int, bool], dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        for (item, _), first, count in zip(items, made.words.firsts, made.words.counts, strict=True):
            plain, shape = made.plain[first : first + count], made.shape[first : first + count]
            size = min(WINDOW_WORDS, int(count))
            if size:
                exact = np.convolve(shape > UNIT, np.ones(size), "valid") < LITERAL_WORDS
                for at, value in enumerate(np.where(exact, window_hashes(plain, size), window_hashes(shape, size)).tolist()):
                    # Words of punctuation only have no hash.
                    if plain[at : at + size].any():
                        self.windows[size, bool(exact[at])][value].append((len(self.items), at))
            self.items.append(item)
            self.plain.append(plain)
            self.shape.append(shape)
        self.windows = {kind: dict(found) for kind, found in self.windows.items()}
        self.filters = {}
        for kind, found in self.windows.items():
            self.filters[kind] = np.zeros(1 << _FILTER_BITS, bool)
            self.filters[kind][np.array(list(found), np.uint64) >> U64(64 - _FILTER_BITS)] = True

    def _same(self, index: int, plain: np.ndarray, shape: np.ndarray, shift: int, exact: bool) -> np.ndarray:
        """Which words of an item a text has `shift` words later."""
        own, other = (self.plain[index], plain) if exact else (self.shape[index], shape)
        low, high = max(0, -shift), min(len(own), len(other) - shift)
        same = np.zeros(len(own), bool)
        if low < high:
            same[low:high] = own[low:high] == other[low + shift : high + shift]
        return same

    def _passage(self, index: int, plain: np.ndarray, shape: np.ndarray, exact: dict[int, bool]) -> tuple[int, int, float, int]:
        """First word, words and share covered, and refilled slots, of an item around some shifts near each other."""
        item, own = self.plain[index], self.shape[index]
        same = {shift: self._same(index, plain, shape, shift, e) for shift, e in exact.items()}
        best = max(same, key=lambda shift: same[shift].sum())
        place, order = np.full(len(item), -1), np.arange(len(item))
        if not same[best].all():
            every = all(exact.values())
            for shift in range(min(exact) - DRIFT, max(exact) + DRIFT + 1):
                if shift not in same:
                    same[shift] = self._same(index, plain, shape, shift, every)
            for shift in sorted(same, key=lambda shift: -same[shift].sum()):
                found = _runs(same[shift], (own > UNIT) | exact.get(shift, every))
                place = np.where(found & (place < 0), order + shift, place)
        place = np.where(same[best] & (place < 0), order + best, place)
        covered = np.flatnonzero(place >= 0)
        slots = covered[own[covered] <= UNIT]
        pairs = Counter(zip(item[slots].tolist(), plain[place[slots]].tolist(), strict=True))
        fillers: dict[int, int] = {}
        for there, here in sorted(pairs, key=lambda p: (-pairs[p], p[0] != p[1])):
            fillers.setdefault(there, here)
        words = len(covered) - sum(n for (there, here), n in pairs.items() if fillers[there] != here)
        first = max(0, int(place[covered[0]] - covered[0]))
        return first, words, words / len(item), sum(there != here for there, here in fillers.items())

    def _matches(self, plain: np.ndarray, shape: np.ndarray, hits: dict[int, dict[int, bool]], least: float) -> Iterator[tuple[int, int, int, float, int]]:
        """Item, first word, words and share covered, and refilled slots, of the best place of each item."""
        for index, exact in hits.items():
            groups: list[dict[int, bool]] = []
            for shift in sorted(exact):
                if not groups or shift - next(reversed(groups[-1])) > len(self.plain[index]) // 2:
                    groups.append({})
                groups[-1][shift] = exact[shift]
            found = max((self._passage(index, plain, shape, group) for group in groups), key=lambda f: f[1])
            if found[1] >= least * len(self.plain[index]):
                yield (self.items[index], *found)

    def search(self, texts: list[bytes], least: float) -> Iterator[tuple[int, tuple]]:
        """(index of the text, match) for every item that a text holds."""
        made = templates(texts)
        firsts = made.words.firsts
        # By text and item: the shifts found, and whether only by exact words.
        hits: dict[int, dict[int, dict[int, bool]]] = defaultdict(lambda: defaultdict(dict))
        for (size, exact), known in self.windows.items():
            values = window_hashes(made.plain if exact else made.shape, size)
            likely = np.flatnonzero(self.filters[size, exact][values >> U64(64 - _FILTER_BITS)] & inside(made.words.text, size))
            for at in likely.tolist():
                for index, place in known.get(int(values[at]), ()):
                    text = int(made.words.text[at])
                    found = hits[text][index]
                    # One exact copy of a whole item is enough.
                    if not (exact and found and size == len(self.plain[index])):
                        shift = at - int(firsts[text]) - place
                        found[shift] = exact and found.get(shift, True)
        for text, found in sorted(hits.items()):
            own = slice(firsts[text], firsts[text] + made.words.counts[text])
            for match in sorted(self._matches(made.plain[own], made.shape[own], found, least)):
                yield text, match


def contaminated(docs: DataFrame, benchmark: DataFrame, least: float = LEAST_COVERED) -> DataFrame:
    """One row for each document and benchmark item it holds; clean documents have none.

    doc_id, item_id, first_word (of the passage), n_words and covered (words of
    the item found in place, and their share of it, at least `least`), n_refilled
    (distinct slots with another filler). The benchmark (item_id, text) is a query set
    searched in blocks of ITEMS_AT_ONCE items, each against all documents. Null and
    empty texts on either side match nothing; repeated items match alike. An item of
    few words is found wherever these words stand. An empty benchmark matches nothing.
    """
    schema = "doc_id long, item_id long, first_word long, n_words long, covered double, n_refilled long"
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64()]
    names = [part.split()[0] for part in schema.split(", ")]

    def against(items: Benchmark):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in blocks(batches):
                ids = batch.column("doc_id")
                rows = [(ids[text].as_py(), *match) for text, match in items.search(texts, least)]
                columns = list(zip(*rows, strict=True)) if rows else [()] * len(names)
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    found, block = None, []

    def add(found: DataFrame | None, block: list) -> DataFrame:
        part = against(Benchmark(block))
        return part if found is None else found.union(part)

    for row in benchmark.select("item_id", "text").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        if len(block) == ITEMS_AT_ONCE:
            found, block = add(found, block), []
    if found is None and not block:
        return docs.sparkSession.createDataFrame([], schema)
    return add(found, block) if block else found
