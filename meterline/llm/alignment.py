"""Alignment of two tokenizers over the same texts.

Where tokens of both end at the same byte, the text is cut: between two cuts lies a
group of tokens of each that spell the same bytes, and the tokens that end together
are linked. How often ids are linked over a whole corpus tells which ids stand for
each other, for example to start the embeddings of a new vocabulary from an old one.

A batch of documents is merged in lockstep: one state vector holds the place of every
document in both token lists, and each step moves all of them on at once, emits the
links found and drops what is finished. A long document takes several places in the
vector, each for a stretch of its tokens, so no document holds up the others.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.hashing import blocks
from meterline.llm.shared import stored_table

STRETCH = 256
# The published split rule of byte-level vocabularies: contractions, words, numbers, other marks, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_pairs: dict[str, TokenizerPair] = {}


def lockstep(a_ends: np.ndarray, b_ends: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising lists of byte offsets that hold the same offset, in order."""
    a = np.arange(0, len(a_ends), stretch)
    stop = np.minimum(a + stretch, len(a_ends))
    b = np.searchsorted(b_ends, np.where(a > 0, a_ends[a - 1], -1), side="right") if len(a) else a
    links: list[tuple[np.ndarray, np.ndarray]] = []
    while True:
        going = (a < stop) & (b < len(b_ends))
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
        if not len(a):
            break
        at_a, at_b = a_ends[a], b_ends[b]
        same = at_a == at_b
        links.append((a[same], b[same]))
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
    if not links:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found_a, found_b = (np.concatenate(x) for x in zip(*links, strict=True))
    order = np.argsort(found_a)
    return found_a[order], found_b[order]


@dataclass
class Aligned:
    """One text's ids of both tokenizers, and how many tokens of each lie before the end of each group."""

    a_ids: np.ndarray
    b_ids: np.ndarray
    a_cuts: np.ndarray
    b_cuts: np.ndarray

    def groups(self) -> str:
        """The groups as text: ids joined by commas, the two sides by `|`, groups by `;`."""
        a, b = [str(i) for i in self.a_ids.tolist()], [str(i) for i in self.b_ids.tolist()]
        parts, last_a, last_b = [], 0, 0
        for at_a, at_b in zip(self.a_cuts.tolist(), self.b_cuts.tolist(), strict=True):
            parts.append(f"{','.join(a[last_a:at_a])}|{','.join(b[last_b:at_b])}")
            last_a, last_b = at_a, at_b
        return ";".join(parts)

    def links(self) -> np.ndarray:
        """The linked ids, the first tokenizer's in the upper 32 bits."""
        return (self.a_ids[self.a_cuts - 1] << 32) | self.b_ids[self.b_cuts - 1]


class TokenizerPair:
    """A byte-level vocabulary (a tokenizers file) and a piece model, both as file contents."""

    def __init__(self, byte_level: str, pieces: bytes):
        import sentencepiece
        import tiktoken

        # Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        definition = json.loads(byte_level)
        special = {t["content"] for t in definition["added_tokens"]}
        ranks = {bytes(byte_of[c] for c in t): i for t, i in definition["model"]["vocab"].items() if t not in special}
        self.a = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.a_bytes[number] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.b_bytes = []
        for number in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(number)
            self.b_bytes.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(number) else piece.replace("▁", " ").encode())
        self.a_lengths = np.array([len(t) for t in self.a_bytes])
        self.b_lengths = np.array([len(t) for t in self.b_bytes])

    def align(self, texts: list[bytes]) -> list[Aligned]:
        """Every text with a space before it; empty for empty texts and those that either tokenizer does not spell back."""
        empty = np.empty(0, np.int64)
        ids: list[tuple[np.ndarray, np.ndarray]] = []
        for text in texts:
            a = b = []
            if text:
                whole, decoded = b" " + text, text.decode()
                a, b = self.a.encode_ordinary(" " + decoded), self.b.encode(decoded)
                if b"".join([self.b_bytes[i] for i in b]) != whole or b"".join([self.a_bytes[i] for i in a]) != whole:
                    a = b = []
            ids.append((np.array(a, np.int64), np.array(b, np.int64)))
        all_a, all_b = (np.concatenate([empty, *x]) for x in zip(*ids, strict=True))
        # Offsets run on from text to text. All tokens of a text end where it ends, so no group spans two.
        at_a, at_b = lockstep(np.cumsum(self.a_lengths[all_a]), np.cumsum(self.b_lengths[all_b]))
        found, first_a, first_b, first = [], 0, 0, 0
        for a, b in ids:
            last = int(np.searchsorted(at_a, first_a + len(a)))
            found.append(Aligned(a, b, at_a[first:last] + 1 - first_a, at_b[first:last] + 1 - first_b))
            first_a, first_b, first = first_a + len(a), first_b + len(b), last
        return found


def _pair(byte_level: str, pieces: bytes) -> TokenizerPair:
    """The task's tokenizers; kept between the tasks of a Python worker."""
    name = hashlib.sha256(byte_level.encode() + pieces).hexdigest()
    if name not in _pairs:
        _pairs[name] = TokenizerPair(byte_level, pieces)
    return _pairs[name]


def align(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """doc_id, a_ids, b_ids, a_cuts and b_cuts of every document: both tokenizers' ids, and the tokens before each group's end.

    `byte_level` is the path of a tokenizers file, `pieces` that of a piece model; both
    are read here and sent to the tasks. A space is put before each text. Null and empty
    texts, and texts that a tokenizer does not spell back, have empty lists. Only doc_id
    and text are read; repeated documents give repeated rows.
    """
    definitions = Path(byte_level).read_text(), Path(pieces).read_bytes()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            found = _pair(*definitions).align(texts)
            lists = [pa.array([getattr(f, n).astype(np.int32) for f in found], pa.list_(pa.int32())) for n in ("a_ids", "b_ids", "a_cuts", "b_cuts")]
            yield pa.record_batch([batch.column("doc_id"), *lists], ["doc_id", "a_ids", "b_ids", "a_cuts", "b_cuts"])

    return docs.select("doc_id", "text").mapInArrow(aligned, "doc_id long, a_ids array<int>, b_ids array<int>, a_cuts array<int>, b_cuts array<int>")


def _digests(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """Each document's numbers of tokens and groups, a digest of its groups, and its different links with their numbers."""
    definitions = Path(byte_level).read_text(), Path(pieces).read_bytes()
    numbers = ["n_a", "n_b", "n_groups"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            found = _pair(*definitions).align(texts)
            links = [np.unique(f.links(), return_counts=True) for f in found]
            columns = [pa.array([len(x) for x in column], pa.int64()) for column in zip(*((f.a_ids, f.b_ids, f.a_cuts) for f in found), strict=True)]
            columns.append(pa.array([hashlib.sha256(f.groups().encode()).hexdigest() if len(f.a_ids) else "" for f in found]))
            columns.append(pa.array([(x >> 32).astype(np.int32) for x, _ in links], pa.list_(pa.int32())))
            columns.append(pa.array([(x & 0xFFFFFFFF).astype(np.int32) for x, _ in links], pa.list_(pa.int32())))
            columns.append(pa.array([n.astype(np.int32) for _, n in links], pa.list_(pa.int32())))
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", *numbers, "groups_sha256", "a", "b", "times"])

    schema = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, a array<int>, b array<int>, times array<int>"
    return docs.select("doc_id", "text").mapInArrow(digests, schema)


def link_counts(linked: DataFrame) -> DataFrame:
    """a, b and n: how often two ids are linked in all documents, from each document's lists a, b and times."""
    links = linked.select(F.inline(F.arrays_zip("a", "b", "times")))
    return links.groupBy("a", "b").agg(F.sum("times").alias("n"))


def alignment_report(docs: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How well two tokenizers agree on every document, and how usual its links are in the corpus.

    doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links that are their second
    id's commonest in the corpus, ties included), count_sum (the corpus-wide numbers of
    all links added up) and groups_sha256 (empty without tokens). Odd texts as in `align`.

    Of two linked tokens, one spells the end of the other. So there are at most as many
    different links as bytes in both vocabularies, whatever the corpus, and their counts
    go to every task.
    """
    linked = stored_table(_digests(docs, byte_level, pieces))
    counts = link_counts(linked).toPandas()
    key = (counts["a"].to_numpy(np.int64) << 32) | counts["b"].to_numpy(np.int64)
    number = counts["n"].to_numpy(np.int64)
    best = number == counts.groupby("b")["n"].transform("max").to_numpy(np.int64)
    order = np.argsort(key)
    key, number, best = key[order], number[order], best[order]
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, times = (batch.column(n).flatten().to_numpy().astype(np.int64) for n in ("a", "b", "times"))
            at = np.searchsorted(key, (a << 32) | b)
            ends = np.cumsum([0, *(len(x) for x in batch.column("times"))])

            def per_row(values: np.ndarray, ends: np.ndarray = ends) -> pa.Array:
                return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[ends]), pa.int64())

            sums = [per_row(times), per_row(times * best[at]), per_row(times * number[at])]
            yield pa.record_batch([*(batch.column(n) for n in names[:4]), *sums, batch.column("groups_sha256")], names)

    schema = ", ".join(f"{n} {'string' if n == 'groups_sha256' else 'long'}" for n in names)
    return linked.mapInArrow(report, schema)
