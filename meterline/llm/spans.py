"""Removal of long passages that repeat across documents, at any place and of any length from 50 words up.

Each document is marked by minimizers: of all 25-word runs (edges) in a 50-word
window, the one with the smallest hash. Equal windows have equal marks, so a few
marks stand for all windows. Marks that occur in two documents lead to
the places where a passage may repeat; only there, whole 50-word windows are
hashed and joined to the smallest document that holds them. The covered words are
then cut by their positions in the source text.

A document equal to an earlier one, word for word, is decided without any marks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.hashing import U64, blocks, hash_words, inside, window_hashes
from meterline.llm.shared import likely_rows, stored

WINDOW_WORDS = 50
EDGE_WORDS = 25


def _sliding(values: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """pick over every run of `size` values, in the order of log2(size) passes."""
    out, have = values, 1
    while have < size:
        step = min(have, size - have)
        out = pick(out[:-step], out[step:])
        have += step
    return out


def _marks(hashes: np.ndarray, text: np.ndarray, window: int, edge: int) -> tuple[np.ndarray, np.ndarray]:
    """First words and hashes of the edges that are smallest in some window."""
    if len(hashes) < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    edges = window_hashes(hashes, edge)
    span = window - edge + 1
    least = np.where(inside(text, window), _sliding(edges, span, np.minimum), U64(0))
    pad = np.zeros(span - 1, np.uint64)
    best = _sliding(np.concatenate([pad, least, pad]), span, np.maximum)
    at = np.flatnonzero(best == edges)
    return at, edges[at]


def _kept(text: bytes, spans: list[list[int]] | None) -> tuple[int, bytes]:
    """How many words the spans ([first word, end word)) remove, and the others joined by one space."""
    words = text.split()
    at, left = 0, []
    for start, end in spans or ():
        left += words[at:start]
        at = end
    left += words[at:]
    return len(words) - len(left), b" ".join(left)


def _outlines(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, sha256 of the words joined by one space, and the first document with the same words."""

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            words = [t.split() for t in texts]
            counts = pa.array([len(w) for w in words], pa.int64())
            digests = pa.array([hashlib.sha256(b" ".join(w)).hexdigest() for w in words])
            yield pa.record_batch([batch.column("doc_id"), counts, digests], ["doc_id", "n_words", "sha256"])

    found = stored(docs.mapInArrow(outline, "doc_id long, n_words long, sha256 string"))
    firsts = found.groupBy("sha256").agg(F.min("doc_id").alias("first"))
    return stored(found.join(firsts, "sha256").select("doc_id", "n_words", "sha256", "first"))


def _repeats(docs: DataFrame, outlines: DataFrame, window: int, edge: int) -> tuple[DataFrame, DataFrame]:
    """Documents that share a mark (doc_id, text), and the spans to cut from them (doc_id, spans); copies left out."""
    copies = outlines.where("doc_id > first").select("doc_id")

    def marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            words = hash_words(texts)
            at, edges = _marks(words.hashes, words.text, window, edge)
            owner = words.text[at]
            yield pa.record_batch(
                [edges.view(np.int64), batch.column("doc_id").take(pa.array(owner)), pa.array(at - words.firsts[owner])],
                ["mark", "doc_id", "place"],
            )

    every = docs.mapInArrow(marks, "mark long, doc_id long, place long")
    shared = every.groupBy("mark").agg(F.min("doc_id").alias("x"), F.max("doc_id").alias("y")).where("x < y").select("mark")
    places = every.join(stored(shared), "mark", "left_semi").join(copies, "doc_id", "left_anti")
    places = stored(places.groupBy("doc_id").agg(F.collect_set("place").alias("places")))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            words = hash_words(texts)
            hashes, ok = window_hashes(words.hashes, window), inside(words.text, window)
            firsts, places = words.firsts, batch.column("places").to_pylist()
            marked = np.zeros(len(hashes) + window, np.int32)
            at = np.concatenate([np.asarray(p, np.int64) + f for p, f in zip(places, firsts, strict=True)])
            np.add.at(marked, np.maximum(at - (window - edge), 0), 1)
            np.add.at(marked, at + 1, -1)
            starts = np.flatnonzero((np.cumsum(marked)[: len(hashes)] > 0) & ok)
            owner = words.text[starts]
            yield pa.record_batch(
                [hashes[starts].view(np.int64), batch.column("doc_id").take(pa.array(owner)), pa.array(starts - firsts[owner])],
                ["hash", "doc_id", "place"],
            )

    suspects = likely_rows(docs, places).join(places, "doc_id")
    held = suspects.mapInArrow(windows, "hash long, doc_id long, place long")
    sources = held.groupBy("hash").agg(F.min("doc_id").alias("source"), F.max("doc_id").alias("last")).where("source < last")
    covered = held.join(stored(sources.select("hash", "source")), "hash").where("source < doc_id")

    def merge(places: list[int]) -> list[list[int]]:
        at = np.sort(np.asarray(places, np.int64))
        new = np.flatnonzero(np.diff(at, prepend=-window - 1) > window)
        ends = np.concatenate([at[new[1:] - 1], at[-1:]]) + window
        return [[int(a), int(b)] for a, b in zip(at[new], ends, strict=True)]

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = [merge(p) for p in batch.column("places").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(merged, pa.list_(pa.list_(pa.int64())))], ["doc_id", "spans"])

    covered = covered.groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    return suspects.select("doc_id", "text"), stored(covered.mapInArrow(spans, "doc_id long, spans array<array<long>>"))


def _cut(texts: DataFrame) -> DataFrame:
    """doc_id, n_removed and kept text of documents with a column spans."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            rows = [_kept(t, s) for t, s in zip(texts, batch.column("spans").to_pylist(), strict=True)]
            kept = pa.array([k.decode() for _, k in rows], pa.string())
            yield pa.record_batch([batch.column("doc_id"), pa.array([n for n, _ in rows], pa.int64()), kept], ["doc_id", "n_removed", "kept"])

    return texts.mapInArrow(cut, "doc_id long, n_removed long, kept string")


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS, edge: int = EDGE_WORDS) -> DataFrame:
    """Documents without the words covered by a window that also starts in a document with a smaller doc_id.

    Columns doc_id, n_removed and kept (the other words, joined by one space).
    Words are what ASCII white space separates, compared as they are. Null and
    empty texts have no words. Every document gets one row; an empty table gives
    none. Only doc_id and text are read; doc_id must be unique.
    """
    docs = docs.select("doc_id", "text")
    outlines = _outlines(docs)
    _, spans = _repeats(docs, outlines, window, edge)
    whole = F.array(F.array(F.lit(0).cast("long"), F.col("n_words")))
    copies = outlines.where((F.col("doc_id") > F.col("first")) & (F.col("n_words") >= window))
    return _cut(docs.join(spans.union(copies.select("doc_id", whole)), "doc_id", "left"))


def repeat_digests(docs: DataFrame, window: int = WINDOW_WORDS, edge: int = EDGE_WORDS) -> DataFrame:
    """As `without_repeats`, with a digest in place of each text, so that only texts with repeats are moved.

    Columns doc_id, n_words, n_removed and kept_sha256 (of the kept words in UTF-8).
    """
    docs = docs.select("doc_id", "text")
    outlines = _outlines(docs)
    suspects, spans = _repeats(docs, outlines, window, edge)
    cut = _cut(suspects.join(spans, "doc_id")).select("doc_id", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
    copy = (F.col("doc_id") > F.col("first")) & (F.col("n_words") >= window)
    return outlines.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("long").alias("n_removed"),
        F.when(copy, F.sha2(F.lit(b""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
    )
