"""Language identification with string kernels.

Two texts are alike by the share of character n-grams (1 to 3) that occur in both,
whatever their number. A bounded sample of labelled texts gives landmarks; a text's
kernel values with them are its Nyström features, and one ridge regression per
language, against all others, scores them. Since the kernel is a product of
presence vectors, landmarks and weights fold into one matrix, and texts are scored
by multiplying batches of presence vectors with it. Whole texts are scored, in
segments weighted by their length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.hashing import blocks

SEGMENT = 1000
SLOTS = 1 << 14
ROWS = 128
SAMPLE_PER_LANGUAGE = 400
LANDMARKS = 400
RIDGE = 0.3
UNKNOWN = "und"
_WORD_CHARACTER = re.compile(r"[^\W\d_]")
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions and circled numbers are none."""
    return any(found[0].isalpha() for found in _WORD_CHARACTER.finditer(text))


def presence(segments: list[str]) -> np.ndarray:
    """One row per segment, 1 where one of its n-grams falls in the slot."""
    codes = np.frombuffer("".join(segments).lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    # Lower-casing can change a length, so lengths are taken after it.
    lengths = [len(s.lower()) for s in segments]
    row = np.repeat(np.arange(len(segments)), lengths)
    found = np.zeros(len(segments) * SLOTS, dtype=np.float32)
    value = np.zeros(len(codes), dtype=np.uint32)
    for n, factor in enumerate(_FACTORS):
        if len(codes) <= n:
            break
        value = value[: len(codes) - n] + codes[n:] * factor
        slot = ((value ^ (value >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(18)
        ok = row[: len(slot)] == row[n:]
        found[row[: len(slot)][ok] * SLOTS + slot[ok]] = 1
    return found.reshape(len(segments), SLOTS)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def segment_scores(self, segments: list[str]) -> np.ndarray:
        parts = []
        for at in range(0, len(segments), ROWS):
            found = presence(segments[at : at + ROWS])
            parts.append(found @ self.weights / np.sqrt(np.maximum(found.sum(axis=1, keepdims=True), 1)))
        return np.concatenate(parts)

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score (0 to 1) of each text; without a letter, `UNKNOWN` and 0."""
        named, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        known = [i for i, t in enumerate(texts) if self.languages and has_letter(t)]
        segments, owner = [], []
        for i in known:
            own = [texts[i][at : at + SEGMENT] for at in range(0, len(texts[i]), SEGMENT)]
            segments += own
            owner += [i] * len(own)
        if segments:
            weight = np.array([len(s) for s in segments], dtype=float)[:, None]
            total = np.zeros((len(texts), len(self.languages)))
            np.add.at(total, owner, self.segment_scores(segments) * weight)
            for i in known:
                best = int(total[i].argmax())
                named[i] = self.languages[best]
                scores[i] = min(1.0, max(0.0, (total[i, best] / len(texts[i]) + 1) / 2))
        return named, scores


def _normed(texts: list[str]) -> np.ndarray:
    """Presence rows of length one."""
    rows = presence(texts).astype(np.float64)
    return rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))


def fit_kernel_ridge(texts: list[str], languages: list[str]) -> LanguageModel:
    """Fit on short texts and their languages; without any, the model knows no language."""
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((SLOTS, 0), np.float32))
    marks = _normed([texts[i] for i in np.random.default_rng(7).permutation(len(texts))[:LANDMARKS]])
    values, vectors = np.linalg.eigh(marks @ marks.T)
    usable = values > 1e-6 * values.max()
    root = vectors[:, usable] / np.sqrt(values[usable])
    features = np.concatenate([_normed(texts[at : at + ROWS]) @ marks.T @ root for at in range(0, len(texts), ROWS)])
    label = np.array(languages)
    counts = {n: (label == n).sum() for n in names}
    weight = np.array([len(label) / (len(names) * counts[x]) for x in label])
    target = np.stack([np.where(label == n, 1.0, -1.0) for n in names], axis=1)
    normal = features.T @ (features * weight[:, None]) + RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(normal, features.T @ (target * weight[:, None]))
    return LanguageModel(names, (marks.T @ (root @ solved)).astype(np.float32))


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from the columns text and lang; rows where either is null teach nothing.

    About `per_language` documents of each language are drawn by a hash. Each gives
    two pieces from anywhere in its text: one segment, and one short piece, so that
    short texts are known too.
    """
    labelled = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return fit_kernel_ridge([], [])
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64(F.lit("language"), "doc_id"), F.lit(1 << 30)) / (1 << 30)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text, lang in zip(batch["doc_id"], batch["text"], batch["lang"], strict=True):
                random = np.random.default_rng(int(doc) % (1 << 62))
                for size in (SEGMENT, int(random.integers(15, 200))):
                    at = int(random.integers(0, max(1, len(text) - size + 1)))
                    if has_letter(text[at : at + size]):
                        rows.append((int(doc), text[at : at + size], lang))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "lang"])

    sample = labelled.where(draw < F.element_at(share, F.col("lang"))).mapInPandas(pieces, "doc_id long, text string, lang string")
    found = sample.toPandas().sort_values(["doc_id", "text"])
    return fit_kernel_ridge(found["text"].tolist(), found["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every document; `UNKNOWN` and 0 for texts without a letter or null."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            names, scores = model.predict([t.decode() for t in texts])
            yield pa.record_batch([batch.column("doc_id"), pa.array(names), pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel, least_score: float) -> DataFrame:
    """The documents, unchanged, whose language is known with at least this score.

    A model that knows no language cannot judge any: then all with a letter are kept.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            decoded = [t.decode() for t in texts]
            if model.languages:
                kept = [n != UNKNOWN and s >= least_score for n, s in zip(*model.predict(decoded), strict=True)]
            else:
                kept = [has_letter(t) for t in decoded]
            yield batch.filter(pa.array(kept))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: Column) -> Column:
    """The quarter of all documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2
