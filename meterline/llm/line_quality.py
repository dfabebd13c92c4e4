"""Document quality from a linear-chain conditional random field over lines.

Every line gets features of its characters and words and of the lines before and
after it. The field labels lines good or bad; forward-backward passes give each
line's probability of being good, and the mean of these, weighted by line length,
decides how likely the document is a good one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.hashing import blocks, hash_words

SAMPLE_DOCUMENTS = 4000
TRAINING_LINES = 60
STEPS = 250
THRESHOLD = 0.7
FEATURES = 10


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of each line that has a word, its length in bytes, and the index of its text."""
    words = hash_words(texts)
    if not len(words.hashes):
        return np.empty((0, FEATURES)), np.empty(0), np.empty(0, np.int64)
    data = words.data
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, words.starts)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    own = line[first]
    starts = np.concatenate([[0], breaks + 1])[own]
    ends = breaks[own]
    length = np.maximum(ends - starts, 1).astype(float)
    count = np.diff(np.append(first, len(line))).astype(float)

    def share(mask: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int32)])
        return (sums[ends] - sums[starts]) / length

    upper, digit = (data >= 65) & (data <= 90), (data >= 48) & (data <= 57)
    mark = np.isin(data, np.frombuffer(b"#*$%&|<>{}[]~^_=@\\/", np.uint8))
    order = np.lexsort((words.hashes, line))
    again = np.zeros(len(order), bool)
    again[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (line[order][1:] == line[order][:-1])
    same = np.zeros(len(order), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (line[1:] == line[:-1])
    last = data[words.ends[np.append(first[1:], len(line)) - 1] - 1]
    features = np.stack(
        [
            share(upper), share(digit), np.minimum(1, 4 * share(mark)), np.minimum(1, 10 * share(data == 33)),
            np.add.reduceat(again.astype(float), first) / count,
            np.add.reduceat(same.astype(float), first) / count,
            np.isin(last, np.frombuffer(b".!?:;\"')", np.uint8)).astype(float),
            np.minimum(1, np.log1p(count) / 6), np.minimum(1, length / count / 20), np.ones(len(first)),
        ],
        axis=1,
    )
    return features, length, words.text[first]


def with_neighbours(features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Each line's features, then those of the line before and after it in the same text (zeros where there is none)."""
    before, after = np.zeros_like(features), np.zeros_like(features)
    same = (text[1:] == text[:-1])[:, None]
    before[1:], after[:-1] = features[:-1] * same, features[1:] * same
    return np.concatenate([features, before, after], axis=1)


def marginals(scores: np.ndarray, text: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and the expected number of each move between neighbours.

    scores: log-odds of each line by itself; moves: 2 x 2 log-weights of
    neighbouring labels (0 bad, 1 good). All texts advance together, longest first.
    """
    first = np.flatnonzero(np.diff(text, prepend=-1))
    count = np.diff(np.append(first, len(text)))
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    clipped = np.clip(scores, -30, 30)
    local = np.stack([np.ones(len(scores)), np.exp(clipped)], axis=1)
    local /= local.sum(axis=1, keepdims=True)
    step = np.exp(moves)
    forward, backward = local.copy(), np.ones_like(local)
    longest = int(count[0]) if len(count) else 0
    live = np.searchsorted(-count, -np.arange(longest), side="left")  # texts with more than t lines
    for t in range(1, longest):
        at = first[: live[t]] + t
        now = (forward[at - 1] @ step) * local[at]
        forward[at] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        at = first[: live[t]] + t
        now = (backward[at] * local[at]) @ step.T
        backward[at - 1] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    both /= both.sum(axis=1, keepdims=True)
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    joint = forward[inner - 1][:, :, None] * step * (local[inner] * backward[inner])[:, None, :]
    joint /= joint.sum(axis=(1, 2), keepdims=True)
    return both[:, 1], joint.sum(axis=0)


@dataclass
class QualityModel:
    weights: np.ndarray
    moves: np.ndarray
    scale: tuple[float, float]

    def line_probabilities(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each line's probability of being good, its length and text."""
        features, length, text = line_features(texts)
        if not len(text):
            return np.empty(0), length, text
        return marginals(with_neighbours(features, text) @ self.weights, text, self.moves)[0], length, text

    def means(self, texts: list[bytes]) -> np.ndarray:
        good, length, text = self.line_probabilities(texts)
        weight = np.bincount(text, length, len(texts))
        return np.bincount(text, good * length, len(texts)) / np.maximum(weight, 1)

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.scale[0] * self.means(texts) + self.scale[1])))


def fit_field(texts: list[bytes], labels: np.ndarray) -> QualityModel:
    """Fit on documents labelled 1 (good) or 0; lines take the label of their document."""
    features, _, text = line_features(texts)
    weights, moves = np.zeros(3 * FEATURES), np.zeros((2, 2))
    if not len(text) or len(set(labels.tolist())) < 2:
        return QualityModel(weights, moves, (0.0, 0.0))
    inputs, label = with_neighbours(features, text), labels[text].astype(int)
    inner = np.flatnonzero(text[1:] == text[:-1]) + 1
    seen = np.zeros((2, 2))
    np.add.at(seen, (label[inner - 1], label[inner]), 1)
    # Adam on the penalised log-likelihood.
    point, mean, square = np.zeros(weights.size + 4), 0.0, 0.0
    for step in range(1, STEPS + 1):
        good, expected = marginals(inputs @ point[:-4], text, point[-4:].reshape(2, 2))
        gradient = np.concatenate([inputs.T @ (label - good), (seen - expected).ravel()]) / len(label) - 1e-4 * point
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        point = point + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    model = QualityModel(point[:-4], point[-4:].reshape(2, 2), (0.0, 0.0))
    columns = np.stack([model.means(texts), np.ones(len(texts))], axis=1)
    scale = np.zeros(2)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-columns @ scale))
        bend = columns.T @ (columns * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(2)
        scale = scale + np.linalg.solve(bend, columns.T @ (labels - chance) - 1e-2 * scale)
    return QualityModel(model.weights, model.moves, (float(scale[0]), float(scale[1])))


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> QualityModel:
    """Learn from about `sample` labelled documents (labels: doc_id, quality), drawn by a hash.

    Of a long document, the field learns from TRAINING_LINES lines in a row from
    anywhere in it. Null texts and labels teach nothing.
    """
    known = labels.select("doc_id", "quality").where("quality is not null")
    buckets = max(1, known.count() // sample)
    drawn = F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(buckets)) == 0

    def lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = []
            for doc, text in zip(batch["doc_id"], batch["text"], strict=True):
                own = text.split("\n")
                at = int(np.random.default_rng(int(doc) % (1 << 62)).integers(0, max(1, len(own) - TRAINING_LINES + 1)))
                texts.append("\n".join(own[at : at + TRAINING_LINES]))
            yield batch.assign(text=texts)

    texts = docs.select("doc_id", "text").where(drawn & F.col("text").isNotNull())
    rows = texts.join(known.where(drawn), "doc_id").select("doc_id", "text", F.col("quality").cast("int").alias("quality"))
    found = rows.mapInPandas(lines, "doc_id long, text string, quality int").toPandas().sort_values("doc_id")
    return fit_field([t.encode() for t in found["text"]], found["quality"].to_numpy())


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: likelier good) of every document; a text without words counts as all bad lines."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            yield pa.record_batch([batch.column("doc_id"), pa.array(model.scores(texts))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")
