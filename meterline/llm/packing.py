"""Packing of tokenized documents into training sequences of bounded length.

Documents longer than a sequence are cut into full pieces and a rest. Pieces are
packed by vector best-fit: each sequence has room for tokens, documents and
attention cost (the sum of squared piece lengths); a piece, longest first, goes to
an open sequence that has room in all three, chosen by the smallest weighted norm
of what would be left, or by the largest weighted dot product of piece and room.

Full pieces are sequences of their own. The others are dealt evenly, by a hash,
to batches of a bounded number of pieces; each batch is packed alone, and its
sequences are as full as one global packing would make them but for the last few.
"""

from __future__ import annotations

import hashlib
import json
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEQUENCE_TOKENS = 4096
SEPARATOR_ID = 1
BATCH_PIECES = 20_000
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

_encoders: dict[str, _Encoder] = {}


def _ranked_encoder(parts: dict) -> Callable[[str], list[int]] | None:
    """The same ids from a library that is ten times as fast, or None where the definition has another shape.

    That library merges bytes by the rank of the result and knows no word ends.
    A space after each word stands for the word end: no word holds one, and the
    marked last letters rank before all merges, as they must.
    """
    import regex
    import tiktoken

    model, end = parts["model"], parts["model"].get("end_of_word_suffix")
    splits = [p for p in (parts["pre_tokenizer"] or {}).get("pretokenizers", []) if p["type"] == "Split"]
    steps = [n["type"] for n in (parts["normalizer"] or {}).get("normalizers", [])]
    if model["type"] != "BPE" or not end or len(splits) != 1 or steps != ["NFC", "Replace", "Lowercase"]:
        return None
    # Byte-level vocabularies write printable bytes as themselves and the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {}
    for token, number in model["vocab"].items():
        word_end = b" " if token.endswith(end) else b""
        ranks[bytes(byte_of[c] for c in token.removesuffix(end)) + word_end] = number
    encoding = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
    words_of = regex.compile(splits[0]["pattern"]["Regex"]).findall
    return lambda text: encoding.encode_ordinary(" ".join([*words_of(text.lower()), ""]))


class _Encoder:
    """Token ids of texts.

    Texts with special tokens, control or unassigned characters, loose accents or a
    capital sigma (whose lower case depends on its place) always go to the tokenizer itself.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        parts = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.ranked = _ranked_encoder(parts)
        self.odd = re.compile("|".join(["Σ", *(re.escape(t["content"]) for t in parts["added_tokens"])]))

    def __call__(self, text: str) -> list[int]:
        if self.ranked and "".join(text.split()).isprintable() and is_normalized("NFC", text) and not self.odd.search(text):
            return self.ranked(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids


def _encoder(definition: str) -> _Encoder:
    """The task's encoder; kept between the tasks of a Python worker."""
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in _encoders:
        _encoders[name] = _Encoder(definition)
    return _encoders[name]


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, tokens: int = SEQUENCE_TOKENS, separator: int = SEPARATOR_ID, with_ids: bool = False
) -> DataFrame:
    """Each document's ids, the separator last, cut into pieces of at most `tokens`.

    Columns doc_id, piece (from 0), start (the document's ids before it), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers) and, if asked for, ids.
    A null or empty text is one piece that holds the separator only. Only doc_id
    and text are read; repeated documents give repeated pieces. `tokenizer` is the
    path of a tokenizers file, read here and sent to the tasks.
    """
    definition = Path(tokenizer).read_text()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows: list[list] = [[], [], [], [], [], []]
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist(), strict=True):
                    whole = np.array([*encode(text or ""), separator], dtype="<u4")
                    for piece, start in enumerate(range(0, len(whole), tokens)):
                        own = whole[start : start + tokens]
                        for column, value in zip(rows, (doc, piece, start, len(own), zlib.crc32(own.tobytes()), own), strict=True):
                            column.append(value)
                columns = [pa.array(rows[0], pa.int64()), pa.array(rows[1], pa.int32()), *(pa.array(r, pa.int64()) for r in rows[2:5])]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array([r.astype(np.int32) for r in rows[5]], pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.record_batch(columns, names)

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECES + (", ids array<int>" if with_ids else ""))


@dataclass(frozen=True)
class Room:
    """What a sequence holds at most, and how the three capacities weigh in the choice of a sequence.

    documents and attention default to what the token capacity implies, so that
    they bind only when set lower. By default tokens decide, and where they leave
    about the same room, the sequence that is fuller in the other two is taken.
    """

    tokens: int = SEQUENCE_TOKENS
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.1, 0.1)
    by: str = "norm"

    @property
    def capacity(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=float)


def best_fit(lengths: np.ndarray, room: Room = Room()) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length. A length above a capacity on its own raises ValueError."""
    capacity = room.capacity
    lengths = np.asarray(lengths, dtype=np.int64)
    weights = np.array(room.weights) / capacity
    if len(lengths) and (lengths.max() > capacity[0] or lengths.max() ** 2 > capacity[2]):
        raise ValueError("a piece is larger than a sequence")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    # Bins in the same state are interchangeable: one row of `states` for each, and a stack of its bins.
    states = np.empty((64, 3))
    stacks: list[list[int]] = []
    index: dict[tuple[float, ...], int] = {}
    used, opened = [], 0
    order = np.argsort(-lengths, kind="stable")
    for i in order:
        need = np.array([lengths[i], 1, lengths[i] ** 2], dtype=float)
        live = states[: len(stacks)]
        fits = np.flatnonzero((live >= need).all(axis=1))
        if len(fits):
            left = (live[fits] - need) * weights
            score = -(live[fits] * need * weights**2).sum(axis=1) if room.by == "dot" else (left * left).sum(axis=1)
            at = int(fits[score.argmin()])
            chosen, state = stacks[at].pop(), states[at] - need
            if not stacks[at]:  # the last state takes the empty one's place
                last = len(stacks) - 1
                del index[tuple(states[at])]
                if at != last:
                    states[at], stacks[at] = states[last], stacks[last]
                    index[tuple(states[at])] = at
                stacks.pop()
        else:
            chosen, state = opened, capacity - need
            opened += 1
            used.append(0)
        bins[i], offsets[i] = chosen, used[chosen]
        used[chosen] += int(lengths[i])
        if state[0] > 0 and state[1] > 0:
            key = tuple(state)
            if key not in index:
                if len(stacks) == len(states):
                    states = np.concatenate([states, np.empty_like(states)])
                index[key] = len(stacks)
                states[len(stacks)] = state
                stacks.append([])
            stacks[index[key]].append(chosen)
    return bins, offsets


def pack(pieces: DataFrame, room: Room = Room(), batch: int = BATCH_PIECES) -> DataFrame:
    """Add sequence_id and offset (the tokens before the piece in its sequence) to pieces with a length.

    sequence_id is unique over the table. An empty table gives an empty result.
    The pieces are read twice: to count them, and to pack them.
    """
    full = F.col("length") == room.tokens
    rest = pieces.where(~full).count()
    batches = rest // batch + 1
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "batch")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.select(columns).schema)
    keyed = pieces.select(*columns, F.pmod(F.xxhash64("doc_id", "piece"), F.lit(batches)).alias("batch"))

    def pack_batch(key: tuple, table: pa.Table) -> pa.Table:
        bins, offsets = best_fit(table.column("length").to_numpy(), room)
        packed = table.drop_columns(["batch"]).append_column("sequence_id", pa.array(bins * batches + key[0].as_py()))
        return packed.append_column("offset", pa.array(offsets))

    packed = keyed.where(~full).groupBy("batch").applyInArrow(pack_batch, f"{schema}, sequence_id long, offset long")
    alone = pieces.where(full).select(
        *columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.union(alone)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids (pieces made with ids): sequence_id and ids, each at most a sequence long."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.flatten("parts.ids").alias("ids"))
