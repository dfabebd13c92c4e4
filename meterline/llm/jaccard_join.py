"""Near-duplicate documents: exact Jaccard join over sets of word shingles, and the groups its links form.

Two sets of similarity 0.75 or more share a shingle among the first quarter of
each under any fixed order of shingles. The order puts frequent shingles last: those
that a bounded sample of documents shows, and before them those that a fixed share of the
documents shows to crowd the prefixes. The second kind is held by a few dozen documents,
whatever their number, so the index lists, one for each shingle of those prefixes, do not
grow with the corpus and are short except among near copies. The smaller set of a pair
must even have that shingle among its first seventh, so a list in which no entry stands
that far in front is dropped: pages of one template that are not similar enough share
only such lists.

Relations between sets keep long lists cheap. Equal sets are one set from the
start. Each list is first compared with one member only, so a group of near copies
costs one comparison a member, and sets that link to it are one group from then on:
what one of them reaches, all do, and no pair inside a group is looked at again. This
repeats with other members for as long as it saves a good part of the pairs left. Then
the lists that still hold several groups are joined with themselves, skipping every
pair whose positions in the list leave too little room for the required overlap.

A pair is settled in two steps. Each set has a sketch of one to two bits a shingle,
the parity of its shingles by slot. Two sketches never differ in more bits than their
sets do in shingles, so most pairs are ruled out without their texts; the others are
compared whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.graph import connected_components
from meterline.llm.hashing import U64, blocks, hash_words, mix, window_hashes
from meterline.llm.shared import small_side, stored

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
SAMPLE_DOCUMENTS = 5_000
FREQUENT_SHARE = 0.001
CROWD_SAMPLING = 4
CROWD_SEEN = 4
CROWDED_SHINGLES = 1_000_000
PIVOTS = 4
PAIRS_PER_ENTRY = 60
_TOP = U64(1 << 63)
# Two shingles that agree in these bits only cost a comparison.
_TOKEN = U64((1 << 48) - 1)


def _shingles(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Distinct shingle hashes of each text, ascending; a text of fewer words is one shingle."""
    words = hash_words([t.lower() for t in texts])
    hashes = window_hashes(words.hashes, size)
    for first, count in zip(words.firsts, words.counts, strict=True):
        if count >= size:
            yield np.unique(hashes[first : first + count - size + 1])
        elif count:
            yield window_hashes(words.hashes[first : first + count], int(count))
        else:
            yield hashes[:0]


def _frequent(docs: DataFrame, size: int) -> np.ndarray:
    """Shingles held by a share of a bounded sample of documents, rarest first.

    At most (mean set size / FREQUENT_SHARE) values, whatever the corpus. They
    only set the order of comparison, never the result.
    """
    total = docs.count()
    buckets = max(1, total // SAMPLE_DOCUMENTS)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(buckets)) == 0).select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in blocks(batches):
            found, times = np.unique(np.concatenate(list(_shingles(texts, size))), return_counts=True)
            yield pa.record_batch([found.view(np.int64), times], ["shingle", "times"])

    least = max(5, int(FREQUENT_SHARE * total / buckets))
    rows = sample.mapInArrow(count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    found = rows.where(F.col("times") >= least).toPandas().sort_values(["times", "shingle"])
    return found["shingle"].to_numpy(dtype=np.int64).view(np.uint64)


def _crowded(docs: DataFrame, sets: _Sets) -> np.ndarray:
    """Shingles that several of every fourth document's prefixes hold, rarest first; of very many, the most frequent.

    As those of `_frequent`, they only set the order of comparison.
    """
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(CROWD_SAMPLING)) == 0).select("text")
    rows = sample.mapInArrow(sets.rare_prefixes, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    found = rows.where(F.col("times") >= CROWD_SEEN).orderBy(F.desc("times"), "shingle").limit(CROWDED_SHINGLES).toPandas()
    return found["shingle"].to_numpy(dtype=np.int64).view(np.uint64)[::-1]


class _Sets:
    """Turns texts into ordered sets; what Spark ships to its tasks."""

    def __init__(self, frequent: np.ndarray, size: int, percent: int):
        self.rank = np.argsort(frequent).astype(np.uint64)
        self.frequent, self.size, self.percent = np.sort(frequent), size, percent

    def _places(self, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where shingles stand among the frequent ones, and whether they are there."""
        if not len(self.frequent):
            return np.zeros(len(found), np.int64), np.zeros(len(found), bool)
        at = np.minimum(np.searchsorted(self.frequent, found), len(self.frequent) - 1)
        return at, self.frequent[at] == found

    def _prefix(self, n: int) -> int:
        """How many first shingles of a set of n must hold one that a similar set shares."""
        return n - (self.percent * n + 99) // 100 + 1

    def of(self, texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
        """Each text's set, as its key (equal for equal sets) and its shingles in the common order."""
        for found in _shingles(texts, self.size):
            ordered = found >> U64(1)
            at, hit = self._places(found)
            if hit.any():
                ordered[hit] = _TOP | self.rank[at[hit]]
                ordered.sort()
            yield int(mix(mix(ordered).sum(keepdims=True, dtype=np.uint64)).view(np.int64)[0]), ordered

    def keys(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            found = [(key, len(shingles), _sketch(shingles)) for key, shingles in self.of(texts)]
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int64(), pa.int32(), pa.binary()), strict=True)]
            yield pa.record_batch([batch.column("doc_id"), *columns], ["doc_id", "node", "n", "sketch"])

    def prefixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in blocks(batches):
            sizes = np.array([0] * len(texts), np.int32)
            tokens = []
            for i, (_, shingles) in enumerate(self.of(texts)):
                sizes[i] = n = len(shingles)
                tokens.append(shingles[: self._prefix(n)])
            lengths = [len(t) for t in tokens]
            places = np.arange(sum(lengths)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
            ids = batch.column("doc_id").cast(pa.int64()).to_numpy()
            yield pa.record_batch(
                [np.repeat(ids, lengths), np.repeat(sizes, lengths), places.astype(np.int32), (np.concatenate(tokens) & _TOKEN).view(np.int64)],
                ["doc_id", "n", "place", "token"],
            )

    def rare_prefixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shingles in the sets' prefixes that are not known to be frequent, with the number of sets."""
        for _, texts in blocks(batches):
            rare = [found[~self._places(found)[1]][: self._prefix(len(found))] for found in _shingles(texts, self.size)]
            found, times = np.unique(np.concatenate(rare), return_counts=True)
            yield pa.record_batch([found.view(np.int64), times], ["shingle", "times"])

    def alike(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs (a, b) whose sketches, x and y, leave their sets of n and m shingles room to be similar."""
        for batch in batches:
            sizes = batch.column("n").to_numpy().astype(np.int64) + batch.column("m").to_numpy()
            apart = np.array([_apart(x, y) for x, y in zip(batch.column("x").to_pylist(), batch.column("y").to_pylist(), strict=True)], np.int64)
            yield batch.select(["a", "b"]).filter(pa.array((100 + self.percent) * apart <= (100 - self.percent) * sizes))

    def similar(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Keep the pairs (a, b) whose whole texts, x and y, are similar enough."""
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("x"), batch.column("y"), strict=True):
                one, other = _shingles([x.as_buffer().to_pybytes(), y.as_buffer().to_pybytes()], self.size)
                shared = len(np.intersect1d(one, other, assume_unique=True))
                kept.append(100 * shared >= self.percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))


def _sketch(shingles: np.ndarray) -> bytes:
    """One bit for each slot, set if an odd number of shingles falls in it; as many slots as shingles, up to the next power of two."""
    slots = 1 << max(6, (max(len(shingles), 1) - 1).bit_length())
    return np.packbits(np.bincount((shingles & U64(slots - 1)).astype(np.int64), minlength=slots) & 1, bitorder="little").tobytes()


def _apart(x: bytes, y: bytes) -> int:
    """Bits in which two sketches differ, the longer one folded to the length of the other."""
    one, other = (np.frombuffer(s, np.uint8).reshape(-1, min(len(x), len(y))) for s in (x, y))
    return int(np.bitwise_count(np.bitwise_xor.reduce(one) ^ np.bitwise_xor.reduce(other)).sum())


def _joined(pairs: DataFrame, table: DataFrame, column: str, sizes: str = "true") -> DataFrame:
    """The pairs (a, b) with a column of the table for each, x and y; only rows of members are shuffled."""
    members = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    rows = table.join(small_side(members), "doc_id", "left_semi")
    first = rows.withColumnsRenamed({"doc_id": "a", column: "x"})
    second = rows.select(F.col("doc_id").alias("b"), F.col(column).alias("y"))
    return pairs.join(first, "a").where(sizes).join(second, "b")


def _similar(pairs: DataFrame, keys: DataFrame, docs: DataFrame, sets: _Sets) -> DataFrame:
    """Those of the pairs (a, b), b of m shingles, that are similar enough."""
    sizes = f"100 * least(n, m) >= {sets.percent} * greatest(n, m)"
    sketched = _joined(stored(pairs), keys.select("doc_id", "n", "sketch"), "sketch", sizes)
    likely = stored(sketched.select("a", "b", "n", "m", "x", "y").mapInArrow(sets.alike, "a long, b long"))
    return stored(_joined(likely, docs, "text").select("a", "b", "x", "y").mapInArrow(sets.similar, "a long, b long"))


def _grouped(frame: DataFrame, groups: DataFrame, member: str, group: str) -> DataFrame:
    """Add the group of a member: itself where it has no links."""
    named = groups.select(F.col("node").alias(member), F.col("component").alias(group))
    return frame.join(small_side(named), member, "left").withColumn(group, F.coalesce(group, member))


def _stars(lists: DataFrame, salts: list[int]) -> DataFrame:
    """Pairs (a, b): a is the member of a list with the smallest salted number, b another member, of m shingles."""
    smallest = [F.min(F.col("doc_id").bitwiseXOR(F.lit(salt))).bitwiseXOR(F.lit(salt)) for salt in salts]
    pivots = lists.groupBy("token").agg(F.array_distinct(F.array(*smallest)).alias("pivots"))
    pairs = lists.join(pivots, "token").select(F.explode("pivots").alias("a"), F.col("doc_id").alias("b"), F.col("n").alias("m"))
    return pairs.where("a != b").distinct()


def _open(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """The members, with their groups, of the lists that hold several groups."""
    labelled = _grouped(lists, groups, "doc_id", "component")
    mixed = labelled.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y")
    return stored(labelled.join(mixed.select("token"), "token", "left_semi"))


def _leads(percent: int) -> Column:
    """Whether an entry stands far enough in front for its set to be the smaller one, or an equal one, of a pair."""
    return F.expr(f"place + ceil({2 * percent} * n / {100 + percent}) <= n")


def _pairs_left(lists: DataFrame, percent: int) -> tuple[int, int]:
    """Entries of the lists, and at most how many pairs from different groups `_across` goes through."""
    leading = F.count_if(_leads(percent)).cast("double")
    sizes = lists.groupBy("token", "component").agg(F.count("*").alias("k"), leading.alias("f")).groupBy("token")
    totals = sizes.agg(F.sum("k").alias("n"), F.sum("f").alias("leading"), F.sum(F.col("k") * F.col("f")).alias("own"))
    entries, pairs = totals.agg(F.sum("n"), F.sum(F.col("n") * F.col("leading") - F.col("own"))).first()
    return entries or 0, int(pairs or 0)


def _across(lists: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) from different groups that can reach the required overlap; b has m shingles.

    The first common shingle of such a pair leaves enough shingles after it in both
    sets, so entries too far back in their sets for each other are skipped. The smaller
    set comes first; of equal sizes, the smaller doc_id.
    """
    pairs = lists.where(_leads(percent)).alias("l").join(
        lists.alias("r"),
        F.expr(
            "l.token = r.token and (l.n < r.n or l.n = r.n and l.doc_id < r.doc_id) and l.component != r.component and "
            f"{percent} * (l.n + r.n) <= (100 + {percent}) * least(l.n - l.place, r.n - r.place)"
        ),
    )
    return pairs.select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b"), F.col("r.n").alias("m")).distinct()


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles (its set's size), component_id (the group's smallest doc_id).

    A-Z are lower-cased and words are what ASCII white space separates. A
    document of fewer than `size` words is one shingle; one without words (null
    text included) has an empty set and is a group of its own. Only the columns
    doc_id and text are read. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    frequent = _frequent(docs, size)
    sets = _Sets(frequent, size, percent)
    keys = stored(docs.mapInArrow(sets.keys, "doc_id long, node long, n int, sketch binary"))

    # Of equal sets, only the first goes on.
    equal = keys.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    equal = stored(equal.where("copies > 1").select("node", "first"))
    copies = stored(keys.select("doc_id", "node").join(small_side(equal), "node").where("doc_id != first").select("doc_id", "first"))
    firsts = docs.join(small_side(copies.select("doc_id")), "doc_id", "left_anti")

    sets = _Sets(np.concatenate([_crowded(firsts, sets), frequent]), size, percent)

    # A count and a flag are the least to shuffle for the many shingles that only one document has.
    entries = firsts.mapInArrow(sets.prefixes, "doc_id long, n int, place int, token long")
    shared = entries.groupBy("token").agg(F.count("*").alias("entries"), F.max(_leads(percent)).alias("leads")).where("entries > 1 and leads")
    lists = stored(entries.join(shared, "token", "left_semi"))

    links = _similar(_stars(lists, [0]), keys, docs, sets)
    random, before = np.random.default_rng(5), float("inf")
    while True:
        groups = stored(connected_components(links))
        left = _open(lists, groups)
        entries_left, pairs_left = _pairs_left(left, percent)
        if pairs_left <= PAIRS_PER_ENTRY * entries_left or 2 * pairs_left > before:
            break
        before = pairs_left
        pairs = _stars(left, random.integers(1, 1 << 62, PIVOTS).tolist())
        apart = _grouped(_grouped(pairs, groups, "a", "one"), groups, "b", "other").where("one != other")
        links = links.union(_similar(apart.select("a", "b", "m"), keys, docs, sets))
    links = links.union(_similar(_across(left, percent), keys, docs, sets))

    firsts = keys.select("doc_id", F.col("n").cast("long").alias("n_shingles")).join(small_side(copies), "doc_id", "left")
    firsts = firsts.withColumn("first", F.coalesce("first", "doc_id"))
    return _grouped(firsts, stored(connected_components(links)), "first", "component_id").select("doc_id", "n_shingles", "component_id")
