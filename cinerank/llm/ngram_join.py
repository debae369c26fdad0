"""Similarity join on word n-gram sets: groups of documents linked by Jaccard similarity.

The join is size-aware. A *light* (small) set lists its fixed-size subsets: two light sets that
are similar enough share a whole subset of the size that the threshold asks for. A *heavy*
(large) set is cut into more segments of the hash range than two similar sets can differ in, so
similar heavy sets share a segment. Sets that share a subset or a segment meet in one group.
Short sketches of the sets first rule out members that can't be similar to any other, so their
texts don't travel. The others scan the inverted lists of their n-grams to count the exact overlap
with every other one. The boundary between light and heavy is the size at which listing subsets starts to
cost more rows than cutting segments and scanning lists.

Exact copies are collapsed first. Keys of several n-grams keep common lines and passages from
drawing unrelated documents together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import components
from cinerank.llm.hashing import mix, shingle_set
from cinerank.llm.work import stored, work_tables_dropped
from cinerank.operators.joins import small_side

# Each size class reaches this many times its smallest size.
_CLASS_WIDTH = 1.3
# N-grams in one block of a group; a task holds at most two blocks.
BLOCK_ELEMENTS = 1 << 19
_SKETCH_SLOTS = 128


@dataclass(frozen=True)
class Similarity:
    """Sets are similar when ``whole * |A and B| >= part * |A or B|``."""

    part: int = 85
    whole: int = 100
    words: int = 4

    def __post_init__(self):
        if not 2 * self.part > self.whole >= self.part > 0 or self.words < 1:
            raise ValueError("similarity must be over 0.5 and at most 1, with at least one word")

    def overlap(self, a: int, b: int) -> int:
        """The least overlap of two similar sets of these sizes."""
        return -(-self.part * (a + b) // (self.part + self.whole))

    def difference(self, a: int, b: int) -> int:
        """The most elements that lie in only one of two similar sets of these sizes."""
        return (self.whole - self.part) * (a + b) // (self.part + self.whole)

    def largest_partner(self, size: int) -> int:
        return size * self.whole // self.part

    def subset_sizes(self, size: int, light: int) -> list[int]:
        """Subset sizes that a light set lists, to meet every similar light set."""
        least = -(-size * self.part // self.whole)
        partners = range(least, min(light, self.largest_partner(size)) + 1)
        return sorted({k for b in partners if (k := self.overlap(size, b)) <= min(size, b)})

    def light_limit(self) -> int:
        """The largest size whose subsets are no more rows than its segments and list scans."""
        size = 1
        while True:
            subsets = sum(comb(size, k) for k in self.subset_sizes(size, size))
            if subsets > self.difference(size, size) + 1 + size:
                return size - 1
            size += 1
            if size > 64:  # identical sets only: every size lists one subset
                return size


def _next_start(start: int) -> int:
    return int(start * _CLASS_WIDTH) + 1


def _class_starts(light: int, largest: int) -> list[int]:
    starts = [light + 1]
    while starts[-1] <= largest:
        starts.append(_next_start(starts[-1]))
    return starts


def _segment_keys(found: np.ndarray, similarity: Similarity, first: int, last: int) -> np.ndarray:
    """Keys of the non-empty segments of a sorted set, for partners of sizes first to last."""
    most = similarity.difference(last, last)
    count = most + 2 + most // 16
    segment = ((found >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
    tag = np.uint64((first * 0x9E3779B97F4A7C15) % (1 << 64))
    keys = mix(np.add.reduceat(mix(found ^ tag), starts) + segment[starts])
    if len(starts) > most:
        return keys
    # So many segments are empty that two similar sets might share only empty ones. Both then
    # also list their smallest elements, of which similar sets share one.
    size = len(found)
    prefix = size + (-size * similarity.part // similarity.whole) + 1
    return np.concatenate((keys, mix(found[:prefix] + ~tag)))


def join_keys(found: np.ndarray, similarity: Similarity, light: int) -> np.ndarray:
    """Keys such that any two similar sets have one in common."""
    size = len(found)
    if not size:
        return found
    keys = []
    if size <= light:
        spread = mix(found)
        total = spread.sum(dtype=np.uint64)
        for k in similarity.subset_sizes(size, light):
            left_out = list(combinations(range(size), size - k))
            index = np.array(left_out, dtype=np.int64).reshape(len(left_out), size - k)
            keys.append(mix(total - spread[index].sum(axis=1, dtype=np.uint64) + np.uint64(k)))
    starts = _class_starts(light, similarity.largest_partner(size))
    for first, after in ((start, _next_start(start)) for start in starts):
        if first <= similarity.largest_partner(size) and size < after:
            keys.append(_segment_keys(found, similarity, first, after - 1))
    return np.unique(np.concatenate(keys))


def sketch(found: np.ndarray) -> np.ndarray:
    """The set's elements counted by slot, up to 255.

    The sketches of two sets differ in sum by no more than the number of elements that lie in only
    one of the sets.
    """
    slots = (found % np.uint64(_SKETCH_SLOTS)).astype(np.int64)
    return np.minimum(np.bincount(slots, minlength=_SKETCH_SLOTS), 255).astype(np.uint8)


def may_link(sketches: np.ndarray, sizes: np.ndarray, similarity: Similarity, light: int) -> np.ndarray:
    """Which sets may be similar to another one here. Every set that is similar to one is marked.

    Light sets are all marked: sharing a subset already makes them nearly similar.
    """
    marked = sizes <= light
    counts = sketches.astype(np.int32)
    # Sums of eight slots bound the difference too, and rule out most sets at less cost.
    coarse = counts.reshape(len(sizes), -1, 8).sum(axis=2)
    for i in np.flatnonzero(~marked):
        if not marked[i]:
            most = (similarity.whole - similarity.part) * (sizes + sizes[i]) // (similarity.part + similarity.whole)
            near = np.flatnonzero(np.abs(coarse - coarse[i]).sum(axis=1) <= most)
            near = near[np.abs(counts[near] - counts[i]).sum(axis=1) <= most[near]]
            if len(near) > 1:  # it is always near itself
                marked[near] = True
    return marked


def _signatures(similarity: Similarity):
    light = similarity.light_limit()

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, sketches, keys = [], [], [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = shingle_set(text.as_py(), similarity.words)
                sizes.append(len(found))
                first.append(int(mix(found).sum(dtype=np.uint64)))
                second.append(int(mix(found ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64)))
                sketches.append(sketch(found).tobytes())
                keys.append(join_keys(found, similarity, light).view(np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(k) for k in keys]))).astype(np.int32)
            values = np.concatenate(keys) if keys else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(first, np.uint64).view(np.int64)),
                    pa.array(np.array(second, np.uint64).view(np.int64)),
                    pa.array(sketches, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                ],
                names=["doc_id", "n_shingles", "digest_a", "digest_b", "sketch", "keys"],
            )

    return signed


def similar_pairs(sets: list[np.ndarray], similarity: Similarity) -> list[tuple[int, int]]:
    """Positions of similar sets, as links that connect each group of them.

    Every set scans the inverted lists of its elements, which gives its exact overlap with all
    sets before it in order of size.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order], dtype=np.int64)
    owners = np.repeat(np.arange(len(order), dtype=np.int32), sizes)
    values = np.concatenate([sets[i] for i in order]) if order else np.empty(0, np.uint64)
    by_value = np.argsort(values, kind="stable")
    ranked = values[by_value]
    new = np.concatenate(([True], ranked[1:] != ranked[:-1])) if len(ranked) else np.empty(0, bool)
    list_of = np.empty(len(values), dtype=np.int64)
    list_of[by_value] = np.cumsum(new) - 1
    list_starts = np.flatnonzero(new)
    rank_in_list = np.empty(len(values), dtype=np.int64)
    rank_in_list[by_value] = np.arange(len(values)) - np.repeat(
        list_starts, np.diff(np.append(list_starts, len(values)))
    )
    members = owners[by_value]
    group = np.arange(len(order))
    links, begin = [], 0
    for position, size in enumerate(sizes):
        here = slice(begin, begin + size)
        begin += size
        # The part of each inverted list that precedes this set, read as one flat index.
        lengths = rank_in_list[here]
        total = int(lengths.sum())
        if not total:
            continue
        ends = np.cumsum(lengths)
        flat = np.arange(total) + np.repeat(list_starts[list_of[here]] - (ends - lengths), lengths)
        overlap = np.bincount(members[flat], minlength=position)
        union = size + sizes[: len(overlap)] - overlap
        similar = np.flatnonzero((similarity.whole * overlap >= similarity.part * union) & (overlap > 0))
        for label in np.unique(group[similar]):
            other = similar[group[similar] == label][0]
            links.append((order[position], order[int(other)]))
            group[group == label] = group[position]
    return links


def _members_that_may_link(similarity: Similarity):
    light = similarity.light_limit()

    def kept(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), dtype=np.uint8)
        marked = may_link(
            sketches.reshape(-1, _SKETCH_SLOTS), table["n_shingles"].to_numpy(), similarity, light
        )
        return table.select(["doc_id", "pivot", "low", "high"]).filter(pa.array(marked))

    return kept


def _linked_in_group(similarity: Similarity):
    def linked(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids = table["doc_id"].to_pylist()
        sets = [shingle_set(t.as_py(), similarity.words) for t in table["text"].cast(pa.binary())]
        links = similar_pairs(sets, similarity)
        return pa.table(
            {
                "a": pa.array([ids[a] for a, _ in links], pa.int64()),
                "b": pa.array([ids[b] for _, b in links], pa.int64()),
            }
        )

    return linked


def _blocks(pairs: DataFrame) -> DataFrame:
    """Deal each group's members into blocks of bounded size, and list the pairs of blocks.

    Nearly every group is one block. A member of a larger group goes to each pair of blocks
    that holds its own, so no task ever holds more than two blocks.
    """
    sizes = pairs.groupBy("pivot").agg(
        F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS).cast("int").alias("blocks")
    )
    dealt = pairs.join(sizes, "pivot").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    )
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return dealt.withColumn("other", other).select(
        "doc_id",
        "pivot",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
    )


def _meetings(postings: DataFrame) -> DataFrame:
    """``pivot`` and ``doc_id``: who shares a key with others, by the smallest id that holds it."""
    shared = stored(
        postings.groupBy("key")
        .agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last"), F.count("*").alias("holders"))
        .where("pivot < last"),
        "ngram-shared-keys",
    )
    # The two holders of a key are its smallest and its largest id. Only other keys are looked up again.
    crowded = stored(shared.where("holders > 2").select("key", "pivot"), "ngram-crowded-keys")
    pairs = shared.where("holders = 2").select("pivot", F.explode(F.array("pivot", "last")).alias("doc_id"))
    return stored(
        postings.join(small_side(crowded), "key").select("pivot", "doc_id").unionByName(pairs).distinct(),
        "ngram-groups",
    )


def similarity_components(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    ``component_id`` is the smallest ``doc_id`` reachable over links between similar documents,
    the row's own included. Only ``doc_id`` and ``text`` are read.

    Null, empty and blank texts have no n-grams and link with nothing. Rows with equal
    ``doc_id`` count as one document that holds the links of all its texts. A row with a null
    ``doc_id`` keeps its size and gets a null ``component_id``. An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digest = ["n_shingles", "digest_a", "digest_b"]
    # The keys take most of the space, and nothing needs them once it is known who meets.
    with work_tables_dropped(documents.sparkSession, "ngram-sketches", "ngram-copies", "ngram-groups"):
        signed = stored(
            texts.mapInArrow(
                _signatures(similarity),
                "doc_id long, n_shingles long, digest_a long, digest_b long, sketch binary, keys array<long>",
            ),
            "ngram-signatures",
        )
        sketches = stored(signed.drop("keys"), "ngram-sketches")
        named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
        first = named.groupBy(*digest).agg(F.min("doc_id").alias("first_id"))
        copies = stored(
            named.select("doc_id", *digest).join(first, digest).where("doc_id > first_id")
            .select("doc_id", "first_id", *digest).distinct(),
            "ngram-copies",
        )
        single = signed.where("doc_id IS NOT NULL AND n_shingles > 0").join(
            small_side(copies), ["doc_id", *digest], "left_anti"
        )
        together = _meetings(single.select("doc_id", F.explode("keys").alias("key")))
    single = named.join(small_side(copies), ["doc_id", *digest], "left_anti")
    sizes = single.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    met = together.join(sizes, "doc_id")
    blocks = stored(_blocks(met), "ngram-blocks")
    members = stored(
        named.select("doc_id", "n_shingles", "sketch").join(small_side(blocks), "doc_id")
        .groupBy("pivot", "low", "high")
        .applyInArrow(_members_that_may_link(similarity), "doc_id long, pivot long, low int, high int")
        .distinct(),
        "ngram-members",
    )
    links = (
        texts.join(small_side(members), "doc_id")
        .groupBy("pivot", "low", "high")
        .applyInArrow(_linked_in_group(similarity), "a long, b long")
    )
    copied = copies.select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    found = components(links.unionByName(copied))
    return (
        sketches.select("doc_id", "n_shingles")
        .join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def keep_one_per_group(documents: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """``documents`` without those that link to one with a smaller ``doc_id``.

    All columns pass through. Rows with a null ``doc_id`` or without words stay.
    """
    with work_tables_dropped(documents.sparkSession, "ngram-surplus"):
        grouped = similarity_components(documents, similarity)
        surplus = stored(grouped.where("component_id < doc_id").select("doc_id").distinct(), "ngram-surplus")
    # The caller's columns stay in one struct, so that none of them can share the name of the ids.
    rows = documents.select(F.struct("*").alias("row"))
    match = F.col("row.doc_id").cast("long") == surplus["doc_id"]
    return rows.join(small_side(surplus), match, "left_anti").select("row.*")
