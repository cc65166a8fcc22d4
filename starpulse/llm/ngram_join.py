"""Exact set-similarity join of documents on word n-grams, and its groups.

Two documents link when ``denominator * |A and B| >= numerator * |A or B|`` for
their sets of word shingles.

1.  Documents with equal sets form one class, found by a hash of the set.
2.  MinHash keys bring linked sets together.  A key needs ``ROWS`` equal minima, so
    sets that merely share a passage hardly ever meet, however many documents
    quote it.  Sets with a common key belong to one family.  Two sets at the very
    threshold miss each other in up to five of a million pairs.
3.  A family is compared in tiles of bounded size.  A large one is banded by set
    size, so that linked sets lie in the same or in adjacent bands.  Within a
    tile, hashed bitmaps' bit counts bound the overlap from above, then sorted
    arrays are intersected exactly.  Pairs that are connected already are
    skipped, so a family of near copies costs little more than one pass.
4.  Segment keys find the links that are still missing.  A set's size bounds how
    many shingles linked sets can differ in.  The hash space is cut into more
    segments than that, so linked sets agree on at least one whole segment.
    Where sets of different groups do, the parities of their hashed shingles
    bound the difference from below; those that may link are compared as in 3.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpulse.llm.batches import give_back_memory, renamed, sifted, text_slices
from starpulse.llm.hashing import mixed, shingle_sets
from starpulse.operators.components import connected_components
from starpulse.session import materialize

BITS = 1024
ROWS = 10
MINIMA = 512
EXPECTED_KEYS = 16
TILE_WORDS = 1_500_000


@functools.cache
def _key_plan(numerator: int, denominator: int) -> tuple[np.ndarray, np.ndarray]:
    """The odd factors of all minimum hashes, and which ``ROWS`` minima each key combines."""
    draw = np.random.default_rng(5)
    keys = math.ceil(EXPECTED_KEYS * (denominator / numerator) ** ROWS)
    factors = draw.integers(0, 1 << 31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, np.array([draw.choice(MINIMA, ROWS, replace=False) for _ in range(keys)])


def family_keys(shingles: np.ndarray, numerator: int, denominator: int) -> np.ndarray:
    """MinHash keys, of which linked sets share ``EXPECTED_KEYS`` or more on average.

    A set too small to link with any other one has none.
    """
    if denominator * len(shingles) < numerator * (len(shingles) + 1):
        return np.zeros(0, np.uint64)
    factors, picks = _key_plan(numerator, denominator)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(MINIMA, (1 << 32) - 1, np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(least, np.multiply.outer(short[i:i + 512], factors).min(axis=0), out=least)
    sums = np.arange(len(picks), dtype=np.uint64)
    for column in picks.T:
        sums = mixed(sums + least[column])
    return sums


@functools.cache
def bands(numerator: int, denominator: int, largest: int = 1 << 31) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """First set size of each band, and each band's segments and how many of them may be empty.

    A linked pair whose smaller set is in a band has its larger one there or in
    the next band, and differs in fewer shingles than the band has segments
    beyond the spare ones.
    """
    firsts, shapes = [1], []
    while firsts[-1] < largest:
        first = firsts[-1]
        firsts.append(first * denominator // numerator + 1)
        small = firsts[-1] - 1
        both = small + small * denominator // numerator
        apart = both * (denominator - numerator) // (denominator + numerator)
        empty = (apart + 1) * math.exp(-first / (apart + 1))
        spare = math.ceil(empty + 3 * math.sqrt(empty)) if apart else 0
        shapes.append((apart + 1 + spare, spare))
    return np.array(firsts), shapes


@functools.lru_cache(maxsize=4096)
def _cuts(segments: int) -> np.ndarray:
    return np.array([-(-(k << 64) // segments) for k in range(1, segments)], np.uint64)


def segment_keys(shingles: np.ndarray, numerator: int, denominator: int) -> np.ndarray:
    """Keys of which linked, unequal sets share at least one.

    ``shingles`` is sorted.  Each key hashes a band, a segment and the shingles
    in it.  Empty segments count only for a set with more of them than its
    band has spare.
    """
    firsts, shapes = bands(numerator, denominator)
    own = int(np.searchsorted(firsts, len(shingles), side="right")) - 1
    sums = np.append(np.uint64(0), np.cumsum(mixed(shingles + np.uint64(1)), dtype=np.uint64))
    keys = []
    for band in range(max(0, own - 1), own + 1):
        segments, spare = shapes[band]
        if segments == 1:
            continue
        edges = np.concatenate(([0], np.searchsorted(shingles, _cuts(segments)), [len(shingles)]))
        held = sums[edges[1:]] - sums[edges[:-1]]
        place = np.arange(segments, dtype=np.uint64) + np.uint64(band << 40)
        full = edges[1:] > edges[:-1]
        made = mixed(held + mixed(place))
        keys.append(made if segments - full.sum() > spare else made[full])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def parities(shingles: np.ndarray) -> bytes:
    """``BITS`` bits: whether an odd number of shingles falls on each.  Two sets differ in as many shingles as bits, or more."""
    return np.packbits(np.bincount((shingles & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) % 2 == 1).tobytes()


def sketch(df: DataFrame, size: int, numerator: int, denominator: int) -> DataFrame:
    """``key``, ``n_shingles``, ``set_id`` (a hash of the set, null if empty) and the set's family ``keys``, ``segments`` and ``marks``.

    The last three are listed once for each set that a task meets, so many
    equal documents do not repeat them.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for rows, texts in text_slices(batches, "text"):
            sets = shingle_sets(texts, size)
            ids, keys, segments, marks = [], [], [], []
            for s in sets:
                one = int(mixed(np.sum(mixed(s), keepdims=True) + np.uint64(len(s))).view(np.int64)[0]) if len(s) else None
                ids.append(one)
                new = one is not None and one not in seen
                keys.append(family_keys(s, numerator, denominator).view(np.int64) if new else None)
                segments.append(segment_keys(s, numerator, denominator).view(np.int64) if new else None)
                marks.append(parities(s) if new else None)
                seen.add(one)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(map(len, sets), pa.int64()), pa.array(ids, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(segments, pa.list_(pa.int64())), pa.array(marks, pa.binary())],
                ["key", "n_shingles", "set_id", "keys", "segments", "marks"])

    return df.mapInArrow(make, "key long, n_shingles long, set_id long, keys array<long>, segments array<long>, marks binary")


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by family key: link each set to the first one that has the key."""
    last, head = None, None
    for batch in batches:
        shared, member = (batch.column(c).to_numpy() for c in ("family_key", "set_id"))
        if not len(shared):
            continue
        first = np.flatnonzero(np.append(True, shared[1:] != shared[:-1]))
        heads = member[first]
        if shared[0] == last:
            heads[0] = head
        last, head = shared[-1], heads[-1]
        joined = np.repeat(heads, np.diff(np.append(first, len(shared))))
        pairs = np.unique(np.stack([joined, member])[:, joined != member], axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
    give_back_memory()


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by segment and set: only those whose segment several sets have, each once."""
    held, shared = np.zeros((2, 0), np.int64), False
    for batch in itertools.chain(batches, [None]):
        rows = held if batch is None else np.concatenate(
            [held, np.stack([batch.column(c).to_numpy() for c in ("segment", "set_id")])], axis=1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.append(True, (rows[:, 1:] != rows[:, :-1]).any(axis=0))]
        same = rows[0, 1:] == rows[0, :-1]
        keep = np.append(shared, same) | np.append(same, False)
        held, shared = rows[:, -1:], keep[-1]
        if batch is not None:
            keep[-1] = False  # the next batch decides
        out = rows[:, keep]
        yield pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1])], ["segment", "set_id"])
    give_back_memory()


def _possible_links(numerator: int, denominator: int):
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        segment, member, group, n = (rows.column(c).to_numpy() for c in ("segment", "set_id", "component", "n"))
        marks = np.frombuffer(b"".join(rows.column("marks").to_pylist()), np.uint64).reshape(len(n), BITS // 64)
        found = [np.zeros((2, 0), np.int64)]
        for step in range(1, len(n)):
            same = segment[step:] == segment[:-step]
            if not same.any():
                break
            a = np.flatnonzero(same & (group[step:] != group[:-step]))
            b = a + step
            apart = np.maximum(np.bitwise_count(marks[a] ^ marks[b]).sum(axis=1, dtype=np.int64), abs(n[a] - n[b]))
            near = apart * (denominator + numerator) <= (n[a] + n[b]) * (denominator - numerator)
            found.append(np.stack([member[a[near]], member[b[near]]]))
        out = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(out[0]), pa.array(out[1])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by segment: pairs of one segment but different groups that may link."""
        held = []
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            segment = batch.column("segment").to_numpy()
            if segment[-1] == held[0].column("segment")[0].as_py():
                continue
            last = int(np.searchsorted(segment, segment[-1]))
            yield pairs(pa.Table.from_batches([*held[:-1], batch.slice(0, last)]))
            held = [batch.slice(last)]
        if held:
            yield pairs(pa.Table.from_batches(held))
        held.clear()
        give_back_memory()

    return compare


def linked_groups(sets: list[np.ndarray], numerator: int, denominator: int) -> np.ndarray:
    """For each of the sorted arrays the position of its group's first one, where links make the groups."""
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    marks = np.zeros((len(sets), BITS), bool)
    for row, i in zip(marks, order):
        row[sets[i] & np.uint64(BITS - 1)] = True
    bits = np.packbits(marks, axis=1).view(np.uint64)
    group = np.arange(len(sets))
    reach = np.searchsorted(sizes, sizes * denominator // numerator, side="right")
    for i in range(len(sets)):
        near = i + 1 + np.flatnonzero(group[i + 1:reach[i]] != group[i])
        if not len(near):
            continue
        only_here = np.bitwise_count(bits[i] & ~bits[near]).sum(axis=1, dtype=np.int64)
        only_there = np.bitwise_count(bits[near] & ~bits[i]).sum(axis=1, dtype=np.int64)
        most = np.minimum(sizes[i] - only_here, sizes[near] - only_there)
        for j in near[denominator * most >= numerator * (sizes[i] + sizes[near] - most)]:
            if group[j] == group[i]:
                continue
            a, b = sets[order[i]], sets[order[j]]
            at = np.searchsorted(b, a)
            common = int((b[np.minimum(at, len(b) - 1)] == a).sum())
            if denominator * common >= numerator * (len(a) + len(b) - common):
                group[group == group[j]] = group[i]
    out = np.empty(len(sets), np.int64)
    out[order] = order[group]
    return out


def _links(size: int, numerator: int, denominator: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come sorted by family and tile; one tile is held at a time."""
        tile, ids, sets = None, [], []

        def links() -> pa.RecordBatch:
            root = linked_groups(sets, numerator, denominator) if len(sets) > 1 else np.zeros(len(sets), np.int64)
            member = np.array(ids, np.int64)
            own = root != np.arange(len(sets))
            return pa.RecordBatch.from_arrays([pa.array(member[root[own]]), pa.array(member[own])], ["a", "b"])

        for rows, texts in text_slices(batches, "text"):
            tiles = zip(rows.column("family").to_pylist(), rows.column("tile").to_pylist())
            for at, one, found in zip(tiles, rows.column("set_id").to_pylist(), shingle_sets(texts, size)):
                if at != tile:
                    yield links()
                    tile, ids, sets = at, [], []
                ids.append(one)
                sets.append(found)
        yield links()
        sets.clear()
        give_back_memory()

    return compare


def _tiles(members: DataFrame, numerator: int, denominator: int) -> DataFrame:
    """Every set of ``members`` with each ``tile`` of its family in which it has to be compared.

    A family above ``TILE_WORDS`` is cut into cells by size band and hash; a
    tile is a pair of cells of one band or of adjacent ones.
    """
    width = math.log(denominator / numerator) * (1 + 1e-9)  # linked sets are at most one band apart, rounding included
    family = Window.partitionBy("family")
    near = family.orderBy("band")
    cells = members.withColumn("band", F.floor(F.log("n") / width)).groupBy("family", "band").agg(
        F.sum("n").alias("words")).withColumn("whole", F.sum("words").over(family) <= TILE_WORDS)

    def beside(step: int):
        other = F.lag if step < 0 else F.lead
        adjacent = other("band").over(near) == F.col("band") + step
        return F.when(adjacent & ~F.col("whole"), other("blocks").over(near)).otherwise(0)

    cells = cells.withColumn("blocks", F.when(F.col("whole"), 1).otherwise(F.ceil(F.col("words") / TILE_WORDS)).cast("int"))
    cells = cells.select("family", "band", "whole", "blocks", beside(-1).alias("below"), beside(1).alias("above"))

    def cell(band, block):
        return band * (1 << 20) + block

    def all_cells(band, blocks):
        return F.when(blocks > 0, F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: cell(band, b))).otherwise(
            F.array().cast("array<bigint>"))

    band = F.col("band")
    own = F.when(F.col("whole"), 0).otherwise(cell(band, F.pmod(F.hash("set_id"), "blocks")))
    others = F.array_remove(F.concat(
        all_cells(band - 1, F.col("below")), all_cells(band, F.col("blocks")), all_cells(band + 1, F.col("above"))), F.col("own"))
    meets = F.when(F.col("whole") | (F.size(others) == 0), F.array("own")).otherwise(others)
    return members.withColumn("band", F.floor(F.log("n") / width)).join(cells, ["family", "band"]).withColumn(
        "own", own.cast("long")).select("family", "set_id", "least_id", "own", F.explode(meets).alias("other")).select(
        "family", "set_id", "least_id", (F.least("own", "other") * (1 << 31) + F.greatest("own", "other")).alias("tile"))


def ngram_groups(
    df: DataFrame, size: int = 5, numerator: int = 80, denominator: int = 100, key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Each document's ``n_shingles`` and ``component_id``, the least id that links lead to, its own included.

    Words are runs without ASCII white space; A-Z count as lower case.  A text
    with fewer than ``size`` words has one shingle of them all.  A null text,
    or one without words, has none and links with nothing.  One row per input
    row: repeated rows share a component, and a row without an id is in its
    group but never names it.  Ids are integers; other columns are not read.
    """
    docs = renamed(df, key=key, text=text).withColumn("key", F.col("key").cast("long"))
    sets = materialize(sketch(docs, size, numerator, denominator), "shingle_sets")
    classes = sets.filter("set_id is not null").groupBy("set_id").agg(
        F.min("key").alias("least_id"), F.max("n_shingles").alias("n"))
    postings = sets.select(F.explode("keys").alias("family_key"), "set_id")
    dealt = postings.repartition("family_key").sortWithinPartitions("family_key", "set_id")
    families = connected_components(dealt.mapInArrow(_stars, "a long, b long"))

    def compared(families: DataFrame) -> DataFrame:
        members = materialize(families.join(classes, families.node == classes.set_id).select(
            "set_id", "least_id", "n", F.col("component").alias("family")), "families")
        placed = _tiles(members, numerator, denominator)
        needed, _ = sifted(docs, "key", members.select("least_id"))
        texts = needed.join(placed, needed.key == placed.least_id)
        sides = texts.select("family", "tile", "set_id", "text").repartition("family", "tile").sortWithinPartitions("family", "tile")
        return connected_components(sides.mapInArrow(_links(size, numerator, denominator), "a long, b long"))

    linked = compared(families)
    dealt = sets.select(F.explode("segments").alias("segment"), "set_id").repartition("segment").sortWithinPartitions("segment", "set_id")
    shared = materialize(dealt.mapInArrow(_repeated, "segment long, set_id long"), "shared_segments")
    placed = materialize(shared.join(linked, shared.set_id == linked.node, "left").select(
        "segment", "set_id", F.coalesce("component", "set_id").alias("component")), "segment_groups")
    mixed_segments = placed.groupBy("segment").agg(F.min("component").alias("least"), F.max("component").alias("most")).filter("least < most")
    marks = sets.filter("marks is not null").select("set_id", F.col("n_shingles").alias("n"), "marks").dropDuplicates(["set_id"])
    apart = placed.join(mixed_segments.select("segment"), "segment").join(marks, "set_id").select("segment", "set_id", "component", "n", "marks")
    possible = apart.repartition("segment").sortWithinPartitions("segment").mapInArrow(
        _possible_links(numerator, denominator), "a long, b long")
    missing = compared(connected_components(possible))
    linked = connected_components(linked.union(missing), "node", "component")

    grouped = classes.join(linked, classes.set_id == linked.node, "left").select(
        "set_id", "least_id", F.coalesce("component", "set_id").alias("component"))
    named = grouped.join(grouped.groupBy("component").agg(F.min("least_id").alias("component_id")), "component")
    return sets.select("key", "n_shingles", "set_id").join(named.select("set_id", "component_id"), "set_id", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id"))
