"""Phrase collocations: word sequences that occur far more often than their parts suggest.

Counting every word sequence of a corpus exactly would shuffle mostly rare
ones.  So the first pass only finds out which sequences may be frequent.
Sequences are dealt by hash into partitions, and each partition keeps a
Misra-Gries summary: when it overflows, the same number is taken off every
count and what falls to zero leaves.  A count loses less than the threshold in
all, so every frequent sequence survives.  The second pass counts the
survivors, as text, exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starpulse.llm.batches import renamed, text_slices
from starpulse.llm.hashing import BASE, joined_bytes, mixed, slice_hashes
from starpulse.session import materialize

CAPACITY = 1 << 20  # counters of one summary, about 16 MB
BUFFER = 1 << 22  # sequences that a task gathers before it counts and sends them
FILTER_BITS = 26  # log2 of the size of the survivors' bitmap, which is 8 MB whatever the corpus
SLICE_CHARS = 2_000_000
SALTS = 8
GROUPS = 64
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(10, 14)]] = True
BLANKS = BREAKS.copy()
BLANKS[[9, 32]] = True


def phrase_hashes(raw: np.ndarray, text_ends: np.ndarray, seeds: np.ndarray, longest: int):
    """All sequences of 1 to ``longest`` words within a piece of text.

    Returns the words' starts and ends, and for each length the sequences'
    first words and 64-bit hashes, into which each text's seed goes.
    """
    solid = np.concatenate(([False], ~BLANKS[raw]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    words = slice_hashes(raw, starts, ends)
    piece = np.cumsum(BREAKS[raw], dtype=np.int64)[starts]
    seed = seeds[np.searchsorted(text_ends, starts)]
    found, rolled = [], np.zeros(len(words), np.uint64)
    for n in range(1, longest + 1):
        left = max(0, len(words) - n + 1)
        rolled = rolled[:left] + words[n - 1:] * np.uint64(pow(BASE, n, 1 << 64))
        first = np.flatnonzero(piece[:left] == piece[n - 1:])
        found.append((first, mixed(rolled[first] ^ seed[first])))
    return starts, ends, found


def _packed(numbers: np.ndarray) -> bytes:
    """32-bit integers, mostly small, byte by byte and compressed."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _unpacked(raw: bytes, n: int) -> np.ndarray:
    flat = np.frombuffer(pa.decompress(raw, decompressed_size=4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(flat.reshape(4, n).T).view("<u4")[:, 0].astype(np.uint64)


class Summary:
    """Misra-Gries counters of one partition; ``lost`` is the most that any count can lack."""

    def __init__(self, capacity: int, least: int):
        self.capacity, self.least, self.lost = capacity, least, 0
        self.items = self.counts = np.zeros(0, np.uint64)
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def merge(self, items: np.ndarray, counts: np.ndarray) -> None:
        """Add another summary's counters; they wait until there are enough to be worth a sort."""
        self.waiting.append((items, counts))
        if sum(len(i) for i, _ in self.waiting) > self.capacity:
            self.settle()

    def settle(self) -> None:
        """Add up equal items, then take the same number off all counts if there are too many of them."""
        items = np.concatenate([self.items, *(i for i, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self.waiting)])
        self.waiting = []
        order = np.argsort(items)
        items, counts = items[order], counts[order]
        first = np.flatnonzero(np.append(True, items[1:] != items[:-1])[:len(items)])
        self.items, self.counts = items[first], np.add.reduceat(counts, first) if len(first) else counts
        if len(self.items) > self.capacity:
            at = len(self.items) - self.capacity - 1
            off = np.partition(self.counts, at)[at]
            # The summaries are sized so that this holds; if one partition gets far more than its
            # share, its summary grows rather than lose a frequent item.
            if self.lost + int(off) < self.least:
                kept = self.counts > off
                self.items, self.counts = self.items[kept], self.counts[kept] - off
                self.lost += int(off)

    def survivors(self) -> np.ndarray:
        """Items that may occur ``least`` times."""
        self.settle()
        return self.items[self.counts.astype(np.int64) + self.lost >= self.least]


def may_be_frequent(docs: DataFrame, least: int, longest: int) -> tuple[np.ndarray, int]:
    """Bitmap over the leading bits of the hashes of all sequences that may occur ``least`` times, and its log2 size.

    A hash's leading bits are the item that a summary counts, as many as the
    corpus can have sequences; their first few name the partition.  Rare
    sequences that share an item only add to the survivors.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 1), F.lit(0))).first()[0]
    mass = longest * (size // 2 + 1)  # a word takes two bytes at least
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_log = (max(tasks, mass // (least * CAPACITY) + 1) - 1).bit_length()
    bits = max(parts_log + 1, min(mass.bit_length() - 1, parts_log + 31))
    own = bits - parts_log

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            items = np.sort(np.concatenate(held))
            edges = np.flatnonzero(np.concatenate(([True], items[1:] != items[:-1], [True])))
            items, counts = items[edges[:-1]], np.diff(edges)
            part = items >> np.uint64(own)
            begins = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            spans = list(zip(begins, np.append(begins[1:], len(items))))
            steps = np.diff(items & np.uint64((1 << own) - 1), prepend=np.uint64(0))
            steps[begins] = items[begins] & np.uint64((1 << own) - 1)
            return pa.RecordBatch.from_arrays([
                pa.array(part[begins].astype(np.int64)), pa.array([b - a for a, b in spans], pa.int64()),
                pa.array([_packed(steps[a:b]) for a, b in spans], pa.binary()),
                pa.array([_packed(counts[a:b]) for a, b in spans], pa.binary()),
            ], ["part", "n", "steps", "counts"])

        held: list[np.ndarray] = []
        for rows, texts in text_slices(batches, "text", SLICE_CHARS):
            raw, text_ends = joined_bytes(texts)
            seeds = rows.column("seed").to_numpy().view(np.uint64)
            held += [h >> np.uint64(64 - bits) for _, h in phrase_hashes(raw, text_ends, seeds, longest)[2]]
            if sum(map(len, held)) > BUFFER:
                yield counted()
                held = []
        if sum(map(len, held)):
            yield counted()

    def survive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            items = summary.survivors() + np.uint64(current << own)
            return pa.RecordBatch.from_arrays([pa.array(items.astype(np.int64))], ["item"])

        current, summary = None, Summary(CAPACITY, least)
        for batch in batches:
            for part, n, steps, counts in zip(*(c.to_pylist() for c in batch.columns)):
                if part != current:
                    if current is not None:
                        yield found()
                    current, summary = part, Summary(CAPACITY, least)
                summary.merge(np.cumsum(_unpacked(steps, n)), _unpacked(counts, n))
        if current is not None:
            yield found()

    partial = docs.select("text", "seed").mapInArrow(summarise, "part long, n long, steps binary, counts binary")
    items = partial.repartition("part").sortWithinPartitions("part").mapInArrow(survive, "item long")
    log = min(bits, FILTER_BITS)
    at = F.shiftright("item", bits - log) + 1  # Spark's bitmap positions count from 1
    pages = items.groupBy(F.bitmap_bucket_number(at).alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()  # at most 2,048 rows of 4 KB
    bitmap = np.zeros(max(1 << log, 1 << 15) // 8, np.uint8)
    for page in pages:
        begin = (page["page"] - 1) * 4096
        bitmap[begin:begin + 4096] = np.frombuffer(page["bits"], np.uint8)[:len(bitmap) - begin]
    return bitmap, log


def phrase_counts(df: DataFrame, least: int, longest: int, text: str = "text", language: str = "lang") -> DataFrame:
    """``lang``, ``phrase`` and ``f``: exact counts of all sequences that occur ``least`` times or more in a language.

    A language's number of words is the count of the empty phrase.
    """
    docs = renamed(df, text=text, lang=language).select(
        "text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    docs = docs.withColumn("seed", F.xxhash64("lang"))
    bitmap, log = may_be_frequent(docs, least, longest)
    shared = df.sparkSession.sparkContext.broadcast(bitmap)  # 8 MB at most

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        possible = shared.value
        for rows, texts in text_slices(batches, "text", SLICE_CHARS):
            raw, text_ends = joined_bytes(texts)
            plain = raw.tobytes()
            seeds = rows.column("seed").to_numpy().view(np.uint64)
            starts, ends, found = phrase_hashes(raw, text_ends, seeds, longest)
            of = np.searchsorted(text_ends, starts)
            words = np.bincount(of, minlength=len(texts))
            at, phrases, counts = [np.arange(len(texts))], [b""] * len(texts), [words]
            for n, (first, hashes) in enumerate(found, 1):
                place = (hashes >> np.uint64(64 - log)).astype(np.int64)
                passed = np.flatnonzero((possible[place >> 3] >> (place & 7).astype(np.uint8)) & 1)
                _, one, times = np.unique(hashes[passed], return_index=True, return_counts=True)
                first = first[passed[one]]
                spans = zip(starts[first].tolist(), ends[first + n - 1].tolist())
                phrases += [plain[a:b] if n == 1 else b" ".join(plain[a:b].split()) for a, b in spans]
                at.append(of[first])
                counts.append(times)
            yield pa.RecordBatch.from_arrays(
                [rows.column("lang").take(pa.array(np.concatenate(at))), pa.array(phrases, pa.binary()).cast(pa.string()),
                 pa.array(np.concatenate(counts).astype(np.int64))], ["lang", "phrase", "f"])

    counted = docs.mapInArrow(count, "lang string, phrase string, f long")
    return counted.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).filter(
        (F.col("f") >= least) | (F.col("phrase") == ""))


def _words(first: Column | int, n: Column | int) -> Column:
    return F.array_join(F.slice("words", first, n), " ")


def collocations(
    df: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, text: str = "text", language: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    Texts are split at ``.,;:!?`` and line ends, and phrases of 2 to
    ``longest`` words within a piece count as candidates from ``least``
    occurrences on; only A-Z are lower-cased.  A candidate cut in two gives
    ``floor(1000 * a * n / (l * r))``, with ``a``, ``l`` and ``r`` the counts
    of the phrase and its two parts and ``n`` the language's words.  The cut
    with the lowest score counts, the first of equal ones.  A candidate that
    only occurs inside one longer phrase is left out.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``.  A null text is empty, a null language ``und``; repeated rows
    count each time, and other columns are not read.  Without candidates there
    are no rows.
    """
    counts = materialize(phrase_counts(df, least, longest, text, language), "phrase_counts")
    split = counts.filter("phrase != ''").withColumn("words", F.split("phrase", " ")).withColumn("size", F.size("words"))
    candidates = split.filter("size > 1")
    # A phrase is never rarer than one around it, so only those one word longer need a look.
    inner = candidates.filter("size > 2").select(
        "lang", "f", F.explode(F.array(_words(F.lit(1), F.col("size") - 1), _words(F.lit(2), F.col("size") - 1))).alias("phrase")
    ).groupBy("lang", "phrase").agg(F.max("f").alias("around"))
    kept = candidates.join(inner, ["lang", "phrase"], "left").filter("around is null or around < f")
    # Many candidates begin or end with the same word, so single words are looked up in several copies.
    salt = F.when(F.instr("part", " ") > 0, F.lit(0)).otherwise(F.pmod(F.hash("phrase"), F.lit(SALTS)))
    parts = kept.select("lang", "phrase", F.col("f").alias("a"), "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.posexplode(F.array(_words(F.lit(1), F.col("k")), _words(F.col("k") + 1, F.col("size")))).alias("side", "part")
    ).withColumn("salt", salt)
    copies = F.when(F.col("size") > 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    known = split.select("lang", F.col("phrase").alias("part"), F.explode(copies).alias("salt"), "f")
    cuts = parts.join(known, ["lang", "part", "salt"]).groupBy("lang", "phrase", "a", "k").agg(
        F.max(F.when(F.col("side") == 0, F.col("f"))).alias("l"), F.max(F.when(F.col("side") == 1, F.col("f"))).alias("r"))
    sizes = counts.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    big = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (big["a"] * big["n"]), big["l"] * big["r"])
    scored = cuts.join(sizes, "lang").select("lang", "phrase", "a", "n", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    best = scored.groupBy("lang", "phrase", "a", "n").agg(F.min("cut").alias("cut"))
    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    # A language's candidates are ranked in many groups first, so the last task gets a bounded number.
    group = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))).orderBy(*order)
    best = best.withColumn("rank", F.row_number().over(group)).filter(F.col("rank") <= top)
    whole = Window.partitionBy("lang").orderBy(*order)
    return best.withColumn("rank", F.row_number().over(whole)).filter(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
