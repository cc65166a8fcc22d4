"""Packing tokenised documents into training sequences of a fixed length.

Bin packing depends on lengths alone, and there are at most ``capacity`` of
them.  So the packing is planned on the histogram of lengths, whatever the
number of documents, and each document then looks up its place by its length
and its rank among documents of that length.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starpulse.llm.batches import give_back_memory, renamed, text_slices
from starpulse.session import materialize

CAPACITY = 1024
END_OF_DOCUMENT = 2
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RUNS = "length int, first_rank long, n long, first_sequence long, offset long"


class SpacedWords(dict):
    """Token ids of a space and the word after it, up to the next space.

    The tokenizer always cuts before a space that something solid follows, so
    words between single spaces can be encoded apart and remembered.
    """

    def __init__(self, encoding: tiktoken.Encoding, limit: int = 250_000):
        super().__init__()
        self.encoding, self.limit = encoding, limit

    def __missing__(self, word: str) -> bytes | None:
        ids = None if not word or word[0].isspace() else self.plain(" " + word)
        if len(self) < self.limit:
            self[word] = ids
        return ids

    def plain(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def encode(self, text: str) -> bytes:
        """The whole text's ids as unsigned 32-bit integers."""
        words = text.split(" ")
        first = self.plain(words[0])
        try:
            return first + b"".join(map(self.__getitem__, words[1:]))
        except TypeError:  # a space before other white space or at the end: not a word's own space
            return self.plain(text)


_WORDS: dict[int, SpacedWords] = {}


def _words(tokens: Sequence[bytes]) -> SpacedWords:
    """One cache per vocabulary and worker process."""
    key = hash(tuple(tokens))
    if key not in _WORDS:
        ranks = {t: i for i, t in enumerate(tokens) if t}
        _WORDS.clear()
        _WORDS[key] = SpacedWords(
            tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}))
    return _WORDS[key]


def token_pieces(
    df: DataFrame, tokens: Sequence[bytes], capacity: int = CAPACITY, end_id: int = END_OF_DOCUMENT,
    key: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Tokenise every whole text, end it with ``end_id`` and cut what is longer than ``capacity``.

    One row per piece: ``key``, ``piece`` from 0, ``start`` (tokens before it),
    ``length`` and ``ids`` (little-endian unsigned 32-bit integers).  Only the
    first piece of a document can be shorter than the capacity.  A null or
    empty text is a piece of the end token alone; repeated rows stay repeated.
    """
    shared = df.sparkSession.sparkContext.broadcast(list(tokens))  # the vocabulary, whose size is fixed
    source = renamed(df, key=key, text=text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(shared.value)
        end = int(end_id).to_bytes(4, "little")
        for rows, texts in text_slices(batches, "text"):
            of, piece, start, length, ids = [], [], [], [], []
            for i, t in enumerate(texts):
                whole = words.encode(t) + end
                n = len(whole) // 4
                begin, stop = 0, (n - 1) % capacity + 1
                for k in range(-(-n // capacity)):
                    of.append(i)
                    piece.append(k)
                    start.append(begin)
                    length.append(stop - begin)
                    ids.append(whole[4 * begin:4 * stop])
                    begin, stop = stop, stop + capacity
            yield pa.RecordBatch.from_arrays(
                [rows.column("key").take(pa.array(of, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(length, pa.int32()), pa.array(ids, pa.binary())],
                ["key", "piece", "start", "length", "ids"])
        words.clear()  # an idle worker would keep them
        give_back_memory()

    kind = source.schema["key"].dataType.simpleString()
    out = source.mapInArrow(cut, f"key {kind}, piece int, start long, length int, ids binary")
    return out.withColumnRenamed("key", key)


def plan_sequences(histogram: Mapping[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int]]:
    """Plan a packing from the number of items of each length.

    Items above a third of the capacity come first, the longest with the
    longest that fits beside it, at most two to a sequence.  Shorter items go,
    longest first, where they leave the least room.

    Returns runs ``(length, first_rank, n, first_sequence, offset)``: the items
    of that length ranked from ``first_rank`` on go to ``n`` sequences in a row.
    """
    left = {length: n for length, n in histogram.items() if n}
    ranks = dict.fromkeys(left, 0)
    runs, gaps, open_gaps, sequences = [], {}, [], 0

    def place(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, ranks[length], n, sequence, offset))
        ranks[length] += n
        left[length] -= n

    def leave(gap: int, sequence: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(open_gaps, gap)
            gaps[gap].append((sequence, n))

    large = sorted(length for length in left if 3 * length > capacity)
    while large:
        length = large[-1]
        if not left[length]:
            large.pop()
            continue
        at = bisect_left(large, capacity - length + 1) - 1
        while at >= 0 and left[large[at]] < 1 + (large[at] == length):
            at -= 1
        partner = large[at] if at >= 0 else None
        n = left[length] if partner is None else min(left[length] // (1 + (partner == length)), left[partner])
        place(length, n, sequences, 0)
        if partner is not None:
            place(partner, n, sequences, length)
        leave(capacity - length - (partner or 0), sequences, n)
        sequences += n
        large = [x for x in large if left[x]] if partner is not None and not left[partner] else large

    for length in sorted((x for x in left if left[x]), reverse=True):
        while left[length]:
            at = bisect_left(open_gaps, length)
            if at == len(open_gaps):
                n = -(-left[length] // (capacity // length))
                leave(capacity, sequences, n)
                sequences += n
                continue
            gap = open_gaps[at]
            sequence, room = gaps[gap].pop()
            n = min(room, left[length])
            if not gaps[gap]:
                del gaps[gap]
                open_gaps.pop(at)
            place(length, n, sequence, capacity - gap)
            leave(gap - length, sequence, n)
            leave(gap, sequence + n, room - n)
    return runs


def pack_best_fit(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each row, so that few sequences hold all rows without gaps.

    The rows are written once to the shared folder, because ranks need a fixed
    order.  Rows whose length is null, below 1 or above the capacity are kept
    with null ``sequence_id`` and ``offset``.  Equal rows get places of their own.
    """
    spark = pieces.sparkSession
    size = F.col(f"`{length}`").cast("int")
    kept = materialize(
        pieces.select(
            F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("row"),
            F.when(size.between(1, capacity), size).alias("length"),
            F.monotonically_increasing_id().alias("at"),
        ).withColumn("task", F.shiftright("at", 33)), "packing")
    counts = kept.filter("length is not null").groupBy("length", "task").count()
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = spark.createDataFrame(plan_sequences(histogram, capacity), RUNS)
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "task").orderBy("at")) - 1
    ranked = kept.withColumn("inside", inside).join(offsets, ["length", "task"], "left").select(
        "row", "length", (F.col("inside") + F.col("before")).alias("rank"))
    # The plan's size depends on the capacity, not on the number of rows.
    placed = ranked.alias("r").join(
        F.broadcast(runs).alias("p"),
        (F.col("r.length") == F.col("p.length")) & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("first_rank") + F.col("n")), "left")
    own = [F.col("row")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(
        *own, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")
