"""Exact ranked lexical search over an index in strata of equal document length.

A term's worth in a document depends on how often it occurs there and on the
document's length, as a small whole number ``m``.  The index puts documents of
equal ``m`` into one stratum.  Within it a posting's worth follows from its
term frequency alone, so it is worked out once per frequency, and the first
posting of a term, the one with the highest frequency, bounds all others.  A
query visits the strata with the highest bounds first and ends at the first
whose bound is below its k-th best score.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from starpulse.llm.batches import renamed, text_slices
from starpulse.llm.hashing import joined_bytes, slice_hashes
from starpulse.session import materialize

QUERY_BYTES = 4_000_000  # text of the queries that are answered in one go
SHELF_POSTINGS = 2_000_000  # postings that a task holds at once
TERM = np.zeros(256, bool)
TERM[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True


def text_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Text positions and 64-bit hashes of all terms: runs of ASCII letters and digits and of all other characters above ASCII."""
    raw, ends = joined_bytes(texts)
    solid = np.concatenate(([False], TERM[raw]))
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    return np.searchsorted(ends, edges[::2]), slice_hashes(raw, edges[::2], edges[1::2])


@dataclass
class Queries:
    """Queries as parallel arrays: for each term of a query, the query, the term and its number of repeats."""

    ids: list
    vocabulary: np.ndarray
    of: np.ndarray
    term: np.ndarray
    repeats: np.ndarray

    @classmethod
    def from_rows(cls, rows: list[tuple[object, str | None]]) -> Queries:
        """Rows with the same id are one query with all their terms; a null id asks nothing."""
        texts = defaultdict(list)
        for key, text in rows:
            if key is not None:
                texts[key].append(text or "")
        at, hashes = text_terms(["\n".join(t) for t in texts.values()])
        vocabulary, term = np.unique(hashes, return_inverse=True)
        pairs, repeats = np.unique(at * max(1, len(vocabulary)) + term, return_counts=True)
        return cls(list(texts), vocabulary, pairs // max(1, len(vocabulary)), pairs % max(1, len(vocabulary)), repeats)


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document that has terms: ``key``, their number ``n``, and which of the vocabulary it has how often."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "text"):
            at, hashes = text_terms(texts)
            sizes = np.bincount(at, minlength=len(texts))
            place = np.minimum(np.searchsorted(vocabulary, hashes), max(0, len(vocabulary) - 1))
            asked = np.flatnonzero(vocabulary[place] == hashes) if len(vocabulary) else np.zeros(0, int)
            pairs, tf = np.unique(at[asked] * max(1, len(vocabulary)) + place[asked], return_counts=True)
            cuts = np.searchsorted(pairs, np.arange(1, len(texts)) * max(1, len(vocabulary)))
            terms = np.split((pairs % max(1, len(vocabulary))).astype("<i4"), cuts)
            held = np.flatnonzero(sizes)
            counts = np.split(tf.astype("<i4"), cuts)
            yield pa.RecordBatch.from_arrays(
                [rows.column("key").take(pa.array(held)), pa.array(sizes[held]),
                 pa.array([terms[i].tobytes() for i in held], pa.binary()),
                 pa.array([counts[i].tobytes() for i in held], pa.binary())], ["key", "n", "terms", "counts"])

    return docs.mapInArrow(build, "key long, n long, terms binary, counts binary")


def document_frequencies(index: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each term of the vocabulary."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<i4"), minlength=size)
        some = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(held[some])], ["term", "df"])

    out = np.zeros(size, np.int64)
    for term, df in index.select("terms").mapInArrow(count, "term long, df long").groupBy("term").agg(F.sum("df")).collect():
        out[term] = df
    return out


class Stratum:
    """Documents of one ``m``: postings by term, within a term by descending frequency, with what each is worth."""

    def __init__(self, m: int, keys: np.ndarray, doc: np.ndarray, term: np.ndarray, tf: np.ndarray, size: int):
        order = np.lexsort((-tf, term))
        self.keys, self.doc = keys, doc[order]
        self.begin = np.searchsorted(term[order], np.arange(size + 1))
        levels, level = np.unique(tf[order], return_inverse=True)
        levels = levels.astype(np.int64)
        self.worth = (1_000_000_000 * levels // (1000 * levels + 12 * m))[level]
        self.most = np.zeros(size, np.int64)
        held = self.begin[1:] > self.begin[:-1]
        self.most[held] = self.worth[self.begin[:-1][held]]

    def scores(self, terms: list[int], weights: list[int]) -> np.ndarray:
        out = np.zeros(len(self.keys), np.int64)
        for t, w in zip(terms, weights):
            own = slice(self.begin[t], self.begin[t + 1])
            out[self.doc[own]] += w * self.worth[own]
        return out


def best_documents(shelf: list[Stratum], asked: list[tuple[np.ndarray, np.ndarray]], best: list, k: int) -> None:
    """Bring every query's best documents, arrays ``(scores, keys)``, up to date with the strata of a shelf."""
    for q, (terms, weights) in enumerate(asked):
        bounds = np.array([s.most[terms] @ weights for s in shelf])
        scores, keys = best[q]
        for i in np.argsort(-bounds):
            least = scores[-1] if len(scores) == k else 1
            if bounds[i] < least:
                break
            new = shelf[i].scores(terms.tolist(), weights.tolist())
            hits = np.flatnonzero(new >= least)
            scores, keys = np.append(scores, new[hits]), np.append(keys, shelf[i].keys[hits])
            order = np.lexsort((keys, -scores))[:k]
            scores, keys = scores[order], keys[order]
        best[q] = scores, keys


def search_block(docs: DataFrame, queries: Queries, k: int, kind: DataType) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score``: each task's best documents for each query."""
    size = len(queries.vocabulary)
    index = materialize(postings(docs, queries.vocabulary), "term_postings")
    total, terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    frequency = document_frequencies(index, size).tolist()
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) for df in frequency], np.int64)
    cuts = np.searchsorted(queries.of, np.arange(1, len(queries.ids)))
    per_term = queries.repeats * weight[queries.term] if size else queries.repeats
    asked = list(zip(np.split(queries.term, cuts), np.split(per_term, cuts))) if queries.ids else []
    ids = pa.array(queries.ids, to_arrow_type(kind))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked)
        held: list[tuple[np.ndarray, ...]] = []

        def visit() -> None:
            m, keys, counts, term, tf = (np.concatenate(x) for x in zip(*held))
            owner = np.repeat(np.arange(len(m)), counts)
            shelf = []
            for value in np.unique(m):
                docs = np.flatnonzero(m == value)  # rows come sorted by m, so these are neighbours
                own = slice(*np.searchsorted(owner, (docs[0], docs[-1] + 1)))
                shelf.append(Stratum(int(value), keys[docs], owner[own] - docs[0], term[own], tf[own], size))
            best_documents(shelf, asked, best, k)
            held.clear()

        for batch in batches:
            terms = batch.column("terms").to_pylist()
            held.append((
                batch.column("m").to_numpy(), batch.column("key").to_numpy(), np.array([len(t) // 4 for t in terms], np.int64),
                np.frombuffer(b"".join(terms), "<i4"), np.frombuffer(b"".join(batch.column("counts").to_pylist()), "<i4")))
            if sum(len(h[3]) for h in held) > SHELF_POSTINGS:
                visit()
        if held:
            visit()
        of = np.repeat(np.arange(len(best)), [len(scores) for scores, _ in best])
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(of)), pa.array(np.concatenate([none, *(keys for _, keys in best)])),
             pa.array(np.concatenate([none, *(scores for scores, _ in best)]))], ["item_id", "doc_id", "score"])

    strata = index.select("key", "terms", "counts", (F.lit(75) + F.expr(f"(25L * n * {total}L) div {terms}L")).alias("m"))
    return strata.filter("length(terms) > 0").repartitionByRange("m", "key").sortWithinPartitions("m").mapInArrow(
        search, f"item_id {kind.simpleString()}, doc_id long, score long")


def ranked_search(
    df: DataFrame, queries: DataFrame, k: int = 20, key: str = "doc_id", text: str = "text",
    query_key: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for every query: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of letters, digits and characters above ASCII, with A-Z
    lower-cased.  A document's score sums, over the query's terms and their
    repeats, the term's rarity times a saturating share of its frequency in the
    document, all in whole numbers, so ranks are exact; equal scores rank by
    id.  Document ids are whole numbers; rows with a null id, or without terms,
    take no part in the ranks, and those with a repeated id are documents of
    their own.  Queries without a match have no rows.  Rows of the query table
    with the same id are one query.

    The queries are answered in blocks of about ``QUERY_BYTES`` of text, each
    against all documents, so what a task needs of them is bounded.
    """
    docs = renamed(df, key=key, text=text).withColumn("key", F.col("key").cast("long")).filter("key is not null")
    asked = renamed(queries, key=query_key, text=query_text).filter("key is not null")
    kind = asked.schema["key"].dataType
    size = asked.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // QUERY_BYTES + 1
    found = None
    for i in range(blocks):
        rows = asked.filter(F.pmod(F.xxhash64("key"), F.lit(blocks)) == i).collect()
        part = search_block(docs, Queries.from_rows([tuple(r) for r in rows]), k, kind)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
