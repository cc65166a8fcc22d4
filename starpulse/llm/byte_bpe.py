"""Byte-level BPE encoding and decoding over whole text columns.

A text is first cut into pieces (words, numbers, symbol runs, white space) and
each piece is merged on its own.  The cut needs no regular expression: every
code point has a class, every class is a transition function of a small
automaton, and function composition is associative, so the automaton's state
at every character comes from a prefix scan over arrays.  Distinct pieces are
merged in vectorised rounds and kept in a bounded cache.

Token buffers are binary columns of little-endian unsigned 32-bit integers:
``token_ids``, and ``token_ends``, the byte offset at which each token ends in
the UTF-8 text.  With both, any run of tokens decodes to its own byte range.
"""

from __future__ import annotations

import base64
import functools
import heapq
import json
from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from starpulse.llm.batches import renamed, text_slices
from starpulse.llm.hashing import BASE, slice_hashes

# Character classes. An apostrophe is SHORT or LONG when one of the English
# endings 's 't 'm 'd, or 're 've 'll, follows from it.
LETTER, NUMBER, SPACE, BLANK, SYMBOL, SHORT, LONG, BREAK = range(8)
# Automaton states: what the piece in progress is. TAIL2, TAIL1: letters of an
# English ending still to come. TAIL0: such an ending is complete.
FRESH, AFTER_SPACE, IN_LETTERS, IN_NUMBER, IN_SYMBOLS, TAIL2, TAIL1, TAIL0 = range(8)

WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
NO_PAIR = np.int64(1 << 62)
SCAN_WIDTH = 64
WIDTHS = (8, 12, 16, 24, 64)  # pieces of up to so many bytes are merged together
CACHED_LENGTH = 64


@functools.cache
def code_point_classes() -> np.ndarray:
    """The class of every code point, by the Unicode version of the encoding library this module agrees with."""
    valid = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, SYMBOL, np.uint8)
    single = {bytes([b]): b for b in range(256)}
    for kind, category in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        members = tiktoken.Encoding(category, pat_str=category, mergeable_ranks=single, special_tokens={})
        table[[ord(c) for c in bytes(members.encode_ordinary(valid)).decode()]] = kind
    table[WHITE_SPACE] = BLANK
    table[32] = SPACE
    return table


def _step(kind: int, state: int) -> int:
    """The automaton's next state."""
    if kind == LETTER:
        return {TAIL2: TAIL1, TAIL1: TAIL0}.get(state, IN_LETTERS)
    if kind in (SHORT, LONG):
        if state in (AFTER_SPACE, IN_SYMBOLS):
            return IN_SYMBOLS
        return TAIL1 if kind == SHORT else TAIL2
    return {NUMBER: IN_NUMBER, SPACE: AFTER_SPACE, SYMBOL: IN_SYMBOLS}.get(kind, FRESH)


def _begins(kind: int, state: int) -> bool:
    """Whether a character of this class begins a piece after this state; white space also looks ahead."""
    after = _step(kind, state)
    if kind in (SPACE, BLANK):
        return state not in (FRESH, AFTER_SPACE)
    if after in (IN_LETTERS, IN_NUMBER, IN_SYMBOLS):
        return state not in (AFTER_SPACE, after)
    return kind in (SHORT, LONG)


@functools.cache
def transition_monoid() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function of each class, composition table, value table and piece-start table.

    All compositions of the class functions form a small closed set, so a
    function is one byte and composing two is one table lookup.
    """
    functions = [tuple(_step(k, s) for s in range(8)) for k in range(8)]
    known = list(dict.fromkeys(functions))
    done = 0
    while done < len(known):
        new = {tuple(g[s] for s in f) for f in known for g in known} - set(known)
        done = len(known)
        known += sorted(new)
    at = {f: i for i, f in enumerate(known)}
    compose = np.array([[at[tuple(g[s] for s in f)] for g in known] for f in known], np.uint8)
    begins = np.array([[_begins(k, s) for s in range(8)] for k in range(8)])
    return np.array([at[f] for f in functions], np.uint8), compose, np.array(known, np.uint8), begins


def scan_states(kinds: np.ndarray) -> np.ndarray:
    """The automaton's state before each character, by a blocked prefix scan."""
    of_class, compose, value, _ = transition_monoid()
    size = len(compose)
    flat = compose.ravel()

    def prefixes(functions: np.ndarray) -> np.ndarray:
        n = len(functions)
        if n <= SCAN_WIDTH:
            out = functions.copy()
            for i in range(1, n):
                out[i] = compose[out[i - 1], out[i]]
            return out
        blocks = -(-n // SCAN_WIDTH)
        grid = np.zeros(blocks * SCAN_WIDTH, np.uint8)
        grid[:n] = functions
        grid = np.ascontiguousarray(grid.reshape(blocks, SCAN_WIDTH).T)
        for i in range(1, SCAN_WIDTH):
            grid[i] = flat[grid[i - 1].astype(np.intp) * size + grid[i]]
        before = prefixes(grid[-1])[:-1].astype(np.intp) * size
        grid[:, 1:] = flat[before[None, :] + grid[:, 1:]]
        return np.ascontiguousarray(grid.T).ravel()[:n]

    states = np.empty(len(kinds), np.uint8)
    states[0] = FRESH
    states[1:] = value[:, FRESH][prefixes(of_class[kinds])[:-1]]
    return states


def piece_bounds(texts: Sequence[str]) -> tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into pieces: the joined text, its code points, piece starts, piece ends, pieces per text."""
    joined = "\n".join(texts) + "\n"
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    breaks = np.cumsum([len(t) + 1 for t in texts]) - 1
    kinds = code_point_classes()[codes]
    quotes = np.flatnonzero(codes == ord("'"))
    if len(quotes):
        near = codes[np.minimum(quotes + 1, len(codes) - 1)]
        far = codes[np.minimum(quotes + 2, len(codes) - 1)]
        kinds[quotes[np.isin(near, [ord(c) for c in "stmd"])]] = SHORT
        long = ((near == ord("r")) | (near == ord("v"))) & (far == ord("e")) | (near == ord("l")) & (far == ord("l"))
        kinds[quotes[long]] = LONG
    kinds[breaks] = BREAK
    blank = (kinds == SPACE) | (kinds == BLANK)
    solid = ~blank
    solid[breaks] = False
    begins = transition_monoid()[3].ravel()[kinds.astype(np.intp) * 8 + scan_states(kinds)]
    begins[:-1] |= blank[:-1] & solid[1:]
    begins[0] = True
    begins[breaks[:-1] + 1] = True
    begins[breaks] = True
    marks = np.flatnonzero(begins)
    own = kinds[marks] != BREAK
    starts, ends = marks[own], np.append(marks[1:], len(codes))[own]
    edges = np.searchsorted(starts, breaks)
    return joined, codes, starts, ends, np.diff(edges, prepend=0)


def ranks_from_tiktoken(content: bytes) -> list[bytes]:
    """Token bytes by id from a rank file: lines of base64 text and rank."""
    pairs = [line.split() for line in content.splitlines() if line.strip()]
    out = [b""] * (max(int(rank) for _, rank in pairs) + 1)
    for token, rank in pairs:
        out[int(rank)] = base64.b64decode(token)
    return out


def ranks_from_json(content: bytes) -> list[bytes]:
    """Token bytes by id from a byte-level BPE vocabulary in JSON, special tokens left out.

    Such files write each byte as a printable character: printable Latin-1
    bytes as themselves, the others as the characters from U+0100 on.
    """
    model = json.loads(content)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    as_byte = {chr(b): b for b in printable}
    as_byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    special = {t["content"] for t in model.get("added_tokens", ()) if t.get("special")}
    vocab = {t: i for t, i in model["model"]["vocab"].items() if t not in special}
    out = [b""] * (max(vocab.values()) + 1)
    for token, i in vocab.items():
        out[i] = bytes(as_byte[c] for c in token)
    return out


def _spans(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of slices of these beginnings and sizes, one slice after the other."""
    stops = np.cumsum(sizes)
    return np.arange(stops[-1] if len(stops) else 0) + np.repeat(begins - (stops - sizes), sizes)


class Encoder:
    """Encodes texts by a vocabulary whose ids are merge ranks; keeps a bounded cache of pieces.

    The cache is a sorted array of piece hashes with each piece's place in one
    array of ids, so known pieces cost no strings, and a million fit in 50 MB.
    """

    def __init__(self, tokens: Sequence[bytes], cached_pieces: int = 1_000_000):
        self.ids = {t: i for i, t in enumerate(tokens) if t}
        self.lengths = np.array([len(t) for t in tokens], np.uint32)
        pairs = [
            (self.ids[t[:k]] << 32 | self.ids[t[k:]], i)
            for t, i in self.ids.items() for k in range(1, len(t)) if t[:k] in self.ids and t[k:] in self.ids
        ]
        pairs.sort()
        self.pair_keys = np.array([k for k, _ in pairs] + [np.iinfo(np.int64).max], np.int64)
        self.pair_ids = np.array([i for _, i in pairs] + [0], np.int64)
        self.pair = dict(pairs)
        # A direct table answers most look-ups; keys that share a slot with an earlier one are searched for.
        slots = self._slots(self.pair_keys[:-1])
        self.slot_keys, self.slot_ids = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, np.int64)
        self.slot_keys[slots], self.slot_ids[slots] = self.pair_keys[:-1], self.pair_ids[:-1]
        self.crowded = np.bincount(slots, minlength=1 << 20) > 1
        self.byte_ids = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.known = np.array([np.iinfo(np.uint64).max])  # the last entry only bounds the search
        self.begins, self.sizes, self.merged = np.zeros(1, np.int64), np.zeros(1, np.int64), np.zeros(0, np.uint32)
        self.cached_pieces = cached_pieces

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers.

        Equal pieces are found by a 64-bit hash over arrays, so strings are
        built for new pieces only.
        """
        joined, codes, starts, ends, counts = piece_bounds(texts)
        hashes, first, which = np.unique(slice_hashes(codes, starts, ends), return_index=True, return_inverse=True)
        at = np.searchsorted(self.known[:-1], hashes)
        # Only short pieces are remembered: equal hashes of different ones are out of the question for them.
        new = (self.known[at] != hashes) | (at == len(self.known) - 1)
        old = at[~new]
        spots = first[new]
        merged = self._merge([
            joined[a:b].encode("utf-8", "surrogatepass") for a, b in zip(starts[spots].tolist(), ends[spots].tolist())])
        added, lengths = np.frombuffer(b"".join(merged), np.uint32), np.array([len(m) // 4 for m in merged], np.int64)
        ids = np.concatenate([self.merged[_spans(self.begins[old], self.sizes[old])], added])
        sizes, begins = np.empty(len(hashes), np.int64), np.empty(len(hashes), np.int64)
        sizes[~new], sizes[new] = self.sizes[old], lengths
        order = np.concatenate([np.flatnonzero(~new), np.flatnonzero(new)])
        begins[order] = np.cumsum(sizes[order]) - sizes[order]
        self._remember(at[new], hashes[new], added, lengths, ends[spots] - starts[spots] <= CACHED_LENGTH)
        taken = sizes[which]
        ids = ids[_spans(begins[which], taken)]
        edges = np.append(0, np.cumsum(taken))[np.append(0, np.cumsum(counts))].tolist()
        return [ids[a:b].tobytes() for a, b in zip(edges, edges[1:])]

    def _remember(self, at: np.ndarray, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray, short: np.ndarray) -> None:
        """Add a slice's new short pieces to the cache while it has room."""
        if not short.any() or len(self.known) + short.sum() > self.cached_pieces:
            return
        begins = (np.cumsum(sizes) - sizes)[short]
        at, hashes, sizes = at[short], hashes[short], sizes[short]
        ids = ids[_spans(begins, sizes)]
        self.known = np.insert(self.known, at, hashes)
        self.begins = np.insert(self.begins, at, len(self.merged) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.merged = np.concatenate([self.merged, ids])

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        """Merge distinct pieces: whole tokens directly, short pieces in rounds together, long ones by a heap."""
        out: list[bytes] = [b""] * len(pieces)
        groups: dict[int, list[int]] = {}
        for i, p in enumerate(pieces):
            known = self.ids.get(p)
            if known is not None:
                out[i] = known.to_bytes(4, "little")
            elif len(p) > WIDTHS[-1]:
                out[i] = np.array(self._merge_long(p), "<u4").tobytes()
            else:
                groups.setdefault(WIDTHS[bisect_left(WIDTHS, len(p))], []).append(i)
        for width, members in groups.items():
            raw = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in members), np.uint8)
            ids = self.byte_ids[raw].reshape(-1, width)
            left = np.array([len(pieces[i]) for i in members])
            ids[np.arange(width) >= left[:, None]] = -1
            self._merge_rounds(ids, np.array(members), left, out)
        return out

    def _merge_rounds(self, ids: np.ndarray, members: np.ndarray, left: np.ndarray, out: list[bytes]) -> None:
        """Each round joins every piece's lowest-ranked pair, the leftmost of equals."""
        rank = self._pair_ranks(ids[:, :-1], ids[:, 1:])
        while len(ids):
            best = rank.argmin(axis=1)
            rows = np.arange(len(ids))
            lowest = rank[rows, best]
            over = lowest >= NO_PAIR
            if over.any():
                packed = ids[over].astype("<u4")
                for i, row, n in zip(members[over].tolist(), packed, left[over].tolist()):
                    out[i] = row[:n].tobytes()
                keep = ~over
                ids, rank, members, left, best, lowest = (x[keep] for x in (ids, rank, members, left, best, lowest))
                rows = np.arange(len(ids))
                if not len(ids):
                    return
            ids[rows, best] = lowest
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > best[:, None]), axis=1)
            columns = columns[:-1]
            rank = np.take_along_axis(rank, columns + (columns > best[:, None]), axis=1)
            left = left - 1
            if ids.shape[1] < 2:
                for i, row in zip(members.tolist(), ids.astype("<u4")):
                    out[i] = row.tobytes()
                return
            here = np.minimum(best, ids.shape[1] - 2)
            rank[rows, here] = self._pair_ranks(ids[rows, here], ids[rows, here + 1])
            before = np.maximum(best - 1, 0)
            rank[rows, before] = self._pair_ranks(ids[rows, before], ids[rows, before + 1])

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(BASE) >> np.uint64(44)).astype(np.intp)

    def _pair_ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = np.where((a >= 0) & (b >= 0), (a << 32) | b, NO_PAIR)
        slots = self._slots(keys)
        hit = self.slot_keys[slots] == keys
        ranks = np.where(hit, self.slot_ids[slots], NO_PAIR)
        rest = np.nonzero(self.crowded[slots] & ~hit)
        at = np.searchsorted(self.pair_keys, keys[rest])
        ranks[rest] = np.where(self.pair_keys[at] == keys[rest], self.pair_ids[at], NO_PAIR)
        return ranks

    def _merge_long(self, piece: bytes) -> list[int]:
        """Heap merging in n log n steps, for pieces such as a run of ten thousand equal letters."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = []

        def offer(i: int) -> None:
            j = after[i]
            if j < n and (r := self.pair.get(ids[i] << 32 | ids[j])) is not None:
                heapq.heappush(heap, (r, i, ids[i], ids[j]))

        for i in range(n - 1):
            offer(i)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = r, -1
            after[i] = after[j]
            if after[j] < n:
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [x for x in ids if x >= 0]


_ENCODERS: dict[int, Encoder] = {}


def shared_encoder(tokens: Sequence[bytes]) -> Encoder:
    """One encoder, and so one cache, per vocabulary and worker process."""
    key = hash(tuple(tokens))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(tokens)
    return _ENCODERS[key]


def encode_texts(df: DataFrame, tokens: Sequence[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text: ``key``, ``token_ids`` and ``token_ends`` (see the module's notes).

    One row per input row, repeated rows included.  A null or empty text has
    empty buffers.  Other columns of the input are not read.
    """
    shared = df.sparkSession.sparkContext.broadcast(list(tokens))  # the vocabulary, whose size is fixed
    source = renamed(df, key=key, text=text)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        for rows, texts in text_slices(batches, "text"):
            ids = encoder.encode(texts)
            ends = [np.cumsum(encoder.lengths[np.frombuffer(b, "<u4")], dtype="<u4").tobytes() for b in ids]
            yield pa.RecordBatch.from_arrays(
                [rows.column("key"), pa.array(ids, pa.binary()), pa.array(ends, pa.binary())],
                ["key", "token_ids", "token_ends"])

    kind = source.schema["key"].dataType.simpleString()
    out = source.mapInArrow(encode, f"key {kind}, token_ids binary, token_ends binary")
    return out.withColumnRenamed("key", key)


def decode_tokens(df: DataFrame, tokens: Sequence[bytes], key: str = "doc_id") -> DataFrame:
    """Decode token buffers: ``key``, both buffers, and ``decoded``, the text's bytes.

    The offsets say where each token's bytes go, so all tokens of a text are
    copied at once.  A null buffer decodes to no bytes.
    """
    shared = df.sparkSession.sparkContext.broadcast(list(tokens))
    source = renamed(df, key=key, token_ids="token_ids", token_ends="token_ends")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = np.frombuffer(b"".join(shared.value), np.uint8)
        lengths = np.array([len(t) for t in shared.value], np.int64)
        begins = np.cumsum(lengths) - lengths
        for batch in batches:
            decoded = []
            for ids, ends in zip(batch.column("token_ids"), batch.column("token_ends")):
                ids = np.frombuffer(ids.as_py() or b"", "<u4")
                ends = np.frombuffer(ends.as_py() or b"", "<u4").astype(np.int64)
                sizes = lengths[ids]
                at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(begins[ids] - (ends - sizes), sizes)
                decoded.append(vocabulary[at].tobytes())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(decoded, pa.binary())], ["key", "token_ids", "token_ends", "decoded"])

    kind = source.schema["key"].dataType.simpleString()
    out = source.mapInArrow(decode, f"key {kind}, token_ids binary, token_ends binary, decoded binary")
    return out.withColumnRenamed("key", key)
