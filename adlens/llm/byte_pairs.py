"""Byte-pair encoding of whole texts by a given vocabulary, and decoding of token ids.

A vocabulary ranks byte strings; the rank is also the token's id. A text is cut
into pieces by a pattern. A piece that is a token is that token. Any other piece
starts as single bytes, and the neighbours that join to the lowest-ranked token
are merged, leftmost first, until no two neighbours join.

A batch of texts merges its distinct pieces together: pieces of similar length
are the rows of one padded matrix, and each round merges one pair in every row.
What two tokens join to comes from a hash table of all such pairs, which the
driver builds once; its size is that of the vocabulary, whatever the corpus.

Letters and digits are those of the Unicode version that the ``regex`` package
knows; other encoders may class characters added to Unicode since differently.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

# How the vocabularies of this kind cut a text into pieces.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = (1 << 31) - 1  # no token: fills rows, and is the rank of two tokens that don't join
LONGEST = 256  # bytes of a matrix row; longer pieces take a queue, whose work doesn't grow with the square
CELLS = 1 << 20  # of one matrix
PORTION = 1 << 20  # characters encoded together
REMEMBERED = 1 << 18  # pieces: some 50 MB
BATCH_BYTES = 1 << 22  # of text or ids in a task at a time, or one longer row
STEP = np.uint64(0x9E3779B97F4A7C15)


class PairTable(NamedTuple):
    """Open hash table from two tokens to the token they join to."""

    pairs: np.ndarray
    joined: np.ndarray

    def slots(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs * STEP) >> np.uint64(65 - len(self.pairs).bit_length())).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each two join to, or ``NONE``."""
        pairs = _pairs(left, right)
        slots, found = self.slots(pairs), np.full(len(pairs), NONE, np.int32)
        open_ = np.arange(len(pairs))
        while len(open_):
            held = self.pairs[slots]
            hit = held == pairs[open_]
            found[open_[hit]] = self.joined[slots[hit]]
            on = ~hit & (held != 0)
            open_, slots = open_[on], (slots[on] + 1) % len(self.pairs)
        return found


def _pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One number for each two tokens, never 0."""
    return ((left.astype(np.uint64) + np.uint64(1)) << np.uint64(32)) | right.astype(np.uint64)


def pair_table(ranks: dict[bytes, int]) -> PairTable:
    """All pairs of tokens that join to a token of ``ranks``."""
    found = [
        (ranks[token[:at]], ranks[token[at:]], rank)
        for token, rank in ranks.items() for at in range(1, len(token)) if token[:at] in ranks and token[at:] in ranks
    ]
    left, right, joined = np.array(found, np.int64).reshape(-1, 3).T
    size = 1 << (2 * len(found) + 1).bit_length()
    table = PairTable(np.zeros(size, np.uint64), np.zeros(size, np.int32))
    pairs = _pairs(left, right)
    slots, open_ = table.slots(pairs), np.arange(len(pairs))
    while len(open_):
        free = np.flatnonzero(table.pairs[slots] == 0)
        taken, first = np.unique(slots[free], return_index=True)
        placed = free[first]
        table.pairs[taken], table.joined[taken] = pairs[open_[placed]], joined[open_[placed]]
        on = np.ones(len(open_), bool)
        on[placed] = False
        open_, slots = open_[on], (slots[on] + 1) % size
    return table


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a vocabulary file: a token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Ragged(NamedTuple):
    """Lists of different lengths, one after the other."""

    values: np.ndarray
    lengths: np.ndarray

    def take(self, which: np.ndarray) -> np.ndarray:
        """The values of the lists ``which``, in that order."""
        lengths = self.lengths[which]
        starts = (np.cumsum(self.lengths) - self.lengths)[which]
        return self.values[np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())]


def _merge_rows(tokens: np.ndarray, table: PairTable) -> tuple[np.ndarray, np.ndarray]:
    """Merge each row of a matrix, padded with ``NONE``, until no two neighbours join: each token's row, the tokens."""
    n, width = tokens.shape
    rows, done = np.arange(n), []
    ranks = table.find(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(n, width - 1)
    while len(rows):
        at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), np.int64)
        low = ranks[np.arange(len(rows)), at] if ranks.shape[1] else np.full(len(rows), NONE, np.int32)
        over = low == NONE
        if over.any():
            done.append((rows[over], tokens[over]))
            rows, tokens, ranks, at, low = rows[~over], tokens[~over], ranks[~over], at[~over], low[~over]
        if not len(rows):
            break
        # Every row loses one token, so the matrix loses a column.
        every, columns = np.arange(len(rows)), np.arange(tokens.shape[1] - 1)
        tokens = np.take_along_axis(tokens, columns + (columns > at[:, None]), axis=1)
        tokens[every, at] = low
        ranks = np.take_along_axis(ranks, columns[:-1] + (columns[:-1] >= at[:, None]), axis=1)
        for side in (at - 1, at):
            there = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
            column = side[there]
            ranks[there, column] = table.find(tokens[there, column], tokens[there, column + 1])
    owners = np.concatenate([np.repeat(which, (left != NONE).sum(axis=1)) for which, left in done])
    return owners, np.concatenate([left[left != NONE] for _, left in done])


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same merges for one long piece, with a queue of the pairs that join."""
    size = len(piece)
    after, before = list(range(1, size + 2)), list(range(-1, size))  # first byte of the next and the last token

    def joined(at: int) -> int | None:
        return ranks.get(piece[at:after[after[at]]]) if after[at] < size else None

    queue = [(rank, at, after[after[at]]) for at in range(size) if (rank := joined(at)) is not None]
    heapq.heapify(queue)
    gone = bytearray(size + 1)
    while queue:
        _, at, end = heapq.heappop(queue)
        if gone[at] or after[at] >= size or after[after[at]] != end:
            continue  # one of the two has been merged since
        gone[after[at]] = 1
        after[at] = end
        before[end] = at
        for start in (before[at], at):
            if start >= 0 and (rank := joined(start)) is not None:
                heapq.heappush(queue, (rank, start, after[after[start]]))
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


def encode_pieces(pieces: list[bytes], ranks: dict[bytes, int], table: PairTable) -> Ragged:
    """Token ids of each piece."""
    whole = np.array([ranks.get(piece, NONE) for piece in pieces], np.int32)
    sizes = np.array([len(piece) for piece in pieces], np.int64)
    owners, values = [np.flatnonzero(whole != NONE)], [whole[whole != NONE]]
    for i in np.flatnonzero((whole == NONE) & (sizes > LONGEST)).tolist():
        values.append(np.array(_merge_long(pieces[i], ranks), np.int32))
        owners.append(np.full(len(values[-1]), i))
    single = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
    shortest = 1
    while shortest < LONGEST:
        members = np.flatnonzero((whole == NONE) & (sizes > shortest) & (sizes <= 2 * shortest))
        shortest *= 2
        for part in (members[a:a + CELLS // shortest] for a in range(0, len(members), CELLS // shortest)):
            tokens = np.full((len(part), sizes[part].max()), NONE, np.int32)
            tokens[np.arange(tokens.shape[1]) < sizes[part, None]] = single[np.frombuffer(b"".join([pieces[i] for i in part.tolist()]), np.uint8)]
            rows, ids = _merge_rows(tokens, table)
            owners.append(part[rows])
            values.append(ids)
    owner = np.concatenate(owners)
    return Ragged(np.concatenate(values)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(pieces)))


def _sections(text: str) -> Iterator[str]:
    """A long text in sections. No piece holds white space after other characters, so cuts there are safe."""
    at = 0
    while len(text) - at > PORTION and (cut := regex.compile(r"(?<=\S)(?=\s)").search(text, at + PORTION)):
        yield text[at:cut.start()]
        at = cut.start()
    yield text[at:]


def _portions(texts: list[str]) -> Iterator[tuple[list[int], list[str]]]:
    """(text numbers, sections) of about ``PORTION`` characters at a time."""
    owners, held, size = [], [], 0
    for i, text in enumerate(texts):
        for section in _sections(text):
            owners.append(i)
            held.append(section)
            size += len(section)
            if size >= PORTION:
                yield owners, held
                owners, held, size = [], [], 0
    if held:
        yield owners, held


class Encoder:
    """Encodes texts one after the other and remembers the pieces it has met, up to a bound."""

    def __init__(self, pattern: str, ranks: dict[bytes, int], table: PairTable):
        self.split, self.ranks, self.table = regex.compile(pattern), ranks, table
        self._forget()

    def _forget(self) -> None:
        self.number: defaultdict[str, int] = defaultdict(count().__next__)
        self.known = Ragged(np.zeros(0, np.int32), np.zeros(0, np.int64))

    def encode(self, texts: list[str]) -> Ragged:
        """Token ids of each text."""
        lengths, values = np.zeros(len(texts), np.int64), [np.zeros(0, np.int32)]
        for owners, held in _portions(texts):
            if len(self.number) > REMEMBERED:
                self._forget()
            number, before = self.number, len(self.number)
            cut = [self.split.findall(section) for section in held]
            which = np.fromiter(map(number.__getitem__, chain.from_iterable(cut)), np.int64)
            new = encode_pieces([piece.encode() for piece in islice(number, before, None)], self.ranks, self.table)
            self.known = Ragged(*(np.concatenate(both) for both in zip(self.known, new)))
            values.append(self.known.take(which))
            owner = np.repeat(np.array(owners, np.int64), [len(pieces) for pieces in cut])
            lengths += np.bincount(owner, self.known.lengths[which], len(texts)).astype(np.int64)
        return Ragged(np.concatenate(values), lengths)


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


def _slices(batches: Iterator[pa.RecordBatch], sizes: Callable[[pa.RecordBatch], pa.Array]) -> Iterator[pa.RecordBatch]:
    """Rows in parts of about ``BATCH_BYTES``."""
    for batch in batches:
        upto = np.cumsum(sizes(batch).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)) // BATCH_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(upto)) + 1).tolist(), len(batch)]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def encode(docs: DataFrame, vocabulary: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids array<int>) of every row of ``docs`` (doc_id, text), by the vocabulary file at that path.

    Null and empty texts have no ids. Repeated rows and a null doc_id are kept;
    other columns are ignored; no rows give no rows. Text that looks like a
    special token is ordinary text.
    """
    ranks = read_ranks(vocabulary)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, *pair_table(ranks)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, pairs, joined = shared.value
        encoder = Encoder(pattern, ranks, PairTable(pairs, joined))
        for part in _slices(batches, lambda batch: pc.binary_length(batch["text"])):
            found = encoder.encode([text or "" for text in part["text"].to_pylist()])
            ids = pa.ListArray.from_arrays(_offsets(found.lengths), pa.array(found.values, pa.int32()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with the bytes that the ids stand for as ``decoded``.

    A null list gives null; an id that the vocabulary lacks ends the job.
    """
    tokens = {rank: token for token, rank in read_ranks(vocabulary).items()}
    sizes = np.array([len(tokens.get(rank, b"")) for rank in range(max(tokens) + 1)])
    joined = b"".join(tokens[rank] for rank in sorted(tokens))
    shared = encoded.sparkSession.sparkContext.broadcast((joined, sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        joined, sizes = shared.value
        known = Ragged(np.frombuffer(joined, np.uint8), sizes)
        for part in _slices(batches, lambda batch: pc.multiply(pc.list_value_length(batch["ids"]), 4)):
            ids = part["ids"].flatten().to_numpy()
            if len(ids) and not (ids.min() >= 0 and ids.max() < len(sizes) and sizes[ids].all()):
                raise ValueError("the vocabulary lacks some of the ids")
            data = b"".join(known.take(ids[a:a + PORTION]).tobytes() for a in range(0, len(ids), PORTION))
            lengths = part["ids"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, np.cumsum(lengths))].astype(np.int32)
            decoded = pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(data)])
            decoded = pc.if_else(part["ids"].is_valid(), decoded, None)
            yield pa.RecordBatch.from_arrays([part["doc_id"], part["ids"], decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
