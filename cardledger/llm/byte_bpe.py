"""Byte-level BPE encoding by longest matches, and decoding.

Merging pairs by rank, as BPE is defined, takes more than linear time.  Here an
automaton finds all vocabulary entries in a word, and the encoder takes the
longest one that fits its left neighbour, stepping back where none fits.  A
sequence of tokens is what merging gives if and only if every two neighbours
are: two tokens are compatible when merging their joint bytes gives just them.
That answer is remembered for each pair.

Null and empty texts have no ids; repeated rows are encoded one by one.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ..runtime import ensure_importable
from .tokens import SPLIT, shared_encoder, strings

_PAIRS = 1_000_000

_LOADED: dict[str, BytePairs] = {}


class BytePairs:
    """A vocabulary of byte strings and their merge ranks."""

    def __init__(self, ranks: dict[bytes, int], split: str = SPLIT):
        self.ranks = ranks
        self.entries = {i: b for b, i in ranks.items()}
        self._split = regex.compile(split)
        self._compatible: dict[tuple[int, int], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for entry, i in ranks.items():
            self._automaton.add_word(entry.decode("latin-1"), (i, len(entry)))
        self._automaton.make_automaton()

    @classmethod
    def load(cls, path: str) -> BytePairs:
        """The vocabulary in a file of base64 entries and ranks, loaded once
        per process."""
        if path not in _LOADED:
            with open(path, "rb") as lines:
                _LOADED[path] = cls({base64.b64decode(a): int(b) for a, b in (line.split() for line in lines if line.strip())})
        return _LOADED[path]

    def _merged(self, data: bytes) -> list[bytes]:
        """``data`` merged pair by pair, lowest rank first."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))]
            rank, i = min(ranked)
            if rank == len(self.ranks):
                break
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _fits(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self._compatible.get(pair)
        if known is None:
            if len(self._compatible) >= _PAIRS:
                self._compatible.clear()
            a, b = self.entries[left], self.entries[right]
            known = self._compatible[pair] = self._merged(a + b) == [a, b]
        return known

    def encode_word(self, data: bytes) -> list[int]:
        """Ids of one piece of split text."""
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        starting = defaultdict(list)  # by start: matches, shortest first
        for end, (i, size) in self._automaton.iter(data.decode("latin-1")):
            starting[end + 1 - size].append((i, size))
        out: list[int] = []
        places, at = [0], 0
        while at < len(data):
            options = starting[at]
            while options:
                i, size = options.pop()
                # A place whose options are used up leads nowhere.
                if (at + size == len(data) or starting[at + size]) and (not out or self._fits(out[-1], i)):
                    out.append(i)
                    at += size
                    places.append(at)
                    break
            else:
                out.pop()
                places.pop()
                at = places[-1]
        return out

    def encode_piece(self, piece: str) -> Iterator[int]:
        for word in self._split.findall(piece):
            yield from self.encode_word(word.encode())

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.entries.__getitem__, ids))


def encode_texts(docs: DataFrame, ranks: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``; ``ranks`` is the path
    of a rank file on the executors."""
    ensure_importable(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder("ranks", ranks, lambda path: BytePairs.load(path).encode_piece)
        for batch in _small(batches):
            encoded = [np.frombuffer(b, "<u4") for b in encoder.encode(strings(batch.column("text")))]
            ends = np.cumsum([0, *map(len, encoded)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(encoded).astype("i4")))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {doc_id}, ids array<int>")


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with the bytes that the ids stand
    for, as ``decoded``."""
    ensure_importable(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = BytePairs.load(ranks)
        for batch in _small(batches):
            decoded = [vocabulary.decode(x.values.to_numpy().tolist() if x.is_valid else []) for x in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], names=["doc_id", "ids", "decoded"])

    doc_id = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {doc_id}, ids array<int>, decoded binary")


def _small(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Slices of the batches, so that few decoded documents are held at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)
