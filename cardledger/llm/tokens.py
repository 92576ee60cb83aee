"""Token ids of whole texts, with each distinct word encoded once.

Byte-level BPE never joins visible characters with white space after them, so a
text may be cut there and every piece looked up in a cache.
Ids travel as little-endian unsigned 32-bit integers in binary values.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A piece is a run of visible characters with the space before it, or of white
#: space as SPLIT cuts it.
_PIECE = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_CACHE_ENTRIES = 1_000_000

_ENCODERS: dict[tuple[str, str], WordEncoder] = {}


class WordEncoder(dict):
    """Encodes texts with ``encode_piece``, which gives the ids of a short
    string.  Known pieces are kept; the cache is emptied when it is full."""

    def __init__(self, encode_piece: Callable[[str], Iterable[int]]):
        super().__init__()
        self._encode_piece = encode_piece

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = array("I", self._encode_piece(piece)).tobytes()
        return ids

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The id bytes of each text; null reads as empty."""
        for text in texts:
            if len(self) > _CACHE_ENTRIES:
                self.clear()
            yield b"".join(map(self.__getitem__, _PIECE.findall(text or "")))


def shared_encoder(kind: str, path: str, make: Callable[[str], Callable[[str], Iterable[int]]]) -> WordEncoder:
    """One encoder per process and vocabulary, so that tasks share its cache."""
    key = (kind, path)
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(make(path))
    return _ENCODERS[key]


def _byte_letters() -> dict[int, str]:
    """The character that stands for each byte in byte-level vocabularies:
    visible Latin-1 characters themselves, the others from U+0100 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(others)}


def _library_model(path: str) -> Callable[[str], Iterable[int]]:
    from tokenizers import Tokenizer

    # The library's model does the merging.  Splitting here spares each new
    # word the library's bookkeeping of character positions.
    model, words, letters = Tokenizer.from_file(path).model, regex.compile(SPLIT), _byte_letters()

    def encode_piece(piece: str) -> Iterator[int]:
        for word in words.findall(piece):
            for token in model.tokenize(word.encode().decode("latin-1").translate(letters)):
                yield token.id

    return encode_piece


def library_encoder(path: str) -> WordEncoder:
    """The encoder for a byte-level BPE file of the ``tokenizers`` library."""
    return shared_encoder("tokenizers", path, _library_model)


def strings(column: pa.Array) -> Iterator[str | None]:
    """Values of a string column, one at a time."""
    return (value.as_py() for value in column)
