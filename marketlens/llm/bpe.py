"""Byte-level BPE: texts to token ids and back, exactly as the vocabulary's merges define it.

Merging is replaced by a single left-to-right pass. For every prefix of a piece of text there
is exactly one token that its encoding can end with. An automaton over the vocabulary reports
the tokens that end at each position; the right one is the one that may stand next to the last
token of the prefix before it. Following the stored last tokens backwards gives the ids.

Two tokens may stand next to each other if merging their joined bytes never merges across the
border between them. That is read off the merge ranks along the border, see ``_first_merge_across``.
"""

from __future__ import annotations

import json
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: How byte-level BPE vocabularies cut a text into pieces; merges never cross a piece.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Words (and pairs of tokens) that a Python worker collects before it forgets those not seen since
#: it last did so.
REMEMBERED = 300_000
#: Bytes of text whose different words are encoded together.
PART_BYTES = 1 << 25
NEVER = 1 << 60


def _byte_of_character() -> dict[str, int]:
    """Vocabulary files write each byte as one visible character: printable Latin-1 bytes as
    themselves, the others as the characters from U+0100 on, in order."""
    visible = [b for b in range(256) if 33 <= b <= 126 or (b >= 161 and b != 173)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairVocabulary:
    """A vocabulary file (JSON with ``vocab`` and ``merges``) made ready for encoding."""

    def __init__(self, spec: str):
        import ahocorasick
        import regex

        data = json.loads(spec)
        vocab, byte_of = data["model"]["vocab"], _byte_of_character()
        self.special = {t["content"]: t["id"] for t in data.get("added_tokens", [])}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self._byte_runs = _Runs(self.bytes_of, np.uint8)
        self._size = size
        self._rank_of_pair: dict[int, int] = {}
        #: For each token, the tokens that stood at its right (left) edge while it was merged,
        #: each with the rank of the merge that made it, from single byte to the token.
        self._right_edge = [((i, -1),) for i in range(size)]
        self._left_edge = list(self._right_edge)
        self._may_follow = _Remembered(lambda pair: self._first_merge_across(*divmod(pair, size)) is None)
        usable = {i for i in vocab.values() if len(self.bytes_of[i]) == 1}
        for rank, merge in enumerate(data["model"]["merges"]):
            left, right = (vocab[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = vocab[(merge if isinstance(merge, str) else "".join(merge)).replace(" ", "")]
            self._rank_of_pair[left * size + right] = rank
            self._right_edge[whole] = (*self._right_edge[right], (whole, rank))
            self._left_edge[whole] = (*self._left_edge[left], (whole, rank))
        for merge in data["model"]["merges"]:
            left, right = (vocab[t] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            if left in usable and right in usable and self._first_merge_across(left, right) == (left, right):
                usable.add(vocab[self._joined(merge)])
        self._byte_ids = [vocab[c] for c, _ in sorted(byte_of.items(), key=lambda x: x[1])]
        self._ends = ahocorasick.Automaton()
        for i in usable:
            if len(self.bytes_of[i]) > 1:  # where no longer token fits, the last one is the byte itself
                self._ends.add_word(self.bytes_of[i].decode("latin-1"), (i, len(self.bytes_of[i])))
        self._ends.make_automaton()
        self._pieces = regex.compile(PIECES)
        self._two_spaces = regex.compile(r"\s\s")
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._splitter = None
        self._spec = spec
        self._ids_of_piece = _Remembered(self._encode_piece)

    @staticmethod
    def _joined(merge) -> str:
        return merge.replace(" ", "") if isinstance(merge, str) else "".join(merge)

    def _first_merge_across(self, left: int, right: int) -> tuple[int, int] | None:
        """The tokens at the border of ``left + right`` when a merge first joins them, if one does.

        The edges on both sides grow in the order of their merge ranks. A merge across the border
        wins if it comes before the next growth of either edge; equal merges go left to right.
        """
        lefts, rights, i, j = self._right_edge[left], self._left_edge[right], 0, 0
        while True:
            a, b = lefts[i][0], rights[j][0]
            across = self._rank_of_pair.get(a * self._size + b, NEVER)
            grow_left = lefts[i + 1][1] if i + 1 < len(lefts) else NEVER
            grow_right = rights[j + 1][1] if j + 1 < len(rights) else NEVER
            if across < grow_left and across <= grow_right:
                return a, b
            if grow_left == grow_right == NEVER:
                return None
            if grow_left <= grow_right:
                i += 1
            else:
                j += 1

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one piece, as packed 32-bit integers."""
        data = piece.encode("utf-8", "surrogatepass")
        last, may_follow, size, found = [self._byte_ids[b] for b in data], self._may_follow, self._size, -1
        for end, (token, length) in self._ends.iter(data.decode("latin-1")):
            if end != found:
                before = end - length
                if before < 0 or may_follow[last[before] * size + token]:
                    last[end], found = token, end
        ids, end = array("i"), len(data) - 1
        while end >= 0:
            ids.append(last[end])
            end -= len(self.bytes_of[last[end]])
        ids.reverse()
        return ids.tobytes()

    def _split(self, text: str) -> list[str]:
        """Pieces of a text. Characters newer than this Python's tables are left to the
        tokenizers library, whose tables define the vocabulary's letters and numbers."""
        if not text.isascii() and any(ord(c) > 0x36F and unicodedata.category(c) in ("Cn", "Co") for c in set(text)):
            if self._splitter is None:
                from tokenizers import Tokenizer

                self._splitter = Tokenizer.from_str(self._spec).pre_tokenizer
            return [text[a:b] for _, (a, b) in self._splitter.pre_tokenize_str(text)]
        return self._pieces.findall(text)

    def _encode_pieces(self, text: str) -> bytes:
        return b"".join(map(self._ids_of_piece.__getitem__, self._split(text)))

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word and a space before it. Words hold no spaces."""
        mixed = "".join(f" {word}" for word in words if word and not word.isalpha())
        found: list[list[bytes]] = []
        for piece in self._split(mixed):
            if piece[0] == " ":
                found.append([])
            found[-1].append(self._ids_of_piece[piece])
        others = map(b"".join, found)
        return [self._ids_of_piece[" " + word] if word.isalpha() else next(others) if word else b"" for word in words]

    def encode(self, text: str | None, special: bool = True) -> bytes:
        """Ids of a text as packed 32-bit integers; a null text has none. The vocabulary's special
        tokens are recognised where a text spells them out, or else, without ``special``, encoded
        like any other text."""
        if not text:
            return b""
        if not special or self._specials is None or not any(s in text for s in self.special):
            return self._encode_pieces(text)
        return b"".join(
            array("i", [self.special[part]]).tobytes() if part in self.special else self._encode_pieces(part)
            for part in self._specials.split(text)
            if part
        )

    def _has_plain_words(self, text: str) -> bool:
        """Whether single spaces part the words, so that each word's ids depend on that word alone."""
        return not (text[-1:].isspace() or self._two_spaces.search(text) or any(s in text for s in self.special))

    def encode_all(self, texts: pa.Array, special: bool = True) -> list[bytes]:
        """What :meth:`encode` returns for each text, with each different word encoded once."""
        plain = pa.array([text.is_valid and self._has_plain_words(text.as_py()) for text in texts], pa.bool_())
        words = pc.split_pattern(pc.if_else(plain, texts, ""), " ")
        coded = words.values.dictionary_encode()
        different, codes, ends = coded.dictionary.to_pylist(), coded.indices.to_numpy(), words.offsets.to_numpy()
        runs = _Runs(self._encode_words(different), np.int32)
        return [
            self._encode_pieces(different[codes[start]]) + runs.joined(codes[start + 1 : end]).tobytes() if is_plain else self.encode(text.as_py(), special)
            for text, is_plain, start, end in zip(texts, plain.to_pylist(), ends, ends[1:])
        ]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids; bytes that aren't UTF-8 become U+FFFD."""
        return self._byte_runs.joined(ids).tobytes().decode("utf-8", "replace")


class _Runs:
    """Runs of values in one array, to be joined in any order."""

    def __init__(self, runs: list[bytes], kind: type):
        self._values = np.frombuffer(b"".join(runs), kind)
        self._lengths = np.fromiter(map(len, runs), np.int64, len(runs)) // np.dtype(kind).itemsize
        self._starts = np.cumsum(self._lengths) - self._lengths

    def joined(self, picks: np.ndarray) -> np.ndarray:
        lengths = self._lengths[picks]
        at = np.repeat(self._starts[picks] - (np.cumsum(lengths) - lengths), lengths)
        at += np.arange(len(at))
        return self._values[at]


class _Remembered(dict):
    """Values by key, computed when first asked for. When full, all become the older ones, of which
    those asked for again return. Long texts aren't kept."""

    def __init__(self, compute):
        super().__init__()
        self._compute = compute
        self._older = {}

    def __missing__(self, key):
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if isinstance(key, int) or len(key) <= 64:
            if len(self) >= REMEMBERED:
                self._older = dict(self)
                self.clear()
            self[key] = value
        return value


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive slices of about ``PART_BYTES`` of text, which bounds the memory for their words."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // PART_BYTES, prepend=-1)).tolist()
    for start, end in zip(edges, [*edges[1:], len(texts)]):
        yield texts.slice(start, end - start)


_LOADED: dict[int, BytePairVocabulary] = {}


def _loaded(spec: str) -> BytePairVocabulary:
    """The vocabulary of this Python worker, built once."""
    key = hash(spec)
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = BytePairVocabulary(spec)
    return _LOADED[key]


class BytePairCodec:
    """Columns of token ids and decoded texts for one vocabulary file.

    The file is read once through the driver and sent to the executors, which needn't see it.
    """

    def __init__(self, spark: SparkSession, vocabulary_path: str):
        with open(vocabulary_path, encoding="utf-8") as file:
            self._spec = spark.sparkContext.broadcast(file.read())

    def packed(self, texts: pa.Array, special: bool = True) -> Iterator[bytes]:
        """For code that already runs in a task: each text's ids as packed 32-bit integers."""
        vocabulary = _loaded(self._spec.value)
        for part in _parts(texts):
            yield from vocabulary.encode_all(part, special)

    def encode(self, text: Column, special: bool = True) -> Column:
        """``array<int>`` of the ids of a text; empty for a null or empty text. Without ``special``,
        special tokens that a text spells out are encoded like any other text."""
        spec = self._spec

        @F.arrow_udf(T.ArrayType(T.IntegerType(), False))
        def ids_of(texts: pa.Array) -> pa.Array:
            vocabulary = _loaded(spec.value)
            packed = [ids for part in _parts(texts) for ids in vocabulary.encode_all(part, special)]
            ends = array("i", [0])
            for ids in packed:
                ends.append(ends[-1] + len(ids) // 4)
            flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(packed))])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

        return ids_of(text)

    def decode(self, ids: Column) -> Column:
        """The text of an ``array<int>`` of ids; null for null."""
        spec = self._spec

        @F.arrow_udf(T.StringType())
        def text_of(arrays: pa.Array) -> pa.Array:
            vocabulary = _loaded(spec.value)
            return pa.array([vocabulary.decode(ids.values.to_numpy()) if ids.is_valid else None for ids in arrays], pa.string())

        return text_of(ids)
