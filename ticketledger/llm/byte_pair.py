"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

Every prefix of a byte string has exactly one last token in its BPE encoding, and that
token fits if it and the token before it stay apart when their joined bytes are encoded.
So one token per prefix describes the encoding of all prefixes at once: text can be
appended, or changed in the middle, without encoding the unchanged part again.
"""

from __future__ import annotations

import base64
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: The split pattern of the vocabulary's tokenizer: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces before the end of a text that later text can still change: "'" and "r" become "'re".
OPEN_PIECES = 2
CACHED_PIECES = 800_000
NEVER = 1 << 62
ROWS_AT_ONCE = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: per line the token in base64 and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class PrefixEncoder:
    """Encodes pieces and texts with the tokens and merge ranks of a vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.split = regex.compile(pattern)
        self._sizes = {rank: len(token) for token, rank in ranks.items()}
        self._suffixes = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._suffixes.add_word(token.decode("latin-1"), rank)
        self._suffixes.make_automaton()
        self._apart: dict[int, bool] = {}
        self._parts: dict[int, tuple[int, int] | None] = {}
        self._edges: dict[tuple[int, int], tuple[int, ...]] = {}
        self._pieces: dict[str, bytes] = {}

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; none for a single byte."""
        known = self._parts.get(token, False)
        if known is False:
            data = self.tokens[token]
            parts = [data[i : i + 1] for i in range(len(data))]
            while len(parts) > 2:
                joined = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
                at = joined.index(min(joined))
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
            known = self._parts[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if len(parts) == 2 else None
        return known

    def _edge(self, token: int, side: int) -> tuple[int, ...]:
        """The tokens that stand at one end of ``token`` while it is being merged, from its byte up."""
        known = self._edges.get((token, side))
        if known is None:
            halves = self._halves(token)
            known = self._edges[token, side] = (*(self._edge(halves[side], side) if halves else ()), token)
        return known

    def stay_apart(self, first: int, second: int) -> bool:
        """Whether BPE keeps these two tokens when they follow each other.

        Merges happen in order of rank.  While both tokens grow from their bytes, the two
        that meet at the border must never be the next to merge.
        """
        pair = first << 32 | second
        known = self._apart.get(pair)
        if known is None:
            if len(self._apart) >= CACHED_PIECES:
                self._apart.clear()
            left, right = self._edge(first, 1), self._edge(second, 0)
            i = j = 0
            known = True
            while known:
                grow_left = left[i + 1] if i + 1 < len(left) else NEVER
                grow_right = right[j + 1] if j + 1 < len(right) else NEVER
                across = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], NEVER)
                if across < grow_left and across <= grow_right:
                    known = False
                elif grow_left == grow_right == NEVER:
                    break
                elif grow_left <= grow_right:
                    i += 1
                else:
                    j += 1
            self._apart[pair] = known
        return known

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Complete ``last``, the last token of each prefix of ``data``, from the prefixes that it covers."""
        apart, done, sizes = self._apart, len(last), self._sizes
        text = data.decode("latin-1")
        # Tokens that end at a byte come longest first, end by end.
        for at, token in self._suffixes.iter(text, max(0, done + 1 - self.longest)):
            if at < done:
                continue
            if at > done:
                break
            start = at + 1 - sizes[token]
            fits = not start or apart.get(last[start - 1] << 32 | token)
            if fits or fits is None and self.stay_apart(last[start - 1], token):
                last.append(token)
                done += 1
        if done < len(data):
            raise ValueError(f"the vocabulary has no token that fits at byte {done} of {data!r:.80}")
        return last

    def walk_back(self, last: list[int]) -> tuple[int, ...]:
        """The tokens of the whole string, from the last token of each prefix."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[out[-1]])
        return tuple(reversed(out))

    def learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces that are not known yet.

        In sorted order most pieces share a prefix with the one before, whose last tokens they take over.
        """
        new = sorted(piece.encode() for piece in pieces if piece not in self._pieces)
        before, last = b"", []
        for data in new:
            whole = self.ranks.get(data)
            if whole is None:
                shared, most = 0, min(len(before), len(data))
                while shared < most and before[shared] == data[shared]:
                    shared += 1
                before, last = data, self.extend(data, last[:shared])
            ids = (whole,) if whole is not None else self.walk_back(last)
            self._pieces[data.decode()] = array("i", ids).tobytes()

    def encode_texts(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        if len(self._pieces) >= CACHED_PIECES:
            self._pieces.clear()
        split = [self.split.findall(text) for text in texts]
        self.learn(set(chain.from_iterable(split)))
        return [np.frombuffer(b"".join(map(self._pieces.__getitem__, pieces)), np.int32) for pieces in split]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_texts([text])[0]

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class EditableEncoding:
    """A text with its encoding, kept up to date through appends and edits."""

    def __init__(self, encoder: PrefixEncoder, text: str = "") -> None:
        self.encoder, self.text = encoder, ""
        self.starts: list[int] = []
        self.prefixes: list[list[int]] = []
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return list(chain.from_iterable(map(self.encoder.walk_back, self.prefixes)))

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> None:
        """Put ``new`` in place of ``text[start:end]`` and encode the pieces around it again.

        Splitting restarts a few pieces before the change and stops where it meets an old
        piece border after it.  Of a piece that only grew, the old prefixes are kept.
        """
        shift = len(new) - (end - start)
        keep = max(0, bisect_left(self.starts, start) - OPEN_PIECES)
        old = {at: i for i, at in enumerate(self.starts[keep:], keep)}
        before, self.text = self.text, self.text[:start] + new + self.text[end:]
        begin = self.starts[keep] if keep < len(self.starts) else 0
        starts, prefixes, rest = [], [], len(self.starts)
        for match in self.encoder.split.finditer(self.text, begin):
            at = match.start()
            if at >= start + len(new) and at - shift >= end and at - shift in old:
                rest = old[at - shift]
                break
            data, known = match.group().encode(), []
            if at in old and at <= start:
                stop = self.starts[old[at] + 1] if old[at] + 1 < len(self.starts) else len(before)
                same = len(before[at : min(start, stop)].encode())
                known = self.prefixes[old[at]][:same]
            starts.append(at)
            prefixes.append(self.encoder.extend(data, known[: len(data)]))
        self.starts = self.starts[:keep] + starts + [at + shift for at in self.starts[rest:]]
        self.prefixes = self.prefixes[:keep] + prefixes + self.prefixes[rest:]


def _with_column(batches: Iterator[pa.RecordBatch], compute, name: str) -> Iterator[pa.RecordBatch]:
    """Replace the last column of each batch, a few rows at a time."""
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS_AT_ONCE):
            batch = whole.slice(at, ROWS_AT_ONCE)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], compute(batch.column(batch.num_columns - 1))], [*batch.schema.names[:-1], name])


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``docs`` with its text column replaced by ``token_ids`` as the last one; a null text has none.

    All other columns and rows stay, but for a column of that name.

    ``ranks_path`` is read by the driver; the vocabulary, of fixed size, is sent to the executors.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PrefixEncoder(ranks.value)

        def ids_of(texts: pa.Array) -> pa.Array:
            found = encoder.encode_texts(text or "" for text in texts.to_pylist())
            bounds = np.cumsum([0, *map(len, found)])
            return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.concatenate(found)))

        return _with_column(batches, ids_of, "token_ids")

    rest = [field for field in docs.schema if field.name != text and field.name != "token_ids"]
    names = [f"c{i}" for i in range(len(rest))]
    slim = docs.select(*(docs[field.name].alias(name) for field, name in zip(rest, names)), docs[text].alias("text"))
    schema = ", ".join([*(f"{name} {field.dataType.simpleString()}" for field, name in zip(rest, names)), "token_ids array<int>"])
    return slim.mapInArrow(encode, schema).toDF(*(field.name for field in rest), "token_ids")


def decode_documents(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``encoded`` with the bytes of its ``token_ids`` as last column ``decoded``; null ids give no bytes.

    All other columns and rows stay, but for a column of that name.
    """
    tokens = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks_path).items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = tokens.value.__getitem__

        def bytes_of(ids: pa.ListArray) -> pa.Array:
            flat, ends = ids.flatten().to_numpy().tolist(), np.cumsum(ids.value_lengths().fill_null(0).to_numpy()).tolist()
            return pa.array([b"".join(map(token, flat[start:end])) for start, end in zip([0, *ends], ends)], pa.binary())

        return _with_column(batches, bytes_of, "decoded")

    rest = [field for field in encoded.schema if field.name != "decoded"]
    slim = encoded.select(*(encoded[field.name].alias(f"c{i}") for i, field in enumerate(rest)), encoded["token_ids"].alias("ids"))
    schema = ", ".join([*(f"c{i} {field.dataType.simpleString()}" for i, field in enumerate(rest)), "decoded binary"])
    return slim.mapInArrow(decode, schema).toDF(*(field.name for field in rest), "decoded")
