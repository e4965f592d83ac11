"""Byte-level BPE by dynamic programming over prefixes.

For every prefix of a byte string exactly one token can end its BPE encoding. ``PrefixTable``
stores that token for each prefix. The token ending at ``i`` is the one whose start ``i - length``
already has a last token it may stand next to, so the table grows by exact appends, and an edit
recomputes only the bytes from the edit until the table agrees with the old one again.
"""

from __future__ import annotations

import base64
import functools
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from eventyard.llm.memo import Memo
from eventyard.llm.words import SPACE

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the split pattern runs from a character that is not white space
# into one that is, so a text can be cut there and each part split and encoded on its own.
_PART = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
_NEVER = 1 << 62


class Vocabulary:
    """Token bytes and ranks of a byte-level BPE, with what decides whether two tokens may meet."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        lengths = defaultdict(set)
        for token, rank in ranks.items():
            self.tokens[rank] = token
            lengths[token[-1]].add(len(token))
        self.longest = max(map(len, ranks))
        # Lengths of the tokens that end in each byte and fit into that many bytes.
        self.lengths = [
            [sorted(n for n in lengths[b] if n <= room) for room in range(self.longest + 1)]
            for b in range(256)
        ]
        self._halves = functools.cache(self._halves)
        self._right_edge = functools.cache(self._right_edge)
        self._left_edge = functools.cache(self._left_edge)
        self.may_meet = Memo(self._may_meet)

    def _halves(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge makes this one; None for a single byte."""
        data = self.tokens[token]
        if len(data) == 1:
            return None
        parts = [self.ranks[data[i : i + 1]] for i in range(len(data))]
        while len(parts) > 2:
            merged = [self.ranks.get(self.tokens[a] + self.tokens[b], _NEVER) for a, b in zip(parts, parts[1:])]
            at = min(range(len(merged)), key=merged.__getitem__)
            if merged[at] == _NEVER:
                raise ValueError(f"no merges lead to token {token}")
            parts[at : at + 2] = [merged[at]]
        return parts[0], parts[1]

    def _right_edge(self, token: int) -> list[tuple[int, int]]:
        """Tokens that stand at the right edge while this one is built, each with the merge that ends it."""
        edge, ends = [], _NEVER
        while True:
            edge.append((token, ends))
            if (halves := self._halves(token)) is None:
                return edge
            ends, token = token, halves[1]

    def _left_edge(self, token: int) -> list[tuple[int, int]]:
        edge, ends = [], _NEVER
        while True:
            edge.append((token, ends))
            if (halves := self._halves(token)) is None:
                return edge
            ends, token = token, halves[0]

    def _may_meet(self, pair: tuple[int, int]) -> bool:
        """Whether the encoding of both tokens' bytes keeps the border between them.

        It does unless, at some time while both are built, the tokens on either side of the border
        merge. Equal merges go from left to right: one inside the left token comes first, one inside
        the right token comes last.
        """
        left, right = self._right_edge(pair[0]), self._left_edge(pair[1])
        i = j = 0
        while i < len(left) and j < len(right):
            (a, a_ends), (b, b_ends) = left[i], right[j]
            merge = self.ranks.get(self.tokens[a] + self.tokens[b])
            if merge is not None and merge < a_ends and merge <= b_ends:
                return False
            # Go back in time: undo the later of the two merges that made a and b.
            if a >= b and i + 1 < len(left) or j + 1 == len(right):
                i += 1
            else:
                j += 1
        return True


class PrefixTable:
    """The last token of every prefix of a byte string."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data, self.last = vocabulary, b"", [-1]
        self.append(data)

    def append(self, more: bytes) -> None:
        """Add bytes at the end; nothing stored so far changes."""
        start = len(self.data)
        self.data += more
        self._extend(start, len(self.data))

    def edit(self, start: int, stop: int, new: bytes) -> int:
        """Replace ``data[start:stop]``; returns how many bytes were encoded again."""
        old, tail = self.last, self.data[stop:]
        self.data, self.last = self.data[:start] + new + tail, self.last[: start + 1]
        at, shift = start + len(new), stop - start - len(new)
        self._extend(start, at)
        agree = 0
        while at < len(self.data):
            self._extend(at, at + 1)
            at += 1
            agree = agree + 1 if self.last[at] == old[at + shift] else 0
            if agree >= self.vocabulary.longest:  # later tokens depend on no more than these
                self.last += old[at + shift + 1 :]
                break
        return at - start

    def _extend(self, start: int, stop: int) -> None:
        ranks, lengths, meet = self.vocabulary.ranks, self.vocabulary.lengths, self.vocabulary.may_meet
        data, last, longest = self.data, self.last, self.vocabulary.longest
        for end in range(start + 1, stop + 1):
            for length in lengths[data[end - 1]][min(end, longest)]:
                token = ranks.get(data[end - length : end])
                if token is not None and (length == end or meet[last[end - length], token]):
                    last.append(token)
                    break
            else:
                raise ValueError(f"byte {data[end - 1]} is not in the vocabulary")

    def ids(self) -> list[int]:
        """The encoding of the whole string."""
        out, at = [], len(self.data)
        while at:
            out.append(self.last[at])
            at -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class Encoder:
    """Encodes texts as their split pattern's matches, each by a prefix table; keeps repeated parts."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN):
        self.vocabulary, self.pattern = vocabulary, regex.compile(pattern)
        self._matches = Memo(self._encode_match)
        self._parts = Memo(self._encode_part)

    def _encode_match(self, match: str) -> bytes:
        return np.array(PrefixTable(self.vocabulary, match.encode()).ids(), "<i4").tobytes()

    def _encode_part(self, part: str) -> bytes:
        found = self.pattern.findall(part)
        if len(found) == 1:  # the part itself will be kept
            return self._encode_match(part)
        return b"".join([self._encode_match(m) if len(m) > 64 else self._matches[m] for m in found])

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian 32-bit integers."""
        keep = self._parts
        return b"".join([keep[p] if len(p) <= 64 else self._encode_part(p) for p in _PART.findall(text)])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids))


@functools.cache
def load_encoder(ranks_path: str) -> Encoder:
    """The encoder of a file with lines of a base64 token and its rank; kept for later tasks of a worker."""
    with open(ranks_path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return Encoder(Vocabulary({base64.b64decode(token): int(rank) for token, rank in pairs}))


def _lists(values: list[bytes]) -> pa.Array:
    """Arrow lists of 32-bit integers from their bytes."""
    offsets = np.concatenate([[0], np.cumsum([len(v) // 4 for v in values])]).astype("int32")
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(values), "<i4")))


def encode(text: Column, ranks_path: str) -> Column:
    """Token ids of a text column as ``array<int>``, without special tokens; a null or empty text has none.

    ``ranks_path`` is read by the workers, so it must exist on every node.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = load_encoder(ranks_path)
        for texts in batches:
            yield _lists([encoder.encode(t.as_py() or "") for t in texts])

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, ranks_path: str) -> Column:
    """The bytes of a token id column, as ``binary``; null ids give no bytes."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = pa.array(load_encoder(ranks_path).vocabulary.tokens, pa.binary())
        for lists in batches:
            # Taking the tokens of all ids puts their bytes one after another; each text is a stretch of them.
            taken = pieces.take(lists.flatten())
            ends = np.frombuffer(taken.buffers()[1], "<i4")[: len(taken) + 1] if len(taken) else np.zeros(1, "<i4")
            cuts = ends[np.concatenate([[0], np.cumsum(lists.value_lengths().fill_null(0))])]
            data = taken.buffers()[2] if len(taken) else pa.py_buffer(b"")
            yield pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(cuts.astype("<i4").tobytes()), data])

    return F.arrow_udf(run, "binary")(ids)
