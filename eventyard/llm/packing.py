"""Packing documents into training sequences of a fixed number of tokens.

Documents are dealt into groups, and each group is packed by best-fit decreasing. Dual feasible
functions give a lower bound of the sequences that any packing of a group needs. A group that meets
its bound is proven optimal and final; groups with a gap exchange their documents and are packed
again, for as long as that saves sequences.
"""

from __future__ import annotations

import functools
import itertools
import math
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.components import stored
from eventyard.llm.words import find_words
from eventyard.session import run_dir

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


class WordTokenizer:
    """Token ids of texts, for a tokenizer that drops white space and case and never joins letters with what
    follows them."""

    # Leading letters, and a rest that cannot change them: no ASCII character combines with a letter.
    _halves = re.compile(r"([^\W\d_]+)(?![^\W\d_])([\x00-\x7f].*)", re.DOTALL).fullmatch

    def __init__(self, path: str, keep: int = 400_000):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self._keep, self._words, self._parts = keep, {}, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers; words and parts of words seen lately are kept."""
        words = [find_words(t) for t in texts]
        wanted, cut = set().union(*words), {}
        if len(self._words) > self._keep:
            self._words = {w: self._words[w] for w in wanted if w in self._words}
        for word in wanted.difference(self._words):
            halves = self._halves(word)
            # One letter becomes a letter and a mark in lower case, and marks do join with what follows.
            parts = halves.groups() if halves and "\u0130" not in word else (word,)
            cut[word] = [p.lower() if p.isascii() else p for p in parts]
        wanted = set().union(*cut.values())
        if len(self._parts) > self._keep:
            self._parts = {p: self._parts[p] for p in wanted if p in self._parts}
        new = list(wanted.difference(self._parts))
        for part, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._parts[part] = array("I", found.ids).tobytes()
        for word, parts in cut.items():
            self._words[word] = b"".join([self._parts[p] for p in parts])
        return [b"".join(map(self._words.__getitem__, w)) for w in words]


@functools.cache
def load_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def token_pieces(text: Column, tokenizer_path: str, capacity: int = 2048, end_id: int = 0) -> Column:
    """The pieces of each text's token sequence, closed by ``end_id``; only longer ones are cut.

    An array of (piece, start, length, ids_crc32). A null or empty text is its end token alone.
    ``tokenizer_path`` is read by the workers.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = load_tokenizer(tokenizer_path)
        for texts in batches:
            counts, rows = [0], []
            for at in range(0, len(texts), 256):
                for ids in tokenizer.encode([t.as_py() or "" for t in texts[at : at + 256]]):
                    ids += end
                    cuts = range(0, len(ids), 4 * capacity)
                    rows += [(k, c // 4, min(capacity, (len(ids) - c) // 4), zlib.crc32(ids[c : c + 4 * capacity])) for k, c in enumerate(cuts)]
                    counts.append(len(rows))
            table = np.array(rows, "int64").reshape(-1, 4)
            fields = [pa.array(table[:, 0].astype("int32")), *(pa.array(table[:, k]) for k in (1, 2, 3))]
            pieces = pa.StructArray.from_arrays(fields, ["piece", "start", "length", "ids_crc32"])
            yield pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pieces)

    return F.arrow_udf(run, PIECES)(text)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound of the sequences that hold these lengths, by two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    bound = -(-int(count @ size) // capacity)
    for k in range(1, 21):  # rounds each length to a multiple of 1/k of a sequence
        scaled = np.where(size * (k + 1) % capacity == 0, size * k, size * (k + 1) // capacity * capacity)
        bound = max(bound, -(-int(count @ scaled) // (k * capacity)))
    tokens, above = count * size, np.cumsum(count[::-1])[::-1]
    total = np.concatenate([[0], np.cumsum(tokens)])
    for least in range(1, capacity // 2 + 1):  # lengths under it count nothing, those over its complement all
        top = capacity - least
        full = int(above[top + 1]) if top < capacity else 0
        bound = max(bound, full - (-int(total[top + 1] - total[least]) // capacity))
    return bound


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Sequence number and offset of each length, and how many sequences there are.

    The longest go first, each into the fullest sequence that has room.
    """
    sequence, offset = np.zeros(len(lengths), "int64"), np.zeros(len(lengths), "int64")
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = used = 0  # bit r of rooms: some sequence has room for exactly r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        if fits := rooms >> length:
            room = length + (fits & -fits).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at, used = capacity, used, used + 1
        sequence[i], offset[i] = at, capacity - room
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return sequence, offset, used


def pack(items: DataFrame, keys: list[str], length: str = "length", capacity: int = 2048, group_size: int = 50_000) -> DataFrame:
    """Place items into as few sequences of ``capacity`` tokens as it can.

    Returns ``keys``, ``length``, ``sequence_id`` (any unique numbers) and ``offset`` (gapless from 0).
    Lengths are 1 to ``capacity``; items of null length are left out. Repeated keys are items of their
    own. No items give no rows. ``group_size`` bounds what one task packs, not what is packed. Repacking
    ends with the first round that saves no sequence.
    """
    root = run_dir(items.sparkSession, "packing")
    items = items.select(*keys, F.col(length).cast("long").alias("length")).where("length is not null")
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    result = f"{kinds}, sequence_id long, offset long, sequences long, least long"

    def pack_group(group: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop(columns="group").sort_values([*keys, "length"], ignore_index=True)
        lengths = rows["length"].to_numpy()
        sequence, offset, used = best_fit_decreasing(lengths, capacity)
        return rows.assign(sequence_id=(int(group[0]) << 32) + sequence, offset=offset, sequences=used, least=least_sequences(lengths, capacity))

    def pack_all(rows: DataFrame, first: int, groups: int, salt: int) -> DataFrame:
        dealt = rows.withColumn("group", F.lit(first) + F.pmod(F.xxhash64(*keys, F.lit(salt)), F.lit(groups)))
        return dealt.groupBy("group").applyInPandas(pack_group, result)

    def sequences(rows: DataFrame) -> tuple[int, int, int]:
        """Groups, sequences and items of a packing."""
        groups = rows.groupBy(F.shiftright("sequence_id", 32)).agg(F.first("sequences").alias("n"), F.count("*").alias("items"))
        return tuple(int(x or 0) for x in groups.agg(F.count("*"), F.sum("n"), F.sum("items")).first())

    groups = max(1, math.ceil(items.count() / group_size))
    open_rows, first = stored(pack_all(items, 0, groups, 0), f"{root}/0"), groups
    done = open_rows.where("sequences <= least")
    open_rows = open_rows.where("sequences > least")
    for salt in itertools.count(1):
        groups, before, count = sequences(open_rows)
        if groups < 2:
            break
        groups = math.ceil(count / group_size)
        again = stored(pack_all(open_rows.select(*keys, "length"), first, groups, salt), f"{root}/{salt}")
        first += groups
        if sequences(again)[1] >= before:
            break
        done = done.unionByName(again.where("sequences <= least"))
        open_rows = again.where("sequences > least")
    return done.unionByName(open_rows).drop("sequences", "least")


def pack_texts(documents: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", capacity: int = 2048) -> DataFrame:
    """Tokenize documents, cut those longer than ``capacity`` and pack the pieces.

    Returns per piece: ``key``, piece, start, length, ids_crc32, sequence_id and offset. A null text is
    an empty one, which still takes its end token. Rows that repeat a key are packed one by one.
    """
    pieces = documents.select(F.col(key), F.explode(token_pieces(F.col(text), tokenizer_path, capacity)).alias("p")).select(key, "p.*")
    pieces = stored(pieces, run_dir(documents.sparkSession, "pieces"))
    return pack(pieces, [key, "piece", "start", "ids_crc32"], capacity=capacity).select(
        key, "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
