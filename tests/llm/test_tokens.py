import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventyard.llm import byte_bpe, packing

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
texts = st.lists(st.sampled_from(["a", "the", " the", " ", "  ", "\n", "\x1c", "\x85", "é", "é", "İ", "漢", "'ll", "'", "!!", "12", "Thing"]), max_size=20).map("".join)


@pytest.fixture(scope="module")
def encoder():
    return byte_bpe.load_encoder(RANKS)


@pytest.fixture(scope="module")
def library(encoder):
    return tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary.ranks, special_tokens={})


@settings(deadline=None, max_examples=300)
@given(text=texts)
def test_encoding_equals_the_library(encoder, library, text):
    ids = np.frombuffer(encoder.encode(text), "<i4").tolist()
    assert ids == library.encode_ordinary(text)
    assert encoder.decode(ids) == text.encode()


@settings(deadline=None, max_examples=100)
@given(data=st.binary(max_size=60), new=st.binary(max_size=6), at=st.tuples(st.integers(0, 60), st.integers(0, 60)))
def test_an_edit_equals_a_new_table(encoder, data, new, at):
    start, stop = sorted(min(i, len(data)) for i in at)
    table = byte_bpe.PrefixTable(encoder.vocabulary, data)
    table.edit(start, stop, new)
    assert table.last == byte_bpe.PrefixTable(encoder.vocabulary, data[:start] + new + data[stop:]).last


def test_an_edit_in_a_long_string_stays_local(encoder):
    table = byte_bpe.PrefixTable(encoder.vocabulary, b"the thing is " * 500)
    assert table.edit(10, 11, b"x") < 600


def test_columns_take_null_and_empty_texts(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "the thing")], "id int, text string")
    ids = rows.select("id", byte_bpe.encode(F.col("text"), RANKS).alias("ids"))
    found = {r["id"]: (r["ids"], bytes(r["back"])) for r in ids.select("*", byte_bpe.decode(F.col("ids"), RANKS).alias("back")).collect()}
    assert found[1] == found[2] == ([], b"") and found[3][1] == b"the thing"


@settings(deadline=None, max_examples=200)
@given(some=st.lists(texts, max_size=5))
def test_word_tokenizer_equals_the_library(some):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(WORDS)
    whole.encode_special_tokens = True
    found = packing.load_tokenizer(WORDS).encode(some)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [whole.encode(t, add_special_tokens=False).ids for t in some]


@given(lengths=st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_packs_within_its_bound(lengths):
    lengths = np.array(lengths, "int64")
    sequence, offset, used = packing.best_fit_decreasing(lengths, 20)
    assert packing.least_sequences(lengths, 20) <= used
    filled = np.zeros(used, "int64")
    for i in np.lexsort((offset, sequence)):
        assert offset[i] == filled[sequence[i]]
        filled[sequence[i]] += lengths[i]
    assert (filled <= 20).all()


def test_bound_counts_items_that_cannot_share():
    assert packing.least_sequences(np.array([11] * 7), 20) == 7
    assert packing.least_sequences(np.array([7] * 4), 20) == 2


def test_groups_with_gaps_exchange_items(spark):
    items = spark.range(400).select("id", (F.col("id") % 9 + 4).alias("length"))
    packed = packing.pack(items, ["id"], capacity=20, group_size=40).toPandas()
    assert len(packed) == 400 and packed.groupby("sequence_id")["length"].sum().max() <= 20


def test_groups_larger_than_their_size_share_no_sequence(spark):
    # Open groups of these lengths hold more than 30 items on average, and some close in each round.
    lengths = random.Random(4).choices(range(3, 13), k=300)
    items = spark.createDataFrame(list(enumerate(lengths)), "id long, length long")
    packed = packing.pack(items, ["id"], capacity=20, group_size=30).toPandas()
    assert sorted(packed["length"]) == sorted(lengths)
    assert packed.groupby("sequence_id")["length"].sum().max() <= 20
    assert not packed.duplicated(["sequence_id", "offset"]).any()


def test_pieces_of_long_null_and_repeated_documents(spark):
    rows = spark.createDataFrame([(1, None, 0), (2, "a " * 25, 1), (2, "a " * 25, 1)], "doc_id long, text string, piece int")
    packed = packing.pack_texts(rows, WORDS, capacity=10).toPandas()
    assert packed.groupby("doc_id")["length"].sum().to_dict() == {1: 1, 2: 52}
    alone = packed[packed["doc_id"] == 1].iloc[0]
    assert alone["ids_crc32"] == zlib.crc32(bytes(4))
    assert packing.pack_texts(rows.limit(0), WORDS).count() == 0
