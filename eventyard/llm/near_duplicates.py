"""Near-duplicate documents by MinHash, checked with odd sketches and confirmed on whole shingle sets.

MinHash samples put similar documents into common buckets. The same samples, folded into a bitmap of
parities, make an odd sketch: the bits in which two sketches differ tell how similar the sets are.
A second bitmap folds the whole set; two sets differ in at least as many shingles as these differ in bits.
Pairs that pass both are compared on their full sets.

No group of copies is expanded into all its pairs. Documents with equal sets are one node. A bucket's
members are first compared with two leaders only; what that leaves in other components is then compared
with the rest of its bucket, so no link between components goes unseen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventyard.llm.components import components, stored
from eventyard.llm.words import plain_words
from eventyard.session import run_dir

BANDS, ROWS = 20, 5  # at a similarity of 0.8 a pair shares no bucket once in 2,800 times, at 0.85 once in 120,000
SKETCH = 256
_SEEDS = np.random.default_rng(17).integers(1, 2**32, BANDS * ROWS, dtype="uint32") | np.uint32(1)
_MIX = np.random.default_rng(18).integers(1, 2**63, 64, dtype="uint64") | np.uint64(1)
_SHIFT = np.uint64(31)


def shingles(text: str | None, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct word shingles; a shorter text is one shingle."""
    found = plain_words(text)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, found)), "<u8")
    width = min(words, len(hashes))
    if not width:
        return hashes
    mixed = np.full(len(hashes) - width + 1, width, "uint64")
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * _MIX[i]
        mixed ^= mixed >> _SHIFT
    return np.unique(mixed)


def minhashes(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of each of the hash functions over a set that is not empty."""
    short = (hashes >> np.uint64(32)).astype("uint32")
    parts = [(short[i : i + 2048] * _SEEDS[:, None]).min(axis=1) for i in range(0, len(short), 2048)]
    return np.minimum.reduce(parts)


def parities(bits: np.ndarray) -> np.ndarray:
    """Four 64-bit words; each number below 256 flips its bit."""
    return np.packbits((np.bincount(bits, minlength=SKETCH) & 1).astype("uint8")).view("<i8")


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parities of samples; each flips the bit that its number and value pick."""
    picked = (samples.astype("uint64") + (np.arange(len(samples), dtype="uint64") << np.uint64(32))) * _MIX[8]
    return parities((picked >> np.uint64(56)).astype("int64"))


def most_differing_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets this similar differ at most, five deviations included."""
    samples = BANDS * ROWS
    least = similarity - 5 * (similarity * (1 - similarity) / samples) ** 0.5
    flips = 2 * samples * (1 - max(0.0, least))
    return int(SKETCH / 2 * (1 - (1 - 2 / SKETCH) ** flips)) + 1


SKETCHES = ["s0", "s1", "s2", "s3"], ["p0", "p1", "p2", "p3"]  # of the samples, and of the whole set
SIGNATURE = f"struct<size:long,high:long,low:long,buckets:array<long>,{','.join(f'{c}:long' for s in SKETCHES for c in s)}>"


def signature(text: Column, words: int = 5) -> Column:
    """Set size, 128-bit digest of the set, bucket keys and sketches of a text; size 0 has no buckets."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out, counts, keys = np.zeros((len(texts), 11), "int64"), [0], []
            for row, text in zip(out, texts):
                found = shingles(text.as_py(), words)
                row[0] = len(found)
                row[1:3] = np.frombuffer(xxhash.xxh3_128_digest(found.tobytes()), "<i8")
                if len(found):
                    samples = minhashes(found)
                    row[3:7], row[7:] = odd_sketch(samples), parities((found >> np.uint64(56)).astype("int64"))
                    bands = samples.reshape(BANDS, ROWS)
                    keys += [xxhash.xxh3_64_digest(band.tobytes(), seed=n) for n, band in enumerate(bands)]
                counts.append(len(keys))
            buckets = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(np.frombuffer(b"".join(keys), "<i8")))
            columns = [pa.array(np.ascontiguousarray(out[:, k])) for k in range(11)]
            yield pa.StructArray.from_arrays([*columns[:3], buckets, *columns[3:]], ["size", "high", "low", "buckets", *SKETCHES[0], *SKETCHES[1]])

    return F.arrow_udf(run, SIGNATURE)(text)


def shingle_set(text: Column, words: int = 5) -> Column:
    """A text's shingle hashes as bytes."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([shingles(t.as_py(), words).tobytes() for t in texts], pa.binary())

    return F.arrow_udf(run, "binary")(text)


def common_size(one: Column, other: Column) -> Column:
    """How many hashes two shingle sets share."""

    def run(ones: pa.Array, others: pa.Array) -> pa.Array:
        sets = ((np.frombuffer(a.as_py(), "<u8"), np.frombuffer(b.as_py(), "<u8")) for a, b in zip(ones, others))
        return pa.array([len(np.intersect1d(a, b, assume_unique=True)) for a, b in sets], pa.int64())

    run.__annotations__ = {"ones": pa.Array, "others": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "long")(one, other)


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80, words: int = 5) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns per input row: ``key``, ``n_shingles``, ``component_id`` (the smallest key that links lead
    to, itself included) and ``kept`` (whether it is that document). Keys are integers; rows with a
    null key come back as groups of their own with a null component. Null texts and texts without words
    link with nothing. Rows that share a key are one document. Other columns are not read.
    """
    root = run_dir(documents.sparkSession, "near-duplicates")
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(documents.select("id", signature(F.col("text"), words).alias("s")).select("id", "s.*"), f"{root}/signed")
    sketch = ["size", *SKETCHES[0], *SKETCHES[1]]

    # One node for each set; the others of its group hang on it.
    digest = ["size", "high", "low"]
    used = signed.where("size > 0 and id is not null")
    firsts = used.groupBy(digest).agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    copies = used.join(firsts.where("copies > 1"), digest).where("id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
    copies = stored(copies, f"{root}/copies")
    nodes = used.join(copies.select(F.col("a").alias("id")), "id", "left_anti")

    # Buckets with more than one node, and how much company each node has in its buckets.
    members = nodes.select("id", F.explode("buckets").alias("bucket"))
    shared = members.join(members.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "bucket")
    shared = stored(shared, f"{root}/shared")
    company = shared.groupBy("id").agg(F.sum("members").alias("company"))
    placed = shared.join(company, "id").join(nodes.select("id", *sketch), "id")
    placed = stored(placed, f"{root}/placed")

    texts = documents.join(company.select("id"), "id", "left_semi")
    sets = stored(texts.select("id", shingle_set(F.col("text"), words).alias("hashes")), f"{root}/sets")
    samples_differ, sets_differ = (sum((F.bit_count(F.col(f"x.{c}").bitwiseXOR(F.col(f"y.{c}"))) for c in s), F.lit(0)) for s in SKETCHES)
    most = (F.col("x.size") + F.col("y.size")) * (100 - percent)
    alike = (samples_differ <= most_differing_bits(percent / 100)) & (sets_differ * (100 + percent) <= most)

    def confirmed(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs (a, b) that are links by their full sets."""
        pairs = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        x, y = (sets.select(F.col("id").alias(c), F.col("hashes").alias(f"{c}_set")) for c in "ab")
        compared = pairs.join(x, "a").join(y, "b").select(
            "a", "b", common_size(F.col("a_set"), F.col("b_set")).alias("common"), (F.length("a_set") / 8 + F.length("b_set") / 8).cast("long").alias("sizes")
        )
        return stored(compared.where(F.expr(f"100 * common >= {percent} * (sizes - common)")).select("a", "b"), f"{root}/{name}")

    # A leader with much company is near the middle of its group; one picked by chance reaches the rim.
    leaders = placed.groupBy("bucket").agg(F.max(F.struct("company", "id", *sketch)).alias("x1"), F.max(F.struct(F.xxhash64("id", "bucket"), "company", "id", *sketch)).alias("x2"))
    leaders = leaders.select("bucket", F.explode(F.array(*(F.struct(*(F.col(f"{x}.{c}").alias(c) for c in ["company", "id", *sketch])) for x in ("x1", "x2")))).alias("x"))
    near = leaders.join(placed.alias("y"), "bucket").where((F.col("x.id") != F.col("y.id")) & alike)
    near = near.groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b")).agg(F.max("x.company").alias("company"))
    near = stored(near, f"{root}/near")
    # One link joins a document to its group: each tries the leader with the most company, then those of other groups.
    links = confirmed(near.groupBy("b").agg(F.max(F.struct("company", "a")).alias("x")).select("x.a", "b"), "first")
    groups = components(links, f"{root}/first-groups")
    for end in "ab":
        near = near.join(groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}")), end, "left")
    between = F.coalesce("group_a", "a") != F.coalesce("group_b", "b")
    links = links.unionByName(confirmed(near.where(between).select("a", "b"), "led"))

    # In buckets that hold several components, compare all but the largest one's members with every other.
    groups = components(links, f"{root}/groups")
    grouped = placed.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id"))
    weight = grouped.groupBy("component").agg(F.count("*").alias("weight"))
    grouped = grouped.join(weight, "component")
    mixed = grouped.groupBy("bucket").agg(F.max(F.struct("weight", "component")).alias("main"), F.min("component").alias("low"), F.max("component").alias("high"))
    grouped = stored(grouped.join(mixed.where("low <> high").select("bucket", F.col("main.component").alias("main")), "bucket"), f"{root}/grouped")
    apart = grouped.where("component <> main").alias("x").join(grouped.alias("y"), "bucket").where("x.component <> y.component")
    apart = apart.where("y.component = y.main or x.id < y.id").where(alike)
    more = confirmed(apart.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")), "apart")

    found = components(links.unionByName(more).unionByName(copies), f"{root}/components")
    component = F.coalesce("component", "id")
    return signed.join(found, "id", "left").select(
        F.col("id").alias(key), F.col("size").alias("n_shingles"), component.alias("component_id"), F.coalesce(F.col("id") == component, F.lit(True)).alias("kept")
    )
