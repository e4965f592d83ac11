"""Toxicity, language model, near-duplicates, repeated lines and secrets on small made-up texts."""

import os
import random
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventyard.llm import jobs, language_model, line_dedup, near_duplicates, secret_scan, toxicity

PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def some_words(count, seed):
    # Invented words.
    return [random.Random(f"{seed}-{i}").choice("bdfklmnprst") + random.Random(f"{i}-{seed}").choice("aeiou") + str(i % 7) for i in range(count)]


def test_toxicity_learns_sentences_from_document_labels(spark):
    clean = [(i, "The day is fine. We walk home. " * 3, 0) for i in range(60)]
    toxic = [(100 + i, "The day is fine. You grumblefoot. We walk home.", 1) for i in range(30)]  # an invented insult
    rows = spark.createDataFrame(clean + toxic, "doc_id long, text string, toxic int")
    model = toxicity.train(rows.select("doc_id", "text"), rows.select("doc_id", "toxic"))
    new = spark.createDataFrame([("Hello. You grumblefoot.",), ("We walk home.",), ("",), (None,)], "text string")
    found = new.select("text", toxicity.score(spark, F.col("text"), model).alias("score"), toxicity.offending_sentences(spark, F.col("text"), model).alias("bad")).collect()
    assert found[0]["score"] > 0.7 > 0.3 > found[1]["score"]
    assert found[0]["bad"] == ["You grumblefoot"] and found[1]["bad"] == []
    assert found[2]["score"] == found[3]["score"] == 0


def test_toxicity_without_labels_scores_near_zero(spark):
    rows = spark.createDataFrame([(1, "a text")], "doc_id long, text string")
    model = toxicity.train(rows, spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int"))
    assert rows.select(toxicity.score(spark, F.col("text"), model)).first()[0] < 0.1


def test_held_out_labels_change_no_score(spark, tmp_path):
    texts = [(i, "You grumblefoot." if i % 3 == 0 else "We walk home.") for i in range(120)]  # an invented insult
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    held_out, found = {i for i in range(120) if zlib.crc32(str(i).encode()) % 3 == 1}, []
    for turn, flip in enumerate((False, True)):
        labels = [(i, int((i % 3 == 0) or (flip and i in held_out))) for i in range(120)]
        (tmp_path / str(turn)).mkdir()
        (tmp_path / str(turn) / "documents.parquet").symlink_to(tmp_path / "documents.parquet")
        spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/{turn}/labels.parquet")
        found.append({r["doc_id"]: r["score"] for r in jobs.score_toxicity(spark, f"{tmp_path}/{turn}").collect()})
    assert found[0] == pytest.approx(found[1], abs=1e-6)


def test_lattice_sums_over_all_ways_to_cut_a_word():
    pieces = language_model.load_pieces(PIECES)
    weights = pieces.first_weights

    def total(text):
        if not text:
            return 1.0
        return sum(float(pow(2.718281828459045, weights[n])) * total(text[len(p) :]) for k in range(1, len(text) + 1) if (n := pieces.numbers.get(p := text[:k])) is not None)

    found = language_model.lattice(pieces, weights, ["▁thing"])[0] - weights[pieces.stop]
    assert pow(2.718281828459045, found) == pytest.approx(total("▁thing"))


def test_language_model_counts_known_and_rare_words(spark):
    rows = spark.createDataFrame([(1, "The cat"), (2, "the dog"), (3, "the newt the"), (4, None)], "doc_id long, text string")
    for frequent in (1, 100):  # most words in the join, or all in the table
        found = language_model.score_texts(rows, F.col("doc_id") <= 2, PIECES, frequent=frequent)
        found = {r["doc_id"]: r for r in found.collect()}
        assert [(found[i]["n_tokens"], found[i]["n_known"]) for i in (1, 2, 3, 4)] == [(3, 3), (3, 3), (4, 3), (1, 1)]
        assert found[1]["train_tokens"] == 6 and found[3]["score"] < found[1]["score"] < 0


def test_long_new_words_cost_by_their_length(spark):
    rows = spark.createDataFrame([(1, "the cat"), (2, "qz7" * 400), (3, "qz7" * 800)], "doc_id long, text string")
    for frequent in (1, 100):
        found = {r["doc_id"]: r["score"] for r in language_model.score_texts(rows, F.col("doc_id") == 1, PIECES, frequent=frequent).collect()}
        assert found[2] < -1000 and found[3] == pytest.approx(2 * found[2], rel=0.01)


def test_scores_stay_with_their_texts_when_files_are_split_anew(spark, tmp_path):
    rows = spark.range(60).select(F.col("id").alias("doc_id"), F.expr("repeat('word ', int(id))").alias("text"))
    rows.repartition(12).write.parquet(f"{tmp_path}/texts")
    scored = language_model.score_texts(spark.read.parquet(f"{tmp_path}/texts"), F.lit(True), PIECES)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        found = {r["doc_id"]: r["n_tokens"] for r in scored.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == {i: i + 1 for i in range(60)}


def test_near_duplicates_equal_brute_force(spark):
    rng, texts = random.Random(3), []
    for group in range(6):
        base = some_words(120, group)
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(120)] = f"x{rng.random()}"
            texts.append(" ".join(copy))
    texts += [texts[0]] * 20 + ["", None, "two words", "Two  words"]
    rows = spark.createDataFrame(list(enumerate(texts)) + [(None, texts[0])], "doc_id long, text string").withColumn("id", F.lit("x"))
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(rows, percent=85).collect()}
    sets = [set(near_duplicates.shingles(t).tolist()) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert [found[i]["component_id"] for i in range(len(texts))] == group
    assert found[None]["component_id"] is None and found[None]["kept"]


def test_rows_delivered_twice_leave_one(spark):
    one, two = (" ".join(some_words(30, seed)) for seed in (1, 2))
    rows = [(1, one), (1, one), (2, two), (3, two), (4, ""), (None, "a"), (None, "a")]
    left = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert Counter(map(tuple, left.collect())) == Counter([(1, one), (2, two), (4, ""), (None, "a"), (None, "a")])


def test_repeated_lines_go_after_the_first(spark):
    line, near = " ".join(some_words(12, 1)), " ".join([*some_words(12, 1)[:11], "else"])
    rows = [(1, f"start\n{line}"), (2, f"{near}\nstart"), (3, f"{line}\n{' '.join(some_words(12, 2))}"), (4, None), (5, ""), (None, line)]
    rows = spark.createDataFrame(rows, "doc_id long, text string").withColumn("key", F.lit(1)).withColumn("line", F.lit(2))
    found = {r["doc_id"]: (r["text"], r["n_removed"]) for r in line_dedup.remove_repeated_lines(rows).collect()}
    assert found == {1: (f"start\n{line}", 0), 2: ("", 2), 3: (" ".join(some_words(12, 2)), 1), 4: (None, 0), 5: ("", 0), None: (line, 0)}
    assert line_dedup.remove_repeated_lines(rows.limit(0)).count() == 0


def variants(words, changes, seed):
    """Copies of a text with a few words replaced, made up for the test."""
    rng, out = random.Random(seed), []
    for n, count in enumerate(changes):
        copy = list(words)
        for at in rng.sample(range(len(copy)), count):
            copy[at] = f"new{n}x{at}"
        out.append(" ".join(copy))
    return out


def share(a, b):
    return len(a & b) / len(a | b)


def test_lines_of_a_large_group_equal_brute_force(spark):
    lines = variants([f"w{i}" for i in range(20)], [1 + i % 4 for i in range(120)], 3)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    sets = [set(line.split()) for line in lines]
    expected = {i for i in range(len(sets)) if any(share(sets[i], sets[j]) >= 0.8 for j in range(i))}
    assert 0 < len(expected) < len(lines) - 1
    assert {r["doc_id"] for r in found.where("n_removed > 0").collect()} == expected


def test_documents_of_a_large_group_equal_brute_force(spark):
    texts = variants([f"w{i}" for i in range(150)], [i % 4 for i in range(100)], 4)
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), percent=85)
    sets = [{tuple(t.split()[i : i + 5]) for i in range(146)} for t in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if share(sets[i], sets[j]) >= 0.85 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == dict(enumerate(group))


def test_secrets_of_both_kinds(spark):
    rng = random.Random(1)
    # Random strings made up for this test; none is a real credential.
    secret = lambda n: "".join(rng.choices(secret_scan.ALPHABET[:62], k=n))
    samples = [(secret(32), True) for _ in range(200)] + [(f"some_ordinary_name_{w}_of_a_thing", False) for w in some_words(200, 5)]
    model = secret_scan.train(spark.createDataFrame(samples, "value string, random boolean"))
    new, key = secret(40), "AKIA" + "Q7" * 10
    texts = [f"é use {new} here", f'token = "{new}" and {key}', "another_ordinary_name_of_a_thing", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("kind", F.lit(0))
    found = secret_scan.find_secrets(rows, model)
    spans = {r["doc_id"]: r["s"] for r in found.select("doc_id", secret_scan.span_text(F.col("spans")).alias("s")).collect()}
    assert spans[0] == "random:6:46" and spans[1] == f"assign:0:49,access:55:{55 + len(key)}"
    assert spans[2] == spans[3] == spans[4] == ""
    clean = {r[0]: r[1] for r in found.select("doc_id", secret_scan.redact(F.col("text"), F.col("spans"))).collect()}
    assert clean[0] == "é use [secret] here" and clean[2] == texts[2] and clean[4] is None


def test_keys_are_found_by_what_their_own_texts_teach(spark, tmp_path):
    rng = random.Random(2)
    # Words and keys made up for this test; none is a real credential.
    word = lambda: "".join(rng.choice("bdfklmnprst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4)))
    texts = [" ".join(word() for _ in range(40)) for _ in range(100)]
    keys = ["".join(rng.choices(secret_scan.ALPHABET[:62], k=n)) for n in (24, 32, 40, 64)]
    plain = ["-" * 60, "_".join(word() for _ in range(9)), "/".join(word() for _ in range(9))]
    known = "".join(rng.choices("0123456789abcdef", k=40))
    texts += [f"use {k} here" for k in keys for _ in range(5)] + [f"see {p} here" for p in plain] + [f"{known} {i}" for i in range(20)]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r["spans"] for r in jobs.scan_secrets(spark, str(tmp_path)).collect()}
    expected = [""] * 100 + [f"random:4:{4 + len(k)}" for k in keys for _ in range(5)] + [""] * 3 + ["hex:0:40"] * 20
    assert [found[i] for i in range(len(texts))] == expected


def test_short_lines_equal_brute_force(spark):
    rng = random.Random(7)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(150)] + ["", " ", "一行没有空格的文字", "一行没有空格的文字"]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    sets = [set(line.split()) for line in lines]
    expected = {i for i in range(len(sets)) if sets[i] and any(share(sets[i], sets[j]) >= 0.8 for j in range(i) if sets[j])}
    assert any(len(sets[i]) < 5 for i in expected)
    assert {r["doc_id"] for r in found.where("n_removed > 0").collect()} == expected


def test_large_unlike_lines_are_told_apart_by_their_parities(spark):
    """Parities drop pairs of long lines before their words are compared, but never a similar pair."""
    sets = spark.range(200).select("id", F.expr("transform(sequence(1, 150), i -> xxhash64(id, i))").alias("words"))
    changed = F.expr("concat(slice(words, 1, 135), transform(sequence(1, 15), i -> xxhash64(id, -i)))")  # 135 of 165 are shared
    pairs = sets.withColumn("similar", changed).withColumn("unlike", F.expr("transform(words, w -> xxhash64(w))"))

    def differing(other):
        both = F.arrays_zip(line_dedup.fine_parities(F.col("words")).alias("a"), line_dedup.fine_parities(F.col(other)).alias("b"))
        return F.aggregate(both, F.lit(0), lambda n, x: n + F.bit_count(x["a"].bitwiseXOR(x["b"])))

    most = line_dedup.most_different(F.lit(300), 80)
    got = pairs.select((differing("similar") <= most).alias("similar"), (differing("unlike") <= most).alias("unlike")).distinct().collect()
    assert [tuple(r) for r in got] == [(True, False)]
