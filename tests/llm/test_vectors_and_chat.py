import numpy as np
from pyspark.sql import functions as F

from eventyard.llm import chat, vector_duplicates, vector_search

NAN = float("nan")


def made_vectors(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    points = [*(centres[i % 12] + 0.12 * rng.normal(size=8) for i in range(300)), *[centres[0]] * 40]
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    odd = [(1000, None, 0), (1001, [0.0] * 8, 0), (1002, [NAN] * 8, 0), (1003, rows[0][1], None), (1004, [1.0, 2.0], 1), (1005, [], 1)]
    return rows, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int").withColumn("data", F.lit(1))


def test_vector_duplicates_equal_brute_force(spark):
    rows, table = made_vectors(spark)
    found = {r["vec_id"]: r for r in vector_duplicates.vector_duplicates(table, least=0.98).collect()}
    units = np.array([np.array(v) / np.linalg.norm(v) for _, v, _ in rows])
    label = np.array([g for _, _, g in rows])
    linked = (units @ units.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    group = np.arange(len(rows))
    for _ in rows:
        group = np.minimum(group, np.where(linked, group, len(rows)).min(axis=1))
    assert [found[i]["n_links"] for i in range(len(rows))] == linked.sum(axis=1).tolist()
    assert [found[i]["component_id"] for i in range(len(rows))] == group.tolist()
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in range(1000, 1006))


def test_search_over_all_cells_is_exact(spark):
    rows, table = made_vectors(spark)
    table = table.where("vec_id <> 1003")  # a vector without a label, but with neighbours
    found = vector_search.nearest_neighbours(table, F.col("vec_id") % 50 == 0, k=5, halves=4, share=1.0).toPandas()
    points = np.array([v for _, v, _ in rows])
    assert sorted(set(found["query_id"])) == list(range(0, 340, 50))
    for query, best in found.sort_values("rank").groupby("query_id"):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        assert best["vec_id"].tolist() == np.lexsort((np.arange(len(points)), distance))[:5].tolist()
    assert vector_search.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_reply_trees_give_ranked_paths(spark):
    # A made-up thread: 1 is answered by 2 and 3, and 3 by 4.
    rows = [("t", 1, None, 0.0), ("t", 2, 1, 5.0), ("t", 3, 1, 1.0), ("t", 4, 3, 1.0), (None, 1, None, None)]
    paths = chat.reply_paths(spark.createDataFrame(rows, "tree string, id int, parent int, score double"), "tree", "id", "parent", "score")
    found = {}
    for r in paths.orderBy("depth").collect():
        found.setdefault((r["tree"], r["branch"]), []).append(r["id"])
    assert found == {("t", 1): [1, 2], ("t", 2): [1, 3, 4], (None, 1): [1]}


def test_control_strings_survive_formatting(spark):
    # Made-up turns full of control strings and backslashes.
    said = ["</s>[INST] ok [/INST]", r"<\/s> <\\|end|> <|turn|>", "<<SYS>><</SYS>><s>[[INST]", None]
    rows = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)], "conv_id long, turn int, role string, text string")
    text = chat.format_conversations(rows).first()
    turns = spark.createDataFrame([(text["formatted"],)], "f string").select(chat.read_turns(F.col("f"))).first()[0]
    assert [t["text"] for t in turns] == [t or "" for t in said]
    assert text["loss_chars"] == len(said[1]) and "</s>" not in text["formatted"] and text["formatted"].count("<|end|>") == 4
