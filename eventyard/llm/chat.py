"""Conversations from reply trees, formatted for training.

Messages that answer each other form trees. Self-joins that double their reach each time list the
messages between every leaf and its root. A tree's paths are ranked by the score of their messages, and
each chosen path becomes one text, with marks around its turns and a mask of what a model learns to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventyard.llm.components import stored
from eventyard.session import run_dir

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Control strings of this and other chat templates: a first character and what follows it.
_CONTROL = r"\||/?s>|/?<SYS>>|</?SYS>>|/?INST\]"


def escape(text: Column) -> Column:
    """Break up control strings with a backslash after their first character; ``unescape`` undoes it."""
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={_CONTROL})", r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={_CONTROL})", "$1$2")


def reply_paths(messages: DataFrame, tree: str, id: str, parent: str, score: str, branches: int | None = None) -> DataFrame:
    """The messages on each path from a root to a leaf.

    Returns tree, leaf, branch (1 for the path with the highest mean score, ties to the smaller leaf),
    depth (0 at the root) and id. ``branches`` keeps that many paths of each tree. A message whose parent
    is null or missing is a root; ids are unique in their tree; null scores are 0.
    """
    root = run_dir(messages.sparkSession, "reply-paths")
    nodes = messages.select(F.col(tree).alias("tree"), F.col(id).alias("id"), F.col(parent).alias("parent"), F.coalesce(F.col(score).cast("double"), F.lit(0.0)).alias("score"))
    nodes = stored(nodes, f"{root}/nodes")
    same_tree = lambda a, b: F.col(f"{a}.tree").eqNullSafe(F.col(f"{b}.tree"))
    up = nodes.alias("n").join(nodes.alias("p"), same_tree("n", "p") & (F.col("n.parent") == F.col("p.id"))).select("n.tree", "n.id", F.col("p.id").alias("above"))
    answered = up.select("tree", F.col("above").alias("id")).distinct()
    leaves = nodes.alias("n").join(answered.alias("a"), same_tree("n", "a") & (F.col("n.id") == F.col("a.id")), "left_anti")
    paths = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("height"))
    reach, turn = 1, 0
    up, paths = stored(up, f"{root}/up-0"), stored(paths, f"{root}/paths-0")
    while not up.isEmpty():
        turn += 1
        on_link = same_tree("x", "u") & (F.col("x.id") == F.col("u.id"))
        higher = paths.alias("x").join(up.alias("u"), on_link).select("x.tree", "leaf", F.col("above").alias("id"), (F.col("height") + reach).alias("height"))
        paths = stored(paths.unionByName(higher), f"{root}/paths-{turn}")
        twice = up.alias("x").join(up.alias("u"), same_tree("x", "u") & (F.col("x.above") == F.col("u.id"))).select("x.tree", "x.id", "u.above")
        up, reach = stored(twice, f"{root}/up-{turn}"), reach * 2
    scored = paths.alias("x").join(nodes.alias("n"), same_tree("x", "n") & (F.col("x.id") == F.col("n.id"))).select("x.*", "score")
    summed = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("mean"), F.max("height").alias("top"))
    ranked = summed.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf")))
    if branches is not None:
        ranked = ranked.where(F.col("branch") <= branches)
    on_leaf = same_tree("x", "r") & (F.col("x.leaf") == F.col("r.leaf"))
    return paths.alias("x").join(ranked.alias("r"), on_leaf).select("x.tree", "x.leaf", "branch", (F.col("top") - F.col("height")).alias("depth"), "x.id")


def format_paths(paths: DataFrame, messages: DataFrame, tree: str, id: str, role: str = "role", text: str = "text", learns: str = "assistant") -> DataFrame:
    """One text for each path: columns tree, leaf, branch, formatted and mask.

    ``mask`` lists (start, length) in code points of the texts whose role is ``learns``. Null roles and
    texts are empty.
    """
    said = messages.select(F.col(tree).alias("tree"), F.col(id).alias("id"), *(escape(F.coalesce(F.col(c), F.lit(""))).alias(n) for c, n in ((role, "role"), (text, "text"))))
    same = F.col("p.tree").eqNullSafe(F.col("m.tree")) & (F.col("p.id") == F.col("m.id"))
    turns = paths.alias("p").join(said.alias("m"), same).select("p.*", "role", "text")
    turns = turns.groupBy("tree", "leaf", "branch").agg(F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    one = lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END), F.lit("\n"))
    around = len(TURN) + len(TEXT)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))

    def add(done: Column, t: Column) -> Column:
        begin, size = done["at"] + around + F.length(t["role"]), F.length(t["text"])
        mask = F.concat(done["mask"], F.array(F.struct(begin.alias("start"), size.alias("length"))))
        return F.struct((begin + size + len(END) + 1).alias("at"), F.when(t["role"] == learns, mask).otherwise(done["mask"]).alias("mask"))

    return turns.select("tree", "leaf", "branch", F.array_join(F.transform("turns", one), "").alias("formatted"), F.aggregate("turns", start, add, lambda done: done["mask"]).alias("mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    parts = F.slice(F.split(formatted, r"<\|turn\|>", -1), 2, 1 << 30)

    def turn(part: Column) -> Column:
        sides = F.split(F.substring_index(part, END, 1), r"<\|text\|>", -1)
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return F.transform(parts, turn)


def masked_text(formatted: Column, mask: Column) -> Column:
    """All text under the mask, unescaped, with nothing between."""
    return F.array_join(F.transform(mask, lambda m: unescape(F.substring(formatted, m["start"] + 1, m["length"]))), "")


def thread(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Reply trees from plain conversations: each row answers the one before it.

    Returns tree, id, parent, role and text. Rows that repeat a turn number follow each other by role, then text.
    """
    order = Window.partitionBy("tree").orderBy("turn", "role", "text")
    rows = turns.select(F.col(conversation).alias("tree"), F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))
    numbered = rows.withColumn("id", F.row_number().over(order))
    return numbered.select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text")


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and read them back.

    Returns per conversation: conv_id, n_turns, turns_sha256 (of role and text, each with a newline after
    it), loss_chars and loss_sha256 (the assistant's texts), formatted_chars and the formatted text.
    """
    messages = stored(thread(turns), f"{run_dir(turns.sparkSession, 'conversations')}/messages")
    paths = reply_paths(messages.withColumn("score", F.lit(0)), "tree", "id", "parent", "score", branches=1)
    texts = format_paths(paths, messages, "tree", "id")
    read = texts.select("tree", "formatted", read_turns(F.col("formatted")).alias("turns"), masked_text(F.col("formatted"), F.col("mask")).alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
