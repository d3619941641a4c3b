"""Conversations from trees of replies, as text for chat models.

A message may have several replies.  Every path from a first message to a last
reply is a possible conversation; the best-scored paths of a tree are
formatted.  Self-joins find the paths: each round joins the messages with
themselves and doubles the distance that a message sees towards its root, so a
tree of depth ``d`` takes ``log2(d)`` rounds.

Template: each turn is ``<|im_start|>role``, a line feed, the text,
``<|im_end|>`` and a line feed.  In roles and texts a backslash goes before
each backslash and before the bar of ``<|``; a line feed in a role becomes
a backslash and ``n``.  So no text can hold a control string, and
:func:`read_back` restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsdesk.session import materialize

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def unescape_role(role: Column) -> Column:
    line = F.regexp_replace(role, r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.regexp_replace(line, r"\\([^n])", "$1")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, leaf, message, depth)`` for each message on a chosen path.

    ``messages`` has ``tree``, ``message`` (unique in its tree), ``parent`` and
    ``score``.  A path's score is the sum over its messages, nulls as 0; ties go
    to the smaller leaf.  A message whose parent is missing starts a path.
    Messages on a cycle, or below one, have no first message and are left out.
    Messages whose ``tree`` is null form one tree.
    """
    messages = messages.withColumn("tree", F.struct("tree"))  # joins match a null inside a struct
    parents = messages.select("tree", F.col("message").alias("parent"), F.lit(True).alias("found"))
    nodes = (messages.join(parents, ["tree", "parent"], "left")
             .select("tree", "message", F.when(F.col("found"), F.col("parent")).alias("up"),
                     F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total")))
    levels = [materialize(nodes)]
    longest = levels[0].groupBy("tree").count().agg(F.max("count")).first()[0] or 0
    while 1 << (len(levels) - 1) < longest and not levels[-1].where("up is not null").isEmpty():
        now = levels[-1]
        above = now.select("tree", F.col("message").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"))
        # Messages that see their root already are only carried along.
        climbed = now.where("up is not null").join(above, ["tree", "up"], "left").select(
            "tree", "message", F.col("next").alias("up"), (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"))
        levels.append(materialize(climbed.union(now.where("up is null"))))
    answered = levels[0].where("up is not null").select("tree", F.col("up").alias("message")).distinct()
    leaves = levels[-1].where("up is null").join(answered, ["tree", "message"], "left_anti")
    order = Window.partitionBy("tree").orderBy(F.col("total").desc(), "message")
    path = (leaves.withColumn("place", F.row_number().over(order)).where(F.col("place") <= branches)
            .select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("above")))
    # Any distance to the root is a sum of different powers of two.
    for k, level in enumerate(levels):
        jump = level.where("up is not null").select("tree", "message", "up")
        further = path.join(jump, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"),
                                                              (F.col("above") + (1 << k)).alias("above"))
        path = materialize(path.union(further))
    return path.withColumn("tree", F.col("tree")["tree"])


def format_paths(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """``(tree, leaf, text, mask)``: one formatted conversation per chosen path.

    ``messages`` also has ``role`` and ``text``; nulls are empty.  ``mask`` holds
    the start and length, in code points, of each text that counts for the
    loss: those whose role is ``learn_from``.
    """
    turn = F.concat(F.lit(START), escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"),
                    escape(F.coalesce("text", F.lit(""))), F.lit(END + "\n"))
    paths = best_paths(messages, branches).withColumn("tree", F.struct("tree"))
    turns = (paths.join(messages.select(F.struct("tree").alias("tree"), "message", "role", "text"), ["tree", "message"])
             .select(F.col("tree")["tree"].alias("tree"), "leaf", F.struct((-F.col("above")).alias("place"), turn.alias("turn"),
                                              F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"),
                                              (F.length(escape_role(F.coalesce("role", F.lit("")))) + len(START) + 1).alias("head"))
                     .alias("part")))
    whole = turns.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list("part")).alias("parts"))
    span = "struct<start:long,length:long>"
    walked = F.aggregate(
        "parts", F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("mask")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["turn"])).alias("at"),
            F.when(p["learn"], F.array_append(done["mask"], F.struct(
                (done["at"] + p["head"]).alias("start"),
                (F.length(p["turn"]) - p["head"] - len(END) - 1).cast("long").alias("length"))))
            .otherwise(done["mask"]).alias("mask")))
    return whole.select("tree", "leaf", F.array_join(F.transform("parts", lambda p: p["turn"]), "").alias("text"),
                        walked["mask"].alias("mask"))


def read_back(text: Column) -> Column:
    """The turns, as structs of role and text, of a formatted conversation."""
    turns = F.slice(F.split(text, r"<\|im_start\|>"), 2, 1 << 30)
    return F.transform(turns, lambda t: F.struct(
        unescape_role(F.substring_index(t, "\n", 1)).alias("role"),
        unescape(F.substr(t, F.locate("\n", t) + 1, F.length(t) - F.locate("\n", t) - len(END) - 1)).alias("text")))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, text, mask)`` for rows ``(conv_id, turn, role, text)``.

    Each turn replies to the one before it.  Rows with the same turn number
    follow one another by role and text; none is dropped.  Turns without a
    ``conv_id`` form one conversation, whose ``conv_id`` is null.
    """
    order = Window.partitionBy("conv_id").orderBy(
        "turn", F.coalesce("role", F.lit("")), F.md5(F.coalesce("text", F.lit(""))))
    messages = materialize(conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("message"),
                                                "role", "text"))
    messages = messages.withColumns({"parent": F.col("message") - 1, "score": F.lit(0)})
    return format_paths(messages).select(F.col("tree").alias("conv_id"), "text", "mask")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations say, read back from their text and mask.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn;
    ``loss_chars`` and ``loss_sha256`` cover the texts under the mask.
    """
    turns = F.col("turns")
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("mask", lambda m: unescape(
        F.substr(F.col("text"), (m["start"] + 1).cast("int"), m["length"].cast("int")))), "")
    return (formatted.withColumn("turns", read_back(F.col("text"))).withColumn("learned", learned)
            .select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("text").cast("long").alias("formatted_chars")))
