"""Format the best branches of reply trees as chat training texts, and read such texts back.

All of it runs as DataFrame operations. A tree's branches are followed from every
message to its root by joins that double the distance with each round, so a chain
of a thousand replies takes ten rounds. Each branch is ranked by the mean score of
its messages, and the messages of the chosen ones are collected the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.storage import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
LOSS_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text in which no control string can occur: every "<|" gets a backslash inside, one more than it had."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _follow(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """(node, total, steps) of the way from each message to its root, and for k = 0, 1, ... (node, up) with the ancestor 2**k replies up."""
    known = messages.select(F.col("node").alias("up"))
    jumps = materialize(
        messages.select("node", "parent", "score").join(known, F.col("parent") == F.col("up"), "left")
        .select("node", "up", F.col("score").alias("total"), F.lit(1).cast("long").alias("steps")), "replies")
    tables = [jumps]
    # The distance doubles each round; after as many rounds as the count has bits, only cycles lead further.
    for _ in range(jumps.count().bit_length()):
        if jumps.where("up is not null").isEmpty():
            break
        above = jumps.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("steps").alias("further"))
        # Messages that have reached their root are carried over, not joined again.
        jumps = materialize(jumps.where("up is not null").join(above, "up").select(
            "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("steps") + F.col("further")).alias("steps")).unionByName(
                jumps.where("up is null").select("node", F.lit(None).cast(jumps.schema["up"].dataType).alias("up"), "total", "steps")), "replies")
        tables.append(jumps)
    return jumps.where("up is null").select("node", "total", "steps"), tables


def format_branches(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best branches of each reply tree as texts: tree_id, leaf_id, formatted and loss_spans.

    ``messages`` has tree_id, message_id, parent_id, role, text and score. A branch
    runs from a message without replies to one without a known parent; each tree's
    ``branches`` with the highest mean score are formatted, ties going to the
    smaller leaf_id. ``loss_spans`` are the character ranges [start, end) of the
    assistant's texts in ``formatted``.

    NULL roles and texts are empty, NULL scores are zero, and a NULL tree_id is a
    tree of its own. Rows that repeat a message_id in a tree count once (the least).
    Messages that reply to each other in a circle have no root and are left out.
    Other columns are ignored.
    """
    empty, node = F.lit(""), F.struct(F.col("tree_id").alias("tree"), F.col("message_id").alias("message"))
    told = materialize(messages.groupBy(node.alias("node")).agg(F.min(F.struct(
        F.when(F.col("parent_id").isNotNull(), F.struct(F.col("tree_id").alias("tree"), F.col("parent_id").alias("message"))).alias("parent"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))).alias("own")).select("node", "own.*"), "messages")
    totals, tables = _follow(told)
    leaves = totals.join(tables[0].select(F.col("up").alias("node")), "node", "left_anti")
    best = Window.partitionBy("node.tree").orderBy((F.col("total") / F.col("steps")).desc(), "node.message")
    paths = (leaves.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches)
             .select(F.col("node").alias("leaf"), "node", (F.col("steps") - 1).alias("position")))
    for k, table in enumerate(tables[:-1]):
        paths = materialize(paths.unionByName(paths.join(table.where("up is not null"), "node").select(
            "leaf", F.col("up").alias("node"), (F.col("position") - (1 << k)).alias("position"))), "branches")

    head = F.concat(F.lit(TURN_START), F.url_encode("role"), F.lit("\n"))
    turns = paths.join(told, "node").select("leaf", "position", "role", head.alias("head"), escape(F.col("text")).alias("body"))
    size = F.length("head") + F.length("body") + len(TURN_END)
    before = Window.partitionBy("leaf").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    turn = F.struct("position", F.concat("head", "body", F.lit(TURN_END)).alias("text"), start.alias("start"),
                    (start + F.length("body")).alias("end"), (F.col("role") == LOSS_ROLE).alias("learned"))
    ordered = turns.select("leaf", turn.alias("turn")).groupBy("leaf").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select(
        F.col("leaf.tree").alias("tree_id"), F.col("leaf.message").alias("leaf_id"), F.array_join("turns.text", "").alias("formatted"),
        F.transform(F.filter("turns", lambda x: x["learned"]), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"))).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    def turn(x: Column) -> Column:
        role = F.substring_index(x, "\n", 1)
        body = F.substring(x, F.length(role) + 2, F.length(x) - F.length(role) - 1 - len(TURN_END))
        return F.struct(F.url_decode(role).alias("role"), unescape(body).alias("text"))

    parts = F.split(formatted, TURN_START.replace("|", r"\|"))
    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def format_conversations(rows: DataFrame) -> DataFrame:
    """conv_id, formatted and loss_spans of linear conversations (conv_id, turn, role, text).

    Each turn replies to the one before. Turns with equal numbers follow each other
    by role and text, those without a number come last, and repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    numbered = rows.select("conv_id", "role", "text", F.row_number().over(order).alias("number"))
    messages = numbered.select(
        F.col("conv_id").alias("tree_id"), F.col("number").alias("message_id"), F.when(F.col("number") > 1, F.col("number") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))
    return format_branches(messages).select(F.col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def check_conversations(rows: DataFrame) -> DataFrame:
    """Format conversations and report, from the texts alone, what they say and what a model would learn from."""
    written = format_conversations(rows)
    turns = read_turns(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform("loss_spans", lambda x: unescape(
        F.substring(F.col("formatted"), (x["start"] + 1).cast("int"), (x["end"] - x["start"]).cast("int")))), "")
    return written.select("conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                          learned.alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
