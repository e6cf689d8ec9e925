"""Formatting reply trees as training conversations.

Messages form trees by the message that each one answers. Every path from a root
to a leaf is a possible conversation; the paths of a tree are ranked by score, and
each chosen one is written as a single text with a mask over what the assistant
says.

The ancestors of all leaves are found by repeated self-joins that double their
reach, so a conversation of a thousand turns takes ten joins, not a thousand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docketry.llm.workspace import RunFolder

# <s>[ROLE]user[/ROLE]text</s> for each turn. A control string inside a role or
# text gets a backslash after its first character, one more than it already has.
CONTROLS = r"/?s>|/?ROLE\]|/?INST\]"
TURN = r"(?s)<s>\[ROLE\](.*?)\[/ROLE\](.*?)</s>"


def escape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROLS})", r"$1\\$2$3")


def unescape(text: F.Column) -> F.Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROLS})", "$1$2$3")


def paths_to_leaves(messages: DataFrame, run: RunFolder) -> DataFrame:
    """All messages on the way from the root to each leaf.

    ``messages`` has ``tree``, ``message`` (unique in its tree) and ``parent``.
    Returns ``tree``, ``leaf``, ``message`` and ``above`` (0 at the leaf). A message
    whose parent is missing is a root. Messages on a cycle lead to no leaf.
    """
    known = messages.select("tree", F.col("message").alias("parent"))
    jumps = run.save(messages.select("tree", "message", "parent").join(known, ["tree", "parent"]).select("tree", "message", F.col("parent").alias("up")), "jumps-0")
    parents = jumps.select("tree", F.col("up").alias("message")).distinct()
    leaves = messages.select("tree", "message").join(parents, ["tree", "message"], "left_anti")
    paths = run.save(leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).alias("above")), "paths-0")
    longest = messages.count()
    step = 0
    while 2**step <= longest:
        # `jumps` leads 2**step messages up. What it adds to the paths is as far above what they have.
        up = paths.join(jumps, ["tree", "message"]).select("tree", "leaf", F.col("up").alias("message"), (F.col("above") + 2**step).alias("above"))
        higher = run.save(up, f"higher-{step}")
        if higher.isEmpty():
            break
        paths = paths.unionByName(higher)
        step += 1
        further = jumps.select("tree", "message", F.col("up").alias("via")).join(jumps.select("tree", F.col("message").alias("via"), "up"), ["tree", "via"])
        jumps = run.save(further.select("tree", "message", "up"), f"jumps-{step}")
    return paths


def format_conversations(messages: DataFrame, run: RunFolder, paths_per_tree: int = 1, learn_role: str = "assistant") -> DataFrame:
    """The best paths of every reply tree, each formatted as one conversation.

    ``messages`` has ``tree``, ``message``, ``parent``, ``role``, ``text`` and
    ``score``; NULL roles and texts are empty and a NULL score counts 0. Paths are
    ranked by mean score, then length, then leaf. Returns ``tree``, ``rank``,
    ``formatted`` and ``loss_spans``: start and length, in characters, of each text
    of ``learn_role`` inside ``formatted``.
    """
    paths = paths_to_leaves(messages, run)
    scored = paths.join(messages.select("tree", "message", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "message"])
    ranks = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.count("*").alias("turns"))
    best = Window.partitionBy("tree").orderBy(F.desc("score"), F.desc("turns"), "leaf")
    chosen = ranks.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= paths_per_tree).select("tree", "leaf", "rank")

    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    turn = F.struct(-F.col("above"), F.concat(F.lit("<s>[ROLE]"), role, F.lit("[/ROLE]")).alias("head"), text.alias("text"), F.coalesce(F.col("role") == learn_role, F.lit(False)).alias("learn"))
    turns = paths.join(chosen, ["tree", "leaf"]).join(messages.select("tree", "message", "role", "text"), ["tree", "message"])
    turns = turns.groupBy("tree", "rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(t.head, t.text, F.lit("</s>"))), "")
    # Runs along the turns with the place where the next one starts.
    spans = F.expr(
        """aggregate(turns, struct(0 AS at, cast(array() AS array<struct<start: int, length: int>>) AS spans), (done, t) -> struct(
             done.at + length(t.head) + length(t.text) + 4 AS at,
             if(t.learn, concat(done.spans, array(struct(done.at + length(t.head) AS start, length(t.text) AS length))), done.spans) AS spans)).spans"""
    )
    return turns.select("tree", "rank", formatted.alias("formatted"), spans.alias("loss_spans"))


def read_turns(formatted: F.Column) -> F.Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    roles, texts = (F.regexp_extract_all(formatted, F.lit(TURN), F.lit(k)) for k in (1, 2))
    return F.transform(F.arrays_zip(roles.alias("role"), texts.alias("text")), lambda t: F.struct(unescape(t.role).alias("role"), unescape(t.text).alias("text")))


def masked_text(formatted: F.Column, spans: F.Column) -> F.Column:
    """Everything under the loss mask, with control strings as they were."""
    return F.array_join(F.transform(spans, lambda span: unescape(F.substring(formatted, span.start + 1, span.length))), "")


def turns_as_tree(rows: DataFrame) -> DataFrame:
    """Linear conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees in which each turn answers the last.

    Rows without a turn come last; rows that share one are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    numbered = rows.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), "conv_id", F.row_number().over(order).alias("message"), "role", "text")
    return numbered.withColumn("parent", F.col("message") - 1).withColumn("score", F.lit(0.0))
