"""Chat training text from reply trees.

Messages form trees by their parent message. Self-joins that double their reach
each time give every leaf the length and score of its path from the root. The best
path of each conversation becomes one text, with markers around every turn and the
spans of the assistant's words, on which training computes its loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipsight.llm.common import stored

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: A turn in formatted text: its role, then its words.
_TURN = r"(?s)<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n"


def escape(text: Column) -> Column:
    """Text in which no control string can start: each ``<|`` gets a backslash between its characters."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def replies_by_turn(conversations: DataFrame) -> DataFrame:
    """Messages whose parent is the row before, for tables of (conv_id, turn, role, text).

    Rows that share a turn, or have none, follow each other ordered by role and
    text, NULL turns first. Returns conv_id, message_id, parent_id, role, text,
    score (0.0).
    """
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", "role", "text")
    rows = stored(rows.withColumn("message_id", F.monotonically_increasing_id()), "chat_messages")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text", "message_id")
    return rows.select(
        "conv_id", "message_id", F.lag("message_id").over(order).alias("parent_id"), "role", "text",
        F.lit(0.0).alias("score"),
    )


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables of each message's ancestor 1, 2, 4, ... steps up, and all messages with depth and path score."""
    known = messages.select(F.col("message_id").alias("above"))
    nodes = messages.join(known, messages["parent_id"] == known["above"], "left").select(
        "conv_id", "message_id", "above", F.lit(1).alias("depth"), F.col("score").alias("path_score")
    )
    longest = messages.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    levels: list[DataFrame] = []
    finished, steps = None, 1
    while True:
        nodes = stored(nodes, "chat_paths")
        rooted, open_nodes = nodes.where("above is null"), nodes.where("above is not null")
        finished = rooted if finished is None else finished.unionByName(rooted)
        if steps > 2 * longest or open_nodes.isEmpty():
            break  # messages that still have an ancestor then lie in a cycle of replies and have no root
        levels.append(open_nodes.select("message_id", "above"))
        up = finished.unionByName(open_nodes).select(
            F.col("message_id").alias("_at"), F.col("above").alias("_next"),
            F.col("depth").alias("_depth"), F.col("path_score").alias("_score"),
        )
        nodes = open_nodes.join(up, open_nodes["above"] == up["_at"]).select(
            "conv_id", "message_id", F.col("_next").alias("above"),
            (F.col("depth") + F.col("_depth")).alias("depth"),
            (F.col("path_score") + F.col("_score")).alias("path_score"),
        )
        steps *= 2
    return levels, finished.drop("above")


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """The messages on the ``paths`` best root-to-leaf paths of each conversation.

    Paths rank by mean score, then length, then the leaf's message_id. Returns
    conv_id, leaf_id, message_id, depth. A parent that is not in the table makes
    its reply a root; messages that reply to each other in a circle are left out.
    """
    messages = messages.withColumn("score", F.coalesce(F.col("score").cast("double"), F.lit(0.0)))
    levels, nodes = _jumps(messages)
    parents = messages.select(F.col("parent_id").alias("_parent")).where("_parent is not null").distinct()
    leaves = nodes.join(parents, nodes["message_id"] == parents["_parent"], "left_anti")
    rank = Window.partitionBy("conv_id").orderBy(
        F.desc(F.col("path_score") / F.col("depth")), F.desc("depth"), "message_id"
    )
    chosen = leaves.withColumn("_rank", F.row_number().over(rank)).where(F.col("_rank") <= paths)
    on_path = chosen.select(F.col("message_id").alias("leaf_id"), "message_id")
    for level in reversed(levels):
        higher = on_path.join(level, "message_id").select("leaf_id", F.col("above").alias("message_id"))
        on_path = stored(on_path.unionByName(higher), "chat_paths")
    return on_path.join(nodes, "message_id").select("conv_id", "leaf_id", "message_id", "depth")


def format_conversations(messages: DataFrame, paths: int = 1) -> DataFrame:
    """One formatted text per chosen path of each conversation.

    ``messages`` has conv_id, message_id (unique), parent_id, role, text, score.
    Returns conv_id, leaf_id, formatted, loss_spans: (start, end) in code points
    of each assistant text within ``formatted``. Control strings inside texts and
    roles are escaped reversibly. NULL roles and texts are empty; messages with a
    NULL conv_id form one conversation. An empty table gives an empty result;
    other columns are ignored. A conversation's text is held whole in one row.
    """
    turns = best_paths(messages, paths).join(messages.select("message_id", "role", "text"), "message_id")
    header = F.concat(F.lit(TURN_START), _escape_role(F.coalesce("role", F.lit(""))), F.lit("\n"))
    parts = turns.select(
        "conv_id", "leaf_id", "depth", "role", header.alias("header"),
        escape(F.coalesce("text", F.lit(""))).alias("body"),
    ).withColumn("turn_text", F.concat("header", "body", F.lit(TURN_END + "\n")))
    order = Window.partitionBy("conv_id", "leaf_id").orderBy("depth")
    before = F.sum(F.length("turn_text").cast("long")).over(order) - F.length("turn_text")
    placed = parts.withColumn("start", before + F.length("header"))
    span = F.when(
        F.col("role") == "assistant", F.struct("start", (F.col("start") + F.length("body")).alias("end"))
    )
    in_order = placed.groupBy("conv_id", "leaf_id").agg(
        F.array_sort(F.collect_list(F.struct("depth", "turn_text", span.alias("span")))).alias("turns")
    )
    return in_order.select(
        "conv_id", "leaf_id",
        F.array_join(F.transform("turns", lambda t: t["turn_text"]), "").alias("formatted"),
        F.filter(F.transform("turns", lambda t: t["span"]), lambda s: s.isNotNull()).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as (role, text), as they were before formatting."""
    roles = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(_unescape_role(r).alias("role"), unescape(t).alias("text")))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what formatted conversations contain, read back from their text and loss spans."""
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(
        "loss_spans",
        lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    read = formatted.select(
        "conv_id", turns.alias("turns"), F.array_join(learned, "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars",
    )
