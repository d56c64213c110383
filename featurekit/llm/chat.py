"""Reply trees as training conversations.

Messages that answer each other form trees. Repeated self-joins list the
messages on every path from a root to a leaf, the paths of a tree are ranked by
score, and each chosen one becomes one formatted conversation with a loss mask.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurekit.llm.tables import written

START, END = "<|im_start|>", "<|im_end|>"

#: What chat models read as control strings, besides the template's own: those of other public templates.
CONTROL_STRINGS = (START, END, "<|startoftext|>", "<|endoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]")


def _control(strings: tuple[str, ...], escaped: bool) -> str:
    """Pattern of the control strings: first character, backslashes, rest."""
    rest = "|".join(rf"\Q{s[1:]}\E" for s in strings)
    first = "".join(sorted({rf"\{s[0]}" for s in strings}))
    return rf"([{first}]){'\\\\' if escaped else ''}(\\*)({rest})"


def escape(text: Column, strings: tuple[str, ...] = CONTROL_STRINGS) -> Column:
    """``text`` with one more backslash after the first character of each control string."""
    return F.regexp_replace(text, _control(strings, False), r"$1\\$2$3")


def unescape(text: Column, strings: tuple[str, ...] = CONTROL_STRINGS) -> Column:
    """The exact inverse of `escape`."""
    return F.regexp_replace(text, _control(strings, True), "$1$2$3")


def _role_line(role: Column) -> Column:
    """A role on one line: line breaks and backslashes are written out."""
    return F.replace(F.replace(escape(role), F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))


def _role(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\")))


def reply_paths(messages: DataFrame) -> DataFrame:
    """Rows (tree, leaf, message, distance, is_root): each leaf with all its ancestors and how far above they are.

    ``messages`` has tree, message and parent. Every round joins the paths found
    so far with a table of jumps to ancestors and the jumps with themselves,
    which doubles their length, so a thread of n messages takes log2(n) rounds.
    A message whose parent is missing is a root. Paths without a root, which are
    those that a reply cycle closes, are left out by `best_branches`.
    """
    nodes = messages.select("tree", "message")
    jumps = messages.join(
        nodes.withColumnRenamed("message", "parent"), ["tree", "parent"]
    ).select("tree", "message", F.col("parent").alias("above"))
    jumps = written(jumps, "reply-jumps")
    roots = nodes.join(jumps, ["tree", "message"], "left_anti").withColumn("is_root", F.lit(True))
    leaves = nodes.join(jumps.select("tree", F.col("above").alias("message")), ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("distance"))
    step, most = 1, messages.count()
    while step <= most and not jumps.isEmpty():
        further = paths.join(jumps, ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("distance") + step).alias("distance")
        )
        paths = written(paths.unionByName(further), "reply-paths")
        onward = jumps.select("tree", F.col("message").alias("above"), F.col("above").alias("top"))
        jumps = written(
            jumps.join(onward, ["tree", "above"]).select("tree", "message", F.col("top").alias("above")), "reply-jumps"
        )
        step *= 2
    return paths.join(roots, ["tree", "message"], "left")


def best_branches(paths: DataFrame, messages: DataFrame, branches: int) -> DataFrame:
    """(tree, leaf, branch) of the ``branches`` paths with the highest mean score per tree, ties by leaf."""
    scored = paths.join(messages.select("tree", "message", "score"), ["tree", "message"])
    ranked = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score"), F.max("is_root").alias("rooted"))
    order = Window.partitionBy("tree").orderBy(F.col("score").desc_nulls_last(), "leaf")
    return (
        ranked.where("rooted").withColumn("branch", F.row_number().over(order)).where(F.col("branch") <= branches)
        .select("tree", "leaf", "branch")
    )


def conversations_from_trees(messages: DataFrame, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """Format the best root-to-leaf paths of each reply tree, one row per conversation.

    ``messages`` has tree, message, parent (null for a root), role, text and
    score; further columns are ignored, and rows without tree or message id are
    left out, as are repeated rows. A null role or text counts as empty.

    Returns tree, branch (1 is the best), text and loss_spans: start and length,
    in characters of ``text``, of what ``learn_from`` says.
    """
    messages = written(
        messages.select("tree", "message", "parent", "role", "text", "score")
        .where("tree is not null and message is not null")
        .dropDuplicates(["tree", "message"]),
        "messages",
    )
    paths = reply_paths(messages.select("tree", "message", "parent"))
    chosen = paths.join(best_branches(paths, messages, branches), ["tree", "leaf"])
    body = escape(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), _role_line(F.coalesce("role", F.lit(""))), F.lit("\n"))
    turns = chosen.join(messages, ["tree", "message"]).select(
        "tree", "branch", "distance", head.alias("head"), body.alias("body"), F.col("role").eqNullSafe(learn_from).alias("learnt")
    )
    written_before = Window.partitionBy("tree", "branch").orderBy(F.col("distance").desc())
    length = F.length("head") + F.length("body") + len(END) + 1
    placed = turns.withColumn("start", F.sum(length).over(written_before) - F.length("body") - len(END) - 1)
    turn = F.struct(
        (-F.col("distance")).alias("at"), "learnt", "start", F.length("body").alias("length"),
        F.concat("head", "body", F.lit(END + "\n")).alias("text"),
    )
    grouped = placed.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    spans = F.transform(
        F.filter("turns", lambda t: t["learnt"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length"))
    )
    return grouped.select("tree", "branch", F.array_join("turns.text", "").alias("text"), spans.alias("loss_spans"))


def read_turns(text: Column) -> Column:
    """Array of (role, text) read back from a formatted conversation."""
    parts = F.split(text, rf"\Q{END}\E\n", -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        line = F.substring_index(part, "\n", 1)
        return F.struct(
            _role(F.substr(line, F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(part, F.length(line) + 2)).alias("text"),
        )

    return F.transform(turns, turn)


def learnt_texts(text: Column, spans: Column) -> Column:
    """Array of the texts under the loss mask, as they were before formatting."""
    return F.transform(spans, lambda s: unescape(F.substr(text, (s["start"] + 1).cast("int"), s["length"])))


def threads(conversations: DataFrame) -> DataFrame:
    """Conversations stored as numbered turns, as reply trees in which every turn answers the one before.

    Turns without a number come first; equal numbers are ordered by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message"))
    return numbered.select(
        F.col("conv_id").alias("tree"), "message", F.when(F.col("message") > 1, F.col("message") - 1).alias("parent"),
        "role", "text", F.lit(0.0).alias("score"),
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Per conversation, digests of its turns and of the text to learn from, read back from the formatted text."""
    formatted = conversations_from_trees(threads(conversations)).select(
        "tree", "text", read_turns(F.col("text")).alias("turns"), learnt_texts(F.col("text"), F.col("loss_spans")).alias("learnt")
    )
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learnt = F.array_join("learnt", "")
    return formatted.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"),
        F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
