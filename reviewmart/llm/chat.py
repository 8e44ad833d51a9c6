"""Chat training examples by prefix-target expansion, in DataFrame expressions throughout.

Every assistant turn becomes an example of its own: all turns before it are
context, and only that reply is trained on. A conversation is formatted once,
each turn as ``<s>role``, a line feed, the text and ``</s>``, and its examples
are prefixes of that transcript with the place of the reply. Inside roles and
texts ``<`` and the backslash are written as ``\\l`` and ``\\b`` (and a role's
line feed as ``\\n``), so no text can forge a mark and reading restores it.

Turns after the last reply make one more example without a trained part, so
the examples hold the whole conversation. NULL roles and texts count as empty.
Turns without a number come first; repeated rows are repeated turns; turns
with one number are ordered by role and text. Rows without a conversation id
form one conversation. An empty table gives no examples; other columns are
ignored. A conversation is one training text and has to fit in a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
TRAINED_ROLE = "assistant"


def _replaced(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def escape(text: Column) -> Column:
    return _replaced(text, [("\\", "\\b"), ("<", "\\l")])


def unescape(text: Column) -> Column:
    return _replaced(text, [("\\l", "<"), ("\\b", "\\")])


def format_examples(turns: DataFrame) -> DataFrame:
    """Training examples of ``turns`` (conv_id, turn, role, text).

    Columns: conv_id, n_turns (turns in the example), text, and loss_start and
    loss_chars, the trained part of the text (characters before it, and in it).
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def written(turn: Column) -> Column:
        role = F.replace(escape(turn.role), F.lit("\n"), F.lit("\\n"))
        head = F.concat(F.lit(OPEN), role, F.lit("\n"))
        text = escape(turn.text)
        return F.struct(
            F.concat(head, text, F.lit(CLOSE)).alias("text"),
            F.length(head).alias("head"),
            F.when(turn.role == TRAINED_ROLE, F.length(text)).alias("reply"),
        )

    formatted = conversations.select("conv_id", F.transform("turns", written).alias("turns"))
    ends = F.aggregate(
        "turns",
        F.array().cast("array<int>"),
        lambda sizes, turn: F.concat(sizes, F.array(F.coalesce(F.element_at(F.concat(F.array(F.lit(0)), sizes), -1), F.lit(0)) + F.length(turn.text))),
    )
    transcripts = formatted.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: t.text), "").alias("transcript"),
        F.size("turns").alias("size"),
        F.posexplode(F.arrays_zip("turns", ends.alias("ends"))).alias("at", "turn"),
    )
    reply, end = F.col("turn.turns.reply"), F.col("turn.ends")
    examples = transcripts.filter(reply.isNotNull() | (F.col("at") == F.col("size") - 1))
    begin = end - F.length("turn.turns.text") + F.col("turn.turns.head")
    return examples.select(
        "conv_id",
        (F.col("at") + 1).cast("long").alias("n_turns"),
        F.left("transcript", end).alias("text"),
        F.when(reply.isNotNull(), begin).otherwise(end).cast("long").alias("loss_start"),
        F.coalesce(reply, F.lit(0)).cast("long").alias("loss_chars"),
    )


def read_turns(text: Column) -> Column:
    """Roles and texts of a formatted example, as an array of structs."""
    marked = F.filter(F.split(text, CLOSE), lambda part: part != "")

    def read(part: Column) -> Column:
        line = F.instr(part, "\n")
        role = F.substring(part, F.lit(len(OPEN) + 1), line - len(OPEN) - 1)
        return F.struct(
            unescape(F.replace(role, F.lit("\\n"), F.lit("\n"))).alias("role"),
            unescape(F.substring(part, line + 1, F.length(part))).alias("text"),
        )

    return F.transform(marked, read)


def read_back(examples: DataFrame) -> DataFrame:
    """Digests of each conversation's turns and trained text, read from its ``examples``."""
    reply = unescape(F.substring(F.col("text"), (F.col("loss_start") + 1).cast("int"), F.col("loss_chars").cast("int")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "n_turns").alias("transcript"),
        F.sort_array(F.collect_list(F.struct("n_turns", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    read = whole.select(
        "conv_id",
        read_turns(F.col("transcript")).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r.reply), "").alias("trained"),
        "formatted_chars",
    )
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spoken, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )
