"""Turn conversations into training examples, one for every assistant reply.

Each example holds the whole conversation up to one reply, and only that reply is trained on.
Turns are marked with control strings; where a text contains such a string itself, a backslash
goes inside it, and reading an example back removes exactly that backslash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
#: What may not stand inside a text: this template's marks and those of other common templates.
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, r"$1$2$3")


def one_line(role: Column) -> Column:
    """A role without line breaks; every backslash gets a letter after it that says what it stands for."""
    return F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n"))


def role_of(line: Column) -> Column:
    return F.replace(F.replace(line, F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, example, text, loss_start, loss_end) from rows (conv_id, turn, role, text).

    Examples are numbered from 0 in a conversation; the loss covers the code points from
    loss_start up to loss_end of the text.  Turns after the last reply, or a conversation without
    one, make a last example with an empty loss.  Turns go by their number, nulls first; repeated
    numbers go by role and text, and every row is a turn.  A null text or role is empty.
    """
    role = F.coalesce("role", F.lit(""))
    marked = F.concat(F.lit(START), escape(one_line(role)), F.lit("\n"), escape(F.coalesce("text", F.lit(""))), F.lit(END + "\n"))
    row = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"), marked.alias("marked"))
    gathered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    last = F.size("turns") - 1
    places = F.sequence(F.lit(0), last)
    targets = F.filter(places, lambda i: (F.get("turns", i)["role"] == "assistant") | (i == last))
    examples = gathered.select("conv_id", "turns", F.posexplode(targets).alias("example", "target"))
    reply = F.get("turns", F.col("target"))
    text = F.array_join(F.transform(F.slice("turns", 1, F.col("target") + 1), lambda t: t["marked"]), "")
    ends = F.length("text") - len(END + "\n")
    trained = F.when(reply["role"] == "assistant", F.length(escape(reply["text"]))).otherwise(0)
    return examples.withColumn("text", text).select("conv_id", "example", "text", (ends - trained).alias("loss_start"), ends.alias("loss_end"))


def read_back(examples: DataFrame) -> DataFrame:
    """(conv_id, turns, trained, formatted_chars): the conversations that formatted examples hold.

    turns is an array of (role, text); trained joins all text under the loss, in order.
    """
    masked = unescape(F.substring("text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("text", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", masked.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"),
    )
    parts = F.filter(F.split("longest", r"<\|im_end\|>\n"), lambda p: p != "")
    turn = lambda p: F.struct(
        role_of(unescape(F.regexp_extract(p, r"(?s)^<\|im_start\|>([^\n]*)\n(.*)$", 1))).alias("role"),
        unescape(F.regexp_extract(p, r"(?s)^<\|im_start\|>([^\n]*)\n(.*)$", 2)).alias("text"),
    )
    trained = F.array_join(F.transform("replies", lambda r: r["reply"]), "")
    return whole.select("conv_id", F.transform(parts, turn).alias("turns"), trained.alias("trained"), "formatted_chars")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the examples back, and digest what they hold."""
    found = read_back(format_conversations(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
