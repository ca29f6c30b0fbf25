"""Turn conversations into training examples, one per assistant reply.

Every reply becomes an example of its own: all turns before it are context and
only the reply is trainable.  Turns after the last reply, and conversations
without a reply, give one further example with nothing trainable, so that no turn
is lost.  Turns are written as

    <|im_start|>role\\ntext<|im_end|>\\n

Control strings inside texts get a backslash after their first character, one more
if they already have some, which unescape takes out again.

A null role or text counts as empty.  Turns are ordered by turn, then role, then
text, nulls first; repeated rows are repeated turns.  Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import read_corpus

START, END = "<|im_start|>", "<|im_end|>"
# Strings that common chat templates and tokenizers treat as commands, first
# character and rest.
CONTROL = r"([<\[])(\\*)(\|[A-Za-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"
ESCAPED = r"([<\[])\\(\\*)(\|[A-Za-z_]+\|>|/?s>|/?INST\]|/?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _role_line(role: Column) -> Column:
    """A role as one line: percent signs and line feeds are encoded."""
    return F.replace(F.replace(escape(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _read_role(line: Column) -> Column:
    return unescape(F.replace(F.replace(line, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def reply_examples(conversations: DataFrame) -> DataFrame:
    """conv_id, example (from 0), text, loss_start and loss_length of every example.

    The loss span, in code points from 0, covers the escaped text of the reply.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    written = lambda t: F.concat(F.lit(START), _role_line(t["role"]), F.lit("\n"),
                                 escape(t["text"]), F.lit(f"{END}\n"))
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    places = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (
        F.element_at("turns", i)["role"] == "assistant") | (i == F.size("turns")))
    targets = turns.select(
        "conv_id", F.transform("turns", written).alias("written"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("reply"),
        F.transform("turns", lambda t: F.length(escape(t["text"]))).alias("length"),
        F.posexplode(places).alias("example", "upto"))
    reply = F.element_at("reply", F.col("upto"))
    text = F.array_join(F.slice("written", F.lit(1), F.col("upto")), "")
    examples = targets.select("conv_id", "example", text.alias("text"), reply.alias("reply"),
                              F.element_at("length", F.col("upto")).alias("length"))
    return examples.select(
        "conv_id", "example", "text",
        F.when(F.col("reply"), F.length("text") - F.col("length") - len(END) - 1).alias("loss_start"),
        F.when(F.col("reply"), F.col("length")).otherwise(0).alias("loss_length"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text, as an array of (role, text)."""
    pieces = F.filter(F.split(text, r"<\|im_start\|>", -1), lambda _, i: i > 0)
    return F.transform(pieces, lambda p: F.struct(
        _read_role(F.substring_index(p, "\n", 1)).alias("role"),
        unescape(F.substring(p, F.instr(p, "\n") + 1,
                             F.length(p) - F.instr(p, "\n") - len(END) - 1)).alias("text")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their texts.

    The last example holds every turn; the trainable parts of all examples, in
    order, are the replies.
    """
    reply = F.when(F.col("loss_length") > 0, unescape(F.expr(
        "substring(text, loss_start + 1, loss_length)"))).otherwise("")
    per = reply_examples(conversations).groupBy("conv_id").agg(
        F.max_by("text", "example").alias("whole"),
        F.array_sort(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    per = per.select("conv_id", read_turns(F.col("whole")).alias("turns"), F.array_join(
        F.col("replies.reply"), "").alias("loss"), "formatted_chars")
    return per.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(
            t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")


def conversation_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The examples of every conversation of a corpus folder."""
    return reply_examples(read_corpus(spark, data_dir, "conversations"))
