r"""Write conversations as training text that can be read back exactly.

A turn is written as `<|im_start|>role`, a line feed, its text and `<|im_end|>`
with a line feed.  A text may itself contain such marks.  So every turn is written
plainly first and parsed again; if that does not give the same turn, its contents are
escaped: `<|` becomes `<\|`, and where backslashes stand between the two already, one more
is added.  The parser takes one backslash away again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

START, END, LINE_FEED = "<|im_start|>", "<|im_end|>", "<|newline|>"


def escape(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*)\|", r"<\\$1|")


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"<\\(\\*)\|", "<$1|")


def write_turn(role: Column, text: Column) -> tuple[Column, Column, Column]:
    """The parts of a written turn: before its text, the text, after it.  A role stays on its line."""
    return F.concat(F.lit(START), F.replace(role, F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n")), text, F.lit(END + "\n")


def parse(formatted: Column) -> Column:
    """The turns (role, text) of a written conversation."""
    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring_index(F.substring(piece, F.length(role) + 2, F.length(piece)), END, 1)
        return F.struct(unescape(F.replace(role, F.lit(LINE_FEED), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|im_start\|>")
    return F.transform(F.slice(pieces, F.lit(2), F.size(pieces)), turn)


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One training text per conversation, with the spans that a model should learn.

    `conversations` has conv_id, turn, role and text, one row per turn.  Turns are
    written by number, those without one last; equal numbers go by role and text, and repeated
    rows are turns of their own.  A null role or text is written as empty.  Returns conv_id, formatted
    and loss_spans, the (start, length) in characters of every text by `learned_role`.  An
    error is raised should a text not parse back to its turns.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    plain = F.concat(*write_turn(F.col("role"), F.col("text")))
    same = F.to_json(parse(plain)) == F.to_json(F.array(F.struct("role", "text")))
    written = turns.withColumn("same", same)
    head, body, tail = write_turn(F.when(F.col("same"), F.col("role")).otherwise(escape(F.col("role"))),
                                  F.when(F.col("same"), F.col("text")).otherwise(escape(F.col("text"))))
    written = written.select("conv_id", "turn", "role", "text", head.alias("head"), body.alias("body"), tail.alias("tail"))
    size = F.length("head") + F.length("body") + F.length("tail")
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text").rowsBetween(W.unboundedPreceding, W.currentRow)
    placed = written.withColumn("until", F.sum(size.cast("bigint")).over(order)).withColumn("start", F.col("until") - size)
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(
        "start", F.concat("head", "body", "tail").alias("written"), "role", "text",
        (F.col("start") + F.length("head")).alias("from"), F.length("body").alias("length")))).alias("turns"))
    formatted = F.array_join(F.col("turns.written"), "")
    spans = F.transform(F.filter("turns", lambda t: t["role"] == learned_role), lambda t: F.struct(t["from"].alias("start"), t["length"].cast("bigint").alias("length")))
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    checked = whole.select("conv_id", source.alias("source"), formatted.alias("formatted"), spans.alias("loss_spans"))
    return checked.select("conv_id", F.when(parse(F.col("formatted")) == F.col("source"), F.col("formatted"))
                          .otherwise(F.raise_error(F.lit("a conversation does not parse back to its turns"))).alias("formatted"), "loss_spans")


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what written conversations hold: their turns, and the text under the loss spans.

    Returns conv_id, n_turns, turns_sha256 (role, line feed, text, line feed of each turn),
    loss_chars and loss_sha256 (of the texts to learn, without escapes and with nothing between)
    and formatted_chars.
    """
    learned = F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")
    found = formatted.select("conv_id", "formatted", parse(F.col("formatted")).alias("turns"), learned.alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return found.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))
