"""Quotation linking: join quoted passages to the messages they come from, and order messages by reply."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmirror.llm.common import saved

MARKS = r"^\s*(?:>\s?)+"
ATTRIBUTION = r"(?i)\b(wrote|writes|schrieb|écrit|escribió)\s*:\s*$"
# sentences run on over line breaks, but not over an empty line
SENTENCE_END = r"(?<=[.!?])\s+|\n\s*\n"
LINE_END = r"(?<=[.!?])\s+|\n"


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Add ``lines``, the message's lines with the number of ``>`` marks before each, and ``own``, its text without quotes.

    A line such as "Ann wrote:" goes with the quote that follows it.  Other
    lines keep their form.
    """
    lines = F.transform(
        F.split("text", r"\r?\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), r"\s", "")).alias("level"),
            F.regexp_replace(line, MARKS, "").alias("line"),
        ),
    )

    def is_own(item: Column, i: Column) -> Column:
        introduces = item["line"].rlike(ATTRIBUTION) & (F.coalesce(F.get("lines", i + 1)["level"], F.lit(0)) > 0)
        return (item["level"] == 0) & ~introduces

    messages = messages.withColumn("lines", lines)
    own = F.array_join(F.transform(F.filter("lines", is_own), lambda x: x["line"]), "\n")
    return messages.withColumn("own", F.when(F.exists("lines", lambda x: x["level"] > 0), F.btrim(own, F.lit(" \t\r\n"))).otherwise(F.col("text")))


def _passages(text: Column) -> Column:
    """The sentences of a text, and those of each of its lines: a hash of the letters and digits of each, and how many it has."""

    def split(end: str, by_line: bool) -> Column:
        plain = F.transform(F.split(text, end), lambda s: F.lower(F.regexp_replace(s, r"[^\p{L}\p{N}]+", "")))
        return F.transform(
            F.filter(plain, lambda s: s != ""),
            lambda s: F.struct(F.xxhash64(s).alias("passage"), F.length(s).alias("letters"), F.lit(by_line).alias("by_line")),
        )

    return F.concat(split(SENTENCE_END, False), split(LINE_END, True))


def quotation_links(parsed: DataFrame) -> DataFrame:
    """The message that each message replies to: ``conv_id, turn, reply_to``, for messages with a quote that is found.

    A quoted sentence or line comes from the latest earlier message of the
    conversation that has it outside quotes.  Of several messages quoted,
    the one quoted at the lowest level is answered, then the one with the
    most text quoted, then the latest.
    """
    own = parsed.select("conv_id", "turn", F.inline(_passages(F.col("own"))))
    levels = F.array_distinct(F.transform(F.filter("lines", lambda x: x["level"] > 0), lambda x: x["level"]))
    quoted = parsed.select("conv_id", "turn", "lines", F.explode(levels).alias("level"))
    # other lines leave an empty one, which keeps separate quotes apart
    at_level = F.transform("lines", lambda x: F.when(x["level"] == F.col("level"), x["line"]).otherwise(""))
    text = F.array_join(at_level, "\n")
    quoted = saved(quoted.select("conv_id", "turn", "level", F.inline(_passages(text))), "quoted")

    key = ["conv_id", "passage"]
    own = own.join(quoted.select(*key).distinct(), key, "left_semi").select(*key, "turn").distinct()
    both = own.select(*key, "turn", F.col("turn").alias("origin"), F.lit(None).cast("int").alias("level"), F.lit(0).alias("letters"), F.lit(False).alias("by_line"))
    both = both.unionByName(quoted.withColumn("origin", F.lit(None).cast(own.schema["turn"].dataType)))
    # one pass over a passage's messages in order; no pairs of them are formed
    earlier = Window.partitionBy(*key).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    found = both.withColumn("origin", F.max("origin").over(earlier)).where("level is not null and origin is not null")
    # a text counts once, by its sentences or by its lines
    letters = F.greatest(*(F.sum(F.when(F.col("by_line") == by_line, F.col("letters")).otherwise(0)) for by_line in (False, True)))
    found = found.groupBy("conv_id", "turn", "level", "origin").agg(letters.alias("letters"))
    best = F.max_by("origin", F.struct(-F.col("level"), "letters", "origin"))
    return found.groupBy("conv_id", "turn").agg(best.alias("reply_to"))


def link_quotations(messages: DataFrame) -> DataFrame:
    """Messages without their quotes, linked to what they answer.

    Returns ``conv_id, turn, role, text, reply_to, thread`` for every row:
    ``reply_to`` is the turn of the message that is quoted (null if none),
    and ``thread`` the turn at which its chain of replies began (its own, if
    it quotes nothing).  Sorted by ``conv_id, thread, turn``, every message
    follows the one it answers.  Null texts stay null; rows without a turn
    are linked to nothing.  An empty table gives an empty result.
    """
    parsed = parse_quotes(messages.select("conv_id", "turn", "role", "text"))
    links = saved(quotation_links(parsed), "replies")
    # follow replies twice as far each time, until every chain has reached its first message
    chains = links.select("conv_id", "turn", F.col("reply_to").alias("thread"))
    while True:
        further = chains.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("next"))
        step = saved(chains.join(further, ["conv_id", "thread"], "left"), "threads")
        chains = step.select("conv_id", "turn", F.coalesce("next", "thread").alias("thread"))
        if step.where("next is not null").isEmpty():
            break
    linked = parsed.join(links, ["conv_id", "turn"], "left").join(chains, ["conv_id", "turn"], "left")
    return linked.select("conv_id", "turn", "role", F.col("own").alias("text"), "reply_to", F.coalesce("thread", "turn").alias("thread"))
