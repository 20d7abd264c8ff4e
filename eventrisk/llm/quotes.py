"""Conversations rebuilt from the passages that replies quote.

Replies often carry no reference to what they answer, but quote it, whole or in part.  Lines
that start with ``>`` are quoted, once per mark.  The text at every level of quotation is
normalised and hashed, once with the text that it quotes in turn, which tells apart equal
answers to different messages, and once alone.  So is each of its paragraphs, sentences and
lines, for replies that quote a part, leave out a greeting or quote several messages.  Equal
hashes link a reply to the message it quotes at the lowest level, and messages linked directly
or through others form a conversation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrisk.operators.graph import components, stored

_MARKS = r"^[ \t]*(?:>[ \t]*)+"
_INTRODUCTION = r"(?i)^[ \t]*on .{1,200} wrote:[ \t]*$"
_PARAGRAPH = r"\n[ \t\r]*\n"
_SENTENCE = _PARAGRAPH + r"|(?<=[.!?])[ \t\r\n]+|(?<=[。！？])"
_TELLING_WORDS = 5
# What two messages can share, from the strongest sign that one quotes the other to the weakest.
_WHOLE_IN_CONTEXT, _PART_IN_CONTEXT, _WHOLE, _PART = range(4)


def _level(line: Column) -> Column:
    """How many quotation marks a line starts with."""
    return F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))


def _plain(text: Column) -> Column:
    """``text`` in lower case with single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[ \t\r\n]+", " "))


def _digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, 16)


def _at(lines: Column, level: Column) -> Column:
    """The text that stands at exactly ``level``; what stands between its lines leaves an empty line."""
    return F.array_join(F.transform(lines, lambda x: F.when(x["level"] == level, x["line"]).otherwise("")), "\n")


def _parts(text: Column) -> Column:
    """The paragraphs, sentences and lines of ``text``, each once."""
    split = [F.split(text, mark) for mark in (_PARAGRAPH, _SENTENCE, "\n")]
    return F.array_distinct(F.filter(F.transform(F.concat(*split), _plain), lambda x: x.rlike(r"[\p{L}\p{N}]")))


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _keys(lines: Column, level: Column) -> Column:
    """Digests of the text at ``level`` and of its parts, each with the text that it quotes in turn, and alone.

    ``telling`` parts are long enough, or the whole text, to name a message even if others hold them too.
    """

    def keys(t: Column) -> Column:
        own, quoted, parts = t["own"], t["quoted"], t["parts"]
        key = lambda kind, x, telling: F.struct(level.alias("level"), F.lit(kind).alias("kind"), _digest(x).alias("passage"), telling.alias("telling"))
        telling = lambda x: (x == own) | (F.size(F.split(x, " ")) >= _TELLING_WORDS)
        whole = F.array(key(_WHOLE_IN_CONTEXT, F.concat_ws("\n", own, quoted), F.lit(True)), key(_WHOLE, own, F.lit(True)))
        in_context = F.transform(F.filter(parts, lambda _: quoted != ""), lambda x: key(_PART_IN_CONTEXT, F.concat_ws("\n", x, quoted), telling(x)))
        alone = F.transform(parts, lambda x: key(_PART, x, telling(x)))
        return F.filter(F.concat(whole, in_context, alone), lambda _: own != "")

    texts = lambda text: F.struct(_plain(text).alias("own"), _plain(_at(lines, level + 1)).alias("quoted"), _parts(text).alias("parts"))
    return _with(_at(lines, level), lambda text: _with(texts(text), keys))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Links replies to the messages they quote and takes the quotes out.

    ``messages`` has ``message_id``, rising in time, and ``text``; other columns are ignored.  Returns per
    message ``conversation_id`` (the smallest message id linked to it), ``depth`` (the deepest level it
    quotes), ``message_id``, ``reply_to`` and ``text`` without quoted lines and the lines that introduce
    them.  Sorted by the first three, a conversation reads in the order of its replies.

    A reply to parts of messages answers the one with most of the quoted parts that no other text holds, then
    with most parts; short parts that several texts hold, such as greetings, name none.  Parts that only one
    message holds also join its conversation to the reply's, so a reply that quotes two messages joins both.
    Of several equal messages the earliest counts as the one quoted, and only if it is older than the reply;
    a message that quotes nothing known starts a conversation.  A null text is an empty message.  Rows
    without an id are returned unlinked; repeated rows are returned each time.
    """
    split = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")
    lines = F.transform(split, lambda x: F.struct(_level(x).alias("level"), F.regexp_replace(x, _MARKS, "").alias("line")))
    # An introduction is a line of the reply itself, not of the passage that it announces.
    lines = F.filter(lines, lambda x: ~x["line"].rlike(_INTRODUCTION))
    parsed = messages.select(F.col("message_id").cast("long").alias("message_id"), lines.alias("lines"))
    parsed = parsed.withColumn("depth", F.coalesce(F.array_max(F.transform("lines", lambda x: x["level"])), F.lit(0)))
    levels = F.flatten(F.transform(F.sequence(F.lit(0), "depth"), lambda k: _keys(F.col("lines"), k)))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")
    parsed = stored(parsed.select("message_id", "depth", levels.alias("levels"), F.trim(own).alias("text")), "messages")

    passages = parsed.where("message_id is not null").select("message_id", F.get("levels", F.lit(1))["passage"].alias("whole"), F.inline("levels"))
    holders = passages.where("level = 0").groupBy("kind", "passage").agg(
        F.min("message_id").alias("original"),
        (F.min("message_id") == F.max("message_id")).alias("one_message"),
        (F.min("whole") == F.max("whole")).alias("one_text"),
    )
    quoted = passages.where("level > 0").drop("whole").join(holders, ["kind", "passage"]).where("original < message_id and (telling or one_text)")
    shared = quoted.groupBy("message_id", "original", "level", "kind").agg(
        F.count_if("one_text").alias("own_parts"), F.count("*").alias("parts"), F.bool_or(F.col("one_message") & (F.col("kind") == _PART)).alias("certain")
    )
    shared = stored(shared, "shared")
    order = F.struct("level", "kind", -F.col("own_parts"), -F.col("parts"), "original")
    replies = stored(shared.groupBy("message_id").agg(F.min_by("original", order).alias("reply_to")), "replies")
    links = replies.unionByName(shared.where("certain").select("message_id", F.col("original").alias("reply_to"))).distinct()
    groups = components(links.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b"))).toDF("message_id", "conversation_id")
    return parsed.join(replies, "message_id", "left").join(groups, "message_id", "left").select(
        F.coalesce("conversation_id", "message_id").alias("conversation_id"), "depth", "message_id", "reply_to", "text"
    )
