"""Conversations as training texts, formatted and read back by Spark expressions.

A conversation's turns are collected, sorted, and joined into one text. Marks show who
speaks, and turns that follow each other in the same role share one pair of marks.
Marks that occur inside a turn's own text get a backslash, which reading takes off
again, so no text can end its turn or pose as another speaker.

| role | in the text |
|---|---|
| system | `<<SYS>>text<</SYS>>` |
| user | `[INST]text[/INST]` |
| assistant | `<s>text</s>` |
| any other | `[ROLE]name[SAYS]text[/ROLE]` |

`[NEXT]` stands between turns that share marks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MARKS = {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
OTHER, SAYS, OTHER_END = "[ROLE]", "[SAYS]", "[/ROLE]"
NEXT = "[NEXT]"

#: What follows the first character of a mark.
_REST = r"(<SYS>>|</SYS>>|/?INST\]|/?s>|/?ROLE\]|SAYS\]|NEXT\])"
_CLOSING = r"<</SYS>>|\[/INST\]|</s>|\[/ROLE\]"


def escaped(text: Column) -> Column:
    """The text with one more backslash after the first character of everything that reads like a mark."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def _opening(role: Column) -> Column:
    known = reduce(lambda c, r: c.when(role == r, MARKS[r][0]), MARKS, F.when(F.lit(False), ""))
    return known.otherwise(F.concat(F.lit(OTHER), escaped(role), F.lit(SAYS)))


def _end(role: Column) -> Column:
    return reduce(lambda c, r: c.when(role == r, MARKS[r][1]), MARKS, F.when(F.lit(False), "")).otherwise(OTHER_END)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text): `conv_id` and its `segments`.

    The texts of the segments, joined, are the formatted conversation; `loss` marks
    those to be learnt, which are the assistant's texts without any marks. Turns are
    in order of `turn`, nulls first, then of role and text. Null roles and texts
    count as empty. Repeated rows are turns of their own. Rows without conv_id form
    one conversation. No rows give no rows, and other columns are ignored. A
    conversation is one value and so has to fit into Spark's limit of 2 GB.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    # The places at which another role begins to speak, and the turns from each up to the next.
    places = F.sequence(F.lit(0), F.size("turns") - 1)
    begins = lambda i: (i == 0) | (F.get("turns", i)["role"] != F.get("turns", i - 1)["role"])
    starts = sorted_turns.withColumn("starts", F.filter(places, begins))
    until = lambda i: F.coalesce(F.get("starts", i + 1), F.size("turns"))
    merged = starts.select("conv_id", F.transform("starts", lambda at, i: F.slice("turns", at + 1, until(i) - at)).alias("merged"))

    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))

    def spoken(same_role: Column) -> Column:
        role = same_role[0]["role"]
        texts = F.transform(
            same_role,
            lambda t, i: F.array(
                segment(F.when(i == 0, _opening(role)).otherwise(NEXT), F.lit(False)),
                segment(escaped(t["text"]), role == "assistant"),
            ),
        )
        return F.concat(F.flatten(texts), F.array(segment(_end(role), F.lit(False))))

    return merged.select("conv_id", F.flatten(F.transform("merged", spoken)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt(segments: Column) -> Column:
    """The original texts of all segments under the loss mask, joined."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """The (role, text) turns that a formatted conversation was made of."""

    def of_block(block: Column) -> Column:
        role = F.when(F.lit(False), "")
        inner = F.when(F.lit(False), "")
        for name, (start, end) in MARKS.items():
            role = role.when(block.startswith(start), name)
            inner = inner.when(block.startswith(start), F.substring(block, F.lit(len(start) + 1), F.length(block) - len(start) - len(end)))
        role = role.otherwise(unescaped(F.substring_index(F.substring(block, F.lit(len(OTHER) + 1), F.length(block)), SAYS, 1)))
        after = F.instr(block, SAYS) + len(SAYS)
        inner = inner.otherwise(F.substring(block, after, F.length(block) - after + 1 - len(OTHER_END)))
        texts = F.split(inner, r"\[NEXT\]", -1)
        return F.transform(texts, lambda t: F.struct(role.alias("role"), unescaped(t).alias("text")))

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).*?(?:{_CLOSING})"), F.lit(0))
    return F.flatten(F.transform(blocks, of_block))


def digests(conversations: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: turns and learnt text, as counts and SHA-256."""
    whole = conversations.select("conv_id", formatted(F.col("segments")).alias("formatted"), learnt(F.col("segments")).alias("learnt"))
    read = whole.withColumn("turns", read_turns(F.col("formatted")))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


#: The same counts and digests as DuckDB SQL over `conversations`, but for the length of the formatted text.
CONVERSATION_DIGESTS_SQL = """
WITH turns AS (
  SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations)
SELECT conv_id, count(*) AS n_turns,
       sha256(string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS FIRST, role, text)) AS turns_sha256,
       coalesce(sum(length(text)) FILTER (WHERE role = 'assistant'), 0)::BIGINT AS loss_chars,
       sha256(coalesce(string_agg(text, '' ORDER BY turn NULLS FIRST, text) FILTER (WHERE role = 'assistant'), '')) AS loss_sha256
FROM turns GROUP BY conv_id
"""
