"""Formatting chat conversations as training text, with a mask of what the model learns.

The template puts each speaker's text between marks.  Neighbouring turns of one role share
a block.  Control strings inside a text are escaped, so that no text can open or close a
block, and every text can be read back exactly.  Only built-in Spark expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, NEXT, CLOSE = "[INST]", "<|next|>", "</s>"
LEARN = "[/INST]"
#: Strings that steer a model or mark the template; inside a text they are escaped.
CONTROLS = (OPEN, LEARN, NEXT, CLOSE, "<s>", "<<SYS>>", "<</SYS>>", "<|")
ESCAPE = "~"


def escape(text: Column) -> Column:
    """``text`` without any control string; ``unescape`` gives it back."""
    safe = F.replace(text, F.lit(ESCAPE), F.lit(f"{ESCAPE}0"))
    return reduce(lambda out, c: F.replace(out, F.lit(c[1]), F.lit(f"{ESCAPE}{c[0]}")), enumerate(CONTROLS, 1), safe)


def unescape(text: Column) -> Column:
    pairs = reversed(list(enumerate(CONTROLS, 1)))
    plain = reduce(lambda out, c: F.replace(out, F.lit(f"{ESCAPE}{c[0]}"), F.lit(c[1])), pairs, text)
    return F.replace(plain, F.lit(f"{ESCAPE}0"), F.lit(ESCAPE))


def format_conversations(
    turns: DataFrame, conversation: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text", learned_role: str = "assistant"
) -> DataFrame:
    """One row per conversation: its id and ``segments``, an array of (``text``, ``learned``).

    The segments' texts, joined, are the formatted conversation; ``learned`` is the loss mask,
    true for the learned role's texts only.  Turns are ordered by number (null last), then role
    and text; repeated rows stay.  A null text or role is empty.  A null id is a conversation.
    """
    turn = F.struct(
        F.col(order).isNull().alias("unnumbered"),
        F.col(order).alias("number"),
        escape(F.coalesce(F.col(role), F.lit(""))).alias("role"),
        escape(F.coalesce(F.col(text), F.lit(""))).alias("text"),
    )
    sorted_turns = turns.groupBy(F.col(conversation).alias("conversation_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def segments(item: Column, at: Column) -> Column:
        before, after = F.get("turns", at - 1)["role"], F.get("turns", at + 1)["role"]
        joined, goes_on = F.coalesce(before == item["role"], F.lit(False)), F.coalesce(after == item["role"], F.lit(False))
        opening = F.when(joined, F.lit(NEXT)).otherwise(F.concat(F.lit(OPEN), item["role"], F.lit(LEARN)))
        pieces = [(opening, F.lit(False)), (item["text"], item["role"] == learned_role), (F.when(goes_on, "").otherwise(CLOSE), F.lit(False))]
        return F.array(*(F.struct(piece.alias("text"), learned.alias("learned")) for piece, learned in pieces))

    return sorted_turns.select(F.col("conversation_id").alias(conversation), F.flatten(F.transform("turns", segments)).alias("segments"))


def formatted_text(segments: str = "segments") -> Column:
    """The whole formatted conversation."""
    return F.array_join(F.col(segments)["text"], "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (``role``, ``text``) in order."""
    blocks = F.filter(F.split(formatted, r"\Q" + CLOSE + r"\E", -1), lambda block: block != "")

    def block_turns(block: Column) -> Column:
        role = F.substring_index(F.substring(block, len(OPEN) + 1, 2**31 - 1), LEARN, 1)
        texts = F.substring(block, F.length(role) + len(OPEN) + len(LEARN) + 1, F.lit(2**31 - 1))
        return F.transform(F.split(texts, r"\Q" + NEXT + r"\E", -1), lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(blocks, block_turns))
