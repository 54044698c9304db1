"""Chat formatting: conversations to one training text with a loss mask.

A declarative template says how a turn is written, which roles are learned
and which role may follow which. Texts are escaped so that nothing in them
can be read as a control string, and :func:`read_turns` restores them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """How conversations are written.

    ``controls`` are the strings that texts must not contain: the template's
    own marks and those of common chat models. Each needs two characters or
    more. ``follows`` is the state machine: for each role, the roles that may
    come next; "" stands for the start. ``last`` are the roles that may end.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>")
    learned: tuple[str, ...] = ("assistant",)
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",),
    })
    last: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn_start, self.role_end, self.turn_end, *self.reserved)

    def _after_first(self, backslashes: str) -> str:
        """Pattern for the place after a control string's first character, with what must follow."""
        return "|".join(
            f"(?<={re.escape(c[0])}){backslashes}(?=\\\\*{re.escape(c[1:])})" for c in self.controls
        )

    def escape(self, text: Column) -> Column:
        """Put a backslash after the first character of every control string.

        One more is added where the text has backslashes there already, so
        that :meth:`unescape` restores every text.
        """
        return F.regexp_replace(text, self._after_first(""), "\\\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self._after_first("\\\\"), "")


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), conv_col: str = "conv_id",
    turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """(conv_id, valid, segments, formatted) with one row per conversation.

    ``segments`` are (text, loss) pieces whose texts, joined, are
    ``formatted``; ``loss`` is true for exactly the texts of learned roles.
    ``valid`` says whether the roles follow the template's state machine; a
    conversation that doesn't is formatted all the same. Turns are ordered by
    number, nulls first, then role and text; repeated rows stay repeated. A
    null role or text is written as an empty one. Rows with a null
    conversation id form one conversation. A conversation becomes one row, so
    it must fit in one.
    """
    rows = turns.select(
        F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    steps = F.array(*[F.concat_ws(">", F.lit(a), F.lit(b)) for a, after in template.follows.items() for b in after])
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    step = F.concat_ws(">", F.lag("role", 1, "").over(order), "role")
    ends = F.lead("role").over(order).isNotNull() | F.col("role").isin(*template.last)
    checked = rows.select("*", F.row_number().over(order).alias("place"), (F.array_contains(steps, step) & ends).alias("fits"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    pieces = F.array(
        segment(F.concat(F.lit(template.turn_start), template.escape(F.col("role")), F.lit(template.role_end)), F.lit(False)),
        segment(template.escape(F.col("text")), F.col("role").isin(*template.learned)),
        segment(F.lit(template.turn_end), F.lit(False)),
    )
    whole = checked.select("conv_id", "place", "fits", pieces.alias("pieces")).groupBy("conv_id").agg(
        F.bool_and("fits").alias("valid"), F.array_sort(F.collect_list(F.struct("place", "pieces"))).alias("parts")
    )
    joined = whole.select("conv_id", "valid", F.flatten("parts.pieces").alias("segments"))
    return joined.select("*", F.array_join("segments.text", "").alias("formatted"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The (role, text) turns of a formatted conversation, restored from its marks."""
    # The text after the last mark is empty.
    turns = F.split(formatted, re.escape(template.turn_end), -1)
    turns = F.slice(turns, 1, F.size(turns) - 1)

    def turn(written: Column) -> Column:
        parts = F.split(written, re.escape(template.role_end), 2)
        role = F.substring(parts[0], len(template.turn_start) + 1, 1 << 30)
        return F.struct(template.unescape(role).alias("role"), template.unescape(parts[1]).alias("text"))

    return F.transform(turns, turn)
