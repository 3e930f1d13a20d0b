r"""Rendering conversations as training text that parses back to the same turns.

A turn of the assistant is rendered as ``<s>text</s>`` and any other turn as
``[INST]role``, a line break, ``text[/INST]``.  A parser splits the rendered text
at these control strings and takes one backslash out of strings such as
``[\INST]``.  Where parsing a rendered turn doesn't give back that very turn,
because its text or role holds a control string, one more backslash is put into
each of them; then it does.  Texts without conflicts stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Control strings, possibly with backslashes after the opening bracket.
_CONTROL = r"([<\[])(\\*)(/?INST|/?s|NL)([>\]])"
_ESCAPED = r"([<\[])\\(\\*)(/?INST|/?s|NL)([>\]])"
_TURN = r"(?s)<s>.*?</s>|\[INST\].*?\[/INST\]"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in every control string."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3$4")


def unescape(text: Column) -> Column:
    """The reverse of ``escape``."""
    return F.regexp_replace(text, _ESCAPED, "$1$2$3$4")


def _render(role: Column, text: Column) -> Column:
    role = F.replace(role, F.lit("\n"), F.lit("[NL]"))
    return F.when(role == "assistant", F.concat(F.lit("<s>"), text, F.lit("</s>"))).otherwise(
        F.concat(F.lit("[INST]"), role, F.lit("\n"), text, F.lit("[/INST]"))
    )


def parse(formatted: Column) -> Column:
    """The turns in rendered text, as an array of structs of role and text."""

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substr(part, F.lit(7)), "\n", 1)
        start = F.char_length(role) + 8
        prompt = F.substr(part, start, F.char_length(part) - start - 6)
        answer = F.substr(part, F.lit(4), F.char_length(part) - 7)
        is_answer = F.startswith(part, F.lit("<s>"))
        return F.struct(
            F.when(is_answer, F.lit("assistant"))
            .otherwise(unescape(F.replace(role, F.lit("[NL]"), F.lit("\n"))))
            .alias("role"),
            unescape(F.when(is_answer, answer).otherwise(prompt)).alias("text"),
        )

    return F.transform(F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0)), turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text) into one text for each conversation.

    Returns conv_id, formatted, loss_spans (start, from 1, and length of every
    assistant text in ``formatted``, in code points: the loss mask) and round_trip,
    which says that parsing ``formatted`` gives the source's turns.  Turns are in
    order of ``turn``, nulls first; equal numbers are ordered by role and text, and
    repeated rows are repeated turns.  A null role or text is empty.
    """
    role, text = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text"))
    source = F.array(F.struct(F.col("role"), F.col("text")))
    plain = _render(F.col("role"), F.col("text"))
    rendered = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
        .withColumn("plain", plain)
        .withColumn(
            "rendered",
            F.when(parse(F.col("plain")) == source, F.col("plain")).otherwise(
                _render(escape(F.col("role")), escape(F.col("text")))
            ),
        )
        .drop("plain")
    )
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    before = F.sum(F.char_length("rendered")).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    placed = rendered.select(
        "conv_id",
        F.row_number().over(in_order).alias("place"),
        "role",
        "text",
        "rendered",
        (F.coalesce(before, F.lit(0)) + F.char_length(F.lit("<s>")) + 1).cast("int").alias("start"),
    )
    whole = placed.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "role", "text", "rendered", "start"))).alias("turns")
    )
    answers = F.filter("turns", lambda turn: turn["role"] == "assistant")
    markers = len("<s></s>")
    return (
        whole.select(
            "conv_id",
            F.array_join(F.transform("turns", lambda turn: turn["rendered"]), "").alias("formatted"),
            F.transform(
                answers,
                lambda turn: F.struct(
                    turn["start"].alias("start"),
                    (F.char_length(turn["rendered"]) - markers).alias("length"),
                ),
            ).alias("loss_spans"),
            F.transform(
                "turns", lambda turn: F.struct(turn["role"].alias("role"), turn["text"].alias("text"))
            ).alias("source"),
        )
        .withColumn("round_trip", parse(F.col("formatted")) == F.col("source"))
        .drop("source")
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda span: unescape(F.substr(formatted, span["start"], span["length"]))), ""
    )
