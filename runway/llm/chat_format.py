"""Chats of different layouts as one canonical form, and as marked training text.

Data sets hold chats as rows per turn, as message lists, or as prompt and answer
columns. A layout is recognised by the hash of its nested field paths, which selects a
declarative mapping to canonical turns. The turns of a chat are then written with control
marks; marks that occur inside a text are escaped, so the chat can be read back exactly.
Everything here is Spark column expressions.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from runway.sources.tables import read_table

TURN, BODY, END = "<|turn|>", "<|text|>", "<|end|>"

# Control strings of this and other widespread templates: a first character, then the rest.
# An escape is a backslash between the two; strings that already hold some get one more.
_HEAD = r"([<\[])"
_REST = r"(\||/?s>|/?INST\]|</?SYS>>|/?SYS>>)"


class Layout(NamedTuple):
    """Field paths that mark a layout, and SQL giving its turns.

    ``turns`` is an expression over the row: an array of ``struct<turn, role, text>``.
    """

    name: str
    paths: tuple[str, ...]
    turns: str


def _listed(field: str, role: str, text: str) -> str:
    return f"transform({field}, (m, i) -> struct(bigint(i) AS turn, m.{role} AS role, m.{text} AS text))"


def _spoken(*parts: tuple[str, str]) -> str:
    turns = (f"struct({i}L AS turn, '{r}' AS role, {t} AS text)" for i, (r, t) in enumerate(parts))
    return f"array({', '.join(turns)})"


LAYOUTS = (
    Layout(
        "turn rows",
        ("turn", "role", "text"),
        "array(struct(bigint(turn) AS turn, role, text))",
    ),
    Layout(
        "messages",
        ("messages", "messages.role", "messages.content"),
        _listed("messages", "role", "content"),
    ),
    Layout(
        "from and value",
        ("conversations", "conversations.from", "conversations.value"),
        _listed("conversations", "`from`", "value"),
    ),
    Layout(
        "instruction, input and output",
        ("instruction", "input", "output"),
        _spoken(("user", "concat_ws('\\n\\n', instruction, nullif(input, ''))"), ("assistant", "output")),
    ),
    Layout(
        "instruction and output",
        ("instruction", "output"),
        _spoken(("user", "instruction"), ("assistant", "output")),
    ),
    Layout(
        "prompt and response",
        ("prompt", "response"),
        _spoken(("user", "prompt"), ("assistant", "response")),
    ),
)


def field_paths(kind: T.DataType, parent: str = "") -> list[str]:
    """Dotted paths of all fields of a schema; list items count as their list."""
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, parent)
    if not isinstance(kind, T.StructType):
        return []
    found = []
    for field in kind.fields:
        path = f"{parent}.{field.name}" if parent else field.name
        found += [path, *field_paths(field.dataType, path)]
    return found


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """Order-free digest of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(set(paths))).encode()).hexdigest()


def layout_of(schema: T.StructType, layouts: tuple[Layout, ...] = LAYOUTS) -> Layout:
    """The layout whose fingerprint the schema has; fields that no layout names don't count.

    A table that mixes the fields of several layouts has the fingerprint of none. It takes the
    first layout of which it has all fields.
    """
    known = {fingerprint(layout.paths): layout for layout in layouts}
    named = {path for layout in layouts for path in layout.paths}
    present = named.intersection(field_paths(schema))
    found = known.get(fingerprint(tuple(present)))
    found = found or next((layout for layout in layouts if present.issuperset(layout.paths)), None)
    if not found:
        raise ValueError(f"no chat layout has the fields {sorted(field_paths(schema))}")
    return found


def canonical_turns(records: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """``conv_id, turn, role, text``: one row per turn, whatever the layout of ``records``."""
    layout = layout_of(records.schema)
    turns = F.explode(F.expr(layout.turns)).alias("_turn")
    return records.select(F.col(conv_id).alias("conv_id"), turns).select("conv_id", "_turn.*")


def escape(text: Column) -> Column:
    """Break every control string in ``text`` by a backslash after its first character."""
    return F.regexp_replace(text, _HEAD + r"(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, _HEAD + r"\\(\\*)" + _REST, "$1$2$3")


def format_chats(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text per chat: ``conv_id, formatted, loss_spans``.

    ``loss_spans`` lists the ``start`` (from 0) and ``length`` in characters of each text
    spoken by ``learn``, which is what the loss covers. Turns are ordered by turn number
    (nulls first), then role and text; repeated rows are repeated turns. A null role or
    text reads as empty. Rows without a ``conv_id`` form one chat. The chats of one
    ``conv_id`` are one text and so meet in one task; nothing else does.
    """
    parts = F.transform(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))),
        lambda t: F.struct(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(BODY)).alias("head"),
            escape(t["text"]).alias("body"),
            (t["role"] == learn).alias("learnt"),
        ),
    )
    whole = F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast(_SPANS).alias("spans"))

    def add_span(state: Column, part: Column) -> Column:
        body_at = state["at"] + F.length(part["head"])
        span = F.struct(body_at.alias("start"), F.length(part["body"]).alias("length"))
        return F.struct(
            (body_at + F.length(part["body"]) + len(END)).alias("at"),
            F.when(part["learnt"], F.array_append(state["spans"], span))
            .otherwise(state["spans"])
            .cast(_SPANS)
            .alias("spans"),
        )

    filled = turns.select(
        "conv_id", "turn", *[F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")]
    )
    return (
        filled.groupBy("conv_id")
        .agg(parts.alias("parts"))
        .select(
            "conv_id",
            whole.alias("formatted"),
            F.aggregate("parts", start, add_span, lambda s: s["spans"]).alias("loss_spans"),
        )
    )


_SPANS = "array<struct<start: int, length: int>>"


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted chat, as an array of ``struct<role, text>``."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda piece: piece != "")
    return F.transform(
        pieces,
        lambda piece: F.struct(
            unescape(F.substring_index(F.substring(piece, len(TURN) + 1, 1 << 30), BODY, 1)).alias("role"),
            unescape(F.substring_index(piece, BODY, -1)).alias("text"),
        ),
    )


def learnt_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order and without separators."""
    cut = F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"])))
    return F.array_join(cut, "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Turn count, digests and lengths of formatted chats, all read back from their text."""
    return (
        chats.withColumn("turns", read_turns(F.col("formatted")))
        .withColumn("learnt", learnt_text(F.col("formatted"), F.col("loss_spans")))
        .select(
            "conv_id",
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
                256,
            ).alias("turns_sha256"),
            F.length("learnt").cast("long").alias("loss_chars"),
            F.sha2("learnt", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def conversations(spark: SparkSession, folder: str) -> DataFrame:
    """All rows of ``conversations`` as canonical turns."""
    return canonical_turns(read_table(spark, folder, "conversations"))
