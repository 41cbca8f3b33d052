"""Turn conversations of any known layout into training text with a loss mask.

A table's nested field paths are hashed to a fingerprint, which selects the
mapping for its layout; in a table that unites several layouts, each row is read
by the one whose fields it fills.  Every mapping yields the same canonical rows,
one per turn; these are rendered with turn markers, and what the assistant says
is marked as the part that a model learns.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

START, END = "<|im_start|>", "<|im_end|>"

#: Other names of a role.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """All paths to plain fields, such as ``messages[].role``."""
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, prefix + "[]")
    return [prefix]


def fingerprint(paths: Iterable[str]) -> str:
    """Hash of a set of field paths, whatever their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


def _said(*turns: tuple[str, Column]) -> Column:
    return F.array(*(F.struct(F.lit(role).alias("role"), text.cast("string").alias("text")) for role, text in turns))


def _listed(column: str, role: str, text: str) -> Column:
    known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
    return F.transform(column, lambda m: F.struct(F.coalesce(F.try_element_at(known, F.lower(F.coalesce(m[role], F.lit("")))), m[role]).alias("role"), m[text].cast("string").alias("text")))


def _instructed() -> Column:
    given = F.col("input")
    return F.when(F.coalesce(F.length(given), F.lit(0)) > 0, F.concat_ws("\n\n", "instruction", given)).otherwise(F.col("instruction"))


#: Field paths of a layout, and its turns as an array; None where each row is already one turn.
LAYOUTS: dict[tuple[str, ...], Callable[[], Column] | None] = {
    ("role", "text", "turn"): None,
    ("messages[].content", "messages[].role"): lambda: _listed("messages", "role", "content"),
    ("conversations[].from", "conversations[].value"): lambda: _listed("conversations", "from", "value"),
    ("prompt", "response"): lambda: _said(("user", F.col("prompt")), ("assistant", F.col("response"))),
    ("completion", "prompt"): lambda: _said(("user", F.col("prompt")), ("assistant", F.col("completion"))),
    ("instruction", "output"): lambda: _said(("user", F.col("instruction")), ("assistant", F.col("output"))),
    ("input", "instruction", "output"): lambda: _said(("user", _instructed()), ("assistant", F.col("output"))),
}
_BY_FINGERPRINT = {fingerprint(paths): paths for paths in LAYOUTS}


def _turns(paths: tuple[str, ...]) -> Column:
    """What a row holds in one layout: array of turn, role and text."""
    if LAYOUTS[paths] is None:
        return F.array(F.struct(F.col("turn").cast("long").alias("turn"), F.col("role"), F.col("text").cast("string").alias("text")))
    return F.transform(LAYOUTS[paths](), lambda said, at: F.struct(at.cast("long").alias("turn"), said["role"].alias("role"), said["text"].alias("text")))


def _filled(paths: tuple[str, ...]) -> Column:
    """How many fields of a layout are neither null nor empty in a row."""
    there = (F.size(p.split("[]")[0]) > 0 if "[]" in p else F.length(F.col(p).cast("string")) > 0 for p in paths)
    return sum((F.coalesce(t, F.lit(False)).cast("int") for t in there), F.lit(0))


def canonical_turns(chats: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``role``, ``text``.

    Columns that no layout uses don't count.  If the rest matches no
    fingerprint, as where a table has fields of two layouts, each row is read
    by the layout of which it fills most fields; on a tie by the one with most
    fields in all, then by the first.
    """
    used = {p for paths in LAYOUTS for p in paths}
    present = [p for p in field_paths(chats.schema) if p in used]
    known = _BY_FINGERPRINT.get(fingerprint(present))
    fitting = [known] if known else sorted((p for p in LAYOUTS if set(p) <= set(present)), key=len, reverse=True)
    if not fitting:
        raise ValueError(f"no known chat layout among the fields {field_paths(chats.schema)}")
    key = F.col(conv_id).alias("conv_id")
    if len(fitting) == 1:
        return chats.select(key, "turn", "role", "text") if LAYOUTS[fitting[0]] is None else chats.select(key, F.inline(_turns(fitting[0])))
    most = F.greatest(*map(_filled, fitting))
    turns = F.when(_filled(fitting[0]) == most, _turns(fitting[0]))
    for paths in fitting[1:]:
        turns = turns.when(_filled(paths) == most, _turns(paths))
    return chats.select(key, F.inline(turns))


def escape(text: Column) -> Column:
    """``text`` without control strings: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role_in(role: Column) -> Column:
    """A role on one line, without control strings."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<"), F.lit("%3C"))


def _role_out(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``text`` and ``loss``.

    Turns follow each other by ``turn``, ties by role and text.  ``loss``
    lists start (from 0) and length, in characters of ``text``, of what the
    assistant says.  A null role or text is empty; repeated rows stay; rows
    with a null ``conv_id`` form one conversation; an empty table gives no rows.
    """
    head = F.concat(F.lit(START), _role_in(F.coalesce("role", F.lit(""))), F.lit("\n"))
    rows = turns.select("conv_id", "turn", "role", "text", head.alias("head"), escape(F.coalesce("text", F.lit(""))).alias("body"))
    rows = rows.withColumn("piece", F.concat("head", "body", F.lit(END + "\n")))
    earlier = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("at", F.coalesce(F.sum(F.length("piece").cast("long")).over(earlier), F.lit(0)))
    learned = F.when(F.col("role") == "assistant", F.struct((F.col("at") + F.length("head")).alias("start"), F.length("body").cast("long").alias("length")))
    pieces = F.sort_array(F.collect_list(F.struct("at", "piece", learned.alias("learned"))))
    chats = rows.groupBy("conv_id").agg(pieces.alias("pieces"))
    return chats.select("conv_id", F.array_join("pieces.piece", "").alias("text"), F.filter("pieces.learned", lambda x: x.isNotNull()).alias("loss"))


def read_turns(text: Column) -> Column:
    """The turns of a rendered conversation: array of role and text, as they were before."""

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substring(part, len(START) + 1, 2**31 - 1), "\n", 1)
        body = F.substring(part, F.length(role) + len(START) + 2, F.length(part))
        return F.struct(_role_out(role).alias("role"), unescape(body).alias("text"))

    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def read_loss(text: Column, loss: Column) -> Column:
    """All text under the loss mask, as it was before, nothing between."""
    spans = F.transform(loss, lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(spans, "")


def format_chats(chats: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """Render a table of conversations in any layout of LAYOUTS; see :func:`render`."""
    return render(canonical_turns(chats, conv_id))
