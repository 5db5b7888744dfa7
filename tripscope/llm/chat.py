"""Chat formatting: typed message parts become one marked string with a loss mask.

Everything here is built from Spark column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"

#: Control strings of common chat templates, this one's first, without their first character.
CONTROL_TAILS = (
    r"\|im_start\|>|\|im_end\|>|\|image\|>|\|audio\|>|\|document\|>|\|endoftext\|>|/?s>|/?INST\]|</?SYS>>"
)

#: Placeholder and fixed token count of each kind of attachment; a document
#: counts one token for every started ``DOCUMENT_BYTES`` of its size.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
IMAGE_TILE, IMAGE_TOKENS = 336, 144
AUDIO_TOKENS_PER_SECOND = 25
DOCUMENT_BYTES = 4

PART_SCHEMA = "array<struct<type:string,text:string,uri:string,width:int,height:int,seconds:double,bytes:long>>"


def escape_controls(text: Column) -> Column:
    """Put a backslash behind the first character of every control string.

    Strings that already look escaped get one backslash more, so
    :func:`unescape_controls` restores every text exactly.
    """
    return F.regexp_replace(text, rf"([<\[])(\\*)(?={CONTROL_TAILS})", r"$1\\$2")


def unescape_controls(text: Column) -> Column:
    """The original of a text written by :func:`escape_controls`."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*)(?={CONTROL_TAILS})", "$1$2")


def escape_role(role: Column) -> Column:
    """A role name on one line, reversibly."""
    return escape_controls(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def unescape_role(role: Column) -> Column:
    """The original of a role written by :func:`escape_role`."""
    broken = F.regexp_replace(unescape_controls(role), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
    return F.replace(broken, F.lit("\\\\"), F.lit("\\"))


def text_parts(text: Column) -> Column:
    """A message's plain text as its only typed part."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("uri", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("bytes", "long"))]
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *nothing))


def _visit(part: Column) -> Column:
    """One part as the text it adds, the attachment it refers to and the tokens that stands for."""
    kind = part["type"]
    tiles = F.ceil(F.coalesce(part["width"], F.lit(1)) / IMAGE_TILE) * F.ceil(F.coalesce(part["height"], F.lit(1)) / IMAGE_TILE)
    tokens = (
        F.when(kind == "image", tiles * IMAGE_TOKENS)
        .when(kind == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * AUDIO_TOKENS_PER_SECOND))
        .when(kind == "document", F.ceil(F.coalesce(part["bytes"], F.lit(0)) / DOCUMENT_BYTES))
        .otherwise(0)
    )
    shown = F.lit(None).cast("string")
    for name, placeholder in PLACEHOLDERS.items():
        shown = F.when(kind == name, F.lit(placeholder)).otherwise(shown)
    attached = kind.isin(*PLACEHOLDERS)
    return F.struct(
        shown.alias("placeholder"),
        F.coalesce(part["text"], F.lit("")).alias("text"),
        F.when(attached, part["uri"]).alias("uri"),
        F.when(attached, kind).alias("type"),
        tokens.cast("long").alias("tokens"),
    )


def flatten_parts(parts: Column) -> Column:
    """Typed parts flattened in order: ``content``, its ``attachments`` and their token count.

    Text parts are escaped, neighbouring ones together, so that no control
    string can be put together from several parts; image, audio and document parts become one
    placeholder each and an entry ``(type, uri, tokens)`` in the same order.
    A part of another or no type counts as text.  NULL parts add nothing.
    """
    visited = F.transform(F.filter(F.coalesce(parts, F.array().cast(PART_SCHEMA)), lambda p: p.isNotNull()), _visit)
    attachments = F.filter(visited, lambda p: p["type"].isNotNull())
    # Text is held back until a placeholder or the end shows that no more text follows it.
    content = F.aggregate(
        visited,
        F.struct(F.lit("").alias("done"), F.lit("").alias("text")),
        lambda so_far, p: F.when(
            p["placeholder"].isNull(), F.struct(so_far["done"].alias("done"), F.concat(so_far["text"], p["text"]).alias("text"))
        ).otherwise(F.struct(F.concat(so_far["done"], escape_controls(so_far["text"]), p["placeholder"]).alias("done"), F.lit("").alias("text"))),
        lambda so_far: F.concat(so_far["done"], escape_controls(so_far["text"])),
    )
    return F.struct(
        content.alias("content"),
        F.transform(attachments, lambda p: F.struct(p["type"], p["uri"], p["tokens"])).alias("attachments"),
        F.aggregate(visited, F.lit(0).cast("long"), lambda total, p: total + p["tokens"]).alias("tokens"),
    )


def format_conversations(
    messages: DataFrame, conversation: str, turn: str, role: str, parts: Column, trained_role: str = "assistant"
) -> DataFrame:
    """One marked string per conversation, with loss mask and attachments.

    A turn reads ``<|im_start|>role``, a line break, its content and
    ``<|im_end|>``.  Returns ``conversation, formatted, loss_spans,
    attachments, attachment_tokens``.  ``loss_spans`` lists (start, length)
    of the contents of ``trained_role`` in code points of ``formatted``,
    counted from 0; ``attachments`` follow the order of their placeholders.

    Turns are ordered by number; those without one come first, and equal
    numbers are ordered by role and content.  A NULL role or text counts as
    empty; a repeated row is a turn of its own.  Rows without a conversation
    form one conversation of their own.  An empty table gives an empty
    result.  A conversation's turns meet in one row, which is the result.
    """
    marked = messages.select(
        F.col(f"`{conversation}`").alias("conversation"),
        F.col(f"`{turn}`").alias("turn"),
        F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
        flatten_parts(parts).alias("flat"),
    ).select("conversation", "turn", "role", F.concat(F.lit(TURN_START), escape_role(F.col("role")), F.lit("\n")).alias("head"), "flat.*")
    size = F.length("head") + F.length("content") + len(TURN_END)
    in_order = Window.partitionBy("conversation").orderBy(F.asc_nulls_first("turn"), "role", "content")
    placed = marked.withColumn("start", F.sum(size).over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - size)
    turn_fields = F.struct("start", "role", "head", "content", "attachments", "tokens")
    grouped = placed.groupBy("conversation").agg(F.array_sort(F.collect_list(turn_fields)).alias("turns"), F.sum("tokens").alias("attachment_tokens"))
    trained = F.filter("turns", lambda t: t["role"] == trained_role)
    return grouped.select(
        "conversation",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["content"], F.lit(TURN_END))), "").alias("formatted"),
        F.transform(
            trained, lambda t: F.struct((t["start"] + F.length(t["head"])).alias("start"), F.length(t["content"]).alias("length"))
        ).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"),
        "attachment_tokens",
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), controls unescaped."""
    pieces = F.filter(F.split(formatted, rf"\Q{TURN_END}\E"), lambda p: p != "")
    bodies = F.transform(pieces, lambda p: F.substring(p, len(TURN_START) + 1, 2**31 - 1))
    return F.transform(
        bodies,
        lambda b: F.struct(
            unescape_role(F.substring_index(b, "\n", 1)).alias("role"),
            unescape_controls(F.substr(b, F.locate("\n", b) + 1)).alias("text"),
        ),
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under a loss mask, controls unescaped, nothing between the spans."""
    return F.array_join(F.transform(spans, lambda s: unescape_controls(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"]))), "")


def formatting_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of formatted conversations, read back from the formatted strings.

    ``turns_sha256`` covers role, line break, text and line break of every
    turn; ``loss_sha256`` covers the text under the loss mask.
    """
    read = formatted.select(
        "conversation",
        "formatted",
        read_turns(F.col("formatted")).alias("turns"),
        masked_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        "attachment_tokens",
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
