"""Chat formatting with typed content parts.

A turn is rendered as ``<turn role="ROLE">``, a newline, its parts, ``</turn>`` and a newline. Non-text parts
become placeholders such as ``<image n="1"/>``. Text and roles are XML-escaped so that their content cannot be
mistaken for a marker.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    format_string,
    isnotnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_sum,
    when,
)

from loadloom.llm.rows import text_or_empty

PART_SCHEMA = "STRUCT<type: STRING, text: STRING, uri: STRING, width: INT, height: INT, seconds: DOUBLE, pages: INT>"

_OPEN = '<turn role="'
_OPENED = '">\n'
_CLOSE = "</turn>\n"
_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), ('"', "&quot;"))


def escape(text: Column, quotes: bool = False) -> Column:
    """Escape text for a turn body, or for a marker attribute if ``quotes`` is set. Null becomes an empty string."""
    pairs = _ESCAPES if quotes else _ESCAPES[:2]
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[0]), lit(pair[1])),
        pairs,
        text_or_empty(text),
    )


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return reduce(
        lambda acc, pair: replace(acc, lit(pair[1]), lit(pair[0])),
        reversed(_ESCAPES),
        text,
    )


def text_parts(text: str | Column = "text") -> Column:
    """Build the ``parts`` array for a plain-text turn."""
    return array(struct(lit("text"), text, *[lit(None)] * 5).cast(PART_SCHEMA))


def _build_segment(
    kind: str,
    text: Column | None = None,
    uri: Column | None = None,
    tokens: Column | None = None,
) -> Column:
    """Build an output segment for text, a marker or an attachment. Only attachments have non-null ``tokens``."""
    return struct(
        lit(kind).alias("kind"),
        lit(text).cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("long").alias("tokens"),
    )


def _ceil_or_one(value: Column) -> Column:
    """Round a value up, defaulting to 1 if it is null, non-positive or non-finite."""
    return when((value > 0) & (value < float("inf")), ceil(value)).otherwise(
        lit(1).cast("long")
    )


@dataclass(frozen=True)
class PartVisitor:
    """Converts each content part to an output segment. Override methods to support other models.

    An attachment's token count is the number of tokens its placeholder expands to in the model: one per image
    patch, or a fixed number per second of audio or document page.
    """

    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type. A null type is treated as text, and an unknown type as a one-token file."""
        part_type = coalesce(part["type"], lit("text"))
        return (
            when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(_build_segment("file", uri=part["uri"], tokens=lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_segment("text", escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        patches = _ceil_or_one(part["width"] / self.patch_pixels) * _ceil_or_one(
            part["height"] / self.patch_pixels
        )
        return _build_segment("image", uri=part["uri"], tokens=patches)

    def visit_audio(self, part: Column) -> Column:
        return _build_segment(
            "audio",
            uri=part["uri"],
            tokens=_ceil_or_one(part["seconds"] * self.tokens_per_second),
        )

    def visit_document(self, part: Column) -> Column:
        return _build_segment(
            "document",
            uri=part["uri"],
            tokens=_ceil_or_one(part["pages"]) * self.tokens_per_page,
        )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    loss_role: str = "assistant",
    turns_per_record: int | None = None,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, and ``parts``, an array of ``PART_SCHEMA``) for training.

    Each conversation becomes one record, whose string must fit in a single task. Text is shuffled once. For unbounded
    logs, ``turns_per_record`` starts a new record whenever the turn number is a multiple of it, even if that separates
    a question from its answer.

    Returns ``conv_id``, ``record``, ``formatted``, ``loss_spans`` (the text parts of ``loss_role``), ``attachments``
    (``number``, ``kind``, ``uri``, ``tokens`` and the placeholder's span) and ``attachment_tokens``. Spans are
    ``start`` and ``end`` UTF-8 byte offsets, end exclusive. The token total is null on 64-bit overflow.

    Null roles, texts and parts are treated as empty, and text is never truncated. Turns with a null ``conv_id`` form
    one conversation. Null turn numbers sort last, and get a null ``record`` if ``turns_per_record`` is set. Ties are
    broken by role and content, and duplicate rows are preserved. Empty input produces empty output. Other columns
    are ignored, regardless of name.
    """
    record = (
        expr(f"turn DIV {int(turns_per_record)}")
        if turns_per_record
        else lit(0).cast("long")
    )
    keys = ["conv_id", "record"]
    parts = coalesce(transform("parts", visitor.visit), array()).alias("parts")
    df = turns.select(
        "conv_id",
        record.alias("record"),
        "turn",
        text_or_empty("role").alias("role"),
        parts,
    )

    record_window = Window.partitionBy(*keys)
    df = df.withColumn(
        "place",
        row_number().over(
            record_window.orderBy(asc_nulls_last("turn"), "role", "parts")
        ),
    )
    open_marker = _build_segment(
        "marker", concat(lit(_OPEN), escape(col("role"), quotes=True), lit(_OPENED))
    )
    turn_segments = concat(
        array(open_marker), "parts", array(_build_segment("marker", lit(_CLOSE)))
    )
    segments = df.select(*keys, "place", "role", posexplode(turn_segments)).select(
        *keys, "place", "role", "pos", "col.*"
    )

    cumulative_window = record_window.orderBy("place", "pos").rowsBetween(
        Window.unboundedPreceding, 0
    )
    segments = (
        segments.withColumn("number", count("tokens").over(cumulative_window))
        .withColumn(
            "text", coalesce("text", format_string('<%s n="%d"/>', "kind", "number"))
        )
        .withColumn("end", F.sum(octet_length("text")).over(cumulative_window))
        .withColumn("start", col("end") - octet_length("text"))
    )

    def collect_sorted(condition: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(condition, struct(*fields))))

    is_loss_target = (col("role") == loss_role) & (col("kind") == "text")
    return segments.groupBy(*keys).agg(
        array_join(collect_sorted(lit(True), "place", "pos", "text")["text"], "").alias(
            "formatted"
        ),
        collect_sorted(is_loss_target, "start", "end").alias("loss_spans"),
        collect_sorted(
            isnotnull("tokens"), "number", "kind", "uri", "tokens", "start", "end"
        ).alias("attachments"),
        try_sum(coalesce("tokens", lit(0))).alias("attachment_tokens"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted record into each turn's unescaped ``role`` and ``text``. Placeholders stay in the text."""

    def parse_turn(block: Column) -> Column:
        role = regexp_extract(block, f'^{_OPEN}([^"]*)', 1)
        text = substr(block, length(role) + len(_OPEN + _OPENED) + 1)
        return struct(unescape(role).alias("role"), unescape(text).alias("text"))

    return transform(
        F.filter(split(formatted, _CLOSE), lambda block: block != ""), parse_turn
    )


def extract_span_text(formatted: Column, spans: Column) -> Column:
    """Extract, concatenate and unescape the text covered by ``spans`` in a formatted record."""

    def slice_spans(data: Column) -> Column:
        return transform(
            spans,
            lambda span: substr(data, span.start + 1, span.end - span.start).cast(
                "string"
            ),
        )

    # Pass the bytes as a lambda argument so the record is encoded once rather than once per span.
    return unescape(
        array_join(transform(array(formatted.cast("binary")), slice_spans)[0], "")
    )


def summarize_records(records: DataFrame) -> DataFrame:
    """Compute per-record counts and digests from the formatted text, for validation against the original turns."""
    parsed = records.select(
        "conv_id",
        parse_turns(col("formatted")).alias("turns"),
        extract_span_text(col("formatted"), col("loss_spans")).alias("loss"),
        length("formatted").cast("long").alias("formatted_chars"),
        "attachment_tokens",
    )
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    return parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
        "attachment_tokens",
    )


def audit_text_conversations(turns: DataFrame) -> DataFrame:
    """Format plain ``text`` turns and parse them back, returning a round-trip summary per conversation."""
    return summarize_records(
        format_conversations(turns.withColumn("parts", text_parts()))
    )
