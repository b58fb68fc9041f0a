"""Chat formatting with typed content parts, using only built-in Spark functions.

A turn is rendered as ``<|im_start|>role\\ncontent<|im_end|>\\n``. Its content concatenates its parts in order: text
inline, and a placeholder such as ``<|image|>`` for each attachment. Every special token starts with ``<|``, which
escaped text cannot contain: a backslash is inserted after each ``<`` that precedes ``|`` or a backslash, or ends a part.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyfall.functions.numbers import or_zero
from tallyfall.operators.ranking import with_running_totals
from tallyfall.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

PART = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"
PART_TYPES = ("text", "image", "audio", "document")

# Replaces newlines in a role, since a literal newline would terminate the header.
_ROLE_BREAK = "<|newline|>"


def escape(text: Column) -> Column:
    """Escape any sequence that could start a special token. Null becomes an empty string."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape``. Also works on a concatenation of escaped strings."""
    return F.replace(text, F.lit("<\\"), F.lit("<"))


def text_parts(text: Column | str) -> Column:
    """Build the parts array for a text-only turn."""
    return F.array(
        F.struct(F.lit("text"), text, *(F.lit(None) for _ in range(5))).cast(PART)
    )


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part as ``text`` and estimates the ``tokens`` it expands to in a model's context.

    Text tokens are estimated from byte length. An attachment without size metadata counts as one token. Override a
    ``visit_`` method for a model with different rules.
    """

    bytes_per_token: float = 4.0
    patch_pixels: int = 28
    tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Dispatch on the part type. A null part or type is treated as text; unknown types get a generic placeholder."""
        branches = (
            F.when(
                _type_of(part) == part_type, getattr(self, f"visit_{part_type}")(part)
            )
            for part_type in PART_TYPES
        )
        return F.coalesce(*branches, _placeholder("attachment", F.lit(1)))

    def visit_text(self, part: Column) -> Column:
        token_count = F.ceil(
            or_zero(F.octet_length(part["text"])) / self.bytes_per_token
        )
        return F.struct(escape(part["text"]).alias("text"), token_count.alias("tokens"))

    def visit_image(self, part: Column) -> Column:
        grid_width, grid_height = (
            F.ceil(part[dim] / self.patch_pixels) for dim in ("width", "height")
        )
        return _placeholder("image", grid_width * grid_height)

    def visit_audio(self, part: Column) -> Column:
        return _placeholder("audio", F.ceil(part["seconds"] * self.tokens_per_second))

    def visit_document(self, part: Column) -> Column:
        return _placeholder(
            "document", part["pages"].cast("long") * self.tokens_per_page
        )


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor | None = None,
    turns_per_segment: int = 1024,
    loss_role: str = "assistant",
) -> DataFrame:
    """Format rows of ``conv_id, turn, role, parts`` into one row per ``conv_id``, ``segment`` and ``page``.

    - ``text`` and ``n_turns``: the formatted turns and their count
    - ``loss_spans``: ``start`` and ``length``, in UTF-8 bytes, of each text part of ``loss_role``
    - ``attachments``: the ``type``, ``uri``, ``tokens`` and ``start`` of each placeholder, in order
    - ``expanded_tokens``: the token count of all parts, plus three for each turn's markers and role

    A segment covers ``turns_per_segment`` turn numbers and each page holds at most that many rows, so no task collects
    an unbounded conversation; concatenating the pages in order gives the full text. Rows with a null turn number form
    the last segment, whose number is null. Rows with duplicate turn numbers are all kept, ordered by role and then by
    content. Only those two cases produce pages beyond 0. A null role or text is treated as empty, rows with a null
    ``conv_id`` form one separate conversation, and other columns are ignored.
    """
    visitor = visitor or PartVisitor()

    def render_part(part: Column) -> Column:
        return (
            visitor.visit(part)
            .withField("type", _type_of(part))
            .withField("uri", part["uri"])
        )

    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit(_ROLE_BREAK))
    rendered_df = turns_df.select(
        "conv_id",
        F.floor(F.col("turn") / turns_per_segment).alias("segment"),
        "turn",
        "role",
        F.concat(F.lit(TURN_START), role, F.lit("\n")).alias("header"),
        F.transform(parts, render_part).alias("pieces"),
    )

    rendered_parts = F.col("pieces")
    text = F.concat("header", F.array_join(rendered_parts["text"], ""), F.lit(TURN_END))
    sort_cols = F.asc_nulls_last("turn"), F.asc_nulls_last("role"), rendered_parts
    page_window = Window.partitionBy("conv_id", "segment", "page").orderBy(*sort_cols)
    turn_offset = or_zero(
        F.sum(F.octet_length(text)).over(
            page_window.rowsBetween(Window.unboundedPreceding, -1)
        )
    )

    def add_byte_span(part: Column, index: Column) -> Column:
        content_start = F.col("start") + F.octet_length("header")
        start = F.aggregate(
            F.slice(rendered_parts, 1, index),
            content_start,
            lambda acc, x: acc + F.octet_length(x["text"]),
        )
        return (
            part.withField("start", start)
            .withField("length", F.octet_length(part["text"]))
            .dropFields("text")
        )

    def is_loss_target(part: Column) -> Column:
        return (part["type"] == "text") & (F.col("role") == loss_role)

    def select_parts(predicate: Callable[[Column], Column], *fields: str) -> Column:
        matching_parts = F.filter(F.transform(rendered_parts, add_byte_span), predicate)
        return F.transform(
            matching_parts,
            lambda part: F.struct(*(part[name].alias(name) for name in fields)),
        )

    turn = F.struct(
        "start",
        text.alias("text"),
        select_parts(is_loss_target, "start", "length").alias("spans"),
        select_parts(
            lambda part: part["type"] != "text", "type", "uri", "tokens", "start"
        ).alias("attachments"),
    )
    token_count = F.aggregate(
        rendered_parts["tokens"], F.lit(3).cast("long"), lambda acc, x: acc + x
    )
    return (
        _with_pages(rendered_df, sort_cols, turns_per_segment)
        .withColumn("start", turn_offset)
        .groupBy("conv_id", "segment", "page")
        .agg(
            F.sort_array(F.collect_list(turn)).alias("turns"),
            F.sum(token_count).alias("expanded_tokens"),
        )
        .select(
            "conv_id",
            "segment",
            "page",
            F.size("turns").cast("long").alias("n_turns"),
            F.array_join("turns.text", "").alias("text"),
            F.flatten("turns.spans").alias("loss_spans"),
            F.flatten("turns.attachments").alias("attachments"),
            "expanded_tokens",
        )
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into each turn's ``role`` and unescaped ``text``. Placeholders are left unchanged."""

    def parse_turn(block: Column) -> Column:
        header_end = F.instr(block, "\n")
        role = F.substring(block, len(TURN_START) + 1, header_end - len(TURN_START) - 1)
        return F.struct(
            unescape(F.replace(role, F.lit(_ROLE_BREAK), F.lit("\n"))).alias("role"),
            unescape(F.substr(block, header_end + 1)).alias("text"),
        )

    return F.transform(
        F.filter(F.split(text, rf"\Q{TURN_END}\E"), lambda block: block != ""),
        parse_turn,
    )


def masked_text(text: Column, spans: Column) -> Column:
    """Return the concatenated, unescaped text covered by the loss spans."""

    def extract_spans(encoded: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.substring(encoded, span["start"] + 1, span["length"]).cast(
                "string"
            ),
        )

    return unescape(
        F.array_join(
            F.flatten(F.transform(F.array(text.cast("binary")), extract_spans)), ""
        )
    )


def _with_pages(
    turns_df: DataFrame, sort_cols: Sequence[Column], page_size: int
) -> DataFrame:
    """Add a ``page`` column. Only oversized segments get row numbers, using range partitioning to spread the work."""
    key = F.struct("conv_id", "segment")
    segment_counts_df = turns_df.groupBy("conv_id", "segment").count()
    oversized_keys_df = materialize(
        segment_counts_df.where(F.col("count") > page_size).select(key.alias("key"))
    )
    paged_df = turns_df.withColumn("page", F.lit(0).cast("long"))
    if oversized_keys_df.isEmpty():
        return paged_df
    keyed_df = paged_df.withColumn("key", key)
    oversized_df = materialize(
        keyed_df.join(oversized_keys_df, "key", "semi").withColumn(
            "arrival", F.monotonically_increasing_id()
        )
    )
    numbered_df = with_running_totals(
        oversized_df, ["key"], [*sort_cols, "arrival"], {"rows": F.lit(1)}
    )
    numbered_df = numbered_df.withColumn(
        "page", F.floor((F.col("running_rows") - 1) / page_size)
    )
    return (
        keyed_df.join(oversized_keys_df, "key", "anti")
        .select(*paged_df.columns)
        .union(numbered_df.select(*paged_df.columns))
    )


def _type_of(part: Column) -> Column:
    return F.coalesce(part["type"], F.lit("text"))


def _placeholder(part_type: str, token_count: Column) -> Column:
    return F.struct(
        F.lit(f"<|{part_type}|>").alias("text"),
        F.greatest(token_count, F.lit(1)).cast("long").alias("tokens"),
    )
