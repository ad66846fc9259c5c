"""Format conversations of typed content parts as training text, using only Spark SQL.

Each turn is rendered as ``<|im_start|>role``, a newline, its newline-separated parts, and
``<|im_end|>`` followed by a newline. A visitor flattens the parts: text is rendered inline, while
images, audio and documents become placeholders such as ``<|image|>``, each with a record of its
source and expanded token count.

Every special token starts with ``<|``. To prevent token injection, `escape` inserts an extra
backslash between those two characters, and `unescape` removes it. Roles are URL-encoded.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    length,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from jobsieve.operators.columns import with_computed_columns
from jobsieve.operators.groups import collect_ordered_list

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PART_SEPARATOR = "\n"

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
PARTS_SCHEMA = f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in PART_FIELDS.items())}>>"


def escape(text: Column) -> Column:
    """Escape every ``<|`` so the text cannot contain a special token."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Reverse `escape`."""
    return regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def build_content_part(part_type: str, **fields: Column) -> Column:
    """Build a content part struct of type ``part_type`` from a subset of `PART_FIELDS`."""
    fields["type"] = lit(part_type)
    values = (
        lit(fields.get(name)).cast(dtype).alias(name)
        for name, dtype in PART_FIELDS.items()
    )
    return struct(*values)


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a content part into ``text`` and ``tokens``, plus attachment ``kind`` and ``uri``.

    To support a new part type, subclass and add a ``visit_<type>`` method. The size settings match
    the model's encoders; token counts for text are estimated from its length.
    """

    chars_per_token: int = 4
    patch_pixels: int = 28
    default_image_pixels: int = 448
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        part_type = lower(coalesce(part["type"], lit("text")))
        flattened_part = self.unknown(part)
        for name in dir(self):
            if name.startswith("visit_"):
                visited = getattr(self, name)(part)
                flattened_part = when(
                    part_type == name.removeprefix("visit_"), visited
                ).otherwise(flattened_part)
        return flattened_part

    def visit_text(self, part: Column) -> Column:
        text = coalesce(part["text"], lit(""))
        return _build_flattened_part(
            escape(text), length(text) / self.chars_per_token, None, lit(None)
        )

    def visit_image(self, part: Column) -> Column:
        patch_cols, patch_rows = (
            ceil(_size(part[dimension], self.default_image_pixels) / self.patch_pixels)
            for dimension in ("width", "height")
        )
        return self.attachment("image", part, patch_cols * patch_rows)

    def visit_audio(self, part: Column) -> Column:
        tokens = _size(part["seconds"], 1) * self.audio_tokens_per_second
        return self.attachment("audio", part, tokens)

    def visit_document(self, part: Column) -> Column:
        return self.attachment(
            "document", part, _size(part["pages"], 1) * self.tokens_per_page
        )

    def unknown(self, part: Column) -> Column:
        return self.attachment("attachment", part, lit(1))

    def attachment(self, kind: str, part: Column, tokens: Column) -> Column:
        return _build_flattened_part(lit(f"<|{kind}|>"), tokens, kind, part["uri"])


def _build_flattened_part(
    text: Column, tokens: Column, kind: str | None, uri: Column
) -> Column:
    return struct(
        text.alias("text"),
        ceil(tokens).alias("tokens"),
        lit(kind).cast("string").alias("kind"),
        uri.cast("string").alias("uri"),
    )


def _size(value: Column, default: int) -> Column:
    return when((value > 0) & (value < 2**31), value.cast("double")).otherwise(default)


def format_conversations(
    turns_df: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format turns (``conv_id``, ``turn``, ``role``, ``parts`` as `PARTS_SCHEMA`) in one shuffle.

    Returns one row per ``conv_id`` and ``segment``, a range of ``turns_per_segment`` turn numbers.
    A typical conversation fits in one segment. Very long ones are split across tasks; concatenate
    their segments in order to get the full text. The other output columns are:

    - ``text`` and ``n_turns``;
    - ``loss_spans``: the zero-based ``start`` and ``length``, in characters, of the body of each
      ``trained_role`` turn;
    - ``attachments``: the ``start``, ``turn``, ``kind``, ``uri`` and ``tokens`` of each
      placeholder, in order;
    - ``expanded_tokens``: the total token count of all parts after placeholder expansion.

    Null roles, texts, parts and part lists are treated as empty. Untyped parts are treated as text,
    and missing or invalid sizes use a default. Null IDs are grouped into one conversation, and null
    turn numbers into a segment that sorts first. Ties on turn number are broken by role and
    content, and rows are not deduplicated. Text is never truncated. Extra columns are ignored, and
    empty input produces no rows.
    """
    role = coalesce("role", lit("")).alias("role")
    segment = floor(col("turn") / turns_per_segment).alias("segment")
    flattened_parts = transform(coalesce("parts", array()), visitor.visit)
    df = with_computed_columns(
        turns_df.select("conv_id", segment, "turn", role, "parts"), flat=flattened_parts
    )
    df = df.select(
        "conv_id",
        "segment",
        "turn",
        "role",
        array_join("flat.text", PART_SEPARATOR).alias("body"),
        _array_sum(col("flat.tokens")).alias("tokens"),
        _extract_attachments(col("flat")).alias("attachments"),
    )

    header = concat(lit(TURN_START), url_encode("role"), lit("\n"))
    turn_length = length(header) + length("body") + len(TURN_END)
    window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "body", "attachments"
    )
    end_offset = F.sum(turn_length).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    df = df.withColumn("start", end_offset - len(TURN_END) - length("body"))
    span = struct("start", length("body").alias("length"))
    shifted_attachments = transform(
        "attachments", lambda a: a.withField("start", a["start"] + col("start"))
    )
    ordered_turns = collect_ordered_list(
        concat(header, "body", lit(TURN_END)), ["start"]
    )
    return df.groupBy("conv_id", "segment").agg(
        array_join(ordered_turns, "").alias("text"),
        count("*").alias("n_turns"),
        sort_array(collect_list(when(df.role == trained_role, span))).alias(
            "loss_spans"
        ),
        sort_array(flatten(collect_list(shifted_attachments))).alias("attachments"),
        F.sum("tokens").alias("expanded_tokens"),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda total, value: total + value)


def _extract_attachments(flattened_parts: Column) -> Column:
    """Return a record for each placeholder in a turn, including its offset in the turn body."""

    def build_record(part: Column, index: Column) -> Column:
        preceding_texts = F.slice(flattened_parts["text"], 1, index)
        start = _array_sum(transform(preceding_texts, length)) + index * len(
            PART_SEPARATOR
        )
        fields = [part[name].alias(name) for name in ("kind", "uri", "tokens")]
        return when(
            part["kind"].isNotNull(), struct(start.alias("start"), "turn", *fields)
        )

    return array_compact(transform(flattened_parts, build_record))


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into each turn's original ``role`` and ``text``."""

    def parse_turn(formatted_turn: Column) -> Column:
        lines = split(substring_index(formatted_turn, TURN_END, 1), "\n", 2)
        return struct(
            url_decode(lines[0]).alias("role"), unescape(lines[1]).alias("text")
        )

    return transform(array_remove(split(text, rf"\Q{TURN_START}\E"), ""), parse_turn)


def extract_trained_text(text: Column, loss_spans: Column) -> Column:
    """Unescape the spans covered by the loss mask and concatenate them without a separator."""
    span_texts = transform(
        loss_spans, lambda s: unescape(substr(text, s["start"] + 1, s["length"]))
    )
    return array_join(span_texts, "")
