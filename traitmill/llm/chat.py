"""Chat formatting: turns of typed content parts become one marked-up text with a loss mask.

    <turn user>
    What is in <image 1>, and is 2 &lt; 3?</turn>
    <turn assistant>
    A cat, and yes.</turn>

Roles and texts are escaped as in XML, so nothing that a speaker says can pass for a marker, and
all of it can be read back. Only built-in functions are used.
"""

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
    concat_ws,
    count,
    flatten,
    format_string,
    length,
    lit,
    lower,
    pmod,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "int",
    "height": "int",
    "seconds": "double",
    "pages": "int",
}
ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))
TURN_PATTERN = r"<turn ([^>]*)>\n((?s:.*?))</turn>\n"
TURNS_PER_BLOCK = 1024


def content_part(kind: str, **fields: Column) -> Column:
    """A part of the type `kind` with these `PART_FIELDS`, and null for the others."""
    fields = {"type": lit(kind), **fields}
    return struct(
        *[
            fields.get(name, lit(None)).cast(of).alias(name)
            for name, of in PART_FIELDS.items()
        ]
    )


@dataclass(frozen=True)
class PartVisitor:
    """Flattens a part by its type into text, or into an attachment and the tokens it expands to.

    An attachment of unknown or impossible size counts as one patch, second or page. Subclass this
    for a model that counts in another way.
    """

    patch_pixels: int = 28
    tokens_per_second: int = 25
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        kind = lower(coalesce(part["type"], lit("text")))
        return (
            when(kind == "text", self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return make_piece("text", text=escape(part["text"]))

    def visit_image(self, part: Column) -> Column:
        across, down = (
            _ceil_units(part[side] / self.patch_pixels) for side in ("width", "height")
        )
        return make_piece("image", uri=part["uri"], tokens=across * down)

    def visit_audio(self, part: Column) -> Column:
        tokens = _ceil_units(part["seconds"]) * self.tokens_per_second
        return make_piece("audio", uri=part["uri"], tokens=tokens)

    def visit_document(self, part: Column) -> Column:
        tokens = _ceil_units(part["pages"]) * self.tokens_per_page
        return make_piece("document", uri=part["uri"], tokens=tokens)

    def visit_unknown(self, part: Column) -> Column:
        return make_piece("attachment", uri=part["uri"], tokens=1)


def make_piece(
    kind: str,
    text: Column | str | None = None,
    uri: Column | None = None,
    tokens: Column | int | None = None,
) -> Column:
    """A piece of a flattened turn. It is an attachment if it has `tokens`."""
    return struct(
        lit(kind).alias("kind"),
        lit(text).cast("string").alias("text"),
        lit(uri).cast("string").alias("uri"),
        lit(tokens).cast("bigint").alias("tokens"),
    )


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_role: str = "assistant",
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `parts`, an array of `content_part`s.

    Returns one row per `conv_id` and `block`, which is `turn // turns_per_block`, so that an
    endless conversation spreads over many rows and tasks. It has `n_turns`, the `text`, the
    `loss_spans` over the trained role's text parts, the `attachments` in the order of their
    numbers, and the sum of their tokens. Starts count code points from 0.

    Every row is a turn, also a repeated one. Equal turn numbers go by role and parts, and turns
    without a number form the null block. A null role, text or array of parts is empty, a part
    without a type is text, and the rows without a `conv_id` are one conversation.
    """
    keys = ["conv_id", "block"]
    block = (col("turn") - pmod("turn", lit(turns_per_block))) / turns_per_block
    order = [asc_nulls_last(name) for name in ("turn", "role", "parts")]
    turns = turns.select(
        "conv_id", block.cast("bigint").alias("block"), "turn", "role", "parts"
    )
    turns = turns.withColumn(
        "place", row_number().over(Window.partitionBy(keys).orderBy(order))
    )

    flattened = concat(
        array(
            make_piece("marker", concat(lit("<turn "), escape(col("role")), lit(">\n")))
        ),
        transform(coalesce("parts", array()), lambda part: visitor.visit(part)),
        array(make_piece("marker", "</turn>\n")),
    )
    so_far = Window.partitionBy(keys).orderBy("place", "pos")
    attached = col("tokens").isNotNull()
    placeholder = format_string("<%s %d>", "kind", "number")
    pieces = (
        turns.select(*keys, "place", "role", posexplode(flattened))
        .select(*keys, "place", "role", "pos", "col.*")
        .withColumn("number", count("tokens").over(so_far))
        .withColumn("text", when(attached, placeholder).otherwise(col("text")))
        .withColumn("length", length("text").cast("bigint"))
        .withColumn("start", F.sum("length").over(so_far) - col("length"))
    )

    def in_order(wanted: Column, *fields: str) -> Column:
        return sort_array(collect_list(when(wanted, struct(*fields))))

    filled = col("length") > 0
    bears_loss = filled & (col("kind") == "text") & (col("role") == trained_role)
    return pieces.groupBy(keys).agg(
        F.max("place").cast("bigint").alias("n_turns"),
        array_join(in_order(filled, "start", "text")["text"], "").alias("text"),
        in_order(bears_loss, "start", "length").alias("loss_spans"),
        in_order(attached, "number", "kind", "uri", "tokens", "start").alias(
            "attachments"
        ),
        coalesce(F.sum("tokens"), lit(0)).alias("attachment_tokens"),
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Turns of plain `text` as turns of one text part."""
    return turns.withColumn("parts", array(content_part("text", text=col("text"))))


def escape(text: Column) -> Column:
    text = coalesce(text, lit(""))
    return reduce(lambda done, pair: replace(done, *map(lit, pair)), ESCAPES, text)


def unescape(text: Column) -> Column:
    return reduce(
        lambda done, pair: replace(done, *map(lit, pair[::-1])), ESCAPES[::-1], text
    )


def parse_turns(text: Column) -> Column:
    """The `role` and `text` of each turn of a formatted text."""
    roles, texts = (
        regexp_extract_all(text, lit(TURN_PATTERN), group) for group in (1, 2)
    )
    return zip_with(
        roles,
        texts,
        lambda role, said: struct(
            unescape(role).alias("role"), unescape(said).alias("text")
        ),
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """All that lies under the loss mask, unescaped."""
    masked = transform(
        spans, lambda span: substring(text, span["start"] + 1, span["length"])
    )
    return unescape(array_join(masked, ""))


def compute_conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 digests of what its formatted blocks really hold.

    `turns_sha256` covers role, line feed, text and line feed of every turn, and `loss_sha256` the
    text under the mask. Such a digest cannot be computed in parts, so this audit, unlike the
    formatting, needs each conversation to fit into one row.
    """
    turns = transform(
        parse_turns(col("text")),
        lambda turn: concat_ws("\n", turn.role, turn.text, lit("")),
    )
    block = struct(
        col("block").isNull(),
        "block",
        turns.alias("turns"),
        extract_loss_text(col("text"), col("loss_spans")).alias("loss"),
    )
    conversations = formatted.groupBy("conv_id").agg(
        sort_array(collect_list(block)).alias("blocks"),
        F.sum(length("text")).alias("formatted_chars"),
        F.sum(size("attachments")).alias("n_attachments"),
        F.sum("attachment_tokens").alias("attachment_tokens"),
    )
    turns = flatten("blocks.turns")
    loss = array_join("blocks.loss", "")
    return conversations.select(
        "conv_id",
        size(turns).cast("bigint").alias("n_turns"),
        sha2(array_join(turns, ""), 256).alias("turns_sha256"),
        length(loss).cast("bigint").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )


def _ceil_units(units: Column) -> Column:
    """A number of started units. What is missing, or beyond 32 bits, counts as one."""
    return when(units.between(1, 2**31), ceil(units)).otherwise(1)
