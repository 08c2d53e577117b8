"""Format conversations for training, with SQL functions only.

A turn's content is a list of typed parts: text, image, audio or document. The
parts become one string in which every attachment leaves a placeholder in its
place. Attachments are recorded with their reference and the number of tokens
that their placeholder expands to. A conversation's turns are then marked with
control strings and joined, and the spans of the texts to learn are kept as the
loss mask.

Inside texts, control strings get a backslash after their first character (one
more if they have some already), so no text can end a turn or pose as another.
``read_turns`` takes the escapes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "<s>[INST]", "[/INST]", "</s>"
#: What follows the first character of a control string.
_REST = r"(/?s>|/?INST\]|text>|image>|audio>|document>)"
#: Tokens for each unit of an attachment: an image tile, a second of audio, a page.
TOKENS_PER_UNIT = {"image": 256.0, "audio": 25.0, "document": 600.0}


def escape(text: Column) -> Column:
    """``text`` with its control strings disarmed."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + _REST, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _REST, r"$1$2$3")


def text_parts(text: Column) -> Column:
    """Content of a single text part; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("type"),
                            F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"),
                            F.lit(0.0).alias("units")))


def flatten_parts(parts: Column) -> Column:
    """Visit the parts in order and return their flat string.

    A text part gives its escaped text and every other part ``<type>``. A text
    part after the first part is preceded by ``<text>``, so that the parts can be told
    apart again and no control string can arise where two texts meet.
    """
    def visit(part: Column, position: Column) -> Column:
        text = escape(F.coalesce(part["text"], F.lit("")))
        mark = F.concat(F.lit("<"), part["type"], F.lit(">"))
        return (F.when(part["type"] != "text", mark)
                .when(position == 0, text).otherwise(F.concat(F.lit("<text>"), text)))
    return F.array_join(F.transform(F.coalesce(parts, F.array()), visit), "")


def attachments(parts: Column, tokens_per_unit: dict[str, float] = TOKENS_PER_UNIT) -> Column:
    """Type, reference and expanded token count of each attachment, in order."""
    def record(part: Column) -> Column:
        rate = F.lit(0.0)
        for kind, tokens in tokens_per_unit.items():
            rate = F.when(part["type"] == kind, F.lit(float(tokens))).otherwise(rate)
        units = F.coalesce(part["units"], F.lit(0.0))
        return F.struct(part["type"].alias("type"), part["ref"].alias("ref"),
                        F.ceil(units * rate).cast("long").alias("tokens"))
    return F.transform(F.filter(F.coalesce(parts, F.array()), lambda p: p["type"] != "text"),
                       record)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation from rows of ``conv_id``, ``turn``, ``role``, ``parts``.

    Returns ``conv_id``, ``formatted``, ``spans`` (start and end of each turn's
    content in code points, end exclusive, and whether it is learnt) and
    ``attachments``. Turns are ordered by ``turn``, then role and content, null
    first; repeated rows are turns of their own. A null role counts as empty,
    and null ids form one conversation. Parts have a non-null type out of text,
    image, audio and document. A conversation must fit in a task, since it
    becomes one string.
    """
    role = F.coalesce("role", F.lit(""))
    header = F.concat(F.lit(TURN_START), escape(role), F.lit(ROLE_END))
    rows = turns.select("conv_id", "turn", role.alias("role"), header.alias("head"),
                        flatten_parts(F.col("parts")).alias("body"),
                        attachments(F.col("parts")).alias("files"))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "body", "files")
    length = F.length("head") + F.length("body") + len(TURN_END)
    rows = (rows.withColumn("number", F.row_number().over(in_order))
            .withColumn("end", F.sum(length).over(
                in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
                - len(TURN_END)))
    turn = F.struct(
        "number", F.concat("head", "body", F.lit(TURN_END)).alias("piece"),
        F.struct((F.col("end") - F.length("body")).alias("start"), "end",
                 (F.col("role") == learn_role).alias("learn")).alias("span"), "files")
    grouped = (rows.groupBy("conv_id").agg(F.collect_list(turn).alias("turns"))
               .select("conv_id", F.array_sort("turns").alias("turns")))
    return grouped.select(
        "conv_id", F.array_join(F.col("turns.piece"), "").alias("formatted"),
        F.col("turns.span").alias("spans"), F.flatten(F.col("turns.files")).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Role and unescaped content of each turn of a formatted conversation.

    Placeholders of attachments stay in the content as they are.
    """
    pieces = F.split(formatted, TURN_END)
    pieces = F.slice(pieces, F.lit(1), F.size(pieces) - 1)

    def read(piece: Column) -> Column:
        role = F.substring_index(piece, ROLE_END, 1)
        return F.struct(
            unescape(role.substr(F.lit(len(TURN_START) + 1), F.length(role))).alias("role"),
            unescape(piece.substr(F.length(role) + len(ROLE_END) + 1, F.length(piece)))
            .alias("text"))
    return F.transform(pieces, read)
