"""Chat conversations as training text that can be read back exactly.

A turn is rendered as ``<s>role``, a line break, the text and ``</s>``. Each
rendered turn is parsed again; where the parser does not recover the same
turn, or the text has a control string that a tokenizer would obey, the text is
escaped: a backslash goes after the first character of every control string in
it. All work is done with SQL expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
# Strings that chat tokenizers read as control tokens.
CONTROLS = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]
TURN = r"(?s)<s>([^\n]*)\n(.*?)</s>"


def _quote(text: str) -> str:
    return re.sub(r"([\[\]/<>])", r"\\\1", text)


def _after_first(slashes: str) -> str:
    """A pattern for the rest of a control string behind ``slashes``, for each first character."""
    by_first: dict[str, list[str]] = {}
    for control in CONTROLS:
        by_first.setdefault(control[0], []).append(_quote(control[1:]))
    return "|".join(f"(?<={_quote(first)}){slashes}(?=\\\\*(?:{'|'.join(rest)}))" for first, rest in by_first.items())


def escape(text: Column) -> Column:
    """Add one backslash inside each control string, escaped ones included."""
    return F.regexp_replace(text, F.lit(_after_first("")), F.lit("\\\\"))


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, F.lit(_after_first("\\\\")), F.lit(""))


def parse_roles(formatted: Column) -> Column:
    """Roles of the turns in rendered text."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1)), F.url_decode)


def parse_texts(formatted: Column) -> Column:
    """Texts of the turns in rendered text, unescaped."""
    return F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2)), unescape)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, segments``: the pieces of each conversation's text, with ``trained`` true under the loss mask.

    The text is the segments joined without separator (:func:`formatted`).
    Only texts of ``trained_role`` are under the mask. Turns are ordered by
    ``turn`` (NULL first), then role and text; repeated rows stay. NULL roles
    and texts count as empty, and rows without a ``conv_id`` form one
    conversation. Roles are stored URL-encoded, so they cannot break a line.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    head = F.concat(F.lit(OPEN), F.url_encode("role"), F.lit("\n"))
    plain = F.concat(head, F.col("text"), F.lit(CLOSE))
    same = (parse_roles(plain) == F.array("role")) & (parse_texts(plain) == F.array("text"))
    obeyed = F.col("text").rlike("|".join(map(_quote, CONTROLS)))
    body = F.when(same & ~obeyed, F.col("text")).otherwise(escape(F.col("text")))
    rows = rows.select("conv_id", F.struct(
        "turn", "role", "text", head.alias("head"), body.alias("body"),
        (F.col("role") == trained_role).alias("trained")).alias("_turn"))
    pieces = lambda t: F.array(F.struct(t["head"].alias("text"), F.lit(False).alias("trained")),
                               F.struct(t["body"].alias("text"), t["trained"].alias("trained")),
                               F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("trained")))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))
            .select("conv_id", F.flatten(F.transform("_turns", pieces)).alias("segments")))


def formatted(segments: str = "segments") -> Column:
    """The whole rendered text of a conversation."""
    return F.array_join(F.col(f"{segments}.text"), "")


def loss_text(segments: str = "segments") -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["trained"]), lambda s: unescape(s["text"])), "")


def digest(conversations: DataFrame) -> DataFrame:
    """Lengths and SHA-256 digests of stored conversations, from their parsed text.

    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``;
    the first digest is over role, line break, text and line break of each turn.
    """
    read = conversations.select("conv_id", "segments", formatted().alias("_text"))
    read = read.select("conv_id", F.length("_text").cast("long").alias("formatted_chars"), parse_roles(F.col("_text")).alias("_roles"),
                       parse_texts(F.col("_text")).alias("_texts"), loss_text().alias("_loss"))
    turns = F.array_join(F.zip_with("_roles", "_texts", lambda r, t: F.concat(r, F.lit("\n"), t, F.lit("\n"))), "")
    return read.select("conv_id", F.size("_texts").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("_loss").cast("long").alias("loss_chars"), F.sha2("_loss", 256).alias("loss_sha256"),
                       "formatted_chars")
