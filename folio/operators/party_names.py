"""Masks the names of known business parties in texts.

Up to ``MAX_SENT_CHARS`` of names are sent to every task, and texts stay where
they are. A longer list is joined with the runs of words that occur in each
document, so that a document meets only names that it contains.
"""

from __future__ import annotations

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from folio.functions.phrases import Phrases

MASK = "[NAME]"
MAX_SENT_CHARS = 8_000_000
MASKED = StructType([StructField("masked", StringType()), StructField("names", LongType())])


def known_names(*columns: tuple[DataFrame, str]) -> DataFrame:
    """``name``: the distinct names in the given columns, without outer white space, NULLs and empty names."""
    names = reduce(DataFrame.unionByName, [rows.select(F.col(column).alias("name")).distinct() for rows, column in columns])
    bare = F.regexp_replace("name", r"(?U)^\s+|\s+$", "")
    return names.select(bare.alias("name")).where("name <> ''").distinct()


def _masked(texts: pd.Series, phrases_of) -> pd.DataFrame:
    found = [(None, 0) if text is None else phrases_of(i).replace(text, lambda _: MASK) for i, text in enumerate(texts)]
    return pd.DataFrame(found, columns=["masked", "names"])


def _mask_sent(names: list[str]):
    """``f(text)`` that masks ``names``, which every task gets once."""
    sent, built = names, []

    @F.pandas_udf(MASKED)
    def mask(texts: pd.Series) -> pd.DataFrame:
        if not built:
            built.append(Phrases(sent, loose=True))
        return _masked(texts, lambda _: built[0])

    return mask


@F.pandas_udf(MASKED)
def _mask_own(texts: pd.Series, names: pd.Series) -> pd.DataFrame:
    """Masks in each text the names that were found in its document."""
    return _masked(texts, lambda i: Phrases(() if names[i] is None else names[i], loose=True))


def _contained_names(docs: DataFrame, names: DataFrame, texts: list[str]) -> DataFrame:
    """``document_id, _names``: the known names that occur in any of the columns ``texts``."""
    compared = F.udf(lambda name: "".join(Phrases((), loose=True)._parts(name)))
    size = F.udf(lambda name: len(Phrases((), loose=True)._parts(name)), "int")
    names = names.select(compared("name").alias("name"), size("name").alias("size")).distinct()
    lengths = [row["size"] for row in names.select("size").distinct().collect()]

    @F.udf("array<string>")
    def runs(*columns):
        nothing = Phrases((), loose=True)
        return sorted(set().union(*[nothing.spans(text, lengths) for text in columns if text is not None]))

    return (docs.select("document_id", F.explode(runs(*texts)).alias("name")).join(names.select("name"), "name")
            .groupBy("document_id").agg(F.collect_list("name").alias("_names")))


def mask_party_names(docs: DataFrame, names: DataFrame, max_sent_chars: int = MAX_SENT_CHARS) -> DataFrame:
    """``document_id, masked_text, masked_translation, names`` for ``docs`` with ``document_id, text, translated_text``.

    Case doesn't matter, and line breaks and other white space may part the
    words of a name. At each position the longest name is masked. ``names``
    counts the masks in ``masked_text``; a NULL text stays NULL.
    """
    total = names.agg(F.sum(F.length("name"))).first()[0] or 0
    if total <= max_sent_chars:
        mask = _mask_sent([row["name"] for row in names.collect()])
    else:
        docs = docs.join(_contained_names(docs, names, ["text", "translated_text"]), "document_id", "left")
        mask = lambda text: _mask_own(text, F.col("_names"))
    return docs.select("document_id", mask(F.col("text")).alias("t"), mask(F.col("translated_text")).alias("e")).select(
        "document_id", F.col("t.masked").alias("masked_text"), F.col("e.masked").alias("masked_translation"), "t.names")
