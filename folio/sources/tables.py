"""Explicit schemas and readers for the input tables.

Tables are read with a declared schema, never inferred, so a changed file
fails loudly instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STAGE_FILES = T.StructType([
    T.StructField("relative_path", T.StringType()),
    T.StructField("size", T.LongType()),
    T.StructField("last_modified", T.TimestampNTZType()),
    T.StructField("md5", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("listed_at", T.TimestampNTZType()),
])

MODEL_ANSWERS = T.StructType([
    T.StructField("answer_id", T.LongType()),
    T.StructField("document_id", T.StringType()),
    T.StructField("file_md5", T.StringType()),
    T.StructField("answered_at", T.TimestampNTZType()),
    T.StructField("labels", T.ArrayType(T.StringType())),
    T.StructField("response", T.StringType()),
    T.StructField("error", T.StringType()),
])

INVOICE_LINES = T.StructType([
    T.StructField("invoice_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DecimalType(12, 2)),
    T.StructField("issue_date", T.DateType()),
    T.StructField("issuer", T.StringType()),
    T.StructField("client", T.StringType()),
    T.StructField("currency", T.StringType()),
])

ROYALTY_LINES = T.StructType([
    T.StructField("statement_no", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("title", T.StringType()),
    T.StructField("units", T.LongType()),
    T.StructField("rate", T.DecimalType(6, 4)),
    T.StructField("period_start", T.DateType()),
    T.StructField("payee", T.StringType()),
    T.StructField("territory", T.StringType()),
    T.StructField("issuer", T.StringType()),
])

TYPE_LABELS = T.StructType([
    T.StructField("document_id", T.StringType()),
    T.StructField("file_md5", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("labeled_at", T.TimestampNTZType()),
])

LABEL_CUES = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("cues", T.ArrayType(T.StringType())),
])

GLOSSARY = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("phrase", T.StringType()),
    T.StructField("english", T.StringType()),
])

STOP_WORDS = T.StructType([
    T.StructField("lang", T.StringType()),
    T.StructField("word", T.StringType()),
])

SCHEMAS = {
    "stage_files": STAGE_FILES,
    "model_answers": MODEL_ANSWERS,
    "invoice_lines": INVOICE_LINES,
    "royalty_lines": ROYALTY_LINES,
    "type_labels": TYPE_LABELS,
    "label_cues": LABEL_CUES,
    "glossary": GLOSSARY,
    "stop_words": STOP_WORDS,
}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``{base_dir}/{name}.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for the input tables under one folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
