"""Reviewer labels: consensus per document version and agreement with classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NO_PREDICTION = "NONE"


def label_consensus(labels: DataFrame) -> DataFrame:
    """Latest label per version (ties: smallest label), review count and disagreement flag."""
    newest_first = F.timestamp_diff("MICROSECOND", F.col("labeled_at"),
                                    F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return (labels.groupBy("document_id", "file_md5")
            .agg(F.min_by("label", F.struct(newest_first, F.col("label"))).alias("label"),
                 F.count(F.lit(1)).alias("reviews"),
                 (F.min("label") != F.max("label")).alias("conflicting")))


def classifier_agreement(labelled: DataFrame, answer_rows: DataFrame) -> DataFrame:
    """Confusion counts of the model's labels and the cue classifier against reviewer consensus.

    ``labelled``: ``document_id, file_md5, has_text, truth, cue_labels`` of
    reviewed documents; ``answer_rows``: latest answers per version.
    """
    a = answer_rows.select("document_id", "file_md5", F.col("labels").alias("model_labels"))
    j = labelled.join(a, ["document_id", "file_md5"], "left")

    def first(labels_col):
        return F.when(F.col("has_text"), F.get(labels_col, 0))

    both = F.array(
        F.struct(F.lit("model").alias("source"), first(F.col("model_labels")).alias("predicted")),
        F.struct(F.lit("cues").alias("source"), first(F.col("cue_labels")).alias("predicted")))
    rows = j.select("truth", F.explode(both).alias("p")).select(
        F.col("p.source").alias("source"), "truth",
        F.coalesce(F.col("p.predicted"), F.lit(NO_PREDICTION)).alias("predicted"))
    return rows.groupBy("source", "truth", "predicted").agg(F.count(F.lit(1)).alias("documents"))


# Reference SQL (DuckDB).
LABEL_CONSENSUS_SQL = """
SELECT document_id, file_md5,
       arg_min(label, (-epoch_us(labeled_at), label)) AS label,
       count(*) AS reviews, count(DISTINCT label) > 1 AS conflicting
FROM type_labels GROUP BY document_id, file_md5
"""
