"""Bounded samples of labelled documents for fitting small models on the Spark driver."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.llm.text_statistics import FEATURES, statistics_frame


def labelled_features(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Features and 0/1 labels of at most ``max_rows`` labelled documents.

    The rows with the smallest hashes of their id are taken, so the sample is
    the same in every run and not biased by id order. Its size is bounded, so it
    is broadcast and no text is shuffled. Rows without a label or an id are
    skipped.
    """
    picked = (labels.select("doc_id", F.col(label).cast("int").alias("_label"))
              .where("doc_id IS NOT NULL AND _label IS NOT NULL")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "_label").limit(max_rows))

    def measure(batches):
        for pdf in batches:
            yield pd.concat([pdf[["_label"]], statistics_frame(pdf["text"])[FEATURES]], axis=1)

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "_label")
            .mapInPandas(measure, "_label int, " + ", ".join(f"{f} double" for f in FEATURES)).toPandas())
    return rows[FEATURES].to_numpy(float), rows["_label"].to_numpy(int)
