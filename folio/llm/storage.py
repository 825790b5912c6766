"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from folio.session import fresh_dir


def stored(df: DataFrame, name: str, **options) -> DataFrame:
    """Write ``df`` once to a new shared folder and return it as read back.

    Later steps then start from files that survive a lost executor, instead
    of repeating the work that made them.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
