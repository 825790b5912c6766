"""Token ids as Parquet files: dictionary-coded id lists beside small metadata columns.

Documents lie in ascending ``doc_id`` order over the files and row groups, so
page indexes let a reader fetch an id range, and column pruning lets it read
lengths without ids. Vocabulary ids fit one dictionary page per row group;
columns that do not repeat fall back to delta coding.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from folio.llm.tokens import ID, word_encoder

SCHEMA = "doc_id long, part int, part_start long, n_tokens long, ids array<int>"
FILE_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta coding where a dictionary does not pay
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, drops_space: bool) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to the new folder ``path``.

    ``tokenizer_json`` is the text of a tokenizer file; see
    :mod:`folio.llm.tokens` for ``drops_space``. NULL text counts as empty and
    gives just the end id; repeated rows are written as often as they occur; a
    NULL ``doc_id`` sorts first. Rows are range-partitioned by id and text
    hash, so neither a long run of ids nor a repeated id meets in one task.
    """
    def encode(batches):
        part, start = TaskContext.get().partitionId(), 0
        encoder = word_encoder(tokenizer_json, drops_space)
        end = np.array([end_id], ID).tobytes()
        for batch in batches:
            coded = [ids + end for ids in encoder.encode(batch.column("text").to_pylist())]
            lengths = np.fromiter((len(ids) // 4 for ids in coded), np.int64, len(coded))
            ends = np.concatenate([[0], np.cumsum(lengths)])
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                           pa.array(np.frombuffer(b"".join(coded), ID).astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.full(len(coded), part, np.int32)),
                 pa.array(start + ends[:-1]), pa.array(lengths), ids],
                ["doc_id", "part", "part_start", "n_tokens", "ids"])
            start += int(ends[-1])

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    (rows.repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(encode, SCHEMA).write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of each stored document.

    ``start`` counts the ids of all documents before it. It adds up the
    totals of earlier parts, of which there is one per file, to the stored
    position inside the part.
    """
    rows = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("_total")).select(
        "part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("_before") + F.col("part_start")).alias("start"), "n_tokens", "ids")


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return pd.Series([zlib.crc32(np.asarray(x).astype(ID).tobytes()) for x in ids], dtype="int64")
