"""From raw documents to packed training sequences, in stages that each start from stored files.

Every stage takes the session, the documents that the stage before kept, and
the folder of the input tables. All but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folio.llm import decontaminate, findings, packing, quality_rules, queries, secrets, simhash
from folio.llm.storage import stored


def quality_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    trees = quality_rules.fit_quality_trees(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality_rules.apply_quality_rules(docs, trees).where("kept").select(*docs.columns)


def near_duplicate_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_each(docs, simhash.near_duplicates(docs, shingle=3, max_bits=3))


def benchmark_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontaminate.without_test_items(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def secret_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials; the documents stay."""
    return secrets.mask_secrets(docs, secrets.train_secret_forest(findings.starter_findings(spark)))


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all remaining documents in sequences of 1024 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_json(None, queries.BYTE_TOKENIZER), queries.BYTE_END,
                                  capacity=queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_stage),
    ("near duplicates", near_duplicate_stage),
    ("benchmark items", benchmark_stage),
    ("secrets", secret_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``; each result is stored before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
