"""Jobs over the text tables of one folder: each applies an operator with production settings.

Tables: ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id,
quality, toxic)``, ``benchmark (item_id, text)``, ``pages (page_id, url, html)``.
``tokenizers`` is a folder of tokenizer files and defaults to ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm import (decontaminate, findings, packing, page_text, quality_pairs, quality_rules, repeated_passages,
                       secrets, simhash, token_files, warc)
from folio.session import fresh_dir

WORD_TOKENIZER, WORD_END = "word_bpe_49k.json", 1
BYTE_TOKENIZER, BYTE_END = "byte_bpe_50k.json", 2
SEQUENCE_TOKENS = 1024


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def tokenizer_json(folder: str | None, name: str) -> str:
    """Text of a tokenizer file in ``folder``, by default that of the environment."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every possible credential in the documents, with the forest's verdict."""
    forest = secrets.train_secret_forest(findings.starter_findings(spark))
    return secrets.find_secrets(_table(spark, base_dir, "documents"), forest)


def token_ids(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents and check them as read back: position, length and CRC-32 of each."""
    path = fresh_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, base_dir, "documents"), path, tokenizer_json(tokenizers, WORD_TOKENIZER),
                                  WORD_END, drops_space=True)
    stored = token_files.read_token_files(spark, path)
    return stored.select("doc_id", "start", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages with each payload stored once, and list the records as read back."""
    path = fresh_dir(spark, "page-archives")
    archive = warc.write_archives(warc.mark_revisits(_table(spark, base_dir, "pages")), path)
    records = warc.resolve_revisits(warc.read_archives(spark, path, archive))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return decontaminate.contaminated_documents(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document: three-word shingles, at most three differing bits."""
    groups = simhash.near_duplicates(_table(spark, base_dir, "documents"), shingle=3, max_bits=3)
    return groups.select("doc_id", "fingerprint", "component_id")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training to measure accuracy."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = quality_pairs.fit_quality_pairs(docs, _table(spark, base_dir, "labels").where(~held_out))
    return quality_pairs.score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def main_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, base_dir, "pages")
    return page_text.extract_text(pages, page_text.train_labeller(pages))


def packed_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Place of every document's tokens in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, base_dir, "documents"), tokenizer_json(tokenizers, BYTE_TOKENIZER),
                                  BYTE_END, capacity=SEQUENCE_TOKENS)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    docs = _table(spark, base_dir, "documents")
    trees = quality_rules.fit_quality_trees(docs, _table(spark, base_dir, "labels"))
    return quality_rules.apply_quality_rules(docs, trees).select("doc_id", *quality_rules.COUNTS, "base_failed", "kept")


def unrepeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words left of every document, and their digest, once passages of 35 words that occur elsewhere are gone."""
    left = repeated_passages.remove_repeated(_table(spark, base_dir, "documents"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
