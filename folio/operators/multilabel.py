"""Several labels per document, guided by the label descriptions and example documents.

Evidence for a label comes from two places:

* the task description: each label's description words and cue phrases, and
* example documents: reviewer-labelled documents (consensus label of their
  current version) teach which words indicate each label -- a word counts
  for a label when at least ``purity`` of the examples containing it carry
  that label and at least ``support`` examples contain it.

A label's weights add up to 1 for its average example, so labels with long
documents don't outweigh the others. A document gets every label whose evidence is at least ``keep`` times its
best label's evidence. Words are hashed to a fixed number of buckets, so the
learned weights have a bounded size and go to the documents: words are never
shuffled to meet them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.operators import text

BUCKETS = 1 << 18
CUE_WEIGHT = 0.5
DESCRIPTION_WEIGHT = 0.05


def word_buckets(content: Column, shortest: int = 3) -> Column:
    """The distinct hashed words of a text."""
    words = F.filter(text.letter_tokens(content), lambda w: F.length(w) >= shortest)
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")))


def label_weights(examples: DataFrame, label_cues: DataFrame, support: int = 3, purity: float = 0.9) -> DataFrame:
    """``bucket, label, weight`` from labelled examples and description words; bounded by the buckets."""
    counts = (examples.select("label", F.explode(word_buckets(F.col("text"))).alias("bucket"))
              .groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n")))
    learned = (counts.groupBy("bucket").agg(F.max_by("label", F.struct("n", "label")).alias("label"),
                                            F.max("n").alias("n"), F.sum("n").alias("total"))
               .where((F.col("n") >= support) & (F.col("n") >= F.col("total") * F.lit(purity)))
               .select("bucket", "label", "n"))
    usual = (learned.groupBy("label").agg(F.sum("n").alias("hits"))
             .join(examples.groupBy("label").agg(F.count(F.lit(1)).alias("examples")), "label"))
    learned = learned.join(usual, "label").select("bucket", "label", (F.col("examples") / F.col("hits")).alias("weight"))
    described = label_cues.select("label", F.explode(word_buckets(F.col("description"), 4)).alias("bucket"),
                                  F.lit(DESCRIPTION_WEIGHT).alias("weight"))
    return learned.unionByName(described.select("bucket", "label", "weight")).groupBy("bucket", "label").agg(
        F.max("weight").alias("weight"))


def classify_multilabel(parsed: DataFrame, examples: DataFrame, label_cues: DataFrame, classifier,
                        keep: float = 0.5) -> DataFrame:
    """(document_id, labels ordered by evidence, scores) for every document with text."""
    docs = parsed.where(F.col("text").isNotNull()).select(
        "document_id", word_buckets(F.col("text")).alias("buckets"), classifier(F.col("text")).alias("cued"))
    # Bucket -1 carries no weight: it keeps documents without words, and brings in the label that the cues give.
    words = docs.select("document_id", F.explode(F.concat("buckets", F.array(F.lit(-1)))).alias("bucket"), "cued")
    found = words.join(F.broadcast(label_weights(examples, label_cues)), "bucket", "left")
    cue = (F.col("bucket") == -1) & (F.size("cued") > 0)
    scores = (found.select("document_id", F.when(cue, F.get("cued", F.lit(0))).otherwise(F.col("label")).alias("label"),
                           F.when(cue, F.lit(CUE_WEIGHT)).otherwise(F.coalesce("weight", F.lit(0.0))).alias("score"))
              .groupBy("document_id", "label").agg(F.sum("score").alias("score")))
    # At most one entry for each label, and one without a label.
    ranked = scores.groupBy("document_id").agg(F.sort_array(F.collect_list(F.when(
        F.col("label").isNotNull(), F.struct((-F.col("score")).alias("order"), "label", "score")))).alias("ranked"))
    best = F.get("ranked", F.lit(0))["score"]
    return ranked.select(
        "document_id",
        F.transform(F.filter("ranked", lambda s: s["score"] >= best * F.lit(keep)), lambda s: s["label"]).alias("labels"),
        F.map_from_entries(F.transform("ranked", lambda s: F.struct(s["label"], s["score"]))).alias("scores"))
