"""Keep the five document tables up to date in place, after new files and new answers.

An update looks at narrow columns to find the documents with a new file version
or another counting answer. Only new versions are parsed; documents with a new
answer are enriched again from their stored rows. Rows that come out as before
are left alone, and so are their buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import answers as ans
from folio.operators import catalog as cat
from folio.operators import enrich, parse, text
from folio.plans import refresh
from folio.session import fresh_dir
from folio.sources.stored import StoredTables

# What counts as an update of a row; other stored columns follow silently.
SHOWN = {"catalog": cat.CATALOG_COLUMNS, "parsed": parse.PARSED_COLUMNS,
         "translated": ["source_language", "target_language", "source_text", "translated_text", "translated_at"],
         "enriched": enrich.ENRICHED_COLUMNS, "insights": enrich.INSIGHT_COLUMNS}
REPORT = "table_name string, inserted bigint, updated bigint, deleted bigint, unchanged bigint"


def _digests(name: str, rows: DataFrame, prefix: str) -> DataFrame:
    """``document_id`` with a hash of the shown columns and one of all columns."""
    rows = parse.documents_from_parsed_table(rows) if name == "parsed" else rows
    digest = lambda columns: F.xxhash64(*columns, *(F.col(c).isNull() for c in columns))
    return rows.select("document_id", digest(SHOWN[name]).alias(f"{prefix}_shown"),
                       digest([c for c in rows.columns if c != "listed_at"]).alias(f"{prefix}_all"))


def _stored(rows: DataFrame, name: str) -> DataFrame:
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def update_tables(spark: SparkSession, root: str, listing: DataFrame, answer_log: DataFrame, glossary: DataFrame,
                  buckets: int = 16) -> DataFrame:
    """Bring the tables under ``root`` in step with all of ``listing`` and ``answer_log``; the first run creates them.

    Returns per table how many documents were inserted, updated, deleted and left unchanged.
    """
    tables = StoredTables(spark, root, buckets)
    before = {name: tables.read(name) for name in refresh.TABLES}
    if before["catalog"] is None:
        changed, files = _stored(cat.pdf_rows(listing).select("relative_path").distinct(), "changed-paths"), listing
    else:
        changed = _stored(refresh.changed_paths(before["catalog"], listing), "changed-paths")
        files = listing.join(changed, "relative_path", "left_semi")
    redo = changed.select(cat.paths.document_id(F.col("relative_path")).alias("document_id"))
    parsed = _stored(parse.parsed_table(parse.documents(files)), "changed-parsed")
    known = parsed
    if before["parsed"] is not None:
        same_files = before["parsed"].join(redo, "document_id", "left_anti")
        late = _stored(ans.changed_answers(same_files, before["enriched"].join(redo, "document_id", "left_anti"), answer_log),
                       "changed-answers")
        known = parsed.unionByName(same_files.join(late, "document_id", "left_semi").select(*parsed.columns))
        redo = redo.unionByName(late)
    answers = ans.latest_answers(answer_log.join(redo, "document_id", "left_semi"))
    translator = text.glossary_translator(glossary)
    fresh = refresh.derive_tables(parse.documents_from_parsed_table(parsed), answers, translator, include_parsed=False)
    answered = refresh.derive_tables(parse.documents_from_parsed_table(known), answers, translator, include_parsed=False)
    fresh |= {"parsed": parsed, "enriched": answered["enriched"], "insights": answered["insights"]}

    report, changes = [], {}
    for name in refresh.TABLES:
        ids = redo if name in ("enriched", "insights") else changed.select(
            cat.paths.document_id(F.col("relative_path")).alias("document_id"))
        rows = fresh[name] if name == "parsed" else _stored(fresh[name], f"changed-{name}")
        old = before[name]
        if old is None:  # every row is new, so there is nothing to compare
            report.append((name, rows.count(), 0, 0, 0))
            changes[name] = rows.select("document_id"), rows
            continue
        compared = _digests(name, rows, "new").join(
            _digests(name, old.join(ids, "document_id", "left_semi").select(*old.columns), "old"), "document_id", "full")
        differs = _stored(compared.where("NOT (new_all <=> old_all)"), f"differing-{name}")
        inserted, deleted, updated = differs.agg(*(F.count_if(F.expr(e)) for e in (
            "old_all IS NULL", "new_all IS NULL", "new_shown != old_shown"))).first()
        report.append((name, inserted, updated, deleted, old.count() - updated - deleted))
        changes[name] = differs.select("document_id"), rows.join(differs.select("document_id"), "document_id", "left_semi").select(*rows.columns)
    if before["catalog"] is None or any(not gone.isEmpty() for gone, _ in changes.values()):
        tables.update(changes)
    return spark.createDataFrame(report, REPORT)


def answer_effects(before: StoredTables, after: StoredTables) -> DataFrame:
    """Per document with another counting answer than ``before``: whether it is the first, and the review reason and amount then and now."""
    side = lambda tables, p: tables.read("insights").select(
        "document_id", F.col("manual_review_reason").alias(f"{p}reason"), F.col("total_amount").alias(f"{p}amount")).join(
        tables.read("enriched").select("document_id", F.col("answer_id").alias(f"{p}answer")), "document_id", "left")
    both = side(after, "new_").join(side(before, "old_"), "document_id", "left")
    return both.where("new_answer IS NOT NULL AND NOT (new_answer <=> old_answer)").select(
        "document_id", F.col("old_answer").isNull().alias("first_answer"), F.col("old_reason").alias("previous_reason"),
        F.col("new_reason").alias("manual_review_reason"), F.col("old_amount").alias("previous_amount"), F.col("new_amount").alias("total_amount"))
