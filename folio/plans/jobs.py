"""Named jobs: each reads the input tables under a folder and returns a DataFrame.

Every function takes ``(spark, base_dir)`` plus keyword parameters with
defaults and reads only the tables it needs with declared schemas. Most return
a lazy DataFrame. Jobs that keep their result (catalog, quarantine, reprocess
list, ingest, refreshes) write it first, to a new folder ``out_dir`` or by
default one in the shared work folder, and return what they stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators import answers as ans
from folio.operators import catalog as cat
from folio.operators import (audits, billing, enrich, extract, field_extractor, files, labels, multilabel, parse,
                             party_names, printed, reconcile, search, text, training)
from folio.functions import paths
from folio.functions import sql as sqlfn
from folio.plans import metrics, refresh, reports, trend, update
from folio.session import fresh_dir, path_exists
from folio.sources.folder import changed_files, folder_files, read_files
from folio.sources.stored import StoredTables
from folio.sources.tables import Tables

DEFAULT_AS_OF = "2026-07-01 00:00:00"


def _insights_with_flags(t: Tables) -> DataFrame:
    docs = parse.documents(t.stage_files, with_text=False, with_pages=False)
    return enrich.insights_table(docs, ans.latest_answers(t.model_answers))


def insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return _insights_with_flags(Tables(spark, base_dir)).select(*enrich.INSIGHT_COLUMNS)


def _catalog(spark, base_dir):
    return cat.catalog_refresh(Tables(spark, base_dir).stage_files)


def catalog_refresh(spark, base_dir, out_dir: str | None = None, previous: str | None = None):
    """Write the catalog table, merged on file_path into the stored table ``previous`` if there is one."""
    listing = Tables(spark, base_dir).stage_files
    rows = cat.build_catalog(listing) if previous is None else cat.merge_catalog(spark.read.parquet(previous), listing)
    return _stored(rows, out_dir or fresh_dir(spark, "catalog")).select(*cat.CATALOG_COLUMNS)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


def record_folder(spark, base_dir, folder: str):
    """Append the new and changed files of a real folder to ``stage_files``, on which the other jobs work.

    Returns what was added.
    """
    table = f"{base_dir.rstrip('/')}/stage_files.parquet"
    found = folder_files(spark, folder)
    if path_exists(spark, table):
        found = changed_files(found, file_listing(spark, base_dir))
    added = fresh_dir(spark, "folder-listing")
    read_files(found, folder).write.parquet(added)
    rows = spark.read.parquet(added)
    rows.write.mode("append").parquet(table)
    return rows.drop("content")


def file_listing(spark, base_dir, pattern: str | None = None):
    return cat.file_listing(Tables(spark, base_dir).stage_files, pattern)


def catalog_as_of(spark, base_dir, as_of: str = "2025-10-01 00:00:00"):
    return cat.catalog_as_of(Tables(spark, base_dir).stage_files, as_of)


def catalog_changes(spark, base_dir, cutoff: str = "2026-01-01 00:00:00"):
    return cat.catalog_changes(Tables(spark, base_dir).stage_files, cutoff)


def parse_documents(spark, base_dir):
    return parse.parse_documents(Tables(spark, base_dir).stage_files)


def parse_failures(spark, base_dir):
    return parse.parse_failures(Tables(spark, base_dir).stage_files)


def latest_answers(spark, base_dir):
    return ans.latest_answers(Tables(spark, base_dir).model_answers)


def model_call_stats(spark, base_dir):
    return ans.model_call_stats(Tables(spark, base_dir).model_answers)


def answer_validation(spark, base_dir, out_dir: str | None = None):
    """Write problem records of the answer log to a quarantine table; returns their reasons."""
    path = out_dir or fresh_dir(spark, "quarantined-answers")
    ans.quarantine_answers(Tables(spark, base_dir).model_answers, path)
    return spark.read.parquet(path).select("answer_id", "reason", "copies")


def enrich_documents(spark, base_dir):
    t = Tables(spark, base_dir)
    return enrich.enrich_documents(t.stage_files, t.model_answers)


def document_insights(spark, base_dir):
    return insights(spark, base_dir)


def field_cast_failures(spark, base_dir):
    t = Tables(spark, base_dir)
    return enrich.field_cast_failures(t.stage_files, t.model_answers)


# --- reports over insights --------------------------------------------------

def review_reason_summary(spark, base_dir):
    return reports.review_reason_summary(insights(spark, base_dir))


def confidence_histogram(spark, base_dir, step: str = "0.05"):
    return reports.confidence_histogram(insights(spark, base_dir), step)


def confidence_bands(spark, base_dir):
    return reports.confidence_bands(insights(spark, base_dir))


def top_vendors(spark, base_dir, k: int = 10):
    return reports.top_vendors(insights(spark, base_dir), k)


def value_by_type(spark, base_dir):
    return reports.value_by_type(insights(spark, base_dir))


def documents_by_priority(spark, base_dir):
    return reports.documents_by_priority(insights(spark, base_dir))


def insights_filter(spark, base_dir, **filters):
    return reports.insights_filter(insights(spark, base_dir), **filters)


def recent_insights(spark, base_dir, k: int = 1000):
    return reports.recent_insights(insights(spark, base_dir), k)


def dashboard_charts(spark, base_dir):
    return reports.dashboard_charts(insights(spark, base_dir))


def dashboard_table(spark, base_dir, out_dir: str | None = None, **filters):
    """Store the insight table once, then show it in display form; other filters can be answered from ``out_dir``."""
    return reports.dashboard_table(_stored(insights(spark, base_dir), out_dir or fresh_dir(spark, "insights")), **filters)


def review_queue(spark, base_dir, k: int = 50):
    return reports.review_queue(insights(spark, base_dir), k)


def top_documents(spark, base_dir, k: int = 100):
    return reports.top_documents(insights(spark, base_dir), k)


def high_value_invoices(spark, base_dir, floor: int = 50000):
    return reports.high_value_invoices(insights(spark, base_dir), floor)


def currency_totals(spark, base_dir):
    return reports.currency_totals(insights(spark, base_dir))


def vendor_spend_monthly(spark, base_dir):
    return reports.vendor_spend_monthly(insights(spark, base_dir))


def review_backlog_aging(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return reports.review_backlog_aging(insights(spark, base_dir), as_of)


def amount_quantiles(spark, base_dir):
    return reports.amount_quantiles(insights(spark, base_dir))


def distinct_vendors_approx(spark, base_dir):
    return reports.distinct_vendors_approx(insights(spark, base_dir))


def misfiled_documents(spark, base_dir):
    t = Tables(spark, base_dir)
    ins = _insights_with_flags(t)
    return reports.misfiled_documents(cat.catalog_refresh(t.stage_files), ins)


def insight_stats(spark, base_dir):
    return reports.insight_stats(insights(spark, base_dir))


def stage_stats(spark, base_dir):
    return metrics.stage_stats(_insights_with_flags(Tables(spark, base_dir)))


def processing_metrics(spark, base_dir, as_of: str = DEFAULT_AS_OF):
    return metrics.processing_metrics(_insights_with_flags(Tables(spark, base_dir)), as_of)


def health_trend(spark, base_dir, out_dir: str | None = None):
    """Write what changed in each month, from which the trend is added up."""
    t = Tables(spark, base_dir)
    changes = _stored(trend.monthly_changes(t.stage_files, t.model_answers), out_dir or fresh_dir(spark, "monthly-changes"))
    return trend.health_trend(changes)


# --- catalog, parsed and enriched reports -----------------------------------

def documents_by_language(spark, base_dir):
    return reports.documents_by_language(_catalog(spark, base_dir))


def recent_uploads(spark, base_dir, k: int = 10):
    return reports.recent_uploads(_catalog(spark, base_dir), k)


def corpus_summary(spark, base_dir):
    return reports.corpus_summary(_catalog(spark, base_dir))


def _parse_first(t: Tables, docs: DataFrame, k: int, *order) -> DataFrame:
    """Parsed rows of the first ``k`` documents in ``order``; no other text is decoded or moved."""
    chosen = docs.orderBy(*order).limit(k).select(F.col("file_path").alias("relative_path"))
    return parse.parse_documents(t.stage_files.join(F.broadcast(chosen), "relative_path", "left_semi"))


def parsed_text_check(spark, base_dir, n: int = 5):
    return reports.parsed_text_check(
        _parse_first(Tables(spark, base_dir), _catalog(spark, base_dir), n, "document_id"), n)


def recent_parses(spark, base_dir, k: int = 10):
    newest = F.col("upload_date").desc()
    return reports.recent_parses(
        _parse_first(Tables(spark, base_dir), _catalog(spark, base_dir), k, newest, "document_id"), k)


def enrichment_preview(spark, base_dir, n: int = 10):
    return reports.enrichment_preview(enrich_documents(spark, base_dir), n)


def document_trace(spark, base_dir, ids: list[str] | None = None):
    """Trace documents through the stages; every catalogued document when ``ids`` is None."""
    t = Tables(spark, base_dir)
    listing, answers = t.stage_files, t.model_answers
    if ids is not None:
        listing = listing.where(paths.document_id(F.col("relative_path")).isin(ids))
        answers = answers.where(F.col("document_id").isin(ids))
    docs = parse.documents(listing, with_text=False, with_pages=False)
    return reports.document_trace(enrich.insights_table(docs, ans.latest_answers(answers)))


# --- billing exports ----------------------------------------------------------

def invoice_totals(spark, base_dir, tax_rate: str = "0.08"):
    return billing.invoice_totals(Tables(spark, base_dir).invoice_lines, tax_rate)


def royalty_totals(spark, base_dir):
    return billing.royalty_totals(Tables(spark, base_dir).royalty_lines)


def payables_due_schedule(spark, base_dir):
    return billing.payables_due_schedule(Tables(spark, base_dir).invoice_lines)


def royalty_by_territory(spark, base_dir):
    return billing.royalty_by_territory(Tables(spark, base_dir).royalty_lines)


def royalty_title_ranking(spark, base_dir, k: int = 5):
    return billing.royalty_title_ranking(Tables(spark, base_dir).royalty_lines, k)


def billing_line_validation(spark, base_dir, out_dir: str | None = None):
    """Write flagged billing lines to a quarantine table; returns their reasons."""
    path = out_dir or fresh_dir(spark, "quarantined-lines")
    billing.quarantine_billing_lines(Tables(spark, base_dir).invoice_lines, path)
    return spark.read.parquet(path).select("invoice_no", "line_no", "reason", "copies")


# --- text jobs ------------------------------------------------------------------

def _translator(t: Tables):
    return text.glossary_translator(t.glossary)


def translate_documents(spark, base_dir):
    t = Tables(spark, base_dir)
    return text.translate_documents(parse.parse_documents(t.stage_files), _translator(t))


def classify_documents(spark, base_dir):
    t = Tables(spark, base_dir)
    return text.classify_documents(parse.parse_documents(t.stage_files), _translator(t),
                                   text.cue_classifier(t.label_cues))


def detect_language(spark, base_dir):
    t = Tables(spark, base_dir)
    return text.detect_language(parse.parse_documents(t.stage_files), text.stop_word_detector(t.stop_words))


def language_mismatch(spark, base_dir):
    t = Tables(spark, base_dir)
    return text.language_mismatch(parse.parse_documents(t.stage_files), text.stop_word_detector(t.stop_words))


def token_usage(spark, base_dir):
    return text.token_usage(parse_documents(spark, base_dir))


def extract_line_items(spark, base_dir):
    return text.extract_line_items(parse_documents(spark, base_dir))


def redact_documents(spark, base_dir):
    return text.redact_documents(parse_documents(spark, base_dir))


def mask_party_names(spark, base_dir, out_dir: str | None = None):
    """Write texts and translations for publishing, with the names of all parties in the billing exports masked."""
    t = Tables(spark, base_dir)
    names = party_names.known_names((t.invoice_lines, "issuer"), (t.invoice_lines, "client"),
                                    (t.royalty_lines, "issuer"), (t.royalty_lines, "payee"))
    docs = text.with_translation(parse.parse_documents(t.stage_files).where("text IS NOT NULL"), _translator(t))
    return _stored(party_names.mask_party_names(docs, names), out_dir or fresh_dir(spark, "masked-texts"))


def translation_preview(spark, base_dir, n: int = 5):
    t = Tables(spark, base_dir)
    docs = parse.documents(t.stage_files, with_text=False, with_pages=False).where(
        F.col("has_text") & (F.col("original_language") != text.TARGET_LANGUAGE))
    return reports.translation_preview(
        text.translate_documents(_parse_first(t, docs, n, "document_id"), _translator(t)), n)


# --- reconciliation, labels and reprocessing -----------------------------------

def invoice_reconciliation(spark, base_dir):
    t = Tables(spark, base_dir)
    return reconcile.invoice_reconciliation(t.stage_files, t.model_answers, t.invoice_lines)


def royalty_reconciliation(spark, base_dir):
    t = Tables(spark, base_dir)
    return reconcile.royalty_reconciliation(t.stage_files, t.model_answers, t.royalty_lines)


def financial_close(spark, base_dir):
    t = Tables(spark, base_dir)
    return audits.financial_close(t.stage_files, t.model_answers, t.invoice_lines, t.royalty_lines)


def answer_drift(spark, base_dir):
    t = Tables(spark, base_dir)
    return audits.answer_drift(t.stage_files, t.model_answers, t.invoice_lines, t.royalty_lines)


def extraction_accuracy(spark, base_dir):
    t = Tables(spark, base_dir)
    return audits.extraction_accuracy(t.stage_files, t.invoice_lines, t.royalty_lines)


def document_amendments(spark, base_dir):
    t = Tables(spark, base_dir)
    return audits.document_amendments(t.stage_files, t.model_answers)


def contract_register(spark, base_dir):
    t = Tables(spark, base_dir)
    return printed.contract_register(t.stage_files, t.glossary)


def royalty_contract_coverage(spark, base_dir):
    return printed.royalty_contract_coverage(contract_register(spark, base_dir), Tables(spark, base_dir).royalty_lines)


def agreement_earnings(spark, base_dir, out_dir: str | None = None):
    """The register is stored first, since agreements are matched and then reported."""
    register = _stored(contract_register(spark, base_dir), out_dir or fresh_dir(spark, "contract-register"))
    return printed.agreement_earnings(register, Tables(spark, base_dir).royalty_lines)


def printed_total_audit(spark, base_dir):
    t = Tables(spark, base_dir)
    return printed.printed_total_audit(t.stage_files, t.glossary)


def search_index(spark, base_dir, out_dir: str | None = None):
    """Index the English text of all documents, translated where needed; returns the stored entries."""
    t = Tables(spark, base_dir)
    english = text.with_translation(parse.parse_documents(t.stage_files), _translator(t)).select(
        "document_id", F.coalesce("translated_text", "text").alias("text"))
    return search.search_index(english, out_dir or fresh_dir(spark, "search-index"))


def line_item_reconciliation(spark, base_dir):
    t = Tables(spark, base_dir)
    return reconcile.line_item_reconciliation(t.stage_files, t.invoice_lines)


def label_consensus(spark, base_dir):
    return labels.label_consensus(Tables(spark, base_dir).type_labels)


def classifier_agreement(spark, base_dir):
    t = Tables(spark, base_dir)
    truth = labels.label_consensus(t.type_labels).select("document_id", "file_md5", F.col("label").alias("truth"))
    # Only reviewed documents are translated and classified.
    reviewed = parse.documents(t.stage_files, with_pages=False).join(truth, ["document_id", "file_md5"])
    classify = text.cue_classifier(t.label_cues)
    labelled = text.with_translation(reviewed, _translator(t)).select(
        "document_id", "file_md5", "has_text", "truth",
        classify(F.coalesce("translated_text", "text")).alias("cue_labels"))
    return labels.classifier_agreement(labelled, ans.latest_answers(t.model_answers))


def documents_to_reprocess(spark, base_dir, out_dir: str | None = None):
    """Store the versions with text and no usable answer, as input of the next enrichment run."""
    t = Tables(spark, base_dir)
    rows = ans.documents_to_reprocess(parse.documents(t.stage_files, with_text=False), t.model_answers)
    return ans.write_reprocess_list(rows, out_dir or fresh_dir(spark, "reprocess-list"))


# --- folder history and files ---------------------------------------------------

def file_version_history(spark, base_dir):
    return files.file_version_history(Tables(spark, base_dir).stage_files)


def late_arrivals(spark, base_dir, days: int = 7):
    return files.late_arrivals(Tables(spark, base_dir).stage_files, days)


def duplicate_content(spark, base_dir):
    return files.duplicate_content(Tables(spark, base_dir).stage_files)


def content_lineage_groups(spark, base_dir):
    return files.content_lineage_groups(Tables(spark, base_dir).stage_files)


def file_validation(spark, base_dir, out_dir: str | None = None):
    """Write listing records that cannot become a readable document to a quarantine table; returns their reasons."""
    path = out_dir or fresh_dir(spark, "quarantined-files")
    files.quarantine_listing(Tables(spark, base_dir).stage_files, path)
    return spark.read.parquet(path).select("relative_path", "listed_at", "reason")


def file_ingest(spark, base_dir, pattern: str = r"\.[pP][dD][fF]$", destination: str | None = None):
    """Copy current PDF files into a document store folder (a fresh shared folder by default)."""
    return files.file_ingest(Tables(spark, base_dir).stage_files, pattern,
                             destination or fresh_dir(spark, "document-store"))


# --- whole runs ---------------------------------------------------------------------

def document_refresh(spark, base_dir, out_dir: str | None = None, as_of: str = DEFAULT_AS_OF):
    """Full batch run; writes the five tables (a fresh shared folder by default) and returns row counts."""
    t = Tables(spark, base_dir)
    counts, _ = refresh.document_refresh(spark, t.stage_files, t.model_answers, t.glossary,
                                         out_dir or fresh_dir(spark, "document-refresh"), as_of)
    return counts


def incremental_refresh(spark, base_dir, cutoff: str = "2026-01-01 00:00:00", out_dir: str | None = None):
    """State at ``cutoff`` from a full run, then recompute only new or changed paths."""
    t = Tables(spark, base_dir)
    root = out_dir or fresh_dir(spark, "incremental-refresh")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    listing = t.stage_files
    _, previous = refresh.document_refresh(spark, listing.where(F.col("listed_at") <= cut), t.model_answers,
                                           t.glossary, f"{root}/previous", cutoff)
    report, _ = refresh.incremental_refresh(spark, previous, listing.where(F.col("listed_at") > cut),
                                            t.model_answers, t.glossary, f"{root}/refreshed")
    return report


def update_stored_tables(spark, base_dir, cutoff: str = "2025-10-01 00:00:00", out_dir: str | None = None):
    """Store the five tables as of ``cutoff``, update them in place with everything later, and report the changes."""
    t = Tables(spark, base_dir)
    root, cut = out_dir or fresh_dir(spark, "document-tables"), F.lit(cutoff).cast("timestamp_ntz")
    update.update_tables(spark, root, t.stage_files.where(F.col("listed_at") <= cut),
                         t.model_answers.where(F.col("answered_at") <= cut), t.glossary)
    return update.update_tables(spark, root, t.stage_files, t.model_answers, t.glossary)


def late_answer_refresh(spark, base_dir, cutoff: str = "2025-10-01 00:00:00", out_dir: str | None = None):
    """Store the tables with the answers given by ``cutoff``, bring in the later ones, and return what they changed."""
    t = Tables(spark, base_dir)
    root = out_dir or fresh_dir(spark, "document-tables")
    early = t.model_answers.where(F.col("answered_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    update.update_tables(spark, root, t.stage_files, early, t.glossary)
    before = StoredTables(spark, root)
    update.update_tables(spark, root, t.stage_files, t.model_answers, t.glossary)
    return update.answer_effects(before, StoredTables(spark, root))


def train_type_classifier(spark, base_dir, model_dir: str | None = None):
    """Train on reviewer labels (held-out ids excluded), save the model, predict every document with text.

    The held-out accuracy is written beside the model as ``held_out_accuracy``.
    """
    t = Tables(spark, base_dir)
    docs = parse.documents(t.stage_files, with_text=True)
    pairs = training.training_pairs(docs, labels.label_consensus(t.type_labels))
    root = model_dir or fresh_dir(spark, "type-classifier")
    model = training.train(pairs, f"{root}/model")
    predictions = training.predict(model, docs)
    training.held_out_accuracy(predictions, pairs).write.mode("errorifexists").parquet(f"{root}/held_out_accuracy")
    return predictions


def train_field_extractor(spark, base_dir, model_dir: str | None = None):
    """Learn from billing records where documents print amounts, dates and parties; extract them from every document.

    The learned places are written to ``model``, the held-out accuracy of each
    field to ``held_out_accuracy`` and the extracted values to ``extracted``.
    """
    t = Tables(spark, base_dir)
    root = model_dir or fresh_dir(spark, "field-extractor")
    docs = parse.documents(t.stage_files, with_pages=False).where("has_text").select("document_id", "text")
    numbered = docs.select("*", *[number(F.col("text")).alias(name) for name, number in audits.PRINTED_NUMBERS.items()])
    judged = _stored(field_extractor.judged_candidates(
        numbered, audits.billed_records(t.invoice_lines, t.royalty_lines)), f"{root}/examples")
    places = _stored(field_extractor.learn_places(judged), f"{root}/model")
    extracted = _stored(field_extractor.extract(docs, places), f"{root}/extracted")
    field_extractor.held_out_accuracy(extracted, judged).write.parquet(f"{root}/held_out_accuracy")
    return extracted


def extract_fields(spark, base_dir):
    return extract.extract_fields(parse_documents(spark, base_dir))


def sql_functions(spark, base_dir):
    """Register the document SQL functions and apply them to every listed PDF with plain SQL."""
    t = Tables(spark, base_dir)
    sqlfn.register_sql_functions(spark, t.glossary, t.label_cues, t.stop_words)
    view = "folio_listing_" + uuid.uuid4().hex[:8]
    t.stage_files.createOrReplaceTempView(view)
    return spark.sql(f"""
        WITH p AS (SELECT relative_path, listed_at, folio_parse(content) AS parsed FROM {view}
                   WHERE lower(relative_path) LIKE '%.pdf')
        SELECT relative_path, listed_at, parsed.parse_error AS parse_error,
               folio_detect_language(parsed.text).detected_language AS detected_language,
               folio_classify(folio_translate(parsed.text, 'es')) AS labels_from_spanish,
               folio_classify(parsed.text) AS labels,
               folio_extract(parsed.text) AS response
        FROM p""")


def classify_multilabel(spark, base_dir):
    """Labels from label descriptions, cue phrases and reviewer-labelled example documents."""
    t = Tables(spark, base_dir)
    # Examples and documents share one pass over the files.
    docs = _stored(parse.documents(t.stage_files, with_pages=False), fresh_dir(spark, "parsed"))
    examples = training.training_pairs(docs, labels.label_consensus(t.type_labels))
    return multilabel.classify_multilabel(docs, examples, t.label_cues,
                                          text.cue_classifier(t.label_cues, max_chars=None))


def review_queue_export(spark, base_dir, k: int = 50, folder: str | None = None):
    """Write the formatted review queue as CSV (a fresh shared folder by default); return its rows."""
    import datetime as dt
    queue = reports.review_queue(insights(spark, base_dir), k)
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    target = reports.review_queue_export(queue, folder or fresh_dir(spark, "exports"), stamp)
    return spark.read.option("header", True).option("escape", '"').csv(target)
