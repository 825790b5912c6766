import pytest

from folio.plans import jobs, metrics, reports
from tests.oracle import assert_same

CASES = [
    ("review_reason_summary", reports.REVIEW_REASON_SUMMARY_SQL),
    ("confidence_histogram", reports.CONFIDENCE_HISTOGRAM_SQL),
    ("confidence_bands", reports.CONFIDENCE_BANDS_SQL),
    ("top_vendors", reports.TOP_VENDORS_SQL),
    ("value_by_type", reports.VALUE_BY_TYPE_SQL),
    ("documents_by_priority", reports.DOCUMENTS_BY_PRIORITY_SQL),
    ("insights_filter", reports.INSIGHTS_FILTER_SQL),
    ("recent_insights", reports.RECENT_INSIGHTS_SQL),
    ("dashboard_charts", reports.DASHBOARD_CHARTS_SQL),
    ("review_queue", reports.REVIEW_QUEUE_SQL),
    ("top_documents", reports.TOP_DOCUMENTS_SQL),
    ("high_value_invoices", reports.HIGH_VALUE_INVOICES_SQL),
    ("currency_totals", reports.CURRENCY_TOTALS_SQL),
    ("vendor_spend_monthly", reports.VENDOR_SPEND_MONTHLY_SQL),
    ("review_backlog_aging", reports.REVIEW_BACKLOG_AGING_SQL),
    ("misfiled_documents", reports.MISFILED_DOCUMENTS_SQL),
    ("insight_stats", reports.INSIGHT_STATS_SQL),
    ("documents_by_language", reports.DOCUMENTS_BY_LANGUAGE_SQL),
    ("recent_uploads", reports.RECENT_UPLOADS_SQL),
    ("corpus_summary", reports.CORPUS_SUMMARY_SQL),
    ("parsed_text_check", reports.PARSED_TEXT_CHECK_SQL),
    ("recent_parses", reports.RECENT_PARSES_SQL),
    ("enrichment_preview", reports.ENRICHMENT_PREVIEW_SQL),
    ("document_trace", reports.DOCUMENT_TRACE_SQL),
    ("stage_stats", metrics.STAGE_STATS_SQL),
    ("processing_metrics", metrics.PROCESSING_METRICS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("d", ["small_dir", "odd_dir"])
def test_report_matches_reference(spark, request, d, name, sql):
    path = request.getfixturevalue(d)
    assert_same(getattr(jobs, name)(spark, path), path, sql)


def test_amount_quantiles_within_rank_tolerance(spark, small_dir):
    rows = jobs.amount_quantiles(spark, small_dir).collect()
    ins = jobs.insights(spark, small_dir).where("total_amount is not null").collect()
    by_type = {}
    for r in ins:
        by_type.setdefault(r.document_type, []).append(r.total_amount)
    assert {r.document_type for r in rows} == set(by_type)
    for r in rows:
        values = sorted(by_type[r.document_type])
        n = len(values)
        assert r.documents == n and r.amount in values
        ranks = [i + 1 for i, v in enumerate(values) if v == r.amount]
        assert any(abs(rank - r.q * n) <= max(0.01 * n, 1) for rank in ranks)


def test_distinct_vendors_close_to_exact(spark, small_dir):
    exact = {}
    for r in jobs.insights(spark, small_dir).where("vendor_territory is not null and document_date is not null").collect():
        key = (r.document_type, r.document_date.replace(day=1))
        exact.setdefault(key, set()).add(" ".join(r.vendor_territory.split()).lower())
    rows = jobs.distinct_vendors_approx(spark, small_dir).collect()
    assert len(rows) == len(exact)
    for r in rows:
        truth = len(exact[(r.document_type, r.month)])
        assert abs(r.vendors - truth) <= 0.05 * truth


def test_filters_on_insights_do_not_repeat_the_parse_of_answers(spark, small_dir):
    rows = jobs.insights(spark, small_dir).where("total_amount > 50000 AND requires_manual_review")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson") == 1
