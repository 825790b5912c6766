import re

import pytest

from folio.operators import catalog
from folio.plans import jobs
from folio.sources.tables import Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_insights_plan_has_no_python_and_no_bytes_in_shuffles(spark, small_dir):
    plan = _plan(jobs.document_insights(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    exchanges = re.findall(r"Exchange hashpartitioning\([^\n]*", plan)
    assert exchanges
    assert all("content" not in e for e in exchanges)


def test_catalog_reads_no_file_bytes(spark, small_dir):
    plan = _plan(catalog.catalog_refresh(Tables(spark, small_dir).stage_files))
    schemas = re.findall(r"ReadSchema: (\S+)", plan)
    assert schemas and all("content" not in s for s in schemas)


def test_reports_stay_in_the_jvm(spark, small_dir):
    for name in ["review_queue", "top_vendors", "processing_metrics", "invoice_totals", "classify_documents"]:
        plan = _plan(getattr(jobs, name)(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan, name


@pytest.mark.parametrize("name,moves_text", [
    ("invoice_reconciliation", False), ("royalty_reconciliation", False), ("line_item_reconciliation", False),
    ("dashboard_charts", False), ("document_trace", False), ("parsed_text_check", True), ("recent_parses", True),
    ("classifier_agreement", True)])
def test_file_bytes_are_read_once(spark, small_dir, name, moves_text):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert len(re.findall(r"FileScan parquet \[[^\]]*\bcontent#", plan)) == 1
    if not moves_text:
        assert not re.search(r"partial_max_by\([^\n]*, text, ", plan)
