import csv
import glob
import os
from decimal import Decimal

from folio.plans import jobs, reports


def test_report_format_values(spark):
    rows = [(1, "ROYALTY_STATEMENT", 'Say "Hi" Ltd', Decimal("1234.5"), "HIGH", Decimal("0.83"),
             None),
            (2, "INVOICE", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "position int, document_type string, vendor_territory string, "
                                     "total_amount decimal(18,2), priority_level string, "
                                     "overall_confidence_score decimal(3,2), insight_created_at timestamp_ntz")
    out = reports.report_format(df).orderBy("position").collect()
    assert (out[0].Type, out[0].Amount, out[0].Priority, out[0].Confidence) == (
        "Royalty Statement", "$1,234.50", "High", "83.00%")
    assert (out[1].Amount, out[1].Confidence) == ("N/A", "N/A")


def test_review_queue_export_file(spark, small_dir, tmp_path):
    rows = jobs.review_queue_export(spark, small_dir, folder=str(tmp_path)).collect()
    files = glob.glob(os.path.join(str(tmp_path), "review_queue_*.csv"))
    assert len(files) == 1 and os.path.isfile(files[0])
    assert not glob.glob(os.path.join(str(tmp_path), "_review_queue_*"))
    with open(files[0], encoding="utf-8", newline="") as f:
        table = list(csv.reader(f))
    assert table[0] == ["Type", "Vendor/Territory", "Amount", "Priority", "Confidence", "Created"]
    assert len(table) - 1 == len(rows) == jobs.review_queue(spark, small_dir).count()
