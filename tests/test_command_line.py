from folio.__main__ import main, parameters
from folio.plans import jobs
from folio.session import fresh_dir


def test_parameter_values():
    assert parameters(["k=5", "types=['INVOICE']", "as_of=2026-07-01 00:00:00", "pattern=a=b"]) == {
        "k": 5, "types": ["INVOICE"], "as_of": "2026-07-01 00:00:00", "pattern": "a=b"}


def test_report_over_stored_tables_equals_the_full_computation(spark, small_dir):
    root = fresh_dir(spark, "test-report")
    jobs.document_refresh(spark, small_dir, out_dir=f"{root}/tables")
    assert main(["report", "review_queue", "--tables", f"{root}/tables", "--param", "k=7", "--output", f"{root}/queue"]) == 0
    got = spark.read.parquet(f"{root}/queue").collect()
    assert len(got) == 7 and sorted(got) == sorted(jobs.review_queue(spark, small_dir, k=7).collect())
