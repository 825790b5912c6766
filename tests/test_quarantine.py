from folio.plans import jobs
from folio.session import fresh_dir


def test_jobs_store_what_they_return(spark, odd_dir):
    root = fresh_dir(spark, "test-stored")
    for name in ["file_validation", "answer_validation", "billing_line_validation", "documents_to_reprocess"]:
        rows = getattr(jobs, name)(spark, odd_dir, out_dir=f"{root}/{name}")
        stored = spark.read.parquet(f"{root}/{name}")
        assert stored.count() == rows.count() > 0 and "reason" in stored.columns


def test_catalog_merges_into_a_stored_one(spark, small_dir, odd_dir):
    root = fresh_dir(spark, "test-catalog")
    first = jobs.catalog_refresh(spark, odd_dir, out_dir=f"{root}/first")
    both = jobs.catalog_refresh(spark, small_dir, out_dir=f"{root}/both", previous=f"{root}/first")
    again = jobs.catalog_refresh(spark, small_dir, out_dir=f"{root}/again", previous=f"{root}/both")
    paths = {r.file_path for r in both.collect()}
    assert len(paths) == both.count() and paths >= {r.file_path for r in first.collect()}
    assert sorted(map(repr, again.collect())) == sorted(map(repr, both.collect()))
