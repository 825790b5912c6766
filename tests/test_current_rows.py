"""Superseded versions are left out before texts are read, with the same result as reducing all of them."""

from folio.operators import catalog, parse
from folio.session import fresh_dir
from folio.sources.tables import STAGE_FILES, Tables


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_texts_are_neither_sorted_nor_shuffled(spark, odd_dir):
    listing, path = Tables(spark, odd_dir).stage_files, fresh_dir(spark, "test-listing")
    listing.repartition(8).write.parquet(path)
    spread = spark.read.schema(STAGE_FILES).parquet(path)
    in_place, reduced = parse.parse_documents(spread), parse.parse_documents(listing)
    assert not any(word in _plan(in_place) for word in ("Sort", "hashpartitioning"))
    assert "hashpartitioning" in _plan(reduced)
    assert in_place.exceptAll(reduced).isEmpty() and reduced.exceptAll(in_place).isEmpty()


def test_many_overwrites_and_few_pieces_are_reduced(spark, odd_dir):
    listing, path = Tables(spark, odd_dir).stage_files, fresh_dir(spark, "test-listing")
    listing.repartition(8).write.parquet(path)
    spread = spark.read.schema(STAGE_FILES).parquet(path)
    assert catalog.current_rows(spread) is not None
    assert catalog.current_rows(spread, max_superseded=1) is None
    assert catalog.current_rows(spread.coalesce(1)) is None
