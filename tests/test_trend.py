"""Month-end figures against metrics computed anew over the rows known at each month's end."""

import duckdb
import pytest
from folio.plans import jobs, metrics, trend
from tests.oracle import _norm


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_each_month_equals_metrics_over_what_was_known(spark, request, tables):
    folder = request.getfixturevalue(tables)
    got = [tuple(map(_norm, row)) for row in jobs.health_trend(spark, folder).orderBy("month").collect()]
    con = duckdb.connect()
    listed = f"read_parquet('{folder}/stage_files.parquet')"
    months = con.sql(f"""SELECT DISTINCT CAST(date_trunc('month', listed_at) AS DATE) AS m FROM {listed}
                         WHERE lower(relative_path) LIKE '%.pdf' ORDER BY m""").fetchall()
    want = []
    for (month,) in months:
        for table, at in (("stage_files", "listed_at"), ("model_answers", "answered_at")):
            con.execute(f"""CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')
                            WHERE {at} < DATE '{month}' + INTERVAL 1 MONTH""")
        want += con.sql(f"SELECT DATE '{month}', {', '.join(trend.TREND_COLUMNS[1:])} FROM ({metrics.PROCESSING_METRICS_SQL})").fetchall()
    assert got == [tuple(map(_norm, row)) for row in want]
