import datetime as dt
import re

from folio.operators import catalog, parse
from folio.sources.tables import STAGE_FILES


def _listing(spark):
    # Made-up listing: one path holds a third of all rows, each time a new version.
    base = dt.datetime(2025, 1, 1)
    rows = []
    for i in range(3000):
        body = f"INVOICE\nHot {i}\n".encode()
        rows.append(("invoices/scanner_inbox/latest_scan.pdf", len(body), base + dt.timedelta(minutes=i),
                     f"{i:032x}", bytearray(body), base + dt.timedelta(minutes=i, seconds=30)))
    for i in range(6000):
        body = f"ROYALTY STATEMENT\nCalm {i}\n".encode()
        rows.append((f"royalty/r_{i}_es.pdf", len(body), base, f"{i + 10**6:032x}", bytearray(body),
                     base + dt.timedelta(hours=1)))
    return spark.createDataFrame(rows, STAGE_FILES).repartition(16)


def test_hot_path_is_reduced_before_the_shuffle(spark):
    listing = _listing(spark)
    docs = parse.documents(listing, with_text=True)
    plan = docs._jdf.queryExecution().executedPlan().toString()
    exchange_at = plan.index("Exchange hashpartitioning(relative_path")
    assert "partial_max_by" in plan[exchange_at:], "latest listing must be combined map-side"
    rows = {r.file_path: r for r in docs.collect()}
    hot = rows["invoices/scanner_inbox/latest_scan.pdf"]
    assert len(rows) == 6001
    assert hot.text == "INVOICE\nHot 2999\n" and hot.file_md5 == f"{2999:032x}"


def test_catalog_merge_with_hot_path(spark):
    listing = _listing(spark)
    merged = catalog.merge_catalog(catalog.build_catalog(listing.limit(0)), listing)
    assert merged.count() == 6001
    assert re.search("scanner_inbox", merged.where("file_md5 = '%032x'" % 2999).first().file_path)
