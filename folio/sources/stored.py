"""Tables that are updated in place, a bucket at a time.

Rows lie in buckets by the hash of their key, each bucket in a folder of its own.
A manifest lists the folders that make up all tables. An update writes new
folders for the buckets it changes and then a new manifest, which counts only
once it is complete. So readers see all tables before or after an update,
untouched buckets stay where they are, and an update that stopped halfway can
simply be repeated. One update may run at a time; readers are free to. Folders
of earlier versions are kept, so that open readers can finish.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "table_name string, bucket int, path string, layout string"


class StoredTables:
    """The tables under ``root`` as they stood when this object was made.

    ``buckets`` counts for a new folder only. A bucket should hold some hundred
    megabytes at most, since it is rewritten as a whole.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16, key: str = "document_id"):
        self.spark, self.root, self.key = spark, root.rstrip("/"), key
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/manifests/*/_SUCCESS")
        complete = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
        names = sorted(s.getPath().getParent().getName() for s in complete or [])
        self.version = int(names[-1].split("-")[0]) if names else 0
        rows = spark.read.schema(MANIFEST).parquet(f"{self.root}/manifests/{names[-1]}").collect() if names else []
        self.layouts = {r["table_name"]: r["layout"] for r in rows if r["bucket"] == -1}
        self.folders = {(r["table_name"], r["bucket"]): r["path"] for r in rows if r["bucket"] >= 0}
        self.buckets = next((int(r["path"]) for r in rows if r["bucket"] == -1), buckets)

    def bucket(self):
        return F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int")

    def read(self, name: str, buckets: set[int] | None = None) -> DataFrame | None:
        """A table, or only the given buckets of it; None if it was never written."""
        if name not in self.layouts:
            return None
        schema = StructType.fromJson(json.loads(self.layouts[name]))
        paths = [p for (table, b), p in sorted(self.folders.items()) if table == name and (buckets is None or b in buckets)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def update(self, changes: dict[str, tuple[DataFrame, DataFrame]]) -> StoredTables:
        """Replace rows in several tables at once and return the new version.

        For each table, ``changes`` has the keys whose rows go and the rows that
        come in. Only the buckets of these keys are read and written.
        """
        folders, layouts = dict(self.folders), dict(self.layouts)
        for name, (gone, rows) in changes.items():
            touched = {r[0] for r in gone.select(self.bucket()).distinct().collect()}
            layouts.setdefault(name, rows.schema.json())
            if not touched:
                continue
            kept = self.read(name, touched)
            if kept is not None:
                rows = kept.join(gone.select(self.key), self.key, "left_anti").select(*kept.columns).unionByName(rows.select(*kept.columns))
            target = f"{self.root}/data/{name}-{uuid.uuid4().hex[:12]}"
            rows.withColumn("_bucket", self.bucket()).repartition("_bucket").write.partitionBy("_bucket").parquet(target)
            written = {r[0] for r in self.spark.read.parquet(target).select("_bucket").distinct().collect()}
            for b in touched:
                folders.pop((name, b), None)
            folders.update({(name, b): f"{target}/_bucket={b}" for b in written})
        rows = [(name, -1, str(self.buckets), layout) for name, layout in layouts.items()]
        rows += [(name, b, path, None) for (name, b), path in folders.items()]
        (self.spark.createDataFrame(rows, MANIFEST).coalesce(1).write
         .parquet(f"{self.root}/manifests/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"))
        return StoredTables(self.spark, self.root, self.buckets, self.key)
