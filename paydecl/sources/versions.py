"""A Parquet table stored by period, whose periods are replaced without a gap.

Every write puts its files into a new folder, ``version=<id>``, which no reader looks at yet. A
small manifest then names the folders that make up each period, and becomes valid by one
rename. So a run that stops at any point leaves either the old or the new periods, whole, and a
reader that has begun goes on with the files it knows.

Folders that no manifest names any more stay until someone removes them; ``unused_versions``
lists them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFESTS = "_manifests"


@dataclass
class PeriodTable:
    """The table in the folder ``path``; ``period`` is its period column. One run writes at a time."""

    spark: SparkSession
    path: str
    period: str = "periodo"

    def _folder(self, *parts: str):
        folder = self.spark._jvm.org.apache.hadoop.fs.Path("/".join([self.path.rstrip("/"), *parts]))
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), folder

    def _names(self, *parts: str) -> list[str]:
        fs, folder = self._folder(*parts)
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def exists(self) -> bool:
        return any(name.endswith(".json") for name in self._names(MANIFESTS))

    def manifest(self) -> dict:
        """``number``, ``schema`` and ``periods``: the version folders that make up each period."""
        names = [name for name in self._names(MANIFESTS) if name.endswith(".json")]
        if not names:
            return {"number": 0, "schema": None, "periods": {}}
        _, file = self._folder(MANIFESTS, names[-1])
        return json.loads(self.spark.read.text(file.toString(), wholetext=True).first().value)

    def read(self, periods: list[str] | None = None) -> DataFrame:
        """All rows, or those of some periods; only their files are listed."""
        found = self.manifest()
        if found["schema"] is None:
            raise FileNotFoundError(f"no stored table in {self.path}")
        schema = T.StructType.fromJson(found["schema"])
        paths = [f"{self.path}/version={version}/{self.period}={period}" for period, versions in sorted(found["periods"].items())
                 if periods is None or period in periods for version in versions]
        if not paths:
            return self.spark.createDataFrame([], schema)
        stored = T.StructType([*schema.fields, T.StructField("version", T.StringType())])
        return self.spark.read.schema(stored).option("basePath", self.path).parquet(*paths).select(*schema.names)

    def write(self, rows: DataFrame, replaced: list[str] | None = None, append: bool = False) -> None:
        """Stores ``rows`` in place of the periods ``replaced``, by default the periods they hold.

        A replaced period without rows is empty afterwards. With ``append`` the rows join what
        their periods have. A period must not be null.
        """
        version = uuid.uuid4().hex
        rows = rows.withColumn(self.period, F.col(self.period).cast("string"))
        rows = rows.hint("rebalance", self.period)  # a few files for each period instead of one from every task
        rows.write.partitionBy(self.period).parquet(f"{self.path}/version={version}")
        written = [name.split("=", 1)[1] for name in self._names(f"version={version}") if name.startswith(f"{self.period}=")]
        if "__HIVE_DEFAULT_PARTITION__" in written or (replaced is not None and set(written) - set(replaced)):
            raise ValueError(f"rows of unexpected periods: {written}")
        found = self.manifest()
        periods = found["periods"]
        for period in [] if append else written if replaced is None else replaced:
            periods.pop(period, None)
        for period in written:
            periods.setdefault(period, []).append(version)
        self._switch({"number": found["number"] + 1, "schema": rows.schema.jsonValue(), "periods": periods})

    def _switch(self, manifest: dict) -> None:
        name = f"{manifest['number']:012d}.json"
        fs, draft = self._folder(MANIFESTS, f".{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(manifest).encode()))
        out.close()
        _, final = self._folder(MANIFESTS, name)
        if fs.exists(final) or not fs.rename(draft, final):
            raise RuntimeError(f"another run has written {self.path} meanwhile; run again")

    def unused_versions(self) -> list[str]:
        """Version folders that the table no longer reads: replaced ones, and those of stopped runs."""
        used = {f"version={version}" for versions in self.manifest()["periods"].values() for version in versions}
        return [f"{self.path}/{name}" for name in self._names() if name.startswith("version=") and name not in used]
