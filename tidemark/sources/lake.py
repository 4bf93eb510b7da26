"""Layered table storage: bronze, silver, gold, metadata and validation.

A ``Lake`` is a root folder on any Hadoop-compatible file system; each layer
is a sub-folder and each table a folder inside it.  A table's rows lie in data
folders; a small version file names those that count.  A write fills new
folders and then adds a version file, so the earlier rows stay readable until
the new ones are complete, and for good if the write fails.  Folders of earlier
versions are kept; remove them when no reader needs them any more.

History tables grow by whole runs, each committed by renaming a finished
staging folder into place, so a reader never sees half a run and a rerun can
tell whether its run landed.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold", "metadata", "validation")

# Columns of the gold dashboard log; the user-rule log has the same fields.
DASHBOARD_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (
    "Table", "Column", "Rule", "Rule_Display_Name", "Metric", "Status", "Failure_Type",
    "Failed_Value", "Failed_Row_ID", "Execution_ID", "Run_Timestamp", "Rule_Description")])


class Lake:
    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        jvm = spark._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark._jsc.hadoopConfiguration())

    # -- paths -----------------------------------------------------------
    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def committed(self, layer: str, name: str) -> bool:
        """True when the table has a complete version."""
        return self._latest(layer, name) is not None

    def list_tables(self, layer: str) -> list[str]:
        base = self._Path(f"{self.root}/{layer}")
        if not self._fs.exists(base):
            return []
        out = []
        for st in self._fs.listStatus(base):
            name = st.getPath().getName()
            if st.isDirectory() and not name.startswith(("_", ".")):
                out.append(name)
        return sorted(out)

    # -- tables ----------------------------------------------------------
    def provision(self) -> None:
        """Create the five layer folders and an empty dashboard log if absent."""
        for layer in LAYERS:
            self._fs.mkdirs(self._Path(f"{self.root}/{layer}"))
        if not self.committed("gold", "dashboard_log"):
            self.write(self.spark.createDataFrame([], DASHBOARD_SCHEMA), "gold", "dashboard_log")

    def _latest(self, layer: str, name: str) -> int | None:
        base = self._Path(self.path(layer, name) + "/_versions")
        if not self._fs.exists(base):
            return None
        return max((int(f.getPath().getName().removesuffix(".json")) for f in self._fs.listStatus(base)
                    if re.fullmatch(r"\d+\.json", f.getPath().getName())), default=None)

    def version(self, layer: str, name: str) -> dict | None:
        """What the table's latest version holds: its number, schema and data folders (``parts``)."""
        latest = self._latest(layer, name)
        return None if latest is None else self.read_marker(f"{layer}/{name}/_versions/{latest}.json") | {"number": latest}

    def new_folder(self, layer: str, name: str) -> str:
        """The name of an unused data folder, relative to the table; its rows count once ``switch`` names it."""
        return f"data-{uuid.uuid4().hex[:12]}"

    def switch(self, layer: str, name: str, schema: T.StructType, parts: dict[str, str], after: int | None, **notes) -> None:
        """Make ``parts`` the table's rows, provided that version ``after`` is still the latest one."""
        rel = f"{layer}/{name}/_versions"
        draft = f"{rel}/.{uuid.uuid4().hex}"
        self.write_marker(draft, {"schema": schema.jsonValue(), "parts": parts, **notes})
        if not self._fs.rename(self._Path(f"{self.root}/{draft}"), self._Path(f"{self.root}/{rel}/{(after or 0) + 1}.json")):
            raise IOError(f"{layer}.{name} was written by another job at the same time; run this one again")

    def write(self, df: DataFrame, layer: str, name: str, partition_by: tuple[str, ...] = ()) -> str:
        """Replace a table, schema included; empty results still write.  Returns the folder of its rows."""
        after, folder = self._latest(layer, name), self.new_folder(layer, name)
        df.write.partitionBy(*partition_by).format(self.fmt).save(f"{self.path(layer, name)}/{folder}")
        self.switch(layer, name, df.schema, {"all": folder}, after)
        return f"{self.path(layer, name)}/{folder}"

    def write_split(self, parts: dict[str, DataFrame], column: str, layer: str, name: str) -> str:
        """Replace a table by frames of the same columns; each one's rows get its name as ``column`` and a folder of their own."""
        after, folder = self._latest(layer, name), self.new_folder(layer, name)
        for value, df in parts.items():
            df.write.format(self.fmt).save(f"{self.path(layer, name)}/{folder}/{column}={value}")
        schema = T.StructType([*next(iter(parts.values())).schema.fields, T.StructField(column, T.StringType())])
        self.switch(layer, name, schema, {"all": folder}, after)
        return f"{self.path(layer, name)}/{folder}"

    def write_counted(self, df: DataFrame, layer: str, name: str) -> int:
        """Write a table and return its row count, observed during the write (no second scan)."""
        from pyspark.sql import Observation
        from pyspark.sql import functions as F
        seen = Observation(f"rows-{uuid.uuid4().hex[:8]}")
        self.write(df.observe(seen, F.count(F.lit(1)).alias("rows")), layer, name)
        return int(seen.get.get("rows", 0))

    def folder(self, layer: str, name: str) -> str:
        """The data folder of a table that ``write`` wrote."""
        return f"{self.path(layer, name)}/{self.version(layer, name)['parts']['all']}"

    def read(self, layer: str, name: str) -> DataFrame:
        """The latest version of a table."""
        found = self.version(layer, name)
        if found is None:
            raise LookupError(f"table {layer}.{name} does not exist")
        return self.read_parts(layer, name, found, found["parts"])

    def read_parts(self, layer: str, name: str, version: dict, parts) -> DataFrame:
        """The rows of some parts of a version; columns that a part lacks are NULL."""
        schema = T.StructType.fromJson(version["schema"])
        paths = [f"{self.path(layer, name)}/{version['parts'][p]}" for p in parts]
        return self.spark.read.format(self.fmt).schema(schema).load(paths) if paths else self.spark.createDataFrame([], schema)

    # -- whole-run commits -------------------------------------------------
    def commit_run(self, df: DataFrame, layer: str, name: str, run_id: str) -> bool:
        """Add one run's rows to a history table exactly once.

        The rows are written to a private staging folder and renamed to
        ``<table>/run_id=<run_id>``.  Returns False (writing nothing) when that
        run is already committed, so a rerun after a stop never doubles it.
        """
        table = self.path(layer, name)
        final = self._Path(f"{table}/run_id={run_id}")
        if self._fs.exists(final):
            return False
        staging = f"{table}/_staging/{run_id}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").format(self.fmt).save(staging)
        self._fs.mkdirs(self._Path(table))
        if not self._fs.rename(self._Path(staging), final):
            if self._fs.exists(final):
                return False
            raise IOError(f"could not commit run {run_id} into {table}")
        return True

    def read_history(self, layer: str, name: str) -> DataFrame:
        """All committed runs of a history table, new columns admitted."""
        return (self.spark.read.format(self.fmt).option("mergeSchema", "true")
                .option("basePath", self.path(layer, name)).load(self.path(layer, name) + "/run_id=*"))

    def runs(self, layer: str, name: str) -> list[str]:
        base = self._Path(self.path(layer, name))
        if not self._fs.exists(base):
            return []
        return sorted(st.getPath().getName()[len("run_id="):] for st in self._fs.listStatus(base)
                      if st.getPath().getName().startswith("run_id="))

    # -- small JSON markers --------------------------------------------------
    def write_marker(self, rel: str, payload: dict) -> None:
        p = self._Path(f"{self.root}/{rel}")
        out = self._fs.create(p, True)
        try:
            out.write(bytearray(json.dumps(payload, sort_keys=True).encode("utf-8")))
        finally:
            out.close()

    def read_marker(self, rel: str) -> dict | None:
        p = self._Path(f"{self.root}/{rel}")
        if not self._fs.exists(p):
            return None
        stream = self._fs.open(p)
        try:
            reader = self.spark._jvm.java.io.BufferedReader(self.spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            text = []
            line = reader.readLine()
            while line is not None:
                text.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(text))
