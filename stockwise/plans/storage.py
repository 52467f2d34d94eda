"""A warehouse of tables under one root folder, on any Hadoop-compatible file system.

Two layouts:

- **Versioned tables** (``parts``, ``inventory_policy``, report tables) are replaced
  whole. Each publish writes a new ``v<time>-<id>`` folder; Spark's job commit writes
  ``_SUCCESS`` last, and readers take the newest committed version. A run that fails
  midway leaves an uncommitted folder nobody reads, so the previous version stays whole.
- **Segmented tables** (the sales load) grow by segments. A load run writes one segment:
  its lines (sales and quarantine in one job, partitioned by status) and then a manifest
  of the nightly files it holds. Only segments with a committed manifest count, so a run
  stopped at any point is simply redone by the next one.

One writer per table is assumed, as in a nightly batch.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SUCCESS = "_SUCCESS"


def shared_root(spark: SparkSession, name: str = "stockwise") -> str:
    """A fresh folder under the session's checkpoint directory, shared by all executors."""
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) or pass a warehouse path")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """Tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- file system helpers -------------------------------------------------------------
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        conf = self.spark._jsc.hadoopConfiguration()
        return self._path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        statuses = self._fs(path).listStatus(self._path(path))
        return sorted(s.getPath().getName() for s in statuses if s.isDirectory())

    def committed(self, path: str) -> bool:
        return self.exists(f"{path}/{SUCCESS}")

    @staticmethod
    def new_name(prefix: str) -> str:
        return f"{prefix}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

    def _empty(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    # -- versioned tables ----------------------------------------------------------------
    def versions(self, table: str) -> list[str]:
        base = f"{self.root}/{table}"
        return [f"{base}/{v}" for v in self.children(base) if v.startswith("v") and self.committed(f"{base}/{v}")]

    def has_table(self, table: str) -> bool:
        return bool(self.versions(table))

    def publish(self, table: str, df: DataFrame) -> str:
        """Write ``df`` as the new current version of ``table`` and return its folder."""
        path = f"{self.root}/{table}/{self.new_name('v')}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def read(self, table: str, schema: StructType | None = None) -> DataFrame:
        """The newest committed version; an empty frame of ``schema`` when there is none."""
        versions = self.versions(table)
        if versions:
            return self.spark.read.parquet(versions[-1])
        if schema is None:
            raise FileNotFoundError(f"no committed version of table {table!r} under {self.root}")
        return self._empty(schema)

    # -- segmented tables ----------------------------------------------------------------
    def segment_path(self, table: str, part: str, segment: str) -> str:
        """Folder of one part (``lines`` or ``manifest``) of a segment."""
        return f"{self.root}/{table}/{part}/segment={segment}"

    def segments(self, table: str) -> list[str]:
        """Committed segments: those whose manifest finished writing."""
        names = [n.removeprefix("segment=") for n in self.children(f"{self.root}/{table}/manifest")]
        return [n for n in names if self.committed(self.segment_path(table, "manifest", n))]

    def new_segment(self) -> str:
        return self.new_name("")

    def read_segments(self, table: str, part: str, schema: StructType, *folders: str) -> DataFrame:
        """A part of all committed segments, or some partition ``folders`` of it, read as one scan."""
        segments = [self.segment_path(table, part, s) for s in self.segments(table)]
        paths = [f"{s}/{folder}".rstrip("/") for s in segments for folder in folders or [""]]
        paths = [p for p in paths if self.exists(p)]
        if not paths:
            return self._empty(schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}/{part}")
        return reader.parquet(*paths)
