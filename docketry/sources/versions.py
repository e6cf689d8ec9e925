"""Several tables that change together.

Each change writes new folders for the tables it touches, then one small file that names the
folders of all tables. Readers follow the latest such file. So they see all of a change or
none of it, and a run that stops on its way leaves the tables as they were. Changes are
made one at a time; folders of earlier versions stay.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.sources.store import TableStore

COMMITS = "commits"
COMMIT = "version long, folders map<string,string>"


@dataclass(frozen=True)
class VersionedTables:
    """Named tables under one root folder, as the latest change left them."""

    root: str

    def _latest(self, spark: SparkSession) -> tuple[int, dict[str, str]]:
        commits = TableStore(self.root).try_read(spark, COMMITS)
        last = None if commits is None else commits.agg(F.max(F.struct("version", F.map_entries("folders").alias("folders")))).first()[0]
        return (0, {}) if last is None else (last.version, dict(map(tuple, last.folders)))

    def read_all(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {table: spark.read.parquet(f"{self.root}/{folder}") for table, folder in self._latest(spark)[1].items()}

    def begin(self, spark: SparkSession) -> Change:
        return Change(spark, self.root, *self._latest(spark))


@dataclass
class Change:
    """New versions of some tables, which readers see after ``commit``."""

    spark: SparkSession
    root: str
    version: int
    folders: dict[str, str]
    written: dict[str, DataFrame] = field(default_factory=dict)

    def write(self, table: str, df: DataFrame) -> DataFrame:
        """Write the new version of a table and read it back."""
        folder = f"tables/{table}-{uuid.uuid4().hex}"
        df.write.parquet(f"{self.root}/{folder}")
        self.folders = {**self.folders, table: folder}
        self.written[table] = self.spark.read.schema(df.schema).parquet(f"{self.root}/{folder}")
        return self.written[table]

    def commit(self) -> None:
        row = self.spark.createDataFrame([(self.version + 1, self.folders)], COMMIT)
        TableStore(self.root).append(row.coalesce(1), COMMITS)  # one row in one file, which appears whole
