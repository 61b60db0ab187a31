"""Where the layers live: versioned Parquet folders, or tables of a JDBC database.

``ParquetStore`` never writes over the layer it may be asked to read.  Each
overwrite writes a new version folder; Spark's committer marks it with
``_SUCCESS`` only when the whole job has committed, and readers take the newest
marked version.  A run that fails part-way therefore leaves the previous layer
readable, and a job may read a layer and write its next version in one plan.
Old versions are kept for inspection and rollback; pruning them is left to the
operator's retention policy.

``JdbcStore`` replaces a table with Spark's JDBC ``overwrite``, which drops and
recreates it.  That is not atomic: after a failed stage, rerunning it is the
remedy.  Reads can be split into parallel ranges of a numeric, date or
timestamp column.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_PREFIX = "version="
COMMIT_MARKER = "_SUCCESS"


def new_version_id(sequence: int | None = None) -> str:
    """A version name that sorts after every earlier one (by sequence, then by time)."""
    stamp = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return stamp if sequence is None else f"{sequence:012d}-{stamp}"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def committed_versions(spark: SparkSession, folder: str) -> list[str]:
    """Names of the version folders under ``folder`` whose write committed, oldest first.

    One glob for the commit markers, however many versions there are.
    """
    jvm = spark.sparkContext._jvm
    fs, _ = _hadoop_fs(spark, folder)
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder}/{VERSION_PREFIX}*/{COMMIT_MARKER}")
    markers = fs.globStatus(pattern)
    if markers is None:
        return []
    names = [m.getPath().getParent().getName()[len(VERSION_PREFIX) :] for m in markers]
    return sorted(names)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


class ParquetStore:
    """Layers as versioned Parquet folders under one root: ``<root>/<layer>/version=<id>/``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def layer_folder(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def overwrite(
        self,
        df: DataFrame,
        layer: str,
        partition_by: Sequence[str] | None = None,
        sequence: int | None = None,
    ) -> str:
        """Write ``df`` as the new version of ``layer``; returns the version folder."""
        path = f"{self.layer_folder(layer)}/{VERSION_PREFIX}{new_version_id(sequence)}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def versions(self, spark: SparkSession, layer: str) -> list[str]:
        return committed_versions(spark, self.layer_folder(layer))

    def current_path(
        self,
        spark: SparkSession,
        layer: str,
        before_sequence: int | None = None,
        at_sequence: int | None = None,
    ) -> str:
        """Folder of the newest committed version, optionally among those below or at a sequence number."""
        versions = self.versions(spark, layer)
        if before_sequence is not None:
            versions = [v for v in versions if "-" in v and int(v.split("-", 1)[0]) < before_sequence]
        if at_sequence is not None:
            versions = [v for v in versions if "-" in v and int(v.split("-", 1)[0]) == at_sequence]
        if not versions:
            raise FileNotFoundError(f"layer {layer!r} has no committed version under {self.root}")
        return f"{self.layer_folder(layer)}/{VERSION_PREFIX}{versions[-1]}"

    def exists(self, spark: SparkSession, layer: str) -> bool:
        return bool(self.versions(spark, layer))

    def read(
        self,
        spark: SparkSession,
        layer: str,
        schema: StructType | str | None = None,
        before_sequence: int | None = None,
        at_sequence: int | None = None,
    ) -> DataFrame:
        """The newest committed version of ``layer``, optionally among those below or at a sequence number."""
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.current_path(spark, layer, before_sequence, at_sequence))


class JdbcStore:
    """Layers as tables of one database reached over JDBC.

    ``tables`` maps layer names to table names; ``options`` carries user,
    password, driver and any other JDBC option.  ``partition_columns`` names,
    per layer, a numeric, date or timestamp column to split reads on.
    ``predicates`` gives, per layer, WHERE conditions that each become one
    read partition, for tables without such a column (the text-only bronze
    table); together they must select every row exactly once, for example
    ``["abs(hashtext(user_id)) % 4 = 0", ..., "user_id IS NULL"]`` on PostgreSQL.
    """

    def __init__(
        self,
        url: str,
        tables: dict[str, str],
        options: dict[str, str] | None = None,
        partition_columns: dict[str, str] | None = None,
        num_partitions: int = 4,
        predicates: dict[str, list[str]] | None = None,
    ):
        self.url = url
        self.tables = dict(tables)
        self.options = dict(options or {})
        self.partition_columns = dict(partition_columns or {})
        self.num_partitions = num_partitions
        self.predicates = {layer: list(p) for layer, p in (predicates or {}).items()}

    def _reader(self, spark: SparkSession):
        return spark.read.format("jdbc").option("url", self.url).options(**self.options)

    def overwrite(self, df: DataFrame, layer: str, **_: object) -> str:
        """Replace the layer's table with the rows of ``df`` (drop and recreate).

        At most ``num_partitions`` connections write at once: Spark coalesces
        the rows to that many tasks, so a large cluster does not flood the database.
        """
        table = self.tables[layer]
        (
            df.write.format("jdbc")
            .option("url", self.url)
            .option("dbtable", table)
            .option("numPartitions", str(self.num_partitions))
            .options(**self.options)
            .mode("overwrite")
            .save()
        )
        return table

    def read_bounds(self, spark: SparkSession, table: str, column: str):
        """Smallest and largest value of ``column`` (one row, computed by the database)."""
        query = f'SELECT MIN("{column}") AS lo, MAX("{column}") AS hi FROM {table}'
        row = self._reader(spark).option("query", query).load().first()
        return (row[0], row[1]) if row is not None else (None, None)

    def read(
        self,
        spark: SparkSession,
        layer: str,
        schema: StructType | None = None,
        partition_column: str | None = None,
        num_partitions: int | None = None,
    ) -> DataFrame:
        """The layer's table, read in parallel ranges of ``partition_column`` when one is set.

        Spark adds ``OR column IS NULL`` to the first range, so every row is
        read exactly once.
        """
        table = self.tables[layer]
        column = partition_column or self.partition_columns.get(layer)
        if not column and self.predicates.get(layer):
            df = spark.read.jdbc(self.url, table, predicates=self.predicates[layer], properties=self.options)
            return self._typed(df, schema)
        reader = self._reader(spark).option("dbtable", table)
        if column:
            lo, hi = self.read_bounds(spark, table, column)
            if lo is not None and hi is not None:
                reader = (
                    reader.option("partitionColumn", column)
                    .option("lowerBound", str(lo))
                    .option("upperBound", str(hi))
                    .option("numPartitions", str(num_partitions or self.num_partitions))
                )
        return self._typed(reader.load(), schema)

    @staticmethod
    def _typed(df: DataFrame, schema: StructType | None) -> DataFrame:
        if schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
