"""Reading the stored input tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Tables a ledger data folder holds.
TRANSFERS = "transfers"
LEDGER_LINES = "ledger_lines"
LEDGER_DELIVERIES = "ledger_deliveries"
DELIVERY_CHECKSUMS = "delivery_checksums"
PAIR_AMOUNTS = "pair_amounts"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ledger: six text columns, one row per delivered transfer."""
    return read_table(spark, data_dir, TRANSFERS)


def ledger_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered file text, one row per line: delivery_id, line_no, line."""
    return read_table(spark, data_dir, LEDGER_LINES)


def ledger_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery manifest, one row per delivered file."""
    return read_table(spark, data_dir, LEDGER_DELIVERIES)


def delivery_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each file's sender says its bytes are: delivery_id, byte_size, sha256."""
    return read_table(spark, data_dir, DELIVERY_CHECKSUMS)


def pair_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed (user, counterparty, amount) rows with floating amounts."""
    return read_table(spark, data_dir, PAIR_AMOUNTS)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, schema: StructType, max_bytes_per_trigger: int = 1 << 30
) -> DataFrame:
    """The Parquet table ``name`` read as a file stream, a micro-batch for about every so many bytes.

    A micro-batch has a fixed cost, so their number follows the table's size and not its number of files.

    A table stored as a folder of part files streams that folder; a table
    stored as one file streams its folder filtered to that file's name.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    reader = reader.option("maxFileAge", "36500d")  # files older than the newest count too
    if fs.getFileStatus(hpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hpath.getName()).parquet(data_dir)
