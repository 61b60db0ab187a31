"""Delivery diagnostics: looking at the delivered files line by line.

Input is the delivered text as a table of lines (delivery_id, line_no, line)
plus the manifest of deliveries.  Lines are split with the reader's rules
(``ledgerflow.functions.csv_lines``), entirely in Spark expressions.

The manifest has one row per file, far fewer than lines; joins against it are
plain equi-joins that Spark broadcasts only when its size statistics fall under
the session's broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.csv_lines import field_count, field_value, split_fields
from ledgerflow.functions.parsing import DAY_FIRST, any_overlong, is_bad, parse_amount, parse_ledger_date, utc_day
from ledgerflow.operators.clean import SQL_AMOUNT, SQL_DATE
from ledgerflow.schemas import LEDGER_COLUMNS, LEDGER_HEADER, TEXT_LIMIT
from ledgerflow.sources.csv_ledger import SQL_LINE_FIELDS

DELIVERY = "delivery_id"
LINE_NO = "line_no"
LINE = "line"

DATA_LINES_SQL = f"""
SELECT delivery_id, line_no, line, {SQL_LINE_FIELDS} AS fields
FROM ledger_lines WHERE line_no > 1 AND line <> ''
"""

DELIVERY_RECONCILIATION_SQL = """
SELECT d.delivery_id, d.file_name, d.declared_rows, coalesce(n.actual_rows, 0) AS actual_rows,
       CASE WHEN d.declared_rows IS NULL THEN 'undeclared'
            WHEN d.declared_rows = coalesce(n.actual_rows, 0) THEN 'match' ELSE 'mismatch' END AS status
FROM ledger_deliveries AS d
LEFT JOIN (SELECT delivery_id, count(*) AS actual_rows FROM ledger_lines
           WHERE line_no > 1 AND line <> '' GROUP BY delivery_id) AS n
  ON d.delivery_id = n.delivery_id
"""

CSV_MALFORMED_LINES_SQL = f"""
SELECT delivery_id, line_no, CAST(len(fields) AS INTEGER) AS n_fields, line
FROM ({DATA_LINES_SQL}) AS l
WHERE len(fields) <> 6
"""


def _field_sql(i: int) -> str:
    return f"nullif(fields[{i}], '')"


_FIELD_DATE = _field_sql(5)
_FIELD_AMOUNT = _field_sql(6)

CONTRACT_REPORT_BY_FILE_SQL = f"""
WITH l AS ({DATA_LINES_SQL}),
f AS (
  SELECT delivery_id, len(fields) AS n_fields, {_FIELD_DATE} AS date, {_FIELD_AMOUNT} AS amount,
         {" OR ".join(f"coalesce(length({_field_sql(i)}) > 255, false)" for i in range(1, 7))} AS overlong
  FROM l),
agg AS (
  SELECT delivery_id, count(*) AS n_rows,
         count(*) FILTER (n_fields < 6) AS short_lines,
         count(*) FILTER (n_fields > 6) AS long_lines,
         count(*) FILTER (date IS NOT NULL AND ({SQL_DATE}) IS NULL) AS bad_dates,
         count(*) FILTER (amount IS NOT NULL AND ({SQL_AMOUNT}) IS NULL) AS bad_amounts,
         count(*) FILTER (overlong) AS overlong_rows
  FROM f GROUP BY delivery_id)
SELECT d.delivery_id, coalesce(n_rows, 0) AS n_rows, coalesce(short_lines, 0) AS short_lines,
       coalesce(long_lines, 0) AS long_lines, coalesce(bad_dates, 0) AS bad_dates,
       coalesce(bad_amounts, 0) AS bad_amounts, coalesce(overlong_rows, 0) AS overlong_rows
FROM ledger_deliveries AS d LEFT JOIN agg ON d.delivery_id = agg.delivery_id
"""

LATE_LINES_SQL = f"""
WITH l AS ({DATA_LINES_SQL}),
f AS (SELECT delivery_id, line_no, {_FIELD_DATE} AS date FROM l),
p AS (SELECT delivery_id, line_no, {SQL_DATE} AS line_date FROM f)
SELECT p.delivery_id, p.line_no, p.line_date, d.business_date,
       CAST(d.business_date - p.line_date AS INTEGER) AS days_late
FROM p JOIN ledger_deliveries AS d ON p.delivery_id = d.delivery_id
WHERE p.line_date < d.business_date
"""

REDELIVERED_FILES_SQL = """
WITH content AS (
  SELECT delivery_id, list(line_no::VARCHAR || chr(1) || line ORDER BY line_no) AS body
  FROM ledger_lines GROUP BY delivery_id),
ordered AS (
  SELECT d.delivery_id, d.file_name, c.body,
         first_value(d.delivery_id) OVER (PARTITION BY c.body ORDER BY d.arrived_at, d.delivery_id) AS original_delivery_id
  FROM ledger_deliveries AS d JOIN content AS c ON d.delivery_id = c.delivery_id)
SELECT delivery_id, file_name, original_delivery_id FROM ordered WHERE delivery_id <> original_delivery_id
"""


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty, with their raw fields split out."""
    return lines.where((F.col(LINE_NO) > 1) & (F.col(LINE) != "")).withColumn("fields", split_fields(LINE))


def ledger_fields(lines: DataFrame) -> DataFrame:
    """Data lines with the six ledger fields by position (missing or empty fields NULL) and the field count."""
    dl = data_lines(lines)
    named = {name: field_value(F.col("fields"), i + 1) for i, name in enumerate(LEDGER_COLUMNS)}
    return dl.withColumns({**named, "n_fields": F.size("fields")})


def header_errors(lines: DataFrame, header: str = LEDGER_HEADER) -> DataFrame:
    """Deliveries whose first line is not the expected header."""
    return lines.where((F.col(LINE_NO) == 1) & (F.col(LINE) != header)).select(DELIVERY, LINE)


def csv_malformed_lines(lines: DataFrame, expected_fields: int = len(LEDGER_COLUMNS)) -> DataFrame:
    """Data lines whose field count is not ``expected_fields``: what a permissive read pads or cuts."""
    return (
        data_lines(lines)
        .withColumn("n_fields", field_count(LINE))
        .where(F.col("n_fields") != expected_fields)
        .select(DELIVERY, LINE_NO, "n_fields", LINE)
    )


def contract_report_by_file(
    lines: DataFrame, deliveries: DataFrame, date_pattern: str = DAY_FIRST, limit: int = TEXT_LIMIT
) -> DataFrame:
    """Per delivery: data lines, short and long lines, bad dates, bad amounts and overlong lines.

    Counted with one partial aggregate per delivery, then attached to the
    manifest so files without data lines report zeros.
    """
    f = ledger_fields(lines)
    n = len(LEDGER_COLUMNS)
    counts = f.groupBy(DELIVERY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("n_fields") < n).alias("short_lines"),
        F.count_if(F.col("n_fields") > n).alias("long_lines"),
        F.count_if(is_bad("date", parse_ledger_date("date", date_pattern))).alias("bad_dates"),
        F.count_if(is_bad("amount", parse_amount("amount"))).alias("bad_amounts"),
        F.count_if(any_overlong(LEDGER_COLUMNS, limit)).alias("overlong_rows"),
    )
    metrics = ["n_rows", "short_lines", "long_lines", "bad_dates", "bad_amounts", "overlong_rows"]
    joined = deliveries.select(DELIVERY).join(counts, DELIVERY, "left")
    return joined.select(DELIVERY, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in metrics])


def delivery_reconciliation(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Per delivery: declared data lines in the manifest against the data lines delivered."""
    actual = data_lines(lines).groupBy(DELIVERY).agg(F.count(F.lit(1)).alias("actual_rows"))
    joined = deliveries.select(DELIVERY, "file_name", "declared_rows").join(actual, DELIVERY, "left")
    actual_rows = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == actual_rows, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(DELIVERY, "file_name", "declared_rows", actual_rows.alias("actual_rows"), status.alias("status"))


def late_lines(lines: DataFrame, deliveries: DataFrame, date_pattern: str = DAY_FIRST) -> DataFrame:
    """Data lines whose valid date falls before the business day of the file that delivered them."""
    dated = (
        ledger_fields(lines)
        .select(DELIVERY, LINE_NO, parse_ledger_date("date", date_pattern).alias("line_date"))
        .where(F.col("line_date").isNotNull())
    )
    joined = dated.join(deliveries.select(DELIVERY, "business_date"), DELIVERY)
    return joined.where(F.col("line_date") < F.col("business_date")).select(
        DELIVERY,
        LINE_NO,
        "line_date",
        "business_date",
        F.datediff("business_date", "line_date").alias("days_late"),
    )


def content_fingerprints(lines: DataFrame) -> DataFrame:
    """Per delivery: an order-independent fingerprint of its set of (line_no, line) pairs.

    Two independent 64-bit hashes are summed per delivery (as exact decimals, so
    the sums cannot overflow) together with the line count.  It is a partial
    aggregate, so a large file is fingerprinted by many tasks at once.
    """
    h1 = F.xxhash64(LINE_NO, LINE).cast("decimal(38,0)")
    h2 = F.hash(LINE, LINE_NO).cast("decimal(38,0)") * F.lit(4294967296) + F.hash(LINE_NO, LINE).cast(
        "decimal(38,0)"
    )
    return lines.groupBy(DELIVERY).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2")
    )


def redelivered_files(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Deliveries whose content repeats an earlier delivery line for line, with the original's id.

    Candidates share a fingerprint; each candidate is then confirmed exactly by
    joining its lines to the original's on (line_no, line), so a hash collision
    can never make a file look like a copy.  Only candidate deliveries' lines
    take part in that join.
    """
    prints = content_fingerprints(lines)
    manifest = deliveries.select(DELIVERY, "file_name", "arrived_at").join(prints, DELIVERY)
    first = Window.partitionBy("n_lines", "h1", "h2").orderBy("arrived_at", DELIVERY)
    candidates = (
        manifest.withColumn("original_delivery_id", F.first(DELIVERY).over(first))
        .where(F.col(DELIVERY) != F.col("original_delivery_id"))
        .select(DELIVERY, "file_name", "original_delivery_id", "n_lines")
    )
    pairs = candidates.select(DELIVERY, "original_delivery_id")
    copy_lines = lines.join(pairs, DELIVERY)
    originals = pairs.select(F.col("original_delivery_id").alias(DELIVERY)).distinct()
    original_lines = lines.join(originals, DELIVERY, "left_semi").select(
        F.col(DELIVERY).alias("o_delivery_id"), F.col(LINE_NO).alias("o_line_no"), F.col(LINE).alias("o_line")
    )
    matched = (
        copy_lines.join(
            original_lines,
            (F.col("original_delivery_id") == F.col("o_delivery_id"))
            & (F.col(LINE_NO) == F.col("o_line_no"))
            & (F.col(LINE) == F.col("o_line")),
        )
        .groupBy(DELIVERY)
        .agg(F.count(F.lit(1)).alias("n_matched"))
    )
    confirmed = candidates.join(matched, DELIVERY).where(F.col("n_matched") == F.col("n_lines"))
    return confirmed.select(DELIVERY, "file_name", "original_delivery_id")


DELIVERY_LAG_PROFILE_SQL = """
SELECT source, count(*) AS n_files,
       count(*) FILTER (file_name LIKE '%.resend.csv') AS n_resent,
       CAST(min(date_diff('day', business_date, CAST(timezone('UTC', arrived_at) AS DATE))) AS INTEGER) AS min_lag_days,
       CAST(max(date_diff('day', business_date, CAST(timezone('UTC', arrived_at) AS DATE))) AS INTEGER) AS max_lag_days,
       avg(date_diff('day', business_date, CAST(timezone('UTC', arrived_at) AS DATE))) AS avg_lag_days
FROM ledger_deliveries GROUP BY source
"""


def delivery_lag_profile(deliveries: DataFrame) -> DataFrame:
    """Per sending system: files, resent files, and the smallest, largest and mean arrival lag in days.

    The lag is the number of days from a file's business day to the UTC day it arrived.
    """
    lag = F.datediff(utc_day("arrived_at"), F.col("business_date"))
    return deliveries.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_if(F.col("file_name").endswith(".resend.csv")).alias("n_resent"),
        F.min(lag).alias("min_lag_days"),
        F.max(lag).alias("max_lag_days"),
        F.avg(lag).alias("avg_lag_days"),
    )
