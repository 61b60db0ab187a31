"""Silver normalization: the column rewrites that turn bronze text into typed transfers.

Each operator keeps every row and replaces columns in place, so a chain of them
collapses into one projection next to the scan (no shuffle, no Python).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import (
    DAY_FIRST,
    coerce_iso_date,
    lower_type,
    parse_amount,
    parse_ledger_date,
)
from ledgerflow.schemas import AMOUNT, DATE, LEDGER_COLUMNS, TYPE

# DuckDB expressions with the same meaning as ``parse_ledger_date`` and
# ``parse_amount``, used by the tests as the expected result.  DuckDB alone would read '1/2/23' as year 23 and
# accept surrounding blanks, hence the regular expressions.
SQL_DATE = (
    "CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(date, '%d/%m/%Y') AS DATE) END"
)
SQL_AMOUNT = (
    "CASE WHEN regexp_full_match(trim(amount, ' '), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
    "THEN TRY_CAST(trim(amount, ' ') AS DECIMAL(18,2)) END"
)

# Silver over the bronze table ``transfers``.
SILVER_SQL = f"""
SELECT user_id, account_id, counterparty_id,
       lower(transaction_type) AS transaction_type,
       {SQL_DATE} AS date,
       {SQL_AMOUNT} AS amount
FROM transfers
"""

LOWERCASE_TYPE_SQL = """
SELECT user_id, account_id, counterparty_id, lower(transaction_type) AS transaction_type, date, amount
FROM transfers
"""

PARSE_DATE_SQL = f"""
SELECT user_id, account_id, counterparty_id, transaction_type, {SQL_DATE} AS date, amount
FROM transfers
"""

CAST_AMOUNT_SQL = f"""
SELECT user_id, account_id, counterparty_id, transaction_type, date, {SQL_AMOUNT} AS amount
FROM transfers
"""

# ISO-style text without a pattern: yyyy, yyyy-M or yyyy-M-d (then 'T' or a blank
# and anything), after trimming blanks; missing month and day are 1.
COERCE_DATE_SQL = """
WITH t AS (SELECT trim(date, ' ') AS s FROM transfers)
SELECT CASE WHEN regexp_full_match(s, '(?s)[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([T ].*)?)?)?')
       THEN TRY_CAST(regexp_extract(s, '^([0-9]{4})', 1) || '-'
            || lpad(coalesce(nullif(regexp_extract(s, '^[0-9]{4}-([0-9]{1,2})', 1), ''), '1'), 2, '0') || '-'
            || lpad(coalesce(nullif(regexp_extract(s, '^[0-9]{4}-[0-9]{1,2}-([0-9]{1,2})', 1), ''), '1'), 2, '0')
            AS DATE) END AS date
FROM t
"""

PREVIEW_SQL = f"""
SELECT * FROM ({SILVER_SQL}) AS silver
ORDER BY user_id ASC NULLS LAST, account_id ASC NULLS LAST, counterparty_id ASC NULLS LAST,
         transaction_type ASC NULLS LAST, date ASC NULLS LAST, amount ASC NULLS LAST
LIMIT 20
"""


def lowercase_type(df: DataFrame, column: str = TYPE) -> DataFrame:
    """Lower-case the transaction type in place; blanks and unknown values stay as they are."""
    return df.withColumn(column, lower_type(column))


def parse_date(df: DataFrame, column: str = DATE, pattern: str = DAY_FIRST) -> DataFrame:
    """Replace date text by a DATE read with ``pattern`` (day first by default), NULL when it does not fit."""
    return df.withColumn(column, parse_ledger_date(column, pattern))


def coerce_date(df: DataFrame, column: str = DATE) -> DataFrame:
    """Replace date text by a DATE read as ISO text without a pattern, NULL when it does not fit."""
    return df.withColumn(column, coerce_iso_date(column))


def cast_amount(df: DataFrame, column: str = AMOUNT) -> DataFrame:
    """Replace amount text by an exact DECIMAL(18,2), NULL when it is not a plain number."""
    return df.withColumn(column, parse_amount(column))


def to_silver(
    bronze: DataFrame,
    date_pattern: str = DAY_FIRST,
    type_column: str = TYPE,
    date_column: str = DATE,
    amount_column: str = AMOUNT,
) -> DataFrame:
    """The silver normalization in one projection: lower-cased type, typed date and amount.

    One row out per row in, column order unchanged.
    """
    return bronze.withColumns(
        {
            type_column: lower_type(type_column),
            date_column: parse_ledger_date(date_column, date_pattern),
            amount_column: parse_amount(amount_column),
        }
    )


def preview(silver: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a total order over all columns, NULLs last.

    Planned as a top-n (``TakeOrderedAndProject``): each task keeps its ``n``
    best rows, so only ``n`` rows per task ever meet.
    """
    return silver.orderBy(*[F.asc_nulls_last(c) for c in silver.columns]).limit(n)


def bronze_columns(df: DataFrame) -> DataFrame:
    """The six ledger columns in their fixed order."""
    return df.select(*LEDGER_COLUMNS)
