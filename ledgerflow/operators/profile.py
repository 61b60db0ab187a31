"""Data-contract checks on bronze: what does not fit the silver types or the text limit.

The counts are single global aggregates (partial per task, one final row), so
they read each column once and never move rows between tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.parsing import (
    DAY_FIRST,
    MONTH_FIRST,
    any_overlong,
    is_bad,
    is_overlong,
    parse_amount,
    parse_ledger_date,
)
from ledgerflow.operators.clean import SQL_AMOUNT, SQL_DATE
from ledgerflow.schemas import AMOUNT, DATE, LEDGER_COLUMNS, TEXT_LIMIT

_OVERLONG_SQL = " OR ".join(f"coalesce(length({c}) > 255, false)" for c in LEDGER_COLUMNS)

CONTRACT_REPORT_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (date IS NOT NULL AND ({SQL_DATE}) IS NULL) AS bad_dates,
       count(*) FILTER (amount IS NOT NULL AND ({SQL_AMOUNT}) IS NULL) AS bad_amounts,
       count(*) FILTER ({_OVERLONG_SQL}) AS overlong_rows
FROM transfers
"""

_DAY_FIRST_SQL = SQL_DATE
_MONTH_FIRST_SQL = (
    "CASE WHEN regexp_full_match(date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END"
)

DATE_ORDER_PROFILE_SQL = f"""
WITH r AS (SELECT date, ({_DAY_FIRST_SQL}) IS NOT NULL AS d, ({_MONTH_FIRST_SQL}) IS NOT NULL AS m FROM transfers)
SELECT count(*) FILTER (date IS NULL) AS n_null,
       count(*) FILTER (date IS NOT NULL AND d AND NOT m) AS n_day_first_only,
       count(*) FILTER (date IS NOT NULL AND m AND NOT d) AS n_month_first_only,
       count(*) FILTER (date IS NOT NULL AND d AND m) AS n_both,
       count(*) FILTER (date IS NOT NULL AND NOT d AND NOT m) AS n_neither
FROM r
"""

OVERLONG_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (length({c}) > 255) AS n_overlong, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM transfers"
    for c in LEDGER_COLUMNS
)

DUPLICATE_TRANSFERS_SQL = """
SELECT user_id, account_id, counterparty_id, transaction_type, date, amount, count(*) AS n_copies
FROM transfers
GROUP BY user_id, account_id, counterparty_id, transaction_type, date, amount
HAVING count(*) >= 2
"""

BAD_ROW_QUARANTINE_SQL = f"""
WITH flagged AS (
  SELECT *, date IS NOT NULL AND ({SQL_DATE}) IS NULL AS bad_date,
         amount IS NOT NULL AND ({SQL_AMOUNT}) IS NULL AS bad_amount,
         ({_OVERLONG_SQL}) AS overlong
  FROM transfers)
SELECT * FROM flagged WHERE bad_date OR bad_amount OR overlong
"""


def contract_report(bronze: DataFrame, date_pattern: str = DAY_FIRST, limit: int = TEXT_LIMIT) -> DataFrame:
    """One row: all rows, bad dates, bad amounts and rows with any text over ``limit`` characters.

    A value is bad when it is present but does not parse; an empty string is present.
    """
    return bronze.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_bad(DATE, parse_ledger_date(DATE, date_pattern))).alias("bad_dates"),
        F.count_if(is_bad(AMOUNT, parse_amount(AMOUNT))).alias("bad_amounts"),
        F.count_if(any_overlong(LEDGER_COLUMNS, limit)).alias("overlong_rows"),
    )


def quarantine_flags(bronze: DataFrame, date_pattern: str = DAY_FIRST, limit: int = TEXT_LIMIT) -> DataFrame:
    """Bronze with three flags: bad date, bad amount, any value over ``limit`` characters."""
    return bronze.withColumns(
        {
            "bad_date": is_bad(DATE, parse_ledger_date(DATE, date_pattern)),
            "bad_amount": is_bad(AMOUNT, parse_amount(AMOUNT)),
            "overlong": any_overlong(LEDGER_COLUMNS, limit),
        }
    )


def quarantined_rows(bronze: DataFrame, date_pattern: str = DAY_FIRST, limit: int = TEXT_LIMIT) -> DataFrame:
    """The bronze rows set aside by the contract, each with the flags saying why."""
    flagged = quarantine_flags(bronze, date_pattern, limit)
    return flagged.where(F.col("bad_date") | F.col("bad_amount") | F.col("overlong"))


def date_order_profile(bronze: DataFrame) -> DataFrame:
    """Counts of date text readable day first only, month first only, both ways, neither, or NULL."""
    d = parse_ledger_date(DATE, DAY_FIRST).isNotNull()
    m = parse_ledger_date(DATE, MONTH_FIRST).isNotNull()
    present = F.col(DATE).isNotNull()
    return bronze.agg(
        F.count_if(~present).alias("n_null"),
        F.count_if(present & d & ~m).alias("n_day_first_only"),
        F.count_if(present & m & ~d).alias("n_month_first_only"),
        F.count_if(present & d & m).alias("n_both"),
        F.count_if(present & ~d & ~m).alias("n_neither"),
    )


def overlong_values(bronze: DataFrame, columns=LEDGER_COLUMNS, limit: int = TEXT_LIMIT) -> DataFrame:
    """One row per column: values over ``limit`` characters and the longest length seen.

    One aggregate pass computes all columns, then a ``stack`` turns the single
    row into one row per column.
    """
    aggs = []
    for c in columns:
        aggs.append(F.count_if(is_overlong(c, limit)).alias(f"n_{c}"))
        aggs.append(F.max(F.length(c)).alias(f"m_{c}"))
    wide = bronze.agg(*aggs)
    pairs = ", ".join(f"'{c}', n_{c}, m_{c}" for c in columns)
    return wide.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, n_overlong, max_length)")


def duplicate_transfers(bronze: DataFrame) -> DataFrame:
    """Distinct bronze rows that occur at least twice, with how often (NULL equals NULL).

    Few rows have copies, so counting before the shuffle would only fill the memory of the tasks that
    scan the table; equal rows are brought together first.
    """
    return (
        bronze.repartition(*LEDGER_COLUMNS)
        .groupBy(*LEDGER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
    )
