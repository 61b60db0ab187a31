"""Column-level building blocks: typing ledger text and splitting CSV lines."""

from ledgerflow.functions.csv_lines import field_count, field_value, split_fields
from ledgerflow.functions.parsing import (
    DAY_FIRST,
    MONTH_FIRST,
    any_overlong,
    coerce_iso_date,
    is_bad,
    is_overlong,
    lower_type,
    parse_amount,
    parse_ledger_date,
    pattern_shape,
    utc_day,
    utc_midnight,
)

__all__ = [
    "DAY_FIRST",
    "MONTH_FIRST",
    "any_overlong",
    "coerce_iso_date",
    "field_count",
    "field_value",
    "is_bad",
    "is_overlong",
    "lower_type",
    "parse_amount",
    "parse_ledger_date",
    "pattern_shape",
    "split_fields",
    "utc_day",
    "utc_midnight",
]
