"""Column expressions that split one CSV line of a ledger file into fields.

Used by the delivery diagnostics, which look at the delivered lines themselves
(with their line numbers) rather than at the rows a CSV reader makes of them.
The rules are those of the reader: a comma splits fields unless it lies inside
double quotes, the quotes around a field are then removed, a doubled quote inside
them is one quote, and an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma is a separator when an even number of double quotes follows it up to
# the end of the line, i.e. when it is outside any quoted field.
FIELD_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """Array of the raw fields of a line, quotes still in place; a trailing comma adds an empty field.

    Lines without a double quote, nearly all of them, take a plain split at
    commas; only quoted lines pay for the look-ahead expression.
    """
    c = _col(line)
    return F.when(F.instr(c, '"') == 0, F.split(c, ",", -1)).otherwise(F.split(c, FIELD_SEPARATOR, -1))


def field_count(line: Column | str) -> Column:
    """Number of fields in a line."""
    return F.size(split_fields(line))


def field_value(fields: Column, position: int) -> Column:
    """Field ``position`` (from 1) of a split line, unquoted; NULL when missing or empty."""
    raw = F.get(fields, position - 1)
    quoted = raw.rlike(r'(?s)\A".*"\z') & (F.length(raw) > 1)
    inner = F.replace(F.substr(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(raw)
    return F.when(value != F.lit(""), value)
