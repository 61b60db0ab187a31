"""A bounded sample of a table of any size, the same in every run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 30


def slot(*columns: str) -> Column:
    """A number drawn from the values of ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(_SLOTS))


def within_sample(total: int, most: int, *columns: str) -> Column:
    """Whether a row is among a few more than ``most`` of ``total`` rows, by its slot.

    Filtering by this first keeps the rows that meet in one task near ``most``, however many partitions
    there are; a top-n alone takes n rows from each.
    """
    return slot(*columns) < int(min(1.0, (1.2 * most + 1000) / max(1, total)) * _SLOTS)
