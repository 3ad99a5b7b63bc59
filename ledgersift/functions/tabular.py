"""Generators: expressions that decide which rows a row turns into."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, inline, lit, struct


def inline_rows(lines: Iterable[Mapping[str, Any]]) -> Column:
    """A generator that emits one row per mapping of column names to columns or constants.

    Applied to a global aggregate it gives a report with a fixed set of lines, even when the input is empty.
    """
    return inline(
        array(
            *(
                struct(*(lit(cell).alias(name) for name, cell in line.items()))
                for line in lines
            )
        )
    )


def optimizer_barrier(value: Column) -> Column:
    """A generator of the single ``value``. The optimizer cannot copy it into later expressions or filters."""
    return explode(array(value))
