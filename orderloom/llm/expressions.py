"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_join, concat_ws, size, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and bind it for use in `body`.

    Spark re-evaluates an expression inside a higher-order array function for every element, which
    would make the runtime quadratic in the text length.
    """
    return transform(array(value), body)[0]


def count_where(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    return size(F.filter(items, predicate)).cast("long")


def format_spans(spans: Column | str) -> Column:
    """Format an array of spans as comma-separated `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
    )
    return array_join(formatted, ",")
