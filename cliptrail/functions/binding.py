"""Helpers that avoid re-evaluating expensive column expressions."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_materialized_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but keep downstream filters from re-evaluating it.

    Predicate pushdown inlines a projected expression into every pushed filter. Wrapping it in a
    generator prevents this, because a filter cannot be pushed below a generator it depends on.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, evaluated in order."""
    (condition, value), *remaining_cases = cases
    case_expr = F.when(condition, value)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)
