"""Conditional logic and literal lookups as column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain
from operator import and_
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(*cases: tuple[Column, Any], default: Any = None) -> Column:
    """Return the value of the first matching `(condition, value)` case, or `default` if none match."""
    if not cases:
        return F.lit(default)
    (condition, value), *rest = cases
    result = F.when(condition, value)
    for condition, value in rest:
        result = result.when(condition, value)
    return result.otherwise(default)


def categorize(
    value: Column, categories: Mapping[Any, Iterable[str]], default: Any
) -> Column:
    """Return the first category that contains `value`, or `default` if none does."""
    return first_match(
        *((value.isin(*members), category) for category, members in categories.items()),
        default=default,
    )


def translate(key: Column, mapping: Mapping[Any, Any]) -> Column:
    """Look up `key` in a small Python mapping, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are no conditions."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, using a balanced expression tree to avoid deep nesting."""
    first, *rest = list(conditions) or [F.lit(False)]
    return (
        any_of([first, *rest[: len(rest) // 2]]) | any_of(rest[len(rest) // 2 :])
        if rest
        else first
    )


def null_as_false(condition: Column) -> Column:
    """Return `condition` with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.col(quoted(name))
