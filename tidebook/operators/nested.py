"""Flattening of nested structs and arrays."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tidebook.functions.logic import quoted

SEPARATOR = "__"


def flatten_structs(df: DataFrame, max_depth: int | None = None) -> DataFrame:
    """Flatten each struct into `parent__child` columns. Structs deeper than `max_depth` are serialized as JSON."""

    def build_exprs(path: tuple[str, ...], data_type: DataType) -> Iterator[str]:
        column_ref = ".".join(map(quoted, path))
        alias = quoted(SEPARATOR.join(path))
        if not isinstance(data_type, StructType):
            yield f"{column_ref} AS {alias}"
        elif len(path) - 1 == max_depth:
            yield f"to_json({column_ref}) AS {alias}"
        else:
            for child in data_type:
                yield from build_exprs((*path, child.name), child.dataType)

    if not any(isinstance(column.dataType, StructType) for column in df.schema):
        return df
    return df.selectExpr(
        *(
            expr
            for column in df.schema
            for expr in build_exprs((column.name,), column.dataType)
        )
    )


def explode_to_child_table(
    df: DataFrame, key: str, array_column: str, parent_key: str
) -> DataFrame:
    """Return one row per array element, with the parent's `key` as `parent_key`, a 0-based `position` and `value`."""
    return df.select(
        F.col(key).alias(parent_key),
        F.posexplode(array_column).alias("position", "value"),
    )
