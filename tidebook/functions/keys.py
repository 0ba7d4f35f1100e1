"""Deterministic hash-based surrogate keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "_null_"


def surrogate_key(*parts: Column | str) -> Column:
    """Return the hex MD5 of the parts joined by '-'. Nulls use a placeholder, so (a, null) differs from (null, a)."""
    columns = (F.col(part) if isinstance(part, str) else part for part in parts)
    return F.md5(
        F.concat_ws(
            "-",
            *(
                F.coalesce(column.cast("string"), F.lit(NULL_TOKEN))
                for column in columns
            ),
        )
    )
