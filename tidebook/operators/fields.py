"""Schema inference and flattening for JSON objects whose fields are not known in advance."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.functions import payload
from tidebook.functions.logic import column_named
from tidebook.operators.nested import SEPARATOR

# Maximum number of fields per table that get a dedicated column. The rest overflow into one name-to-string map.
MAX_COLUMNS = 256
OTHER_FIELDS_COLUMN = "_other_fields"
SNAKE_CASE_PATTERN = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")

FieldTypes = Mapping[tuple[str, ...], str]


def assign_column_names(
    preferred_names: Mapping[str, str], existing_names: Iterable[str]
) -> dict[str, str]:
    """Assign a unique column name to each key of `preferred_names`; earlier keys take precedence.

    Collisions are resolved by appending underscores. Names are compared case-insensitively, as they are in Spark.
    """
    names = {}
    used_names = {"", *(name.lower() for name in existing_names)}
    for key, name in preferred_names.items():
        while name.lower() in used_names:
            name += "_"
        names[key] = name
        used_names.add(name.lower())
    return names


def sample_per_schema(df: DataFrame, *group_columns: str) -> DataFrame:
    """Return one sample of `fields` per distinct schema, with its count in `n_rows`. Most objects share a schema."""
    grouped = df.groupBy(*group_columns, F.schema_of_variant("fields").alias("shape"))
    return grouped.agg(
        F.any_value("fields").alias("fields"), F.count("*").alias("n_rows")
    ).drop("shape")


@dataclass(frozen=True)
class FieldColumnMapping:
    """Rules for flattening the JSON object in a `fields` column into columns.

    Objects are flattened up to `depth` levels into `parent__child` columns. Arrays, deeper objects and `open_ended`
    objects, which have user-defined keys, remain JSON strings.
    A field is inferred as boolean or numeric if all its values are, and as a string otherwise. With `as_text`, every
    field is a string and an all-null field still gets a column. Top-level fields in `omit` are excluded.

    Up to `max_columns` fields get a column, most frequent first; the rest overflow into the `OTHER_FIELDS_COLUMN` map.
    A field never moves between a column and the map, and `value_of` and `values` read from both. `column_mapping`
    records which column holds each field and is stored with the table.
    """

    depth: int = 1
    as_text: bool = False
    omit: tuple[str, ...] = ()
    open_ended: tuple[str, ...] = ()
    max_columns: int = MAX_COLUMNS

    def discover(
        self, df: DataFrame, column_mapping: Mapping[str, str] | None = None
    ) -> FieldTypes:
        """Scan all rows of `df` and return the path and inferred type of each field that has or will get a column."""
        known_names = [
            self.name_of(path)
            for path in get_field_paths(column_mapping or {}).values()
        ]
        leaves_df = sample_per_schema(df).select("n_rows", F.inline(self._leaves()))
        value_type = (
            F.lit("STRING")
            if self.as_text
            else F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0)
        )
        ranked_df = (
            leaves_df.select("path", "n_rows", value_type.alias("type"))
            .filter("type != 'VOID'")
            .groupBy("path")
            .agg(F.collect_set("type").alias("types"), F.sum("n_rows").alias("n_rows"))
            .withColumn("is_known", self._name(F.col("path")).isin(known_names))
            .orderBy(F.desc("is_known"), F.desc("n_rows"), "path")
        )
        candidates = ranked_df.take(max(self.max_columns, len(known_names)))
        limit = sum(row.is_known for row in candidates) + max(
            self.max_columns - len(known_names), 0
        )
        return {
            tuple(row.path): _resolve_column_type(row.types)
            for row in candidates[:limit]
        }

    def spread(
        self, df: DataFrame, versions_df: DataFrame, column_mapping: Mapping[str, str]
    ) -> tuple[DataFrame, dict[str, str]]:
        """Flatten `df` and return it with the updated column mapping.

        Fields are inferred from `versions_df`, which holds the rows of `df` and any other observed versions of them.
        """
        field_types = self.discover(versions_df, column_mapping)
        names = {
            self.name_of(path)
            for path in (*field_types, *get_field_paths(column_mapping).values())
        }
        if len(names) >= self.max_columns:
            entries = F.transform(
                self._leaves(),
                lambda leaf: _key_value_struct(
                    self._name(leaf.path), payload.text(leaf.value)
                ),
            )
            overflow_entries = F.filter(
                entries, lambda entry: ~entry.key.isin(sorted(names))
            )
            df = df.withColumn(
                OTHER_FIELDS_COLUMN, F.map_from_entries(overflow_entries)
            )
        return flatten_fields(df, field_types, column_mapping)

    def value_of(
        self, df: DataFrame, column_mapping: Mapping[str, str], *path: str
    ) -> Column:
        """Read the field at `path` as a string, from its flattened column or the overflow map; null if it is absent."""
        if (column := column_mapping.get(json.dumps(path))) in df.columns:
            return column_named(column).cast("string")
        return get_other_field(df, self.name_of(path))

    def values(
        self, df: DataFrame, column_mapping: Mapping[str, str], *id_columns: str
    ) -> DataFrame:
        """Unpivot a flattened `df` into its `id_columns`, `field_name` and a nullable string `field_value`."""
        paths = get_field_paths(column_mapping)
        columns = (name for name in df.columns if name in paths)
        entries = F.array(
            *(
                _key_value_struct(
                    F.lit(self.name_of(paths[c])), column_named(c).cast("string")
                )
                for c in columns
            )
        )
        entries = entries.cast("array<struct<key:string,value:string>>")
        if OTHER_FIELDS_COLUMN in df.columns:
            entries = F.concat(
                entries, F.coalesce(F.map_entries(OTHER_FIELDS_COLUMN), F.array())
            )
        return df.select(
            *id_columns, F.inline(entries).alias("field_name", "field_value")
        )

    def name_of(self, path: Sequence[str]) -> str:
        """Return a field's name: its key if `depth` is 1, otherwise its path in JSON Pointer style."""
        return (
            path[0]
            if self.depth == 1
            else "/".join(part.replace("~", "~0").replace("/", "~1") for part in path)
        )

    def _name(self, path: Column) -> Column:
        parts = F.transform(
            path,
            lambda part: F.regexp_replace(F.regexp_replace(part, "~", "~0"), "/", "~1"),
        )
        return path[0] if self.depth == 1 else F.array_join(parts, "/")

    def _leaves(self) -> Column:
        """Return an array with the `path` and `value` of every leaf field in `fields`."""

        def get_children(value: Column, path: Column) -> Column:
            return F.transform(
                F.map_entries(payload.members(value)),
                lambda entry: F.struct(
                    F.concat(path, F.array(entry.key)).alias("path"),
                    entry.value.alias("value"),
                ),
            )

        def expand_leaf(leaf: Column) -> Column:
            children = get_children(leaf.value, leaf.path)
            should_expand = ~F.element_at(leaf.path, -1).isin(*self.open_ended) & (
                F.size(children) > 0
            )
            return F.when(should_expand, children).otherwise(F.array(leaf))

        leaves = F.filter(
            get_children(F.col("fields"), F.array()),
            lambda leaf: ~leaf.path[0].isin(*self.omit),
        )
        for _ in range(self.depth - 1):
            leaves = F.flatten(F.transform(leaves, expand_leaf))
        return leaves


def get_other_field(df: DataFrame, name: str) -> Column:
    """Look up `name` in the `OTHER_FIELDS_COLUMN` map; return a null string if `df` has no such column."""
    return (
        F.try_element_at(OTHER_FIELDS_COLUMN, F.lit(name))
        if OTHER_FIELDS_COLUMN in df.columns
        else F.lit(None).cast("string")
    )


def column_name(path: tuple[str, ...], reserved: Collection[str]) -> str:
    """Return the column name for the field at `path`. It is independent of other fields, so stable across batches.

    A path in lower snake case is used as is, unless the name is `reserved`. Any other name could collide, because
    Spark column names are case-insensitive, so it gets a `_<hash>_` suffix.
    """
    name = SEPARATOR.join(path)
    if all(map(SNAKE_CASE_PATTERN.fullmatch, path)) and name not in reserved:
        return name
    return f"{name}_{hashlib.md5(json.dumps(path).encode()).hexdigest()[:8]}_"


def flatten_fields(
    df: DataFrame, field_types: FieldTypes, column_mapping: Mapping[str, str]
) -> tuple[DataFrame, dict[str, str]]:
    """Replace `fields` with one column per field; return the result and `column_mapping` with those columns added."""
    base_columns = [name for name in df.columns if name != "fields"]
    names = {path: column_name(path, base_columns) for path in sorted(field_types)}
    columns = (
        payload.extract(F.col("fields"), path, field_types[path]).alias(name)
        for path, name in names.items()
    )
    return df.select(*base_columns, *columns), {
        **column_mapping,
        **{json.dumps(path): name for path, name in names.items()},
    }


def get_field_paths(column_mapping: Mapping[str, str]) -> dict[str, list[str]]:
    """Map each column name assigned by `flatten_fields` back to its field path."""
    return {name: json.loads(path) for path, name in column_mapping.items()}


def _key_value_struct(key: Column, value: Column) -> Column:
    return F.struct(key.alias("key"), value.alias("value"))


def _resolve_column_type(inferred_types: Collection[str]) -> str:
    types = set(inferred_types)
    if types in ({"BOOLEAN"}, {"BIGINT"}):
        return types.pop().lower()
    return "double" if types <= {"BIGINT", "DECIMAL", "DOUBLE"} else "string"
