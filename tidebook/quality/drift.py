"""Schema drift detection: fields added, removed or retyped between consecutive connector runs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions import payload
from tidebook.functions.logic import any_of
from tidebook.operators.fields import sample_per_schema
from tidebook.operators.joins import lookup
from tidebook.sources.pages import parse_page_items
from tidebook.sources.scratch import materialize

MONITORED_RESOURCES = {
    "crm": ("companies", "contacts", "deals"),
    "billing": ("Subscription",),
    "support": ("tickets",),
}


def infer_field_types(
    pages: DataFrame, resources: Mapping[str, Sequence[str]] = MONITORED_RESOURCES
) -> DataFrame:
    """Infer each field's comma-separated JSON types per run from non-archived items; null if it was always null.

    CRM fields are read from the object's `properties`. Items with no fields produce a row with a null `field_name`.
    """
    connector = F.col("connector")
    item = F.col("item")
    is_monitored = any_of(
        (connector == source) & F.col("resource").isin(*names)
        for source, names in resources.items()
    )
    fields = F.when(
        connector == "crm", payload.extract(item, ("properties",), "variant")
    ).otherwise(item)
    items_df = parse_page_items(pages.filter(is_monitored & ~F.col("archived"))).select(
        F.struct("connector", "resource", "run_at").alias("run"), fields.alias("fields")
    )
    field_entries = F.explode_outer(payload.members(F.col("fields")))
    values_df = sample_per_schema(items_df, "run").select(
        "run", field_entries.alias("field_name", "value")
    )
    json_types = F.array_join(
        F.sort_array(F.collect_set(payload.json_kind(F.col("value")))), ","
    )
    return values_df.groupBy("run", "field_name").agg(
        F.nullif(json_types, F.lit("")).alias("type")
    )


def detect_schema_drift(field_types: DataFrame) -> DataFrame:
    """Diff the output of `infer_field_types` against each resource's previous run. Triggers a Spark job when called."""
    field_types = materialize(field_types)
    run_window = Window.partitionBy("run.connector", "run.resource").orderBy(
        "run.run_at"
    )
    runs = field_types.select("run").distinct()
    adjacent_runs = runs.withColumns(
        {"next": F.lead("run").over(run_window), "last": F.lag("run").over(run_window)}
    )
    # Emit each type as `new_type` for its own run (except the first run) and as `old_type` for the next run.
    stacked_df = lookup(field_types, adjacent_runs, "run").selectExpr(
        "field_name",
        "stack(2, if(last IS NULL, NULL, run), NULL, type, next, type, NULL) AS (compared, old_type, new_type)",
    )
    comparison_df = (
        stacked_df.filter("compared IS NOT NULL")
        .groupBy("compared", "field_name")
        .agg(F.max("old_type").alias("old_type"), F.max("new_type").alias("new_type"))
    )
    return comparison_df.filter("NOT old_type <=> new_type").selectExpr(
        "compared.*",
        "field_name",
        "if(old_type IS NULL, 'added', if(new_type IS NULL, 'removed', 'retyped')) AS change_type",
        "old_type",
        "new_type",
    )
