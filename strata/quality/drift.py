"""Schema drift detection that scales to load configurations of any size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def detect_schema_drift(
    config_df: DataFrame, sources_df: DataFrame, sinks_df: DataFrame
) -> DataFrame:
    """Classify each tracked column of the configured tables as ``added``, ``removed`` or ``kept``.

    ``sources_df`` and ``sinks_df`` have one row per existing table: its name and an array of its columns. Config rows
    whose source or sink is not listed are excluded. Name matching is exact and case-sensitive.
    """

    def filter_tracked_columns(columns: Column) -> Column:
        return F.filter(
            columns,
            lambda name: ~name.startswith("__")
            & ~name.eqNullSafe(F.col("hard_delete_column")),
        )

    configured_columns = F.transform(
        F.split("selected_columns", ","),
        lambda name: F.regexp_replace(name, r"^\s+|\s+$", ""),
    )
    tables_df = config_df.join(
        sources_df.toDF("source_table_name", "_offered"), "source_table_name"
    )
    tables_df = tables_df.join(
        sinks_df.toDF("sink_table_name", "_held"), "sink_table_name"
    )
    schemas_df = tables_df.withColumns(
        {
            "_selected": filter_tracked_columns(
                F.coalesce(configured_columns, "_offered")
            ),
            "_stored": filter_tracked_columns(F.col("_held")),
        }
    )
    is_selected, is_stored = (
        F.array_contains(array_column, F.col("column_name"))
        for array_column in ("_selected", "_stored")
    )
    drift = F.when(~is_stored, "added").when(~is_selected, "removed").otherwise("kept")
    columns_df = schemas_df.withColumn(
        "column_name", F.explode(F.array_union("_selected", "_stored"))
    )
    drift_df = columns_df.select(
        "source_table_name", "sink_table_name", "column_name", drift
    ).distinct()
    return drift_df.toDF("source_table", "sink_table", "column_name", "drift")
