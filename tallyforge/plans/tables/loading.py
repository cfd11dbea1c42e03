"""Load CSV files with unknown schemas into typed tables."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tallyforge.operators.columns import named
from tallyforge.reporting import quarantine
from tallyforge.sources.lookup_table import LookupTable, require_columns
from tallyforge.sources.typed_csv import TYPES, read_csv_table


def load_any_csv(
    spark: SparkSession,
    source: str,
    target: str,
    lookup_columns: Sequence[str] = (),
    separators: str = ",",
    batch: str | None = None,
) -> LookupTable:
    """Append the CSV files in `source` to the table `target`, and index it on `lookup_columns`.

    A new table's schema is inferred from the files. For an existing table, columns are matched by
    name, and files with unknown columns or type-incompatible values are rejected. Reloading the
    same files appends duplicates unless both loads use the same `batch` ID. Bad records are
    quarantined in a new table under `<target>/rejected`.
    """
    csv_table = read_csv_table(spark, source, separators)
    table = LookupTable(spark, target)
    typed_df = csv_table.typed(dict(table.read().dtypes) if table.exists() else None)
    require_columns(lookup_columns, typed_df.columns)
    quarantine(
        csv_table.rejected,
        f"{target}/rejected/load={uuid.uuid4().hex}",
        "Records not loaded",
    )
    table.append(typed_df, batch, bloom_filters=lookup_columns)
    table.index(lookup_columns)
    return table


def unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot to one row per cell so tables with different schemas can be combined and compared.

    `row_id` comes from the first column. Each value goes in the `<type>_value` column for its type.
    """

    def build_cell_struct(name: str, column_type: str) -> Column:
        values = (
            named(name) if dtype == column_type else lit(None).cast(dtype)
            for dtype in TYPES
        )
        return struct(
            lit(name).alias("column_name"),
            lit(column_type).alias("data_type"),
            *(value.alias(f"{dtype}_value") for value, dtype in zip(values, TYPES)),
        )

    row_id = named(df.columns[0]).try_cast("bigint").alias("row_id")
    return df.select(
        row_id, inline(array([build_cell_struct(*column) for column in df.dtypes]))
    )
