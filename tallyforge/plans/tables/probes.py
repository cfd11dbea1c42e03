"""Exercise a stored table's lookups with boundary and most frequent values."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, min_by, struct

from tallyforge.operators.columns import named
from tallyforge.sources.lookup_table import LookupTable, Value


def get_probe_values(df: DataFrame, column: str) -> dict[str, Value]:
    """Return a column's minimum, maximum and mode, breaking ties by the smallest value."""
    counts = df.groupBy(named(column).alias("value")).count().filter(isnotnull("value"))
    mode = min_by("value", struct(-col("count"), "value"))
    probe_values = counts.agg(F.min("value"), F.max("value"), mode).first()
    return dict(zip(("smallest", "greatest", "commonest"), probe_values))


def run_probe_lookups(table: LookupTable, columns: Sequence[str]) -> DataFrame:
    """Return the rows matching each column's probe values, with table and index sizes on disk."""
    sizes = table.stored_bytes()
    dtypes = dict(table.read().dtypes)
    results = [
        table.lookup(column, value).select(
            lit(column).alias("target_column"),
            lit(probe).alias("probe"),
            lit(value).cast(dtypes[column]).alias("lookup_value"),
            "*",
            lit(sizes.rows).cast("long").alias("table_bytes"),
            lit(sizes.indexes).cast("long").alias("index_bytes"),
        )
        for column in columns
        for probe, value in get_probe_values(table.read(), column).items()
    ]
    return reduce(DataFrame.union, results)
