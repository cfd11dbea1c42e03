"""Value lookups and column statistics for tables whose columns share one data type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from tallyforge.operators.joins import lookup_join


def cells(records: DataFrame) -> DataFrame:
    """Unpivot records to one (`column_name`, `cell_value`) row per non-null cell."""
    unpivoted = records.unpivot([], records.columns, "column_name", "cell_value")
    return unpivoted.filter(col("cell_value").isNotNull())


def count_lookup_matches(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records whose `target_column` equals each request's `lookup_value`.

    Counts are aggregated before the join, so one scan serves any number of requests and
    repeated requests for a frequent value cause no join fan-out.
    """
    join_keys = ["target_column", "lookup_value"]
    counts = (
        cells(records)
        .toDF(*join_keys)
        .groupBy(join_keys)
        .agg(count("*").alias("_matches"))
    )
    column_exists = col("target_column").isin(records.columns)
    status = (
        when(col("_matches") > 0, "hit")
        .when(column_exists, "miss")
        .otherwise("unknown_column")
    )
    return lookup_join(requests, counts, join_keys).select(
        *requests.columns,
        when(column_exists, zeroifnull("_matches")).alias("match_count"),
        status.alias("status"),
    )


def compute_column_stats(records: DataFrame) -> DataFrame:
    """Compute the row count, minimum, maximum and mean for each column."""
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            avg(name).alias("mean_value"),
        )
        for name in records.columns
    ]
    return records.agg(array(column_stats).alias("columns")).select(inline("columns"))
