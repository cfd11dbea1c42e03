"""Streaming jobs with exact results regardless of batch boundaries and late or out-of-order rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnull, sqrt

from tallyforge.operators import summaries
from tallyforge.plans.integers.loading import LINE_KEY
from tallyforge.plans.load.forecasts import DAY_KEY, ForecastStore, clean_revisions
from tallyforge.plans.load.schedules import compute_daily_costs
from tallyforge.plans.motion.samples import (
    RECORDING_KEY,
    magnitudes,
    clean_uploaded_samples,
)
from tallyforge.plans.readings import features
from tallyforge.sources import integer_csv
from tallyforge.sources.stored import AppendTable, MergeTable
from tallyforge.streaming.base import ResultTable, TableSinkJob
from tallyforge.streaming.redelivery import drop_redelivered

CUSTOMER_DAY_KEY = ("customer_id", "reading_date")
RECORDING_SECOND_KEY = (*RECORDING_KEY, "second_no")


class CsvLoad(TableSinkJob):
    """Loads each valid integer CSV line exactly once and quarantines invalid lines."""

    source_table = "bulk_csv_lines"
    stateful = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._rows = AppendTable(spark, f"{path}/rows")
        self.rejected = AppendTable(spark, f"{path}/rejected")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_redelivered(stream, *LINE_KEY).withColumn(
            "cells", integer_csv.parse_integer_cells()
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        invalid_lines = rows.filter(isnull("cells")).drop("cells")
        self.rejected.append(
            integer_csv.find_rejected_lines(invalid_lines, col("line_no") == 1), batch
        )
        self._rows.append(integer_csv.expand_cells_to_columns(rows), batch)

    def result(self) -> DataFrame:
        return self._rows.read()


class DailyConsumption(TableSinkJob):
    """Maintains each customer's daily reading count, mean and maximum."""

    source_table = "meter_readings"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._totals = features.open_totals_table(
            spark, f"{path}/totals", CUSTOMER_DAY_KEY
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = stream.withColumn("reading_date", col("received_at").cast("date"))
        return features.to_partial_aggregates(
            readings.filter(col("customer_id").isNotNull()), CUSTOMER_DAY_KEY
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self._totals.merge(rows, batch)

    def result(self) -> DataFrame:
        mean = features.mean_of_totals().alias("mean_consumption")
        return self._totals.read().select(
            *CUSTOMER_DAY_KEY, "reading_count", mean, "max_consumption"
        )


class LoadSchedules(TableSinkJob):
    """Recomputes a site's daily costs whenever forecasts for that day arrive."""

    source_table = "hourly_load"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.forecasts = ForecastStore(spark, f"{path}/forecasts")
        self._costs = ResultTable(spark, f"{path}/costs", DAY_KEY)

    def store(self, rows: DataFrame, batch: int) -> None:
        self.forecasts.merge(rows, batch)
        affected_forecasts = self.forecasts.hours.read(
            only=clean_revisions(rows).select(*DAY_KEY)
        )
        self._costs.replace(compute_daily_costs(affected_forecasts), batch)

    def result(self) -> DataFrame:
        return self._costs.read()


class SecondStats(TableSinkJob):
    """Aggregates acceleration magnitude statistics per recording and second."""

    source_table = "accel_samples"
    stateful = True

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._moments = MergeTable(
            spark, f"{path}/moments", RECORDING_SECOND_KEY, _merge_magnitude_moments
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return drop_redelivered(
            magnitudes(clean_uploaded_samples(stream)), *RECORDING_KEY, "sample_no"
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        grouped_by_second = rows.withColumn("second_no", floor("time_s")).groupBy(
            *RECORDING_SECOND_KEY
        )
        self._moments.merge(
            grouped_by_second.agg(*summaries.partial_moments(["magnitude"])), batch
        )

    def result(self) -> DataFrame:
        stddev = sqrt(summaries.sample_variance("magnitude"))
        return (
            self._moments.read()
            .withColumn("magnitude_std", stddev)
            .drop("magnitude_scatter")
        )


def _merge_magnitude_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    return summaries.merge_moments(moments, keys, ["magnitude"])
