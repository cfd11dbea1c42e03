"""CSV schema inference: column names come from the headers and types from all values."""

from collections.abc import Mapping, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnotnull, isnull, lit, size, struct, when

from tallyforge.functions.numeric import DECIMAL_NUMBER
from tallyforge.operators.columns import named
from tallyforge.operators.joins import lookup_join
from tallyforge.reporting import DataError
from tallyforge.sources.csv_files import NULL_VALUES
from tallyforge.sources.csv_records import read_records
from tallyforge.workspace import materialize, materialize_with_metrics

# Ordered from narrowest to widest: each type can hold the values of the preceding types.
TYPES = ("bigint", "double", "string")
EMPTY_COLUMN_TYPE = "double"
INTEGER_PATTERN = r"\A *[+-]?[0-9]++ *\z"
INFINITY_PATTERN = r"(?i)\A *[+-]?inf(?:inity)? *\z"
MAX_HEADERS = 1_000


class CsvTable(NamedTuple):
    """Parsed CSV data with its inferred column types.

    `cells` holds the valid rows as strings and `rejected` holds the malformed records. `needs` maps
    each column to the narrowest of `TYPES` that fits it, or to None if all its values are null.
    """

    cells: DataFrame
    needs: dict[str, str | None]
    rejected: DataFrame

    def typed(self, types: Mapping[str, str] | None = None) -> DataFrame:
        """Cast the rows to their inferred types, or to the target schema given by `types`.

        Columns missing from the files are null. Raises `DataError` if a source column is missing
        from the target schema or has an incompatible type.
        """
        types = types or {
            name: inferred or EMPTY_COLUMN_TYPE for name, inferred in self.needs.items()
        }
        unmatched_types = {
            name.lower(): target_type for name, target_type in types.items()
        }
        for name, inferred in self.needs.items():
            if not (target_type := unmatched_types.pop(name.lower(), None)):
                raise DataError(f"The table has no column {name!r}.")
            if inferred and target_type not in TYPES[TYPES.index(inferred) :]:
                raise DataError(
                    f"The column {name!r} is {target_type}, but the files need {inferred}."
                )
        columns = (
            lit(None) if name.lower() in unmatched_types else named(name)
            for name in types
        )
        return self.cells.select(*map(Column.cast, columns, types.values())).toDF(
            *types
        )


def read_csv_table(spark: SparkSession, folder: str, separators: str = ",") -> CsvTable:
    """Read CSV files with headers, merging schemas that may differ in columns and column order.

    Column names match case-insensitively. Blank names become `column_<position>` and duplicates get
    the suffixes `_2`, `_3` and so on. Empty, `NA` and `NaN` values are read as null, as are missing
    trailing fields. Records with too many fields or an unclosed quote go to `rejected`, with their
    `file`, `line_no`, `line` and `reason`.
    """
    records = read_records(spark, folder, separators)
    headers = materialize(records.filter("is_header").select("file", "fields").dropna())
    distinct_headers = (
        headers.groupBy("fields").agg(F.min("file").alias("file")).orderBy("file")
    )
    header_fields = [
        row.fields for row in distinct_headers.limit(MAX_HEADERS + 1).collect()
    ]
    if not 1 <= len(header_fields) <= MAX_HEADERS:
        raise DataError(
            f"The files in {folder} must have 1 to {MAX_HEADERS} different headers."
        )
    names, positions = _merge_headers(list(map(unique_names, header_fields)))
    header_lookup = spark.createDataFrame(
        zip(header_fields, positions), "fields array<string>, places array<int>"
    )
    file_layouts = (
        headers.join(header_lookup, "fields")
        .withColumn("width", size("fields"))
        .drop("fields")
    )
    reason = (
        when(isnull("fields") | isnull("width"), "unclosed_quote")
        .when(size("fields") > col("width"), "field_count")
        .alias("reason")
    )
    columns = [f"cell_{index}" for index in range(len(names))]
    raw_values = (get("fields", col("places")[index]) for index in range(len(names)))
    cells = (
        when(reason.isNull() & ~value.isin(*NULL_VALUES), value) for value in raw_values
    )
    error_record = struct("file", "line_no", col("text").alias("line"), reason)
    rows = lookup_join(
        records.filter(~col("is_header") | isnull("fields")), file_layouts, ["file"]
    )
    validated = rows.select(when(reason.isNotNull(), error_record), *cells).toDF(
        "finding", *columns
    )

    materialized, type_indices = materialize_with_metrics(
        validated, *(F.max(_narrowest_type(col(name))) for name in columns)
    )
    return CsvTable(
        materialized.filter(isnull("finding")).select(columns).toDF(*names),
        {
            name: None if index is None else TYPES[index]
            for name, index in zip(names, type_indices)
        },
        materialized.filter(isnotnull("finding")).select("finding.*"),
    )


def unique_names(header: Sequence[str]) -> list[str]:
    """Return column names for `header` that are unique ignoring case, as Spark requires."""
    names = {}
    for position, field in enumerate(header):
        base_name = field if field.strip() else f"column_{position}"
        candidates = (
            base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
        )
        name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[name.lower()] = name
    return list(names.values())


def _merge_headers(
    headers: Sequence[list[str]],
) -> tuple[list[str], list[list[int | None]]]:
    """Return all column names, in their first-seen casing, and their positions in each header."""
    names = {}
    for name in chain(*headers):
        names.setdefault(name.lower(), name)
    position_maps = [
        {name.lower(): index for index, name in enumerate(header)} for header in headers
    ]
    return list(names.values()), [
        list(map(positions.get, names)) for positions in position_maps
    ]


def _narrowest_type(cell: Column) -> Column:
    is_integer = cell.rlike(INTEGER_PATTERN) & cell.try_cast("bigint").isNotNull()
    is_number = cell.rlike(DECIMAL_NUMBER) | cell.rlike(INFINITY_PATTERN)
    return when(is_integer, 0).when(is_number, 1).when(cell.isNotNull(), 2)
