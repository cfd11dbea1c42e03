"""A stored table with three data-skipping structures that trade space for faster point lookups.

- A *sorted copy* (`prepare`) clusters rows by value so that Parquet min/max statistics can prune
  non-matching data. It also works for frequent values, but is as large as the table.
- An *index* (`index`) is a small sorted table mapping values to files. It suits values that occur
  in few files, and can be built on existing data.
- *Bloom filters* (`append`) are written with the data. They skip row groups for rare values.
"""

import re
import zlib
from collections.abc import Callable, Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, isnotnull, lit, pmod, xxhash64

from tallyforge.operators.columns import named
from tallyforge.session import run_concurrently
from tallyforge.sources import filesystem
from tallyforge.sources.stored import AppendTable, Commit

# Salting spreads rows with the same lookup value across up to this many files.
NUM_SALT_VALUES = 2**20
# Each row group gets the smallest filter that suits its cardinality, up to the maximum size.
BLOOM_OPTIONS = {
    "parquet.bloom.filter.enabled#{}": True,
    "parquet.bloom.filter.candidates.number#{}": 12,
    "parquet.bloom.filter.adaptive.enabled": True,
    "parquet.bloom.filter.max.bytes": 8 * 2**20,
}

Value = int | float | str | None


class StorageSize(NamedTuple):
    """Sizes in bytes of a table's committed files."""

    rows: int
    indexes: int
    sorted_copies: int


def cluster_for_lookup(df: DataFrame, column: str) -> DataFrame:
    """Range-partition and sort by `column`. Salting lets a skewed value span several partitions."""
    salt = pmod(xxhash64(*map(named, df.columns)), lit(NUM_SALT_VALUES))
    return df.repartitionByRange(named(column), salt).sortWithinPartitions(
        named(column)
    )


def point_lookup(df: DataFrame, column: str, value: Value) -> DataFrame:
    """Return rows where `column` equals `value`. Null matches nothing."""
    return df.filter(named(column) == lit(value))


def require_columns(columns: Sequence[str], available: Sequence[str]) -> None:
    """Raise `ValueError` if any of the lookup `columns` are missing."""
    if missing_cols := sorted(set(columns) - set(available)):
        raise ValueError(f"Cannot prepare lookups on unknown columns: {missing_cols}.")


class LookupTable:
    """An append-only table whose lookups stay correct even if an index or sorted copy is stale."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._rows = AppendTable(spark, f"{path}/rows")

    def exists(self) -> bool:
        return bool(self._rows.commits())

    def append(
        self,
        rows: DataFrame,
        batch: str | None = None,
        bloom_filters: Sequence[str] = (),
    ) -> None:
        """Append rows, creating the table if needed, and refresh all indexes."""
        require_columns(bloom_filters, rows.columns)
        column_options = product(bloom_filters, BLOOM_OPTIONS.items())
        self._rows.append(
            rows,
            batch,
            {name.format(column): value for column, (name, value) in column_options},
        )
        self.index(self.indexed_columns())

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self._rows.read()

    def prepare(self, columns: Sequence[str]) -> None:
        """Create or incrementally update the sorted copy for each column."""
        self._catch_up("by", columns, cluster_for_lookup)

    def index(self, columns: Sequence[str]) -> None:
        """Create or incrementally update the index for each column."""
        self._catch_up("index", columns, _build_index_entries)

    def indexed_columns(self) -> list[str]:
        index_dirs = filesystem.glob(self._spark, f"{self._path}/index_*")
        dir_names = {directory.rpartition("/")[2] for directory in index_dirs}
        return [
            column
            for column in self.read().columns
            if _column_folder_name("index", column) in dir_names
        ]

    def lookup(self, column: str, value: Value) -> DataFrame:
        """Return rows where `column` equals `value`, preferring a sorted copy, then an index."""
        copy_commits = self._aid("by", column).commits()
        index_table = self._aid("index", column)
        if copy_commits or not (index_commits := index_table.commits()):
            return point_lookup(
                self._rows.scan(copy_commits + self._not_yet_in(copy_commits)),
                column,
                value,
            )
        # Safe to collect: at most one entry matches per file, and a scan lists all files anyway.
        entries = (
            point_lookup(index_table.scan(index_commits), "value", value)
            .select("file")
            .collect()
        )
        matching_checksums = {row.file for row in entries}
        unindexed_commits = self._not_yet_in(index_commits)
        files = [
            file
            for commit in self._rows.commits()
            for file in filesystem.glob(self._spark, f"{commit.path}/*.parquet")
            if commit in unindexed_commits
            or zlib.crc32(file.rpartition("/")[2].encode()) in matching_checksums
        ]
        rows = self._spark.read.schema(self.read().schema).parquet(*files)
        return point_lookup(rows, column, value)

    def stored_bytes(self) -> StorageSize:
        """Return the sizes in bytes of the committed data, indexes and sorted copies."""

        def get_committed_bytes(dir_pattern: str) -> int:
            markers = filesystem.glob(
                self._spark, f"{self._path}/{dir_pattern}/*/_SUCCESS"
            )
            return sum(
                filesystem.size(self._spark, marker.rpartition("/")[0])
                for marker in markers
            )

        return StorageSize(
            get_committed_bytes("rows"),
            get_committed_bytes("index_*"),
            get_committed_bytes("by_*"),
        )

    def _catch_up(
        self,
        kind: str,
        columns: Sequence[str],
        build_fn: Callable[[DataFrame, str], DataFrame],
    ) -> None:
        def refresh_aux_table(column: str) -> None:
            aux_table = self._aid(kind, column)
            if pending_commits := self._not_yet_in(aux_table.commits()):
                aux_table.append(
                    build_fn(self._rows.scan(pending_commits), column),
                    batch=pending_commits[-1].version,
                )

        require_columns(columns, self.read().columns)
        run_concurrently(refresh_aux_table, list(dict.fromkeys(columns)))

    def _aid(self, kind: str, column: str) -> AppendTable:
        return AppendTable(
            self._spark, f"{self._path}/{_column_folder_name(kind, column)}"
        )

    def _not_yet_in(self, aux_commits: Sequence[Commit]) -> list[Commit]:
        """Return the base table commits not yet covered by an index or sorted copy.

        Each auxiliary batch is named after the latest base table version it covers.
        """
        high_water_mark = int(aux_commits[-1].batch) if aux_commits else 0
        return [
            commit
            for commit in self._rows.commits()
            if commit.version > high_water_mark
        ]


def _build_index_entries(rows: DataFrame, column: str) -> DataFrame:
    """Map non-null values to file name checksums. A collision only causes an extra file read."""
    file_checksum = crc32("_metadata.file_name").alias("file")
    entries = rows.select(named(column).alias("value"), file_checksum).filter(
        isnotnull("value")
    )
    return cluster_for_lookup(entries.distinct(), "value")


def _column_folder_name(kind: str, column: str) -> str:
    return f"{kind}_" + re.sub(
        "[^A-Za-z0-9_]", lambda match: f"-{ord(match[0]):x}-", column
    )
