"""Parquet tables with atomic, idempotent batch writes.

Each commit is a standard Spark write to a new subdirectory, `v<version>_<batch>_<attempt>`, and
becomes visible only once Spark writes its `_SUCCESS` marker. Readers therefore never see failed
writes, and the directory names act as a commit log for restarted jobs. Nothing is overwritten or
deleted. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.types import StructType

from tallyforge.operators.joins import restrict_to_keys
from tallyforge.sources import filesystem

BATCH_NAME_PATTERN = re.compile(r"[A-Za-z0-9.-]+")

CombineFn = Callable[[DataFrame, Sequence[str]], DataFrame]


class Commit(NamedTuple):
    """A completed write. Versions start at 1."""

    version: int
    batch: str
    path: str


class _VersionedTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._schema: StructType | None = None
        self._known: list[Commit] = []

    def commits(self) -> list[Commit]:
        """Return all commits, oldest first. Refresh the cache only if the latest have changed."""
        latest_versions_glob = f"{{{len(self._known):08d},{len(self._known) + 1:08d}}}"
        if self._list(latest_versions_glob) != self._known[-1:]:
            self._known = self._list("*")
        return list(self._known)

    def scan(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows written by `commits`."""
        if not commits:
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return self._reader(commits[-1].path).parquet(
            *(commit.path for commit in commits)
        )

    def _reader(self, sample_path: str) -> DataFrameReader:
        self._schema = self._schema or self.spark.read.parquet(sample_path).schema
        return self.spark.read.schema(self._schema)

    def _list(self, version_glob: str) -> list[Commit]:
        commits = []
        for marker in filesystem.glob(
            self.spark, f"{self.path}/v{version_glob}_*/_SUCCESS"
        ):
            dir_name = marker.split("/")[-2]
            version, batch, _ = dir_name.removeprefix("v").split("_")
            commits.append(Commit(int(version), batch, f"{self.path}/{dir_name}"))
        if len({commit.version for commit in commits}) < len(commits):
            raise RuntimeError(
                f"Two writers committed the same version of {self.path}."
            )
        return sorted(commits)

    def _commit(
        self,
        rows: DataFrame,
        batch: str | int,
        prior_commits: Sequence[Commit],
        **options: object,
    ) -> None:
        if not BATCH_NAME_PATTERN.fullmatch(str(batch)):
            raise ValueError(
                f"A batch name has only letters, digits, '.' and '-': {batch!r}."
            )
        if prior_commits and sorted(self.scan(prior_commits[-1:]).dtypes) != sorted(
            rows.dtypes
        ):
            raise ValueError(f"The columns {rows.dtypes} are not those of {self.path}.")
        commit_path = (
            f"{self.path}/v{len(prior_commits) + 1:08d}_{batch}_{uuid.uuid4().hex[:12]}"
        )
        committer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}
        self._writer(rows).options(**committer_options, **options).parquet(commit_path)
        self._schema = self._schema or rows.schema
        self._known = [
            *prior_commits,
            Commit(len(prior_commits) + 1, str(batch), commit_path),
        ]

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write


class AppendTable(_VersionedTable):
    """An append-only table."""

    def append(
        self,
        rows: DataFrame,
        batch: str | int | None = None,
        options: Mapping | None = None,
    ) -> None:
        """Append `rows`, creating the table if needed. A named batch is committed only once."""
        batch = uuid.uuid4().hex if batch is None else batch
        commits = self.commits()
        if _is_new_batch(batch, commits):
            self._commit(rows, batch, commits, **options or {})

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.scan(self.commits())


class MergeTable(_VersionedTable):
    """A table with one row per key that supports batch upserts.

    `combine(rows, keys)` must return one row per key with the same columns. Like a sum or a
    latest-version selection, its result must not depend on how the rows were pre-aggregated.

    To avoid rewriting the whole table for each batch, commits are compacted incrementally: every
    second commit merges the previous one, every fourth the previous three, and so on. After n
    batches, a row has been rewritten at most log2(n) times and a read merges as many directories.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], combine: CombineFn
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self._combine = combine

    def merge(self, rows: DataFrame, batch: str | int) -> None:
        """Upsert `rows`, unless `batch` has already been committed."""
        commits = self.commits()
        if not _is_new_batch(batch, commits):
            return
        commits_to_compact = [
            c
            for c in _get_active_commits(commits)
            if c.version > _last_uncompacted_version(len(commits) + 1)
        ]
        if commits_to_compact:
            rows = rows.unionByName(self.scan(commits_to_compact))
        self._commit(self._combine(rows, self.keys), batch, commits)

    def read(
        self, only: DataFrame | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the snapshot at `version` (default: latest), limited to keys in `only` if given."""
        active_commits = _get_active_commits(self.commits()[:version])
        rows = (
            self.scan(active_commits)
            if only is None
            else self._matching(active_commits, only)
        )
        return rows if len(active_commits) == 1 else self._combine(rows, self.keys)

    def superseded(self) -> list[Commit]:
        """Return the commits superseded by compaction.

        Their Parquet files can be deleted, but their `_SUCCESS` markers must be retained.
        """
        commits = self.commits()
        active_commits = _get_active_commits(commits)
        return [commit for commit in commits if commit not in active_commits]

    def _matching(self, commits: Sequence[Commit], keys_df: DataFrame) -> DataFrame:
        return restrict_to_keys(self.scan(commits), keys_df)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.sortWithinPartitions(self.keys).write


class PartitionedTable(MergeTable):
    """A partitioned `MergeTable` that prunes partitions when reading a subset of keys.

    `partition_expr` is an integer expression over the keys with bounded cardinality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        combine: CombineFn,
        partition_expr: Column,
    ):
        super().__init__(spark, path, keys, combine)
        self._part = partition_expr
        # Store the schema separately: an empty partitioned write leaves no file to infer it from.
        self._columns = AppendTable(spark, f"{path}/columns")

    def scan(self, commits: Sequence[Commit], partition_glob: str = "*") -> DataFrame:
        """Read the rows written by `commits` to partitions matching `partition_glob`."""
        empty_df = self._columns.read()
        patterns = (f"{commit.path}/part={partition_glob}" for commit in commits)
        partition_dirs = [
            path
            for pattern in patterns
            for path in filesystem.glob(self.spark, pattern)
        ]
        return self.spark.read.schema(empty_df.schema).parquet(*partition_dirs)

    def _matching(self, commits: Sequence[Commit], keys_df: DataFrame) -> DataFrame:
        partition_values = ",".join(
            str(row[0]) for row in keys_df.select(self._part).distinct().collect()
        )
        return restrict_to_keys(self.scan(commits, f"{{{partition_values}}}"), keys_df)

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        self._columns.append(rows.limit(0), "columns")
        rebalanced_df = rows.withColumn("part", self._part).hint("rebalance", "part")
        return rebalanced_df.sortWithinPartitions("part", *self.keys).write.partitionBy(
            "part"
        )


def _is_new_batch(batch: str | int, commits: Sequence[Commit]) -> bool:
    return all(commit.batch != str(batch) for commit in commits)


def _last_uncompacted_version(version: int) -> int:
    """Return the latest earlier version not compacted into `version`, or 0 if there is none."""
    return version & (version - 1)


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    """Return the commits that have not been compacted into a later commit."""
    active_commits, version = [], len(commits)
    while version:
        active_commits.append(commits[version - 1])
        version = _last_uncompacted_version(version)
    return active_commits
