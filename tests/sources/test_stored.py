"""Tests that stored tables commit each batch atomically and exactly once, despite failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyforge.session import configured
from tallyforge.sources.lookup_table import LookupTable
from tallyforge.sources.stored import AppendTable, MergeTable, PartitionedTable
from tallyforge.sources.synthetic import gen_int_table
from tests.support.frames import assert_rows, physical_plan, count_scanned_rows


def add_up(rows, keys):
    return rows.groupBy(*keys).agg(F.sum("n").alias("n"))


def create_unit_counts_df(spark, keys):
    return spark.range(keys).selectExpr("id", "1L AS n")


def test_append_is_idempotent_only_with_batch_id(spark, tmp_path):
    for batch_id in ("a", "a", None, None):
        AppendTable(spark, str(tmp_path)).append(spark.range(2), batch_id)
    assert AppendTable(spark, str(tmp_path)).read().count() == 6


def test_read_ignores_uncommitted_files(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    table.append(spark.range(2), 0)
    table.append(spark.range(2, 4), 1)
    next(tmp_path.glob("v00000002*/_SUCCESS")).unlink()
    assert_rows(table.read(), [(0,), (1,)])
    table.append(spark.range(2, 4), 1)
    assert_rows(table.read(), [(0,), (1,), (2,), (3,)])


def test_raises_on_missing_table_invalid_batch_name_or_schema_mismatch(spark, tmp_path):
    table = AppendTable(spark, f"{tmp_path}/absent")
    with pytest.raises(FileNotFoundError):
        table.read()
    with pytest.raises(ValueError, match="batch name"):
        table.append(spark.range(1), "../elsewhere")
    table.append(spark.range(1))
    with pytest.raises(ValueError, match="columns"):
        table.append(create_unit_counts_df(spark, 1))


def test_merge_is_idempotent_and_compacts_commits(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id"], add_up)
    for batch_id in range(1, 9):
        table.merge(create_unit_counts_df(spark, batch_id), batch_id)
        table.merge(create_unit_counts_df(spark, batch_id), batch_id)
        assert_rows(table.read(), [(key, batch_id - key) for key in range(batch_id)])
        assert len(table.commits()) - len(table.superseded()) == batch_id.bit_count()
    assert_rows(table.read(only=spark.range(6, 20)), [(6, 2), (7, 1)])


def test_read_prunes_partitions_after_many_batches(spark, tmp_path):
    def open_table():
        return PartitionedTable(spark, str(tmp_path), ["id"], add_up, col("id") % 5)

    open_table().merge(create_unit_counts_df(spark, 0), "empty")
    assert (
        open_table().read().isEmpty()
        and open_table().read(only=spark.range(0)).isEmpty()
    )
    writers = open_table(), open_table()
    for batch_id in range(22):
        writers[batch_id % 3 == 0].merge(create_unit_counts_df(spark, 10), batch_id)
    pruned_df = open_table().read(only=spark.range(7, 8))
    assert_rows(pruned_df, [(7, 22)])
    scanned_dirs = {
        file.rpartition("/")[0]
        for file in pruned_df.inputFiles()
        if str(tmp_path) in file
    }
    assert len(scanned_dirs) == (23).bit_count() and all(
        name.endswith("part=2") for name in scanned_dirs
    )


def test_failed_merge_leaves_previous_version_readable(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), ["id"], add_up)
    table.merge(create_unit_counts_df(spark, 2), "first")
    failing_df = spark.range(3).selectExpr(
        "id", "if(id < 2, 1L, raise_error('disk full')) AS n"
    )
    with pytest.raises(Exception, match="disk full"):
        table.merge(failing_df, "second")
    assert_rows(table.read(), [(0, 1), (1, 1)])
    table.merge(create_unit_counts_df(spark, 1), "second")
    assert_rows(table.read(), [(0, 2), (1, 1)])


def test_lookup_returns_same_rows_before_and_after_prepare(spark, tmp_path):
    df = gen_int_table(spark, 2000, n_cols=2)
    matches = df.filter("column_0 = 42").collect()
    table = LookupTable(spark, str(tmp_path))
    for copies in (1, 2):
        table.append(df)
        assert_rows(table.lookup("column_0", 42), matches * copies)
        table.prepare(["column_0"])
        assert_rows(table.lookup("column_0", 42), matches * copies)
    assert table.lookup("column_0", 5_000_000).isEmpty()
    assert table.lookup("column_1", None).isEmpty()

    files = sorted(tmp_path.rglob("*"))
    table.prepare(["column_0"])
    assert sorted(tmp_path.rglob("*")) == files


@pytest.mark.parametrize("place", [0, 1])
def test_prepared_column_enables_file_skipping(spark, tmp_path, place):
    column = f"column_{place}"
    table = LookupTable(spark, str(tmp_path))
    table.append(gen_int_table(spark, 20_000))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.prepare([column])
    result_df = table.lookup(column, 42)
    assert f"EqualTo({column},42)" in physical_plan(result_df)
    footers = map(pq.read_metadata, result_df.inputFiles())
    column_stats = [footer.row_group(0).column(place).statistics for footer in footers]
    assert len(column_stats) == 8
    assert sum(stats.min <= 42 <= stats.max for stats in column_stats) <= 2


def test_bloom_filters_skip_row_groups_without_duplicating_data(spark, tmp_path):
    df = spark.range(0, 200_000, 1, 2).selectExpr(
        "xxhash64(id) code", "xxhash64(id, 1) more"
    )
    target_row = df.first()
    scanned_counts = []
    sizes = []
    for name, bloom_columns in (("plain", []), ("filtered", ["code"])):
        table = LookupTable(spark, f"{tmp_path}/{name}")
        with configured(spark, {"parquet.block.size": 100_000}):
            table.append(df, bloom_filters=bloom_columns)
        assert_rows(table.lookup("code", target_row.code), [target_row])
        scanned_counts.append(count_scanned_rows(table.lookup("code", target_row.code)))
        sizes.append(sum(table.stored_bytes()))
    assert scanned_counts[0] == 200_000 and scanned_counts[1] < 20_000
    assert sizes[1] < 1.3 * sizes[0]


def test_index_updates_on_append_and_prunes_files(spark, tmp_path, monkeypatch):
    def make_batch(start):
        ids = spark.range(start, start + 4000, numPartitions=4)
        return ids.selectExpr("id", "string(id % 5000) AS `a.b c`")

    table = LookupTable(spark, str(tmp_path))
    table.append(make_batch(0))
    table.index(["a.b c"])
    files = sorted(tmp_path.rglob("*"))
    table.index(["a.b c"])
    assert sorted(tmp_path.rglob("*")) == files

    LookupTable(spark, str(tmp_path)).append(make_batch(4000))
    result_df = table.lookup("a.b c", "77")
    assert_rows(result_df, [(77, "77"), (5077, "77")])
    assert (
        len(result_df.inputFiles()) == 2
        and not table.lookup("a.b c", "absent").inputFiles()
    )
    assert (
        table.lookup("a.b c", None).isEmpty()
        and table.stored_bytes().sorted_copies == 0
    )

    # Lookups still return every match if an append is interrupted before the index update.
    monkeypatch.setattr(LookupTable, "index", lambda *_: None)
    table.append(make_batch(8000))
    assert table.lookup("a.b c", "77").count() == 3
