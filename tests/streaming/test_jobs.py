"""Tests that streaming jobs match batch results despite out-of-order rows and replayed batches."""

import zlib

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tallyforge.plans.integers.sql import CSV_REJECTED_LINES
from tallyforge.sources.stored import AppendTable, MergeTable, PartitionedTable
from tallyforge.sources.tables import SCHEMAS, read_table
from tallyforge.streaming import gait, jobs, queries, redelivery, sql
from tallyforge.streaming.sentiment import VideoSentiment
from tests.support import brute_force
from tests.support.frames import assert_matches_sql, assert_rows, read_table_rows
from tests.support.odd_tables import (
    timestamp_at,
    page,
    make_comment_thread,
    generate_walk_samples,
    write_table,
)


@pytest.fixture
def survive_a_crash(spark, odd_dir, tmp_path, monkeypatch):
    """Stream a shuffled table in two batches, fail the second just after `step`, then restart."""

    def run(job_class, *job_args, step=None):
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        table_name = job_class.source_table
        rows = [tuple(row.values()) for row in read_table_rows(odd_dir, table_name)]

        def run_job():
            job = job_class(spark, f"{tmp_path}/job", *job_args)
            job.drain(str(input_dir))
            return job.result()

        write_table(input_dir / "first.parquet", table_name, rows[0::2])
        run_job()
        write_table(input_dir / "second.parquet", table_name, rows[1::2])
        target_class, method_name = step or (job_class, "store")
        original_method = getattr(target_class, method_name)

        def call_then_crash(*args):
            original_method(*args)
            raise RuntimeError("power cut")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(target_class, method_name, call_then_crash)
            run_job()
        return run_job()

    return run


@pytest.mark.parametrize(
    ("job_class", "expected"),
    [
        pytest.param(
            jobs.DailyConsumption, sql.STREAM_CONSUMPTION_FEATURES, id="consumption"
        ),
        pytest.param(jobs.LoadSchedules, sql.STREAM_LOAD_SCHEDULES, id="schedules"),
        pytest.param(jobs.SecondStats, sql.STREAM_ACCEL_SECOND_STATS, id="seconds"),
    ],
)
def test_recovers_from_crash_without_data_loss_or_duplicates(
    survive_a_crash, odd_dir, job_class, expected
):
    assert_matches_sql(survive_a_crash(job_class), odd_dir, expected)


def test_lines_are_loaded_or_quarantined_exactly_once(
    spark, survive_a_crash, odd_dir, tmp_path
):
    assert_matches_sql(survive_a_crash(jobs.CsvLoad), odd_dir, sql.STREAM_CSV_LOAD)
    rejected_df = jobs.CsvLoad(spark, f"{tmp_path}/job").rejected.read()
    assert_matches_sql(rejected_df, odd_dir, CSV_REJECTED_LINES)


def test_sentiment_recovers_from_crash_between_table_writes(
    spark, survive_a_crash, odd_dir
):
    lexicon = read_table(spark, odd_dir, "sentiment_lexicon")
    sentiment_df = survive_a_crash(VideoSentiment, lexicon, step=(MergeTable, "merge"))
    assert_matches_sql(sentiment_df, odd_dir, sql.STREAM_VIDEO_SENTIMENT)


def test_sentiment_applies_comment_edits_and_ignores_stale_pages(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = VideoSentiment(spark, f"{tmp_path}/job")
    comment_versions = [
        (2, "good", 1.0),
        (3, "bad", 0.0),
        (1, "good", 0.0),
        (4, "123", 0.0),
    ]
    comment_versions.append((5, "good again", 1.0))
    for page_id, text, positive_share in comment_versions:
        page_row = (
            page_id,
            "v",
            None,
            timestamp_at(0),
            page(make_comment_thread("c", text)),
        )
        write_table(input_dir / f"{page_id}.parquet", "comment_pages", [page_row])
        job.drain(str(input_dir))
        assert_rows(job.result(), [("v", 1, positive_share, 1 - positive_share, 0.0)])


def test_sentiment_updates_many_videos_without_reading_history(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for fetch_no, text in enumerate(["good", "bad", "a table"]):
        body = page(
            make_comment_thread("edited", text),
            make_comment_thread(f"new{fetch_no}", "good"),
            make_comment_thread("same", "bad"),
        )
        pages = [
            (1000 * fetch_no + video, f"v{video}", None, timestamp_at(0), body)
            for video in range(1000)
        ]
        write_table(input_dir / f"{fetch_no}.parquet", "comment_pages", pages)
    job = VideoSentiment(spark, f"{tmp_path}/job")
    with monkeypatch.context() as patch:
        patch.delattr(MergeTable, "read")
        query = job.start(str(input_dir), files_per_batch=1, availableNow=True)
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert state.operatorName == "stateStoreSave"
    assert (state.numRowsUpdated, state.numRowsTotal) == (3000, 5000)
    assert_rows(
        job.result(), [(f"v{video}", 5, 0.6, 0.2, 0.2) for video in range(1000)]
    )


@given(st.lists(st.lists(st.integers(-30, 30))))
def test_deduplicate_offsets_emits_each_offset_once(batches):
    seen, bounds = set(), np.empty(0, np.int64)
    for offsets in batches:
        new_indices, bounds = redelivery.deduplicate_offsets(
            np.array(offsets, np.int64), bounds
        )
        assert [offsets[idx] for idx in new_indices] == sorted(set(offsets) - seen)
        seen.update(offsets)
    assert len(bounds) == 2 * sum(offset - 1 not in seen for offset in seen)


def test_deduplication_state_scales_with_gaps_not_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(redelivery, "STRIPE_BITS", 3)
    monkeypatch.setattr(redelivery, "LANE_BITS", 2)
    input_dir = tmp_path / "inbox"
    missing = {700, 12_345}
    input_dir.mkdir()
    for file_no, line_numbers in enumerate(
        [range(9000, 20_000), [5] * 30_000, range(10_000)]
    ):
        lines = [
            (1, line_no, "1,2,3,4,5")
            for line_no in line_numbers
            if line_no not in missing
        ]
        write_table(input_dir / f"{file_no}.parquet", "bulk_csv_lines", lines)
    job = jobs.CsvLoad(spark, f"{tmp_path}/job")
    job.start(str(input_dir), files_per_batch=2, availableNow=True).awaitTermination()
    assert (
        job.result().count() == job.result().distinct().count() == 20_000 - len(missing)
    )
    state = spark.read.format("statestore").load(f"{tmp_path}/job/progress")
    entries = [
        zlib.decompress(row[0])
        for row in state.select("value.groupState.ranges").collect()
    ]
    assert len(entries) == 4 and sum(map(len, entries)) == 16 * (4 + len(missing))


def expected_batch_gait(data_dir):
    return [
        (
            recording_id,
            len(recording.samples),
            *brute_force.compute_gait_metrics(recording.steps()),
        )
        for recording_id, recording in brute_force.uploaded_recordings(data_dir).items()
        if recording.samples
    ]


def test_gait_is_corrected_by_late_packets(survive_a_crash, odd_dir, monkeypatch):
    monkeypatch.setattr(gait, "CHUNK_BITS", 5)
    assert_rows(survive_a_crash(gait.GaitMetrics), expected_batch_gait(odd_dir))


def test_replayed_gait_matches_batch_result(spark, sample_dir):
    assert_rows(
        queries.stream_gait_metrics(spark, sample_dir), expected_batch_gait(sample_dir)
    )


def test_packet_refilters_only_nearby_chunks_unless_sample_rate_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(gait, "CHUNK_BITS", 8)
    refiltered_counts = []
    commit_counts = []
    original_filter = gait.lowpass.lowpass_filter
    original_scan = AppendTable.scan

    def spy_filter(samples, *args):
        refiltered_counts.append(samples.count() // len(recording_ids))
        return original_filter(samples, *args)

    def spy_scan(table, commits):
        commit_counts.append(len(commits))
        return original_scan(table, commits)

    monkeypatch.setattr(gait.lowpass, "lowpass_filter", spy_filter)
    monkeypatch.setattr(AppendTable, "scan", spy_scan)
    recording_ids, samples, received = (
        range(30),
        list(generate_walk_samples(80, 20)),
        [],
    )
    packets = [
        [n for n in range(start, start + 256) if n not in (1, 1400)]
        for start in range(0, 1536, 256)
    ]
    job = gait.GaitMetrics(spark, str(tmp_path))
    for batch_id, sample_numbers in enumerate([*packets, [1400], [], [1]]):
        rows = [
            (recording_id, n, *samples[n], timestamp_at(0))
            for recording_id in recording_ids
            for n in sample_numbers
        ]
        job.store(
            job.prepare(spark.createDataFrame(rows, SCHEMAS["accel_samples"])), batch_id
        )
        received = sorted(received + sample_numbers)
        received_samples = [
            dict(zip(brute_force.MEASUREMENT_COLUMNS, samples[n])) for n in received
        ]
        reference = brute_force.Recording(received_samples)
        metrics = len(received), *brute_force.compute_gait_metrics(reference.steps())
        assert_rows(
            job.result(), [(recording_id, *metrics) for recording_id in recording_ids]
        )
        assert max(commit_counts) <= 3 or sample_numbers == [1]
    assert refiltered_counts == [255, 511, 767, 768, 768, 767, 768, 0, 1536]


def test_stream_prunes_partitions_after_many_batches(spark, tmp_path, monkeypatch):
    input_dir = tmp_path / "inbox"
    scan_stats = []
    original_scan = PartitionedTable.scan
    input_dir.mkdir()
    for day in range(20):
        forecast = (day, 1, timestamp_at(24 * day), 10.0, 0.1, timestamp_at(-24))
        write_table(input_dir / f"{day}.parquet", "hourly_load", [forecast])

    def spy_scan(table, commits, parts="*"):
        df = original_scan(table, commits, parts)
        if parts != "*":
            scan_stats.append((len(commits), len(df.inputFiles())))
        return df

    monkeypatch.setattr(PartitionedTable, "scan", spy_scan)
    job = jobs.LoadSchedules(spark, f"{tmp_path}/job")
    job.start(str(input_dir), files_per_batch=1, availableNow=True).awaitTermination()
    assert job.result().count() == 20
    assert scan_stats == [(n_batches.bit_count(), 1) for n_batches in range(1, 21)]
