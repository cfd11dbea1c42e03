"""Tests that provisional step alerts have low latency and agree with batch step detection."""

from collections import defaultdict
from statistics import fmean
from time import monotonic, sleep

import numpy as np
import pandas as pd
import pytest

from tallyforge.streaming import queries
from tallyforge.streaming.live_steps import LiveStepAlerts, SignalState, process_samples
from tests.support.brute_force import uploaded_recordings
from tests.support.frames import assert_rows
from tests.support.odd_tables import timestamp_at, write_table


def alerts_by_packet(swing):
    """Yield (step time, alert latency) for a 30 s, 50 Hz signal with amplitude `swing`.

    Samples arrive in 0.5 s packets, each delivered twice, with adjacent pairs swapped.
    """
    times = np.arange(1500) / 50
    noise = np.random.default_rng(0).normal(0, 0.05, len(times))
    magnitude = 9.81 + swing * np.sin(2 * np.pi * 1.25 * times) + noise
    signal = pd.DataFrame(
        {"sample_no": range(1500), "time_s": times, "magnitude": magnitude}
    )
    state = SignalState()
    for start in np.arange(0, 1500, 25).reshape(-1, 2)[:, ::-1].repeat(2):
        packet = signal[start : start + 25][::-1]
        steps, state = process_samples(state, packet)
        assert len(state.magnitude) <= 301
        yield from ((time, packet["time_s"].max() - time) for time in steps["time_s"])
    assert state.seen == len(signal)


def test_each_step_is_emitted_once_within_two_seconds():
    times, latencies = zip(*alerts_by_packet(swing=2))
    assert times == pytest.approx(np.arange(0.2, 28.9, 0.8), abs=0.05)
    assert max(latencies) < 2


def test_standing_still_emits_no_alerts():
    assert not list(alerts_by_packet(swing=0))


def write_walk_packets(
    input_dir, recording_id, time_range=(0, 20), jump=1, sent=timestamp_at(0), start=0
):
    """Write a segment of a synthetic 25-step walk whose last step is 0.3 s before the end."""
    indices = np.arange(*np.multiply(time_range, 50))
    magnitudes = 9.81 + 2 * np.cos(2 * np.pi * 1.25 * (indices / 50 - 0.5))
    rows = [
        (recording_id, idx * jump, start + idx / 50, 0.0, 0.0, magnitude, sent)
        for idx, magnitude in zip(indices.tolist(), magnitudes.tolist())
    ]
    input_dir.mkdir(exist_ok=True)
    write_table(
        input_dir / f"{recording_id}-{time_range[0]}.parquet", "accel_samples", rows
    )


def test_handles_clock_skew_sequence_gaps_and_restarts_and_counts_late_samples(
    spark, tmp_path
):
    input_dir = tmp_path / "inbox"
    job = LiveStepAlerts(spark, f"{tmp_path}/job")
    write_walk_packets(input_dir, 1, sent=timestamp_at(100_000))
    write_walk_packets(input_dir, 2, (0, 10), jump=1000)
    write_walk_packets(input_dir, 3, (4, 20))
    job.drain(str(input_dir))
    write_walk_packets(input_dir, 2, (10, 20), jump=1000)
    write_walk_packets(input_dir, 3, (0, 4))
    write_walk_packets(input_dir, 4, start=290)
    job.drain(str(input_dir))
    assert_rows(
        job.result().groupBy("recording_id").count(),
        [(1, 25), (2, 25), (3, 20), (4, 25)],
    )
    assert_rows(job.late_samples(), [(3, 200)])


def test_running_stream_emits_last_step_when_device_is_idle(spark, tmp_path):
    write_walk_packets(tmp_path / "inbox", 1)
    job = LiveStepAlerts(spark, f"{tmp_path}/job")
    query = job.start(f"{tmp_path}/inbox")
    deadline = monotonic() + 60
    try:
        while job.result().count() < 25 and monotonic() < deadline:
            sleep(0.5)
    finally:
        query.stop()
    assert job.result().count() == 25


def test_alerts_match_batch_steps_with_high_recall_and_precision(spark, model_dir):
    alerts = defaultdict(list)
    for alert in queries.stream_live_step_alerts(spark, model_dir).collect():
        alerts[alert.recording_id].append(alert.time_s)
    recall_hits, precision_hits = [], []
    for recording_id, recording in uploaded_recordings(model_dir).items():
        steps = recording.steps()
        walking_times = [
            step["time_s"] for step in steps if step["activity"] == "walking"
        ]
        recall_hits += [
            any(abs(time - alert) < 0.1 for alert in alerts[recording_id])
            for time in walking_times
        ]
        if steps:
            precision_hits += [
                any(abs(s["time_s"] - a) < 0.1 for s in steps)
                for a in alerts[recording_id]
            ]
    assert fmean(recall_hits) > 0.9
    assert fmean(precision_hits) > 0.9
