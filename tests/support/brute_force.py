"""Naive reference implementations of the signal processing, run per recording and per sample."""

import itertools
import math
import statistics
from collections import Counter, defaultdict
from functools import cache

from tallyforge.plans.motion.sql import ACCEL_CSV_INGEST
from tests.support.frames import run_sql, read_table_rows

MEASUREMENT_COLUMNS = ("time_s", "acc_x", "acc_y", "acc_z")
SIGNAL_COLUMNS = ("acc_x", "acc_y", "acc_z", "magnitude", "filtered")


def iir_filter(values, b, a):
    """Apply a unity-gain IIR filter, initialized to steady state at the first value."""
    inputs, outputs = [values[0]] * len(b), [values[0]] * (len(a) - 1)
    for value in values:
        inputs = [value, *inputs[:-1]]
        result = sum(p * x for p, x in zip(b, inputs)) - sum(
            q * y for q, y in zip(a[1:], outputs)
        )
        outputs = [result, *outputs[:-1]]
        yield result


def forward_backward_filter(values, sections, pad_length=15):
    left_pad = [2 * values[0] - value for value in values[pad_length:0:-1]]
    right_pad = [2 * values[-1] - value for value in values[-2 : -pad_length - 2 : -1]]
    signal = left_pad + list(values) + right_pad
    for _ in range(2):
        for b, a in sections:
            signal = list(iir_filter(signal, b, a))
        signal.reverse()
    return signal[pad_length:-pad_length]


def lowpass(values, fs, cutoff=2):
    """Apply a fourth-order Butterworth low-pass filter as two cascaded biquads."""
    if len(values) <= 15:
        return list(values)
    if fs is None or fs <= 2 * cutoff:
        return [None] * len(values)
    k = math.tan(math.pi * cutoff / fs)
    sections = []
    for damping in (2 * math.sin(math.pi / 8), 2 * math.sin(3 * math.pi / 8)):
        scale = 1 + damping * k + k * k
        b = [weight * k * k / scale for weight in (1, 2, 1)]
        sections.append(
            (b, [1, 2 * (k * k - 1) / scale, (1 - damping * k + k * k) / scale])
        )
    deltas = [value - values[0] for value in values]
    return [values[0] + delta for delta in forward_backward_filter(deltas, sections)]


def find_peaks(values, distance, height=None):
    height = statistics.fmean(values) if height is None else height
    candidates, start = [], 0
    for level, run in itertools.groupby(values):
        end = start + len(list(run))
        if start > 0 and end < len(values) and values[start - 1] < level > values[end]:
            candidates.append((start + end - 1) // 2)
        start = end
    peaks = []
    for idx in sorted(candidates, key=lambda idx: (values[idx], idx), reverse=True):
        if values[idx] >= height and all(abs(idx - peak) >= distance for peak in peaks):
            peaks.append(idx)
    return sorted(peaks)


class Recording:
    """The valid samples of one recording, in order."""

    def __init__(self, samples):
        self.samples = samples
        dt = samples[1]["time_s"] - samples[0]["time_s"] if len(samples) > 1 else 0
        self.fs = 1 / dt if dt > 0 else None
        self.magnitudes = [
            math.hypot(s["acc_x"], s["acc_y"], s["acc_z"]) for s in samples
        ]
        filtered = lowpass(self.magnitudes, self.fs)
        for idx, sample in enumerate(samples):
            sample.update(
                idx=idx, magnitude=self.magnitudes[idx], filtered=filtered[idx]
            )

    def steps(self, cutoff=2):
        filtered = lowpass(self.magnitudes, self.fs, cutoff)
        if self.fs is None or filtered[0] is None:
            return []
        peaks = find_peaks(filtered, math.ceil(self.fs / 3))
        return [{**self.samples[idx], "peak_height": filtered[idx]} for idx in peaks]

    def windows(self, samples):
        size = int(self.fs or 0)
        starts = range(0, len(samples) - size, size // 2) if size >= 2 else []
        return [samples[start : start + size] for start in starts]

    def labelled(self):
        return [sample for sample in self.samples if sample["activity"] != "unknown"]


def compute_gait_metrics(steps):
    """Return step count, duration, cadence (Hz, per minute), mean peak height, two step lengths."""
    if not steps:
        return 0, None, None, None, None, None, None
    duration = steps[-1]["time_s"] - steps[0]["time_s"]
    mean_height = statistics.fmean(step["peak_height"] for step in steps)
    if duration <= 0:
        return len(steps), duration, None, None, mean_height, None, None
    cadence_hz = (len(steps) - 1) / duration
    return (
        len(steps),
        duration,
        cadence_hz,
        60 * cadence_hz,
        mean_height,
        0.35 * mean_height**0.5,
        0.55 * mean_height**0.25,
    )


def majority_label(window):
    label_counts = Counter(sample["activity"] for sample in window)
    return min(label_counts, key=lambda label: (-label_counts[label], label))


def window_statistics(window):
    for column in SIGNAL_COLUMNS:
        values = [sample[column] for sample in window]
        if None in values:
            yield from [None] * 5
        else:
            mean = statistics.fmean(values)
            variance = math.fsum((value - mean) ** 2 for value in values) / (
                len(values) - 1
            )
            yield from (mean, math.sqrt(variance), min(values), max(values), variance)


def labelled_windows(recordings):
    """Return windows of labelled samples, keyed by recording ID and window number."""
    return {
        (recording_id, window_no): window
        for recording_id, recording in recordings.items()
        for window_no, window in enumerate(recording.windows(recording.labelled()))
    }


def has_bounds(interval):
    bounds = interval["start_s"], interval["end_s"]
    return all(bound is not None and not math.isnan(bound) for bound in bounds)


def covers(interval, time):
    return has_bounds(interval) and interval["start_s"] <= time < interval["end_s"]


@cache
def uploaded_recordings(data_dir):
    rows = read_table_rows(data_dir, "accel_samples")
    valid_rows = [
        r
        for r in rows
        if all(r[c] is not None and math.isfinite(r[c]) for c in MEASUREMENT_COLUMNS)
    ]
    return _build_recordings(data_dir, rows, valid_rows, "sample_no")


@cache
def exported_recordings(data_dir):
    columns, rows = run_sql(data_dir, ACCEL_CSV_INGEST)
    valid_rows = [dict(zip(columns, row)) for row in rows]
    return _build_recordings(
        data_dir, read_table_rows(data_dir, "accel_csv_lines"), valid_rows, "line_no"
    )


def _build_recordings(data_dir, raw_rows, valid_rows, sequence_col):
    annotations = defaultdict(list)
    for interval in read_table_rows(data_dir, "activity_intervals"):
        if interval["activity"] is not None:
            annotations[interval["recording_id"]].append(interval)
    samples = {row["recording_id"]: {} for row in raw_rows}
    for row in valid_rows:
        matching_intervals = [
            i for i in annotations[row["recording_id"]] if covers(i, row["time_s"])
        ]
        latest = max(
            matching_intervals,
            key=lambda i: i["interval_id"],
            default={"activity": "unknown"},
        )
        samples[row["recording_id"]][row[sequence_col]] = {
            **row,
            "activity": latest["activity"],
        }
    return {
        recording_id: Recording([by_sequence[n] for n in sorted(by_sequence)])
        for recording_id, by_sequence in samples.items()
    }
