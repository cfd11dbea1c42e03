"""Provisional step detection for recordings that are still in progress.

An exact step count requires the whole recording. This job instead smooths the last few seconds and
emits a step once another second of signal has arrived or the device has gone idle. Alerts are never
revised, so samples that arrive after their part of the signal was finalized are only counted.
There is no watermark, so one device's clock cannot affect another device's rows.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tallyforge.operators import lowpass
from tallyforge.operators.columns import keep_finite
from tallyforge.operators.peaks import SummaryRole, Runs, keep_apart
from tallyforge.plans.motion.gait import MAX_STEPS_PER_SECOND
from tallyforge.plans.motion.samples import RECORDING_KEY, magnitudes
from tallyforge.session import configured
from tallyforge.sources.accel_csv import SAMPLE_COLUMNS
from tallyforge.streaming.base import StreamJob

# The look-ahead required to confirm a peak, and the look-back used as context.
CONFIRMATION_SECONDS = 1.0
CONTEXT_SECONDS = 5.0
# New samples can shift a smoothed peak slightly, so consecutive searches overlap by this much.
RECHECK_SECONDS = 0.1
# Minimum peak height above the running mean, in m/s^2. Prevents alerts while standing still.
MIN_RISE = 0.15
# State is keyed by recording and segment so that a backlog is processed in parallel. Each segment
# also receives the nearest samples of the adjacent segments.
SEGMENT_SECONDS = 300
SEGMENT_MARGIN_SECONDS = CONTEXT_SECONDS + CONFIRMATION_SECONDS
# After this idle time, steps in a segment's last second are emitted without confirmation.
IDLE_TIMEOUT_MS = 3_000
# Packets arrive up to two days late. State expires once no more are expected.
STATE_TTL_MS = 3 * 24 * 3_600_000

SIGNAL_COLUMNS = ("sample_no", "time_s", "magnitude")
# A row is either a step or a count of late samples.
OUTPUT_SCHEMA = "recording_id bigint, sample_no bigint, time_s double, peak_height double, late_samples bigint"
STATE_SCHEMA = (
    "sample_no array<bigint>, time_s array<double>, magnitude array<double>, "
    "judged int, last_step_s double, total double, seen bigint, quiet boolean"
)


class SignalState(NamedTuple):
    """A buffer of recent samples, the number finalized (`judged`) and the signal's running sum."""

    sample_no: Sequence[int] = ()
    time_s: Sequence[float] = ()
    magnitude: Sequence[float] = ()
    judged: int = 0
    last_step_s: float = -np.inf
    total: float = 0.0
    seen: int = 0
    quiet: bool = False


class LiveStepAlerts(StreamJob):
    """Appends each provisional step to a table about a second after its samples arrive."""

    source_table = "accel_samples"
    stateful = True
    interval = "2 seconds"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._draining = False

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        first_segment, last_segment = (
            floor((col("time_s") + margin) / SEGMENT_SECONDS)
            for margin in (-SEGMENT_MARGIN_SECONDS, SEGMENT_MARGIN_SECONDS)
        )
        emit_alerts = partial(_emit_step_alerts, self._draining)
        timeout = GroupStateTimeout.ProcessingTimeTimeout
        return (
            magnitudes(keep_finite(stream, SAMPLE_COLUMNS))
            .select(*RECORDING_KEY, *SIGNAL_COLUMNS)
            .withColumn("segment", explode(sequence(first_segment, last_segment)))
            .groupBy(*RECORDING_KEY, "segment")
            .applyInPandasWithState(
                emit_alerts, OUTPUT_SCHEMA, STATE_SCHEMA, "append", timeout
            )
            .writeStream.format("parquet")
            .option("path", f"{self.path}/alerts")
        )

    def drain(self, input_dir: str) -> None:
        """Process available files and flush pending steps, as the job stops before idle timeouts."""
        self._draining = True
        try:
            with configured(
                self.spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}
            ):
                super().drain(input_dir)
        finally:
            self._draining = False

    def result(self) -> DataFrame:
        return self._output().where(col("late_samples") == 0).drop("late_samples")

    def late_samples(self) -> DataFrame:
        """Count the late samples per recording, including redeliveries of old samples."""
        late_counts = self._output().where(col("late_samples") > 0)
        return late_counts.groupBy(*RECORDING_KEY).agg(
            F.sum("late_samples").alias("late_samples")
        )

    def _output(self) -> DataFrame:
        return self.spark.read.schema(OUTPUT_SCHEMA).parquet(f"{self.path}/alerts")


def process_samples(
    buffer: SignalState, incoming: pd.DataFrame, quiet: bool = False
) -> tuple[pd.DataFrame, SignalState]:
    """Add samples to the buffer and return the newly confirmed steps and the updated buffer.

    If the device is idle (`quiet`), steps in the last second are emitted without confirmation. That
    second still accepts new samples, and its steps are not emitted again.
    """
    buffer = _append_samples(buffer, incoming)._replace(quiet=quiet)
    sample_numbers, times, values = buffer[:3]
    steps = np.array([], int)
    smoothed = values
    max_samples = lowpass.pad_length()
    period = np.median(np.diff(times)) if len(times) > lowpass.pad_length() else 0
    if 0 < period * lowpass.CUTOFF_HZ < 0.5:
        smoothed = lowpass.zero_phase_filter(
            values, period * lowpass.CUTOFF_HZ, lowpass.ORDER
        )
        n_finalized = max(
            buffer.judged, len(values) - int(CONFIRMATION_SECONDS / period)
        )
        peaks = _find_new_peaks(buffer, smoothed, period)
        steps = peaks if quiet else peaks[peaks < n_finalized]
        last_step_s = float(times[steps[-1]]) if len(steps) else buffer.last_step_s
        buffer = buffer._replace(judged=n_finalized, last_step_s=last_step_s)
        max_samples = max(
            max_samples, int((CONTEXT_SECONDS + CONFIRMATION_SECONDS) / period)
        )
    confirmed = {
        "sample_no": sample_numbers[steps],
        "time_s": times[steps],
        "peak_height": smoothed[steps],
    }
    return pd.DataFrame(confirmed), _trim_state(buffer, max_samples)


def _is_late(buffer: SignalState, incoming: pd.DataFrame) -> np.ndarray:
    """Return a mask of the incoming samples that fall in the finalized part of the signal."""
    sample_numbers = incoming["sample_no"].to_numpy()
    if not buffer.judged:
        return np.zeros(len(sample_numbers), bool)
    return sample_numbers <= buffer.sample_no[buffer.judged - 1]


def _append_samples(buffer: SignalState, incoming: pd.DataFrame) -> SignalState:
    """Merge incoming samples into the buffer in order, dropping late samples and duplicates."""
    is_on_time = ~_is_late(buffer, incoming)
    combined = {}
    for name in SIGNAL_COLUMNS:
        new_values = incoming[name].to_numpy()[is_on_time]
        combined[name] = np.append(
            np.array(getattr(buffer, name), new_values.dtype), new_values
        )
    _, unique_indices = np.unique(combined["sample_no"], return_index=True)
    new_magnitudes = combined["magnitude"][
        unique_indices[unique_indices >= len(buffer.sample_no)]
    ]
    signal = {name: column[unique_indices] for name, column in combined.items()}
    total = buffer.total + float(new_magnitudes.sum())
    n_seen = buffer.seen + len(new_magnitudes)
    return buffer._replace(**signal, total=total, seen=n_seen)


def _find_new_peaks(
    buffer: SignalState, smoothed: np.ndarray, period: float
) -> np.ndarray:
    min_step_interval = 1 / MAX_STEPS_PER_SECOND
    peaks = Runs.of(smoothed).candidates()
    peaks = peaks[smoothed[peaks] >= buffer.total / buffer.seen + MIN_RISE]
    peaks = peaks[buffer.time_s[peaks] - buffer.last_step_s >= min_step_interval]
    peaks = peaks[
        keep_apart(peaks, smoothed[peaks], min_step_interval / period)
        == SummaryRole.PEAK
    ]
    return peaks[peaks >= buffer.judged - RECHECK_SECONDS / period]


def _trim_state(buffer: SignalState, max_samples: int) -> SignalState:
    """Keep the last `max_samples` samples, as plain lists that the state store can serialize."""
    n_dropped = max(len(buffer.sample_no) - max_samples, 0)
    signal = {
        name: getattr(buffer, name)[n_dropped:].tolist() for name in SIGNAL_COLUMNS
    }
    return buffer._replace(**signal, judged=max(buffer.judged - n_dropped, 0))


def _emit_step_alerts(
    draining: bool, key: tuple, frames: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    recording_id, segment = key
    buffer = SignalState(*state.get) if state.exists else SignalState()
    if state.hasTimedOut and buffer.quiet:
        state.remove()
        return
    if state.hasTimedOut:
        incoming = pd.DataFrame(
            {name: getattr(buffer, name) for name in SIGNAL_COLUMNS}
        )[:0]
    else:
        incoming = pd.concat(frame.drop_duplicates("sample_no") for frame in frames)
    steps, updated_buffer = process_samples(
        buffer, incoming, quiet=draining or state.hasTimedOut
    )
    state.update(tuple(updated_buffer))
    state.setTimeoutDuration(STATE_TTL_MS if updated_buffer.quiet else IDLE_TIMEOUT_MS)

    def filter_to_segment(rows: pd.DataFrame) -> pd.DataFrame:
        return rows[np.floor(rows["time_s"] / SEGMENT_SECONDS) == segment]

    yield filter_to_segment(steps).assign(recording_id=recording_id, late_samples=0)
    late_rows = filter_to_segment(
        incoming[
            _is_late(buffer, incoming) & ~incoming["sample_no"].isin(buffer.sample_no)
        ]
    )
    if n_late := late_rows["sample_no"].nunique():
        first_late_row = late_rows.nsmallest(1, "sample_no")[
            [*RECORDING_KEY, "sample_no", "time_s"]
        ]
        yield first_late_row.assign(peak_height=np.nan, late_samples=n_late)
