"""A zero-phase Butterworth low-pass filter for series of any length.

The filter is recursive (IIR), but its impulse response decays below double precision within a few
seconds. Chunks that overlap by this settling time give the same result as the whole series.
When the sampling rate is so high that the overlap exceeds a chunk, the filter state is propagated
instead: the filter is linear, so each chunk can express its output states in terms of its inputs.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, lit, sin, try_divide, when, zeroifnull

from tallyforge.operators.series import Chunk, StatePropagator, SeriesSpec, map_chunks

# Defaults for gait signals: pass the step frequency and attenuate tremor and impact noise.
CUTOFF_HZ = 2.0
ORDER = 4

DECAY_TOLERANCE = 1e-15
MAX_OVERLAP = 2**40


def pad_length(order: int = ORDER) -> int:
    """Return the number of padding samples per end. Series no longer than this are not filtered."""
    return 3 * (order + 1)


def can_filter(cutoff: float = CUTOFF_HZ, order: int = ORDER) -> Column:
    """Return whether a series has enough `samples` and a high enough rate `fs` to be filtered."""
    return (col("samples") > pad_length(order)) & (zeroifnull("fs") > 2 * cutoff)


def lowpass_filter(
    df: DataFrame,
    series: SeriesSpec,
    value: str,
    cutoff: float = CUTOFF_HZ,
    order: int = ORDER,
    subset: Column | None = None,
) -> DataFrame:
    """Return the distinct rows with a `filtered` column, indexed as described in `map_chunks`.

    Samples are assumed to be evenly spaced at the rate `fs`. A series too short to filter is passed
    through. The result is null if the sampling rate is unknown or at most twice the cutoff.
    """

    def add_filtered(chunk: Chunk) -> pa.Table:
        rows = chunk.rows[chunk.owned]
        filtered = smooth_chunk(chunk, value, [cutoff], order)[cutoff]
        column = (
            pa.nulls(len(rows), pa.float64())
            if filtered is None
            else pa.array(filtered)
        )
        return rows.append_column("filtered", column)

    overlap = settling_rows(cutoff, order)
    propagator = build_state_propagator(value, [cutoff], order)
    return map_chunks(
        df,
        series,
        overlap,
        add_filtered,
        "filtered double",
        subset=subset,
        relay=propagator,
    ).drop("_chunk")


def settling_rows(cutoff: float, order: int) -> Column:
    """Return the chunk overlap, in rows, needed for the slowest pole to decay at the rate `fs`."""
    fs = when(col("fs") > 2 * cutoff, col("fs"))
    decay_per_row = sin(2 * math.pi * cutoff / fs) * math.sin(math.pi / (2 * order))
    num_rows = zeroifnull(try_divide(lit(-math.log(DECAY_TOLERANCE)), decay_per_row))
    return least(num_rows, lit(MAX_OVERLAP)).cast("long") + pad_length(order) + 1


def smooth_chunk(
    chunk: Chunk, value: str, cutoffs: Sequence[float], order: int
) -> dict[float, np.ndarray | None]:
    """Filter `value` for a chunk's owned rows per cutoff; None if `fs` is unknown or too low."""
    values = chunk.rows[value].to_numpy()
    fs = chunk.rows["fs"][0].as_py()

    def filter_at_cutoff(cutoff_idx: int, cutoff: float) -> np.ndarray | None:
        if len(values) <= pad_length(order):
            return values[chunk.owned]
        if fs is None or fs <= 2 * cutoff:
            return None
        if chunk.relayed is None:
            return zero_phase_filter(values, cutoff / fs, order)[chunk.owned]
        states = chunk.relayed.reshape(len(cutoffs), -1)[cutoff_idx]
        return _filter_forward_backward(
            values, chunk.owned, cutoff / fs, order, states
        )[0]

    return {
        float(cutoff): filter_at_cutoff(i, cutoff) for i, cutoff in enumerate(cutoffs)
    }


def build_state_propagator(
    value: str, cutoffs: Sequence[float], order: int
) -> StatePropagator:
    """Build a propagator that computes each chunk's initial forward and backward filter states."""
    size = _state_size(order)
    forward = slice(0, size // 2)
    backward = slice(size // 2, size)

    def compute_responses(chunk: Chunk) -> np.ndarray:
        """Return the chunk's final states for its values alone, then for each unit initial state."""
        values = chunk.rows[value].to_numpy()
        fs = chunk.rows["fs"][0].as_py()
        inputs = [
            (values, np.zeros(size)),
            *((0 * values, unit) for unit in np.eye(size)),
        ]
        responses = [
            _filter_forward_backward(
                signal, chunk.owned, min(cutoff / fs, 0.5), order, states
            )[1]
            for cutoff in cutoffs
            for signal, states in inputs
        ]
        return np.ravel(responses)

    def propagate_states(summaries: np.ndarray) -> np.ndarray:
        responses = summaries.reshape(len(summaries), len(cutoffs), 1 + size, size)
        states = np.zeros((len(summaries), len(cutoffs), size))

        def compute_final_states(chunk_idx: int) -> np.ndarray:
            propagated = np.einsum(
                "ci,cio->co", states[chunk_idx], responses[chunk_idx, :, 1:]
            )
            return responses[chunk_idx, :, 0] + propagated

        for chunk_idx in range(len(states) - 1):
            states[chunk_idx + 1, :, forward] = compute_final_states(chunk_idx)[
                :, forward
            ]
        for chunk_idx in range(len(states) - 1, 0, -1):
            states[chunk_idx - 1, :, backward] = compute_final_states(chunk_idx)[
                :, backward
            ]
        return states.reshape(len(states), -1)

    return StatePropagator(pad_length(order) + 1, compute_responses, propagate_states)


def zero_phase_filter(
    values: np.ndarray, cycles_per_sample: float, order: int
) -> np.ndarray:
    """Apply the filter forward and then backward, padding both ends by odd reflection."""
    zero_states = np.zeros(_state_size(order))
    return _filter_forward_backward(
        values, slice(0, len(values)), cycles_per_sample, order, zero_states
    )[0]


def _filter_forward_backward(
    values: np.ndarray,
    owned: slice,
    cycles_per_sample: float,
    order: int,
    states: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Filter `values[owned]` from the initial `states`; return the output and the final states.

    Adjacent chunks exchange states at the first sample of the later chunk.
    """
    left_pad = pad_length(order) if owned.start == 0 else 0
    right_pad = pad_length(order) if owned.stop == len(values) else 0
    padded = np.pad(values, (left_pad, right_pad), mode="reflect", reflect_type="odd")
    segment = padded[owned.start : left_pad + owned.stop + max(right_pad, 1)]
    sections = _design_sections(cycles_per_sample, order)
    initial_states = np.ascontiguousarray(states).view(complex).reshape(2, -1)
    forward_output, forward_states = _filter_one_pass(
        segment, sections, initial_states[0]
    )
    backward_output, backward_states = _filter_one_pass(
        forward_output[::-1], sections, initial_states[1]
    )
    filtered = backward_output[::-1][left_pad : left_pad + owned.stop - owned.start]
    return filtered, np.array([*forward_states, *backward_states]).view(float)


def _state_size(order: int) -> int:
    """Return the state length in floats: two passes, each with one complex number per section."""
    return 4 * ((order + 1) // 2)


def _design_sections(
    cycles_per_sample: float, order: int
) -> list[tuple[complex, complex]]:
    """Design the filter's (gain, pole) sections using the prewarped bilinear transform.

    The transfer function is 1 plus a sum of terms gain * (1 - 1/z) / (1 - pole/z). One term of
    each conjugate pair is kept, with twice the gain, so its real part equals the sum of the pair.
    """
    warp = math.tan(math.pi * cycles_per_sample)
    analog_poles = np.exp(
        1j * math.pi * (2 * np.arange(order) + order + 1) / (2 * order)
    )
    sections = []
    for k, pole in enumerate(analog_poles[: (order + 1) // 2]):
        residue = (1 if 2 * k + 1 == order else 2) / np.prod(
            pole - np.delete(analog_poles, k)
        )
        sections.append(
            (residue / pole / (1 - warp * pole), (1 + warp * pole) / (1 - warp * pole))
        )
    return sections


def _filter_one_pass(
    values: np.ndarray,
    sections: list[tuple[complex, complex]],
    initial_states: np.ndarray,
) -> tuple[np.ndarray, list[complex]]:
    """Run one filter pass and return the output and the states at the last sample.

    `initial_states` apply at the first sample, with 0 meaning steady state. Each section uses
    recursive doubling: one vectorized step adds the previous sample, the next the two before it,
    the next four more, until their weight is negligible.
    """
    deltas = np.diff(values)
    correction = np.zeros(len(values))
    final_states = []
    for (gain, pole), initial_state in zip(sections, initial_states):
        state = np.append(initial_state, gain * deltas)
        stride = 1
        weight = pole
        while stride < len(state) and abs(weight) > DECAY_TOLERANCE:
            state[stride:] += weight * state[:-stride]
            stride, weight = 2 * stride, weight * weight
        correction += state.real
        final_states.append(state[-1])
    return values + correction, final_states
