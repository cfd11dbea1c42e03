"""Small synthetic tables with learnable patterns for model tests, mixed with edge-case rows."""

import random

from tests.support.odd_tables import (
    LARGE_INT,
    INF,
    NAN,
    build_line_rows,
    timestamp_at,
    add_row_numbers,
    generate_walk_samples,
    write_table,
)

RECORDING_SECONDS = 28
SAMPLE_RATES = {1: 20, 2: 25, 3: 21, 4: 40, 5: 50, -LARGE_INT: 32}
UNANNOTATED_SAMPLE_RATES = {6: 30, 7: 22}


def write_learnable_tables(output_dir):
    for builder in (meter_readings, accel_samples, accel_csv_lines, activity_intervals):
        write_table(
            output_dir / f"{builder.__name__}.parquet", builder.__name__, builder()
        )


def meter_readings():
    rng = random.Random(2)
    rows = [
        (customer_id, product_id, 12 * rank + 15 * product_id + rng.gauss(0, 10))
        for rank, customer_id in enumerate([5, -LARGE_INT, 3, LARGE_INT, 1, 8, 2, 7])
        for product_id in range(1, 6)
        for _ in range(25)
    ]
    rows += [(*row[:2], rng.choice([None, NAN, INF])) for row in rows[::16]]
    rows += [(None, 1, 50.0), (1, None, 50.0), (9, 2, -5.0), (10, 3, None), rows[0]]
    return add_row_numbers(
        (*row, timestamp_at(idx % 50)) for idx, row in enumerate(rows)
    )


def recordings():
    signals = {
        recording_id: list(generate_walk_samples(RECORDING_SECONDS, rate))
        for recording_id, rate in (SAMPLE_RATES | UNANNOTATED_SAMPLE_RATES).items()
    }
    signals[1][30] = (1.5, NAN, 0.0, 9.81)
    signals[2][99] = (None, 0.0, 0.0, INF)
    return signals | {
        8: list(generate_walk_samples(RECORDING_SECONDS, 3)),
        9: list(generate_walk_samples(0.2, 20)),
    }


def accel_samples():
    rows = [
        (recording_id, sample_no, *sample, timestamp_at(sample_no // 50 / 3600))
        for recording_id, samples in recordings().items()
        for sample_no, sample in enumerate(samples)
    ]
    return rows + rows[::9]


def accel_csv_lines():
    return build_line_rows(
        {
            recording_id: [
                "t,x,y,z",
                *(",".join(map(str, sample)) for sample in samples),
                "",
                "cut,",
            ]
            for recording_id, samples in recordings().items()
        }
    )


def activity_intervals():
    rows = [
        (
            recording_id,
            float(start),
            start + 4.0,
            "walking" if start % 8 else "standing",
        )
        for recording_id in [*SAMPLE_RATES, 8, 9]
        for start in range(0, RECORDING_SECONDS, 4)
    ]
    rows += [(7, 0.0, INF, "unknown"), (6, 9.0, 1.0, "walking"), (1, 0.0, 9.0, None)]
    return add_row_numbers(rows)
