"""Small edge-case tables for tests. All values, names and comment text are synthetic."""

import datetime
import json
import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

from tallyforge.sources.tables import SCHEMAS

NAN, INF = math.nan, math.inf
LARGE_INT = 2**62
HEADER = "column_0,column_1,column_2,column_3,column_4"
BOM = "\N{BYTE ORDER MARK}"

ORDER_SCHEMAS = {
    "orders": "o_orderkey bigint, o_custkey bigint, o_totalprice double",
    "lineitem": "l_orderkey bigint, l_quantity double",
    "customer": (
        "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string"
    ),
    "nation": "n_nationkey int, n_name string, n_regionkey int",
}
ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
    "array<double>": pa.list_(pa.float64()),
}


def write_table(path, table_name, rows):
    """Write row tuples to a single Parquet file using the schema for `table_name`."""
    fields = [
        field.split() for field in {**SCHEMAS, **ORDER_SCHEMAS}[table_name].split(", ")
    ]
    schema = pa.schema(
        [(column, ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_edge_case_tables(output_dir):
    for table_name, builder in TABLE_BUILDERS.items():
        rows = list(builder())
        random.Random(table_name).shuffle(rows)
        write_table(output_dir / f"{table_name}.parquet", table_name, rows)


def timestamp_at(hours):
    return datetime.datetime(2024, 1, 30) + datetime.timedelta(hours=hours)


def add_row_numbers(rows, first=1):
    return [(row_number, *row) for row_number, row in enumerate(rows, first)]


def build_line_rows(files, first=1):
    rows = [
        (file, *line)
        for file, lines in files.items()
        for line in enumerate(lines, first)
    ]
    return rows + rows[::3]


def item_lists():
    lists = [
        None,
        [],
        [None],
        [7],
        [1, 2, 1],
        [1, 2, 1],
        [3, None, -LARGE_INT, None],
        [4, 3, 2, 1],
    ]
    lists += [
        [5] * 7,
        [0] * 9,
        list(range(26)),
        list(range(27)),
        [1] * 33,
        [1, None] * 17,
    ]
    return add_row_numbers([(elements,) for elements in lists], first=LARGE_INT)


def bulk_csv_lines():
    nines = "9" * 18
    valid = [
        "1,2,3,4,5",
        "1,2,3,4,5",
        ",,,,",
        "007,-0,-12,,42",
        ",".join([nines] * 5),
    ] * 3
    invalid = [
        "",
        " ",
        HEADER,
        "1,2,3,4",
        "1,2,3,4,5,",
        "1;2;3;4;5",
        "+1,2,3,4,5",
        "1, 2,3,4,5",
    ]
    invalid += [
        f"1,2,9{nines},4,5",
        '1,2,3,"4",5',
        "1,2,3,4,-",
        "1,2,3,4,5\r",
        "1,2,3,4,5\n",
    ]
    invalid += [
        f"{BOM}1,2,3,4,5",
        "1,2,٣,4,5",
        "1,2.0,3,4,x",
        "x" * 5000,
        "1,2,3,4,5\n6,7,8,9,0",
    ]
    return build_line_rows(
        {
            -1: [HEADER, *valid, *invalid],
            2: [HEADER],
            LARGE_INT: [*valid, HEADER],
            4: invalid,
        }
    )


def int_records():
    rows = [
        (42, 101, 42, None, -LARGE_INT),
        (42, 1, 7, None, LARGE_INT),
        (5_000_000, None, 42, None, 0),
    ]
    return rows * 2 + [(None,) * 5, (3, 1, 5_000_000, None, 0)]


def lookup_requests():
    columns = ["column_0", "column_3", "column_4", "COLUMN_0", "column_0 ", "", None]
    return add_row_numbers(
        (column, value) for column in columns for value in (42, 42, -LARGE_INT, 9, None)
    )


def meter_readings():
    amounts = [10.0, 10.0, -3.5, 1e6, None, NAN, INF, -INF]
    rows = [
        (c, p, amount)
        for c in (1, LARGE_INT, None)
        for p in (1, 2, None)
        for amount in amounts
    ]
    rows += [
        (2, 3, 55.5),
        (3, 1, NAN),
        (4, None, 1.0),
        (1, 9, None),
        (5, 2, 7.0),
        (5, 1, 8.0),
    ]
    return add_row_numbers(
        (*row, timestamp_at(13 * (index % 4))) for index, row in enumerate(rows)
    )


def hourly_load():
    rng = random.Random(1)
    prices = [-0.04, -0.0, 0.0, 0.1, 0.1, 0.3, None, NAN, INF]
    loads = [0.0, -5.0, 3.0, 40.0, 250.0]
    rows = [
        (1, timestamp_at(h), rng.uniform(0, 60), rng.choice(prices), timestamp_at(-24))
        for h in range(72)
    ]
    rows += [
        (2, timestamp_at(h), rng.choice(loads), 0.15, timestamp_at(-24))
        for h in range(13, 60)
    ]
    rows += [(3, timestamp_at(h), 0.0, None, timestamp_at(-24)) for h in range(24)]
    rows += [
        (
            LARGE_INT,
            timestamp_at(h),
            rng.choice(loads),
            rng.choice(prices),
            timestamp_at(0),
        )
        for h in range(0, 90, 5)
    ]
    rows += [
        (1, timestamp_at(5), 99.0, 0.2, timestamp_at(-2)),
        (1, timestamp_at(5), 98.0, 0.2, timestamp_at(-2)),
    ]
    rows += [
        (1, timestamp_at(5), 1.0, 0.2, timestamp_at(-30)),
        (1, timestamp_at(6), NAN, 0.2, timestamp_at(0)),
    ]
    rows += [
        (2, timestamp_at(0), None, 0.1, timestamp_at(0)),
        (5, timestamp_at(1), INF, 0.1, timestamp_at(0)),
    ]
    rows += [
        (1, timestamp_at(7.5), 9.0, 0.9, timestamp_at(0)),
        (6, timestamp_at(18), 4.0, NAN, timestamp_at(0)),
    ]
    return add_row_numbers(rows)


def shift_plans():
    def make_shift_plan(amount, source_hour=5, target_hour=2):
        return [
            amount * ((hour == target_hour) - (hour == source_hour))
            for hour in range(24)
        ]

    plans = [
        None,
        [],
        [0.0] * 23,
        [0.0] * 25,
        [None] + [0.0] * 23,
        [NAN] * 24,
        [INF] + [0.0] * 23,
    ]
    plans += [
        make_shift_plan(19.9999999),
        make_shift_plan(20.0),
        make_shift_plan(20.0),
        make_shift_plan(20.5),
        make_shift_plan(-500.0),
    ]
    plans += [[1.0] * 24, [0.0] * 24, [1e-8] * 24]
    site_days = [
        (1, timestamp_at(0)),
        (2, timestamp_at(0)),
        (2, timestamp_at(24)),
        (3, timestamp_at(0)),
        (404, timestamp_at(0)),
    ]
    return add_row_numbers(
        (site, day.date(), shifts) for site, day in site_days for shifts in plans
    )


def make_comment_thread(
    comment_id, text, author="ann", published_at="2024-01-09T17:05:00Z"
):
    comment = {
        "textDisplay": text,
        "authorDisplayName": author,
        "publishedAt": published_at,
    }
    return {"id": comment_id, "snippet": {"topLevelComment": {"snippet": comment}}}


def page(*items, next_token=None, **json_kwargs):
    return json.dumps({"nextPageToken": next_token, "items": items}, **json_kwargs)


def comment_pages():
    texts = [
        "<b>Good</b> song!!! 10/10",
        "not very good",
        "isn't good, BAD",
        "ДУЖЕ Гарно",
        "123 👍",
    ]
    texts += ["httpd is\N{NO-BREAK SPACE}good http", "a <\n> very very good"]
    texts += [None, "", "\x1c ' \x85", "odd"]
    texts += [
        "pretty pretty good",
        "extremely awful",
        "good bad meh",
        'good,\r\n"bad"\rgood',
    ]
    texts += [
        "never, ever good",
        "no weird good",
        "good " * 3000,
        "café ёж good",
        "not meh",
    ]
    dates = [
        "2024-02-30T10:00:00Z",
        "2024-02-29T23:59:59Z",
        "2024-01-09T24:00:00Z",
        None,
        "",
    ]
    dates += ["2024-1-9T17:05:00Z", "2024-01-09T17:05:00Z\n", "2024-01-09 17:05:00"]
    authors = ["Ann", "ann ", "", None]
    malformed_items = [
        None,
        5,
        "text",
        [],
        {},
        {"id": "bare"},
        {"id": "odd", "snippet": "flat"},
    ]
    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"items": [',
        '{"items": []} and more',
        "null",
        "[]",
        "{}",
    ]
    invalid_bodies += [
        '{"items": {}}',
        '{"error": {}}',
        '{"error": "no"}',
        "{'items': []}",
    ]
    invalid_bodies += [
        '[{"items": []}]',
        '{"items": []}, {"items": []}',
        '{"nextPageToken": "b"}',
    ]
    invalid_bodies += ['{"items":[{"id":"a"}]},{"endOfBody":true}] junk']
    rows = [
        (
            "v",
            None,
            page(
                *(make_comment_thread(f"t{n}", text) for n, text in enumerate(texts)),
                next_token="a",
            ),
        ),
        ("v", "a", '{"error": {"code": 503}}'),
        (
            "v",
            "a",
            page(
                make_comment_thread("t0", "awful"),
                make_comment_thread("t1", "42"),
                next_token="b",
                indent=2,
            ),
        ),
        (
            "v",
            "b",
            page(
                *malformed_items,
                make_comment_thread(None, "good"),
                next_token="a",
                ensure_ascii=False,
            ),
        ),
        (
            "v",
            None,
            page(
                make_comment_thread("t2", "bad"),
                make_comment_thread("t2", "good", "bob"),
                next_token="b",
            ),
        ),
        ("v", "stranded", page(make_comment_thread("t3", "good"), next_token="lost")),
        ("v", "loop", page(next_token="loop")),
        (
            "V",
            None,
            page(
                *(
                    make_comment_thread(f"d{n}", "good", "ann", d)
                    for n, d in enumerate(dates)
                )
            ),
        ),
        (
            "a/b=ґ %",
            None,
            page(*(make_comment_thread(a, "bad", a) for a in authors), next_token=""),
        ),
        ("a/b=ґ %", "", '{"error": {}, "x": 1, "x": 2, "items": [{"id": "twice"}]}'),
        ("a/b=ґ %", "x", '{"a":1,"a":2,"items":[1,{"id":"a"}]}'),
        ("empty", None, page(next_token="first")),
    ]
    rows += [("broken", None, body) for body in invalid_bodies]
    for page_index in range(21):
        items = [
            make_comment_thread(
                f"{page_index}-{n}", ["good", "bad", "so"][n % 3], f"u{n}"
            )
            for n in range(99)
        ]
        token = str(page_index) if page_index else None
        rows.append(("busy", token, page(*items, next_token=str(page_index + 1))))
    return add_row_numbers(
        (video_id, token, timestamp_at(-n % 5), body)
        for n, (video_id, token, body) in enumerate(rows)
    )


def sentiment_lexicon():
    polarities = {
        "good": 0.6,
        "bad": -0.6,
        "awful": -1.0,
        "meh": 0.0,
        "гарно": 0.7,
        "unused": 0.1,
    }
    modifiers = {"very": 1.5, "extremely": 2.0, "дуже": 1.7}
    rows = [(word, polarity, None) for word, polarity in polarities.items()]
    rows += [(word, None, intensity) for word, intensity in modifiers.items()]
    return rows + [("pretty", 0.25, 2.0), ("odd", NAN, None), ("weird", INF, NAN)]


def generate_walk_samples(duration_s, sample_rate, start=0.0):
    """Yield accelerometer samples that alternate standing and walking every four seconds."""
    rng = random.Random(sample_rate)
    for index in range(round(duration_s * sample_rate)):
        time_s = round(start + index / sample_rate, 6)
        gait_signal = (
            2.5 * math.sin(2 * math.pi * 1.7 * time_s) if time_s % 8 >= 4 else 0
        )
        noise = [round(rng.gauss(0, 0.05), 3) for _ in range(3)]
        yield time_s, noise[0], noise[1], round(9.81 + gait_signal + noise[2], 3)


def accel_csv_lines():
    cells = [
        "1e3",
        ".5",
        "5.",
        "+1",
        " 2 ",
        "-0",
        "1d",
        "0x1p3",
        "inf",
        "1e999",
        "NA",
        "NaN",
        "",
    ]
    cells += [".", "\t1", "1 2", "٣", "1\r", "9" * 400]
    malformed_lines = ["1,2,3", "1,2,3,4,5,6", "1,5;1;1;1;ok"]
    files = {
        101: [
            f"{BOM} t ,x,x,z",
            *(",".join(map(str, row)) for row in generate_walk_samples(24, 25)),
            "",
            "t,x,x,z",
        ],
        102: [
            "a,b;c;d;e;f",
            *(
                ";".join(map(str, row)) + "; ok"
                for row in generate_walk_samples(16, 20)
            ),
        ],
        103: [
            "t,x,y,z,note",
            *(f"{n},{cell},0,1,ok" for n, cell in enumerate(cells)),
            *malformed_lines,
        ],
        104: [
            "t;x;y;z;note",
            *(f"{n};1;2;3;{cell}" for n, cell in enumerate(cells)),
            *malformed_lines,
        ],
        105: ["t,x,y", "0,1,2", "1,1,2,3"],
        106: ["0,1,2,3"],
        107: ["", "0,1,2,3"],
        108: ["t,x,y,z, °C ,,°C", "0,1,2,3, 24.5 ,auto,inf", "1,1,2,3,1,,1"],
    }
    return build_line_rows(files, first=5)


def accel_samples():
    def make_z_axis_samples(values, sample_rate):
        return [
            (index / sample_rate, 0.0, 0.0, float(value))
            for index, value in enumerate(values)
        ]

    samples_with_nans = [
        (t, NAN if n % 50 == 1 else x, y, z)
        for n, (t, x, y, z) in enumerate(generate_walk_samples(20, 25))
    ]
    recordings = {
        1: generate_walk_samples(100, 20),
        2: generate_walk_samples(9, 100, start=0.03),
        3: samples_with_nans,
        4: generate_walk_samples(30, 3),
        5: make_z_axis_samples([0, 1, 0, 2, 2, 2, 2, 0, 3, 0, 3, 0, 1], 9),
        6: make_z_axis_samples([9, 11] * 8, 50),
        7: make_z_axis_samples([9.81] * 200, 50),
        8: [(1.0, 0.0, 0.0, 9.0), *generate_walk_samples(2, 20)],
        9: [(0.0, 0.0, 0.0, 9.0), *generate_walk_samples(2, 20)],
        10: [(None, 1.0, 1.0, 1.0), (0.0, INF, 1.0, 1.0)],
        11: [(0.0, 3.0, 4.0, 12.0)],
        -LARGE_INT: generate_walk_samples(16, 11, start=-8),
    }
    rows = [
        (
            recording_id,
            (n - 4) * (1000 if recording_id == 3 else 1),
            *sample,
            timestamp_at(n // 40 / 100),
        )
        for recording_id, samples in recordings.items()
        for n, sample in enumerate(samples)
    ]
    return rows + rows[::7]


def activity_intervals():
    rows = [
        (
            recording_id,
            float(start),
            start + 4.0,
            "walking" if start % 8 else "standing",
        )
        for recording_id in (1, 2, 4, 101, 102)
        for start in range(0, 24, 4)
    ]
    rows = [(1, 20.0, INF, "walking"), (1, -INF, 1e300, "standing"), *rows, rows[1]]
    rows += [
        (1, 28.0, 97.0, "walking"),
        (1, 2.0, 2.6, "unknown"),
        (1, 64.0, 66.0, "Walking "),
    ]
    rows += [(1, 9.0, 9.0, "walking"), (1, 9.0, 3.0, "walking"), (1, 0.0, 50.0, None)]
    rows += [
        (1, None, 5.0, "walking"),
        (1, 0.0, NAN, "walking"),
        (1, NAN, 5.0, "walking"),
    ]
    rows += [
        (7, 0.0, 9.0, "standing"),
        (8, 0.0, 9.0, "walking"),
        (10, 0.0, 9.0, "walking"),
    ]
    return add_row_numbers(
        rows + [(404, 0.0, 9.0, "walking"), (-LARGE_INT, -INF, INF, "walking")]
    )


def orders():
    return [
        (1, 10, 5.0),
        (2, 10, NAN),
        (3, None, 1.0),
        (4, 404, None),
        (5, 11, 2.0),
        (6, 12, 3.0),
    ]


def lineitem():
    rows = [
        (1, 2.0),
        (1, 2.0),
        (1, -7.5),
        (1, INF),
        (2, 1e9),
        (2, 1e9 + 1),
        (3, 1.0),
        (404, 1.0),
    ]
    return rows + [(5, None), (5, NAN)]


def customer():
    rows = [
        (10, " a ", 0, -1.0, None),
        (11, None, None, 0.0, "x"),
        (12, "c", 404, NAN, ""),
    ]
    return rows + [(13, "without orders", 0, 1.0, "x")]


def nation():
    return [(0, "Atlantis", 1), (1, "Lemuria", None)]


TABLE_BUILDERS = {
    builder.__name__: builder
    for builder in (
        item_lists,
        bulk_csv_lines,
        int_records,
        lookup_requests,
        meter_readings,
        hourly_load,
        shift_plans,
        comment_pages,
        sentiment_lexicon,
        accel_csv_lines,
        accel_samples,
        activity_intervals,
        orders,
        customer,
        lineitem,
        nation,
    )
} | {"english_pages": comment_pages, "english_lexicon": sentiment_lexicon}
