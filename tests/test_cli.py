"""End-to-end tests for each CLI subcommand, from input files to persisted output."""

import pytest

from tallyforge.cli import main
from tests.support import brute_force
from tests.support.frames import assert_rows
from tests.support.odd_tables import (
    page,
    make_comment_thread,
    generate_walk_samples,
    write_table,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `~` to the test's temporary directory."""
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


@pytest.fixture
def stored(spark, tmp_path):
    return lambda relative_path: spark.read.parquet(f"{tmp_path}/{relative_path}")


@pytest.fixture
def recording(tmp_path):
    (tmp_path / "exports").mkdir()
    lines = [
        "t;x;y;z",
        *(";".join(map(str, sample)) for sample in generate_walk_samples(48, 20)),
    ]
    (tmp_path / "exports" / "walk.csv").write_text("\n".join(lines))


def test_expand_writes_numbered_sequences(run, stored, tmp_path):
    write_table(tmp_path / "lists.parquet", "item_lists", [(1, [1, 2, 3])])
    run("expand ~/lists.parquet ~/out")
    sequences = [row.seq for row in stored("out/sequences").orderBy("seq_no").collect()]
    assert sequences[:8] == [[], [1], [2], [3], [1, 1], [1, 2], [2, 1], [1, 3]]
    assert (len(sequences), sequences[-1]) == (40, [3, 3, 3])


def test_lookup_matches_generated_csv_after_idempotent_load(run, stored, tmp_path):
    run("generate-csv ~/csv --size-mib 0.05 --columns 2")
    for _ in range(2):
        run("load-csv ~/csv ~/table --columns 2 --lookups column_1 --batch monday")
    run("lookup ~/table column_1 42 --out ~/found")
    lines = next(tmp_path.glob("csv/*.csv")).read_text().splitlines()
    expected_rows = [
        map(int, line.split(",")) for line in lines if line.endswith(",42")
    ]
    assert_rows(stored("found"), expected_rows)


def test_load_index_and_lookup_support_arbitrary_columns(run, stored, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "a.csv").write_text('town;size\n"Lyon; Rhône";0.5\nGraz;0.3\n')
    run("load-table ~/csv ~/table --separator ; --lookups town")
    run("index ~/table size")
    run("lookup ~/table size 0.5 --out ~/by_size")
    run("lookup ~/table town Graz --out ~/by_town")
    assert_rows(
        stored("by_size").union(stored("by_town")),
        [("Lyon; Rhône", 0.5), ("Graz", 0.3)],
    )


def test_consumption_model_rmse_matches_generated_noise(run, stored):
    run("generate-readings ~/readings --customers 10 --readings 500")
    run("consumption ~/readings ~/out --trees 20")
    assert stored("out").first().rmse == pytest.approx(20, abs=1.5)


def test_schedules_generated_load_in_batch_and_streaming_modes(run, stored, capsys):
    run("generate-load ~/load --sites 3 --days 2")
    run("schedule ~/load ~/out --shiftable 10")
    savings_df = stored("out/comparison").selectExpr(
        "original_cost - heuristic_cost", "original_cost - optimal_cost"
    )
    assert_rows(savings_df, [(1.0, 20.0)] * 3)
    capsys.readouterr()
    run("stream load-schedules ~/load ~/state --once")
    assert capsys.readouterr().out.count("2024-01-0") == 6


def test_sentiment_scores_saved_api_responses(run, stored, tmp_path):
    comments = [
        "Really great!",
        "not very good",
        "a table",
        "beyond the limit, and great",
    ]
    (tmp_path / "pages" / "v").mkdir(parents=True)
    (tmp_path / "pages" / "v" / "1.json").write_text(
        page(*(make_comment_thread(text, text) for text in comments))
    )
    run("sentiment ~/pages ~/out --json --limit 3")
    assert_rows(stored("out/summary"), [("v", 3, 1 / 3, 1 / 3, 1 / 3)])
    assert len(list(tmp_path.glob("out/csv/video_id=v/*.csv"))) == 1


def test_gait_computes_metrics_from_export_directory(run, stored, recording):
    run("gait ~/exports ~/out")
    samples = [
        dict(zip(brute_force.MEASUREMENT_COLUMNS, sample))
        for sample in generate_walk_samples(48, 20)
    ]
    expected = brute_force.compute_gait_metrics(brute_force.Recording(samples).steps())
    assert_rows(stored("out"), [("walk.csv", 960, 20.0, *expected)])


def test_quoted_exports_yield_same_gait_metrics_and_preserve_extra_columns(
    run, stored, recording, tmp_path
):
    records = (
        f'"{t}",{x},{y},"{z}","a,\n""b"""'
        for t, x, y, z in generate_walk_samples(48, 20)
    )
    lines = ['"t;s",x,y,z,note', *records]
    (tmp_path / "exports" / "quoted.csv").write_text("\r\n".join(lines))
    (tmp_path / "exports" / "narrow.csv").write_text(
        '"a,b",c,d\n1,2,3,4\n"never closed'
    )
    run("gait ~/exports ~/gait --quoted")
    metrics_by_file = {row[0]: row[1:] for row in stored("gait").collect()}
    assert metrics_by_file["quoted.csv"] == pytest.approx(metrics_by_file["walk.csv"])
    assert metrics_by_file["narrow.csv"][0] == 0
    assert_rows(stored("gait-reports/refused_files").drop("run"), [("narrow.csv", 3)])
    assert_rows(
        stored("gait-reports/unclosed_quotes").drop("run"), [("narrow.csv", 3, 1)]
    )
    run("ingest ~/exports ~/samples --quoted")
    assert_rows(
        stored("samples").groupBy("extras").count(), [([], 960), (['a,\n"b"'], 960)]
    )


def test_activity_model_trains_on_annotations_and_labels_exports(
    run, stored, recording, tmp_path
):
    labels = enumerate(["standing", "walking"] * 6)
    interval_lines = [
        f"{n},walk.csv,{4 * n},{4 * n + 4},{label}" for n, label in labels
    ]
    header = "interval_id,recording_id,start_s,end_s,activity"
    (tmp_path / "labels.csv").write_text("\n".join([header, *interval_lines]))
    run("activity ~/exports ~/labels.csv ~/out --trees 20 --training-rows 50")
    assert stored("out/windows").count() == 94
    assert stored("out/report").first().accuracy >= 0.9
    run("label ~/exports ~/out/model ~/labelled --quoted")
    predictions_df = stored("labelled").join(
        stored("out/windows").drop("predicted"), "window_no"
    )
    assert predictions_df.filter("predicted = activity").count() >= 0.9 * 94


def test_query_runs_by_name_and_rejects_unknown_name(run, stored, odd_dir):
    run(f"query readings_preview {odd_dir} --out ~/out")
    assert stored("out").count() == 5
    with pytest.raises(SystemExit):
        run(f"query no_such_query {odd_dir}")


@pytest.mark.parametrize(
    ("line", "message"),
    [
        ("lookup ~/absent column_0 1", "Nothing has been committed"),
        ("generate-csv ~ --size-mib 0.01", "already exists"),
        ("generate-csv ~/csv --columns 0", "must be positive"),
    ],
)
def test_user_error_exits_with_single_line_message(run, line, message):
    with pytest.raises(SystemExit, match=rf"\AERROR .*{message}.*\Z"):
        run(line)


def test_stream_accepts_empty_input_directory(run, tmp_path, caplog):
    (tmp_path / "inbox").mkdir()
    run("stream daily-consumption ~/inbox ~/state --once")
    assert "Nothing has arrived" in caplog.text
