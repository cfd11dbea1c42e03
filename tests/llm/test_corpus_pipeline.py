import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tallyforge.sources.tables import read_table
from tallyforge.workspace import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns
from tests.support.frames import assert_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int"
SYLLABLES = {
    "en": ["th", "er", "ing", "on", "wh", "ly", "a"],
    "fr": ["é", "eau", "que", "ç", "oi"],
}


def make_prose(seed, num_words=120):
    return generate_prose(seed, SYLLABLES["fr" if seed % 2 else "en"], num_words)


def make_document(doc_id, text, lang="en"):
    return doc_id, text, lang, "source", len(text or "")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [
        make_document(n, make_prose(n), "fr" if n % 2 else "en") for n in range(60)
    ]
    # Synthetic spam, plus text in a script that no language label covers.
    spam = [make_document(100 + n, f"WIN{n}!!! $$$ " * 40) for n in range(20)]
    unknown_lang_doc = make_document(
        200, generate_prose(0, ["на", "по", "ы", "к", "о", "ст"], 120), None
    )
    duplicates = [
        make_document(300, make_prose(0)),
        make_document(301, make_prose(2) + " ther"),
        clean[4],
    ]
    repeated_passage_doc = make_document(
        400, make_prose(400) + " " + " ".join(make_prose(6).split()[:60])
    )
    rows = [
        *clean,
        *spam,
        unknown_lang_doc,
        *duplicates,
        repeated_passage_doc,
        make_document(500, None),
        make_document(None, make_prose(8)),
    ]
    labels = [(row[0], 1) for row in [*clean, unknown_lang_doc]] + [
        (row[0], 0) for row in spam
    ]
    labels_df = spark.createDataFrame(labels, LABELS_SCHEMA)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")

    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "score", "kept"
    )
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = materialize(stage(spark, docs, str(tmp_path)))
        assert docs.columns == corpus_pipeline.DOCUMENT_COLUMNS
        dropped_df = input_df.select("doc_id").exceptAll(docs.select("doc_id"))
        dropped_ids_by_stage[name] = {row.doc_id for row in dropped_df.collect()}
    assert dropped_ids_by_stage == {
        "quality": {*range(100, 120), 500, None},
        "language": {200},
        "near_duplicates": {4, 300, 301},
        "repeated_passages": set(),
    }
    assert sorted(map(tuple, docs.collect())) == [
        *clean,
        make_document(400, make_prose(400)),
    ]


@pytest.mark.parametrize(
    ("name", "kept_ids"),
    [
        ("quality", [*range(4, 12), 50, 50]),
        ("language", [*range(4, 12), 50, 50]),
        ("near_duplicates", [*range(12), 50]),
        ("repeated_passages", [*range(12), 50, 50, None]),
        ("packing", [*range(12), 50, 50, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_and_empty_tables(
    spark, tmp_path, name, kept_ids
):
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    rows = [make_document(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        *[(50, make_prose(0, 100_000), "en", None, None)] * 2,
        (None, None, None, None, None),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA),
        "score",
        "kept",
        "passages",
        "ids",
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    rows_by_id = {row[0]: row for row in rows}
    result_df = stage(spark, docs, str(tmp_path))
    if name == "packing":
        assert_rows(
            result_df.filter("start = 0").select("doc_id"),
            [(doc_id,) for doc_id in kept_ids],
        )
    else:
        assert_rows(result_df, [rows_by_id[doc_id] for doc_id in kept_ids])
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_language_filter_keeps_unlabelled_corpus(spark, sample_dir, caplog):
    docs = spark.createDataFrame(
        [make_document(1, make_prose(1), None)], DOCUMENTS_SCHEMA
    )
    assert corpus_pipeline.keep_known_languages(spark, docs, sample_dir).count() == 1
    assert "names its language" in caplog.text


def test_sample_keeps_high_quality_and_drops_low_quality_documents(spark, sample_dir):
    packed_df = corpus_pipeline.run(spark, sample_dir).select(
        "doc_id", lit(1).alias("packed")
    )
    labelled_df = read_table(spark, sample_dir, "labels").join(
        packed_df.distinct(), "doc_id", "left"
    )
    retention_rates = dict(
        labelled_df.fillna(0).groupBy("quality").avg("packed").collect()
    )
    assert retention_rates[0] <= 0.02 and retention_rates[1] >= 0.8
