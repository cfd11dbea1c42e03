"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last return only the columns of `documents`. Nulls in `lang`, `source` and `n_chars`
pass through, long texts are not truncated, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tallyforge.llm.language import fit_language_model, identify_language
from tallyforge.llm.near_duplicates import near_duplicate_groups
from tallyforge.llm.queries import quality_by_source, training_pieces
from tallyforge.llm.repeated_passages import remove_repeated_passages
from tallyforge.llm.steps import store
from tallyforge.operators.joins import broadcast_if_small
from tallyforge.reporting import LOG
from tallyforge.session import build_session
from tallyforge.sources.tables import read_table

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Text in an unknown script gives the classifiers no signal, so it scores near 0.
MIN_LANGUAGE_SCORE = 0.4


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    Rows with a null id are also dropped. Duplicate rows are kept or dropped together, and a score
    of exactly 0.5 passes.
    """
    docs = docs.select(DOCUMENT_COLUMNS).dropna(subset="doc_id")
    predictions = quality_by_source(docs, read_table(spark, sf_dir, "labels"))
    rejected_ids = predictions.filter(~col("kept")).select("doc_id")
    return docs.join(broadcast_if_small(rejected_ids), "doc_id", "left_anti")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that match none of the languages labelled in `docs` or contain no letters.

    Each row is scored on its own text, and the minimum score is inclusive. If no document has a
    language label, there is no training data and all rows are kept.
    """
    docs, model = docs.select(DOCUMENT_COLUMNS), fit_language_model(docs)
    if not model.languages:
        LOG.warning("No document names its language, so none is dropped for it.")
        return docs
    predictions = identify_language(docs, model)
    return predictions.filter(col("score") >= MIN_LANGUAGE_SCORE).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact and near duplicates.

    Null and blank texts never match other documents. Duplicate rows are collapsed into one, and
    rows with a null id are dropped. The similarity threshold is inclusive.
    """
    docs = docs.select(DOCUMENT_COLUMNS).dropna(subset="doc_id")
    canonical_ids = near_duplicate_groups(docs).filter(col("kept")).select("doc_id")
    return docs.join(canonical_ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in an earlier document, and drop documents that become empty.

    `n_chars` is recomputed where the text changed. All other rows pass through, including those
    with a null text or id. Duplicate rows count as one document and get the same edits. The
    threshold for removing a passage is inclusive.
    """
    deduplicated = remove_repeated_passages(docs.select(DOCUMENT_COLUMNS))
    changed = size("passages") > 0
    n_chars = when(changed, length("text")).otherwise(col("n_chars"))
    rows = deduplicated.withColumn("n_chars", n_chars).filter(
        ~changed | (col("text") != "")
    )
    return rows.select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row and pack its chunks into training sequences.

    Null text is treated as empty. Duplicate rows and rows with a null id are all packed. Chunks of
    equal length keep their order.
    """
    return training_pieces(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.out)
