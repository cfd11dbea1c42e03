"""Rule-based URL filtering with a fallback to gradient-boosted trees on lexical features.

The trees are trained with MLlib on a bounded sample and then compiled to CASE expressions, so
inference uses only built-in SQL functions.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    tanh,
    transform,
    when,
    zeroifnull,
)

from tallyforge.llm.steps import sample_by_hash, store
from tallyforge.llm.urls import url_host, url_path, url_query
from tallyforge.operators.joins import join_materialized
from tallyforge.workspace import create_scratch_folder

ALLOW, BLOCK = "allow", "block"
TRAINING_ROWS = 20_000
NUM_TREES = 15
MAX_DEPTH = 3
STEP_SIZE = 0.2
# Smooth each suffix's block rate towards a prior of 0.5, weighted as this many labelled URLs.
SUFFIX_PRIOR_ROWS = 20
# Words in the host names of gambling, adult, drug-selling and advertising sites.
UNWANTED_WORDS = tuple(
    "ads adserver adult bet bets betting casino escort pills poker porn spam viagra xxx".split()
)
UNWANTED_PATTERN = "|".join(sorted(UNWANTED_WORDS, key=len, reverse=True))


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    labelled_df: DataFrame,
    threshold: float = 0.5,
    training_rows: int = TRAINING_ROWS,
) -> DataFrame:
    """Classify each page's `url` by the longest matching rule, falling back to the model.

    The model is trained on up to `training_rows` rows of `labelled_df` (`url`, `verdict`), with
    half of that limit for each class. Suffix statistics use all rows. If either class is missing
    from the labels, the model allows every URL.

    Returns `page_id`, `host`, `path`, `rule`, `verdict` and `block_score`. The model blocks URLs
    scoring above `threshold`. Block rules take precedence over allow rules of equal length. Null
    URLs are treated as empty strings, and long URLs are not truncated. Every input row produces one
    output row, including duplicates and rows with a null id. Other columns are ignored, and empty
    input produces an empty result.
    """
    urls = _with_url_parts(pages.select("page_id", "url")).withColumn(
        "fit", _match_longest_rule(rules)
    )
    examples = _with_url_parts(labelled_df.select("url", "verdict")).filter(
        col("verdict").isin(ALLOW, BLOCK)
    )
    examples = store(
        examples.withColumn("label", (col("verdict") == BLOCK).cast("double"))
    )
    suffix_stats = _compute_suffix_statistics(urls, examples)
    samples = [
        sample_by_hash(
            examples.filter(col("verdict") == verdict), "url", training_rows // 2
        )
        for verdict in (ALLOW, BLOCK)
    ]
    score = _fit_block_score(
        store(_with_features(samples[0].union(samples[1]), suffix_stats))
    )
    prediction = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return (
        _with_features(urls, suffix_stats)
        .withColumn("block_score", score)
        .select(
            *("page_id", "host", "path", "fit.rule"),
            coalesce("fit.verdict", prediction).alias("verdict"),
            "block_score",
        )
    )


def count_unwanted_words(text: Column) -> Column:
    """Count whole-word matches of `UNWANTED_WORDS`, where a word is a run of the letters a-z."""
    return _count_matches(text, f"(?<![a-z])(?:{UNWANTED_PATTERN})(?![a-z])")


def lexical_features() -> dict[str, Column]:
    """Return the model's feature expressions, built from URL parts and suffix (TLD) statistics."""
    url, host, path, query = map(col, ("url", "host", "path", "query"))
    host_matches = regexp_extract_all(host, lit(UNWANTED_PATTERN), 0)
    return {
        "host_unwanted_words": count_unwanted_words(host),
        "host_unwanted_letters": zeroifnull(array_max(transform(host_matches, length))),
        "path_unwanted_words": count_unwanted_words(lower(path)),
        "url_length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": _count_matches(host, r"[^.]+"),
        "path_depth": _count_matches(path, r"[^/]+"),
        "host_hyphens": _count_matches(host, "-"),
        "digit_ratio": _count_matches(url, "[0-9]") / greatest(length(url), lit(1)),
        "url_entropy": character_entropy(url),
        "host_entropy": character_entropy(host),
        "parameters": _count_matches(query, r"[^&;]+"),
        "extension_length": length(regexp_extract(path, r"\.(\w{1,8})$", 1)),
        "suffix_length": length("suffix"),
        "suffix_frequency": log1p("suffix_urls"),
        "suffix_block_rate": (col("suffix_blocked") + SUFFIX_PRIOR_ROWS / 2)
        / (col("suffix_labelled") + SUFFIX_PRIOR_ROWS),
    }


def character_entropy(text: Column) -> Column:
    """Return the character-level Shannon entropy in bits, or 0 for an empty string."""

    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - length(replace(text, character)) / greatest(
            length(text), lit(1)
        )
        return acc - probability * log2(probability)

    return aggregate(array_distinct(split(text, "")), lit(0.0), add_entropy_term)


def probability_expression(
    spark: SparkSession, model: GBTClassificationModel, feature_cols: Sequence[str]
) -> Column:
    """Compile the model's class 1 probability into a single expression over `feature_cols`."""
    model_path = f"{create_scratch_folder(spark, 'url-model')}/model"
    model.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    nodes = {(node.treeID, node.id): node for node in nodes_df.collect()}
    tree_scores = [
        weight * _subtree_expression(nodes, tree_id, 0, feature_cols)
        for tree_id, weight in enumerate(model.treeWeights)
    ]
    return 0.5 + 0.5 * tanh(reduce(operator.add, tree_scores))


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = coalesce(make_valid_utf8(col("url").cast("string")), lit(""))
    parts = {
        "host": url_host("url"),
        "path": url_path("url"),
        "query": url_query("url"),
    }
    suffix = substring_index("host", ".", -1)
    return df.withColumn("url", url).withColumns(parts).withColumn("suffix", suffix)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    host, path = col("host"), col("path")
    case_expr = when(lit(False), lit(None).cast("struct<rule string, verdict string>"))
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK)
    ):
        matches_host = (host == rule.host) | host.endswith(f".{rule.host}")
        result = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        case_expr = case_expr.when(matches_host & path.startswith(rule.path), result)
    return case_expr


def _compute_suffix_statistics(urls: DataFrame, examples: DataFrame) -> DataFrame:
    combined_df = urls.select("suffix").unionByName(
        examples.select("suffix", "label"), allowMissingColumns=True
    )
    return store(
        combined_df.groupBy("suffix").agg(
            count_if(col("label").isNull()).alias("suffix_urls"),
            count("label").alias("suffix_labelled"),
            count_if(col("label") == 1).alias("suffix_blocked"),
        )
    )


def _with_features(df: DataFrame, suffix_stats: DataFrame) -> DataFrame:
    return join_materialized(df, suffix_stats, ["suffix"]).withColumns(
        lexical_features()
    )


def _fit_block_score(train_df: DataFrame) -> Column:
    """Train the GBT classifier and return its `block` probability as a column expression."""
    if train_df.select("label").distinct().count() < 2:
        return lit(0.0)
    feature_cols = list(lexical_features())
    sorted_df = train_df.coalesce(1).sortWithinPartitions("url", "label")
    assembled_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(sorted_df)
    model = GBTClassifier(
        maxIter=NUM_TREES, maxDepth=MAX_DEPTH, stepSize=STEP_SIZE, seed=0
    ).fit(assembled_df)
    return probability_expression(train_df.sparkSession, model, feature_cols)


def _subtree_expression(
    nodes: Mapping[tuple, Row], tree_id: int, node_id: int, feature_cols: Sequence[str]
) -> Column:
    node = nodes[tree_id, node_id]
    if node.leftChild < 0:
        return lit(node.prediction)
    goes_left = (
        col(feature_cols[node.split.featureIndex])
        <= node.split.leftCategoriesOrThreshold[0]
    )
    left = _subtree_expression(nodes, tree_id, node.leftChild, feature_cols)
    return when(goes_left, left).otherwise(
        _subtree_expression(nodes, tree_id, node.rightChild, feature_cols)
    )


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))
