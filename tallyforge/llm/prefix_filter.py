"""Prefix filtering: bucket similar texts by their rarest shingles without losing a matching pair.

Shingles are ordered globally by ascending frequency. The overlap of two sets is bounded by the
number of shingles either has from their first common one onwards, so a matching pair must share a
shingle in the prefix of both (Xiao et al., 2008). For texts generated from the same template, the
prefix shingles come from the substituted values.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
    xxhash64,
)

from tallyforge.llm.holders import find_shared_key_rows
from tallyforge.llm.shingles import shingle_sets
from tallyforge.llm.steps import store

# Buckets are merged if this many min-hashes of their members agree. Consecutive shingles occur in
# mostly the same documents, so a long text is compared in a few buckets, not once per shingle.
MEMBER_HASHES = 2
ROUNDING_TOLERANCE = 1e-6


def find_prefix_neighbourhoods(
    texts: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Return `pivot`, `id` and `bands` rows; texts that meet the Jaccard `threshold` share a pivot.

    Here `pivot` is only a neighbourhood identifier, not the id of one of its members.
    """
    size = col("n_shingles")

    def can_match(other_size: Column) -> Column:
        return (
            col("rest") * (1 + threshold)
            >= threshold * (size + other_size) - ROUNDING_TOLERANCE
        )

    entries = store(
        _rank_shared_shingles(texts, width).filter(can_match(threshold * size))
    )
    # The smaller text of a matching pair has enough remaining shingles to match one of equal size.
    min_sizes = (
        entries.filter(can_match(size))
        .groupBy("shingle")
        .agg(F.min(size).alias("smallest"))
    )
    prefixes = store(
        entries.join(store(min_sizes), "shingle").filter(can_match(col("smallest")))
    )

    min_hashes = (F.min(xxhash64("id", lit(seed))) for seed in range(MEMBER_HASHES))
    buckets = prefixes.groupBy("shingle").agg(
        when(count("*") > 1, xxhash64(*min_hashes)).alias("pivot")
    )
    members = (
        prefixes.join(store(buckets.dropna()), "shingle")
        .select("pivot", "id")
        .distinct()
    )
    return members.withColumn("bands", array(lit(0)))


def _rank_shared_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Rank each text's shared shingles by descending document frequency.

    The rank, `rest`, is the number of shingles from this one onwards in rarest-first order.
    """

    def explode_shingles(batch: pa.RecordBatch) -> Sequence:
        sets = shingle_sets(batch["text"], width)
        doc_indices = sets.owners()
        return (
            batch["doc_id"].take(doc_indices),
            sets.sizes()[doc_indices],
            sets.values.view(np.int64),
        )

    docs = texts.withColumnRenamed("id", "doc_id")
    schema = "doc_id bigint, n_shingles bigint, shingle bigint"
    shared = find_shared_key_rows(
        docs, explode_shingles, schema, "shingle", [], sized_by="text"
    )
    rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("holders"), "shingle")
    )
    return shared.select(
        col("doc_id").alias("id"), "n_shingles", "shingle", rank.alias("rest")
    )
