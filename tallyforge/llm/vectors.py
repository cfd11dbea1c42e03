"""Helpers for reading embeddings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, forall


def select_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and only finite components.

    Deduplicates by id, keeping the lexicographically smallest vector.
    """
    vectors = embeddings.select(
        col("vec_id").cast("bigint").alias("id"), col("embedding").alias("vector")
    )
    all_finite = forall("vector", lambda component: F.abs(component) < float("inf"))
    valid_vectors = vectors.filter(col("id").isNotNull() & all_finite)
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
