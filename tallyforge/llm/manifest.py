"""Merkle manifest: a root hash that commits to a dataset, plus an inclusion proof per document.

The documents in each section (by default, a language) form a Merkle tree. The section subroots are
the leaves of a top-level tree whose root covers the whole dataset. Proofs are large and mostly
overlap, so the manifest stores one per partition and builds the per-document proofs on read.
"""

from collections.abc import Sequence
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    equal_null,
    first,
    lit,
    octet_length,
    struct,
    when,
)

from tallyforge.llm.butterfly import (
    TreeShape,
    exchange_roots,
    compute_root_from_proof,
    sha256,
    with_proofs,
)
from tallyforge.llm.steps import STORE_SETTINGS, store
from tallyforge.operators.joins import join_materialized
from tallyforge.operators.ordering import add_row_index
from tallyforge.session import configured

LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
TABLES = ("leaves", "partitions", "sections")
PROOF_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof")


class Manifest(NamedTuple):
    """A dataset's indexed Merkle `leaves`, with the proofs for its `partitions` and `sections`."""

    leaves: DataFrame
    partitions: DataFrame
    sections: DataFrame
    fields: list[str]
    shape: TreeShape

    def root(self) -> str | None:
        """Return the root hash to publish, or None for an empty dataset."""
        return self.sections.agg(first("root")).first()[0]

    def proofs(self) -> DataFrame:
        """Return `doc_id`, `leaf`, `subroot`, `root` and `proof` for each document.

        Use `compute_root_from_proof` to check a proof.
        """
        return self._with_proofs(self.leaves).select(*PROOF_COLUMNS)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Return `proofs` with the root recomputed from `docs` (`folded_root`) and `verified`.

        A document missing from `docs` has a null `folded_root` and fails verification. If several
        rows share its id, an unchanged row is preferred, then the one with the smallest leaf hash.
        """
        actual = store(
            docs.select(
                _null_safe_join_key(), leaf_hash(self.fields).alias("leaf")
            ).distinct()
        )
        expected = self.leaves.withColumn("identity", _null_safe_join_key())
        joined = store(
            expected.join(actual.withColumn("shown", lit(True)), actual.columns, "full")
        )
        in_manifest = col("position").isNotNull()
        changed = (
            joined.filter(~in_manifest)
            .groupBy("identity")
            .agg(F.min("leaf").alias("changed"))
        )
        rows = (
            joined.filter(in_manifest)
            .join(store(changed), "identity", "left")
            .drop("identity")
        )
        current_leaf = when(col("shown"), col("leaf")).otherwise(col("changed"))
        computed_root = compute_root_from_proof(current_leaf, col("proof")).alias(
            "folded_root"
        )
        result = self._with_proofs(store(rows)).select(*PROOF_COLUMNS, computed_root)
        return result.withColumn("verified", equal_null("folded_root", "root"))

    def unlisted(self, docs: DataFrame) -> DataFrame:
        """Return the added or changed rows of `docs`, whose hashes are not in the manifest."""
        known_hashes = self.leaves.select(col("leaf").alias("_listed")).distinct()
        return docs.join(
            known_hashes, leaf_hash(self.fields) == known_hashes["_listed"], "left_anti"
        )

    def save(self, path: str) -> None:
        """Write the manifest to a new directory, with the settings last as a completion marker."""
        for name in TABLES:
            getattr(self, name).write.parquet(f"{path}/{name}")
        settings = {"fields": self.fields, **asdict(self.shape)}
        columns = [lit(value).alias(name) for name, value in settings.items()]
        spark = self.leaves.sparkSession
        spark.range(1, numPartitions=1).select(columns).write.parquet(
            f"{path}/settings"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        fields, *shape = spark.read.parquet(f"{path}/settings").first()
        tables = (spark.read.parquet(f"{path}/{name}") for name in TABLES)
        return cls(*tables, fields, TreeShape(*shape))

    def _with_proofs(self, leaves: DataFrame) -> DataFrame:
        leaf_proofs = with_proofs(leaves, self.partitions, self.shape)
        with_subroots = leaf_proofs.withColumnRenamed("root", "subroot")
        joined = join_materialized(with_subroots, self.sections, ["tree"], "inner")
        return joined.withColumn("proof", concat("proof", "section_proof"))


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = LEAF_FIELDS,
    section_col: str = "lang",
    shape: TreeShape = TreeShape(),
) -> Manifest:
    """Build a Merkle manifest over the `fields` of every row.

    Leaves are sorted by `doc_id` within each section. Each group of `shape.fanout` consecutive
    nodes, including a final partial group, is hashed into a parent until one node remains. The
    subroots, sorted by section, are combined into the root in the same way.

    Null ids and sections sort first, and a null field hashes differently from an empty one. Long
    texts are not truncated. Every row becomes a leaf, including duplicates, and rows with the same
    id are ordered by hash. Other columns are ignored. Empty input has no root and no proofs.
    """
    tree_key = struct(col(section_col).alias("section")).alias("tree")
    hashed = store(docs.select(tree_key, "doc_id", leaf_hash(fields).alias("leaf")))
    with configured(docs.sparkSession, STORE_SETTINGS):
        leaves = add_row_index(hashed, ["doc_id", "leaf"], ["tree"], name="position")
    partitions = exchange_roots(leaves, shape)

    subroots = partitions.filter(col("partition") == 0).select(
        lit("top"), "tree", "root"
    )
    top_leaves = add_row_index(
        subroots.toDF("tree", "below", "leaf"), ["below"], name="position"
    )
    section_proofs = with_proofs(
        top_leaves, exchange_roots(top_leaves, shape), shape
    ).select("below", "root", "proof")
    sections = store(section_proofs.toDF("tree", "root", "section_proof"))
    return Manifest(leaves, partitions, sections, list(fields), shape)


def leaf_hash(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Hash a row, encoding each field as `<byte length>:<text>`, or as `-` if it is null."""
    texts = [col(name).cast("string") for name in fields]
    encoded = [
        concat(octet_length(text).cast("string"), lit(":"), text) for text in texts
    ]
    return sha256(*(coalesce(field, lit("-")) for field in encoded))


def _null_safe_join_key() -> Column:
    """Wrap `doc_id` in a struct so that null ids match in a join."""
    return struct("doc_id").alias("identity")
