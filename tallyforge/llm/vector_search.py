"""Exact top-k search by integer inner product over a vector-approximation file (VA-file).

The file stores one row of quantized cells per page of vectors, at an eighth of their size. Queries
are batched into blocks, and each block scans each page's cells once, so neither side has to fit in
a task. The lower bounds from all pages give each query a threshold that its kth result must reach.
A query is then scored exactly only on pages whose upper bound reaches that threshold. The exact
vectors are never replicated to the query blocks.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    format_string,
    get,
    lit,
    pmod,
    raise_error,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from tallyforge.llm.approximation_file import (
    Page,
    CandidateList,
    find_top_k,
    build_page,
    scan_page,
)
from tallyforge.llm.arrays import from_binary, from_lists
from tallyforge.llm.steps import map_batches, map_groups, store
from tallyforge.llm.vectors import select_finite_vectors
from tallyforge.operators.joins import cogroup_with_reference, lookup_join
from tallyforge.operators.ordering import first_per_key
from tallyforge.session import get_task_count

SCALE = 1024
PAGE_COMPONENTS = 2**18
BLOCK_COMPONENTS = 2**18
# Every double of at least this magnitude is an integer.
DOUBLE_INTEGER_THRESHOLD = float(2**52)
INT64_INFO = np.iinfo(np.int64)
PAGE_KEY = ["page", "dimensions"]


def find_top_k_matches(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: int = SCALE,
    page_components: int = PAGE_COMPONENTS,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to `k` matches per query by highest inner product, excluding the query's own id.

    Both inputs have `vec_id` and `embedding`. Each component x is quantized to floor(`scale` * x).
    Returns `query_id`, `rank` (1-based), `vec_id` and `score`. Ties go to the smaller `vec_id`.

    Rows are skipped if the id is null, or if the vector is null, empty or contains a null or
    non-finite component. Only vectors of equal dimension are compared. Scores are exact for vectors
    of any size; the job fails if a score in the result overflows 64 bits. Rows are deduplicated,
    extra columns are ignored, and an empty input produces an empty result.
    """
    # Keep the first k + 1 copies of each vector: at most k are returned, and one may be the query.
    eligible = first_per_key(
        _quantize_vectors(embeddings, scale), ["vector"], ["id"], k + 1, "copy"
    )
    pages, page_count = _build_approximation_file(
        store(eligible.drop("copy")), page_components
    )
    query_vectors = store(_quantize_vectors(queries, scale))
    candidates = store(
        _scan_candidates(
            pages, page_count, *_build_query_blocks(query_vectors, block_components), k
        )
    )
    scored = _read_exact(_prune_shortlists(candidates, query_vectors, k), pages, k)

    order = [desc("overflow"), desc("score"), "vec_id"]
    error_message = format_string(
        "The score of %d and %d exceeds 64 bits.", "query_id", "vec_id"
    )
    score = when(col("overflow") != 0, raise_error(error_message)).otherwise(
        col("score")
    )
    top_k = first_per_key(scored, ["query_id"], order, k, "rank")
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def _quantize_vectors(embeddings: DataFrame, scale: int) -> DataFrame:
    """Scale and floor each component, keeping it as a double so it stays exact at any magnitude."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(
            F.abs(scaled) < DOUBLE_INTEGER_THRESHOLD, floor(scaled).cast("double")
        ).otherwise(scaled)

    valid_vectors = select_finite_vectors(embeddings).filter(size("vector") > 0)
    return valid_vectors.withColumn("vector", transform("vector", quantize))


def _build_approximation_file(
    vectors: DataFrame, target_components: int
) -> tuple[DataFrame, int]:
    def serialize_page(rows: pa.RecordBatch) -> Sequence:
        ids, matrix = _ids_and_matrix(rows)
        arrays = *build_page(ids, matrix), matrix
        return (
            rows["part"][:1],
            [matrix.shape[1]],
            *([array.tobytes()] for array in arrays),
        )

    partitioned, partition_count = _partition_vectors(vectors, target_components)
    schema = "page bigint, dimensions int, ids binary, marks binary, cells binary, vectors binary"
    return (
        store(map_groups(partitioned, "key", serialize_page, schema)),
        partition_count,
    )


def _build_query_blocks(
    queries: DataFrame, target_components: int
) -> tuple[DataFrame, int]:
    def serialize_block(rows: pa.RecordBatch) -> Sequence:
        ids, matrix = _ids_and_matrix(rows)
        return rows["part"][:1], [matrix.shape[1]], [ids.tobytes()], [matrix.tobytes()]

    partitioned, partition_count = _partition_vectors(queries, target_components)
    schema = "block bigint, dimensions int, query_ids binary, queries binary"
    return map_groups(partitioned, "key", serialize_block, schema), partition_count


def _partition_vectors(
    vectors: DataFrame, target_components: int
) -> tuple[DataFrame, int]:
    """Hash vectors into partitions of about `target_components`. `key` also splits by dimension."""
    partition_count = (
        1 + (vectors.agg(F.sum(size("vector"))).first()[0] or 0) // target_components
    )
    partitioned = vectors.withColumn("part", pmod(xxhash64("id"), lit(partition_count)))
    return (
        partitioned.withColumn(
            "key", size("vector").cast("bigint") * partition_count + col("part")
        ),
        partition_count,
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1).cast("bigint")))


def _ids_and_matrix(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), from_lists(rows["vector"]).values.reshape(
        len(rows), -1
    )


def _scan_candidates(
    pages: DataFrame, page_count: int, blocks: DataFrame, block_count: int, k: int
) -> DataFrame:
    """Build a `CandidateList` for each query and page, using only the quantized cells."""

    def scan_tile(tile: pa.RecordBatch) -> Iterator[tuple]:
        def read_matrix(name: str, dtype: type) -> np.ndarray:
            return from_binary(tile[name], dtype).values.reshape(-1, page_key[1])

        page_key = [tile[name][0].as_py() for name in PAGE_KEY]
        ids, query_ids = (
            from_binary(tile[name], np.int64).values for name in ("ids", "query_ids")
        )
        page = Page(
            ids, read_matrix("marks", np.float64), read_matrix("cells", np.uint8)
        )
        candidate_lists = scan_page(
            page, query_ids, read_matrix("queries", np.float64), k
        )
        return (
            (*page_key, query_id, *candidates)
            for query_id, candidates in zip(query_ids, candidate_lists)
        )

    def scan_batch(batch: pa.RecordBatch) -> Sequence:
        rows = (row for i in range(len(batch)) for row in scan_tile(batch.slice(i, 1)))
        return list(map(list, zip(*rows)))

    join_keys = [*PAGE_KEY, "block"]
    task_count = get_task_count(pages.sparkSession)
    cells = pages.drop("vectors").withColumn("block", _explode_range(block_count))
    blocks = blocks.withColumn("page", _explode_range(page_count))
    schema = (
        "page bigint, dimensions int, query_id bigint, "
        "rows array<int>, upper array<double>, assured array<double>"
    )
    tiles = cells.repartition(task_count, *join_keys).join(
        blocks.repartition(task_count, *join_keys), join_keys
    )
    return map_batches(tiles, scan_batch, schema, sized_by="queries")


def _prune_shortlists(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Keep candidate lists that can reach the kth lower bound (`bar`); add the query `vector`."""
    lower_bounds = candidates.select("query_id", explode("assured").alias("bar"))
    top_bounds = first_per_key(lower_bounds, ["query_id"], [desc("bar")], k, "place")
    kth_bounds = top_bounds.filter(col("place") == k)
    query_thresholds = queries.withColumnRenamed("id", "query_id").join(
        kth_bounds.drop("place"), "query_id", "left"
    )
    joined = lookup_join(
        candidates, query_thresholds.fillna(float("-inf"), "bar"), ["query_id"], "inner"
    )
    return joined.filter(get("upper", 0) >= col("bar"))


def _read_exact(requests: DataFrame, pages: DataFrame, k: int) -> DataFrame:
    """Compute each request's exact top-k. `overflow` is 1 above int64 range, -1 below, else 0."""
    schema = StructType.fromDDL(
        "query_id bigint, vec_id bigint, overflow bigint, score bigint"
    )

    def score_page(page_requests: pa.Table, page: pa.Table) -> pa.Table:
        ids = np.frombuffer(page["ids"][0].as_py(), np.int64)
        vectors = np.frombuffer(page["vectors"][0].as_py()).reshape(len(ids), -1)
        results = []
        columns = page_requests.select(
            ["query_id", "vector", "bar", *CandidateList._fields]
        ).columns
        for query_id, query, threshold, rows, upper, lower in zip(
            *(c.to_numpy() for c in columns)
        ):
            candidates = CandidateList(
                rows[upper >= threshold], upper[upper >= threshold], lower
            )
            top_ids, scores, _ = find_top_k(ids, vectors, query, candidates, k)
            clipped = scores.clip(INT64_INFO.min, INT64_INFO.max)
            results.append(
                [
                    np.full(len(top_ids), query_id),
                    top_ids,
                    np.sign(scores - clipped),
                    clipped,
                ]
            )
        return pa.table(
            [np.concatenate(chunks).astype(np.int64) for chunks in zip(*results)],
            schema.names,
        )

    return cogroup_with_reference(
        requests,
        pages.select(*PAGE_KEY, "ids", "vectors"),
        PAGE_KEY,
        score_page,
        schema,
    )
