"""Main-text extraction with site style trees (Yi, Liu and Li, 2003).

Each host's pages are merged into one tree by counting every node's presentation styles (child
element types) and contents (text blocks). A node with the same layout and text on many pages
carries little information, so its subtree is removed from every page. Boilerplate blocks, which
appear alongside unique text on nearly all pages, are also removed. Pages that differ only in site
chrome or digits, such as recrawls of the same article, are deduplicated before counting.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    min_by,
    pmod,
    when,
    xxhash64,
)

from tallyforge.llm.arrays import to_strings
from tallyforge.llm.dom import Page, digest
from tallyforge.llm.main_text import extract_content_blocks, main_text, read_page
from tallyforge.llm.steps import as_arrow_schema, map_batches, map_groups, store
from tallyforge.llm.urls import url_host
from tallyforge.operators.joins import broadcast_if_small, join_materialized

NOISE_THRESHOLD = 0.3
# Weight of subtree content in a node's importance; its own presentation gets the remainder.
ATTENUATION = 0.9
# Keep subtrees with at least this fraction of the site's information, regardless of boilerplate.
MAIN_PATH_RATIO = 0.1
# A block is boilerplate if it is on at least this fraction and number of the pages with its node.
BOILERPLATE_RATIO = 0.9
BOILERPLATE_MIN_PAGES = 5
# Larger trees are aggregated in multiple passes, which does not affect the result.
NODES_PER_TASK = 50_000
# Hosts with more noisy nodes than this use per-page node lists instead of one list per host.
NODES_PER_LIST = 1_000
NODE_COLUMNS = ["host", "node", "parent", "depth"]
OBSERVATION_SCHEMA = (
    "host string, page bigint, story bigint, seen array<struct<node bigint, parent bigint, "
    "depth int, is_style boolean, feature bigint, chars bigint, page_chars bigint>>"
)


def extract_main_text(
    pages: DataFrame, threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Extract each page's main text, returning `page_id`, `url`, `text` and `n_chars`.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a blank line. Null or empty HTML, or a page with no article, produces an empty string.
    Long, deeply nested or malformed markup is parsed in full. Pages without a host are processed
    using only their own markup. Subtrees with importance equal to `threshold` are kept.

    Every input row produces one output row, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces an empty result.
    """
    pages_with_host = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        col("html").cast("string"),
        url_host("url").alias("host"),
    )
    features = store(count_shared_features(pages_with_host))
    trees = store(build_style_trees(features))
    noise_df = store(
        find_noisy_branches(trees, threshold).union(
            find_boilerplate_blocks(features, trees)
        )
    )

    def extract_texts(batch: pa.RecordBatch) -> Sequence:
        noisy_nodes = (set(nodes.as_py() or ()) for nodes in batch["noisy_nodes"])
        texts = list(
            map(main_text, map(read_page, to_strings(batch["html"])), noisy_nodes)
        )
        return batch["page_id"], batch["url"], texts, [len(text) for text in texts]

    schema = "page_id bigint, url string, text string, n_chars bigint"
    return map_batches(
        _with_noisy_nodes(pages_with_host, noise_df),
        extract_texts,
        schema,
        sized_by="html",
    )


def count_shared_features(pages: DataFrame) -> DataFrame:
    """Count pages per host, node and feature (style or text block), dropping single-page blocks."""
    valid_pages = pages.filter(col("host") != "").select("host", "html", _page_key())

    def extract_features(batch: pa.RecordBatch) -> Sequence:
        fingerprints, observations = [], []
        for page in map(read_page, to_strings(batch["html"])):
            content = "\n".join(block.text for block in extract_content_blocks(page))
            layout = page.elements[page.blocks[0].element].node if page.blocks else 0
            fingerprints.append(digest(f"{layout} {re.sub('[0-9]+', '', content)}"))
            page_chars = sum(len(block.text) for block in page.blocks)
            observations.append(
                [(*row, page_chars) for row in _extract_observations(page)]
            )
        return batch["host"], batch["page"], fingerprints, observations

    return (
        map_batches(valid_pages, extract_features, OBSERVATION_SCHEMA, sized_by="html")
        .groupBy("host", "story")
        .agg(min_by("seen", "page").alias("seen"))
        .select("host", inline("seen"))
        .groupBy(*NODE_COLUMNS, "is_style", "feature")
        .agg(
            count("*").alias("pages"),
            F.sum("chars").alias("chars"),
            F.sum("page_chars").alias("page_chars"),
        )
        .filter(col("is_style") | (col("pages") > 1))
    )


def build_style_trees(features: DataFrame) -> DataFrame:
    """Build each host's style tree, using each node's page count as the log base for entropy.

    `presentation` is the entropy of a node's styles. `repeated` is the node's character count, with
    each block weighted by the entropy of its distribution over pages. Nodes found on only one page
    are omitted: all of their text is informative and is already counted in the parent's `chars`.
    """
    is_style, pages, chars = map(col, ("is_style", "pages", "chars"))
    nodes = features.groupBy(NODE_COLUMNS).agg(
        F.sum(when(is_style, pages)).alias("pages"),
        F.sum(when(is_style, pages * log(pages))).alias("style_logs"),
        F.sum(when(is_style, chars)).alias("chars"),
        F.sum(when(is_style, col("page_chars"))).alias("page_chars"),
        F.sum(when(is_style, 0).otherwise(chars * log(pages))).alias("content_logs"),
    )
    style_entropy = log(pages) - col("style_logs") / pages
    return nodes.filter(pages > 1).select(
        *(*NODE_COLUMNS, "pages", "chars", "page_chars"),
        (style_entropy / log(pages)).alias("presentation"),
        (col("content_logs") / log(pages)).alias("repeated"),
    )


def find_boilerplate_blocks(features: DataFrame, trees: DataFrame) -> DataFrame:
    """Return the `host` and key of each boilerplate block."""
    frequent_blocks = features.filter(
        ~col("is_style") & (col("pages") >= BOILERPLATE_MIN_PAGES)
    )
    page_counts = trees.select("host", "node", col("pages").alias("node_pages"))
    is_boilerplate = col("pages") >= BOILERPLATE_RATIO * col("node_pages")
    return (
        frequent_blocks.join(page_counts, ["host", "node"])
        .filter(is_boilerplate)
        .select("host", "feature")
    )


def compute_node_importance(trees: DataFrame) -> DataFrame:
    """Compute each node's composite `importance` bottom-up."""
    bands = []
    for min_depth, max_depth, max_nodes in _depth_bands(trees):
        nodes = trees.filter(col("depth").between(min_depth, max_depth)).withColumn(
            "noise", lit(0.0)
        )
        if bands:
            nodes = _join_child_totals(
                nodes, bands[-1].filter(col("depth") == max_depth + 1)
            )
        salt = pmod("node", lit(1 + max_nodes // NODES_PER_TASK))
        bands.append(
            store(_roll_up_importance(nodes.withColumn("part", xxhash64("host", salt))))
        )
    return reduce(DataFrame.union, bands)


def find_noisy_branches(
    trees: DataFrame, threshold: float = NOISE_THRESHOLD
) -> DataFrame:
    """Return the `host` and `node` of subtrees below `threshold`, excluding the main content path.

    Information is compared per page so that the main content path of a rare layout is also kept.
    """
    nodes = compute_node_importance(trees)
    information = col("chars") - col("repeated")
    pages = col("pages")
    site_means = nodes.filter(col("depth") == 0).select(
        "host", (information / pages).alias("mean")
    )
    page_information = least(col("mean") * pages, col("page_chars") - col("repeated"))
    candidates = nodes.filter(col("importance") < threshold)
    min_information = MAIN_PATH_RATIO * greatest(page_information, lit(1))
    return (
        candidates.join(site_means, "host")
        .filter(information < min_information)
        .select("host", "node")
    )


def _depth_bands(trees: DataFrame) -> list[tuple[int, int, int]]:
    """Group tree levels into (min depth, max depth, per-host node bound) bands, deepest first.

    Only a single-level band can span multiple tasks, since its nodes are independent.
    """
    widths = (
        trees.groupBy("host", "depth").count().groupBy("depth").max("count").collect()
    )
    bands = []
    for depth, width in sorted(widths, reverse=True):
        if bands and bands[-1][2] + width < NODES_PER_TASK:
            bands[-1] = (depth, bands[-1][1], bands[-1][2] + width)
        else:
            bands.append((depth, depth, width))
    return bands or [(0, 0, 0)]


def _join_child_totals(nodes: DataFrame, children: DataFrame) -> DataFrame:
    totals = children.groupBy("host", col("parent").alias("node")).agg(
        F.sum("noise").alias("noise"), F.sum("repeated").alias("below")
    )
    return (
        nodes.drop("noise")
        .join(totals, ["host", "node"], "left")
        .fillna(0, ["noise", "below"])
    )


def _roll_up_importance(nodes: DataFrame) -> DataFrame:
    """Compute each node's `importance` and its subtree's `noise` and `repeated` character counts."""
    schema = (
        "host string, node bigint, parent bigint, depth int, pages bigint, chars bigint, "
        "page_chars bigint, importance double, noise double, repeated double"
    )
    column_names = as_arrow_schema(schema).names

    def roll_up_group(group: pa.RecordBatch) -> Sequence:
        rows = sorted(group.to_pylist(), key=lambda node: -node["depth"])
        noise = defaultdict(float)
        repeated = defaultdict(float)
        for node in rows:
            node_id = node["node"]
            chars = max(1, node["chars"])
            content_score = (
                1 - (noise[node_id] + node["noise"] + node["repeated"]) / chars
            )
            node["importance"] = (1 - ATTENUATION) * node[
                "presentation"
            ] + ATTENUATION * content_score
            node["noise"] = node["chars"] * (1 - max(content_score, node["importance"]))
            node["repeated"] += repeated[node_id] + node.get("below", 0)
            noise[node["parent"]] += node["noise"]
            repeated[node["parent"]] += node["repeated"]
        return [[node[name] for node in rows] for name in column_names]

    return map_groups(nodes, "part", roll_up_group, schema)


def _with_noisy_nodes(pages: DataFrame, noise_df: DataFrame) -> DataFrame:
    """Add `noisy_nodes`, collected per host, or per page for hosts exceeding `NODES_PER_LIST`."""
    node_set = collect_set("node").alias("noisy_nodes")
    large_hosts = store(
        noise_df.groupBy("host").count().filter(col("count") > NODES_PER_LIST)
    )
    noise_by_host = store(
        noise_df.join(large_hosts, "host", "left_anti").groupBy("host").agg(node_set)
    )
    with_host_noise = join_materialized(pages, noise_by_host, ["host"])
    if large_hosts.isEmpty():
        return with_host_noise

    def extract_node_keys(batch: pa.RecordBatch) -> Sequence:
        parsed_pages = map(read_page, to_strings(batch["html"]))
        nodes = [
            list(
                {
                    *(element.node for element in page.elements),
                    *map(page.block_key, page.blocks),
                }
            )
            for page in parsed_pages
        ]
        return batch["host"], batch["page"], nodes

    large_host_pages = join_materialized(
        pages, large_hosts, ["host"], "left_semi"
    ).select("host", "html", _page_key())
    page_nodes = map_batches(
        large_host_pages,
        extract_node_keys,
        "host string, page bigint, node array<bigint>",
        "html",
    )
    noisy_nodes = page_nodes.withColumn("node", explode("node")).join(
        noise_df, ["host", "node"]
    )
    noise_by_page = broadcast_if_small(
        store(noisy_nodes.groupBy("page").agg(node_set.alias("own_nodes")))
    )
    joined_df = with_host_noise.select("*", _page_key()).join(
        noise_by_page, "page", "left"
    )
    return joined_df.withColumn("noisy_nodes", coalesce("noisy_nodes", "own_nodes"))


def _page_key() -> Column:
    return xxhash64("host", "html").alias("page")


def _extract_observations(page: Page) -> list[tuple]:
    """Return one style row per node and one content row per distinct text block in that node."""
    element_chars, block_chars = Counter(), Counter()
    for block in page.blocks:
        element_chars[block.element] += len(block.text)
        block_chars[page.elements[block.element].node, page.block_key(block)] += len(
            block.text
        )

    positions = {}
    styles = defaultdict(set)
    node_chars = Counter()
    for element, total in zip(page.elements, page.totals(element_chars)):
        parent = page.elements[element.parent].node if positions else None
        positions[element.node] = (
            element.node,
            parent,
            positions[parent][2] + 1 if positions else 0,
        )
        styles[element.node].update(element.children)
        node_chars[element.node] += total
    layouts = {
        node: digest(" ".join(sorted(child_types)))
        for node, child_types in styles.items()
    }
    return [
        *(
            (*positions[node], True, layout, node_chars[node])
            for node, layout in layouts.items()
        ),
        *(
            (*positions[node], False, feature, size)
            for (node, feature), size in block_chars.items()
        ),
    ]
