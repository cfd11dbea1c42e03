"""Parse JSON responses from the comment API, each containing one page of comment threads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    element_at,
    from_json,
    get,
    lit,
    posexplode_outer,
    size,
    split,
    substring_index,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from tallyforge.operators.columns import compute_once, other_columns
from tallyforge.sources.filesystem import source_file

# Response fields to parse. All other fields, including replies, are ignored.
COMMENT_SCHEMA = (
    "struct<textDisplay: string, authorDisplayName: string, publishedAt: string>"
)
THREAD_SCHEMA = f"struct<id: string, snippet: struct<topLevelComment: struct<snippet: {COMMENT_SCHEMA}>>>"
PAGES_SCHEMA_TEMPLATE = (
    "array<struct<nextPageToken: string, items: array<{}>, error: struct<message: string>, "
    "endOfBody: string>>"
)

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read responses from `<input_dir>/<video_id>/<page_id>.json`. Page IDs increase per video."""
    files = spark.read.text(f"{input_dir}/*/*.json", wholetext=True)
    path_parts = split(source_file(), "/")
    return files.select(
        substring_index(element_at(path_parts, -1), ".", 1)
        .cast("long")
        .alias("page_id"),
        element_at(path_parts, -2).alias("video_id"),
        col("value").alias("body"),
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's `state` and, for readable pages, its `items` and `next_token`.

    The state is `readable` if the body is a single valid JSON object with an `items` array, `error`
    if the object has an `error` object instead, and `broken` otherwise.
    """
    is_readable = col("_answer.items").isNotNull()
    state = when(is_readable, "readable").when(
        col("_answer.error").isNotNull(), "error"
    )
    return compute_once(
        pages, "_answer", _parse_single_json_object(col("body"))
    ).select(
        *pages.columns,
        state.otherwise("broken").alias("state"),
        "_answer.items",
        when(is_readable, col("_answer.nextPageToken")).alias("next_token"),
    )


def is_unreadable() -> Column:
    """Return a predicate for pages whose `state` indicates an error or malformed response."""
    return col("state") != "readable"


def find_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return pages with an error or malformed response, along with their `state`."""
    return parse_pages(pages).filter(is_unreadable()).select(*pages.columns, "state")


def flatten_comment_threads(
    pages: DataFrame, with_unreadable: bool = False
) -> DataFrame:
    """Flatten readable pages to one row per top-level comment. Missing fields are null.

    `with_unreadable` adds the `state` column and a row with null comment fields per unreadable page.
    """
    passthrough_columns = (
        other_columns(pages, "body", "page_token") + ["state"] * with_unreadable
    )
    threads = (
        parse_pages(pages)
        .select("*", posexplode_outer("items").alias("item_no", "thread"))
        .filter(col("item_no").isNotNull() | (is_unreadable() & lit(with_unreadable)))
    )
    comment = col("thread.snippet.topLevelComment.snippet")
    return threads.select(
        *passthrough_columns,
        "item_no",
        col("thread.id").alias("comment_id"),
        comment["authorDisplayName"].alias("author"),
        comment["textDisplay"].alias("raw_text"),
        comment["publishedAt"].alias("published_at"),
    )


def _parse_single_json_object(body: Column) -> Column:
    """Parse `body` with the declared schema, returning null unless it is exactly one JSON value.

    Spark's parsers ignore trailing content, so the body is wrapped in an array with a sentinel that
    must be the second and last element. The sentinel holds the body's hash so it cannot be forged.
    """
    body_hash = F.hex(xxhash64(body))
    wrapped = concat(lit("["), body, lit(',{"endOfBody":"'), body_hash, lit('"}]'))

    def parse_threads(page: Column) -> Column:
        threads = transform(page["items"], lambda item: from_json(item, THREAD_SCHEMA))
        return page.withField("items", threads)

    def has_valid_sentinel(values: Column) -> Column:
        return (size(values) == 2) & (get(values, 1)["endOfBody"] == body_hash)

    # Only from_json accepts duplicate keys. Parse items separately so one can't null the whole array.
    parsed = coalesce(
        try_variant_get(
            try_parse_json(wrapped), "$", PAGES_SCHEMA_TEMPLATE.format(THREAD_SCHEMA)
        ),
        transform(
            from_json(
                wrapped, PAGES_SCHEMA_TEMPLATE.format("string"), STRICT_JSON_OPTIONS
            ),
            parse_threads,
        ),
    )
    return get(get(F.filter(array(parsed), has_valid_sentinel), 0), 0)
