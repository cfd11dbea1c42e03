"""Queries that run the corpus operators with production settings on a data directory's tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    size,
    transform,
)

from tallyforge.llm.butterfly import sha256
from tallyforge.llm.contamination import find_contamination
from tallyforge.llm.digests import digest_ids
from tallyforge.llm.language import fit_language_model, identify_language
from tallyforge.llm.manifest import build_manifest
from tallyforge.llm.near_duplicates import near_duplicate_groups
from tallyforge.llm.packing import pack_documents
from tallyforge.llm.piece_model import read_piece_model
from tallyforge.llm.prefix_trie import build_prefix_trie
from tallyforge.llm.quality import score_quality
from tallyforge.llm.repeated_passages import remove_repeated_passages
from tallyforge.llm.sentence_pieces import encode_documents
from tallyforge.llm.similar_embeddings import embedding_duplicate_groups
from tallyforge.llm.style_tree import extract_main_text
from tallyforge.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tallyforge.llm.url_labels import generate_seed_labels
from tallyforge.llm.vector_search import find_top_k_matches
from tallyforge.sources import filesystem
from tallyforge.sources.tables import read_table, repartition_small_scan

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT = 1
FOLDS = 5
QUERY_EVERY = 100
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = crc32(col("doc_id").cast("string")) % FOLDS == 0
    model = fit_language_model(docs.filter(~held_out))
    return identify_language(repartition_small_scan(docs, "doc_id"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings with a cosine similarity of at least 0.95."""
    return embedding_duplicate_groups(read_table(spark, data_dir, "embeddings"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 words that also appear in an earlier document."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "text", "removed_words", "passages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the quality of every document."""
    return quality_by_source(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "labels")
    )


def document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with the SentencePiece model and check that it round-trips."""
    model = read_piece_model(_resolve_tokenizer_path(SENTENCEPIECE_FILE, tokenizer_dir))
    return encode_documents(_read_documents(spark, data_dir), model)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `URL_RULES`, falling back to a model.

    The model is trained on the `url_labels` table if it exists, and otherwise on seed labels.
    """
    pages = read_table(spark, data_dir, "pages")
    label_paths = filesystem.glob(spark, f"{data_dir}/url_labels.parquet")
    labels = (
        read_table(spark, data_dir, "url_labels")
        if label_paths
        else generate_seed_labels(pages)
    )
    return filter_urls(pages, URL_RULES, labels)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours among all embeddings for every hundredth id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_top_k_matches(
        embeddings, embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, with a checksum of each chunk's token ids."""
    return training_pieces(_read_documents(spark, data_dir)).drop("ids")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a similarity of at least 0.75."""
    return near_duplicate_groups(_read_documents(spark, data_dir))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    contamination = find_contamination(_read_documents(spark, data_dir), benchmark)
    return contamination.select(
        *("doc_id", "n_words", "n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha256(array_join("item_ids", ",")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def trie_report(conversations: DataFrame, forks: DataFrame | None = None) -> DataFrame:
    """Return the prefix trie nodes, each with a digest of the conversations that end there."""
    nodes, ends, _ = build_prefix_trie(conversations, forks)
    node_keys = ["conv_id", "depth"]
    with_digests = nodes.join(
        digest_ids(ends, node_keys, "member_id", "ends_sha256"), node_keys, "left"
    )
    empty_digest = sha256(lit(""))
    return with_digests.drop("turn_ref").withColumn(
        "ends_sha256", coalesce("ends_sha256", empty_digest)
    )


def integrity_report(docs: DataFrame, delivered: DataFrame) -> DataFrame:
    """Verify a `delivered` copy against the manifest of `docs`, reporting each proof's digest."""
    siblings = transform("proof", lambda step: concat(step.before, step.after))
    proof_digest = sha256(array_join(siblings, "")).alias("proof_sha256")
    results = build_manifest(docs).verify(delivered)
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def quality_by_source(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score quality with `source` as the host and `lang` as the path, as documents have no URL."""
    return score_quality(docs, labels, host=col("source"), path=col("lang"))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode `docs` with the byte-level tokenizer and return the packed chunks with checksums."""
    chunks = pack_documents(
        docs, _resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir), END_OF_DOCUMENT
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
