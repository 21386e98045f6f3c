"""Corpus jobs with their production settings, run on the `documents`, `pages` and `embeddings` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from tidyroll.llm.common.columns import select_with_barrier, coalesce_empty
from tidyroll.llm.credentials import CREDENTIAL_KINDS, find_credentials
from tidyroll.llm.dedup.texts import cluster_near_duplicates
from tidyroll.llm.dedup.vectors import find_near_duplicate_vectors
from tidyroll.llm.language import fit_language_model, predict_language
from tidyroll.llm.mixing import allocate_repeats, assign_cyclic_weights
from tidyroll.llm.packing.sequences import pack_by_retrieval
from tidyroll.llm.quality import build_vocabularies, evaluate_quality
from tidyroll.llm.warc.pages import archive_pages, read_pages
from tidyroll.llm.web.main_text import extract_main_text
from tidyroll.llm.web.urls import ALLOW, BLOCK, Rule, UrlPolicy, evaluate_urls
from tidyroll.session import repartition_small_scan
from tidyroll.sources.tables import read_table
from tidyroll.storage import scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (3, 1, 2)
URL_POLICY = UrlPolicy(
    rules=(
        Rule(ALLOW, "com"),
        Rule(BLOCK, "example.com", "/en/"),
        Rule(ALLOW, "www.example.com", "/en/"),
        Rule(BLOCK, "net", "/es/"),
        Rule(BLOCK, "net", "/fr/"),
    ),
    # Hostname keywords that indicate advertising, gambling, pornography, drug or piracy sites.
    blocked_words=(
        "ads",
        "adult",
        "bets",
        "betting",
        "casino",
        "pills",
        "poker",
        "porn",
        "spam",
        "warez",
        "xxx",
    ),
)


def retrieval_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack related documents into 2,048-token training sequences and return each piece's placement."""
    return packed_pieces(_read_documents(spark, data_dir)).drop("token_ids")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate documents to a mix 1.5 times the corpus size, repeating no source more than twice."""
    docs = _read_documents(spark, data_dir)
    return allocate_repeats(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are `held_out` from training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    prediction = predict_language(
        coalesce_empty("text"), fit_language_model(docs.where(~held_out))
    )
    predictions = repartition_small_scan(docs, "doc_id").select(
        "doc_id", held_out.alias("held_out"), prediction.alias("prediction")
    )
    return predictions.selectExpr(
        "doc_id", "ifnull(held_out, false) AS held_out", "prediction.*"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read back each page's record metadata."""
    folder = scratch_folder(spark, "archives")
    archive_pages(read_table(spark, data_dir, "pages"), folder)
    return read_pages(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, with counts and a digest of the kinds that need no confirmation."""
    matches = find_credentials(_read_documents(spark, data_dir), whole_matches=True)
    doc_spans = select_with_barrier(matches, "doc_id", spans=col("spans"))
    strong_kinds = [kind.name for kind in CREDENTIAL_KINDS if kind.strong]

    def filter_spans(*kind_names: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kind_names))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return doc_spans.select(
        "doc_id",
        *(
            size(filter_spans(name)).cast("bigint").alias(f"n_{name}")
            for name in strong_kinds
        ),
        sha2(format_spans(filter_spans(*strong_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link vectors with cosine similarity of at least 0.9 and return each vector's link count and cluster."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def minhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents using five-word shingles and a similarity of at least 0.8."""
    return cluster_near_duplicates(_read_documents(spark, data_dir)).select(
        "doc_id", "class_id", "kept"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    return extract_main_text(
        repartition_small_scan(read_table(spark, data_dir, "pages"), "page_id")
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the length, repetition and divergence checks."""
    docs = _read_documents(spark, data_dir)
    return evaluate_quality(docs, build_vocabularies(docs))


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's trust and distrust scores."""
    return evaluate_urls(read_table(spark, data_dir, "pages"), URL_POLICY)


def packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed pieces with a checksum of their token IDs. `tokenizer_dir` defaults to `$TOKENIZER_DIR`."""
    pieces = pack_by_retrieval(
        docs, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "row_id",
        "token_ids",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"), "doc_id")
