"""Jobs that run the corpus operators with production settings on the tables in a data directory.

Tokenizer files are loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from aulario.functions.constants import collection_literal
from aulario.llm.centroids import cluster_embeddings
from aulario.llm.columns import null_to_empty
from aulario.llm.divergence import compute_source_divergences
from aulario.llm.embedding_dedup import find_embedding_duplicates
from aulario.llm.fingerprints import compare_with_next
from aulario.llm.language import identify_language, fit_language_profiles
from aulario.llm.license_notices import BASE_PHRASES, NOTICES
from aulario.llm.licenses import scan_licenses
from aulario.llm.main_text import extract_main_text
from aulario.llm.mixing import mix_sources
from aulario.llm.near_dedup import find_near_duplicates
from aulario.llm.packing import pack_documents
from aulario.llm.secret_rules import BASE_RULES, RULES
from aulario.llm.secret_scan import scan_secrets
from aulario.llm.sharding import assign_shards
from aulario.llm.token_counts import count_tokens, max_prefix_length
from aulario.operators.partitioning import repartition_if_few_files

N_SHARDS = 8
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``pages`` or ``embeddings``, repartitioning if needed to use all cores."""
    return repartition_if_few_files(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity of at least 0.9 and mark the lowest id in each component as kept."""
    return find_embedding_duplicates(
        spark.read.parquet(f"{data_dir}/embeddings.parquet"), threshold=0.9
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses mentioned in each document and the word positions of the base phrases."""
    base_notice_ids = [NOTICES.index(phrase) for phrase in BASE_PHRASES]
    scanned = scan_licenses(read_corpus(spark, data_dir))
    return scanned.withColumn(
        "base", F.filter("matches", lambda match: match.notice.isin(base_notice_ids))
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus into a more balanced source mix of the same size."""
    mixed = mix_sources(read_corpus(spark, data_dir))
    return mixed.select(
        "doc_id", "source", "n_tokens", "epoch", "position", "weight", "exponent"
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, and add a text checksum."""
    docs = read_corpus(spark, data_dir).select(
        "doc_id", "text", crc32(null_to_empty("text")).alias("text_crc32")
    )
    return assign_shards(docs, N_SHARDS, keep_text=False).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, using profiles fitted with a third of the documents ``held_out``."""
    held_out = expr("crc32(string(doc_id)) % 3 <=> 1")
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every raw page."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "by_consensus"
    )


def fingerprint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and similarity to the next document, to reveal runs of templated text."""
    compared = compare_with_next(read_corpus(spark, data_dir))
    return compared.selectExpr(
        "doc_id", "lower(hex(fingerprint)) AS fingerprint", "next_id", "near_next"
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a similarity threshold of 0.8."""
    clusters = find_near_duplicates(
        read_corpus(spark, data_dir), threshold=0.8, shingle_words=5
    )
    return clusters.select("doc_id", "class_id", "kept")


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences, returning each chunk with its token ids and their checksum."""
    packed = pack_documents(
        docs,
        tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT,
        SEQUENCE_TOKENS,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return pack_for_training(read_corpus(spark, data_dir), tokenizer_dir).drop("ids")


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count, whether it exceeds 512, and how many code points fit within that limit."""
    return count_tokens(
        read_corpus(spark, data_dir), tokenizer_file(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        octet_length(null_to_empty("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
        max_prefix_length(TOKEN_LIMIT).alias("chars_within_limit"),
    )


def divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per language, each source's distance from every other source and its 50 most overrepresented terms."""
    return compute_source_divergences(
        read_corpus(spark, data_dir), min_docs=30, top_terms=50
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of eight k-means clusters after ten iterations, and add its centroid's digest."""
    clustering = cluster_embeddings(
        read_corpus(spark, data_dir, "embeddings"),
        n_clusters=8,
        n_dimensions=64,
        seed=3,
    )
    digests = [
        hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in clustering.centroids
    ]
    return clustering.members.withColumn(
        "centroid_sha256", get(collection_literal(digests, "array<string>"), "cluster")
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a span digest for the base kinds.

    Secret values are never included. For base kinds the span covers the full match, so an assignment's
    span starts at its keyword.
    """

    def to_report_entry(span: Column) -> Column:
        start = when(span.kind.isin(*base_kinds), span.match_start).otherwise(
            span.start
        )
        kind_order = array_position(lit([rule.kind for rule in RULES]), span.kind)
        return struct(
            start, kind_order, concat_ws(":", span.kind, start, span.end).alias("label")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(transform(spans, to_report_entry))["label"], ",")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )
