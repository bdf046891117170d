"""Predefined corpus queries over a directory of tables, each with a compact, comparable result.

The tables are ``documents (doc_id, text)``, ``labels (doc_id, quality, toxic)``, ``benchmark
(item_id, text)``, ``pages (page_id, url)`` and ``embeddings (vec_id, label, embedding)``.
"""

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm import (
    decontamination,
    embedding_dedup,
    line_dedup,
    packing,
    quality,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from chartlake.llm.personal_data.candidates import STRICT_GENERATORS
from chartlake.llm.personal_data.detection import find_personal_data, train_span_model
from chartlake.llm.personal_data.examples import generate_synthetic_annotations
from chartlake.llm.tables import QUALITY, TOXICITY, read_table
from chartlake.llm.tokens import ID_TYPE, tokenizer_path
from chartlake.llm.url_filter import ALLOW, BLOCK, UrlRule
from chartlake.sources.scratch import new_scratch_path

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
FILE_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to a model trained on their labels."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = url_filter.train_url_model(url_filter.label_by_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, model, URL_RULES).drop("url")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's lines that occur in earlier documents, and hash the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    deduplicated = line_dedup.drop_repeated_lines(docs, counts=True)
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic. A fifth of the labels are held out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train_toxicity_model(
        docs, TOXICITY.training_labels(spark, data_dir)
    )
    return TOXICITY.report(toxicity.score_toxicity(docs, model))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good. A quarter of the labels are held out."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.train_quality_model(docs, QUALITY.training_labels(spark, data_dir))
    return QUALITY.report(quality.score_quality(docs, model))


def token_file_index(
    spark: SparkSession, data_dir: str, output_path: str | None = None
) -> DataFrame:
    """Write token ids as ORC, then read back each document's offset, token count and checksum."""

    def compute_checksums(documents: pa.Array) -> pa.Array:
        token_arrays = (ids.values.to_numpy().astype(ID_TYPE) for ids in documents)
        return pa.array(map(zlib.crc32, token_arrays), pa.int64())

    path = output_path or new_scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(docs, path, tokenizer_path(FILE_TOKENIZER))
    checksum = F.arrow_udf(compute_checksums, "bigint")("ids").alias("ids_crc32")
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, docs: DataFrame | None = None
) -> DataFrame:
    """Tokenize and pack ``docs`` (default: all), returning each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents") if docs is None else docs
    pieces = packing.tokenize_and_split(docs, tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.group_by_simhash(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def similar_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's same-label near-duplicate count and the smallest id in its component."""
    return embedding_dedup.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's strict PII spans, plus all spans to redact."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(strict_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    strict_spans = F.filter("spans", lambda span: span["is_strict"])
    return find_personal_data(
        docs, train_span_model(generate_synthetic_annotations(spark))
    ).select(
        "doc_id",
        *(
            count_spans(generator.kind).alias(f"n_{generator.kind}")
            for generator in STRICT_GENERATORS
        ),
        F.sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
