"""Queries that run each corpus operator on the input tables, as functions of `(spark, data_dir)`.

Texts, ids and spans are reduced to digests so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    assert_true,
    col,
    concat_ws,
    crc32,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
)

from leaselake.llm import bpe
from leaselake.llm.columns import text_or_empty
from leaselake.llm.decontamination import find_contamination
from leaselake.llm.licenses import scan_licenses
from leaselake.llm.line_dedup import drop_common_lines
from leaselake.llm.minhash import MinHashConfig
from leaselake.llm.near_duplicates import cluster_near_duplicates
from leaselake.llm.pseudo_likelihood import score_documents, train_masked_model
from leaselake.llm.quality import evaluate_quality
from leaselake.llm.secret_model import build_labelled_samples, train_secret_model
from leaselake.llm.sharding import shuffle_into_shards
from leaselake.llm.warc import read_archives, write_archives
from leaselake.workspace import new_run_folder

N_SHARDS = 40


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `benchmark` or `pages` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir)
    encoded = bpe.encode(
        docs, bpe.load_vocabulary(spark), packed=True, decode_again=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum, using 40 shards balanced by row count."""
    content = text_or_empty("text").cast("binary")
    return shuffle_into_shards(read_corpus_table(spark, data_dir), N_SHARDS).select(
        "doc_id",
        (octet_length(content).cast("long") + 16).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the benchmark items matched."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def pseudo_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked model trained on the whole corpus."""
    docs = read_corpus_table(spark, data_dir)
    return score_documents(docs, train_masked_model(docs))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each page to a WARC archive and read it back. A corrupt record fails the query."""
    pages = read_corpus_table(spark, data_dir, "pages")
    records = read_archives(write_archives(pages, new_run_folder(spark, "archives")))
    id_type = pages.schema["page_id"].dataType
    error_message = concat_ws(" ", "archive", lit("at"), "offset", "error")
    return records.filter(isnull(assert_true(isnull("error"), error_message))).select(
        col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        col("refers_to").cast(id_type),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, boilerplate word count and quality flags."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "n_dropped_words", "depleted"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (four-word shingles) and whether it is kept."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir), MinHashConfig(shingle_words=4)
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines shared by ten or more documents; return line counts and a clean text digest."""
    deduplicated = drop_common_lines(read_corpus_table(spark, data_dir))
    digest = sha2("clean_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_lines", "n_dropped", digest)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions and labels, and all detected licenses."""
    base_matches = F.filter("matches", lambda match: match.is_base)
    return scan_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.first_word).alias("first_word"),
        array_max(base_matches.first_word).alias("last_word"),
        array_join(array_sort(array_distinct(base_matches.label)), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )
