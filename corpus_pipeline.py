"""Corpus pipeline: quality filtering, line dedup, near-dedup, decontamination and BPE tokenization.

Each stage consumes the full output of the previous one. All but the last preserve the input schema.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from leaselake.llm import bpe
from leaselake.llm.columns import rewrite_text
from leaselake.llm.decontamination import decontaminate
from leaselake.llm.line_dedup import drop_common_lines
from leaselake.llm.near_duplicates import drop_near_duplicates
from leaselake.llm.quality import evaluate_quality
from leaselake.llm.queries import read_corpus_table
from leaselake.workspace import new_run_folder, write_and_reload


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate and drop short, repetitive or mostly boilerplate documents.

    Null and empty texts are dropped. Null ids and sources, duplicate rows and long texts get no
    special handling. Extra columns pass through regardless of name. Empty input gives empty output.
    """
    return rewrite_text(
        docs, lambda df: evaluate_quality(df).filter("kept"), "doc_id", "source"
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in ten or more documents, and drop documents left blank as a result.

    Texts that were already null or blank are unchanged. Null ids, duplicate rows and long texts get
    no special handling. Extra columns pass through regardless of name. Empty input gives empty
    output.
    """
    has_content = (col("n_dropped") == 0) | _has_word(col("clean_text"))
    return rewrite_text(
        docs, lambda df: drop_common_lines(df).filter(has_content), "doc_id"
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each cluster of documents linked by 80% five-word shingle similarity.

    Null and blank texts match nothing and are kept, non-null ids take precedence over null ids, and
    duplicate rows are kept once. Long texts are compared in full. Extra columns pass through
    regardless of name. Empty input gives empty output.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item.

    Null and empty texts are kept. Null ids, duplicate rows and long texts get no special handling.
    Extra columns pass through regardless of name. Empty input gives empty output.
    """
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `round_trips` (whether the ids decode to the original text).

    Null and empty texts have no tokens. No rows are dropped or truncated. Extra columns pass
    through unless they collide with these three or `decoded`. Empty input gives empty output.
    """
    encoded = bpe.encode(docs, bpe.load_vocabulary(spark), decode_again=True)
    round_trips = col("decoded") == coalesce("text", lit(""))
    return encoded.withColumn("round_trips", round_trips).drop("decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_common_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to shared storage and reading it back."""
    docs = read_corpus_table(spark, sf_dir)
    run_dir = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs


def _has_word(text: Column) -> Column:
    return text.rlike(r"[^\x20\x09-\x0D]")
