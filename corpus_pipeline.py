"""Pipeline from raw documents to training tokens: quality filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory, which
provides the `labels` and `benchmark` tables. Every stage except the last preserves its input schema.
Rows with a null id are dropped, and duplicate ids are resolved by keeping the row with the maximum
text value. Null text is treated as an empty string, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seatlake.llm.corpus import (
    deduplicate_by_id,
    read_corpus,
    read_table,
    store,
    exclude_documents,
)
from seatlake.llm.decontamination import find_contamination
from seatlake.llm.mixing import fit_mixture
from seatlake.llm.quality import filter_by_grade
from seatlake.llm.queries import (
    CLEAN_GRADE,
    LANGUAGE_WEIGHTS,
    export_tokens,
    train_language_classifier,
    train_quality_model,
)
from seatlake.llm.simhash import find_near_duplicate_groups


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier scores as more likely junk or toxic than clean."""
    return filter_by_grade(docs, train_quality_model(spark, sf_dir), CLEAN_GRADE)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    duplicate_groups = find_near_duplicate_groups(docs, shingle_words=3, max_distance=2)
    return exclude_documents(
        deduplicate_by_id(docs), duplicate_groups.filter("doc_id != component_id")
    )


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    overlaps = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(deduplicate_by_id(docs), overlaps.filter("contaminated"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the largest sample that matches the target language weights without upsampling."""
    return fit_mixture(
        docs, train_language_classifier(spark, sf_dir), LANGUAGE_WEIGHTS, max_rate=1.0
    ).resample(docs)


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write Arrow token files and return each document's `start`, `n_tokens` and `ids_crc32`, read back from them."""
    return export_tokens(docs, folder)


STAGES = [
    ("quality_classifier", keep_clean),
    ("simhash_near_dedup", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_overlaps),
    ("mixing", mix_languages),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on `documents`, saving intermediate results as Parquet and token files to `folder`."""
    docs = read_corpus(spark, sf_dir)
    *filter_stages, (_, export_stage) = STAGES
    for _, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir))
    return export_stage(spark, docs, sf_dir, folder)
