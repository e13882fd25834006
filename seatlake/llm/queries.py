"""Jobs that each apply one operator to the tables in a data directory and return a per-row report."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from seatlake.llm.corpus import (
    sample_labelled_documents,
    deduplicate_by_id,
    read_corpus,
    read_table,
)
from seatlake.llm.decontamination import find_contamination
from seatlake.llm.embedding_dedup import find_near_duplicate_vectors
from seatlake.llm.mixing import DomainModel, fit_domain_model, fit_mixture
from seatlake.llm.pii import detect_pii
from seatlake.llm.quality import QualityModel, fit_quality_model, grade_documents
from seatlake.llm.sharding import assign_shards
from seatlake.llm.simhash import find_near_duplicate_groups
from seatlake.llm.substring_dedup import remove_duplicate_passages
from seatlake.llm.suffix_dedup import remove_repeated_strings
from seatlake.llm.token_files import audit_token_files, write_token_files
from seatlake.session import new_scratch_path

BASE_PII_KINDS = ("email", "ip", "card", "phone")
NUM_SHARDS = 40
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

# A labelled document scores one point for being well formed and one for being non-toxic.
CLEAN_GRADE = 2

# Target token share per language, and the maximum training set size for the language classifier.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
MAX_LANGUAGE_EXAMPLES = 10_000


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model on grades 0 to 2, derived from the `quality` and `toxic` flags in `labels`."""
    ratings = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality + 1 - toxic AS grade"
    )
    return fit_quality_model(read_corpus(spark, data_dir), ratings)


def train_language_classifier(spark: SparkSession, data_dir: str) -> DomainModel:
    """Train a language classifier on the `lang` column of the documents listed in `labels`."""
    documents = deduplicate_by_id(
        read_corpus(spark, data_dir).selectExpr("doc_id", "text", "lang AS domain")
    )
    labelled_ids = read_table(spark, data_dir, "labels").select("doc_id")
    return fit_domain_model(
        sample_labelled_documents(documents, labelled_ids, MAX_LANGUAGE_EXAMPLES)
    )


def export_tokens(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token files, by default to a new folder under `spark.checkpoint.dir`, and report what they hold.

    The vocabulary is taken from `tokenizer_dir`, or else from the folder that `TOKENIZER_DIR` names.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_dir = output_dir or new_scratch_path(documents.sparkSession, "tokens")
    return audit_token_files(
        write_token_files(documents, output_dir, tokenizer_path, END_ID, by_word=True)
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.9, its duplicate group and whether it is kept."""
    return find_near_duplicate_vectors(read_corpus(spark, data_dir, "embeddings"))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize all documents into Arrow files, then read back each document's location and checksum."""
    return export_tokens(read_corpus(spark, data_dir))


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-document sampling rate and copy count that give each language its target token share."""
    mixture = fit_mixture(
        read_corpus(spark, data_dir),
        train_language_classifier(spark, data_dir),
        LANGUAGE_WEIGHTS,
    )
    return mixture.report().withColumn("posterior", array_max("posterior"))


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document has a word 13-gram matching a benchmark item with at most two mismatches."""
    return find_contamination(
        read_corpus(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of roughly equal byte size.

    `grown_shard` is null because bin packing does not define which rows would move to a 41st shard.
    """
    return assign_shards(read_corpus(spark, data_dir), NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "n_tokens",
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's expected grade and probability of being clean, with `keep` set at probability >= 0.5."""
    return grade_documents(
        read_corpus(spark, data_dir), train_quality_model(spark, data_dir), CLEAN_GRADE
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data in each document: counts and a digest of the four base kinds, then all spans and scores."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detect_pii(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ],
        sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_join(col("spans.score").cast("array<string>"), ",").alias("scores"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that occur more than once in the corpus."""
    return remove_repeated_strings(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def earlier_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 13-word passages that also occur in a document with a smaller id."""
    normalized_text = trim(
        regexp_replace("text", r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")
    )
    deduplicated = remove_duplicate_passages(read_corpus(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and its near-duplicate group (Hamming distance <= 2)."""
    return find_near_duplicate_groups(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )
