"""Grade documents by ordinal regression on hashed text features.

A single weight vector scores a text, and ordered thresholds on that score give the probability of
each grade. These determine the expected grade and the probability of reaching a minimum grade.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, sqrt, stddev_pop, when

from seatlake.llm.arrays import (
    TokenizedTexts,
    run_start_mask,
    chunks,
    split_normalized_words,
    hash_integers,
    window_hashes,
)
from seatlake.llm.corpus import (
    sample_labelled_documents,
    compute_text_metrics,
    store,
    select_texts,
)
from seatlake.llm.ordinal import fit_cumulative_link, sigmoid

MAX_EXAMPLES, MAX_FEATURES = 10_000, 1024
# To be selected, a feature must occur in this many examples and correlate with the residuals at this z-score.
MIN_SUPPORT, MIN_EVIDENCE = 3, 3.0
# Fraction of the features selected in each pass, based on the current model's residuals.
PASS_FEATURE_FRACTIONS = (1 / 8, 7 / 8)

# Byte lengths of the word prefixes used to approximate stems.
STEM_LENGTHS = (4, 5, 6, 7)
# A feature's value is sqrt(frequency / SATURATION_FREQUENCY), capped at 1, so it does not grow with text length.
SATURATION_FREQUENCY = 0.01
# Each surface metric produces one feature for each of these thresholds that it reaches.
SURFACE_FEATURE_LEVELS = np.array([0.03, 0.06, 0.12, 0.2, 0.3, 0.45, 0.6, 0.8])
# Byte classes measured as a fraction of the text: uppercase letters, digits, symbols rare in prose, and newlines.
BYTE_CLASSES = (
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"!#$%&*+<=>@[\\]^_`{|}~",
    b"\n",
)
FEATURE_SCREEN_SIZE = 1 << 18


def _surface_features(
    texts: Sequence[bytes], words: TokenizedTexts, hashes: np.ndarray
) -> np.ndarray:
    """Return each text's fractions of consecutive duplicate words, repeated word trigrams and each byte class."""
    trigram_starts = np.flatnonzero(words.fits(3))
    trigram_keys = np.sort(
        words.owners[trigram_starts] << 40
        | (window_hashes(hashes, 3)[trigram_starts] >> 24).view(np.int64)
    )
    repeats = [
        words.owners[1:][(hashes[1:] == hashes[:-1]) & words.fits(2)],
        trigram_keys[~run_start_mask(trigram_keys)] >> 40,
    ]
    fractions = [
        np.bincount(text_indices, minlength=len(texts)) / np.maximum(words.counts, 1)
        for text_indices in repeats
    ]
    text_lengths = np.array([len(text) for text in texts])
    for byte_class in BYTE_CLASSES:
        fractions.append(
            (text_lengths - [len(text.translate(None, byte_class)) for text in texts])
            / np.maximum(text_lengths, 1)
        )
    return np.column_stack(fractions)


def _feature_occurrences(
    texts: Sequence[bytes], words: TokenizedTexts
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each feature family, yield its occurrences' text indices and hashes, and the per-text occurrence weight."""
    hashes = words.hashes()
    occurrence_weights = 1 / np.maximum(words.counts, 1)
    yield words.owners, hashes, occurrence_weights
    prefixes = words.heads()
    word_lengths = words.ends - words.starts
    for stem_length in STEM_LENGTHS:
        word_indices = np.flatnonzero(word_lengths >= stem_length)
        yield words.owners[word_indices], hash_integers(
            prefixes[word_indices] << 64 - 8 * stem_length
        ), occurrence_weights
    text_indices, metric_indices, level_indices = np.nonzero(
        _surface_features(texts, words, hashes)[:, :, None] >= SURFACE_FEATURE_LEVELS
    )
    yield text_indices, hash_integers(
        hash_integers(metric_indices * len(SURFACE_FEATURE_LEVELS) + level_indices)
    ), np.ones(len(texts))


def extract_text_features(
    texts: Sequence[bytes], selected_hashes: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the text index, hash and value of each feature, optionally restricted to `selected_hashes`."""
    prefilter = np.full(FEATURE_SCREEN_SIZE, selected_hashes is None)
    if selected_hashes is not None:
        prefilter[selected_hashes & (FEATURE_SCREEN_SIZE - 1)] = True
    occurrences = []
    for text_indices, hashes, occurrence_weights in _feature_occurrences(
        texts, split_normalized_words(texts)
    ):
        candidates = np.flatnonzero(
            prefilter[hashes.view(np.int64) & (FEATURE_SCREEN_SIZE - 1)]
        )
        occurrences.append(
            (
                text_indices[candidates],
                hashes.view(np.int64)[candidates],
                occurrence_weights[text_indices[candidates]],
            )
        )
    text_indices, hashes, frequencies = map(np.concatenate, zip(*occurrences))
    unique_hashes, feature_indices = np.unique(hashes, return_inverse=True)
    cells, cell_indices = np.unique(
        feature_indices * len(texts) + text_indices, return_inverse=True
    )
    values = np.sqrt(
        np.minimum(np.bincount(cell_indices, frequencies) / SATURATION_FREQUENCY, 1)
    )
    feature_indices, text_indices = np.divmod(cells, len(texts))
    selection = (
        slice(None)
        if selected_hashes is None
        else np.isin(unique_hashes, selected_hashes)[feature_indices]
    )
    return (
        text_indices[selection],
        unique_hashes[feature_indices[selection]],
        values[selection],
    )


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model with `weights` for sorted feature `hashes` and `thresholds` between ascending `grades`."""

    hashes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def chances(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return the probability of each grade for each text."""
        text_indices, hashes, values = extract_text_features(texts, self.hashes)
        scores = np.bincount(
            text_indices,
            values * self.weights[np.searchsorted(self.hashes, hashes)],
            len(texts),
        )
        return -np.diff(sigmoid(scores[:, None] - self.thresholds), prepend=1, append=0)


def _select_features(
    examples: DataFrame, model: QualityModel, limit: int
) -> np.ndarray:
    """Return the hashes of the features most correlated with the model's residuals."""

    def compute_residuals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            expected = model.chances(chunk["text"].to_pylist()) @ model.grades
            yield pa.record_batch(
                {"text": chunk["text"], "error": chunk["grade"].to_numpy() - expected}
            )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in compute_residuals(batches):
            text_indices, hashes, values = extract_text_features(
                chunk["text"].to_pylist()
            )
            starts, residuals = (
                np.flatnonzero(run_start_mask(hashes)),
                chunk["error"].to_numpy()[text_indices] - mean,
            )
            terms = {
                "n": np.ones_like(values),
                "x": values,
                "xx": values**2,
                "xy": values * residuals,
            }
            yield pa.record_batch(
                {"hash": hashes[starts]}
                | {k: np.add.reduceat(v, starts) for k, v in terms.items()}
            )

    moments = F.count("*"), avg("error"), stddev_pop("error") + 1e-9
    count, mean, stddev = (
        examples.mapInArrow(compute_residuals, "text binary, error double")
        .agg(*moments)
        .first()
    )
    features = examples.mapInArrow(
        compute_partial_sums, "hash long, n double, x double, xx double, xy double"
    ).groupBy("hash")
    z_score = (
        F.abs(F.sum("xy")) / stddev / sqrt(F.sum("xx") - F.sum("x") ** 2 / count + 1e-6)
    )
    scored = features.agg(
        when(F.sum("n") >= MIN_SUPPORT, F.round(z_score, 6)).alias("evidence")
    )
    top_features = (
        scored.filter(col("evidence") >= MIN_EVIDENCE)
        .orderBy(desc("evidence"), "hash")
        .limit(limit)
    )
    return top_features.toArrow()["hash"].to_numpy()


def _fit_on_features(
    examples: DataFrame, selected_hashes: np.ndarray, grades: np.ndarray
) -> QualityModel:
    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            text_indices, hashes, values = extract_text_features(
                chunk["text"].to_pylist(), selected_hashes
            )
            matrix = np.zeros((chunk.num_rows, len(selected_hashes)), np.float32)
            matrix[text_indices, np.searchsorted(selected_hashes, hashes)] = values
            yield chunk.select(["doc_id", "grade"]).append_column(
                "row", pa.array([row.tobytes() for row in matrix])
            )

    table = (
        examples.mapInArrow(vectorize, "doc_id long, grade long, row binary")
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(b"".join(table["row"].to_pylist()), np.float32).reshape(
        table.num_rows, len(selected_hashes)
    )
    weights, thresholds = fit_cumulative_link(
        features, np.searchsorted(grades, table["grade"].to_numpy())
    )
    return QualityModel(
        selected_hashes[weights != 0], weights[weights != 0], thresholds, grades
    )


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> QualityModel:
    """Fit a model on `ratings` of `doc_id` and integer `grade` (higher is better). Null grades are ignored.

    At most `max_examples` ratings are used, sampled by id hash. Spark selects the `max_features`
    most informative features, which bounds the training matrix at 40 MB by default. The second
    selection pass finds features for rare defects, which common defects outrank in the first.
    If there is only one distinct grade, the model predicts it for every text.
    """
    labels = ratings.select("doc_id", col("grade").cast("long")).dropna()
    examples = store(
        sample_labelled_documents(select_texts(documents), labels, max_examples)
    )
    grades = np.sort(examples.select("grade").distinct().toArrow()["grade"].to_numpy())
    selected_hashes = np.empty(0, np.int64)
    model = QualityModel(selected_hashes, np.empty(0), np.empty(0), grades[:1])
    for fraction in PASS_FEATURE_FRACTIONS if len(grades) > 1 else ():
        selected_hashes = np.union1d(
            selected_hashes,
            _select_features(examples, model, int(fraction * max_features)),
        )
        model = _fit_on_features(examples, selected_hashes, grades)
    return model


def _predict_grades(
    documents: DataFrame, model: QualityModel, min_grade: int, with_rows: bool = False
) -> DataFrame:
    grades = model.grades if len(model.grades) else np.array([min_grade])

    def predict(chunk: pa.RecordBatch) -> dict[str, np.ndarray]:
        probabilities = model.chances(chunk["text"].to_pylist())
        return {
            "expected_grade": probabilities @ grades,
            "tail_probability": probabilities @ (grades >= min_grade),
        }

    return compute_text_metrics(
        documents, predict, "expected_grade double, tail_probability double", with_rows
    )


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each document's `doc_id`, `expected_grade`, `tail_probability` (grade >= `min_grade`) and `keep` flag.

    A text with no words or no known features scores zero. A model trained on no ratings predicts
    `min_grade` for every text. Ids and null texts follow the rules in `corpus`, and empty input
    yields no rows. No text is shuffled.
    """
    return _predict_grades(documents, model, min_grade).withColumn(
        "keep", col("tail_probability") >= min_probability
    )


def filter_by_grade(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the rows that `grade_documents` would keep, preserving all input columns. No text is shuffled."""
    graded = _predict_grades(documents, model, min_grade, with_rows=True)
    return graded.filter(col("tail_probability") >= min_probability).select("row.*")
