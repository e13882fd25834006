"""Tests for quality grading, decontamination, domain mixing, sharding and the end-to-end corpus pipeline."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from seatlake.llm import mixing, ordinal, queries
from seatlake.llm.corpus import read_table
from seatlake.llm.decontamination import OverlapConfig, find_contamination
from seatlake.llm.quality import fit_quality_model, grade_documents
from seatlake.llm.sharding import write_shards
from tests.llm import plain
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_rows


def test_ordinal_regression_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2, -1, 0]
    thresholds = [-1, 0.5, 3]
    features = rng.normal(0.3, 1, (8000, 3))
    labels = np.searchsorted(thresholds, features @ weights + rng.logistic(size=8000))
    fitted_params = np.concatenate(ordinal.fit_cumulative_link(features, labels))
    assert fitted_params == pytest.approx([*weights, *thresholds], abs=0.15)


def test_quality_model_separates_clean_from_low_quality_and_toxic_on_holdout(
    spark, large_sample_dir
):
    labels_df = read_table(spark, large_sample_dir, "labels").selectExpr(
        "*", "quality + 1 - toxic AS grade"
    )
    documents_df = read_table(spark, large_sample_dir, "documents")
    model = fit_quality_model(
        documents_df, labels_df.where("doc_id % 3 > 0"), max_examples=2000
    )
    graded_pdf = (
        grade_documents(documents_df.where("doc_id % 3 = 0"), model, 2)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert graded_pdf.query("grade == 2").keep.mean() > 0.98
    assert (
        max(
            graded_pdf.query(condition).keep.mean()
            for condition in ("toxic == 1", "quality == 0")
        )
        < 0.07
    )
    assert (graded_pdf.expected_grade - graded_pdf.grade).abs().mean() < 0.05


def test_detects_contamination_with_up_to_two_substitutions_but_not_three(spark):
    item_words = generate_text(1, 13).split()
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    quotes = [
        ", ".join(
            "other" if n in positions else word.upper()
            for n, word in enumerate(item_words)
        )
        for positions in substitutions
    ]
    texts = [
        f"{generate_text(n, n % 9, 'ba do')} “{quote}” {generate_text(n, n % 4, 'ba do')}"
        for n, quote in enumerate(quotes)
    ]
    texts += [" ".join(item_words[:7]), " ".join(item_words[7:])]
    benchmark_df = spark.createDataFrame(
        [(5, " ".join(item_words))], "item_id long, text string"
    )
    contaminated_df = find_contamination(
        create_documents_df(spark, texts).coalesce(1).sort("doc_id"), benchmark_df
    ).where("contaminated")
    assert_rows(
        contaminated_df,
        [
            (n, True, 13 - len(positions), 5)
            for n, positions in enumerate(substitutions)
            if len(positions) <= 2
        ],
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=["111111"])


@pytest.mark.parametrize("max_rate", [1.0, 4.0])
def test_sampling_rates_meet_token_targets_for_mixed_domain_documents(
    spark, monkeypatch, max_rate
):
    monkeypatch.setattr(mixing, "STEPS_PER_STORE", 5)
    rng = np.random.default_rng(0)
    token_counts = rng.integers(0, 500, 400)
    posterior = rng.dirichlet([1.0, 0.4, 0.3], 400)
    df = spark.createDataFrame(
        pa.table({"n_tokens": token_counts, "posterior": list(posterior)})
    ).coalesce(2)
    targets = np.array([0.35, 0.35, 0.3]) * token_counts.sum() * max_rate * 0.55
    rates_pdf = df.withColumn(
        "rate",
        mixing.fit_sampling_rate(
            df, token_counts @ posterior, targets, max_rate, 1e-3, 100
        ),
    ).toPandas()
    assert (rates_pdf.rate.min(), rates_pdf.rate.max()) == (0, max_rate)
    assert (rates_pdf.rate * rates_pdf.n_tokens) @ np.stack(
        rates_pdf.posterior
    ) == pytest.approx(targets, rel=0.004)


def test_mixture_upsamples_rare_domain_and_splits_bilingual_posterior(spark):
    text_a, text_b = (
        lambda seed, syllables=syllables: generate_text(seed, 60, syllables)
        for syllables in ("ka lo", "ne su")
    )
    examples_df = spark.createDataFrame(
        [(text_a(0), "a"), (text_b(0), "b"), ("lost", None)],
        "text string, domain string",
    )
    documents_df = create_documents_df(
        spark,
        [
            f"{text_a(0)} {text_b(0)}",
            *map(text_a, range(300)),
            *map(text_b, range(100)),
        ],
    )
    mixture = mixing.fit_mixture(
        documents_df,
        mixing.fit_domain_model(examples_df),
        {"a": 1, "b": 1, "absent": 5},
    )
    report_pdf = mixture.report().toPandas().set_index("doc_id")
    assert list(report_pdf.posterior[0]) == pytest.approx([0.5, 0.5], abs=0.01)
    assert report_pdf.groupby("domain").copies.sum().to_dict() == pytest.approx(
        {"a": 200, "b": 200}, rel=0.1
    )
    assert_rows(
        mixture.resample(documents_df).groupby("doc_id").count(),
        report_pdf.query("copies > 0").copies.items(),
    )


def test_shards_balance_bytes_words_and_rows_and_split_only_oversized_groups(
    spark, tmp_path
):
    texts = (
        [generate_text(seed, 1 + seed % 70) for seed in range(3000)]
        + [generate_text(1, 30)] * 40
        + [generate_text(2, 35)] * 1500
    )
    write_shards(create_documents_df(spark, texts), str(tmp_path / "shards"), 5)
    sharded_pdf = (
        spark.read.parquet(str(tmp_path / "shards"))
        .select("shard", "slot", "document.*")
        .toPandas()
    )
    assert sharded_pdf.sort_values("doc_id").text.tolist() == texts
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )
    assert sharded_pdf.groupby("text").shard.nunique().loc[
        lambda num_shards: num_shards > 1
    ].index.tolist() == [generate_text(2, 35)]
    metric_by_max_skew = {
        1.01: lambda text: len(text.encode()) + 16,
        1.02: lambda text: len(text.split()),
        1.1: lambda text: 1,
    }
    for max_skew, metric in metric_by_max_skew.items():
        shard_sizes = sharded_pdf.text.map(metric).groupby(sharded_pdf.shard).sum()
        assert (
            len(shard_sizes) == 5 and shard_sizes.max() < max_skew * shard_sizes.min()
        )


def test_pipeline_tokenizes_clean_deduplicated_decontaminated_documents(spark, samples):
    data_dir = samples / "sf0.01"
    documents_pdf, labels_pdf, benchmark_pdf = (
        pq.read_table(data_dir / f"{name}.parquet").to_pandas()
        for name in ("documents", "labels", "benchmark")
    )
    output_table = corpus_pipeline.run(spark, str(data_dir)).toArrow()
    selected_pdf = documents_pdf[
        documents_pdf.doc_id.isin(output_table["doc_id"].to_pylist())
    ]
    assert_rows(
        output_table,
        plain.tokenize_documents(list(zip(selected_pdf.doc_id, selected_pdf.text))),
    )
    assert (
        selected_pdf.text.is_unique
        and selected_pdf.merge(labels_pdf).query("quality == 0 or toxic == 1").empty
    )
    assert not any(
        item in text for item in benchmark_pdf.text for text in selected_pdf.text
    )
    word_counts = (
        selected_pdf.text.str.split().str.len().groupby(selected_pdf.lang).sum()
    )
    assert (word_counts / word_counts.sum()).to_dict() == pytest.approx(
        queries.LANGUAGE_WEIGHTS, abs=0.06
    )
