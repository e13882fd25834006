"""Test every job on nulls, empty and long texts, duplicate rows, conflicting column names and empty tables."""

import pytest

import corpus_pipeline
from seatlake.llm import queries
from seatlake.llm.corpus import deduplicate_by_id, read_corpus, store
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_TABLES,
    EDGE_CASE_TEXTS,
    write_tables,
)
from tests.support import (
    assert_rows,
    get_final_plan,
    job_name,
    rows_of,
    run_concurrently,
)

EXACT_RESULT_JOBS = [
    queries.personal_data,
    queries.repeated_strings,
    queries.earlier_passages,
    queries.simhash_groups,
]
ROW_PER_DOCUMENT_JOBS = [
    queries.language_mixture,
    queries.benchmark_overlaps,
    queries.balanced_shards,
    queries.quality_grades,
]
JOBS = [
    *EXACT_RESULT_JOBS,
    *ROW_PER_DOCUMENT_JOBS,
    queries.embedding_groups,
    queries.token_ids,
]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="module")
def result(spark, odd_dir):
    return run_concurrently(JOBS, lambda job: job(spark, odd_dir))


@pytest.fixture(scope="module")
def result_of_nothing(spark, tmp_path_factory):
    empty_dir = write_tables(tmp_path_factory.mktemp("nothing"))
    return run_concurrently(
        [corpus_pipeline.run, *JOBS], lambda job: job(spark, empty_dir)
    )


@pytest.mark.parametrize("job", EXACT_RESULT_JOBS, ids=job_name)
def test_job_matches_reference_implementation(result, job):
    expected = getattr(plain, job_name(job))(EDGE_CASE_TEXTS)
    assert_rows(result(job).select(range(len(expected[0]))), expected)


@pytest.mark.parametrize("job", ROW_PER_DOCUMENT_JOBS, ids=job_name)
def test_job_returns_one_row_per_document(result, job):
    assert sorted(result(job)["doc_id"].to_pylist()) == sorted(EDGE_CASE_TEXTS)
    assert (
        not result(job)
        .to_pandas()
        .drop(columns=["item_id", "grown_shard"], errors="ignore")
        .isna()
        .any(axis=None)
    )


def test_flags_only_document_containing_benchmark_question(result):
    assert [row for row in rows_of(result(queries.benchmark_overlaps)) if row[1]] == [
        (9, True, 30, 1)
    ]


def test_token_files_include_all_rows_with_non_null_id(result):
    assert_rows(
        result(queries.token_ids),
        plain.tokenize_documents(
            [row[:2] for row in EDGE_CASE_DOCUMENTS if row[0] is not None]
        ),
    )


def test_invalid_vectors_are_not_linked_even_to_duplicates(result):
    singletons = [(vec_id, 0, vec_id, True) for vec_id in (4, 5, *range(10, 22))]
    assert_rows(
        result(queries.embedding_groups),
        [(1, 2, 1, True), (2, 2, 1, False), (3, 2, 1, False), *singletons],
    )


@pytest.mark.parametrize("job", [corpus_pipeline.run, *JOBS], ids=job_name)
def test_empty_input_returns_no_rows(result_of_nothing, job):
    assert result_of_nothing(job).num_rows == 0


@pytest.fixture(scope="module")
def kept_by(spark, odd_dir):
    stages = [stage for _, stage in corpus_pipeline.STAGES[:-1]]
    return run_concurrently(
        stages, lambda stage: store(stage(spark, read_corpus(spark, odd_dir), odd_dir))
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_returns_unmodified_rows_with_unique_ids(
    spark, odd_dir, kept_by, name, stage
):
    input_table = read_corpus(spark, odd_dir).toArrow()
    output_table = kept_by(stage)
    assert output_table.schema == input_table.schema
    assert set() < set(rows_of(output_table)) < set(rows_of(input_table))
    assert_rows(
        output_table.select(["doc_id", "text"]),
        {
            doc_id: EDGE_CASE_TEXTS[doc_id]
            for doc_id in output_table["doc_id"].to_pylist()
        }.items(),
    )


@pytest.mark.parametrize(
    ("stage", "job", "stays"),
    [
        (corpus_pipeline.keep_clean, queries.quality_grades, "keep"),
        (
            corpus_pipeline.keep_one_of_near_copies,
            queries.simhash_groups,
            "doc_id == component_id",
        ),
        (
            corpus_pipeline.drop_benchmark_overlaps,
            queries.benchmark_overlaps,
            "not contaminated",
        ),
    ],
)
def test_stage_filter_matches_operator_result(kept_by, result, stage, job, stays):
    expected_ids = set(result(job).to_pandas().query(stays).doc_id)
    assert (
        set(kept_by(stage)["doc_id"].to_pylist()) == expected_ids < set(EDGE_CASE_TEXTS)
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_clean, corpus_pipeline.mix_languages]
)
def test_row_wise_stage_avoids_shuffle_and_preserves_values(spark, odd_dir, stage):
    struct_expr = "IF(doc_id > 3, named_struct('tags', array(lang), 'sizes', map('n', length(text))), NULL) AS posterior"
    extra_columns = [
        struct_expr,
        "timestamp'2025-01-02 03:04:05.678901' AS n_tokens",
        "1.50BD AS `tail.probability`",
    ]
    input_df = store(
        deduplicate_by_id(read_corpus(spark, odd_dir)).selectExpr("*", *extra_columns)
    )
    output_df = stage(spark, input_df, odd_dir)
    plan = get_final_plan(output_df)
    output_rows = output_df.collect()
    input_rows = input_df.collect()
    assert "Exchange" not in plan and "Join" not in plan
    assert (
        output_df.dtypes == input_df.dtypes
        and output_rows
        and all(row in input_rows for row in output_rows)
    )
