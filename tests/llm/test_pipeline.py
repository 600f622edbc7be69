"""Test the corpus pipeline on sample documents with injected test cases. The password is fake."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweir.llm import jobs
from logweir.scratch import materialize
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    read_sample_rows,
    with_clashing_columns,
)


def run_stages(spark, docs_df, sample_dir):
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, results[-1] if results else docs_df, sample_dir))
        )
    return results


@pytest.fixture(scope="module")
def clean_texts(spark, sample_dir):
    """Return long, deduplicated texts labelled high quality, with no benchmark overlap or secrets."""
    filtered_dfs = [
        jobs.read(spark, sample_dir, "labels").filter("quality = 1"),
        jobs.near_duplicate_groups(spark, sample_dir).filter("doc_id = component_id"),
        jobs.benchmark_overlap(spark, sample_dir).filter(
            "n_hit = 0 AND n_words > 1000"
        ),
        jobs.document_secrets(spark, sample_dir).filter("spans = ''"),
    ]
    clean_ids = set.intersection(
        *(set(to_multiset(df, "doc_id")) for df in filtered_dfs)
    )
    texts = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    return [text for doc_id, text in sorted(texts) if (doc_id,) in clean_ids]


def test_each_stage_affects_only_its_target_documents(spark, sample_dir, clean_texts):
    benchmark_item = max(
        (text for (text,) in read_sample_rows(sample_dir, "benchmark", "text")), key=len
    )
    texts = {
        1: clean_texts[0],
        2: clean_texts[1].replace(" ", "$$$ "),
        3: clean_texts[0].replace(" ", "  ", 3),
        4: f"{clean_texts[2][:900]} {benchmark_item}",
        5: f"{clean_texts[3]} {' '.join(benchmark_item.split()[:20]).rstrip('.,')}",
        6: f"{clean_texts[4]} password=made-up-for-a-test",
    }
    docs_df = documents(
        spark, [(n, text, "en", "web", len(text)) for n, text in texts.items()]
    )
    *cleaned_dfs, packed_df = run_stages(spark, docs_df, sample_dir)
    ids_by_stage = [
        sorted(doc_id for (doc_id,) in to_multiset(df, "doc_id"))
        for df in (*cleaned_dfs, packed_df)
    ]
    assert ids_by_stage == [
        [1, 3, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 5, 6],
        [1, 5, 6],
        [1, 5, 6],
    ]
    expected = {1: texts[1], 5: f"{clean_texts[3]} ", 6: f"{clean_texts[4]} <SECRET>"}
    assert set(to_multiset(cleaned_dfs[-1])) == {
        (n, text, "en", "web", len(text)) for n, text in expected.items()
    }


@pytest.mark.parametrize(
    "rows", [make_edge_case_rows(), []], ids=["odd rows", "empty table"]
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, sample_dir, rows):
    docs_df = with_clashing_columns(documents(spark, rows))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs_df, sample_dir)
        assert result_df.dtypes == docs_df.dtypes
        assert to_multiset(result_df) <= to_multiset(docs_df)
    assert pack_stage(spark, docs_df, sample_dir).filter("start = 0").count() == len(
        rows
    )


def test_full_pipeline_retains_most_sample_documents(spark, sample_dir):
    aggregations = F.count_distinct("doc_id"), F.sum("length"), F.max("sequence_id")
    doc_count, token_count, last_sequence_id = (
        corpus_pipeline.run(spark, sample_dir).agg(*aggregations).first()
    )
    assert 700 < doc_count < 900
    assert last_sequence_id == (token_count - 1) // 2048
