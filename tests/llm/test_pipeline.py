"""End-to-end tests for the four-stage corpus pipeline."""

from collections import Counter

import pytest

import corpus_pipeline
from plaudit.llm import queries
from plaudit.llm.__main__ import main
from tests.llm.odd_texts import EDGE_CASE_TEXTS

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def distinct_lines_per_doc(docs: dict) -> list[str]:
    return [line for row in docs.values() for line in set(row.text.split("\n")) if line]


def test_pipeline_applies_every_stage(spark, samples, output):
    input_dir = str(samples / "sf0.01")
    packed_rows = corpus_pipeline.run(spark, input_dir, str(output)).collect()
    stage_dfs = [
        spark.read.parquet(str(output / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    stage_dfs.insert(0, queries.read(spark, input_dir, "documents"))
    assert all(stage.dtypes == stage_dfs[0].dtypes for stage in stage_dfs)
    raw, non_toxic, trimmed, deduplicated = (
        {row.doc_id: row for row in stage.collect()} for stage in stage_dfs
    )

    toxic_ids = {
        row.doc_id
        for row in queries.toxicity_scores(spark, input_dir)
        .filter("predicted = 1")
        .collect()
    }
    assert 50 < len(toxic_ids) < 200 and non_toxic == {
        doc_id: row for doc_id, row in raw.items() if doc_id not in toxic_ids
    }
    assert (
        trimmed.keys() == non_toxic.keys()
        and sum(trimmed[doc_id] != non_toxic[doc_id] for doc_id in non_toxic) > 100
    )
    lines_before, lines_after = (
        Counter(distinct_lines_per_doc(stage)) for stage in (non_toxic, trimmed)
    )
    [(most_common_line, n_documents)] = lines_before.most_common(1)
    assert (
        lines_after.keys() == lines_before.keys()
        and lines_after[most_common_line] == 1 < n_documents
    )
    assert all(row.n_chars == len(row.text) for row in trimmed.values())
    assert (
        deduplicated.items() < trimmed.items()
        and len({row.text for row in deduplicated.values()}) == len(deduplicated) > 700
    )
    assert {row.doc_id for row in packed_rows} == deduplicated.keys()
    assert all(len(row.token_ids) == 4 * row.length for row in packed_rows)


@pytest.mark.parametrize(
    "texts, survivors",
    [([], set()), (EDGE_CASE_TEXTS, {0, *range(4, len(EDGE_CASE_TEXTS))})],
)
def test_pipeline_handles_edge_case_and_empty_tables(
    spark, frame, tmp_path, texts, survivors
):
    rows = [(doc_id, text, None, None, None) for doc_id, text in enumerate(texts)]
    docs_df = frame(
        rows + rows, DOCS_SCHEMA, clashing="given row key score n_removed length"
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    frame([], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    first_pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("piece = 0").collect()
    )
    assert sorted(row.doc_id for row in first_pieces) == sorted(survivors)


def test_cli_writes_query_result(spark, samples, sample_texts, output):
    main(
        ["license_labels", "--input", str(samples / "sf0.001"), "--output", str(output)]
    )
    assert spark.read.parquet(str(output)).count() == len(sample_texts)
