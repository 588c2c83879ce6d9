from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    read_test_rows,
    reference_token_ids,
)
from tests.support import get_data_dir, rows_of
from tickline.llm.packing import unpack_segments
from tickline.sources.tables import load
from tickline.sources.workspace import materialize


def test_stage_outputs_and_end_to_end_run(spark):
    data_dir = get_data_dir("sf0.001")
    stage_dfs = [load(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, quality_filtered, language_filtered, deduplicated, mixed = (
        df.collect() for df in stage_dfs[:-1]
    )

    labels = dict(read_test_rows("labels", "doc_id", "quality"))
    retained_by_label = Counter(labels.get(row.doc_id) for row in quality_filtered)
    assert (
        retained_by_label[1] == sum(labels.values())
        and retained_by_label[0] < (len(labels) - retained_by_label[1]) / 4
    )
    assert set(language_filtered) == set(quality_filtered)
    assert (
        len({row.text for row in deduplicated})
        == len(deduplicated)
        < len(quality_filtered)
    )
    assert set(mixed) < set(deduplicated) and 1 < max(Counter(mixed).values()) <= 3

    token_counts = Counter()
    for row, ids in zip(
        mixed, reference_token_ids([row.text for row in mixed]), strict=True
    ):
        token_counts[row.doc_id] += len(ids) + 1
    segments_df = unpack_segments(corpus_pipeline.run(spark, data_dir))
    assert (
        dict(segments_df.groupBy("example_id").sum("length").collect()) == token_counts
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, cluttered, name, stage):
    data_dir = get_data_dir("sf0.001")
    sample_rows = read_test_rows(
        "documents", "doc_id", "text", "lang", "source", "n_chars"
    )[:10]
    docs = cluttered(
        DOCUMENTS_SCHEMA,
        *sample_rows,
        *((doc_id, text, None, None, None) for doc_id, text in EDGE_CASE_ROWS)
    )
    result = rows_of(stage(spark, docs, data_dir))
    assert result and (name == "packing" or set(result) <= set(rows_of(docs)))
    assert stage(spark, cluttered(DOCUMENTS_SCHEMA), data_dir).isEmpty()
