from types import SimpleNamespace

import pytest

from tests.support import Stop, assert_same_rows, stopping_at
from tickline.llm.stages import StagePipeline
from tickline.sources.files import Files

FILTERS = {"even": "id % 2 = 0", "thirds": "id % 3 = 0", "positive": "id > 0"}


@pytest.fixture
def corpus(spark, tmp_path):
    """Build a pipeline of three filters over 20 ids. `run` returns the names of the stages it executed."""
    executed_stages = []

    def make_stage(name: str):
        def apply_filter(_, df, __):
            executed_stages.append(name)
            return df.filter(FILTERS[name])

        return name, apply_filter

    def append_ids(table_name: str, start: int, end: int) -> None:
        spark.range(start, end).write.parquet(
            str(tmp_path / f"{table_name}.parquet"), mode="append"
        )

    def run(expected_ids: list[int], redo_from: str | None = None) -> list[str]:
        executed_stages.clear()
        assert_same_rows(
            pipeline.run(str(tmp_path), ["labels"], redo_from),
            [(id_,) for id_ in expected_ids],
        )
        return list(executed_stages)

    append_ids("documents", 0, 20)
    append_ids("labels", 0, 1)
    pipeline = StagePipeline(
        spark, [make_stage(name) for name in FILTERS], str(tmp_path / "out")
    )
    return SimpleNamespace(chain=pipeline, add=append_ids, run=run)


def test_restart_resumes_after_last_completed_stage(corpus):
    with pytest.raises(Stop), stopping_at(Files, "write_json", 2):
        corpus.run([])
    assert [row.stage for row in corpus.chain.funnel().collect()] == ["even"]
    assert corpus.run([6, 12, 18]) == ["thirds", "positive"]
    assert corpus.run([6, 12, 18]) == []
    funnel = corpus.chain.funnel().select("stage", "rows_in", "rows_out").collect()
    assert funnel == [("even", 20, 10), ("thirds", 10, 4), ("positive", 4, 3)]


@pytest.mark.parametrize(
    ("changed", "ids"), [("documents", [6, 12, 18, 24]), ("labels", [6, 12, 18])]
)
def test_changed_input_reruns_all_stages(corpus, changed, ids):
    corpus.run([6, 12, 18])
    corpus.add(changed, 20, 25)
    assert corpus.run(ids) == list(FILTERS)


def test_rerun_invalidates_downstream_stages_even_if_interrupted(corpus):
    corpus.run([6, 12, 18])
    with pytest.raises(Stop), stopping_at(Files, "write_json", 2):
        corpus.run([], redo_from="thirds")
    assert [row.stage for row in corpus.chain.funnel().collect()] == ["even", "thirds"]
    assert corpus.run([6, 12, 18]) == ["positive"]


def test_handles_empty_stage_output(spark, corpus, tmp_path):
    stages = [("none", lambda _, df, __: df.filter("id < 0")), *corpus.chain.stages]
    assert (
        StagePipeline(spark, stages, str(tmp_path / "other"))
        .run(str(tmp_path))
        .isEmpty()
    )


def test_rejects_unknown_and_duplicate_stage_names(spark, corpus):
    with pytest.raises(ValueError, match="odd"):
        corpus.run([], redo_from="odd")
    with pytest.raises(ValueError, match="different names"):
        StagePipeline(spark, corpus.chain.stages * 2, corpus.chain.out_dir)
