from itertools import accumulate

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpus import EDGE_CASE_ROWS, reference_token_ids, prose
from tests.support import assert_same_rows, list_data_files, get_executed_plan
from tickline.llm.token_store import StorageLayout, TokenStore

ROWS = [(doc_id, prose(doc_id, 60)) for doc_id in range(600)]


def count_scanned_rows(df) -> int:
    """Run the query and return the number of rows the Parquet reader decoded, before filtering."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_edge_case_rows_round_trip_in_order(
    docs, tmp_path, spark_conf, encoding, stored_as
):
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [*EDGE_CASE_ROWS, *ROWS[:100]]
    stored_df = TokenStore.write(
        docs(*rows), str(tmp_path), 0, layout=StorageLayout(encoding)
    ).documents()
    actual = stored_df.orderBy("start").collect()
    expected = [
        (doc_id, [*ids, 0])
        for (doc_id, _), ids in zip(
            rows, reference_token_ids([text for _, text in rows])
        )
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(len(row.ids) for row in actual)
    )

    files = [
        pq.ParquetFile(path) for path in sorted(list_data_files(tmp_path / "tokens"))
    ]
    assert [id_ for file in files for id_ in file.read()["doc_id"].to_pylist()] == [
        row.doc_id for row in actual
    ]
    ids_chunk = files[-1].metadata.row_group(0).column(2)
    assert len(files) > 1 and stored_as in str(ids_chunk.encodings)
    assert (
        ids_chunk.has_offset_index
        and files[-1].metadata.row_group(0).column(0).has_column_index
    )


def test_reads_prune_row_groups_pages_and_columns(docs, tmp_path, spark_conf):
    spark_conf({"spark.sql.shuffle.partitions": 1})
    store = TokenStore.write(
        docs(*ROWS),
        str(tmp_path),
        0,
        layout=StorageLayout(row_group_bytes=32 << 10, page_rows=10),
    )
    (footer,) = (
        pq.ParquetFile(path).metadata for path in list_data_files(tmp_path / "tokens")
    )
    assert footer.num_row_groups > 1 and footer.row_group(0).num_rows > 50
    spark_conf({"spark.sql.adaptive.enabled": False})
    assert count_scanned_rows(store.documents().filter("doc_id = 333")) <= 20
    assert count_scanned_rows(store.token_range(50_000, 50_010)) <= 20
    assert "ids" not in get_executed_plan(store.metadata())


def test_token_ranges_span_documents_and_files(docs, tmp_path, spark_conf):
    spark_conf({"spark.sql.adaptive.coalescePartitions.enabled": False})
    store = TokenStore.write(docs(*ROWS[:40]), str(tmp_path), 0)
    all_tokens = [
        token
        for ids in reference_token_ids([text for _, text in ROWS[:40]])
        for token in (*ids, 0)
    ]
    for start, end in (
        (0, 1),
        (700, 5_000),
        (len(all_tokens) - 3, 10**9),
        (10**9, 10**10),
        (9, 9),
    ):
        segments = sorted(
            store.token_range(start, end).select("start", "ids").collect()
        )
        assert [token for _, ids in segments for token in ids] == all_tokens[start:end]


def test_empty_store_is_readable_and_rejects_overwrite(docs, tmp_path):
    assert TokenStore.write(docs(), str(tmp_path), 0).documents().isEmpty()
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(docs((1, "text")), str(tmp_path), 0)
