"""Test line deduplication against its reference SQL and hand-computed results."""

from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eventmill.llm import plans
from eventmill.llm.line_dedup import drop_common_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    count_rows_per_task,
    with_clashing_columns,
    create_skewed_documents_df,
)
from tests.support.frames import assert_same_rows


@pytest.mark.parametrize("rows", ["samples", "odd texts", "odd texts and ids"])
def test_plan_matches_reference_sql(spark, as_if_large, corpus_dir, tmp_path, rows):
    data_dir = corpus_dir if rows == "samples" else str(tmp_path)
    if rows != "samples":
        texts = [*EDGE_CASE_TEXTS[::2] * 10, *EDGE_CASE_TEXTS[1::2] * 9]
        texts += [
            f"\x0b Été {i % 2}\r\nÉTÉ {i % 3}\n\u00a0été 0\n{i}" for i in range(20)
        ]
        ids = [(None, 1, i)[i % 3] if "ids" in rows else i for i in range(len(texts))]
        create_documents_df(spark, texts, ids).write.parquet(
            f"{data_dir}/documents.parquet"
        )
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{data_dir}/documents.parquet"))
        expected = pa.table(connection.sql(plans.COMMON_LINE_REMOVAL_SQL)).to_pylist()
    assert any(row["n_dropped"] for row in expected)
    assert_same_rows(plans.common_line_removal(spark, data_dir), expected)


def test_counts_lines_once_per_row_regardless_of_ids_and_column_names(
    spark, as_if_large
):
    texts = [
        "Menu\nx\nx\nx\n\n MENU\t",
        "a\nmenu\n",
        "a\nmenu\n",
        "menu",
        None,
        "É\n",
        "é",
        "é",
    ]
    docs_df = create_documents_df(spark, texts, ids=[1, 1, 1, None, None, 2, 3, 4])
    docs_df = with_clashing_columns(docs_df, "document lines positions hash n_lines")
    cleaned_df = drop_common_lines(docs_df, min_documents=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_dropped"]
    assert sorted(cleaned_df.select("text", "n_lines", "n_dropped").collect()) == [
        ("", 1, 0),
        ("", 1, 1),
        ("a\n", 3, 1),
        ("a\n", 3, 1),
        ("x\nx\nx\n", 6, 2),
        ("É\n", 2, 0),
        ("é", 1, 0),
        ("é", 1, 0),
    ]
    assert {row.positions for row in cleaned_df.collect()} == {"positions"}


def test_skewed_duplicate_rows_are_distributed_across_tasks(spark, as_if_large):
    cleaned_df = drop_common_lines(create_skewed_documents_df(spark, 6000, hot_id=None))
    assert max(count_rows_per_task(cleaned_df)) < 6000 / 4
    result_counts = Counter(
        (bool(row.text), row.n_dropped) for row in cleaned_df.collect()
    )
    assert result_counts == {(True, 0): 4000, (False, 1): 2000}


def test_keeps_lines_shorter_than_min_length(spark):
    cleaned_df = drop_common_lines(
        create_documents_df(spark, ["}\n🌱🌱\nabc"] * 2), min_documents=2, min_length=3
    )
    assert [row.text for row in cleaned_df.collect()] == ["}\n🌱🌱"] * 2


def test_preserves_line_order_in_long_document(spark):
    unique_lines = [f"line {i}" for i in range(150_000)]
    docs_df = create_documents_df(spark, ["\nshared\n".join(unique_lines), "shared"])
    cleaned_df = drop_common_lines(docs_df, min_documents=2)
    assert cleaned_df.where("doc_id = 0").first().text == "\n".join(unique_lines)


def test_plan_uses_no_python_udfs(spark, corpus_dir):
    plan = (
        plans.common_line_removal(spark, corpus_dir)
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(
        keyword in plan.toString() for keyword in ("Python", "Arrow", "Pandas")
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_common_lines(create_documents_df(spark, [])).isEmpty()
