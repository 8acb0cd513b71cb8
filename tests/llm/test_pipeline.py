"""End-to-end pipeline tests on a corpus seeded with low-quality text, duplicates and benchmark items."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.support import (
    make_df_with_conflicting_columns,
    make_documents,
    random_text,
    with_edge_case_rows,
    split_on_whitespace,
)
from tests.support import make_arrow_table, collect_rows
from wardlake.llm.corpus import BENCHMARK, DOCUMENTS
from wardlake.operators.staging import stage
from wardlake.sources.tables import table_path

BENCHMARK_ITEM = random_text(random.Random(21), 30)


def write_data_dir(data_dir, docs: list[dict]) -> str:
    for table, rows in (
        (DOCUMENTS, docs),
        (BENCHMARK, [{"item_id": 0, "text": BENCHMARK_ITEM}]),
    ):
        pq.write_table(make_arrow_table(table, rows), table_path(str(data_dir), table))
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(22)
    clean_texts = [random_text(rng, 100) for _ in range(120)]
    bad_texts = [
        "too short",
        clean_texts[0].replace(" ", "$$$ "),
        clean_texts[1],
        f"{clean_texts[2]} more",
        f"{random_text(rng, 70)} {BENCHMARK_ITEM}",
    ]
    docs = [
        doc | {"source": "a" if doc["doc_id"] < 60 else "b"}
        for doc in make_documents(clean_texts + bad_texts, lang="en")
    ]
    result_df = corpus_pipeline.run(spark, write_data_dir(tmp_path, docs))
    result_rows = collect_rows(result_df)

    assert result_df.columns == [*DOCUMENTS.columns, "size", "shard", "slot"]
    assert {row["doc_id"] for row in result_rows if row["source"] == "b"} == set(
        range(60, 120)
    )
    assert Counter(row["source"] for row in result_rows) == {"a": 40, "b": 80}
    assert len({(row["shard"], row["slot"]) for row in result_rows}) == len(result_rows)
    assert {row["shard"] for row in result_rows} == set(range(24))


def test_all_stages_handle_edge_case_rows_and_conflicting_columns(spark, tmp_path):
    docs = input_df = make_df_with_conflicting_columns(
        spark,
        with_edge_case_rows(
            make_documents(
                [
                    random_text(random.Random(23), 40),
                    BENCHMARK_ITEM,
                    BENCHMARK_ITEM[::-1],
                ]
            )
        ),
    )
    # Append synthetic bytes that are invalid UTF-8.
    docs = docs.withColumn(
        "text", expr("IF(doc_id = 2, concat(text, string(X'FFC3')), text)")
    )
    row_counts = []
    for _, stage_fn in corpus_pipeline.STAGES:
        assert docs.dtypes == input_df.dtypes
        docs = stage(stage_fn(spark, docs, write_data_dir(tmp_path, [])))
        row_counts.append(docs.count())
    assert row_counts == [9, 7, 6, 6, 6]
    assert (
        max(
            len(split_on_whitespace(row["text"]))
            for row in collect_rows(docs.filter("doc_id > 2"))
        )
        == 60_000
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_corpus_returns_empty_result(spark, tmp_path, texts):
    assert (
        collect_rows(
            corpus_pipeline.run(spark, write_data_dir(tmp_path, make_documents(texts)))
        )
        == []
    )
