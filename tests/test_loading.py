"""Tests for load outputs, reruns and failure handling."""

import json

import pytest

from tests import model
from tests.odd_tables import PULL_TIMES
from tests.support import (
    assert_same_rows,
    final_plan,
    make_df,
    collect_rows,
    read_table_rows,
)
from wardlake.plans.audits.stored import audit_columns
from wardlake.plans.loading import runs, screening
from wardlake.plans.loading.hospitals import load_hospitals
from wardlake.plans.loading.metrics import load_metrics
from wardlake.plans.loading.setup import warehouse_setup
from wardlake.schemas import (
    ETL_LOG,
    HOSPITALS,
    RAW_METRICS,
    VISIT_METRICS,
)
from wardlake.sources.tables import read_table, read_tables


@pytest.fixture
def tables(odd_dir):
    return model.ReferenceTables(
        read_table_rows(odd_dir, HOSPITALS), read_table_rows(odd_dir, VISIT_METRICS)
    )


def assert_same_tables(published, expected: model.ReferenceTables) -> None:
    assert_same_rows(
        collect_rows(published.read(HOSPITALS)), expected.hospitals.values()
    )
    assert_same_rows(collect_rows(published.read(VISIT_METRICS)), expected.metrics)


def test_validate_metrics_avoids_shuffle_and_matches_shuffle_fallback(
    cluster_like, odd_dir, small_tasks, monkeypatch
):
    raw_df, hospitals_df = read_tables(cluster_like, odd_dir, RAW_METRICS, HOSPITALS)
    raw_df = raw_df.selectExpr("nullif(record_id % 4, 0) AS log_id", "*")
    hospitals_df = hospitals_df.selectExpr(
        "facility_id", "nullif(crc32(facility_id) % 4, 0) AS known_from"
    )
    original_stage, staged_dfs = screening.stage, []
    monkeypatch.setattr(
        screening, "stage", lambda df: staged_dfs.append(df) or original_stage(df)
    )

    unshuffled_rows = collect_rows(screening.validate_metrics(raw_df, hospitals_df))
    assert "hashpartitioning" not in final_plan(staged_dfs[-1])
    monkeypatch.setattr(screening, "_MOST_DOUBTFUL", 0)
    assert_same_rows(
        unshuffled_rows, collect_rows(screening.validate_metrics(raw_df, hospitals_df))
    )
    assert "hashpartitioning" in final_plan(staged_dfs[-1])


def test_schema_audit_detects_null_length_and_uniqueness_violations(spark):
    run = {"log_id": 1, "run_start": PULL_TIMES[0], "status": "FAILED"}
    rows = [
        run,
        run | {"status": None},
        run | {"log_id": None},
        run | {"log_id": None, "error_message": "x" * 4001},
    ]
    violations = (
        audit_columns(make_df(spark, ETL_LOG, rows), ETL_LOG)
        .select("rule", "violations")
        .collect()
    )
    expected = {
        "null_log_id": 2,
        "null_run_start": 0,
        "null_status": 1,
        "long_error_message": 1,
        "repeated_id": 2,
    }
    assert dict(violations) == expected
