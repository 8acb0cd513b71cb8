"""Tests for report output files, published views and behaviour with non-default parameters."""

import csv
import json
from datetime import datetime

import pytest

from tests.odd_tables import NOW
from tests.support import (
    assert_same_rows,
    collect_column,
    make_df,
    collect_rows,
    run_sql,
)
from wardlake.definitions import definition_sql
from wardlake.plans.insights.prediction import evaluate_predictions, predict_ratings
from wardlake.plans.reports.dashboard import (
    build_snapshot,
    flatten_snapshot,
    read_snapshot,
    write_snapshot,
)
from wardlake.plans.reports.exports import (
    export_hospitals_csv,
    export_quality_metrics_csv,
    export_run_log_csv,
)
from wardlake.plans.reports.operations import check_schedule, compute_run_kpis
from wardlake.plans.reports.overview import state_drilldown
from wardlake.plans.reports.publishing import bi_views_publish
from wardlake.plans.reports.quality import (
    comparison_by_state,
    quality_measures,
    quality_report_pages,
)
from wardlake.plans.reports.trends import score_trend_by_period
from wardlake.schemas import ETL_LOG, HOSPITALS, STORED_TABLES, VISIT_METRICS
from wardlake.sources.tables import read_tables

HEADERS = {
    export_hospitals_csv: "FacilityID,FacilityName,Address,City,State,ZipCode,Phone,HospitalType,"
    "EmergencyServices,OverallRating,Latitude,Longitude",
    export_quality_metrics_csv: "FacilityID,FacilityName,State,City,HospitalType,EmergencyServices,"
    "OverallRating,MeasureID,MeasureName,Score,ComparedToNational,NumberOfPatients,PeriodStart,PeriodEnd",
    export_run_log_csv: "log_id,run_start,status,hospitals_loaded,metrics_loaded,duration_sec",
}


@pytest.mark.parametrize("export", HEADERS, ids=lambda export: export.__name__)
def test_export_is_sorted_and_readable_by_stdlib_csv_reader(
    cluster_like, odd_dir, tmp_path, export
):
    actual = collect_rows(export(cluster_like, odd_dir, str(tmp_path / "export")))
    expected = sorted(
        run_sql(definition_sql(export.__name__), odd_dir), key=lambda row: row["row_no"]
    )
    assert_same_rows(actual, expected)

    files = sorted((tmp_path / "export").glob("*.csv"))
    records = []
    assert (len(files) == 1) == (export is export_run_log_csv)
    for file in files:
        with file.open(encoding="utf-8", newline="") as csv_file:
            header, *rows = csv.reader(csv_file)
        assert ",".join(header) == HEADERS[export]
        records += rows
    assert records == [
        ["" if value is None else str(value) for value in row.values()][1:]
        for row in expected
    ]


def test_export_file_count_scales_with_size_regardless_of_shuffle_partitions(
    spark, hot_dir, tmp_path, small_tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    actual = collect_rows(
        export_quality_metrics_csv(session, hot_dir, str(tmp_path / "export"))
    )
    assert_same_rows(
        actual, run_sql(definition_sql("export_quality_metrics_csv"), hot_dir)
    )
    file_sizes = [file.stat().st_size for file in (tmp_path / "export").glob("*.csv")]
    assert max(file_sizes) < sum(file_sizes) / 4


def test_export_fails_if_output_path_exists(spark, odd_dir, tmp_path):
    with pytest.raises(Exception, match="already exists"):
        export_hospitals_csv(spark, odd_dir, str(tmp_path))


def test_snapshot_is_single_self_contained_json_document(spark, odd_dir, tmp_path):
    snapshot = build_snapshot(
        *read_tables(spark, odd_dir, *STORED_TABLES), datetime(2026, 7, 1, 3, 4, 5)
    )
    write_snapshot(snapshot, str(tmp_path / "snapshot"))
    [file] = (tmp_path / "snapshot").glob("*.json")
    document = json.loads(file.read_text(encoding="utf-8"))

    assert len(document) == 9 and document["generated_at"] == "2026-06-30 19:04 PST"
    assert isinstance(document["kpi"]["avg_rating"], float)
    snapshot_runs = [
        {"row_no": row_no, **run} for row_no, run in enumerate(document["etl_log"], 1)
    ]
    exported_runs = run_sql(definition_sql("export_run_log_csv"), odd_dir)
    assert_same_rows(
        snapshot_runs, [run | {"status": run["status"] or ""} for run in exported_runs]
    )

    (tmp_path / "copy.json").write_text(json.dumps(document, indent=2))
    flattened_df = flatten_snapshot(read_snapshot(spark, str(tmp_path / "copy.json")))
    assert_same_rows(
        collect_rows(flattened_df),
        run_sql(definition_sql("dashboard_snapshot"), odd_dir),
    )


def test_republishing_replaces_views(spark, odd_dir, empty_dir):
    session = spark.newSession()
    bi_views_publish(session, odd_dir)
    assert not session.sql(
        "SELECT facility_name, state, score FROM metrics_quality"
    ).isEmpty()
    bi_views_publish(session, empty_dir)
    assert session.sql("SELECT run_date, duration_sec FROM etl_operations").isEmpty()


def test_export_result_reads_only_csv_files(cluster_like, odd_dir, tmp_path):
    exported_df = export_quality_metrics_csv(
        cluster_like, odd_dir, str(tmp_path / "export")
    )
    assert {file.rpartition(".")[2] for file in exported_df.inputFiles()} == {"csv"}


def test_state_aggregates_ignore_page_filter(spark, odd_dir):
    def collect_state_aggregates(page_filter: str) -> set:
        columns = [
            "state",
            "state_hospitals",
            "state_avg_rating",
            "state_emergency_pct",
        ]
        return set(
            state_drilldown(spark, odd_dir, page_filter).select(columns).collect()
        )

    assert (
        set()
        < collect_state_aggregates("overall_rating = 5")
        < collect_state_aggregates("true")
    )


def test_unfiltered_quality_measures_match_national_aggregates(spark, odd_dir):
    cube = run_sql(definition_sql("quality_measure_cube"), odd_dir)
    actual = collect_rows(quality_measures(spark, odd_dir, state=None, measure_ids=()))
    assert_same_rows(
        actual,
        [
            {column: row[column] for column in actual[0]}
            for row in cube
            if row["grain"] == "nation"
        ],
    )


@pytest.mark.parametrize(
    ("last", "shown"), [(["FAILED", "FAILED"], "FAILED"), (["FAILED", "SUCCESS"], None)]
)
def test_last_status_is_null_unless_latest_runs_have_same_status(spark, last, shown):
    starts = [(datetime(2026, 1, 1), "RUNNING"), *((NOW, status) for status in last)]
    runs = [
        {"log_id": n, "run_start": start, "status": status}
        for n, (start, status) in enumerate(starts)
    ]
    assert collect_column(
        compute_run_kpis(make_df(spark, ETL_LOG, runs)), "last_status"
    ) == [shown]


def test_check_schedule_excludes_open_slot(spark):
    slots_df = check_schedule(
        make_df(spark, ETL_LOG, []), datetime(2026, 7, 1, 15), days=1
    )
    assert sorted(collect_column(slots_df, "slot_start")) == [
        datetime(2026, 6, 30, 12),
        datetime(2026, 7, 1),
    ]


def test_predictions_have_no_target_leakage(spark, odd_dir):
    metrics_df, hospitals_df = read_tables(spark, odd_dir, VISIT_METRICS, HOSPITALS)

    def predict_with_rating(own_rating: int) -> dict[str, float]:
        rating_expr = f"IF(facility_id = '700100', {own_rating}, overall_rating) AS overall_rating"
        predictions_df = predict_ratings(
            metrics_df, hospitals_df.selectExpr("facility_id", rating_expr)
        )
        return dict(predictions_df.select("facility_id", "predicted_rating").collect())

    low = predict_with_rating(1)
    high = predict_with_rating(5)
    assert low["700100"] == pytest.approx(high["700100"])
    assert low != pytest.approx(high)


def test_predictions_default_to_neutral_without_ratings(spark, odd_dir):
    metrics_df, hospitals_df = read_tables(spark, odd_dir, VISIT_METRICS, HOSPITALS)
    predictions_df = predict_ratings(
        metrics_df, hospitals_df.selectExpr("facility_id", "0 AS overall_rating")
    )
    assert set(collect_column(predictions_df, "predicted_rating")) == {3}
    assert evaluate_predictions(predictions_df).rated_hospitals == 0
