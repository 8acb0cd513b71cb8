"""Tests for streaming jobs with multiple micro-batches, late and duplicate data, shutdowns and crashes."""

import random
from datetime import timedelta

import pytest
from tests.odd_tables import NOW
from tests.support import collect_column, write_landing_file, read_table_rows
from wardlake.plans.loading import runs
from wardlake.schemas import (
    DB_TELEMETRY,
    SOURCE_PAGES,
    Table,
)
from wardlake.sources.tables import stream_pulls
from wardlake.streaming import loads, telemetry


def make_overlapping_batches(rows: list[dict]) -> tuple[list[dict], list[dict]]:
    """Split the rows into two randomly ordered batches, with duplicates within and across batches."""
    shuffled = random.Random(9).sample(rows, len(rows))
    chunk_size = len(rows) // 5
    return (
        shuffled[: 3 * chunk_size] + shuffled[:chunk_size],
        shuffled[2 * chunk_size :],
    )


def make_cpu_sample(sample_id: int, minute: int, reading: float) -> dict:
    timestamp = NOW + timedelta(minutes=minute)
    series = {"resource": "db", "metric": "cpu_percent"}
    return {
        "sample_id": sample_id,
        **series,
        "sampled_at": timestamp,
        "received_at": timestamp,
        "reading": reading,
    }


def alerted_minutes(alerts_df) -> list[int]:
    return sorted(
        (start - NOW) // timedelta(minutes=1)
        for start in collect_column(alerts_df, "window_start")
    )


def test_live_alerts_are_emitted_once_when_window_closes(spark, tmp_path):
    def process_batch(*samples: dict) -> list[int]:
        write_landing_file(tmp_path / "db_telemetry.parquet", DB_TELEMETRY, samples)
        return alerted_minutes(
            telemetry.stream_db_live_alerts(
                spark, str(tmp_path), str(tmp_path / "feed")
            )
        )

    assert process_batch(make_cpu_sample(1, 0, 99), make_cpu_sample(2, 12, 5)) == [
        -4,
        -3,
    ]
    assert process_batch(
        make_cpu_sample(1, 0, 99),
        make_cpu_sample(3, -30, 99),
        make_cpu_sample(4, 30, 5),
    ) == [-4, -3, -2, -1, 0]


def test_future_event_time_does_not_suppress_live_alerts(spark, tmp_path, caplog):
    def process_batch(*samples: dict) -> list[int]:
        write_landing_file(tmp_path / "db_telemetry.parquet", DB_TELEMETRY, samples)
        alerts_df = telemetry.stream_db_live_alerts(
            spark, str(tmp_path), str(tmp_path / "feed"), state_partitions=2
        )
        return alerted_minutes(alerts_df)

    assert (
        process_batch(
            make_cpu_sample(1, 0, 5)
            | {"resource": "other", "sampled_at": NOW + timedelta(days=365)}
        )
        == []
    )
    assert "set aside 1 samples" in caplog.text
    assert process_batch(make_cpu_sample(2, 0, 99), make_cpu_sample(3, 60, 5)) == [
        -4,
        -3,
        -2,
        -1,
        0,
    ]
    assert sorted(
        path.name for path in tmp_path.glob("feed/checkpoint/state/0/[0-9]*")
    ) == ["0", "1"]
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_stream_pulls_reads_committed_directories_and_ignores_drafts(
    spark, odd_dir, tmp_path
):
    pages = read_table_rows(odd_dir, SOURCE_PAGES)
    seen_pull_ids = []
    for dir_name, pull_id in (("pull-1", 1), ("_pull-2-draft", 2), ("pull-7", 7)):
        write_landing_file(
            tmp_path / dir_name,
            SOURCE_PAGES,
            [page for page in pages if page["pull_id"] == pull_id],
        )
    writer = stream_pulls(spark, str(tmp_path)).writeStream.trigger(availableNow=True)
    writer.foreachBatch(
        lambda batch_df, _: seen_pull_ids.extend(collect_column(batch_df, "pull_id"))
    ).start().awaitTermination()
    assert set(seen_pull_ids) == {1, 7}
