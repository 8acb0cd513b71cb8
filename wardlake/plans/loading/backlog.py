"""The backlog of pending load runs, built from saved source pages or raw landed tables."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from wardlake.functions.sql import exprs, literal
from wardlake.operators.ranking import add_row_numbers
from wardlake.schemas import DATASETS, HOSPITAL_FIELDS, METRIC_FIELDS
from wardlake.sources.pages import read_downloads


@dataclass(frozen=True)
class Backlog:
    """Pending runs and their raw records.

    `run_key` is the column that identifies a run in all three DataFrames and defines the load order; it is
    None for a single run. `runs` has `pull_id`, `pulled_at`, and a `hospitals_error` or `metrics_error` that
    is set when that phase is known to fail.

    Records have a `record_id`, and inherit `pulled_at` from their run if they lack that column.
    """

    run_key: str | None
    runs: DataFrame
    hospitals: DataFrame
    metrics: DataFrame

    @classmethod
    def of_pages(cls, source_pages: DataFrame) -> Self:
        """Create one run per pull of saved pages. A phase fails if its download is missing or incomplete."""
        downloads = read_downloads(source_pages)
        fetch_times = downloads.responses.select("pull_id", "fetched_at")
        runs = (
            fetch_times.unionByName(downloads.pages, allowMissingColumns=True)
            .groupBy("pull_id")
            .agg(
                *exprs(
                    "min(fetched_at) AS pulled_at", *map(_download_error_expr, DATASETS)
                )
            )
        )
        records = downloads.records().withColumnRenamed("record_no", "record_id")
        return cls(
            "pull_id",
            runs,
            records.filter("dataset = 'hospitals'").selectExpr(
                "pull_id", "record_id", *HOSPITAL_FIELDS
            ),
            records.filter("dataset = 'metrics'").selectExpr(
                "pull_id", "record_id", *METRIC_FIELDS
            ),
        )

    @classmethod
    def of_pulls(cls, raw_hospitals: DataFrame, raw_metrics: DataFrame) -> Self:
        """Create one run per distinct `pulled_at` timestamp in the raw records."""
        pull_times = (
            raw_hospitals.select("pulled_at")
            .union(raw_metrics.select("pulled_at"))
            .distinct()
        )
        return cls(
            "pulled_at",
            _with_null_download_columns(pull_times),
            raw_hospitals,
            raw_metrics,
        )

    @classmethod
    def of_one_run(cls, raw_hospitals: DataFrame, raw_metrics: DataFrame) -> Self:
        """Create a single run covering all raw records."""
        one_row = raw_hospitals.sparkSession.range(1, numPartitions=1)
        run = _with_null_download_columns(
            one_row.selectExpr("CAST(NULL AS TIMESTAMP_NTZ) AS pulled_at")
        )
        return cls(None, run, raw_hospitals, raw_metrics)

    def numbered_runs(self) -> DataFrame:
        """Return the runs with their 1-based position in the load order as `place`."""
        if self.run_key is None:
            return self.runs.selectExpr("*", "1L AS place")
        return add_row_numbers(self.runs, [self.run_key], "place")

    def records_of(self, runs: DataFrame, records: DataFrame) -> DataFrame:
        """Return the records that belong to the given runs, each with its run's `log_id`."""
        if self.run_key is None:
            return records.withColumn("log_id", runs.select("log_id").scalar()).filter(
                "log_id IS NOT NULL"
            )
        inherited_columns = [
            column
            for column in ("log_id", "pulled_at")
            if column not in records.columns
        ]
        return records.join(
            runs.selectExpr(self.run_key, *inherited_columns), self.run_key
        )


def _with_null_download_columns(runs: DataFrame) -> DataFrame:
    error_exprs = (f"CAST(NULL AS STRING) AS {dataset}_error" for dataset in DATASETS)
    return runs.selectExpr("*", "CAST(NULL AS BIGINT) AS pull_id", *error_exprs)


def _download_error_expr(dataset: str) -> str:
    """Build an aggregate over a pull's reachable pages that reports the first missing offset, or null if complete."""
    dataset_filter = f"FILTER (WHERE dataset = {literal(dataset)})"
    missing_offset = f"IF(count(*) {dataset_filter} = 0, 0, max_by(target, position) {dataset_filter})"
    return f"concat('{dataset}: the download has no good page at offset ', {missing_offset}) AS {dataset}_error"
