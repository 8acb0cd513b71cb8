"""Tests for physical plan properties that affect job scalability."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import final_plan
from wardlake.jobs import all_jobs
from wardlake.operators.joins import join_lookup
from wardlake.schemas import HOSPITALS, VISIT_METRICS
from wardlake.sources.tables import read_table, table_path

JOBS = all_jobs()


@pytest.fixture(scope="module")
def plan_of(spark, sample_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.debug.maxToStringFields", "1000")

    def get_plan(job: str, broadcast_threshold: str = "-1") -> str:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        return final_plan(JOBS[job](session, sample_dir))

    return get_plan


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
@pytest.mark.parametrize("job", ["clean_hospitals", "clean_metrics"])
def test_cleaning_avoids_shuffles_and_python_udfs(spark, sample_dir, capsys, job, size):
    JOBS[job](spark, str(Path(sample_dir).with_name(size))).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and not re.search("Exchange|Python|Arrow", plan)


def test_filtering_rejected_records_does_not_duplicate_parsing(plan_of):
    assert plan_of("metric_change_feed").count("transform(array(") == 1


@pytest.mark.parametrize(
    "job", ["state_rating_trend", "schedule_adherence", "hospital_scorecard"]
)
def test_all_joins_are_equi_joins(plan_of, job):
    assert not re.search("CartesianProduct|NestedLoopJoin", plan_of(job))


@pytest.fixture
def skew_sensitive(spark):
    """Return a session whose AQE thresholds let a partition of a few kilobytes qualify as skewed."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": "-1",
        "adaptive.forceOptimizeSkewedJoin": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    for name, value in settings.items():
        session.conf.set(f"spark.sql.{name}", value)
    return session


def test_metrics_to_hospitals_join_splits_skewed_partition(
    skew_sensitive, sample_dir, tmp_path
):
    for table in (VISIT_METRICS, HOSPITALS):
        read_table(skew_sensitive, sample_dir, table).repartition(8).write.parquet(
            table_path(str(tmp_path), table)
        )
    skew_sensitive.conf.set("spark.sql.shuffle.partitions", "40")
    skew_sensitive.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    assert "skew=true" in final_plan(
        JOBS["score_quartiles_approx"](skew_sensitive, str(tmp_path))
    )


def test_self_join_with_aggregate_splits_skewed_partition(skew_sensitive):
    df = skew_sensitive.range(40_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 0) AS key"
    )
    joined_df = join_lookup(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"]
    )
    assert "skew=true" in final_plan(
        joined_df.groupBy("key").agg(expr("max(id - first)"))
    )
