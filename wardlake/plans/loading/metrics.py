"""Upserts, appends and deduplication for the metric table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, upper

from wardlake.functions.sql import exprs, comma_separated
from wardlake.operators.costly import filter_without_pushdown
from wardlake.operators.joins import join_lookup, filter_to_batch_range
from wardlake.operators.latest import latest_per_key
from wardlake.operators.ranking import add_row_numbers
from wardlake.operators.sizing import (
    salted_join,
    estimate_partition_count,
    anti_join_keys,
)
from wardlake.operators.staging import stage_unless_broadcastable, stage
from wardlake.plans.loading.cleaning import clean_metric_records
from wardlake.plans.loading.screening import (
    IS_ACCEPTED,
    RECORD_ORDER,
    LoadCounts,
    count_validated_records,
    quarantine,
    validate_metrics,
)
from wardlake.schemas import HOSPITALS, RAW_METRICS, VISIT_METRICS, Table
from wardlake.sources.tables import read_table, read_tables
from wardlake.sources.warehouse import Transaction, Warehouse

# Loaded rows track their source record so that streaming loads can tell late-arriving records from newer ones.
METRICS_WITH_LINEAGE = VISIT_METRICS.extended(
    source_log_id="bigint", source_record_id="bigint"
)

# The row retained for each duplicated key in the most recent purge, with the number of duplicates removed.
PURGED_ROWS = Table("metric_purge", {"metric_id": "bigint", "removed_rows": "bigint"})

# The join key between incoming records and stored rows. Stored measure IDs may be upper or lower case.
MERGE_KEY = ["facility_id", "measure_id", "period_end"]
STORED_KEY_EXPRS = ["facility_id", "upper(measure_id) AS measure_id", "period_end"]

# Columns overwritten in matched rows, in addition to the collection time.
RESULT_COLUMNS = [
    "measure_name",
    "score",
    "number_of_patients",
    "number_returned",
    "compared_to_national",
    "period_start",
]

# Maps each lineage column to the source record's corresponding `RECORD_ORDER` field.
_LINEAGE_COLUMN_MAP = dict(
    zip(["source_log_id", "collected_at", "source_record_id"], RECORD_ORDER)
)

_UPDATE_COLUMNS = [*RESULT_COLUMNS, *_LINEAGE_COLUMN_MAP]
_UPDATE_EXPRS = [
    *RESULT_COLUMNS,
    *(f"{field} AS {column}" for column, field in _LINEAGE_COLUMN_MAP.items()),
]
_LAST_ID_KEY = f"{VISIT_METRICS.name}/last_id"
_FIRST_RECORD_ORDER = [f"first_record.{column}" for column in RECORD_ORDER]


def merge_metrics(
    tx: Transaction, accepted_df: DataFrame, keep_newer: bool = False
) -> DataFrame:
    """Upsert the latest record for each merge key, updating all stored rows that match it.

    A record without an end date never matches and is always inserted. New rows get consecutive IDs in
    the order in which their keys first appeared, as if the records were merged sequentially.

    With `keep_newer`, records may arrive out of order and more than once: rows written from newer records
    are preserved, and undated records are not reinserted. Returns, for each inserted row, the `log_id` of
    the run in which its key first appeared.

    Only the periods present in the incoming records are read and rewritten.
    """
    changes_df = stage(
        _latest_per_merge_key(
            _exclude_already_inserted(tx, accepted_df) if keep_newer else accepted_df
        )
    )
    dated_df = changes_df.filter("period_end IS NOT NULL")
    part = tx.part_holding(METRICS_WITH_LINEAGE, dated_df)
    stored_keys_df = part.rows.filter("period_end IS NOT NULL").selectExpr(
        *STORED_KEY_EXPRS
    )
    # Stage the result because the sort reads its input twice and would otherwise recompute the join.
    unmatched_df = stage_unless_broadcastable(
        anti_join_keys(dated_df, stored_keys_df).unionByName(
            changes_df.filter("period_end IS NULL")
        )
    )
    inserts_df = add_row_numbers(
        unmatched_df,
        _FIRST_RECORD_ORDER,
        "place",
        bands=estimate_partition_count(unmatched_df),
    )
    with _allocate_metric_ids(tx, inserts_df) as new_rows_df:
        tx.replace(
            METRICS_WITH_LINEAGE,
            _update_matched_rows(part.rows, dated_df, keep_newer).unionByName(
                new_rows_df
            ),
            part,
        )
    return inserts_df.selectExpr("first_record.log_id")


def append_metrics(tx: Transaction, accepted_df: DataFrame) -> DataFrame:
    """Append all records with consecutive IDs in record order and return the new rows."""
    records_df = accepted_df.selectExpr(*MERGE_KEY, *RESULT_COLUMNS, *RECORD_ORDER)
    with _allocate_metric_ids(
        tx, add_row_numbers(records_df, RECORD_ORDER, "place")
    ) as new_rows_df:
        tx.append(METRICS_WITH_LINEAGE, new_rows_df)
    return tx.last_written(VISIT_METRICS)


def load_metrics(
    tx: Transaction,
    raw_df: DataFrame,
    hospitals_df: DataFrame,
    keep_newer: bool = False,
) -> LoadCounts:
    """Clean raw metric records, quarantine those that are invalid or have an unknown hospital, and merge the rest."""
    validated_df = validate_metrics(raw_df, hospitals_df)
    quarantine(tx, validated_df)
    merge_metrics(tx, validated_df.filter(IS_ACCEPTED), keep_newer)
    return count_validated_records(validated_df, "metrics")


def load_metric_snapshots(
    tx: Transaction, raw_df: DataFrame, hospitals_df: DataFrame
) -> DataFrame:
    """Load like `load_metrics`, but keep every pull by appending instead of merging. Returns the new rows."""
    validated_df = validate_metrics(raw_df, hospitals_df)
    quarantine(tx, validated_df)
    return append_metrics(tx, validated_df.filter(IS_ACCEPTED))


def purge_duplicate_metrics(tx: Transaction) -> None:
    """Deduplicate metrics, keeping the most recently collected row per key. Null end dates compare equal here.

    Duplicates are identified by the key columns alone, and only periods that contain them are rewritten.
    """
    key_columns = ["facility_id", "measure", "period_end"]
    stored_df = tx.read(VISIT_METRICS).withColumn("measure", upper("measure_id"))
    groups_df = stored_df.groupBy(*key_columns).agg(
        *exprs(
            "max(struct(collected_at, metric_id)).metric_id AS survivor",
            "count(*) - 1 AS removed_rows",
        )
    )
    duplicates_df = stage(groups_df.filter("removed_rows > 0"))
    part = tx.part_holding(METRICS_WITH_LINEAGE, duplicates_df)
    joined_df = join_lookup(
        part.rows.withColumn("measure", upper("measure_id")),
        duplicates_df,
        key_columns,
        "left",
    )
    tx.replace(
        METRICS_WITH_LINEAGE,
        joined_df.filter("survivor IS NULL OR survivor = metric_id"),
        part,
    )
    tx.replace(PURGED_ROWS, duplicates_df.withColumnRenamed("survivor", "metric_id"))


def classify_merge_actions(
    raw_df: DataFrame, hospitals_df: DataFrame, metrics_df: DataFrame
) -> DataFrame:
    """Classify each dated key that a load would merge as 'insert', 'update' or 'unchanged'.

    The latest incoming record for the key is compared with its most recently collected stored row.
    """
    result_struct = f"struct({comma_separated(RESULT_COLUMNS)})"
    fields = [*MERGE_KEY, "pulled_at", "record_id", f"{result_struct} AS new"]
    dated_df = filter_without_pushdown(
        clean_metric_records(raw_df),
        f"{IS_ACCEPTED} AND period_end IS NOT NULL",
        *fields,
    )
    stored_df = metrics_df.selectExpr(
        *STORED_KEY_EXPRS, "collected_at", "metric_id", f"{result_struct} AS old"
    )
    new_df = latest_per_key(dated_df, MERGE_KEY, ["pulled_at", "record_id"])
    old_df = latest_per_key(stored_df, MERGE_KEY, ["collected_at", "metric_id"])
    joined_df = join_lookup(
        new_df.join(old_df, MERGE_KEY, "left"),
        hospitals_df.select("facility_id"),
        ["facility_id"],
    )
    return joined_df.selectExpr(
        *MERGE_KEY,
        "CASE WHEN metric_id IS NULL THEN 'insert' WHEN old <=> new THEN 'unchanged' ELSE 'update' END AS action",
        "old.score AS old_score",
        "new.score AS new_score",
        "old.compared_to_national AS old_comparison",
        "new.compared_to_national AS new_comparison",
    )


def _latest_per_merge_key(accepted_df: DataFrame) -> DataFrame:
    """Return the latest record per merge key, with the earliest record's sort key as `first_record`.

    Each undated record is treated as a separate key.
    """
    sort_key = f"struct({comma_separated(RECORD_ORDER)})"
    records_df = accepted_df.selectExpr(
        *MERGE_KEY,
        *RESULT_COLUMNS,
        *RECORD_ORDER,
        f"CASE WHEN period_end IS NULL THEN {sort_key} END AS undated",
    )
    latest_df = latest_per_key(
        records_df,
        [*MERGE_KEY, "undated"],
        RECORD_ORDER,
        first_record=f"min({sort_key})",
    )
    return latest_df.drop("undated")


def _update_matched_rows(
    stored_df: DataFrame, updates_df: DataFrame, keep_newer: bool
) -> DataFrame:
    """Return the stored rows with matching updates applied. Key columns keep their stored casing."""
    incoming_df = updates_df.selectExpr(
        "facility_id",
        "measure_id AS measure",
        "period_end",
        f"struct({comma_separated(_UPDATE_EXPRS)}) AS new",
    )
    update_condition = "new IS NOT NULL"
    if keep_newer:
        # Different runs are ordered by log ID. Records without a run can only be compared by timestamp.
        update_condition += """ AND CASE WHEN source_record_id IS NULL THEN true
                                WHEN new.source_log_id <> source_log_id THEN new.source_log_id > source_log_id
                                ELSE (new.collected_at, new.source_record_id) > (collected_at, source_record_id) END"""
    keyed_df = stored_df.withColumn("measure", upper("measure_id"))
    joined_df = salted_join(
        keyed_df,
        incoming_df,
        ["facility_id", "measure", "period_end"],
        "metric_id",
        "left",
    )
    value_exprs = (
        f"IF(applies, new.{column}, {column}) AS {column}" for column in _UPDATE_COLUMNS
    )
    return joined_df.withColumn("applies", expr(update_condition)).selectExpr(
        "metric_id", *MERGE_KEY, *value_exprs
    )


def _exclude_already_inserted(tx: Transaction, accepted_df: DataFrame) -> DataFrame:
    """Drop undated records that were already inserted, matching on the lineage columns."""
    undated_df = accepted_df.filter("period_end IS NULL")
    stored_df = tx.part_holding(METRICS_WITH_LINEAGE, undated_df).rows.filter(
        "period_end IS NULL"
    )
    candidates_df = filter_to_batch_range(
        stored_df, undated_df, source_log_id="log_id", source_record_id="record_id"
    )
    return join_lookup(
        accepted_df,
        candidates_df.select(*_LINEAGE_COLUMN_MAP).toDF(*RECORD_ORDER),
        RECORD_ORDER,
        "left_anti",
    )


@contextmanager
def _allocate_metric_ids(tx: Transaction, numbered: DataFrame) -> Iterator[DataFrame]:
    """Yield rows for the caller to write, with `metric_id` set to the maximum stored ID plus `place`.

    The new maximum ID is committed with the rows, so the table is rescanned only after another job has written.
    """
    last_id = tx.notes.get(_LAST_ID_KEY)
    if last_id is None:
        last_id = (
            tx.read(VISIT_METRICS).selectExpr("coalesce(max(metric_id), 0)").first()[0]
        )
    yield numbered.selectExpr(
        f"{last_id}L + place AS metric_id", *MERGE_KEY, *_UPDATE_EXPRS
    )
    tx.notes[_LAST_ID_KEY] = last_id + numbered.count()


def metric_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all raw metric records for known hospitals and return the updated metric table."""
    warehouse = Warehouse.over(spark, data_dir, [HOSPITALS, VISIT_METRICS], output)
    with warehouse.transaction() as tx:
        load_metrics(tx, read_table(spark, data_dir, RAW_METRICS), tx.read(HOSPITALS))
    return warehouse.read(VISIT_METRICS)


def metric_snapshot_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append every landed pull to the metric table as a snapshot and return the new rows."""
    warehouse = Warehouse.over(spark, data_dir, [HOSPITALS, VISIT_METRICS], output)
    with warehouse.transaction() as tx:
        return load_metric_snapshots(
            tx, read_table(spark, data_dir, RAW_METRICS), tx.read(HOSPITALS)
        )


def metric_duplicate_purge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the metric table and return each retained row with the number of duplicates removed."""
    warehouse = Warehouse.over(spark, data_dir, [VISIT_METRICS], output)
    with warehouse.transaction() as tx:
        purge_duplicate_metrics(tx)
    deduplicated_df = warehouse.read(VISIT_METRICS).join(
        warehouse.read(PURGED_ROWS), "metric_id", "left"
    )
    return deduplicated_df.fillna({"removed_rows": 0})


def metric_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming metrics classified as new, updated or unchanged, with their old and new values."""
    return classify_merge_actions(
        *read_tables(spark, data_dir, RAW_METRICS, HOSPITALS, VISIT_METRICS)
    )
