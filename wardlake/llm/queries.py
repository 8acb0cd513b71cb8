"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm.classifier import fit_classifier, with_scores
from wardlake.llm.corpus import BENCHMARK, DOCUMENTS, LABELS, PAGES
from wardlake.llm.decontamination import with_benchmark_matches
from wardlake.llm.extraction import extract_main_text, infer_wrappers
from wardlake.llm.lines import remove_repeated_lines
from wardlake.llm.mixing import cyclic_weights, plan_mix
from wardlake.llm.near_duplicates import find_duplicate_classes
from wardlake.llm.quality_rules import evaluate_quality
from wardlake.llm.sharding import assign_shards
from wardlake.llm.substrings import remove_duplicate_substrings
from wardlake.llm.warc import read_archives, resolve_revisits, write_archives
from wardlake.operators.staging import stage, new_staging_path
from wardlake.sources.tables import read_table, read_tables

N_SHARDS = 24
SCORE_THRESHOLD = 0.3

# Hold out 20% of ids from training to evaluate the classifier.
_IS_HELD_OUT = "coalesce(crc32(CAST(doc_id AS STRING)) % 5 = 0, false)"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document by exact or fuzzy match."""
    doc_matches = with_benchmark_matches(
        *read_tables(spark, data_dir, DOCUMENTS, BENCHMARK)
    )
    return doc_matches.selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "size(matches) AS n_items",
        "array_min(matches.distance) AS least_distance",
        "concat_ws(',', CAST(matches.item_id AS ARRAY<STRING>)) AS items",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as duplicates of earlier documents, and a digest of the rest."""
    normalised_text = (
        r"trim(regexp_replace(text, r'[\x20\x09-\x0D]{2,}|[\x09-\x0D]', ' '))"
    )
    return remove_duplicate_substrings(
        read_table(spark, data_dir, DOCUMENTS)
    ).selectExpr(
        "doc_id", "n_words", "n_removed", f"sha2({normalised_text}, 256) AS kept_sha256"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether deduplication keeps the document."""
    return find_duplicate_classes(read_table(spark, data_dir, DOCUMENTS)).selectExpr(
        "*", "doc_id <=> class_id AS kept"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, DOCUMENTS)).drop("content_hash")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, data_dir, PAGES)
    return extract_main_text(pages, infer_wrappers(pages)).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier and return each document's score and whether it is in the holdout set."""
    docs, labels = read_tables(spark, data_dir, DOCUMENTS, LABELS)
    model = fit_classifier(
        docs,
        labels.filter(f"NOT {_IS_HELD_OUT}").selectExpr("doc_id", "quality AS label"),
    )
    return with_scores(docs, model).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        f"int(score >= {SCORE_THRESHOLD}D) AS predicted",
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all web pages to WARC archives, read them back, and return each page's record metadata."""
    path = archive_dir or new_staging_path(spark)
    write_archives(read_table(spark, data_dir, PAGES), path, datetime.now(timezone.utc))
    records = read_archives(spark, path).selectExpr(
        "*", "bigint(length(payload)) AS payload_bytes"
    )
    resolved = resolve_revisits(
        stage(records.drop("payload", "url")), "payload_bytes", "payload_digest"
    )
    return resolved.selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "original_page_id AS refers_to",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return remove_repeated_lines(read_table(spark, data_dir, DOCUMENTS))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a data mix whose source weights cycle through 1, 2, 3."""
    docs = read_table(spark, data_dir, DOCUMENTS)
    mix_plan = plan_mix(docs, cyclic_weights(docs)).selectExpr(
        "*", "explode(sequence(1, n_rows))"
    )
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with shards balanced by size in bytes."""
    docs = read_table(spark, data_dir, DOCUMENTS).selectExpr(
        "*", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(docs, N_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
