"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the SparkSession, the previous stage's output, and the data directory. Every stage except the last
preserves its input schema, regardless of column names. All stages accept empty input and process texts of any length
without truncation.

Usage: ``python corpus_pipeline.py DATA_DIR SHARDS_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wardlake.llm.corpus import BENCHMARK, DOCUMENTS
from wardlake.llm.decontamination import drop_contaminated
from wardlake.llm.mixing import apply_mix, cyclic_weights, plan_mix
from wardlake.llm.near_duplicates import drop_near_duplicates
from wardlake.llm.quality_rules import drop_rejected, evaluate_quality
from wardlake.llm.queries import N_SHARDS
from wardlake.llm.sharding import assign_shards, write_shards
from wardlake.operators.staging import (
    dropping_shuffles,
    new_staging_path,
    staging_scope,
)
from wardlake.session import build_session
from wardlake.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. All other rows are evaluated on content, including duplicates and rows with nulls.
    """
    return drop_rejected(docs, evaluate_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates.

    Duplicate rows are reduced to one. Null and empty texts form one group. Rows with a null ID are kept once per text.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in `sf_dir`.

    Null and empty texts are kept. All other rows are checked by text, including duplicates and rows with a null ID.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most three copies) to match cyclic source weights 1, 2, 3, 1, 2, 3, etc.

    A null source sorts last, and a null text counts as zero words. Duplicate rows get the same number of copies.
    """
    return apply_mix(docs, plan_mix(docs, cyclic_weights(docs)))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot` columns, overwriting any existing columns with those names.

    Duplicate rows and rows with nulls are assigned slots like any other row.
    """
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`.

    Each stage's output is written to shared storage as Parquet and read back, so losing an executor only reruns tasks
    of the current stage. A stage's intermediate tables are deleted as soon as its output is written.
    """
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for stage_name, stage_fn in STAGES:
        path = f"{new_staging_path(spark)}-{stage_name}"
        with staging_scope(spark):
            result = stage_fn(spark, docs, sf_dir)
            with dropping_shuffles(spark):
                result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards_dir", help="a new folder for the shards")
    options = parser.parse_args()
    write_shards(run(build_session(), options.data_dir), options.shards_dir)
