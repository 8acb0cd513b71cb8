"""Read saved responses from the paginated source API.

A *download* is one dataset within one pull. Each response contains a page of records and a declared total
count. A download starts at offset 0, advances by the length of each page, and is complete after an empty
page or once it reaches the total. If any page in that chain has no valid response, the download has failed
and all of its records are discarded. Pages outside the chain are ignored.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, when

from wardlake.functions.sql import exprs, comma_separated
from wardlake.operators.chains import follow_chains
from wardlake.operators.latest import earliest_per_key
from wardlake.operators.staging import stage
from wardlake.schemas import SOURCE_FIELDS, SOURCE_PAGES

# Maximum fetch attempts per page. Responses to later attempts are treated as invalid.
MAX_ATTEMPTS = 3

DOWNLOAD_KEY = ["pull_id", "dataset"]

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# From the end of the last match: whole strings, integers and punctuation, then a number with a fraction or exponent.
_NEXT_DECIMAL_PATTERN = (
    r"""r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|-?[0-9]++(?![.eE]))*+)"""
    r"""(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=\s*[,}\]])'"""
)


@dataclass(frozen=True)
class Downloads:
    """Saved responses, parsed once, and the pages of each download that are reachable from offset 0."""

    responses: DataFrame
    pages: DataFrame

    def outcomes(self) -> DataFrame:
        """Return one row per download with its response counts, progress and outcome (complete, drift or failed).

        'drift' means that a page's declared total differs from the number of records retrieved.
        """
        deduplicated_df = self.responses.selectExpr(
            *DOWNLOAD_KEY, "response_id", "attempt", "good"
        ).distinct()
        response_stats_df = deduplicated_df.groupBy(*DOWNLOAD_KEY).agg(
            *exprs(
                "count(*) AS responses",
                "count_if(attempt > 1) AS retries",
                "count_if(NOT good) AS bad_responses",
            )
        )
        page_stats_df = self.pages.groupBy(*DOWNLOAD_KEY).agg(
            *exprs(
                "count(*) AS pages",
                "sum(length) AS records",
                "max_by(declared_count, position) AS declared_count",
                """CASE WHEN bool_and(target IS NOT NULL) THEN 'failed'
                        WHEN min(declared_count) = sum(length) AND max(declared_count) = sum(length)
                        THEN 'complete' ELSE 'drift' END AS outcome""",
            )
        )
        return response_stats_df.join(page_stats_df, DOWNLOAD_KEY, "left").selectExpr(
            *response_stats_df.columns,
            "coalesce(pages, 0) AS pages",
            "coalesce(records, 0) AS records",
            "declared_count",
            "coalesce(outcome, 'failed') AS outcome",
        )

    def records(self) -> DataFrame:
        """Return the raw records of all completed downloads, each with a zero-based `record_no`."""
        last_pages_df = self.pages.filter("target IS NULL").selectExpr(*DOWNLOAD_KEY)
        completed_ids_df = self.pages.join(
            last_pages_df, DOWNLOAD_KEY, "left_semi"
        ).selectExpr("row_id")
        exploded_df = self.responses.join(
            completed_ids_df, "row_id", "left_semi"
        ).selectExpr(
            *DOWNLOAD_KEY, "page_offset", "posexplode(results) AS (index, record)"
        )
        return exploded_df.selectExpr(
            *DOWNLOAD_KEY, "page_offset + index AS record_no", "record.*"
        )


def read_downloads(
    source_pages_df: DataFrame, fields: Sequence[str] = SOURCE_FIELDS
) -> Downloads:
    """Parse saved responses, keeping the given record fields, and follow each download's page chain from offset 0.

    Response bodies are parsed in one pass without a shuffle. Deduplicating and traversing the pages then
    shuffles only a few numeric values per response.
    """
    responses_df = stage(_parse_responses(source_pages_df, fields))
    candidates_df = responses_df.filter("good AND page_offset >= 0").selectExpr(
        *DOWNLOAD_KEY,
        "page_offset AS position",
        "attempt",
        "response_id",
        "row_id",
        "length",
        "declared_count",
        "CASE WHEN length > 0 AND try_add(position, length) < declared_count THEN position + length END AS target",
    )
    pages_df = earliest_per_key(
        candidates_df, [*DOWNLOAD_KEY, "position"], ["attempt", "response_id"]
    )
    return Downloads(
        responses_df,
        stage(follow_chains(pages_df.drop("attempt", "response_id"), DOWNLOAD_KEY)),
    )


def audit_downloads(source_pages_df: DataFrame) -> DataFrame:
    """Return the outcome of each download without retaining its records."""
    return read_downloads(source_pages_df, fields=()).outcomes()


def _parse_responses(source_pages_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    # Parquet does not support empty structs, so keep at least one field.
    fields = fields or SOURCE_FIELDS[:1]
    page_schema = f"results: array<struct<{comma_separated(f'{field}: string' for field in fields)}>>, count: bigint"

    # from_json would convert an unquoted decimal via a double. Quote it with markers to preserve its exact text.
    marker = f"<{uuid.uuid4().hex}>"
    flagged_df = source_pages_df.selectExpr(
        "*", r"body RLIKE r'[:,\[]\s*+-?[0-9]++[.eE]' AS has_decimals"
    )
    body_expr = f"""IF(has_decimals, regexp_replace(body, {_NEXT_DECIMAL_PATTERN}, '$1"{marker}$2{marker}"'), body)"""
    unmarked_fields = comma_separated(
        f"""regexp_replace(sent.{name}, '"?{marker}(.*?){marker}"?', '$1') AS {name}"""
        for name in fields
    )

    # from_json stops after the first value and ignores trailing content. Inside a wrapper, a body that is
    # not exactly one JSON value either makes the wrapper malformed or changes its number of values. The
    # wrapper ends with a randomly named sentinel field, so that a body cannot close the wrapper itself.
    sentinel_field = f"closed_{uuid.uuid4().hex}"
    wrapped_body = expr(
        f"""concat('{{"values":[', {body_expr}, ',null],"{sentinel_field}":true}}')"""
    )
    wrapper_schema = f"values array<struct<{page_schema}>>, {sentinel_field} boolean, malformed string"
    successful_body = when(
        expr(f"attempt <= {MAX_ATTEMPTS} AND http_status = 200"), wrapped_body
    )
    parsed_df = flagged_df.withColumn(
        "parsed", from_json(successful_body, wrapper_schema, _STRICT_JSON_OPTIONS)
    )
    is_well_formed = f"parsed.malformed IS NULL AND parsed.{sentinel_field} AND size(parsed.values) = 2"
    return parsed_df.selectExpr(
        "*", f"CASE WHEN {is_well_formed} THEN parsed.values[0] END AS page"
    ).selectExpr(
        "monotonically_increasing_id() AS row_id",
        "response_id",
        *DOWNLOAD_KEY,
        "page_offset",
        "attempt",
        "fetched_at",
        "page IS NOT NULL AND NOT coalesce(exists(page.results, record -> record IS NULL), false) AS good",
        "coalesce(array_size(page.results), 0) AS length",
        "coalesce(page.count, 0) AS declared_count",
        f"IF(has_decimals, transform(page.results, sent -> struct({unmarked_fields})), page.results) AS results",
    )


def read_page_files(spark: SparkSession, pages_dir: str) -> DataFrame:
    """Read ``<pages_dir>/<pull_id>/<dataset>/page_<offset>.json`` files into the `source_pages` schema.

    Each file is treated as a successful first attempt, with its modification time as `fetched_at`.
    """
    path_pattern = r"r'/([0-9]+)/([^/]+)/page_([0-9]+)\.json\z'"
    files_df = spark.read.text(
        f"{pages_dir}/*/*", wholetext=True, pathGlobFilter="page_*.json"
    )
    return files_df.selectExpr(
        "xxhash64(_metadata.file_path) AS response_id",
        f"CAST(regexp_extract(_metadata.file_path, {path_pattern}, 1) AS BIGINT) AS pull_id",
        f"regexp_extract(_metadata.file_path, {path_pattern}, 2) AS dataset",
        f"CAST(regexp_extract(_metadata.file_path, {path_pattern}, 3) AS BIGINT) AS page_offset",
        "1 AS attempt",
        "convert_timezone('UTC', _metadata.file_modification_time) AS fetched_at",
        "200 AS http_status",
        "value AS body",
    ).select(*SOURCE_PAGES.columns)
