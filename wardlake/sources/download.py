"""Download a pull from the paginated source API, fetching pages in parallel on the executors."""

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from http.client import HTTPException

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions.sql import exprs
from wardlake.operators.staging import stage, new_staging_path
from wardlake.schemas import DATASETS, SOURCE_PAGES
from wardlake.sources.files import FileSystem, make_hidden_temp_path
from wardlake.sources.pages import MAX_ATTEMPTS, read_downloads

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Takes (dataset, offset, limit) and returns (HTTP status, body); both are None if there is no response.
PageService = Callable[[str, int, int], tuple[int | None, str | None]]

_FETCH_ATTEMPT_SCHEMA = "dataset string, page_offset bigint, attempt int, fetched_at timestamp_ntz, http_status int, body string"


@dataclass(frozen=True)
class FetchPolicy:
    """Pagination, retry and concurrency settings. The retry delay is multiplied by `backoff` after each retry.

    `connections` is the number of concurrent fetch tasks, which bounds the load on the source.
    """

    page_size: int = 1000
    retry_seconds: float = 5.0
    backoff: float = 1.0
    connections: int = 8


@dataclass(frozen=True)
class HttpService:
    """HTTP implementation of `PageService`, with one URL per dataset."""

    urls: Mapping[str, str]
    timeout_seconds: float = 30.0

    def __call__(
        self, dataset: str, offset: int, limit: int
    ) -> tuple[int | None, str | None]:
        base_url = self.urls[dataset]
        query = urllib.parse.urlencode(
            {"limit": limit, "offset": offset, "count": "true"}
        )
        request_url = f"{base_url}{'&' if '?' in base_url else '?'}{query}"
        try:
            with urllib.request.urlopen(
                request_url, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, error.read().decode(errors="replace")
        except (OSError, HTTPException):
            return None, None


def download_pull(
    spark: SparkSession,
    service: PageService,
    landing: str,
    pull_id: int,
    policy: FetchPolicy = FetchPolicy(),
    datasets: Sequence[str] = DATASETS,
) -> DataFrame:
    """Fetch all pages of the datasets and save every response, including failures, under `landing`.

    The first page's total count and length determine the remaining offsets, which are fetched in parallel.
    If a page is shorter than expected or the total grows, another pass fetches the missing records. The
    pull is published to the landing directory atomically, so a load never sees a partial pull. Returns the
    saved responses with the `source_pages` schema.
    """
    fs = FileSystem(spark, landing)
    pull_dir = f"{landing}/pull-{pull_id:012d}"
    if fs.exists(pull_dir):
        raise FileExistsError(pull_dir)

    staging_paths = []
    pending_df = spark.range(1).select(
        explode(lit(list(datasets))).alias("dataset"), expr("0L AS page_offset")
    )
    while not pending_df.isEmpty():
        staging_paths.append(new_staging_path(spark))
        _fetch_pages(pending_df, service, pull_id, policy).write.parquet(
            staging_paths[-1]
        )
        responses_df = spark.read.schema(SOURCE_PAGES.ddl).parquet(*staging_paths)
        pending_df = stage(_get_pending_pages(responses_df))

    temp_path = make_hidden_temp_path(pull_dir)
    spark.read.schema(SOURCE_PAGES.ddl).parquet(*staging_paths).write.parquet(temp_path)
    fs.rename(temp_path, pull_dir)
    return spark.read.schema(SOURCE_PAGES.ddl).parquet(pull_dir)


def _get_pending_pages(responses_df: DataFrame) -> DataFrame:
    """Return the remaining offsets of each incomplete download, unless its next page has exhausted its retries."""
    page_key = ["dataset", "page_offset"]
    attempted_df = responses_df.select(*page_key)
    reachable_df = read_downloads(responses_df, fields=()).pages
    last_pages_df = reachable_df.groupBy("dataset").agg(
        *exprs(
            "max_by(target, position) AS page_offset",
            "max_by(length, position) AS length",
            "max_by(declared_count, position) AS total",
        )
    )
    incomplete_df = last_pages_df.where("page_offset IS NOT NULL").join(
        attempted_df, page_key, "left_anti"
    )
    # Generate offsets in chunks so that no single row holds the offsets of an entire download.
    chunks_df = incomplete_df.selectExpr(
        "*", "explode(sequence(page_offset, total - 1, length * 10000L)) AS start"
    )
    offsets_expr = "sequence(start, least(start + length * 10000L, total) - 1, length)"
    return chunks_df.selectExpr(
        "dataset", f"explode({offsets_expr}) AS page_offset"
    ).join(attempted_df, page_key, "left_anti")


def _fetch_pages(
    pending_df: DataFrame, service: PageService, pull_id: int, policy: FetchPolicy
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(_FETCH_ATTEMPT_SCHEMA))

    def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for page in batch.to_pylist():
                responses = fetch_page_with_retries(
                    service, page["dataset"], page["page_offset"], policy
                )
                yield pa.RecordBatch.from_pylist(
                    [page | response for response in responses], arrow_schema
                )

    return (
        pending_df.repartition(policy.connections, "dataset", "page_offset")
        .mapInArrow(fetch_pages, _FETCH_ATTEMPT_SCHEMA)
        .withColumn("pull_id", lit(pull_id).cast("bigint"))
        .withColumn(
            "response_id", xxhash64("pull_id", "dataset", "page_offset", "attempt")
        )
        .select(*SOURCE_PAGES.columns)
    )


def fetch_page_with_retries(
    service: PageService, dataset: str, offset: int, policy: FetchPolicy
) -> Iterator[dict]:
    """Yield the response to each attempt to fetch a page, stopping after the first valid one."""
    delays = [
        0.0,
        *(
            policy.retry_seconds * policy.backoff**retry
            for retry in range(MAX_ATTEMPTS - 1)
        ),
    ]
    for attempt, delay in enumerate(delays, start=1):
        time.sleep(delay)
        fetched_at = datetime.now(UTC).replace(tzinfo=None)
        status, body = service(dataset, offset, policy.page_size)
        yield {
            "attempt": attempt,
            "fetched_at": fetched_at,
            "http_status": status,
            "body": body,
        }
        if status == 200 and _is_valid_page(body):
            return


def _is_valid_page(body: str | None) -> bool:
    """Return whether a response body will parse as a valid page when read back."""
    try:
        page = json.loads(body or "")
        records = page.get("results")
        count = page.get("count")
    except (ValueError, AttributeError):
        return False
    is_record_list = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return (records is None or is_record_list) and (count is None or type(count) is int)
