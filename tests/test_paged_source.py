"""Tests for downloading and parsing paginated responses. The service and its malformed responses are synthetic."""

import io
import json
import urllib.error
import urllib.request
from collections import Counter
from types import SimpleNamespace

import pytest

from tests import model
from tests.odd_tables import NOW
from tests.support import collect_column, make_df, collect_rows
from wardlake.plans.loading.ingest import source_page_ingest
from wardlake.schemas import SOURCE_PAGES
from wardlake.sources import download
from wardlake.sources.download import (
    FetchPolicy,
    HttpService,
    download_pull,
    fetch_page_with_retries,
)
from wardlake.sources.pages import audit_downloads, read_downloads, read_page_files

FAST_FETCH_POLICY = FetchPolicy(page_size=10, retry_seconds=0, connections=3)

RESPONSE_BODIES = [
    "{}",
    ' {"results": null, "count": null}\n',
    '{"results": [{}], "count": -1, "other": [1]}',
    '{"results": [{"score": 12, "state": true, "Score": "x", "lat": null}], "count": 1}',
    None,
    "",
    "null",
    "[{}]",
    "{} trailing",
    "{}{}",
    "{},{}",
    "{}}",
    '{}],"closed":true} trailing',
    '{}],"other":[1',
    "{'count': 0}",
    '{"count": "0"}',
    '{"count": 0.5}',
    '{"count": false}',
    '{"results": {}}',
    '{"results": ""}',
    '{"results": [null]}',
    '{"results": [{}, 1]}',
    '{"results": [[{}]]}',
    '{"results": [{},]}',
    '{"results": [{}], "count": 1',
]


def test_only_well_formed_pages_are_accepted(spark):
    base_response = {
        "dataset": "metrics",
        "page_offset": 0,
        "attempt": 1,
        "fetched_at": NOW,
        "http_status": 200,
    }
    responses = [
        base_response | {"response_id": n, "pull_id": n, "body": body}
        for n, body in enumerate(RESPONSE_BODIES)
    ]
    downloads = read_downloads(make_df(spark, SOURCE_PAGES, responses))
    valid_bodies = {
        RESPONSE_BODIES[row["pull_id"]]
        for row in collect_rows(downloads.outcomes())
        if row["outcome"] != "failed"
    }
    assert (
        valid_bodies
        == set(RESPONSE_BODIES[:4])
        == {
            response["body"] for response in responses if model.parse_response(response)
        }
    )
    [record] = collect_rows(downloads.records().filter("pull_id = 3"))
    assert (record["score"], record["state"], record["lat"]) == ("12", "true", None)


def test_unquoted_json_numbers_preserve_original_text(spark):
    raw_values = {
        "score": "12.50",
        "lat": "0.12345649999999999999",
        "lng": "-1E+2",
        "phone": "[1.50,2]",
        "zip_code": "7",
    }
    fields = ", ".join(f'"{name}": {value}' for name, value in raw_values.items())
    body = rf'{{"results": [{{"city": "a\": 1.0, b", {fields}}}], "count": 1}}'
    response = {
        "response_id": 1,
        "pull_id": 1,
        "dataset": "metrics",
        "page_offset": 0,
        "attempt": 1,
    }
    responses_df = make_df(
        spark, SOURCE_PAGES, [response | {"http_status": 200, "body": body}]
    )
    [record] = collect_rows(read_downloads(responses_df).records())
    assert {name: record[name] for name in raw_values} == raw_values
    assert (record["city"], record["state"]) == ('a": 1.0, b', None)


def test_ingest_partitions_by_dataset_and_reports_failed_downloads(
    spark, odd_dir, tmp_path, caplog
):
    source_page_ingest(spark, odd_dir, str(tmp_path))
    assert set(
        collect_column(
            spark.read.parquet(f"{tmp_path}/records/feed=hospitals"), "dataset"
        )
    ) == {"hospitals"}
    failed_downloads = (
        spark.read.parquet(f"{tmp_path}/failed_downloads")
        .select("pull_id", "dataset")
        .collect()
    )
    assert sorted(failed_downloads) == [(2, "hospitals"), (7, "metrics")]
    assert "2 downloads failed" in caplog.text


def test_pagination_follows_offsets_in_page_file_names(spark, tmp_path):
    dataset_dir = tmp_path / "12" / "hospitals"
    dataset_dir.mkdir(parents=True)
    for offset, ids in {0: ["a", "b"], 1: ["stray"], 2: ["c"]}.items():
        page = {
            "results": [{"facility_id": facility_id} for facility_id in ids],
            "count": 3,
        }
        (dataset_dir / f"page_{offset}.json").write_text(json.dumps(page, indent=2))
    records_df = read_downloads(read_page_files(spark, str(tmp_path))).records()
    actual = records_df.select(
        "pull_id", "dataset", "record_no", "facility_id"
    ).collect()
    assert sorted(actual) == [
        (12, "hospitals", record_no, facility_id)
        for record_no, facility_id in enumerate("abc")
    ]


def fake_service(inject_fault):
    """Return a fake service with 45 records per dataset.

    `inject_fault(dataset, offset, attempt)` may return a response to override the default one.
    """
    attempts = Counter()

    def serve(dataset: str, offset: int, limit: int):
        attempts[dataset, offset] += 1
        page_size = 4 if (dataset, offset) == ("metrics", 10) else limit
        records = [
            {"facility_id": str(n)} for n in range(offset, min(offset + page_size, 45))
        ]
        response = 200, json.dumps({"results": records, "count": 45})
        return inject_fault(dataset, offset, attempts[dataset, offset]) or response

    return serve


def test_download_retries_failures_and_fills_gaps_after_short_pages(spark, tmp_path):
    failures = {
        ("hospitals", 20, 1): (None, None),
        ("hospitals", 20, 2): (200, '{"results": 5}'),
    }
    service = fake_service(lambda *request: failures.get(request))
    responses_df = download_pull(spark, service, str(tmp_path), 7, FAST_FETCH_POLICY)

    attempts_df = responses_df.filter(
        "dataset = 'hospitals' AND page_offset = 20"
    ).orderBy("attempt")
    assert collect_column(attempts_df, "http_status") == [None, 200, 200]
    actual = (
        read_downloads(responses_df)
        .records()
        .select("dataset", "record_no", "facility_id")
        .collect()
    )
    assert sorted(actual) == [
        (dataset, n, str(n)) for dataset in ("hospitals", "metrics") for n in range(45)
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["pull-000000000007"]
    with pytest.raises(FileExistsError):
        download_pull(spark, service, str(tmp_path), 7, FAST_FETCH_POLICY)


def test_download_fails_when_page_exhausts_retries(spark, tmp_path):
    service = fake_service(
        lambda dataset, offset, attempt: (503, "down") if offset == 30 else None
    )
    responses_df = download_pull(
        spark, service, str(tmp_path), 1, FAST_FETCH_POLICY, datasets=["hospitals"]
    )
    [audit] = collect_rows(audit_downloads(responses_df))
    assert (audit["outcome"], audit["records"], audit["bad_responses"]) == (
        "failed",
        30,
        3,
    )


@pytest.mark.parametrize(
    ("policy", "expected"), [(FetchPolicy(), [5, 5]), (FetchPolicy(backoff=2), [5, 10])]
)
def test_retry_delays_follow_backoff_policy(monkeypatch, policy, expected):
    delays = []
    monkeypatch.setattr(download, "time", SimpleNamespace(sleep=delays.append))
    responses = list(
        fetch_page_with_retries(
            lambda *request: (429, "slow down"), "hospitals", 0, policy
        )
    )
    assert [response["attempt"] for response in responses] == [1, 2, 3]
    assert delays == [0, *expected]


def test_http_service_returns_response_on_success_http_error_and_timeout(monkeypatch):
    requests = []
    rate_limit_error = urllib.error.HTTPError(
        "", 429, "", None, io.BytesIO(b"slow down")
    )
    outcomes = iter([io.BytesIO(b"{}"), rate_limit_error, TimeoutError()])

    def fake_urlopen(url: str, timeout: float):
        requests.append((url, timeout))
        outcome = next(outcomes)
        if isinstance(outcome, Exception):
            raise outcome
        outcome.status = 200
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    service = HttpService({"hospitals": "https://source.invalid/hospitals"})
    assert [service("hospitals", 2000, 1000) for _ in range(3)] == [
        (200, "{}"),
        (429, "slow down"),
        (None, None),
    ]
    assert requests[0] == (
        "https://source.invalid/hospitals?limit=1000&offset=2000&count=true",
        30,
    )
