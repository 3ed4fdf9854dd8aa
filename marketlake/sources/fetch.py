"""Fetching feed documents from the exchange endpoint on executors.

A backfill is one Spark job: the requests are spread over ``concurrency``
partitions and each executor fetches its share, retrying a failed request.
The result carries the body or the error of every request; land it
(``land_documents``) before loading, because Spark may run a task twice
and a fetch is not repeatable.
"""

from __future__ import annotations

import json
import sys
import time
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# The fetch function travels to executors by value, so executors need only
# PySpark and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FETCH_SCHEMA = ("feed string, load_date date, file_name string, url string, fetched_at timestamp, "
                "size_bytes bigint, body string, error string, attempts int")


def http_get(url: str, timeout_s: float = 60.0) -> str:
    """Body of ``url`` as UTF-8 text; raises on any failure."""
    with urllib.request.urlopen(url, timeout=timeout_s) as response:
        return response.read().decode("utf-8")


def _attempt(fetch: Callable[[str], str], url: str, retries: int, delay_s: float) -> tuple[str | None, str | None, int]:
    """Body or error of a request, and the number of attempts."""
    error = None
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(delay_s)
        try:
            return fetch(url), None, attempt + 1
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
    return None, error, retries + 1


def _fetched(request, url: str, file_name: str, body: str | None, error: str | None, attempts: int) -> pd.DataFrame:
    """One row of the result; one body at a time, so a task never holds more than the one it passes on."""
    return pd.DataFrame([{
        "feed": request.feed, "load_date": request.load_date, "file_name": file_name, "url": url,
        "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None),
        "size_bytes": len(body.encode("utf-8")) if body is not None else None,
        "body": body, "error": error, "attempts": attempts}])


def _fetch_partition(fetch: Callable[[str], str], retries: int, delay_s: float):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                yield _fetched(row, row.url, row.file_name, *_attempt(fetch, row.url, retries, delay_s))
    return run


def _rows_in(body: str, block: str) -> int:
    """Rows of the document's block; an error for anything that is not such a document."""
    return len(json.loads(body)[block]["data"])


def _fetch_page_partition(fetch: Callable[[str], str], block: str, page_rows: int, retries: int, delay_s: float):
    def checked(url: str) -> str:
        body = fetch(url)
        _rows_in(body, block)  # a damaged page is fetched again, like one that did not arrive
        return body

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples(index=False):
                first, more = 0, True
                while more:
                    url = f"{row.url}&start={first}"
                    body, error, attempts = _attempt(checked, url, retries, delay_s)
                    yield _fetched(row, url, row.file_name.replace("_000000.", f"_{first:06d}."), body, error, attempts)
                    more = error is None and _rows_in(body, block) >= page_rows
                    first += page_rows
    return run


def fetch_documents(requests: DataFrame, fetch: Callable[[str], str] = http_get, retries: int = 2,
                    delay_s: float = 180.0, concurrency: int = 8) -> DataFrame:
    """One row per request (``feed, load_date, url, file_name``) with the
    fetched body, or the error after ``retries`` further attempts spaced
    ``delay_s`` seconds apart. ``concurrency`` caps simultaneous requests."""
    return (requests.select("feed", "load_date", "url", "file_name")
            .repartition(concurrency)
            .mapInPandas(_fetch_partition(fetch, retries, delay_s), FETCH_SCHEMA))


def fetched_as_landed(fetched: DataFrame) -> DataFrame:
    """Successful fetches in the landed-document layout."""
    return (fetched.where("error IS NULL")
            .select("feed", "load_date", "file_name", "fetched_at", "size_bytes", "body"))


def fetch_pages(requests: DataFrame, block: str, fetch: Callable[[str], str] = http_get, page_rows: int = 100,
                retries: int = 2, delay_s: float = 180.0, concurrency: int = 8) -> DataFrame:
    """As :func:`fetch_documents` for an endpoint that answers ``page_rows`` rows at a time.

    A request's pages are asked for by their first row (``&start=``) until one
    is not full; each is named by that row. A page that keeps failing ends its
    request. Store the result before using it: a fetch is not repeatable.
    """
    return (requests.select("feed", "load_date", "url", "file_name").repartition(concurrency)
            .mapInPandas(_fetch_page_partition(fetch, block, page_rows, retries, delay_s), FETCH_SCHEMA))


def complete_days(fetched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Stored fetch results split into documents to land and days to report.

    A day lands only if all its pages came. Of the others, ``feed, load_date,
    file_name, error`` tell the page that failed.
    """
    failed = fetched.where("error IS NOT NULL").select("feed", "load_date", "file_name", "error")
    return fetched_as_landed(fetched.join(failed.select("feed", "load_date"), ["feed", "load_date"], "left_anti")), failed
