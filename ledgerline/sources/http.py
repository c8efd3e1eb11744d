"""Fetch feed pages over HTTP on the executors.

The feed is paged with ``$limit`` and ``$offset``. ``page_urls`` lays out
the page URLs as a distributed range, and ``fetch_pages`` fetches them in
parallel, one task per slice of URLs, with a bounded number of retries for
throttling (429) and server errors (5xx). Responses come back with the
columns of the feed pages table, ready to be landed for the streams or
ingested in batch. No body passes through the driver.

With ``fail_on_error`` (the default) a URL that still fails after its
retries fails its task and so the job, after Spark's own task retries. With
it off, failed attempts are returned as rows with their status and body, for
the quarantine report.
"""

from __future__ import annotations

import datetime as dt
import sys
import time
import urllib.error
import urllib.request

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from ledgerline.streaming.source import FEED_PAGE_SCHEMA

# The fetch function runs in Python workers; ship it by value so executors
# need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RETRY_STATUSES = (429, 500, 502, 503, 504)
_FETCHED = "feed_url string, fetched_at timestamp, http_status int, content_type string, body string"


def page_urls(spark: SparkSession, base_url: str, total_records: int, page_size: int) -> DataFrame:
    """One row per page URL covering ``total_records`` records, ``page_size`` a page."""
    pages = (total_records + page_size - 1) // page_size
    sep = "&" if "?" in base_url else "?"
    return spark.range(pages).select(
        F.concat(
            F.lit(f"{base_url}{sep}$limit={page_size}&$offset="),
            (F.col("id") * page_size).cast("string"),
        ).alias("feed_url")
    )


def _fetch_once(url: str, timeout_s: float):
    """Status, content type and text of one response.

    A good page is read in its declared character set, UTF-8 by default, and bytes that
    aren't valid in it fail the fetch. Error pages are kept for reports only.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            status = resp.status if resp.status is not None else 200
            errors = "strict" if status == 200 else "replace"
            body = resp.read().decode(resp.headers.get_content_charset() or "utf-8", errors)
            return status, resp.headers.get_content_type(), body
    except urllib.error.HTTPError as err:
        return err.code, err.headers.get_content_type() if err.headers else None, err.read().decode("utf-8", "replace")


def _fetch_with_retries(url: str, timeout_s: float, attempts: int, backoff_s: float, fail_on_error: bool):
    """Every kept attempt at ``url`` as (url, fetched_at, status, content type, body)."""
    rows = []
    for attempt in range(attempts):
        status, ctype, body = _fetch_once(url, timeout_s)
        fetched_at = dt.datetime.now(dt.timezone.utc)
        if status == 200 or status not in RETRY_STATUSES or attempt == attempts - 1:
            break
        if not fail_on_error:
            rows.append((url, fetched_at, status, ctype, body))
        time.sleep(backoff_s * (2**attempt))
    if status != 200 and fail_on_error:
        raise RuntimeError(f"HTTP {status} fetching {url}")
    rows.append((url, fetched_at, status, ctype, body))
    return rows


def _fetcher(timeout_s: float, attempts: int, backoff_s: float, fail_on_error: bool):
    def fetch(batches):
        for urls in batches:
            # One page at a time, so a task never holds more than one URL's bodies.
            for url in urls["feed_url"]:
                rows = _fetch_with_retries(url, timeout_s, attempts, backoff_s, fail_on_error)
                out = pd.DataFrame(rows, columns=["feed_url", "fetched_at", "http_status", "content_type", "body"])
                # Times carry their UTC zone, so the session's time zone cannot shift them.
                out["fetched_at"] = pd.to_datetime(out["fetched_at"], utc=True)
                yield out

    return fetch


def fetch_pages(
    urls: DataFrame,
    slices: int | None = None,
    timeout_s: float = 60.0,
    attempts: int = 3,
    backoff_s: float = 2.0,
    fail_on_error: bool = True,
) -> DataFrame:
    """Fetch every URL in the ``feed_url`` column; one row per attempt kept.

    ``slices`` spreads the URLs over that many tasks (by default as they
    are partitioned), which bounds the number of concurrent connections to
    the feed. ``page_id`` is a hash of the URL and the response time. Every
    action on the result fetches again, so land it (``land_pages``) before
    using it more than once.
    """
    if slices:
        urls = urls.repartition(slices)
    fetched = urls.select("feed_url").mapInPandas(
        _fetcher(timeout_s, attempts, backoff_s, fail_on_error), _FETCHED
    )
    return fetched.select(
        F.xxhash64("feed_url", "fetched_at").alias("page_id"),
        "feed_url",
        "fetched_at",
        "http_status",
        "content_type",
        "body",
    )


def land_pages(pages: DataFrame, landing_dir: str) -> None:
    """Append fetched pages to the landing folder the streams read."""
    pages.select(*FEED_PAGE_SCHEMA.fieldNames()).write.mode("append").parquet(landing_dir)


class _UrlPartition(InputPartition):
    def __init__(self, url: str):
        super().__init__(url)
        self.url = url


class _FeedPagesReader(DataSourceReader):
    def __init__(self, options):
        self.urls = [u for u in options.get("urls", "").split("\n") if u.strip()]
        self.timeout_s = float(options.get("timeout", "60"))
        self.attempts = int(options.get("attempts", "3"))
        self.backoff_s = float(options.get("backoff", "2"))
        self.fail_on_error = options.get("failOnError", "true").lower() == "true"

    def partitions(self):
        return [_UrlPartition(u.strip()) for u in self.urls]

    def read(self, partition):
        attempts = _fetch_with_retries(
            partition.url, self.timeout_s, self.attempts, self.backoff_s, self.fail_on_error
        )
        for url, fetched_at, status, ctype, body in attempts:
            yield (url, fetched_at, status, ctype, body)


class FeedPagesDataSource(DataSource):
    """``spark.read.format("feed_pages")``: one input partition per page URL.

    Options: ``urls`` (one URL per line), ``timeout``, ``attempts``,
    ``backoff`` (seconds) and ``failOnError`` (default true). Each URL is
    fetched on an executor; the rows have the columns of ``fetch_pages``
    without ``page_id``. Suits a URL list that fits in the options; for
    very many pages use ``fetch_pages`` on a DataFrame of URLs.
    """

    @classmethod
    def name(cls):
        return "feed_pages"

    def schema(self):
        return _FETCHED

    def reader(self, schema):
        return _FeedPagesReader(self.options)


def read_feed_pages(spark: SparkSession, urls, **options) -> DataFrame:
    """Fetch ``urls`` through the ``feed_pages`` data source, with page ids.

    As with ``fetch_pages``, every action fetches again; land the result
    before using it more than once.
    """
    spark.dataSource.register(FeedPagesDataSource)
    reader = spark.read.format("feed_pages").option("urls", "\n".join(urls))
    for key, value in options.items():
        reader = reader.option(key, str(value))
    fetched = reader.load()
    return fetched.select(F.xxhash64("feed_url", "fetched_at").alias("page_id"), *fetched.columns)
