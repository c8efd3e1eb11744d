"""Fetching pages on the executors, against files standing in for the feed.

No server is started: the pages are made-up JSON files read through
``file://`` URLs, which the same fetch code opens like HTTP ones.
"""

from __future__ import annotations

import io
import json
import os
import urllib.error
import urllib.request
from email.message import Message

import pandas as pd
import pytest
from ledgerline.sources.http import _fetcher, fetch_pages, page_urls


def test_page_urls_cover_every_record(spark):
    urls = [r[0] for r in page_urls(spark, "https://feed.test/loans.json", 120, 50).collect()]
    assert urls == [
        "https://feed.test/loans.json?$limit=50&$offset=0",
        "https://feed.test/loans.json?$limit=50&$offset=50",
        "https://feed.test/loans.json?$limit=50&$offset=100",
    ]


def test_fetch_fails_on_error(spark, scratch_dir):
    urls = spark.createDataFrame([(f"file://{scratch_dir}/missing.json",)], "feed_url string")
    with pytest.raises(Exception):
        fetch_pages(urls, attempts=1).collect()


URL = "https://feed.test/loans.json"


@pytest.fixture
def responses(monkeypatch):
    """Made-up responses, (status, content type, body), that stand in for the feed in this process."""
    waiting = []

    def urlopen(url, timeout):
        status, kind, body = waiting.pop(0)
        headers = Message()
        headers["Content-Type"] = kind
        if status != 200:
            raise urllib.error.HTTPError(url, status, "made up", headers, io.BytesIO(body))
        return urllib.request.addinfourl(io.BytesIO(body), headers, url, status)

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    return waiting


def fetched(urls=1, fail_on_error=True):
    return list(_fetcher(1.0, 3, 0.0, fail_on_error)(iter([pd.DataFrame({"feed_url": [URL] * urls})])))


def test_throttled_and_broken_answers_are_tried_again(responses):
    responses += [(429, "text/html", b"slow down"), (500, "text/html", b"\xff"), (200, "application/json", b"[]")]
    (page,) = fetched()
    assert page[["http_status", "content_type", "body"]].values.tolist() == [[200, "application/json", "[]"]]


def test_failed_attempts_are_kept_for_reports(responses):
    responses += [(429, "text/html", b"slow down"), (500, "text/html", b"oops"), (503, "text/html", b"gone")]
    (page,) = fetched(fail_on_error=False)
    assert page["http_status"].tolist() == [429, 500, 503]


@pytest.mark.parametrize("status, tries", [(404, 1), (429, 3), (500, 3)])
def test_lasting_errors_fail_the_fetch(responses, status, tries):
    responses += [(status, "text/html", b"no")] * 5
    with pytest.raises(RuntimeError, match=str(status)):
        fetched()
    assert len(responses) == 5 - tries


def test_pages_are_read_in_their_character_set_and_returned_one_by_one(responses):
    responses += [(200, "application/json; charset=latin-1", b'["\xe9"]'), (200, "application/json", '["é"]'.encode())]
    assert [p["body"].tolist() for p in fetched(urls=2)] == [['["é"]'], ['["é"]']]


def test_undecodable_pages_fail_the_fetch(responses):
    responses += [(200, "application/json", b'["\xe9"]')]
    with pytest.raises(UnicodeDecodeError):
        fetched()
