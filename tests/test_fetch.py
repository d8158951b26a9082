"""Fetching with an in-process transport: headers, timeouts and failures become rows."""

import datetime as dt
import urllib.error

from mirante.sources import fetch, object_store
from mirante.schemas import PAGES

D = dt.date(2025, 5, 1)


def fake_transport(request):
    """A made-up site: one page, one 404 page, one timeout."""
    url = request["url"]
    if url.endswith("/ok"):
        return 200, "<html>ok</html>", None
    if url.endswith("/missing"):
        return 404, "<html>404</html>", "HTTPError: 404 Not Found"
    return None, None, "ReadTimeout: read timed out"


def test_fetch_pages_records_failures_as_rows(spark):
    frontier = spark.createDataFrame(
        [("video", "https://x.example/ok", D), ("video", "https://x.example/missing", D),
         ("channel", "https://x.example/slow", D)], "kind string, url string, extraction_date date")
    out = fetch.fetch_pages(frontier, fake_transport, partitions=2)
    assert out.schema == PAGES
    rows = {r.url.rsplit("/", 1)[1]: r for r in out.collect()}
    assert (rows["ok"].status, rows["ok"].html, rows["ok"].error) == (200, "<html>ok</html>", None)
    assert (rows["missing"].status, rows["missing"].error) == (404, "HTTPError: 404 Not Found")
    assert (rows["slow"].status, rows["slow"].html) == (None, None)
    assert rows["slow"].error.startswith("ReadTimeout")
    again = {r.url: r.capture_id for r in fetch.fetch_pages(frontier, fake_transport, partitions=3).collect()}
    assert again == {r.url: r.capture_id for r in rows.values()}


def test_http_transport_sends_locale_and_timeout(monkeypatch):
    seen = {}

    def fake_urlopen(req, timeout):
        seen["lang"] = req.get_header("Accept-language")
        seen["timeout"] = timeout
        raise urllib.error.URLError("unreachable")

    monkeypatch.setattr(fetch.urllib.request, "urlopen", fake_urlopen)
    status, body, error = fetch.http_transport({"url": "https://x.example/"})
    assert seen == {"lang": "pt-BR", "timeout": fetch.TIMEOUT_SECONDS}
    assert (status, body) == (None, None) and error.startswith("URLError")


def test_object_store_settings():
    # Keys made up for the test.
    s = object_store.s3a_settings("http://localhost:9000", "made-up-key", "made-up-secret")
    assert s["spark.hadoop.fs.s3a.endpoint"] == "http://localhost:9000"
    assert s["spark.hadoop.fs.s3a.path.style.access"] == "true"
    assert s["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "false"
    assert object_store.layer_uri("lake", "gold", "videos") == "s3a://lake/gold/videos"


def test_configure_adds_settings_to_a_builder():
    class Recorder:
        def __init__(self):
            self.settings = {}

        def config(self, key, value):
            self.settings[key] = value
            return self

    # Keys made up for the test.
    builder = object_store.configure(Recorder(), "https://store.example:9000", "made-up-key", "made-up-secret")
    assert builder.settings["spark.hadoop.fs.s3a.connection.ssl.enabled"] == "true"
    assert builder.settings["spark.hadoop.fs.s3a.access.key"] == "made-up-key"
