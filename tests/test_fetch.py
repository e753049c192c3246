"""Tests for HTTP fetching, using stubbed responses instead of network calls."""

import io
import json
from urllib.error import HTTPError
from skyledger.sources import http
from tests.support import at_hour

URL = "https://weather.invalid/hourly"


def test_http_get_returns_error_status_without_raising(monkeypatch):
    def raise_rate_limit_error(url, timeout):
        raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"slow down"))

    monkeypatch.setattr(http, "urlopen", raise_rate_limit_error)
    assert http.http_get(URL, 1) == (429, "slow down")
