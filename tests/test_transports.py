"""Tests for the HTTP transport, using mocked responses."""

from __future__ import annotations

import io
import urllib.error
import urllib.request

import pytest

from topicpulse.streaming.transports import HttpTransport, Payload

HTTP_TRANSPORT = HttpTransport("http://dashboard.example/update", pause_seconds=0)
PAYLOAD = Payload(7, "application/json", "{}")


def mock_http_responses(monkeypatch, *statuses):
    """Mock `urlopen` with the given statuses (None is a timeout) and return the captured requests."""
    requests, status_iter = [], iter(statuses)

    def urlopen(request, timeout):
        requests.append(request)
        status = next(status_iter)
        if status is None:
            raise TimeoutError
        if status >= 400:
            raise urllib.error.HTTPError(request.full_url, status, "", {}, io.BytesIO())
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    return requests


def test_retries_after_transient_failures(monkeypatch):
    requests = mock_http_responses(monkeypatch, None, 503, 201)
    HTTP_TRANSPORT(PAYLOAD)
    assert [(request.method, request.data) for request in requests] == [
        ("POST", b"{}")
    ] * 3
    assert requests[-1].headers == {
        "Content-type": "application/json",
        "X-batch-id": "7",
    }


@pytest.mark.parametrize("statuses", [(400,), (503, 503, 503)])
def test_raises_on_client_error_or_exhausted_retries(monkeypatch, statuses):
    requests = mock_http_responses(monkeypatch, *statuses)
    with pytest.raises(urllib.error.HTTPError):
        HTTP_TRANSPORT(PAYLOAD)
    assert len(requests) == len(statuses)
