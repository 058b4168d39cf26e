import io
import json
import time
import urllib.request

import pytest

from asklake.sources.language_model import ChatEndpoint, ask


def test_failed_calls_are_retried_with_exponential_backoff(spark):
    calls = {}

    def flaky_model(request):
        timestamps = calls.setdefault(request["failures"], [])
        timestamps.append(time.monotonic())
        if len(timestamps) <= request["failures"]:
            raise OSError("busy")
        return json.dumps(
            [end - start for start, end in zip(timestamps, timestamps[1:])]
        )

    requests_df = spark.createDataFrame(
        [(n, "") for n in (0, 4, 5)], "failures int, prompt string"
    )
    immediate, retried, failed = sorted(
        ask(requests_df, flaky_model, first_wait_seconds=0.02).collect()
    )
    assert immediate == (0, "[]", 1, None)
    assert failed == (5, None, 5, "busy")
    delays = zip(json.loads(retried.reply), (0.02, 0.04, 0.08, 0.16), strict=True)
    assert retried.attempts == 5 and all(
        delay >= min_delay for delay, min_delay in delays
    )


def test_endpoint_sends_prompt_and_rejects_malformed_responses(monkeypatch):
    # The requests and responses are synthetic test data.
    responses = [b'{"message": {"content": "Q1: why?"}}', b"{}", b"<html>"]
    payloads = []

    def fake_urlopen(request, timeout):
        payloads.append(json.loads(request.data))
        return io.BytesIO(responses.pop(0))

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    model = ChatEndpoint("http://model.invalid/chat", "small")
    assert model({"prompt": "hello"}) == "Q1: why?"
    assert (
        payloads[0]["model"] == "small"
        and payloads[0]["messages"][0]["content"] == "hello"
    )
    while responses:
        with pytest.raises(OSError, match="unreadable"):
            model({"prompt": "hello"})
