"""Language model calls from executors: one request per row, sent sequentially within each task."""

import json
import time
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Model = Callable[[dict], str]
"""Takes a row with ``prompt`` and ``attempt``, and returns the reply or raises ``OSError``."""

MAX_ATTEMPTS = 5

_OUTCOME = pa.schema(
    [("reply", pa.string()), ("attempts", pa.int32()), ("error", pa.string())]
)


@dataclass(frozen=True)
class ChatEndpoint:
    """Client for an HTTP chat API that responds with ``{"message": {"content": ...}}``."""

    url: str
    model_name: str
    timeout_seconds: float = 300.0

    def __call__(self, request: dict) -> str:
        messages = [{"role": "user", "content": request["prompt"]}]
        body = json.dumps(
            {"model": self.model_name, "messages": messages, "stream": False}
        )
        req = urllib.request.Request(
            self.url, body.encode(), {"Content-Type": "application/json"}
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_seconds) as response:
                return json.load(response)["message"]["content"]
        except (HTTPException, ValueError, LookupError, TypeError) as error:
            raise OSError(f"unreadable answer from {self.url}") from error


def recorded_reply(request: dict) -> str:
    """Replay the recorded ``reply``. Raise if it is missing or this attempt originally failed."""
    for fault in request.get("faults") or []:
        if fault["attempt"] == request["attempt"]:
            raise OSError(fault["error"] or "an error was recorded")
    if request["reply"] is None:
        raise OSError("no reply was recorded")
    return request["reply"]


def ask(
    requests: DataFrame, model: Model, first_wait_seconds: float = 1.0
) -> DataFrame:
    """Call the model for each row, replacing ``prompt`` with ``reply, attempts, error``.

    Each call is attempted up to ``MAX_ATTEMPTS`` times with exponential backoff. If all attempts
    fail, ``reply`` is null, ``error`` holds the last error and the job continues. Materialize the
    result, since recomputing it calls the model again.
    """
    passthrough_schema = requests.drop("prompt", "reply").schema

    def call_with_retries(request: dict) -> dict:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                time.sleep(first_wait_seconds * 2 ** (attempt - 2))
            try:
                return {
                    "reply": model(request | {"attempt": attempt}),
                    "attempts": attempt,
                }
            except OSError as error:
                last_error = str(error)
        return {"attempts": MAX_ATTEMPTS, "error": last_error}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outcomes = [call_with_retries(request) for request in batch.to_pylist()]
            outcome_batch = pa.RecordBatch.from_pylist(outcomes, _OUTCOME)
            columns = (
                batch.select(passthrough_schema.names).columns + outcome_batch.columns
            )
            yield pa.record_batch(
                columns, names=passthrough_schema.names + _OUTCOME.names
            )

    outcome_schema = StructType.fromDDL("reply string, attempts int, error string")
    return requests.mapInArrow(
        process_batches, StructType([*passthrough_schema, *outcome_schema])
    )
