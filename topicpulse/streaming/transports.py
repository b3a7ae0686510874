"""Transports that deliver snapshots to a dashboard."""

from __future__ import annotations

import logging
import time
import urllib.request
from collections.abc import Callable
from dataclasses import dataclass
from http import HTTPStatus
from urllib.error import HTTPError

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Payload:
    """A serialized snapshot. It may be redelivered with the same `batch_id` after a failure."""

    batch_id: int
    content_type: str
    body: str


Transport = Callable[[Payload], None]


def log_payload(payload: Payload) -> None:
    """Log the payload. Used as the transport for runs without a dashboard."""
    log.info("batch %d: %s", payload.batch_id, payload.body)


@dataclass(frozen=True)
class TableTransport:
    """Appends each payload to a `payloads` table that dashboard jobs can batch-read or stream.

    `payload_id` is the send time in nanoseconds. Spark does not support concurrent appends to a
    directory, so each job needs its own `location`.
    """

    spark: SparkSession
    location: str
    dashboard_id: int
    channel: str

    def __call__(self, payload: Payload) -> None:
        now_ns = time.time_ns()
        payload_df = self.spark.range(now_ns, now_ns + 1, numPartitions=1).select(
            F.col("id").alias("payload_id"),
            F.lit(self.dashboard_id).cast("bigint").alias("dashboard_id"),
            F.timestamp_micros(F.lit(now_ns // 1000)).alias("received_at"),
            F.lit(self.channel).alias("channel"),
            F.lit(payload.body).alias("body"),
        )
        payload_df.write.mode("append").parquet(self.location)


@dataclass(frozen=True)
class HttpTransport:
    """POSTs each payload to `url`, retrying on network and server errors."""

    url: str
    timeout_seconds: float = 5.0
    attempts: int = 3
    pause_seconds: float = 0.5

    def __call__(self, payload: Payload) -> None:
        headers = {
            "Content-Type": payload.content_type,
            "X-Batch-Id": str(payload.batch_id),
        }
        request = urllib.request.Request(
            self.url, payload.body.encode(), headers, method="POST"
        )
        for attempt in range(1, self.attempts + 1):
            try:
                urllib.request.urlopen(request, timeout=self.timeout_seconds).close()
                return
            except OSError as error:
                if attempt == self.attempts or _is_client_error(error):
                    raise
            time.sleep(self.pause_seconds * attempt)


def _is_client_error(error: OSError) -> bool:
    return (
        isinstance(error, HTTPError) and error.code < HTTPStatus.INTERNAL_SERVER_ERROR
    )
