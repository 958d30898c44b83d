"""Endpoint configuration, transports and retries for bulk requests. Runs inside Spark tasks."""

import http.client
import json
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from docforge.functions.bulk import (
    BAD_REQUEST,
    CREATED,
    OK,
    SERVER_ERROR,
    TOO_MANY_REQUESTS,
)

# Bulk API path, content type and connection defaults.
BULK_PATH = "/_bulk"
CONTENT_TYPE = "application/x-ndjson"
DEFAULT_TIMEOUT_S = 100.0
DEFAULT_PORT = 9200

# Spark config keys for the search cluster's address.
HOST_SETTING = "spark.docforge.index.host"
PORT_SETTING = "spark.docforge.index.port"


@dataclass(frozen=True)
class Request:
    """An HTTP POST request."""

    url: str
    headers: Mapping[str, str]
    body: bytes
    timeout_s: float


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


@dataclass(frozen=True)
class Reply:
    """An HTTP response. If none was received, `status` is None and `content` holds the error."""

    status: int | None
    content: str | None

    def is_accepted(self) -> bool:
        """Return whether the request succeeded: the status is 200 and any body is valid JSON."""
        if self.status != OK:
            return False
        try:
            if self.content is not None:
                json.loads(self.content, parse_constant=_reject_json_constant)
        except ValueError:
            return False
        return True

    def is_transient(self) -> bool:
        """Return whether this is a transient failure that a retry may resolve."""
        return self.status in (None, TOO_MANY_REQUESTS) or self.status >= SERVER_ERROR


Transport = Callable[[Request], Reply]


def open_connection(request: Request) -> http.client.HTTPConnection:
    """Create a connection to the request's host and port, using TLS for https URLs."""
    parsed_url = urlsplit(request.url)
    connection_cls = (
        http.client.HTTPSConnection
        if parsed_url.scheme == "https"
        else http.client.HTTPConnection
    )
    return connection_cls(
        parsed_url.hostname, parsed_url.port, timeout=request.timeout_s
    )


@dataclass
class HttpTransport:
    """Transport that posts over a persistent HTTP connection. Redirects are not followed.

    It reconnects after a failure, or after being idle for more than `max_idle_s`, since the server
    may have silently closed the connection.
    """

    connect: Callable[[Request], http.client.HTTPConnection] = open_connection
    max_idle_s: float = 2.0
    _connection: http.client.HTTPConnection | None = field(
        default=None, init=False, repr=False
    )
    _last_used: float = field(default=0.0, init=False, repr=False)

    def __call__(self, request: Request) -> Reply:
        if time.monotonic() - self._last_used > self.max_idle_s:
            self.close()
        connection = self._connection = self._connection or self.connect(request)
        try:
            connection.request(
                "POST", urlsplit(request.url).path, request.body, request.headers
            )
            response = connection.getresponse()
            reply = Reply(response.status, response.read().decode(errors="replace"))
        except (OSError, http.client.HTTPException):
            self.close()
            raise
        self._last_used = time.monotonic()
        return reply

    def close(self) -> None:
        """Close the connection. The next request opens a new one."""
        if self._connection:
            self._connection.close()
        self._connection = None


def is_braced(document: bytes) -> bool:
    """Return whether a document line is enclosed in braces, without validating the JSON."""
    return document.startswith(b"{") and document.endswith(b"}")


@dataclass(frozen=True)
class DryRunTransport:
    """Transport that simulates bulk responses, so an export can run without sending anything.

    Documents for which `accepts` returns true are reported as created, and the rest as rejected.
    """

    accepts: Callable[[bytes], bool] = is_braced

    def __call__(self, request: Request) -> Reply:
        lines = iter(request.body.split(b"\n")[:-1])
        items, has_errors = [], False
        for line in lines:
            ((action, result),) = json.loads(line).items()
            if action == "delete":
                result["status"] = OK
            elif self.accepts(next(lines)):
                result["status"] = CREATED
            else:
                error = {
                    "type": "dry_run_refusal",
                    "reason": "the document failed the trial check",
                }
                result.update(status=BAD_REQUEST, error=error)
                has_errors = True
            items.append({action: result})
        return Reply(
            OK,
            json.dumps({"errors": has_errors, "items": items}, separators=(",", ":")),
        )


@dataclass(frozen=True)
class Retry:
    """Policy for retrying a request with exponential backoff after a 429, a 5xx or a timeout."""

    max_attempts: int = 4
    first_wait_s: float = 1.0

    def __post_init__(self):
        if self.max_attempts < 1 or self.first_wait_s < 0:
            raise ValueError(
                "max_attempts must be at least 1, and first_wait_s at least 0"
            )


@dataclass(frozen=True)
class Endpoint:
    """A search cluster's URL, such as `http://search.example:9200`, and its client settings.

    `max_in_flight` limits concurrent requests and defaults to one per core of the Spark cluster.
    The first unaccepted request aborts the export. With `retry`, a request that exhausts its
    attempts on transient failures is recorded as failed instead, and the export continues.
    """

    url: str
    timeout_s: float = DEFAULT_TIMEOUT_S
    max_in_flight: int | None = None
    retry: Retry | None = None
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    transport: Transport = field(default_factory=HttpTransport)

    def __post_init__(self):
        if self.max_in_flight is not None and self.max_in_flight < 1:
            raise ValueError(
                f"max_in_flight must be at least 1, not {self.max_in_flight}"
            )

    @classmethod
    def dry_run(cls, accepts: Callable[[bytes], bool] = is_braced) -> "Endpoint":
        """Create an endpoint that never opens a connection. See `DryRunTransport`."""
        return cls("http://dry-run.invalid", transport=DryRunTransport(accepts))

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Endpoint":
        """Create an endpoint from the host and port in the Spark session config."""
        host = spark.conf.get(HOST_SETTING, None)
        if not host:
            raise ValueError(f"Set {HOST_SETTING} to the host of the search cluster")
        return cls(f"{host}:{spark.conf.get(PORT_SETTING, str(DEFAULT_PORT))}")

    def n_senders(self, spark: SparkSession) -> int:
        """Return the maximum number of concurrent sender tasks. Each posts one request at a time."""
        return self.max_in_flight or spark.sparkContext.defaultParallelism

    @property
    def bulk_url(self) -> str:
        """The bulk API URL. A bare `host:port` defaults to plain HTTP."""
        base_url = self.url if "://" in self.url else f"http://{self.url}"
        return base_url.rstrip("/") + BULK_PATH

    def stops_at(self, last_reply: Reply) -> bool:
        """Return whether a request's final response is fatal and should abort the export."""
        return (
            not (self.retry and last_reply.is_transient())
            and not last_reply.is_accepted()
        )

    def close(self) -> None:
        """Close the transport's connection, if it has one."""
        if isinstance(self.transport, HttpTransport):
            self.transport.close()

    def post(self, body: bytes, opaque_id: str) -> Iterator[Reply]:
        """Post a request body and yield the response to each attempt.

        `opaque_id` is sent in the `X-Opaque-Id` header to identify the request in the server logs.
        """
        headers = {
            "Content-Type": CONTENT_TYPE,
            "X-Opaque-Id": opaque_id,
            **self.headers,
        }
        request = Request(self.bulk_url, headers, body, self.timeout_s)
        retry = self.retry or Retry(max_attempts=1)
        for attempt in range(retry.max_attempts):
            if attempt:
                time.sleep(retry.first_wait_s * 2 ** (attempt - 1))
            try:
                reply = self.transport(request)
            except (OSError, http.client.HTTPException) as error:
                reply = Reply(None, f"{type(error).__name__}: {error}")
            yield reply
            if not reply.is_transient():
                return
