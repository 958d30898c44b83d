import http.client
import io
from unittest.mock import Mock

import pytest

from docforge.sinks import endpoint
from docforge.sinks.endpoint import Endpoint, HttpTransport, Reply, Request, Retry
from tests.support import settings


class FakeSocket:
    """Socket test double that records sent bytes and returns a canned response."""

    def __init__(self, response_bytes):
        self.answer, self.sent = response_bytes, b""

    def sendall(self, data):
        self.sent += data

    def makefile(self, _mode):
        return io.BytesIO(self.answer)

    def close(self):
        pass

    def connect(self, request):
        connection = endpoint.open_connection(request)
        connection.sock = self
        return connection


def post(socket, url="search.invalid:9200"):
    return list(
        Endpoint(url, transport=HttpTransport(socket.connect)).post(
            "é\n".encode(), "a/0"
        )
    )


def test_post_sends_expected_headers_and_body():
    socket = FakeSocket(
        b"HTTP/1.1 200 OK\r\nContent-Length: 4\r\n\r\n" + '"é"'.encode()
    )
    assert post(socket, "http://search.invalid:9200/behind/proxy/") == [
        Reply(200, '"é"')
    ]
    headers, body = socket.sent.decode().split("\r\n\r\n")
    assert body == "é\n"
    assert set(headers.split("\r\n")) >= {
        "POST /behind/proxy/_bulk HTTP/1.1",
        "Host: search.invalid:9200",
        "Content-Type: application/x-ndjson",
        "Content-Length: 3",
    }


def test_connection_is_reused_until_failure_or_idle_timeout():
    ok_response = b"HTTP/1.1 200 OK\r\nContent-Length: 0\r\n\r\n"
    socket = FakeSocket(ok_response)
    transport = HttpTransport(
        connect := Mock(side_effect=socket.connect), max_idle_s=60
    )
    connection_counts = []
    for socket.answer, transport.max_idle_s in [
        (ok_response, 60),
        (ok_response, 60),
        (b"", 60),
        (ok_response, 60),
        (ok_response, -1),
    ]:
        list(Endpoint("search.invalid", transport=transport).post(b"", "a/0"))
        connection_counts.append(connect.call_count)
    assert connection_counts == [1, 1, 1, 2, 3]


def test_redirect_is_not_followed():
    socket = FakeSocket(
        b"HTTP/1.1 307 -\r\nLocation: /other\r\nContent-Length: 0\r\n\r\n"
    )
    assert post(socket) == [Reply(307, "")]


@pytest.mark.parametrize(
    "answer", [b"", b"HTTP/1.1 200 OK\r\nContent-Length: 9\r\n\r\n{}"]
)
def test_broken_connection_returns_transient_reply_without_status(answer):
    (reply,) = post(FakeSocket(answer))
    assert reply.status is None and reply.is_transient() and not reply.is_accepted()


def test_https_uses_tls_and_configured_timeout():
    connection = endpoint.open_connection(
        Request("https://search.invalid/_bulk", {}, b"", 7)
    )
    assert isinstance(connection, http.client.HTTPSConnection)
    assert (connection.port, connection.timeout) == (443, 7)


def test_retries_use_exponential_backoff(monkeypatch):
    delays = []
    monkeypatch.setattr(endpoint.time, "sleep", delays.append)
    throttled_endpoint = Endpoint(
        "search.invalid", retry=Retry(4, 0.5), transport=lambda _: Reply(429, "")
    )
    assert len(list(throttled_endpoint.post(b"", "a/0"))) == 4
    assert delays == [0.5, 1, 2]


def test_from_session_reads_host_from_spark_config(spark):
    with pytest.raises(ValueError, match=endpoint.HOST_SETTING):
        Endpoint.from_session(spark)
    with settings(spark, {endpoint.HOST_SETTING: "search.invalid"}):
        assert (
            Endpoint.from_session(spark).bulk_url == "http://search.invalid:9200/_bulk"
        )


def test_invalid_limits_are_rejected():
    with pytest.raises(ValueError, match="max_in_flight"):
        Endpoint("search.invalid", max_in_flight=0)
    with pytest.raises(ValueError, match="max_attempts"):
        Retry(max_attempts=0)
