"""A made-up search cluster that runs inside the tasks. It opens no port."""

import json
import sys
import time
import uuid
from dataclasses import dataclass, field
from pathlib import Path

from pyspark import TaskContext, cloudpickle

from docforge.sinks.endpoint import DryRunTransport, Endpoint, Reply

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class ScriptedIndex:
    """Notes every request in `folder`, and answers as a dry run does.

    `script` maps a batch id to what its first attempts get instead: a `Reply`, or an exception.
    """

    folder: Path
    script: dict = field(default_factory=dict)

    def __call__(self, request):
        batch_id = int(request.headers["X-Opaque-Id"].rpartition("/")[2])
        note = {
            "batch_id": batch_id,
            "url": request.url,
            "headers": request.headers,
            "timeout_s": request.timeout_s,
            "body": request.body.decode(),
            "sender": TaskContext.get().partitionId(),
        }
        self.folder.mkdir(exist_ok=True)
        (self.folder / f"{time.time_ns()}-{uuid.uuid4()}").write_text(json.dumps(note))
        answer = (
            self.script[batch_id].pop(0)
            if self.script.get(batch_id)
            else DryRunTransport()(request)
        )
        if isinstance(answer, Reply):
            return answer
        raise answer

    def endpoint(self, url="search.invalid:9200", **options):
        """An endpoint whose requests come here."""
        return Endpoint(url, transport=self, **options)

    def requests(self):
        """The notes on all requests so far, oldest first."""
        return [json.loads(path.read_text()) for path in sorted(self.folder.glob("*"))]

    def batch_ids(self):
        """The batch of each request so far, oldest first."""
        return [request["batch_id"] for request in self.requests()]

    def doc_ids(self):
        """The id of each document in each request so far."""
        bodies = (request["body"].split("\n")[:-1] for request in self.requests())
        return [
            json.loads(line)["create"]["_id"] for lines in bodies for line in lines[::2]
        ]
