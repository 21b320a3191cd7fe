"""Address lookup services.

A service is a function from addresses (street_line, zip_code) to answers, one row per
returned candidate with the columns of ``LOOKUP_SCHEMA``; an address without a row has no
candidate. :func:`called_service` makes one from any client that answers single addresses.
"""

from __future__ import annotations

import datetime
import hashlib
import json
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from doorgap.sources.tables import LOOKUP_SCHEMA

Service = Callable[[DataFrame], DataFrame]
#: Answers one address with its candidates, best first. Each may have rdi, vacant, active, latitude and longitude.
Client = Callable[[str, str], list[dict]]

FIELDS = ["rdi", "vacant", "active", "latitude", "longitude"]
_KINDS = {"string": pa.string(), "int": pa.int32(), "double": pa.float64(), "timestamp": pa.timestamp("us", "UTC")}
ANSWERS = pa.schema([(name, _KINDS[kind]) for name, kind in map(str.split, LOOKUP_SCHEMA.split(", "))])


class AnswerLog:
    """One small file per answered address, in a folder that all executors reach."""

    def __init__(self, folder: str) -> None:
        self.files, self.folder = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")
        self.files.create_dir(self.folder, recursive=True)

    def _path(self, line: str, zip_code: str) -> str:
        return f"{self.folder}/{hashlib.sha256(json.dumps([line, zip_code]).encode()).hexdigest()}.json"

    def read(self, line: str, zip_code: str) -> list[dict] | None:
        path = self._path(line, zip_code)
        if self.files.get_file_info(path).type != fs.FileType.File:
            return None
        with self.files.open_input_stream(path) as file:
            return json.loads(file.read())

    def write(self, line: str, zip_code: str, candidates: list[dict]) -> None:
        """Complete or not at all: the file gets its name once it is written."""
        path = self._path(line, zip_code)
        part = f"{path}.{uuid.uuid4().hex}"
        with self.files.open_output_stream(part) as file:
            file.write(json.dumps(candidates).encode())
        self.files.move(part, path)


def called_service(connect: Callable[[], Client], log: str, calls_at_once: int = 8) -> Service:
    """A service that calls a client once per address, from executors.

    ``connect`` is run once per task and returns its client, so connections needn't travel
    between machines. At most ``calls_at_once`` tasks call at the same time. Each answer is
    written to the folder ``log`` as soon as it arrives, and an address found there isn't
    asked for again: neither a lost executor nor a stopped job pays twice. A client that raises
    gives an ``error`` answer, which is not logged.
    """

    def call(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client, answers = connect(), AnswerLog(log)
        for batch in batches:
            rows = []
            for address in batch.to_pylist():
                line, zip_code = address["street_line"], address["zip_code"]
                found = answers.read(line, zip_code)
                if found is None:
                    try:
                        now = datetime.datetime.now(datetime.timezone.utc).isoformat()
                        found = [{c: one.get(c) for c in FIELDS} | {"at": now} for one in client(line, zip_code)]
                    except Exception:  # whatever a client raises, the address has no answer yet
                        rows.append(address | {"status": "error"})
                        continue
                    answers.write(line, zip_code, found)
                for index, one in enumerate(found):
                    when = datetime.datetime.fromisoformat(one.pop("at"))
                    rows.append(address | one | {"candidate_index": index, "status": "ok", "responded_at": when})
            yield pa.RecordBatch.from_pylist(rows, ANSWERS)

    def answer(addresses: DataFrame) -> DataFrame:
        return addresses.select("street_line", "zip_code").distinct().repartition(calls_at_once).mapInArrow(call, LOOKUP_SCHEMA)

    return answer
