"""A Spark data source for a folder of stored API responses, one file per request.

Spark's built-in file sources skip empty files, but an empty response affects whether a pull is
complete. Each file contains the raw response body. Its path encodes the other columns as name=value
pairs separated by slashes or commas, starting with pull_id:

    pull_id=7/response_id=31,page_no=2,page_size=50,http_status=200,fetched_at=20251030T101500.json

Names that start with '.' or '_' are ignored. This module depends only on PySpark and Arrow and is
pickled by value for executors.
"""

import operator
import re
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import accumulate, chain, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource

COLUMNS = pa.schema(
    {
        "response_id": pa.int64(),
        "pull_id": pa.int64(),
        "page_no": pa.int32(),
        "page_size": pa.int32(),
        "http_status": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "body": pa.string(),
    }
)

MAX_TASK_BYTES = 128 << 20
BATCH_BYTES = 8 << 20

# Opening a file takes about as long as reading this many bytes.
OPEN_COST_BYTES = 256 << 10

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.In: lambda pull_id, values: pull_id in values,
}


class StoredPages(datasource.DataSource):
    """Data source with options `path` (the folder URI) and `tasks` (target minimum parallelism)."""

    def reader(self, schema) -> "PageReader":
        return PageReader(self.options["path"], int(self.options["tasks"]))


class PageReader(datasource.DataSourceReader):
    """Reader that prunes folders with pushed-down pull_id filters and partitions files by size."""

    def __init__(self, uri: str, tasks: int):
        self.uri = uri
        self.tasks = tasks
        self.conditions: list[datasource.Filter] = []

    def pushFilters(
        self, filters: list[datasource.Filter]
    ) -> Iterator[datasource.Filter]:
        for condition in filters:
            if type(condition) in _COMPARISONS and condition.attribute == ("pull_id",):
                self.conditions.append(condition)
            else:
                yield condition

    def partitions(self) -> list[datasource.InputPartition]:
        filesystem, root = fs.FileSystem.from_uri(self.uri)

        def list_entries(folder: str, recursive: bool = True) -> list[fs.FileInfo]:
            entries = filesystem.get_file_info(
                fs.FileSelector(folder, recursive=recursive)
            )
            return [
                entry
                for entry in entries
                if not re.search("/[._]", entry.path[len(folder) :])
            ]

        pull_dirs = [
            entry.path
            for entry in list_entries(root, False)
            if self._is_wanted(entry.base_name)
        ]
        with ThreadPoolExecutor() as pool:
            files = sorted(
                (f.path, f.size)
                for f in chain(*pool.map(list_entries, pull_dirs))
                if f.is_file
            )
        bytes_per_task = (
            sum(size + OPEN_COST_BYTES for _, size in files) // self.tasks + 1
        )
        file_groups = _partition_files_by_size(
            files, min(bytes_per_task, MAX_TASK_BYTES)
        ) or [[]]
        return [datasource.InputPartition(group) for group in file_groups]

    def read(self, partition: datasource.InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(self.uri)
        for files in _partition_files_by_size(partition.value, BATCH_BYTES):
            rows = [
                parse_page_path(path[len(root) :])
                | {"body": _read_body(filesystem, path)}
                for path, _ in files
            ]
            yield pa.RecordBatch.from_pylist(rows, COLUMNS)

    def _is_wanted(self, name: str) -> bool:
        if not (match := re.fullmatch(r"pull_id=(-?\d+)", name)):
            raise ValueError(f"{name} in {self.uri} is not named pull_id=<number>")
        return all(
            _COMPARISONS[type(condition)](int(match[1]), condition.value)
            for condition in self.conditions
        )


def build_page_path(response: dict) -> str:
    """Build the storage path for a response, relative to the root folder."""
    int_fields = ",".join(
        f"{name}={response[name]}" for name in COLUMNS.names[:-2] if name != "pull_id"
    )
    timestamp = re.sub("[-:]", "", response["fetched_at"].isoformat())
    return f"pull_id={response['pull_id']}/{int_fields},fetched_at={timestamp}.json"


def parse_page_path(path: str) -> dict:
    """Parse all columns except body from a path relative to the root folder."""
    fields = dict(re.findall(r"(\w+)=([^/,]*)", path.removesuffix(".json")))
    try:
        int_fields = {name: int(fields[name]) for name in COLUMNS.names[:-2]}
        return int_fields | {"fetched_at": datetime.fromisoformat(fields["fetched_at"])}
    except (KeyError, ValueError) as error:
        raise ValueError(f"{path} does not describe a call: {error}") from None


def _partition_files_by_size(
    files: Sequence[tuple[str, int]], target_bytes: int
) -> list[list[tuple[str, int]]]:
    """Split (path, size) pairs into consecutive groups with a read cost of about target_bytes."""
    offsets = accumulate((size + OPEN_COST_BYTES for _, size in files), initial=0)
    groups = groupby(zip(files, offsets), lambda pair: pair[1] // target_bytes)
    return [[file for file, _ in group] for _, group in groups]


def _read_body(filesystem: fs.FileSystem, path: str) -> str | None:
    """Read a file as UTF-8, returning None (later treated as invalid JSON) if decoding fails."""
    with filesystem.open_input_stream(path, compression=None) as file:
        try:
            return file.read().decode()
        except UnicodeError:
            return None
