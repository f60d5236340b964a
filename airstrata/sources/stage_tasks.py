"""Stage file I/O that runs inside Spark tasks, one Arrow batch at a time.

This module is pickled by value for the executors, so it must not import from the package.
"""

import gzip
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import chain, islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs

Batches = Iterable[pa.RecordBatch]

NAME_SPLIT_MARKER = "@/@"
TEMP_FILE_PREFIX = ".airstrata-unfinished-"

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "size_bytes": pa.int64(),
        "modified_millis": pa.int64(),
    }
)
_SAFE_FOLDERS_PATTERN = re.compile(r"(?:[A-Za-z0-9][A-Za-z0-9_ -]{0,199}/)*")
_MAX_NAME_LENGTH = 200
_BATCH_BYTES = 32 * 2**20
_ENTRIES_PER_BATCH = 10_000
# Files are small, so sequential reads would be dominated by remote storage latency.
_MAX_CONCURRENT_READS = 8


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow file system and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")


def list_folders(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """List the direct children of each ``path``, excluding temporary files from ``write_files``."""
    filesystem, root = resolve_filesystem(uri)
    for folder in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        selector = fs.FileSelector(posixpath.join(root, folder), allow_not_found=True)
        entries = (
            {
                "path": posixpath.join(folder, info.base_name),
                "is_folder": not info.is_file,
                "size_bytes": info.size,
                # Must match the millisecond precision of Spark's file stream source.
                "modified_millis": (info.mtime_ns or 0) // 10**6,
            }
            for info in filesystem.get_file_info(selector)
            if not info.base_name.startswith(TEMP_FILE_PREFIX)
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)


def read_files(
    uri: str, batches: Batches, missing_ok: bool = False
) -> Iterator[pa.RecordBatch]:
    """Read each ``path`` into a binary ``content`` column, yielding batches of bounded size.

    With ``missing_ok``, a missing file produces null instead of raising an error.
    """
    filesystem, root = resolve_filesystem(uri)

    def read_file(path: str, size: int) -> bytes | None:
        if not size:
            return b""
        try:
            with filesystem.open_input_stream(
                f"{root}/{path}", compression=None
            ) as stream:
                return stream.read()
        except FileNotFoundError:
            if not missing_ok:
                raise
            return None

    with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
        map_fn = map if isinstance(filesystem, fs.LocalFileSystem) else pool.map
        for files in chain.from_iterable(map(_batch_by_size, batches)):
            paths, sizes = files["path"].to_pylist(), files["size_bytes"].to_pylist()
            contents = list(map_fn(read_file, paths, sizes))
            yield files.append_column("content", pa.array(contents, pa.binary()))


def _batch_by_size(files: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    start = batch_bytes = 0
    for end, size in enumerate(files["size_bytes"].to_pylist(), start=1):
        batch_bytes += size
        if batch_bytes >= _BATCH_BYTES or end == files.num_rows:
            yield files.slice(start, end - start)
            start, batch_bytes = end, 0


def build_timestamped_path(file_name: str, upload_time: datetime) -> str:
    """Build ``<folders>/@<upload time>@<name>``, percent-encoding unsafe characters.

    Names too long for the file system are split across subfolders with ``NAME_SPLIT_MARKER``.
    """
    folder_prefix = _SAFE_FOLDERS_PATTERN.match(file_name).group()
    timestamp_str = upload_time.isoformat(timespec="microseconds").replace(":", "")
    encoded_name = quote(file_name.removeprefix(folder_prefix), safe=" ()")
    segments = (
        encoded_name[start : start + _MAX_NAME_LENGTH]
        for start in range(0, len(encoded_name), _MAX_NAME_LENGTH)
    )
    return f"{folder_prefix}@{timestamp_str}@{NAME_SPLIT_MARKER.join(segments)}"


def write_files(uri: str, batches: Batches) -> Iterator[pa.RecordBatch]:
    """Write each file atomically and yield the file count for each batch."""
    filesystem, root = resolve_filesystem(uri)
    created_folders = set()
    for batch in batches:
        for file in batch.to_pylist():
            path = f"{root}/{build_timestamped_path(file['file_name'], file['last_modified'])}"
            folder = posixpath.dirname(path)
            if folder not in created_folders:
                filesystem.create_dir(folder)
                created_folders.add(folder)
            temp_path = f"{folder}/{TEMP_FILE_PREFIX}{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                stream.write(file["content"])
            filesystem.move(temp_path, path)
        yield pa.record_batch({"files": pa.array([batch.num_rows], pa.int64())})


def gunzip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Decompress gzip values into batches of bounded size. Null or corrupt input yields null."""

    def try_decompress(content: bytes | None) -> bytes | None:
        try:
            return None if content is None else gzip.decompress(content)
        except (gzip.BadGzipFile, EOFError, zlib.error):
            return None

    for batch in batches:
        buffer, buffered_bytes = [], 0
        for row_number, content in enumerate(batch, start=1):
            buffer.append(try_decompress(content.as_py()))
            buffered_bytes += len(buffer[-1] or b"")
            if buffered_bytes >= _BATCH_BYTES or row_number == len(batch):
                yield pa.array(buffer, pa.binary())
                buffer, buffered_bytes = [], 0
