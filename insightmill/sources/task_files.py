"""Executor-side file I/O: list folders, read files whole or by line, and write files.

Spark's built-in readers skip names starting with `_` or `.`, return no row for an empty file or folder, and
fail the job on a single corrupt file, so tasks access storage directly through Arrow. Each function takes the
root `uri` and record batches with a `file_path` relative to it. Folder paths end in a slash.
"""

import gzip
import io
import posixpath
import sys
import uuid
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILE = "file"
FOLDER = "folder"
UNLISTED = "unlisted"
# Each task also lists up to this many of the subfolders it discovers, so a small tree needs only one pass.
FURTHER_FOLDERS = 32
BLOCK_BYTES = 2**20

ENTRY_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "kind": pa.string(),
        "size": pa.int64(),
        "error": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
_GZIP_SIGNATURE = b"\x1f\x8b"
_UNCOMPRESSED_EXTENSIONS = (".json", ".jsonl", ".ndjson", ".txt")

Batches = Iterator[pa.RecordBatch]


def list_folders(uri: str, batches: Batches) -> Batches:
    """List folders as `ENTRY_SCHEMA` batches. Failures are reported in `error`, but an unreadable root raises."""
    fs, base_path = FileSystem.from_uri(uri)
    pending_folders = deque(
        path for batch in batches for path in batch["file_path"].to_pylist()
    )

    def iter_entries() -> Iterator[tuple]:
        for _ in range(len(pending_folders) + FURTHER_FOLDERS):
            if pending_folders:
                yield from list_folder(pending_folders.popleft())
        yield from ((folder, UNLISTED, 0, None) for folder in pending_folders)

    def list_folder(folder: str) -> Iterator[tuple]:
        try:
            file_infos = {
                info.base_name: info
                for info in fs.get_file_info(FileSelector(f"{base_path}/{folder}"))
            }
        except (OSError, UnicodeError) as error:
            if not folder:
                raise
            yield folder, FOLDER, 0, _format_error(error)
            return
        if folder:
            yield folder, FOLDER, 0, None
        # Skip the checksum files that Hadoop writes next to each local file and hides from its own listings.
        for name in sorted(file_infos.keys() - {f".{name}.crc" for name in file_infos}):
            if file_infos[name].type == FileType.Directory:
                pending_folders.append(f"{folder}{name}/")
            else:
                yield folder + name, FILE, file_infos[name].size or 0, None

    for rows in batched(iter_entries(), _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*rows, strict=True)), ENTRY_SCHEMA)


def read_files(uri: str, batches: Batches) -> Batches:
    """Append a `file_bytes` column with the contents of each file."""
    fs, base_path = FileSystem.from_uri(uri)

    def read_file(path: str) -> bytes:
        with fs.open_input_stream(f"{base_path}/{path}", compression=None) as stream:
            return stream.read()

    for batch in batches:
        for contents, indices in _batch_by_size(
            (read_file(p), i) for i, p in enumerate(batch["file_path"].to_pylist())
        ):
            yield batch.take(list(indices)).append_column(
                "file_bytes", pa.array(contents, pa.binary())
            )


def read_lines(uri: str, batches: Batches) -> Batches:
    """Expand each file's row into one row per block of `lines`, with its `first_line`, plus one for any `error`."""
    fs, base_path = FileSystem.from_uri(uri)
    for batch in batches:
        indexed_paths = enumerate(batch["file_path"].to_pylist())
        blocks = (
            (*block, i)
            for i, path in indexed_paths
            for block in _blocks(fs, f"{base_path}/{path}")
        )
        for contents, first_lines, errors, indices in _batch_by_size(blocks):
            arrays = (
                pc.split_pattern(pa.array(contents, pa.binary()), "\n"),
                first_lines,
                pa.array(errors, pa.string()),
            )
            column_names = [*batch.column_names, "lines", "first_line", "error"]
            yield pa.record_batch(
                [*batch.take(list(indices)).columns, *arrays], column_names
            )


def write_files(
    uri: str, staging_uri: str, compression: str | None, batches: Batches
) -> Batches:
    """Stage each path's consecutive `content` rows, then move the file, so a failed task leaves no partial output."""
    (fs, base_path), (_, staging_dir) = FileSystem.from_uri(uri), FileSystem.from_uri(
        staging_uri
    )
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for path, file_rows in groupby(rows, key=lambda row: row[0]):
        fs.create_dir(posixpath.dirname(f"{base_path}/{path}"))
        if not path.endswith("/"):
            staging_path = f"{staging_dir}/{uuid.uuid4().hex}"
            with fs.open_output_stream(
                staging_path, compression, buffer_size=2**16
            ) as stream:
                for _, content in file_rows:
                    stream.write(content)
            fs.move(staging_path, f"{base_path}/{path}")
    yield from ()


def _blocks(
    fs: FileSystem, path: str
) -> Iterator[tuple[bytes | None, int, str | None]]:
    """Yield `(block, first line number, error)` until EOF or an error. Blocks are whole lines minus the final LF."""
    line_no = 1
    try:
        with io.BufferedReader(fs.open_input_stream(path, compression=None)) as stream:
            is_gzip = stream.peek(2).startswith(_GZIP_SIGNATURE)
            if not is_gzip and not path.endswith(_UNCOMPRESSED_EXTENSIONS):
                raise gzip.BadGzipFile("the file does not begin as gzip files do")
            reader = gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream
            while block := reader.read(BLOCK_BYTES) + reader.readline():
                yield block.removesuffix(b"\n"), line_no, None
                line_no += block.count(b"\n")
    except (OSError, EOFError, zlib.error) as error:
        yield None, line_no, _format_error(error)


def _batch_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Group rows into columnar batches of about `BLOCK_BYTES`, measured by the content in each row's first field."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += len(row[0] or b"")
        if batch_bytes >= BLOCK_BYTES:
            yield list(zip(*batch, strict=True))
            batch, batch_bytes = [], 0
    if batch:
        yield list(zip(*batch, strict=True))


def _format_error(error: Exception) -> str:
    return f"{type(error).__name__}: {error}"
