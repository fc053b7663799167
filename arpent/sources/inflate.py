"""Decompress gzip files inside tasks and split their text into blocks of complete CSV records.

Gzip is not splittable, so this is the only step in which a single task processes a whole file. It
does minimal work and holds one text block in memory at a time. Spark then distributes the blocks
across the cluster to be split into fields. Each file is read twice: first in full, to compute its
digest and detect corruption, and then for its text.
"""

import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from arpent.operators.shipping import shipped
from arpent.sources.files import open_file

BLOCK_CHARS = 1 << 20
_HEADER_CHARS = 1 << 10

# These patterns behave the same in Python and Spark. A quote is special only at a field's start.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n])"{QUOTED_TEXT_PATTERN}"?+|"|\r(?!\n))*+'

_COMPLETE_RECORDS_PATTERN = re.compile(rf"(?:{RECORD_PATTERN}\r?\n)*+")
_FIRST_RECORD_PATTERN = re.compile(rf"({RECORD_PATTERN})(?:\r?\n)?")

_BLOCK_SCHEMA = pa.schema(
    {
        "raw_size_bytes": pa.int64(),
        "raw_sha256": pa.string(),
        "defect": pa.string(),
        "header": pa.string(),
        "block": pa.int32(),
        "text": pa.string(),
    }
)

FileOpener = Callable[[], BinaryIO]


def read_text_blocks(files: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Replace each file's ``content`` with its ``header`` line and numbered blocks of ``text``.

    Every file yields at least one row, with its size and SHA-256. A file that is empty, or corrupt
    at any point, yields a single row with no text and ``defect`` set to ``empty`` or
    ``unreadable``. If ``content`` is null, the file is streamed from its ``url``.
    """
    return _map_files(files, lambda opener: read_file(opener, block_chars))


def read_file_headers(files: DataFrame) -> DataFrame:
    """Return one row per file, replacing ``content`` with its ``defect`` or ``header`` line."""
    first_blocks = _map_files(
        files, lambda opener: [next(read_file(opener, _HEADER_CHARS))]
    )
    return first_blocks.drop("block", "text")


def _map_files(
    files: DataFrame, read_blocks: Callable[[FileOpener], Iterable[dict]]
) -> DataFrame:
    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns("content")
            column_names = metadata.schema.names + _BLOCK_SCHEMA.names
            for row_index, (url, content) in enumerate(
                zip(batch["url"], batch["content"])
            ):
                for block in read_blocks(
                    partial(open_file, url.as_py(), content.as_py())
                ):
                    block_batch = pa.RecordBatch.from_pylist([block], _BLOCK_SCHEMA)
                    yield pa.record_batch(
                        metadata.slice(row_index, 1).columns + block_batch.columns,
                        column_names,
                    )

    schema = f"{files.drop('content').schema.toDDL()}, {from_arrow_schema(_BLOCK_SCHEMA).toDDL()}"
    return files.mapInArrow(shipped(decompress_batches, open_file), schema)


def read_file(opener: FileOpener, block_chars: int) -> Iterator[dict]:
    """Yield the rows of :func:`read_text_blocks` for a single file."""
    metadata = _inspect_file(opener)
    if metadata["defect"]:
        yield metadata | {"block": 0}
        return
    blocks = _iter_blocks(opener, block_chars)
    first_block = next(blocks, "")
    header_match = _FIRST_RECORD_PATTERN.match(first_block)
    yield metadata | {
        "header": header_match[1],
        "block": 0,
        "text": first_block[header_match.end() :],
    }
    for block_index, text in enumerate(blocks, start=1):
        yield metadata | {"header": header_match[1], "block": block_index, "text": text}


class _HashingReader:
    """A file wrapper that tracks the size and SHA-256 digest of the bytes read."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self.size = 0
        self.digest = hashlib.sha256()

    def read(self, size: int) -> bytes:
        data = self._file.read(size)
        self.size += len(data)
        self.digest.update(data)
        return data


def _inspect_file(opener: FileOpener) -> dict:
    with opener() as file:
        reader = _HashingReader(file)
        try:
            with gzip.open(reader) as stream:
                defect = None if stream.seek(0, io.SEEK_END) else "empty"
        except (EOFError, gzip.BadGzipFile, zlib.error):
            defect = "unreadable"
        while reader.read(BLOCK_CHARS):
            pass
    digest = reader.digest.hexdigest()
    return {"raw_size_bytes": reader.size, "raw_sha256": digest, "defect": defect}


def _iter_blocks(opener: FileOpener, block_chars: int) -> Iterator[str]:
    with opener() as file, io.TextIOWrapper(
        gzip.open(file), "utf-8-sig", "replace", ""
    ) as stream:
        buffer = ""
        # Read at least as much as is buffered, so a very long record still takes linear time.
        while chunk := stream.read(max(block_chars, len(buffer))):
            buffer += chunk
            if end := _COMPLETE_RECORDS_PATTERN.match(buffer).end():
                yield buffer[:end]
                buffer = buffer[end:]
    if buffer:
        yield buffer
