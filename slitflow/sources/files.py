"""Stored files: list them by pattern without opening any, and read parts of those that are wanted.

Folders are listed inside Spark tasks through PyArrow's filesystems (local,
HDFS, S3 and others, picked from the root's scheme), one level of the pattern
after the other, so a campaign of many nights is listed in parallel. Every
file counts, also empty ones and those whose name starts with '_' or '.',
which Spark's own file sources leave out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDERS_PER_TASK = 16
FILES_PER_TASK = 256
LISTED = "path string, length long, modification_time timestamp"


def open_filesystem(root: str):
    """The filesystem of ``root`` and the root's path there."""
    from pyarrow import fs

    if root.startswith("file:"):
        root = re.sub("^file:/*", "/", root)
    if root.startswith("/"):
        return fs.LocalFileSystem(), root.rstrip("/")
    filesystem, path = fs.FileSystem.from_uri(root)
    return filesystem, path.rstrip("/")


def name_pattern(glob: str) -> str:
    """Regular expression for one step of a path pattern.

    '*' stands for any characters, '?' for one, '[ab]' for one of those listed and
    '{ab,cd}' for either text. All else matches itself, also brackets without an end.
    """
    out = ""
    while glob:
        listed, either = re.match(r"\[([^\]]+)\]", glob), re.match(r"\{([^}]*)\}", glob)
        if listed:
            out += "[" + re.sub(r"([\\^\[&~|-])", r"\\\1", listed[1]) + "]"
        elif either:
            out += "(?:" + "|".join(map(re.escape, either[1].split(","))) + ")"
        else:
            out += {"*": ".*", "?": "."}.get(glob[0], re.escape(glob[0]))
        glob = glob[(listed or either).end() if listed or either else 1:]
    return out


def _children(parents: DataFrame, root: str, pattern: str | None, files: bool) -> DataFrame:
    """The files or folders below each folder of ``parents`` whose names match; at any depth without a pattern."""
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, top = open_filesystem(root)
        wanted = re.compile(pattern or ".*", re.DOTALL)
        kind = fs.FileType.File if files else fs.FileType.Directory
        for batch in batches:
            for parent in batch.column("path").to_pylist():
                chosen = fs.FileSelector(f"{top}/{parent}".rstrip("/") or "/", allow_not_found=True, recursive=pattern is None)
                found = [i for i in filesystem.get_file_info(chosen)
                         if i.type == kind and wanted.fullmatch(i.base_name)]
                yield pa.RecordBatch.from_pydict({
                    "path": pa.array([i.path[len(top):].lstrip("/") for i in found], pa.string()),
                    "length": pa.array([i.size or 0 for i in found], pa.int64()),
                    "modification_time": pa.array([i.mtime for i in found], pa.timestamp("us", "UTC"))})

    return parents.select("path").mapInArrow(look, LISTED)


def list_files(spark: SparkSession, root: str, pattern: str | None = "*/*.fits") -> DataFrame:
    """Files below ``root`` whose relative path matches ``pattern``; all files at any depth without one.

    Returns path (relative to the root, as stored), length and modification_time. No
    contents are read. A pattern or a root that matches nothing gives no rows.
    """
    from slitflow.operators.frames import ship_code

    ship_code()
    *folders, name = [None] if pattern is None else [name_pattern(step) for step in pattern.split("/")]
    level = spark.createDataFrame([("",)], "path string").coalesce(1)
    if pattern is None:  # the top level's folders are walked in parallel
        below = _children(level, root, ".*", files=False)
        return _children(level, root, ".*", files=True).unionByName(_children(_dealt(below), root, None, files=True))
    for folder in folders:
        level = _dealt(_children(level, root, folder, files=False))
    return _children(level, root, name, files=True)


def _dealt(folders: DataFrame) -> DataFrame:
    """Deal folders out to tasks; a level is listed once for that, and again if an executor is lost."""
    return folders.repartition(max(1, -(-folders.count() // FOLDERS_PER_TASK)))


def as_deliveries(files: DataFrame, root: str) -> DataFrame:
    """Listed files in the layout of the delivery log, without contents; they are opened by path later."""
    return files.select(F.concat(F.lit(root.rstrip("/") + "/"), "path").alias("path"), "modification_time", "length")


class StoredFile:
    """A file whose bytes are read in the ranges asked for.

    The first bytes, which hold the header, are read at once.
    """

    HEAD = 4 * 2880

    def __init__(self, filesystem, path: str):
        self._file = filesystem.open_input_file(path)
        self._size = self._file.size()
        self._head = self._file.read_at(min(self.HEAD, self._size), 0)

    def __len__(self) -> int:
        return self._size

    def span(self, start: int, stop: int) -> bytes:
        stop = min(stop, self._size)
        if stop <= len(self._head):
            return self._head[start:stop]
        return self._file.read_at(stop - start, start)

    def close(self) -> None:
        self._file.close()
