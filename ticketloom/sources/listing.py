"""Distributed file listing on the executors. Unlike a Spark scan, it includes empty files."""

import posixpath
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ticketloom.errors import UnlistableFolderError
from ticketloom.functions.arrays import iter_block_slices
from ticketloom.runtime import create_local_dataframe, materialize, compute_task_count
from ticketloom.sources.folders import Folder

_ENTRY_SCHEMA = (
    "path string, name string, is_folder boolean, length long, modified_micros long"
)
_ENTRIES_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 1000


def list_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Return each file's ``path``, ``name``, ``length`` and ``modified_at``.

    Directories at each depth are listed in parallel, and only their count reaches the driver.
    Names that start with a dot or an underscore are skipped, matching Spark's readers.
    """
    uri = Folder(spark, folder).uri
    try:
        filesystem, root = fs.FileSystem.from_uri(uri)
    except (pa.ArrowException, OSError, ImportError, ValueError) as error:
        raise UnlistableFolderError(f"PyArrow has no file system for {uri}") from error

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            children = filesystem.get_file_info(fs.FileSelector(path))
            visible = [
                child
                for child in children
                if not child.base_name.startswith((".", "_"))
            ]
            for batch_slice in iter_block_slices(len(visible), _ENTRIES_PER_BATCH):
                yield _to_entry_batch(visible[batch_slice])

    folders = create_local_dataframe(spark, [(root,)], "path string")
    n_folders = 1
    files_by_depth = []
    while n_folders > 0:
        n_tasks = compute_task_count(spark, n_folders, 1, _FOLDERS_PER_TASK)
        entries = materialize(
            folders.repartition(n_tasks, "path").mapInArrow(list_folders, _ENTRY_SCHEMA)
        )
        files_by_depth.append(entries.filter("NOT is_folder"))
        folders = entries.filter("is_folder").select("path")
        n_folders = folders.count() if recursive else 0
    return reduce(DataFrame.union, files_by_depth).selectExpr(
        "path", "name", "length", "timestamp_micros(modified_micros) AS modified_at"
    )


def _to_entry_batch(children: list[fs.FileInfo]) -> pa.RecordBatch:
    modified_micros = [child.mtime_ns and child.mtime_ns // 1000 for child in children]
    return pa.record_batch(
        {
            "path": [posixpath.normpath(child.path) for child in children],
            "name": [child.base_name for child in children],
            "is_folder": [child.type == fs.FileType.Directory for child in children],
            "length": pa.array([child.size for child in children], pa.int64()),
            "modified_micros": pa.array(modified_micros, pa.int64()),
        }
    )
