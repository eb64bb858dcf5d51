"""Tables that are replaced together, at one stroke.

A root holds folders of table data, none of which is ever written twice, and numbered manifests. The
newest manifest names the folders of every table, so writing one small file switches all readers to
new tables. A job that stops before that leaves the old tables whole, and its own folders unread::

    <root>/manifests/000000000007.json   {"dim_city": ["versions/<name>/dim_city.parquet"], ...}
    <root>/versions/<name>/<table>.parquet

A table may consist of several folders, so a job can replace a part of it and keep the rest.
Old folders stay, as readers may still be using them. ``unused_folders`` lists those that no recent
manifest names, for an operator to remove.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from martforge.sources.parquet import read_table

MANIFESTS, VERSIONS = "manifests", "versions"


class StaleVersion(RuntimeError):
    """Another job replaced the tables that this one started from."""


def new_version(root: str) -> str:
    """A folder name under ``root`` that no other job uses."""
    return f"{root.rstrip('/')}/{VERSIONS}/{time.strftime('%Y%m%d-%H%M%S')}-{uuid.uuid4().hex[:8]}"


def _path(spark: SparkSession, path: str):
    """A Hadoop path and its file system."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())


def _names(spark: SparkSession, folder: str) -> list[str]:
    path, fs = _path(spark, folder)
    return sorted(status.getPath().getName() for status in fs.listStatus(path)) if fs.exists(path) else []


def manifest_numbers(spark: SparkSession, root: str) -> list[int]:
    """Numbers of all manifests, the newest last."""
    names = _names(spark, f"{root.rstrip('/')}/{MANIFESTS}")
    return [int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit()]


def table_folders(spark: SparkSession, root: str, number: int | None = None) -> dict[str, list[str]]:
    """Folders of each table, relative to ``root``, by the newest manifest or by ``number``; {} if there is none."""
    if number is None:
        numbers = manifest_numbers(spark, root)
        if not numbers:
            return {}
        number = numbers[-1]
    path, fs = _path(spark, f"{root.rstrip('/')}/{MANIFESTS}/{number:012d}.json")
    stream = fs.open(path)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def publish(
    spark: SparkSession, root: str, tables: Mapping[str, str | Iterable[str]], after: int | None = None
) -> int:
    """Switch readers to new folders for ``tables``; tables not named keep theirs. Returns the manifest's number.

    Folders are paths under ``root``. ``after`` is the number of the manifest that the job started
    from (0 for none): if another job has published since, ``StaleVersion`` is raised and nothing changes.
    """
    root = root.rstrip("/")
    numbers = manifest_numbers(spark, root)
    newest = numbers[-1] if numbers else 0
    if after is not None and after != newest:
        raise StaleVersion(f"{root} is at version {newest}, not {after}")
    folders = table_folders(spark, root, newest) if newest else {}
    for name, paths in tables.items():
        paths = [paths] if isinstance(paths, str) else paths
        folders[name] = [p.removeprefix(f"{root}/") for p in paths]
    draft, fs = _path(spark, f"{root}/{MANIFESTS}/_{uuid.uuid4().hex}")
    final, _ = _path(spark, f"{root}/{MANIFESTS}/{newest + 1:012d}.json")
    stream = fs.create(draft, False)
    stream.write(bytearray(json.dumps(folders, indent=1).encode()))
    stream.close()
    if fs.exists(final) or not fs.rename(draft, final):
        raise StaleVersion(f"another job published version {newest + 1} of {root}")
    return newest + 1


def open_table(spark: SparkSession, root: str, name: str, number: int | None = None) -> DataFrame:
    """The table as the newest manifest (or manifest ``number``) names it."""
    folders = table_folders(spark, root, number)
    if name not in folders:
        raise KeyError(f"{root} holds no table {name}")
    return read_table(spark, *[f"{root.rstrip('/')}/{folder}" for folder in folders[name]])


def sub_folders(spark: SparkSession, folder: str) -> list[str]:
    """The folders of a partitioned table, one per value."""
    return [f"{folder}/{name}" for name in _names(spark, folder) if "=" in name]


def version_folders(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """All version folders under ``root``, used or not, with the names of what they hold."""
    parent = f"{root.rstrip('/')}/{VERSIONS}"
    return {f"{parent}/{name}": _names(spark, f"{parent}/{name}") for name in _names(spark, parent)}


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the calling job has made itself and that nothing refers to."""
    path, fs = _path(spark, folder)
    fs.delete(path, True)


def unused_folders(spark: SparkSession, root: str, keep: int = 2) -> list[str]:
    """Version folders that none of the last ``keep`` manifests names, stopped jobs' folders included.

    A job that is running has such a folder too, so leave those that are younger than a refresh takes.
    """
    used = {
        folder.split("/")[1]
        for number in manifest_numbers(spark, root)[-keep:]
        for folders in table_folders(spark, root, number).values()
        for folder in folders
    }
    return [f"{VERSIONS}/{name}" for name in _names(spark, f"{root.rstrip('/')}/{VERSIONS}") if name not in used]
