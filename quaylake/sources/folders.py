"""Which folders make up a table: numbered lists in shared storage.

A list is one small file that appears whole or not at all, so the step from one
state of a table to the next is a single rename.
"""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


class FolderLists:
    """The lists of all tables under ``root``, and the few file operations they need."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self.root = root
        self._files = self._path(root).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
        self._read: dict[str, tuple[int, dict[str, str]]] = {}

    def _path(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(name)

    def inside(self, folder: str) -> dict[str, int]:
        """Names in a folder with their sizes; empty for a folder that does not exist."""
        path = self._path(folder)
        if not self._files.exists(path):
            return {}
        return {s.getPath().getName(): s.getLen() for s in self._files.listStatus(path)}

    def newest(self, table: str) -> tuple[int, dict[str, str]]:
        """Number and content of a table's last list: its partitions' names and folders.

        The number is 0 for a table that was never written.  Lists are numbered without
        gaps, so only the first call looks through them all; later ones look for the next.
        """
        known = number = self._read.get(table, (0,))[0]
        if not known:
            number = max((int(n.removesuffix(".json")) for n in self.inside(f"{self.root}/{table}") if n.endswith(".json")), default=0)
        while number and self._files.exists(self._path(f"{self.root}/{table}/{number + 1:08d}.json")):
            number += 1
        if number != known:
            stream = self._files.open(self._path(f"{self.root}/{table}/{number:08d}.json"))
            try:
                self._read[table] = number, json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
            finally:
                stream.close()
        return self._read[table] if number else (0, {})

    def add(self, table: str, number: int, folders: dict[str, str]) -> None:
        """Make ``folders`` the table, unless another writer took the same number."""
        target = self._path(f"{self.root}/{table}/{number:08d}.json")
        draft = self._path(f"{self.root}/{table}/{number:08d}.draft")
        out = self._files.create(draft, True)
        out.write(json.dumps(folders).encode())
        out.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"another writer changed {table} at the same time")

    def delete(self, folder: str) -> None:
        self._files.delete(self._path(folder), True)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file, or of all files in a folder."""
    path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).getContentSummary(path).getLength()


def move_file(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within a store, replacing one at its new place; no harm if it has moved already."""
    source, target = (spark._jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    files = source.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    if files.exists(source):
        files.mkdirs(target.getParent())
        files.delete(target, False)
        files.rename(source, target)


def remove_folders(spark: SparkSession, folders: list[str]) -> None:
    """Remove folders that the calling job wrote itself and needs no more."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
