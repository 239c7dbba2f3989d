"""Tables keyed by 64-bit hashes: summed by tasks, written as sorted arrays, and
mapped into memory by the tasks that look keys up.

A table is cut into buckets by ranges of its keys.  Each bucket is one file in the
shared folder, so a table may be far larger than a task's memory.
"""

from __future__ import annotations

import tempfile
import uuid

import numpy as np
from pyarrow import fs


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket of 64-bit keys: ranges, so buckets in order hold sorted keys."""
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def pack(columns: list[np.ndarray]) -> bytes:
    """Columns byte by byte: the upper bytes of sorted or small numbers compress well."""
    return b"".join(np.ascontiguousarray(c.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns)


def unpack(data: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(columns, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view("<u8")[:, :, 0]


def summed(rows: np.ndarray, keys: int) -> np.ndarray:
    """Sum the rows (as columns of the array) with equal first ``keys`` numbers, sorted by these."""
    if not rows.shape[1]:
        return rows
    rows = rows[:, np.lexsort(rows[:keys][::-1])]
    first = np.flatnonzero(np.r_[True, (rows[:keys, 1:] != rows[:keys, :-1]).any(axis=0)])
    return np.concatenate([rows[:keys, first], np.add.reduceat(rows[keys:], first, axis=1)])


def write_table(folder: str, fields: dict[str, str], columns: list[np.ndarray]) -> str:
    """Write columns one after another to a new file; returns its address and length."""
    path = f"{folder}/{uuid.uuid4().hex}"
    files, name = fs.FileSystem.from_uri(path)
    files.create_dir(name.rpartition("/")[0])
    with files.open_output_stream(name) as out:
        for kind, column in zip(fields.values(), columns):
            out.write(np.ascontiguousarray(column.astype(kind)))
    return f"{path}:{len(columns[0])}"


def map_table(address: str, fields: dict[str, str]) -> dict[str, np.ndarray]:
    """Map a written table into memory; a file of a remote store is fetched first."""
    path, _, n = address.rpartition(":")
    files, name = fs.FileSystem.from_uri(path)
    n, at, columns = int(n), 0, {}
    if not isinstance(files, fs.LocalFileSystem):
        local = tempfile.TemporaryFile()  # has no name, so it goes with the task
        with files.open_input_stream(name) as source:
            while part := source.read(1 << 24):
                local.write(part)
        name = local
    for field, kind in fields.items():
        columns[field] = np.memmap(name, kind, "r", at, (n,)) if n else np.zeros(0, kind)
        at += n * np.dtype(kind).itemsize
    return columns


class MappedTable:
    """The files of one table, looked up as one."""

    def __init__(self, addresses: list[str], fields: dict[str, str]):
        self.fields = list(fields)[1:]
        files = [map_table(a, fields) for a in addresses]
        self.files = sorted((f for f in files if len(f["key"])), key=lambda f: int(f["key"][0]))
        self.first = np.array([f["key"][0] for f in self.files], np.uint64)

    def _places(self, distinct: np.ndarray):
        """Of sorted keys: each file with its part of them, their places in it and whether they are there."""
        cuts = np.r_[np.searchsorted(distinct, self.first), len(distinct)]
        for file, a, b in zip(self.files, cuts, cuts[1:]):
            if a < b:
                at = np.minimum(np.searchsorted(file["key"], distinct[a:b]), len(file["key"]) - 1)
                yield file, slice(a, b), at, file["key"][at] == distinct[a:b]

    def look_up(self, keys: np.ndarray) -> list[np.ndarray]:
        """The numbers of each key; 0 where it is missing."""
        distinct, back = np.unique(keys, return_inverse=True)
        found = np.zeros((len(self.fields), len(distinct)), np.uint64)
        for file, part, at, here in self._places(distinct):
            found[:, part] = [np.where(here, file[f][at], 0) for f in self.fields]
        return list(found[:, back])
