"""Sorted arrays of hashes in the shared folder, memory-mapped by the workers.

A table that every task looks things up in, yet grows with the corpus, is neither
broadcast nor collected: Spark writes it as files of sorted 64-bit keys and their
values, and workers map those files, so that only the pages they touch are read
and the operating system can take them back at any time.
"""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame

from loglens.llm.storage import stored
from loglens.sources.workspace import run_dir

FILE_TYPE = "file string, first long, last long"


def file_system(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder that Spark names, and the path on it."""
    if uri.startswith("file:"):
        uri = "/" + uri.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(uri)


def write_files(folder: str, arrays: dict[str, np.ndarray]) -> str:
    """Write each array to a file of its own; their common name is new for every attempt, so a task that runs twice harms nothing."""
    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    name = f"{path}/{uuid.uuid4().hex}"
    for c, array in arrays.items():
        with fs.open_output_stream(f"{name}.{c}") as out:
            out.write(np.ascontiguousarray(array))
    return name


def write_arrays(folder: str, rows: pd.DataFrame) -> pd.DataFrame:
    """Write rows sorted by ``key``; describe the files as ``FILE_TYPE``.

    Few rows have values of their own.  So one file holds the keys, one for each other
    column the different values, and ``at`` which of those a key has, in as few bytes as
    number them.
    """
    if not len(rows):
        return pd.DataFrame({"file": [], "first": [], "last": []})
    values = rows.drop(columns="key")
    at = np.zeros(len(rows), np.int64)
    for c in values:
        codes, different = pd.factorize(values[c])
        at = pd.factorize(at * len(different) + codes)[0]
    new = np.flatnonzero(np.diff(np.maximum.accumulate(at), prepend=-1))
    arrays = {"key": rows["key"], "at": at.astype(np.min_scalar_type(len(new)))} | {c: values[c].iloc[new] for c in values}
    return pd.DataFrame({"file": [write_files(folder, arrays)], "first": rows["key"].iloc[:1].to_numpy(), "last": rows["key"].iloc[-1:].to_numpy()})


def map_file(folder: str, name: str, dtype: str) -> np.ndarray:
    """A file of ``write_files`` as an array that reads only what is touched, where the folder is mounted."""
    fs, _ = file_system(folder)
    if isinstance(fs, pafs.LocalFileSystem):
        return np.memmap(name, dtype, "r")
    with tempfile.TemporaryFile() as local:  # has no name, so nothing is left behind
        with fs.open_input_stream(name) as remote:
            shutil.copyfileobj(remote, local)
        return np.memmap(local, dtype, "r")


_mapped = lru_cache(maxsize=4096)(map_file)


@dataclass(frozen=True)
class HashArrays:
    """The files of one table, in key order, and the types of its columns."""

    folder: str
    files: tuple[tuple[str, int, int], ...]
    types: dict[str, str]

    def find(self, keys: np.ndarray, *columns: str) -> list[np.ndarray]:
        """Whether each key is there, then each column's value (0 where it isn't)."""
        wanted, back = np.unique(keys.astype(np.int64), return_inverse=True)
        there = np.zeros(len(wanted), bool)
        values = [np.zeros(len(wanted), self.types[c]) for c in columns]
        for name, first, last in self.files:
            a, b = np.searchsorted(wanted, first), np.searchsorted(wanted, last, "right")
            if a == b:
                continue
            stored = _mapped(self.folder, f"{name}.key", "int64")
            at = np.minimum(np.searchsorted(stored, wanted[a:b]), len(stored) - 1)
            hit = stored[at] == wanted[a:b]
            there[a:b] |= hit
            which = _mapped(self.folder, f"{name}.at", "uint8")
            which = which.view(f"uint{8 * len(which) // len(stored)}")[at[hit]]
            for value, c in zip(values, columns):
                value[a:b][hit] = _mapped(self.folder, f"{name}.{c}", self.types[c])[which]
        return [there[back], *(v[back] for v in values)]


def described(folder: str, rows: list, types: dict[str, str]) -> HashArrays:
    return HashArrays(folder, tuple(sorted(((r["file"], r["first"], r["last"]) for r in rows), key=lambda f: f[1])), types)


def hash_arrays(frame: DataFrame, types: dict[str, str], job: str) -> HashArrays:
    """Write ``frame``, whose ``key`` column holds distinct longs, as sorted arrays.

    Only the files' names and key ranges reach the driver, one row for each.
    """
    folder = run_dir(frame.sparkSession, job)
    # Finding the ranges reads the frame once more, so it is not computed for that.
    ordered = stored(frame, job).repartitionByRange("key").sortWithinPartitions("key")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield write_arrays(folder, pd.concat([pd.DataFrame(columns=["key", *types]), *batches]).astype({"key": "int64"} | types))

    return described(folder, ordered.mapInPandas(write, FILE_TYPE).collect(), types)
