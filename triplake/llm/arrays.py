"""Sorted arrays as a model format: packed for the shuffle, stored as files, mapped into memory."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyarrow import fs


def grouped(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the sum of each value per key."""
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values)


def dealt(shard: np.ndarray, *columns: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
    """The rows of some arrays by shard."""
    # Numbers of 16 bits are sorted in linear time.
    order = np.argsort(shard.astype(np.uint16) if len(shard) and shard.max() < 1 << 16 else shard, kind="stable")
    shard, columns = shard[order], [c[order] for c in columns]
    cuts = np.r_[0, np.flatnonzero(shard[1:] != shard[:-1]) + 1, len(shard)]
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b > a:
            yield int(shard[a]), [c[a:b] for c in columns]


def unpacked(column: pd.Series, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column), kind)


@dataclass
class ArrayStore:
    """Sorted arrays in a folder that all workers reach, one file per array."""

    folder: str
    opened: dict[str, np.ndarray] = field(default_factory=dict)

    def _place(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.folder) if "://" in self.folder else (fs.LocalFileSystem(), self.folder.removeprefix("file:"))

    def write(self, *arrays: np.ndarray) -> str:
        """Write arrays under a new name, so that a repeated task disturbs no other."""
        store, root = self._place()
        store.create_dir(root, recursive=True)
        name = uuid.uuid4().hex
        for k, array in enumerate(arrays):
            with store.open_output_stream(f"{root}/{name}.{k}", compression=None) as out:
                out.write(memoryview(np.ascontiguousarray(array)).cast("B") if len(array) else b"")
        return name

    def read(self, name: str, kinds: str) -> list[np.ndarray]:
        """Map the arrays of ``name`` into memory; ``kinds`` has the type code of each."""
        if name not in self.opened:
            self.opened[name] = [self._map(f"{name}.{k}", np.dtype(kind)) for k, kind in enumerate(kinds)]
        return self.opened[name]

    def _map(self, file: str, kind: np.dtype) -> np.ndarray:
        store, root = self._place()
        if store.get_file_info(f"{root}/{file}").size == 0:
            return np.array([], kind)
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(f"{root}/{file}", kind, "r")
        # The copy has no name and goes with the worker.
        with store.open_input_stream(f"{root}/{file}") as source, tempfile.TemporaryFile() as local:
            while block := source.read(1 << 22):
                local.write(block)
            local.flush()
            return np.memmap(local, kind, "r")


def found(keys: np.ndarray, asked: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """The values of sorted ``keys`` at each key that is asked for, 0 where there is none."""
    if not len(keys):
        return [np.zeros(len(asked), v.dtype) for v in values]
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    hit = keys[at] == asked
    return [np.where(hit, v[at], 0) for v in values]
