"""Test helpers: split a table into ordered files, compare DataFrames as multisets."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from tests.compare import _key, _norm


def split_table(src_root: str, dest_root: str, name: str, parts: int, order_by: str | None, start: int = 0,
                stop: int | None = None, seed: int = 7) -> None:
    """Write parts [start, stop) of ``name`` as files of a folder table, oldest first.

    With ``order_by`` the rows are sorted by that column before splitting,
    otherwise shuffled with ``seed``.  File times increase with the part
    number, which is the order a file stream picks them up in.
    """
    table = pq.read_table(f"{src_root}/{name}.parquet")
    if order_by:
        table = table.sort_by([(order_by, "ascending")])
    else:
        import numpy as np

        idx = np.random.default_rng(seed).permutation(table.num_rows)
        table = table.take(idx)
    folder = f"{dest_root}/{name}.parquet"
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(start, parts if stop is None else stop):
        path = f"{folder}/part-{i:04d}.parquet"
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def copy_table(src_root: str, dest_root: str, name: str) -> None:
    os.makedirs(dest_root, exist_ok=True)
    shutil.copyfile(f"{src_root}/{name}.parquet", f"{dest_root}/{name}.parquet")


def rows(df) -> list[tuple]:
    return sorted([tuple(_norm(v) for v in r) for r in df.collect()], key=_key)


def assert_same_rows(a, b) -> None:
    assert list(a.columns) == list(b.columns)
    ra, rb = rows(a), rows(b)
    assert len(ra) == len(rb), f"{len(ra)} != {len(rb)}"
    for x, y in zip(ra, rb):
        assert x == y, f"\n{x}\n{y}"
