"""Test helpers for counting the rows in the Parquet files that a job reads and writes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from trailerlake.sources.tables import Store, Table


class FileIOStats(NamedTuple):
    """Row counts per input file and per output file."""

    opened: dict[Path, int]
    written: dict[Path, int]


@contextmanager
def traffic_of(store: Store) -> Iterator[FileIOStats]:
    """Track file reads and writes on the store's tables within the context."""
    stats = FileIOStats({}, {})
    original_read = Table.read
    existing_files = set(Path(store.root).rglob("*.parquet"))

    def read_and_track(*args, **kwargs):
        df = original_read(*args, **kwargs)
        files = (Path(unquote(urlparse(file).path)) for file in df.inputFiles())
        stats.opened.update({file: pq.read_metadata(file).num_rows for file in files})
        return df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Table, "read", read_and_track)
        yield stats
    for file in set(Path(store.root).rglob("*.parquet")) - existing_files:
        stats.written[file] = pq.read_metadata(file).num_rows
