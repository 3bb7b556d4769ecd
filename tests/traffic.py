"""Helper for measuring the shuffle bytes written by the local test session."""

from __future__ import annotations

import os
from collections.abc import Callable
from contextlib import suppress


def track_shuffle_bytes(spark) -> Callable[[], int]:
    """Return a function that reports the total bytes in shuffle files written since this call and still on disk."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [local_dir.getPath() for local_dir in disk_manager.localDirs()]

    def get_shuffle_file_sizes() -> dict[str, int]:
        sizes = {}
        for dirpath, _, filenames in (
            entry for root in local_dirs for entry in os.walk(root)
        ):
            for filename in (
                name
                for name in filenames
                if name.startswith("shuffle_") and name.endswith(".data")
            ):
                with suppress(FileNotFoundError):
                    sizes[filename] = os.path.getsize(os.path.join(dirpath, filename))
        return sizes

    initial_sizes = get_shuffle_file_sizes()
    return lambda: sum(
        size
        for filename, size in get_shuffle_file_sizes().items()
        if filename not in initial_sizes
    )
