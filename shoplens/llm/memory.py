"""Memory that a Python worker no longer needs."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def release_free_memory() -> None:
    """Give freed memory back to the system.

    Arrow and the C library keep what a batch of texts needed, often more than the rest of the process. Spark keeps
    several workers for later tasks, and the executor's memory has to hold what all of them keep.
    """
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL("libc.so.6").malloc_trim(0)
    except (OSError, AttributeError):
        pass  # another C library, which has no such call
