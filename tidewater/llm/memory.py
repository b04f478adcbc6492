"""Python workers outlive their tasks; what a task has used is given back when it ends."""

from __future__ import annotations

import ctypes
import functools
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return freed memory to the system, which else stays with the idle worker."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    try:
        ctypes.CDLL(None).malloc_trim(0)
    except (AttributeError, OSError, TypeError):
        pass  # only the GNU C library has it


def frees_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Decorate the generator of a task so that its memory is returned once it is used up."""

    @functools.wraps(task)
    def run(batches: Iterator) -> Iterator:
        yield from task(batches)
        give_back()

    return run
