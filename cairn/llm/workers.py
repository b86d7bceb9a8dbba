"""What Python workers keep between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable
from functools import wraps

import pyarrow as pa

_kept: dict = {}


def kept_in_worker(build: Callable) -> Callable:
    """Build once per worker and arguments, and give up what another function kept before.

    A worker serves job after job; models, vocabularies and memos of earlier ones would
    otherwise add up until the executor runs out of memory."""

    @wraps(build)
    def get(*args):
        key = (build.__module__, build.__name__, *args)
        if key not in _kept:
            free_worker()
            _kept[key] = build(*args)
        return _kept[key]

    return get


def free_worker() -> None:
    """Give up all that this worker has kept, where the next work needs the room more.

    Allocators hold on to what is freed, so they are asked to return it to the system, too."""
    if _kept:
        _kept.clear()
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)
