"""Cache eviction and memory cleanup between tasks in Python workers.

Spark reuses Python workers across jobs, so anything one step leaves cached would count against
executor memory during all later steps.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache, wraps

import pyarrow as pa

_populated_caches: set = set()
_used_caches: set = set()


def kept_while_used[T](load: Callable[[str], T]) -> Callable[[str], T]:
    """Cache the latest result of ``load`` until a ``tidy_worker`` block exits without using it."""
    cache = lru_cache(maxsize=1)(load)

    @wraps(load)
    def wrapper(path: str) -> T:
        _populated_caches.add(cache)
        _used_caches.add(cache)
        return cache(path)

    return wrapper


@contextmanager
def tidy_worker() -> Iterator[None]:
    """On exit, clear the caches the block did not use and release freed memory to the OS."""
    _used_caches.clear()
    try:
        yield
    finally:
        for cache in _populated_caches - _used_caches:
            _populated_caches.remove(cache)
            cache.cache_clear()
            gc.collect()
        # Arrow has its own allocator; NumPy and the tokenizers use the system allocator.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()
