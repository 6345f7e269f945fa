"""Large objects that a Python worker keeps between its tasks.

Workers serve one stage after another. What a stage no longer needs would otherwise stay until
the worker ends, and add up with what the next stage holds.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Hashable
from typing import Any

_kept: dict[Hashable, Any] = {}


def kept(name: Hashable, make: Callable[[], Any]) -> Any:
    """The object of that name, made by the worker's first task that asks for it. Any other is let go."""
    if name not in _kept:
        release()
        _kept[name] = make()
    return _kept[name]


def release() -> None:
    """Let go of what earlier stages kept, and give the memory back to the system where the C library can."""
    if _kept:
        _kept.clear()
        gc.collect()
        getattr(ctypes.CDLL(None), "malloc_trim", lambda _: 0)(0)
