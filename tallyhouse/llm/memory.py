"""Release freed memory to the operating system."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Switch Arrow to the system allocator that NumPy uses, and trim the heap on glibc.

    Spark reuses its Python workers. Each allocator retains its peak allocation from earlier steps,
    so without this a worker's memory usage grows with every different step of a pipeline.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
