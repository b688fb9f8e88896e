"""Helpers for running kernels in Spark's Python workers."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from threading import Event

import pyarrow as pa
from pyspark import Broadcast

STALL_SECONDS = 10


def get_or_init(start: Callable[[], Callable], slot: Broadcast) -> Callable:
    """Return the result of ``start``, cached in an initially empty broadcast list shared by a Python worker's tasks."""
    if not slot.value:
        slot.value.append(start())
    return slot.value[0]


def make_batch_mapper(
    start: Callable[[], Callable[[pa.Array], pa.Array]], slot: Broadcast
) -> Callable:
    """Build an iterator function that applies the mapper returned by ``start`` to each batch."""

    def kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in read_ahead(batches):
            yield get_or_init(start, slot)(batch)

    return kernel


def make_partition_mapper(
    kernel: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Build a function that runs a kernel over the record batches of a partition."""
    return lambda batches: kernel(read_ahead(batches))


def read_ahead(batches: Iterator) -> Iterator:
    """Yield the batches unchanged, prefetching the next one if the consumer stalls.

    A worker's input and output share one socket. When both buffers are full, some Linux versions drop the packet
    that would unblock the output, and the task hangs until some input is read.
    """

    def wait_and_fetch(requested: Event) -> object:
        requested.wait(STALL_SECONDS)
        return next(batches, None)

    with ThreadPoolExecutor(1) as reader:
        batch = next(batches, None)
        while batch is not None:
            future = reader.submit(wait_and_fetch, requested := Event())
            try:
                yield batch
            finally:
                requested.set()
            batch = future.result()
    # An idle worker would otherwise retain the memory allocated for its largest batch.
    pa.default_memory_pool().release_unused()
