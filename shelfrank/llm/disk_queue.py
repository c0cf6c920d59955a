"""A priority queue of Arrow rows that spills to disk when it exceeds a memory budget."""

from __future__ import annotations

import heapq
import posixpath
import uuid
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem

BATCHES_IN_MEMORY = 16
PAGES_PER_BATCH = 64


class SpillManager:
    """Manages a memory budget and a spill directory that is created lazily and deleted on exit.

    ``parent_dir`` is a URI that PyArrow can open, or a path on the given ``filesystem``. Any
    storage backend works, since files are written once and sequentially.
    """

    def __init__(
        self, parent_dir: str, memory_bytes: int, filesystem: FileSystem | None = None
    ):
        self.batch_bytes = max(memory_bytes // BATCHES_IN_MEMORY, 1)
        self.free_bytes = memory_bytes
        self.files_written = 0
        self.system = filesystem
        self._folder = posixpath.join(parent_dir, f"spill-{uuid.uuid4().hex}")

    def __enter__(self) -> SpillManager:
        return self

    def __exit__(self, *_) -> None:
        if self.files_written:
            self.system.delete_dir(self._folder)

    def new_file(self) -> str:
        if not self.system:
            self.system, self._folder = FileSystem.from_uri(
                self._folder.replace("s3a://", "s3://")
            )
        if not self.files_written:
            self.system.create_dir(self._folder)
        self.files_written += 1
        return f"{self._folder}/{self.files_written}.arrow"

    def try_writing(self) -> None:
        """Fail fast with a ``ValueError`` if the spill directory is not writable."""
        try:
            path = self.new_file()
            self.system.open_output_stream(path).close()
        except (OSError, pa.ArrowException) as exc:
            raise ValueError(f"PyArrow cannot spill to {self._folder}: {exc}") from exc


class SpillBuffer:
    """Buffers rows in memory, or in a spill file if over budget. Each page may be taken once."""

    def __init__(
        self, spill: SpillManager, batch: pa.RecordBatch, page_bytes: int | None = None
    ):
        self._disk, self._bytes = spill, batch.nbytes
        self._step = (
            max(len(batch) * page_bytes // self._bytes, 1) if page_bytes else len(batch)
        )
        self.page_starts = np.arange(0, len(batch), self._step)
        self.page_bytes, self._left = self._bytes / len(self.page_starts), len(
            self.page_starts
        )
        self._rows = batch if self._bytes <= spill.free_bytes else None
        if self._rows:
            spill.free_bytes -= self._bytes
            return
        self._path = spill.new_file()
        with spill.system.open_output_stream(self._path) as file:
            with pa.ipc.new_file(file, batch.schema) as writer:
                writer.write_table(pa.table(batch), self._step)

    def take(self, index: int = 0) -> pa.RecordBatch:
        self._left -= 1
        if self._rows:
            page = self._rows.slice(index * self._step, self._step)
            if not self._left:
                self._rows = None
                self._disk.free_bytes += self._bytes
            return page
        with self._disk.system.open_input_file(self._path) as file:
            page = pa.ipc.open_file(file).get_batch(index)
        if not self._left:
            self._disk.system.delete_file(self._path)
        return page


def _sort_by_key(batch: pa.RecordBatch, kind: str) -> pa.RecordBatch:
    if pa.types.is_binary(batch["key"].type):
        return batch.sort_by("key")
    keys = batch["key"].to_numpy()
    if (keys[1:] >= keys[:-1]).all():
        return batch
    return pc.take(batch, np.argsort(keys, kind=kind), boundscheck=False)


class DiskQueue:
    """A min-priority queue ordered by ``key`` (integer or binary), with batched push and pop.

    Each push creates a sorted run of pages, and a heap orders all pages by their first key. A pop
    loads a batch of pages from the heap, returns the rows that no remaining page can precede, and
    requeues the rest as a new run. This merges runs incrementally, loading one batch at a time.
    """

    def __init__(self, spill: SpillManager):
        self._disk = spill
        self._pages: list[tuple[int | bytes, int, SpillBuffer, int]] = []
        self._numbers = count()

    def __bool__(self) -> bool:
        return bool(self._pages)

    def _add_run(self, batch: pa.RecordBatch) -> None:
        if not len(batch):
            return
        buffer = SpillBuffer(
            self._disk, batch, self._disk.batch_bytes // PAGES_PER_BATCH + 1
        )
        for index, key in enumerate(batch["key"].take(buffer.page_starts).to_pylist()):
            heapq.heappush(self._pages, (key, next(self._numbers), buffer, index))

    def push(self, **columns: np.ndarray | pa.Array) -> None:
        self._add_run(_sort_by_key(pa.record_batch(columns), "quicksort"))

    def _next_page(self) -> pa.RecordBatch:
        _, _, buffer, index = heapq.heappop(self._pages)
        return buffer.take(index)

    def _split(
        self, pages: list[pa.RecordBatch], max_key: int | bytes | None
    ) -> pa.RecordBatch:
        batch = _sort_by_key(pa.concat_batches(pages), "stable")
        n_ready = (
            len(batch)
            if max_key is None
            else pc.sum(pc.less_equal(batch["key"], max_key)).as_py()
        )
        # Copy the remainder, since a slice would keep the whole batch in memory.
        self._add_run(pa.concat_batches([batch.slice(n_ready)]))
        return batch.slice(0, n_ready)

    def pop(self) -> pa.RecordBatch:
        """Pop the next rows in key order: at least one row, and at most about one batch."""
        pages, loaded_bytes = [], 0
        while self._pages and loaded_bytes < self._disk.batch_bytes:
            loaded_bytes += self._pages[0][2].page_bytes
            pages.append(self._next_page())
        return self._split(pages, self._pages[0][0] if self._pages else None)

    def pop_below(self, limit: int) -> pa.RecordBatch | None:
        """Pop all rows with keys below ``limit`` in key order, or return None if there are none."""
        pages = []
        while self._pages and self._pages[0][0] < limit:
            pages.append(self._next_page())
        return self._split(pages, limit - 1) if pages else None

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Pop batches until the queue is empty. Rows may be pushed during iteration."""
        while self:
            yield self.pop()
