"""A priority queue that keeps memory bounded by spilling to the shared work folder."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from uuid import uuid4

from strata.llm.shared import storage

BLOCK = 10_000  # messages that are written and read at a time


class SpillingQueue:
    """Messages, tuples whose smallest comes first.

    When more than ``held`` are waiting, they are written as a sorted run to a
    file in ``folder``, which is read back block by block as its turn comes and
    then removed.
    """

    def __init__(self, folder: str, held: int) -> None:
        self._files, self._folder = storage(folder)
        self._held = held
        self._new: list[tuple] = []
        self._runs: list[tuple[tuple, int, Iterator[tuple]]] = []

    def push(self, message: tuple) -> None:
        heapq.heappush(self._new, message)
        if len(self._new) > self._held:
            self._add_run(self._spill())
            self._new = []

    def pop_upto(self, key: tuple) -> Iterator[tuple]:
        """Take out all messages that begin with ``key`` or with a smaller one."""
        while True:
            from_run = bool(self._runs) and (not self._new or self._runs[0][0] < self._new[0])
            first = self._runs[0][0] if from_run else self._new[0] if self._new else None
            if first is None or first[:len(key)] > key:
                return
            if from_run:
                self._add_run(heapq.heappop(self._runs)[2])
            else:
                heapq.heappop(self._new)
            yield first

    def _add_run(self, run: Iterator[tuple]) -> None:
        if (first := next(run, None)) is not None:
            heapq.heappush(self._runs, (first, id(run), run))

    def _spill(self) -> Iterator[tuple]:
        path = f"{self._folder}/{uuid4().hex}"
        self._files.create_dir(self._folder, recursive=True)
        messages = sorted(self._new)
        with self._files.open_output_stream(path, compression=None) as out:
            for at in range(0, len(messages), BLOCK):
                pickle.dump(messages[at:at + BLOCK], out)
        return self._read(path, -(-len(messages) // BLOCK))

    def _read(self, path: str, blocks: int) -> Iterator[tuple]:
        with self._files.open_input_stream(path, compression=None) as source:
            for _ in range(blocks):
                yield from pickle.load(source)
        self._files.delete_file(path)
