"""Helpers for batches of texts."""

from __future__ import annotations

import os

import numpy as np

from loglens.llm.textarrays import releasing


def resident_bytes() -> int:
    with open("/proc/self/statm") as file:
        return int(file.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_a_task_leaves_no_freed_memory_behind():
    kept = []

    def run(batches):
        arrays = [np.ones(8_000) for _ in range(4_000)]  # 256 MB
        kept.append(arrays[-1])  # what lies before it is not given back by itself
        yield resident_bytes()

    (during,) = releasing(run)([])
    assert resident_bytes() < during - 150_000_000
