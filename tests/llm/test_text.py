"""Memory of text helpers in long-lived workers."""

from __future__ import annotations

import platform
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from signalgrade.llm.text import blocks


def resident_mb() -> int:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) // 1024


@pytest.mark.skipif(platform.libc_ver()[0] != "glibc", reason="other C libraries free memory by themselves")
def test_memory_goes_back_after_the_last_block():
    arrays = [np.ones(2000) for _ in range(10_000)]
    last = arrays.pop()  # stays above the others, which the C library then keeps
    del arrays
    before = resident_mb()
    assert sum(len(part) for part in blocks(pa.array(["kara", None, "lovel"]))) == 3
    assert resident_mb() < before - 100 and last.all()
