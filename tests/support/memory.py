"""Measure the peak memory usage of a function call in a separate process."""

import multiprocessing
import re
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import pytest

_PROC_STATUS_PATH = Path("/proc/self/status")


def _read_memory_mb(metric: str) -> float:
    return (
        int(re.search(rf"{metric}:\s+(\d+)", _PROC_STATUS_PATH.read_text())[1]) / 1024
    )


def _measure_call(function: Callable, *arguments: object) -> tuple[object, float]:
    baseline_mb = _read_memory_mb("VmRSS")
    return function(*arguments), _read_memory_mb("VmHWM") - baseline_mb


def run_with_peak_memory(
    function: Callable, *arguments: object
) -> tuple[object, float]:
    """Run a function in a subprocess and return its result and the peak increase in resident memory (RSS), in MB."""
    if not _PROC_STATUS_PATH.exists():
        pytest.skip("Memory is measured only on Linux")
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(_measure_call, function, *arguments).result()
