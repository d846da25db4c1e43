"""The library and its tests stand alone."""

from __future__ import annotations

import re
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]


def test_library_and_tests_import_nothing_outside_the_package():
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    for folder in ("staylens", "tests"):
        for path in (ROOT / folder).rglob("*.py"):
            assert not pattern.search(path.read_text()), path
