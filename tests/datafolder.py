"""The folder that holds the test tables."""

from __future__ import annotations

import os


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 (and the odd copy)."""
    return os.environ["TEST_DATA_DIR"]
