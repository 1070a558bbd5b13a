"""Where the tables of each scale lie."""

from __future__ import annotations

from pathlib import Path


def folder(data_root: Path, name: str) -> str:
    return str(data_root / name)
