"""Tokenizer definitions, read once on the driver and shipped to the tasks."""

from __future__ import annotations

import os
from pathlib import Path

#: Unicode white space as tokenizers define it; Python's ``\s`` also holds U+001C to U+001F.
WHITE = "\t-\r \x85\xa0  -     　"


def read_definition(name_or_path: str) -> str:
    """The text of a tokenizer's JSON file.

    A bare file name is looked up in the folder named by the environment
    variable TOKENIZER_DIR.
    """
    path = Path(name_or_path)
    if path.name == name_or_path and not path.exists():
        path = Path(os.environ["TOKENIZER_DIR"], name_or_path)
    return path.read_text(encoding="utf-8")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte: itself if printable in Latin-1, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(rest)}
