"""Utilities for locating and reading tokenizer vocabulary files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from `directory`, which defaults to `$TOKENIZER_DIR`.

    Operators ship the definition itself to executors, so executors do not need a copy of the file.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name).read_text(encoding="utf-8")
