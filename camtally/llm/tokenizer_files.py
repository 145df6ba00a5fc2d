"""Helpers for locating and reading `tokenizers` definition files."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(directory or os.environ[TOKENIZER_DIR_ENV_VAR]) / filename)


def read_definition(path: str) -> str:
    """Read a tokenizer's JSON definition on the driver, to be serialized with the tasks."""
    return Path(path).read_text(encoding="utf-8")
