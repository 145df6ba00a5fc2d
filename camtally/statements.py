"""DuckDB reference queries that define the jobs' results, each stored next to its job's module."""

from pathlib import Path


def result_statements() -> dict[str, str]:
    """Return the SQL statements by job name. They read each input table as a same-named view."""
    files = sorted(Path(__file__).parent.rglob("*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
