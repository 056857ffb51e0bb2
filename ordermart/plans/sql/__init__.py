"""DuckDB statements that state what a query returns, used to test it."""

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
