"""Fail-fast input validation with descriptive error messages."""

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame


class InvalidInputError(ValueError):
    """Raised when an input table exists but fails validation."""


def require_columns(df: DataFrame, columns: Iterable[str], name: str = "input") -> None:
    """Raise ``InvalidInputError`` if ``df`` is missing any of ``columns``. Inspects only the schema."""
    actual_columns = set(df.columns)
    missing_columns = [column for column in columns if column not in actual_columns]
    if missing_columns:
        raise InvalidInputError(
            f"{name} lacks required columns: {', '.join(missing_columns)}"
        )


def require_rows(df: DataFrame, name: str = "input") -> None:
    """Raise ``InvalidInputError`` if ``df`` is empty. Scans only until the first row is found."""
    if df.isEmpty():
        raise InvalidInputError(f"{name} is empty")


def require_choice(value: str, choices: Collection[str], name: str) -> None:
    """Raise ``ValueError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ValueError(
            f"unknown {name} {value!r}; choose one of {', '.join(choices)}"
        )
