"""Errors raised for invalid settings, before any data is written."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame


class SettingsError(ValueError):
    """A setting is malformed or incompatible with the data it is applied to."""


@contextmanager
def blame(setting: str) -> Iterator[None]:
    """Re-raise an `AnalysisException` from a user expression as a `SettingsError` for `setting`."""
    try:
        yield
    except AnalysisException as error:
        raise SettingsError(
            f"{setting}: {str(error).strip().splitlines()[0]}"
        ) from error


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise `SettingsError` if any columns are missing, naming the table and its actual columns."""
    missing = [name for name in columns if name not in df.columns]
    if missing:
        raise SettingsError(
            f"{table_name} has no column {', '.join(missing)}; it has {', '.join(df.columns)}"
        )
