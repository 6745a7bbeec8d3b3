"""User-facing input validation errors."""

from __future__ import annotations

from collections.abc import Collection, Iterable


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


class NothingToLearnError(ValueError):
    """Raised when the training data has no usable rows."""

    def __init__(self) -> None:
        super().__init__("the training table has no rows with a user and a label")


def require_columns(
    columns: Collection[str], required: Iterable[str], source: str
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from ``source``."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{source} lacks the needed column(s) {', '.join(missing)}"
        )
