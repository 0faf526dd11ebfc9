"""Split an archive at a cutoff date into an earlier release and later partitions."""

from __future__ import annotations

from datetime import date

# Default exclusive upper bound on the folder dates of the earlier release.
DEFAULT_CUTOFF = "2023-06-01"


def earlier_release_predicate(cutoff: str) -> str:
    """Return a SQL predicate for lines whose ``folder_date`` is before the ISO date ``cutoff``."""
    return f"(folder_date < DATE '{date.fromisoformat(cutoff)}')"
