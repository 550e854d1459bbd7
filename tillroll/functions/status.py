"""Canonical order statuses and status normalization."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.text import stripped

COMPLETED = "completed"
PENDING = "pending"
CANCELLED = "cancelled"
REFUNDED = "refunded"
STATUSES = (COMPLETED, PENDING, CANCELLED, REFUNDED)

# Synonyms that shops use for each status. Matching is case-sensitive.
STATUS_SYNONYMS = {
    COMPLETED: ("done", "complete", "finished"),
    PENDING: ("in progress",),
    CANCELLED: ("canceled", "cancel"),
    REFUNDED: ("refund",),
}


def standard_status(
    raw: Column,
    synonyms: Mapping[str, Sequence[str]] = STATUS_SYNONYMS,
    valid: Sequence[str] = STATUSES,
    default: str = PENDING,
) -> Column:
    """Normalize a raw status to its canonical value.

    Valid statuses match case-insensitively and null becomes `default`. Unknown values are only
    trimmed, so they show up in audits instead of being counted as revenue on a guess.
    """
    trimmed = stripped(raw)
    lowercased = F.lower(trimmed)
    status_by_synonym = {
        synonym: status for status, aliases in synonyms.items() for synonym in aliases
    }
    synonym_map = F.map_from_arrays(
        F.lit([*status_by_synonym]), F.lit([*status_by_synonym.values()])
    )
    return F.coalesce(
        # Fast path: most rows are already valid and need no trimming.
        F.when(raw.isin(*valid), raw),
        F.try_element_at(synonym_map.cast("map<string, string>"), trimmed),
        F.when(lowercased.isin(*valid), lowercased),
        trimmed,
        F.lit(default),
    )


def is_unknown_status(raw: Column) -> Column:
    """Check whether a raw status has no canonical value. Never returns null."""
    return ~standard_status(raw).isin(*STATUSES)
