"""Audit columns and timestamp helpers. Timestamps are timezone-naive UTC, regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import current_user, lit


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a TIMESTAMP_NTZ literal. Plain ``F.lit`` would shift it by the local time zone."""
    if timestamp.tzinfo is not None:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(19,6)")


@dataclass(frozen=True)
class AuditStamp:
    """The user and timestamp recorded on every log entry of a run.

    The user defaults to Spark's current user. The timestamp is captured once, at construction, because
    ``current_timestamp()`` would be re-evaluated by every action.
    """

    actor: str | None = None
    at: datetime = field(default_factory=utc_now)

    def columns(self, timestamp_col: str = "changed_at") -> dict[str, Column]:
        """Return the ``actor`` and timestamp columns as a mapping for ``withColumns``."""
        actor = current_user() if self.actor is None else lit(self.actor)
        return {"actor": actor, timestamp_col: timestamp_ntz_literal(self.at)}
