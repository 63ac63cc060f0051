"""Staging loads: raw records -> typed staging rows plus quarantined rejects.

A load annotates every input record once with its converted values and, when
it cannot be stored, a rejection reason and the failing column.  Accepted and
rejected rows are two filters over that single annotated plan, so the raw feed
is parsed in one pass per output and never collected.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.functions.coerce import convert_record

REASON = "_reason"
FAILED_COLUMN = "_failed_column"


@dataclass
class StagingResult:
    """The annotated plan of a staging load.

    ``annotated`` holds the converted staging columns, the reason and failing
    column, plus any carried raw columns (for the quarantine).
    """

    annotated: DataFrame
    columns: list[str]

    @property
    def accepted(self) -> DataFrame:
        return self.annotated.where(F.col(REASON).isNull()).select(*self.columns)

    def rejected(self, *carry: str) -> DataFrame:
        return self.annotated.where(F.col(REASON).isNotNull()).select(
            *carry,
            F.col(REASON).alias("reason"),
            F.col(FAILED_COLUMN).alias("column_name"),
        )


# Staging column <- decoded listening-log field.  Only two names differ.
EVENT_SOURCE_COLUMNS = {
    "artist_name": "artist",
    "iteminSession": "itemInSession",
}


def annotate(df: DataFrame, sources: dict[str, str], schema, text: bool, carry: list[str],
             blank_is_null: tuple[str, ...] = (), malformed: str | None = None) -> StagingResult:
    """Convert the columns ``sources`` (target column to column of ``df``) and carry others along.

    ``malformed`` names a boolean column that rejects a record as a whole.
    """
    values, reason, column = convert_record({name: F.col(c) for name, c in sources.items()}, schema, text, blank_is_null)
    if malformed:
        reason = F.when(F.col(malformed), F.lit("malformed")).otherwise(reason)
    annotated = df.select(
        *values,
        reason.alias(REASON),
        column.alias(FAILED_COLUMN),
        *[F.col(c).alias(f"_raw_{c}") for c in carry],
    )
    return StagingResult(annotated, [f.name for f in schema.fields])


def stage_listen_log(log: DataFrame) -> StagingResult:
    """Convert decoded log records (``listen_log`` layout) into ``staging_events``.

    ``userId`` is text: ``''`` becomes null, anything else must be an integer
    in ``int`` range.  Other numbers are decoded already and only range-checked
    and truncated.
    """
    sources = {f.name: EVENT_SOURCE_COLUMNS.get(f.name, f.name) for f in schemas.STAGING_EVENTS.fields}
    return annotate(log, sources, schemas.STAGING_EVENTS, False, log.columns, ("userId",))


def stage_song_data(songs: DataFrame) -> StagingResult:
    """Convert decoded catalogue records (``song_data`` layout) into ``staging_songs``."""
    sources = {f.name: f.name for f in schemas.STAGING_SONGS.fields}
    return annotate(songs, sources, schemas.STAGING_SONGS, False, songs.columns)


def raw_columns(result: StagingResult, names: list[str]) -> list[Column]:
    """Carried raw columns under their original names."""
    return [F.col(f"_raw_{n}").alias(n) for n in names]


def accepted_with(result: StagingResult, *raw: str) -> DataFrame:
    """Accepted staging rows plus selected carried raw columns (e.g. ``source_file``)."""
    return result.annotated.where(F.col(REASON).isNull()).select(
        *result.columns, *raw_columns(result, list(raw))
    )


def quarantine(result: StagingResult, *raw: str) -> DataFrame:
    """Rejected records: the chosen raw columns, reason and failing column."""
    return result.annotated.where(F.col(REASON).isNotNull()).select(
        *raw_columns(result, list(raw)),
        F.col(REASON).alias("reason"),
        F.col(FAILED_COLUMN).alias("column_name"),
    )
