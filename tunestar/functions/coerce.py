"""Typed conversion of raw values into declared staging columns.

Every converter returns a :class:`Converted` pair: the converted value, null when the raw
one cannot be converted or overflows its type (``bad_value``), and whether there was a raw
value to convert.  A string is too wide when it has more bytes than declared (``too_wide``).
The staging loaders combine these into one rejection reason per record, so a record is
either stored whole or quarantined whole; nothing runs outside the JVM.

Rules:

- a missing value or JSON null is null;
- ``''`` (only white space included) is null for numeric and time columns and
  stays ``''`` for strings;
- numbers may arrive as text and are parsed exactly (no float round trip);
- decimals are truncated toward zero to the declared scale, then range-checked;
- string widths count UTF-8 bytes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tunestar.functions.timeparts import from_epoch_millis


@dataclass(frozen=True)
class Converted:
    value: Column
    present: Column


def _blank(raw: Column) -> Column:
    return raw.cast("string").rlike(r"^\s*$")


def _present(raw: Column, text: bool) -> Column:
    """True when a numeric source holds a value to convert (not null, not blank)."""
    return raw.isNotNull() & ~_blank(raw) if text else raw.isNotNull()


def to_integral(raw: Column, dtype: str, text: bool) -> Converted:
    """Integer column (``smallint``/``int``/``bigint``) from text or a wider integer."""
    return Converted((F.trim(raw) if text else raw).try_cast(dtype), _present(raw, text))


def to_truncated_decimal(raw: Column, precision: int, scale: int, text: bool) -> Converted:
    """Decimal(precision, scale), truncating extra fraction digits toward zero."""
    if scale == 0 and not text:
        # A decoded double's integer part is exact below 2^53, and the cast to
        # bigint truncates toward zero: no decimal arithmetic needed.
        return Converted(raw.try_cast("bigint").try_cast(f"decimal({precision},0)"), _present(raw, text))
    src = F.trim(raw) if text else raw
    if text:  # a cast rounds digits beyond the scale, so they are cut off first
        src = F.regexp_replace(src, r"^([+-]?\d*\.\d{18})\d+$", "$1")
    exact = src.try_cast("decimal(38,18)")
    truncated = F.when(exact >= 0, F.floor(exact, F.lit(scale))).otherwise(
        F.ceil(exact, F.lit(scale))
    )
    return Converted(truncated.try_cast(f"decimal({precision},{scale})"), _present(raw, text))


def to_epoch_timestamp(raw: Column, text: bool) -> Converted:
    """``timestamp_ntz`` from epoch milliseconds (UTC wall-clock)."""
    return Converted(from_epoch_millis(to_integral(raw, "bigint", text).value), _present(raw, text))


def convert(raw: Column, field: T.StructField, text: bool) -> Converted:
    """Convert ``raw`` into the type declared by ``field``; the value is null when that fails.

    ``text`` says whether the raw value is JSON text (quoted numbers, blanks)
    rather than an already decoded number.
    """
    dtype = field.dataType
    if isinstance(dtype, T.StringType):
        return Converted(raw.cast("string"), raw.isNotNull())
    if isinstance(dtype, (T.ShortType, T.IntegerType, T.LongType)):
        return to_integral(raw, dtype.simpleString(), text)
    if isinstance(dtype, T.DecimalType):
        return to_truncated_decimal(raw, dtype.precision, dtype.scale, text)
    if isinstance(dtype, T.TimestampNTZType):
        return to_epoch_timestamp(raw, text)
    raise TypeError(f"no conversion to {dtype.simpleString()} for {field.name}")


def convert_record(
    raws: dict[str, Column], schema: T.StructType, text: bool, blank_is_null: tuple[str, ...] = ()
) -> tuple[list[Column], Column, Column]:
    """Convert one raw record into ``schema``.

    ``raws`` maps each target column to its raw source expression.  Columns in
    ``blank_is_null`` treat a blank string as null even when the source is
    decoded text (the log's ``userId`` is ``''`` for guests).

    Returns the converted columns (aliased, in schema order), the rejection
    reason (``bad_value`` wins over ``too_wide``; null when the record is
    accepted) and the first staging column, in column order, that fails for
    either reason.
    """
    values, bad, wide, failing = [], [], [], []
    for field in schema.fields:
        converted = convert(raws.get(field.name, F.lit(None)), field, text or field.name in blank_is_null)
        values.append(converted.value.cast(field.dataType).alias(field.name))
        if not isinstance(field.dataType, T.StringType):
            fails = converted.present & converted.value.isNull()
            bad.append((fails, "bad_value"))
        elif width := field.metadata.get("width"):
            fails = F.octet_length(converted.value) > width
            wide.append((fails, "too_wide"))
        else:
            continue
        failing.append((fails, field.name))
    return values, _first(bad + wide), _first(failing)


def _first(cases: list[tuple[Column, str]]) -> Column:
    """The text of the first case that holds, or null.

    One expression keeps the compiled code of a record short: the JVM doesn't optimize long functions.
    """
    found = F
    for condition, text in cases:
        found = found.when(condition, F.lit(text))
    return found
