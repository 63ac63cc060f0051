"""Declared constraints, enforced or audited.

- ``guard_not_null``: a write fails, adding nothing, when a required column
  holds null.  The check is a ``raise_error`` inside the written projection,
  so it costs no extra pass and fires in the same job as the write.
- ``null_report``: counts of nulls per required column, for a pre-write check.
- ``width_report``: byte widths of string columns against their declaration.
- ``repeated_keys``: primary-key values that repeat; rows are left untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ConstraintViolation(RuntimeError):
    """A pre-write check found rows that may not be stored."""


def guard_not_null(df: DataFrame, table: str, columns: list[str]) -> DataFrame:
    """Make any write of ``df`` fail when a ``columns`` value is null."""
    guarded = []
    for c in df.columns:
        if c in columns:
            msg = f"null in required column {table}.{c}"
            guarded.append(F.when(F.col(c).isNull(), F.raise_error(F.lit(msg))).otherwise(F.col(c)).alias(c))
        else:
            guarded.append(F.col(c))
    return df.select(*guarded)


def null_report(candidates: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row per (table, required column): null_rows and passes.

    One aggregate per table, all columns counted in the same pass.
    """
    parts = []
    for table, (df, cols) in candidates.items():
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.inline(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(c).cast("bigint").alias("null_rows"))
                for c in cols
            ]))
        )
        parts.append(stacked)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passes", F.col("null_rows") == 0)


def assert_passes(report: DataFrame) -> None:
    """Raise when any row of a :func:`null_report` fails (collects a handful of rows)."""
    failed = report.where(~F.col("passes")).collect()
    if failed:
        detail = ", ".join(f"{r.table_name}.{r.column_name}={r.null_rows}" for r in failed)
        raise ConstraintViolation(f"required columns hold nulls: {detail}")


def width_report(df: DataFrame, columns: dict[str, tuple[str, int]]) -> DataFrame:
    """Byte lengths of source columns against declared widths.

    ``columns`` maps a staging column to ``(source column, width)``.  One pass
    computes every maximum and count.
    """
    aggs = []
    for target, (source, width) in columns.items():
        n = F.octet_length(F.col(source))
        aggs.append(F.max(n).alias(f"{target}__max"))
        aggs.append(F.count_if(n > width).alias(f"{target}__over"))
    row = df.agg(*aggs)
    return row.select(
        F.inline(F.array(*[
            F.struct(
                F.lit(target).alias("column_name"),
                F.lit(width).cast("int").alias("width"),
                F.col(f"{target}__max").cast("int").alias("max_bytes"),
                F.col(f"{target}__over").cast("bigint").alias("over_width"),
            )
            for target, (_, width) in columns.items()
        ]))
    )


def repeated_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Key values occurring more than once (nulls ignored), as text, with their copies.

    Times are written to the millisecond.  They are grouped as they are and
    formatted without a zone: clocks that are set forward or back don't matter.
    """
    k = F.col(key)
    dtype = dict(df.dtypes)[key]
    repeated = df.where(k.isNotNull()).groupBy(k.alias("_key")).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    text = F.col("_key").cast("string")
    if dtype.startswith("timestamp"):
        text = F.rpad(F.concat(F.substring(text, 1, 19), F.lit("."), F.substring(text, 21, 3)), 23, "0")
    return repeated.select(F.lit(table).alias("table_name"), text.alias("key_value"), "copies")
