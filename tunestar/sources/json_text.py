"""Loaders for raw JSON text: log lines mapped by a JSON path list, and catalogue
files mapped by key name.

Parsing runs inside the JVM with ``try_parse_json`` (VARIANT).  Two rules the
variant parser does not enforce by itself are added here:

- a record must be exactly one JSON object: the text is also parsed wrapped
  in ``[...]`` and in ``{"r": ...}``.  Two objects side by side then fail to
  parse, a comma-separated pair yields two elements, and a stray bracket can
  close one of the wrappers but not both;
- repeated keys: ``try_parse_json`` already returns null for them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestar import schemas
from tunestar.operators.staging import StagingResult, annotate


def is_blank(text: Column) -> Column:
    """Empty or only white space."""
    return text.rlike(r"^\s*$")


def single_object(text: Column) -> tuple[Column, Column]:
    """Parse ``text`` as one JSON object.

    Returns the parsed VARIANT (null when malformed) and a boolean that is true
    when the text is not exactly one valid JSON object without repeated keys.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    elements = F.size(F.try_variant_get(wrapped, "$", "array<variant>"))
    first = F.try_variant_get(wrapped, "$[0]", "map<string,variant>")
    named = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}")))
    ok = wrapped.isNotNull() & (elements == 1) & first.isNotNull() & named.isNotNull()
    parsed = F.try_parse_json(text)
    malformed = ~F.coalesce(ok & parsed.isNotNull(), F.lit(False))
    return F.when(~malformed, parsed), malformed


def check_paths(paths: list[tuple[int, str]], expected: int) -> list[str]:
    """Order a JSON path list by position and check it has one path per column."""
    ordered = [p for _, p in sorted(paths)]
    if len(ordered) != expected:
        raise ValueError(
            f"the JSON path list has {len(ordered)} paths for {expected} staging columns"
        )
    return ordered


def read_path_list(path_table: DataFrame) -> list[str]:
    """Collect the (small, fixed) path list ``position, path`` in position order."""
    rows = path_table.select("position", "path").collect()
    return check_paths([(r["position"], r["path"]) for r in rows], len(schemas.STAGING_EVENTS))


def _texts(df: DataFrame, text_col: str, paths: dict[str, str]) -> DataFrame:
    """``df`` with the text at each of ``paths`` (column name to JSON path) and ``_malformed``, as in :func:`single_object`."""
    text = F.col(text_col)
    parsed = df.select(
        "*",
        F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).alias("_wrapped"),
        F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}"))).isNotNull().alias("_named"),
    )
    # The only element of a wrapped text that passes is the record itself.
    single = (F.size(F.try_variant_get("_wrapped", "$", "array<variant>")) == 1) & F.col("_named") \
        & F.try_variant_get("_wrapped", "$[0]", "map<string,variant>").isNotNull()
    checked = parsed.select("*", F.coalesce(~single, F.lit(True)).alias("_malformed"))
    found = [F.when(~F.col("_malformed"), F.variant_get("_wrapped", f"$[0]{path[1:]}", "string")).alias(name)
             for name, path in paths.items()]
    return checked.select(*df.columns, "_malformed", *found)


def _convert(df: DataFrame, text_col: str, paths: dict[str, str], schema) -> StagingResult:
    """Stage the records of ``text_col``; ``paths`` has the JSON path of each column of ``schema``.

    The result leaves as one generated row per record.  Spark would otherwise move a filter on
    the reason below the conversion and put the whole parsing in place of each column in it.
    """
    sources = {name: f"_text_{name}" for name in paths}
    texts = _texts(df, text_col, {sources[name]: path for name, path in paths.items()})
    result = annotate(texts, sources, schema, True, df.columns, malformed="_malformed")
    annotated = result.annotated.select(F.inline(F.array(F.struct(*result.annotated.columns))))
    return StagingResult(annotated, result.columns)


def stage_log_lines(lines: DataFrame, paths: list[str], text_col: str = "line") -> StagingResult:
    """Stage raw log lines: the i-th JSON path feeds the i-th ``staging_events`` column.

    Blank lines must be filtered by the caller (they are neither accepted nor
    rejected).  Other carried columns of ``lines`` stay available for the
    quarantine under ``_raw_<name>``.
    """
    fields = schemas.STAGING_EVENTS.fields
    if len(paths) != len(fields):
        raise ValueError(f"{len(paths)} JSON paths for {len(fields)} staging columns")
    return _convert(lines, text_col, {f.name: p for f, p in zip(fields, paths)}, schemas.STAGING_EVENTS)


def stage_song_files(files: DataFrame, body_col: str = "body") -> StagingResult:
    """Stage raw catalogue files by key name; each body must hold one JSON object."""
    return _convert(files, body_col, {f.name: f"$['{f.name}']" for f in schemas.STAGING_SONGS.fields}, schemas.STAGING_SONGS)
