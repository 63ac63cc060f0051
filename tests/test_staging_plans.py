"""Records are parsed once, whatever is asked of the staged rows."""

from __future__ import annotations

from tunestar.sources import json_text


def test_each_text_is_parsed_once(spark):
    files = spark.createDataFrame([('{"song_id": "SO1", "year": "x"}',)], "body string")
    staged = json_text.stage_song_files(files)
    for rows in (staged.annotated, staged.accepted, staged.rejected("_raw_body")):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        # Wrapped in an array and in an object, to find what isn't a single record.
        assert plan.count("parseJson") == 2
    assert [tuple(r) for r in staged.rejected("_raw_body").collect()] == [(files.first().body, "bad_value", "year")]
