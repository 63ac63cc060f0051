"""Reports on how listeners move on, against SQL that states the same and against small logs made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from conftest import assert_same_rows, duck
from tunestar.plans import journeys
from tunestar.session import fresh_folder

REPORTS = {
    journeys.session_funnel_daily: journeys.SESSION_FUNNEL_DAILY_SQL,
    journeys.skip_proxy_by_song: journeys.SKIP_PROXY_BY_SONG_SQL,
    journeys.registration_cohort_activity: journeys.REGISTRATION_COHORT_ACTIVITY_SQL,
}


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
@pytest.mark.parametrize("folder", ["odd_dir", "small_dir"])
def test_same_as_sql(spark, request, report, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(report(spark, data_dir), duck(data_dir), REPORTS[report])


def test_a_play_before_home_is_no_step(spark):
    folder = fresh_folder(spark, "funnel")
    rows = [("1", 1, 10, 0, "NextSong"), ("1", 1, 20, 1, "Home"), ("2", 2, 10, 0, "Home"), ("2", 2, 10, 1, "NextSong"),
            ("3", 3, 10, 0, "Roll Advert"), ("3", 3, 30, 1, "Submit Upgrade"), ("", 4, 10, 0, "Home")]
    log = spark.createDataFrame(rows, "userId string, sessionId long, ts long, itemInSession long, page string")
    log.write.parquet(f"{folder}/listen_log.parquet")
    assert [tuple(r) for r in journeys.session_funnel_daily(spark, folder).collect()] == [
        (dt.date(1970, 1, 1), 3, 2, 1, 1, 0, 1 / 3, 0.0)
    ]
