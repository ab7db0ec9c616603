"""Randomised checks of the order-dependent operators on small made-up inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from tideline.plans.patterns import failure_alerts, three_in_a_row, three_times

BASE = dt.datetime(2026, 3, 2)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

events = st.lists(
    st.tuples(st.sampled_from(["o1", "o2"]), st.booleans(), st.integers(min_value=0, max_value=12)),
    min_size=1, max_size=14,
)


logins = st.lists(
    st.tuples(st.sampled_from(["u1", "u2"]), st.sampled_from(["fail", "fail", "success", "FAIL", None]),
              st.integers(min_value=0, max_value=6)),
    min_size=1, max_size=16,
)


@SETTINGS
@given(rows=logins)
def test_login_pattern_laws(spark, rows):
    df = spark.createDataFrame(
        [(u, seq, e, BASE + dt.timedelta(seconds=t)) for seq, (u, e, t) in enumerate(rows)],
        "user string, seq long, event_type string, ts timestamp",
    )
    in_row = {(r.first_seq, r.third_seq) for r in three_in_a_row(df).collect()}
    times = {(r.first_seq, r.third_seq) for r in three_times(df).collect()}
    alerts = {r.seq for r in failure_alerts(df).collect()}
    assert in_row <= times
    assert alerts == {third for _, third in in_row}
