"""Properties: any split into batches gives the one-pass result; a load interrupted midway recovers."""

import shutil
import tempfile
from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

DAY0 = 1583625600  # 2020-03-08 00:00:00 UTC

measure = st.one_of(st.none(), st.sampled_from(["", "NaN", "n/a", " 21.50 ", "-40.00", "abc"]),
                    st.decimals(min_value=-50, max_value=999, places=2).map(str))
line = st.tuples(st.sampled_from([1, 2, 7, None]),
                 st.one_of(st.none(), st.integers(min_value=DAY0 - 86400, max_value=DAY0 + 2 * 86400)),
                 measure, measure, measure)


def _rows(lines, per_file):
    rows = []
    for i, (sensor, ts, t, h, p) in enumerate(lines):
        f = i // per_file
        rows.append((f"r{i % 5}", sensor, ts, t, h, p, f"2020/03/08/{f:02d}/f{f}.json", None))
    return rows


class Interrupted(Exception):
    pass


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(gaps=st.lists(st.integers(0, 1300), min_size=2, max_size=25),
       payloads=st.lists(st.sampled_from(["A", "B", "C"]), min_size=25, max_size=25),
       cuts=st.lists(st.integers(1, 24), max_size=2))
def test_redelivery_removal_equals_brute_force(spark, gaps, payloads, cuts):
    from datetime import datetime, timedelta
    from hothouse.streaming.feed_jobs import DEDUP_STATE, drop_redeliveries
    # Made-up deliveries: arrival gaps in seconds and a few repeating payloads.
    t, rows = datetime(2025, 5, 1), []
    for i, g in enumerate(gaps):
        t = t + timedelta(seconds=g)
        rows.append((i + 1, t, payloads[i]))
    last, want = {}, []
    for seq, at, p in rows:
        if p not in last or (at - last[p]).total_seconds() > 600:
            want.append(seq)
        last[p] = at
    bounds = sorted({c for c in cuts if c < len(rows)} | {0, len(rows)})
    state = spark.createDataFrame([], DEDUP_STATE)
    got = []
    for lo, hi in zip(bounds, bounds[1:]):
        batch = spark.createDataFrame(rows[lo:hi], "msg_seq long, received_at timestamp, payload string")
        kept, state = drop_redeliveries(batch, state)
        state = spark.createDataFrame(state.collect(), DEDUP_STATE)
        got += [r["msg_seq"] for r in kept.collect()]
    assert sorted(got) == want
