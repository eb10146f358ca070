"""Property tests: bars against a brute-force Python computation on generated ticks."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from barforge.operators import bars, ticks
from tests.fixtures import T0, messages, tick_json

TICK = st.tuples(
    st.sampled_from(["AAA", "aaa", " AAA", ""]),                       # symbols as sent
    st.floats(min_value=-5, max_value=1e6, allow_nan=False, allow_infinity=False),
    st.floats(min_value=0, max_value=100, allow_nan=False, allow_infinity=False),
    st.integers(min_value=-3_000, max_value=6_000),                    # ms from T0
    st.integers(min_value=1, max_value=12),                            # trade ids, repeats allowed
)


def _brute_force(rows, seconds):
    out = {}
    for sym, price, qty, ms, tid in rows:
        t = T0 + ms
        end = (t // (seconds * 1000) + 1) * seconds * 1000
        out.setdefault((sym, end), []).append((tid, price, qty))
    result = {}
    for key, group in out.items():
        result[key] = (min(group)[1], max(p for _, p, _ in group), min(p for _, p, _ in group),
                       max(group)[1], sum(q for _, _, q in group))
    return result


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(TICK, min_size=1, max_size=25), seconds=st.sampled_from([1, 2]))
def test_bars_match_brute_force(spark, rows, seconds):
    vals = [tick_json(s, p, q, T0 + ms, tid) for s, p, q, ms, tid in rows]
    got = bars.ohlcv_bars(ticks.valid_ticks(messages(spark, vals), deduplicate=False), seconds).collect()
    want = _brute_force(rows, seconds)
    assert len(got) == len(want)
    for r in got:
        end_ms = int(r.event_ts.replace(tzinfo=None).timestamp() * 1000) if r.event_ts.tzinfo else \
            round((r.event_ts - r.event_ts.__class__(1970, 1, 1)).total_seconds() * 1000)
        w = want[(r.symbol, end_ms)]
        assert (r.open, r.high, r.low, r.close) == w[:4]
        assert math.isclose(r.vol, w[4], rel_tol=1e-9, abs_tol=1e-9)
        assert r.low <= r.open <= r.high and r.low <= r.close <= r.high
