"""One call takes the records of many addresses or permits, and leaves one state for them."""

from types import SimpleNamespace

import pandas as pd

from parcelwise.streaming import episodes, stalled


def no_state(watermark_ms=0):
    kept = []
    return SimpleNamespace(
        exists=False, hasTimedOut=False, getCurrentWatermarkMs=lambda: watermark_ms, setTimeoutTimestamp=lambda at: None,
        update=kept.append, kept=kept,
    )


def test_one_call_finds_the_episodes_of_many_addresses():
    days = pd.DataFrame({"address": ["A", "B", "A", "A"], "issue_day": [10, 20, 100, 191], "permit_number": ["p", "q", "r", "p"]})
    state = no_state()
    found = pd.concat(episodes._update((0,), iter([days]), state))
    assert sorted(found[["address", "first_day", "last_day", "n_permits"]].itertuples(index=False, name=None)) == [
        ("A", 10, 100, 2), ("A", 191, 191, 1), ("B", 20, 20, 1)
    ]
    assert len(state.kept) == 1


def test_one_call_watches_many_permits():
    half_year = stalled.PATIENCE_DAYS * stalled.DAY_US
    rows = pd.DataFrame({
        "permit_number": ["p", "q", "q", "r"], "job_category": ["a", "b", None, "c"], "address": ["1 Elm", "2 Elm", None, "3 Elm"],
        "is_news": [False, False, True, False], "received_us": [0, 0, half_year, half_year],
    })
    state = no_state(watermark_ms=half_year // 1000)
    found = pd.concat(stalled._watch((0,), iter([rows]), state))
    assert list(found.itertuples(index=False, name=None)) == [("p", "a", "1 Elm", 0)]
    assert len(state.kept) == 1
