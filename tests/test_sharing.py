"""The pseudonymous copy of the log against the log itself."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.compare import bag
from tests.conftest import data_dir
from tunestar.plans.sharing import pseudonymise_log
from tunestar.sources.tables import listen_events


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_copy_links_records_and_hides_rare_places(spark, scale):
    events = listen_events(spark, data_dir(scale))
    log = events.collect()
    copy = pseudonymise_log(events, "a secret made up for the test").collect()
    users = defaultdict(set)
    for r in log:
        if r.userId is not None:
            users[r.location].add(r.userId)

    def rows(table, user, session, place):
        return bag((r.ts, r.page, r.level, r.gender, r.song, r.artist, r.length, r[user] is None, r[session] is None, place(r)) for r in table)

    assert rows(copy, "listener", "session", lambda r: r.location) == rows(
        log, "userId", "sessionId", lambda r: r.location if len(users[r.location]) >= 10 else None
    )
    for old, new in (("userId", "listener"), ("sessionId", "session")):
        assert sorted(Counter(r[old] for r in log).values()) == sorted(Counter(r[new] for r in copy).values())
    again, other = ({r.listener for r in pseudonymise_log(events, s).collect()} - {None} for s in ("a secret made up for the test", "another"))
    assert again == {r.listener for r in copy} - {None} and not again & other


def test_an_empty_secret_is_refused(spark):
    with pytest.raises(ValueError, match="secret"):
        pseudonymise_log(listen_events(spark, data_dir("sf0.001")), "")
