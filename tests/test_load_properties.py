"""Generated log lines (made up for the test) loaded by Spark and by the
plain-Python statement of the rules must agree row for row."""

from __future__ import annotations

import json

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_bag, spark_rows
from tests.json_rules import EVENT_COLUMNS, classify
from tunestar.sources import json_load as J

TEXT = st.text(alphabet=st.sampled_from(list("ab é日 \t") + ["ø", "/"]), max_size=300)
NUMBERISH = st.one_of(
    st.integers(-(2**33), 2**33),
    st.integers(-5, 5).map(str),
    st.sampled_from(["7.5", "abc", "", "  ", "12a", "3000000000", " 42 "]),
    st.none(),
)
VALUE = {
    "string": st.one_of(TEXT, st.none()),
    "int": NUMBERISH,
    "double": st.one_of(st.floats(allow_nan=False, allow_infinity=False, width=32), st.none(), st.just("1.5")),
    "ts": st.one_of(st.integers(0, 2**41), st.none(), st.just("1546128000000")),
}


@st.composite
def log_line(draw):
    record = {}
    for name, kind, _ in EVENT_COLUMNS:
        if draw(st.booleans()):
            record[name] = draw(VALUE[kind])
    text = json.dumps(record, ensure_ascii=draw(st.booleans()))
    mangle = draw(st.sampled_from(["none", "none", "none", "dup", "tail", "cut", "blank"]))
    if mangle == "dup" and record:
        key = next(iter(record))
        text = text[:-1] + (", " if len(record) else "") + json.dumps(key) + ": 1}"
    elif mangle == "tail":
        text = text + ' {"x": 1}'
    elif mangle == "cut":
        text = text[: max(1, len(text) // 2)]
    elif mangle == "blank":
        text = " \t "
    return text


@settings(max_examples=8, deadline=None)
@given(st.lists(log_line(), min_size=20, max_size=60))
def test_generated_lines_follow_the_rules(spark, lines):
    rows = [("log_data/2019/01/2019-01-01-events-000.json", i + 1, t) for i, t in enumerate(lines)]
    df = spark.createDataFrame(rows, "path string, line_no int, line string")
    expected_ok = [v for _, _, t in rows for s, v in [classify(t, EVENT_COLUMNS)] if s == "accepted"]
    expected_bad = [(p, n, t) for p, n, t in rows if classify(t, EVENT_COLUMNS)[0] == "rejected"]
    assert_same_bag(spark_rows(J.load_staging_events(df)), expected_ok, "accepted")
    assert_same_bag(spark_rows(J.event_load_errors(df), ["path", "line_no", "line"]), expected_bad, "rejected")
