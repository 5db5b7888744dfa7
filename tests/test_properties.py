"""Property checks of the period-over-period change against plain Python."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripscope.functions.change import percent_change


def expected_changes(values: list) -> list:
    out = []
    for i, v in enumerate(values):
        prev = values[i - 1] if i else None
        if prev is None or prev == 0:
            out.append(None)
        else:
            out.append(((v - prev) if v is not None else 0) / prev * 100)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-5, max_value=50)), min_size=1, max_size=12))
def test_percent_change_matches_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v long")
    got = [r["c"] for r in df.select("i", percent_change("v", ["i"]).alias("c")).orderBy("i").collect()]
    want = expected_changes(values)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert (g is None and w is None) or (g is not None and w is not None and math.isclose(g, w, rel_tol=1e-12))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.text(alphabet='a,"\r 9', max_size=30), min_size=1, max_size=20))
def test_line_split_matches_python(spark, lines):
    from pyspark.sql import functions as F

    from tripscope.functions.lines import split_fields

    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, v string")
    got = [r["f"] for r in df.select("i", split_fields(F.col("v")).alias("f")).orderBy("i").collect()]
    assert got == [v.rstrip(",").split(",") for v in lines]


def _python_time(text: str):
    import re
    from datetime import datetime

    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


_time_texts = st.builds(
    lambda y, mo, d, h, mi, s: f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}",
    st.integers(1970, 2099), st.integers(0, 13), st.integers(0, 32),
    st.integers(0, 25), st.integers(0, 61), st.integers(0, 61),
)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(_time_texts, st.text(alphabet="0123456789-: ", max_size=20)), min_size=1, max_size=25))
def test_time_parsing_matches_python(spark, texts):
    from pyspark.sql import functions as F

    from tripscope.functions.lines import parse_trip_time

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r["p"] for r in df.select("i", parse_trip_time(F.col("t")).alias("p")).orderBy("i").collect()]
    assert got == [_python_time(t) for t in texts]
