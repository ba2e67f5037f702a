"""Generated lines: the Spark dialects agree with plain-Python parsers.

Lines are assembled from fragments that stress the parsers (signs, suffixes,
NaN spellings, NA tokens, padding, quotes, empty fields). They are made up
for the test.
"""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barogram.functions.dialects import lenient_parse, strict_parse
from tests.python_parse import jtrim, strict, to_double

NUMBERS = ["1", "-2.5", "+4.5", "1e1", "3d", "2.f", ".5", "5.", "NaN", "-Infinity", "nan", "inf", "1_0", "0x1p3", "1e", "--1", "12.5E-3D"]
TOKENS = ["NA", " NA ", "na", "", "\\N", "\t", " 7 ", "\"North", "East\""]
TEXT = ["2020-01-01", " 2020-01-02 ", "", "\\N", "North", " South ", "Zürich", "NA", "a\tb"]

field = st.sampled_from(NUMBERS + TOKENS)
line = st.builds(
    lambda d, l, ms, tail: ",".join([d, l] + ms) + tail,
    st.sampled_from(TEXT),
    st.sampled_from(TEXT),
    st.lists(field, min_size=0, max_size=6),
    st.sampled_from(["", ",", ",,", " ", "\r", ",x,NA"]),
)


def lenient_ref(s: str):
    parts = s.split(",")
    text = lambda i: None if i >= len(parts) or parts[i] == "\\N" else parts[i]
    measure = lambda i: None if i >= len(parts) else to_double(jtrim(parts[i]))
    return (text(0), text(1), measure(2), measure(3), measure(4))


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(line, min_size=200, max_size=400))
def test_dialects_match_plain_python(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got_strict = {r.i: r for r in strict_parse(df, F.col("line"), keep=["i"], with_reason=True).collect()}
    got_lenient = {r.i: r for r in lenient_parse(df, F.col("line"), keep=["i"]).collect()}
    for i, s in enumerate(lines):
        exp = strict(s)
        g = got_strict[i]
        assert (g.status, g.reason) == exp[:2], s
        assert all(same(a, b) for a, b in zip((g.date, g.location, g.min_temp, g.max_temp, g.rainfall), exp[2:])), s
        gl = got_lenient[i]
        assert all(same(a, b) for a, b in zip((gl.date, gl.location, gl.min_temp, gl.max_temp, gl.rainfall), lenient_ref(s))), s
