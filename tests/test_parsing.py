"""Lenient typing against a plain-Python statement of the same rules, on
generated text that is often almost valid."""

import math
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from noctua.functions.parsing import typed

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
SPACE = st.sampled_from(["", " ", "  ", "\t", "\n"])
INT_TEXT = st.one_of(
    st.integers(-3_000_000_000, 3_000_000_000).map(str),
    st.sampled_from(["+7", "-0", "007", "1.0", "1e3", "", "N/A", "12a", "--1", "2147483647",
                     "2147483648", "-2147483648", "-2147483649", "٣"]))
DOUBLE_TEXT = st.one_of(
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
    st.sampled_from(["NaN", "nan", "-NaN", "Infinity", "-infinity", "+INFINITY", "inf", "1.",
                     ".5", "1e-3", "1E+2", "1.5d", "0x10", "N/A", "", "-", "1,5", "1.2.3"]))
BOOL_TEXT = st.sampled_from(["True", "false", "T", "f", "YES", "y", "No", "N", "1", "0", "si",
                             "", "tru", "2", "oui"])
TS_TEXT = st.sampled_from(["2026-01-01 10:00:00", "2026-01-01T10:00:00", "2026-01-01 10:00",
                           "2026-01-01 10:00:00.123456", "2026-02-30 10:00:00",
                           "31/02/2026 25:61", "2026-01-01", "2026-1-1 10:00:00",
                           "2026-01-01 24:00:00", "20260101 100000", ""])


def py_int(text):
    t = text.strip(" \t\n\r\f\v") if text is not None else None
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    value = int(t)
    return value if -2**31 <= value < 2**31 else None


def py_double(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    low = t.lower()
    if low in ("nan", "+nan", "-nan"):
        return float("nan")
    if low in ("infinity", "+infinity"):
        return float("inf")
    if low == "-infinity":
        return float("-inf")
    if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    return None


def py_bool(text):
    if text is None:
        return None
    low = text.strip(" \t\n\r\f\v").lower()
    return True if low in ("true", "t", "yes", "y", "1") else (
        False if low in ("false", "f", "no", "n", "0") else None)


def py_ts(text):
    if text is None:
        return None
    t = text.strip(" \t\n\r\f\v")
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?", t):
        return None
    for fmt in ("%Y-%m-%d %H:%M:%S.%f", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M"):
        try:
            return datetime.strptime(t.replace("T", " "), fmt)
        except ValueError:
            continue
    return None


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@SETTINGS
@given(values=st.lists(st.tuples(SPACE, INT_TEXT, DOUBLE_TEXT, BOOL_TEXT, TS_TEXT, SPACE),
                       min_size=1, max_size=40))
def test_typing_matches_the_rules(spark, values):
    rows = [(a + i + b, a + d + b, a + x + b, a + t + b) for a, i, d, x, t, b in values]
    df = spark.createDataFrame(rows, "i string, d string, b string, t string")
    got = df.select(typed("i", "int"), typed("d", "double"), typed("b", "boolean"),
                    typed("t", "timestamp")).collect()
    for (i, d, b, t), r in zip(rows, got):
        assert same(r["i"], py_int(i)), (i, r["i"])
        assert same(r["d"], py_double(d)), (d, r["d"])
        assert same(r["b"], py_bool(b)), (b, r["b"])
        assert same(r["t"], py_ts(t)), (t, r["t"])


def test_text_columns_keep_their_spelling(spark):
    df = spark.createDataFrame([(" Gpon ",), ("",), (None,), ("Crítico",)], "s string")
    assert [r[0] for r in df.select(typed("s", "string")).collect()] == [" Gpon ", None, None,
                                                                        "Crítico"]
