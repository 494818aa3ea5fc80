"""Column functions against plain-Python versions of the same rules on generated text."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from retailstar.functions import parse as P
from retailstar.functions import text as T

# Python's own white-space set (str.isspace), written as code points.
PY_SPACE = "".join(chr(c) for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 0x85, 0xA0, 0x1680,
                                    *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
assert all(c.isspace() for c in PY_SPACE)


def py_title(s):
    if s is None:
        return None
    out = "".join(r[:1].upper() + r[1:].lower() if r[:1].isalpha() else r
                  for r in re.findall(r"[^\W\d_]+|(?:[\W\d_])+", s.strip(PY_SPACE)))
    return None if out == "Nan" else out


def py_money(s):
    if s is None:
        return None
    t = s.translate({ord(c): None for c in "$,₱"}).strip(PY_SPACE)
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    try:
        d = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("100000000") else None


text = st.text(alphabet=st.sampled_from(list("aZéß_- 1.") + ["\xa0", "\u3000", "\u2009", "\x1f", "\t",
                                                            "Ω", "$", ",", "₱", "9"]), max_size=12)
money = st.one_of(st.none(), st.from_regex(r"[$₱]?-?[0-9]{1,6}(,[0-9]{3})?(\.[0-9]{1,3})?", fullmatch=True), text)

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.one_of(st.none(), text), min_size=50, max_size=200))
def test_strip_and_title_case(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(T.strip_text("v").alias("s"), T.title_case("v").alias("t")).collect()
    for v, r in zip(values, got):
        assert r["s"] == (None if v is None else v.strip(PY_SPACE))
        assert r["t"] == py_title(v), v


@SETTINGS
@given(st.lists(money, min_size=50, max_size=200))
def test_money(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(P.to_money(P.parse_money("v")).alias("m")).collect()
    for v, r in zip(values, got):
        assert r["m"] == py_money(v), v


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def py_ts(s):
    import datetime as dt
    if s is None:
        return None
    t = s.strip(PY_SPACE)
    m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{1,2}):(\d{2})(?::(\d{2}))?)?", t)
    if m:
        y, mo, d, h, mi, se = (int(x) if x else 0 for x in m.groups())
    else:
        m = re.fullmatch(r"(\d{1,2})/(\d{1,2})/(\d{4})", t)
        if m:
            mo, d, y = map(int, m.groups())
            h = mi = se = 0
        else:
            m = re.fullmatch(r"([A-Za-z]{3})[A-Za-z]*\.? +(\d{1,2}), *(\d{4})", t)
            if not m or m.group(1).title() not in MONTHS:
                return None
            mo, d, y = MONTHS.index(m.group(1).title()) + 1, int(m.group(2)), int(m.group(3))
            h = mi = se = 0
    try:
        return dt.datetime(y, mo, d, h, mi, se)
    except ValueError:
        return None


dates = st.builds(
    lambda y, mo, d, h, mi, form, pad: pad + (
        f"{y:04d}-{mo:02d}-{d:02d}" if form == 0 else
        f"{y:04d}-{mo:02d}-{d:02d} {h:02d}:{mi:02d}:{mi:02d}" if form == 1 else
        f"{y:04d}-{mo:02d}-{d:02d}T{h:02d}:{mi:02d}" if form == 2 else
        f"{mo}/{d}/{y}" if form == 3 else
        f"{MONTHS[(mo - 1) % 12]} {d}, {y}" if form == 4 else f"{d}.{mo}.{y}"),
    st.integers(1899, 2041), st.integers(0, 13), st.integers(0, 32), st.integers(0, 23), st.integers(0, 59),
    st.integers(0, 5), st.sampled_from(["", " ", "\t", "\xa0"]))


@SETTINGS
@given(st.lists(st.one_of(st.none(), dates, text), min_size=50, max_size=200))
def test_timestamps(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(P.parse_timestamp("v").alias("t")).collect()
    for v, r in zip(values, got):
        assert r["t"] == py_ts(v), v


def py_qty_lenient(s):
    m = re.search(r"[0-9]+", s or "")
    return int(m.group(0)) if m and int(m.group(0)) < 2 ** 31 else 1


@SETTINGS
@given(st.lists(st.one_of(st.none(), text, st.from_regex(r"[x-]?[0-9]{1,4}(\.[0-9])?(pcs|PC| pieces)?", fullmatch=True)),
                min_size=50, max_size=200))
def test_lenient_quantity(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(P.parse_quantity_lenient("v").alias("q")).collect()
    for v, r in zip(values, got):
        assert r["q"] == py_qty_lenient(v), v
