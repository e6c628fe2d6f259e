"""Column functions: folding, lenient numbers and dates, half-even rounding."""

import datetime as dt
import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dayledger.functions.dates import DATE_LIKE, cell_date, parse_text_date
from dayledger.functions.numbers import DIGIT, parse_number
from dayledger.functions.rounding import exact_sum, round_half_even
from dayledger.functions.text import fold_text


def one(spark, expr, value, type_="string"):
    df = spark.createDataFrame([(value,)], f"v {type_}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("raw,folded", [
    (" Crédito: ", "CREDITO:"),
    ("m³", "M3"),
    ("Cr�dito", "CRDITO"),
    (None, ""),
    ("total  glp\n", "TOTAL GLP"),
    ("Ｔｏｔａｌ", "TOTAL"),
    ("ﬁn", "FIN"),
    ("½ tanque", "1⁄2 TANQUE"),
    ("Hora de finalización", "HORA DE FINALIZACION"),
])
def test_fold_text(spark, raw, folded):
    assert one(spark, fold_text, raw) == folded


def test_fold_collapses_white_space_as_python_does(spark):
    """Every run of up to three characters among white space, a control character and a letter."""
    marks = [" ", "\t", "\n", "\r", "\x1c", "\x1f", "\x07", "a"]
    texts = [f"x{''.join(m)}y" for n in (1, 2, 3) for m in itertools.product(marks, repeat=n)]
    rows = spark.createDataFrame([(t,) for t in texts], "v string").select("v", fold_text("v").alias("f")).collect()
    assert [r.f for r in rows] == [" ".join(r.v.upper().split()) for r in rows]


def test_fold_is_idempotent(spark):
    df = spark.createDataFrame([(" Crédito:\t x ",), ("m³",), ("ÀÉÎÕÜ ß",)], "v string")
    once = df.select(fold_text("v").alias("v"))
    twice = once.select(fold_text("v").alias("v"))
    assert [r.v for r in once.collect()] == [r.v for r in twice.collect()]


@pytest.mark.parametrize("text,number", [
    ("1,234.56", 1234.56), ("RD$ 1,234.50", 1234.5), ("1 234", 1.0), ("(250)", 250.0),
    ("-", None), ("", None), ("-12.5", -12.5), ("1e3", 1000.0), (" 1,000 ", 1000.0),
])
def test_parse_number(spark, text, number):
    assert one(spark, parse_number, text) == number


@pytest.mark.parametrize("text,day", [
    ("3/5/24", dt.date(2024, 5, 3)), ("5/13/24", dt.date(2024, 5, 13)), ("31/2/24", None),
    ("2024-05-03 10:00", dt.date(2024, 5, 3)), ("03-05-2024,", dt.date(2024, 5, 3)),
    ("1/2/2040", None), ("1/2/17", None), ("hola", None), (None, None),
])
def test_parse_text_date(spark, text, day):
    assert one(spark, parse_text_date, text) == day


def test_cell_dates_by_kind(spark):
    rows = [("number", None, 45880.0, None), ("number", None, 29999.0, None),
            ("date", None, None, dt.datetime(2024, 5, 3, 8, 0)),
            ("date", None, None, dt.datetime(2015, 1, 1)), ("text", "45880", None, None)]
    df = spark.createDataFrame(rows, "kind string, text string, num double, ts timestamp_ntz")
    got = [r.d for r in df.select(cell_date(F.col("kind"), F.col("text"), F.col("num"),
                                            F.col("ts")).alias("d")).collect()]
    assert got == [dt.date(2025, 8, 11), None, dt.date(2024, 5, 3), None, None]


@pytest.mark.parametrize("value,places,expected", [
    (2.5, 0, 2.0), (3.5, 0, 4.0), (-2.5, 0, -2.0), (0.125, 2, 0.12), (1.05, 1, 1.0), (None, 1, None),
])
def test_round_half_even(spark, value, places, expected):
    assert one(spark, lambda c: round_half_even(c, places), value, "double") == expected


def test_exact_sum_ignores_partitioning(spark):
    values = [0.1, 0.2, 0.3, 1e6 + 0.01, -0.05] * 200
    df = spark.createDataFrame([(v,) for v in values], "v double")
    totals = {df.repartition(n).agg(exact_sum("v").alias("s")).first().s for n in (1, 3, 7, 16)}
    assert len(totals) == 1


@pytest.mark.parametrize("raw,folded", [
    ("100 ㎥", "100 M3"), ("ﬁn ½", "FIN 1⁄2"), ("Ａｃｃｉóｎ", "ACCION"), ("\uac01", "\u1100\u1161\u11a8"),
    ("e\u0301a\ufffd", "EA"), ("№ 5 ㎏", "NO 5 KG"), ("\u3000x\u00a0 y", "X Y"), ("ﷺ!", "صلى الله عليه وسلم!"),
])
def test_fold_covers_every_decomposition(spark, raw, folded):
    assert one(spark, fold_text, raw, "string") == folded


# Text forms a number cell or a report may print, and how each reads (sign, commas, exponent,
# junk around the digits).
NUMBER_TEXT = st.one_of(
    st.decimals(min_value=-10**7, max_value=10**7, places=3, allow_nan=False).map(str),
    st.integers(0, 10**9).map(lambda n: f"{n:,}"),
    st.tuples(st.sampled_from(["RD$ ", "", "aprox. ", "("]), st.integers(0, 10**6),
              st.sampled_from(["", " gls", ")", ".5"])).map(lambda t: f"{t[0]}{t[1]}{t[2]}"),
    st.text("0123456789,.-eE+ ", max_size=8))


def python_reading(text: str):
    """The lenient reading written out in plain Python."""
    import re
    s = text.strip().replace("\xa0", "")
    if not s:
        return None
    whole = s.replace(",", "")
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", whole):
        return float(whole)
    m = re.search(r"-?\d[\d,]*\.?\d*", s)
    if m:
        try:
            return float(m.group(0).replace(",", ""))
        except ValueError:
            return None
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBER_TEXT, min_size=1, max_size=40))
def test_parse_number_matches_plain_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.n for r in df.select(parse_number(F.col("v")).alias("n")).collect()]
    assert got == [python_reading(t) for t in texts]


DATE_TEXT = st.one_of(
    st.tuples(st.integers(0, 40), st.integers(0, 14), st.integers(0, 2040),
              st.sampled_from(["/", "-"]), st.sampled_from(["", " 10:30", ",x"]))
    .map(lambda t: f"{t[0]}{t[3]}{t[1]}{t[3]}{t[2] % 100 if t[2] % 3 else t[2]}{t[4]}"),
    st.dates(dt.date(2010, 1, 1), dt.date(2035, 12, 31)).map(lambda d: d.isoformat()))


def python_date(text: str):
    """The text-date rules written out with the standard library."""
    import re
    head = re.split(r"[ ,]", text.strip())[0]
    for fmt in ("%Y-%m-%d", "%d/%m/%Y", "%d/%m/%y", "%d-%m-%Y", "%d-%m-%y", "%m/%d/%Y",
                "%m/%d/%y"):
        try:
            d = dt.datetime.strptime(head, fmt).date()
        except ValueError:
            continue
        if 2018 <= d.year <= 2031:
            return d
    return None


@settings(max_examples=5, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_parse_text_date_matches_the_standard_library(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "v string")
    got = [r.d for r in df.select(parse_text_date(F.col("v")).alias("d")).collect()]
    assert got == [python_date(t) for t in texts]


def test_texts_without_the_marks_of_a_date_or_number_are_not_parsed(spark):
    """Such texts, here made up, read as nothing either way."""
    texts = ["TOTAL GLP", "", None, "2026-3-4", " 5/6/26, 10:00", "a 7", "１２", "1-2", "-.5", "3/4/2026x", "+1e3", "7/8"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    read = df.select("i", parse_number(F.col("t")).alias("n"), parse_text_date(F.col("t")).alias("d"))
    assert [r.n for r in read.orderBy("i").collect()] == [None, None, None, 2026.0, 5.0, 7.0, None, 1.0, -0.5, 3.0,
                                                          1000.0, 7.0]
    assert [str(r.d) for r in read.orderBy("i").collect() if r.d] == ["2026-03-04", "2026-06-05"]
    plan = df.select(parse_number(F.col("t")), parse_text_date(F.col("t")))._jdf.queryExecution().optimizedPlan().toString()
    assert DATE_LIKE in plan and f", {DIGIT})" in plan
