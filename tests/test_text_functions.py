"""Strict integer parsing and trimming."""

from pyspark.sql import functions as F

from cinerank.functions.text import padded_integer, strip_trailing_commas, trim_controls, usable_integer


def test_usable_integers(spark):
    texts = ["5", "+5", "007", "-1", "-001", "-2", " 5", "5 ", "5\r", "1.5", "", "u123",
             "９", "99999999999", "2147483648", "+-1", "-0"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {
        r.t: (r.big, r.small)
        for r in df.select(
            "t", usable_integer("t", "bigint").alias("big"), usable_integer("t", "int").alias("small")
        ).collect()
    }
    for text, value in {"5": 5, "+5": 5, "007": 7, "-2": -2, "-0": 0}.items():
        assert got[text] == (value, value)
    for bad in ["-1", "-001", " 5", "5 ", "5\r", "1.5", "", "u123", "９", "+-1"]:
        assert got[bad] == (None, None), bad
    assert got["99999999999"] == (99999999999, None)
    assert got["2147483648"] == (2147483648, None)


def test_padded_integers_are_usable_integers_once_trimmed(spark):
    cores = ["5", "+5", "007", "-1", "-001", "-10", "-2", "-0", "", "-", "1.5", "1 2", "９", "2147483648", "u1"]
    texts = [before + core + after for core in cores for before in ("", " \t", "\x00\n", "\xa0") for after in ("", "\r", " \n ")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for kind in ("bigint", "int"):
        rows = df.select("t", padded_integer("t", kind).alias("got"), usable_integer(trim_controls("t"), kind).alias("want"))
        assert [r for r in rows.collect() if r.got != r.want] == []


def test_trim_controls_and_trailing_commas(spark):
    df = spark.createDataFrame([(" \t a b \r",), ("x,,",), ("x,,\r",), ("\x00y\x1f",)], "t string")
    rows = df.select(trim_controls("t").alias("trim"), strip_trailing_commas("t").alias("strip")).collect()
    assert [r.trim for r in rows] == ["a b", "x,,", "x,,", "y"]
    assert [r.strip for r in rows] == [" \t a b \r", "x", "x,,\r", "\x00y\x1f"]


def test_no_python_evaluation_in_parsing(spark):
    df = spark.createDataFrame([("5",)], "t string").select(usable_integer(F.col("t")))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
