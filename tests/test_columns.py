import pytest
from pyspark.sql import functions as F

from panelcast.functions.columns import effective_team_id, label_weight, name_hash, parse_decimal, time_split


def test_name_hash_examples(spark):
    rows = [("Ada", "Lovelace"), ("Zoë", "Østergård"), ("a", "b"), (None, "x"), ("x", None), ("", "")]
    df = spark.createDataFrame(rows, "f string, s string")
    got = [r[0] for r in df.select(name_hash("f", "s")).collect()]
    assert got[:3] == [59949456, 30148610, 61558019]
    assert got[3] is None and got[4] is None
    assert got[5] == int("e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855", 16) % 10**8


def test_name_hash_is_sensitive_to_blanks_and_decomposed_accents(spark):
    rows = [("Zoë", "x"), ("Zoë", "x"), ("Zoë ", "x")]
    got = [r[0] for r in spark.createDataFrame(rows, "f string, s string").select(name_hash("f", "s")).collect()]
    assert len(set(got)) == 3


def test_effective_team_id(spark):
    df = spark.createDataFrame([(91,), (54,), (17,), (14,), (None,)], "c long")
    assert [r[0] for r in df.select(effective_team_id("c")).collect()] == [90, 102, 49, 14, None]


def test_label_weight_examples(spark):
    gws = [1, 4, 5, 6, 9, 10, 22, 38]
    df = spark.createDataFrame([(g,) for g in gws], "g long")
    got = [r[0] for r in df.select(label_weight("g")).collect()]
    assert got == pytest.approx([0.5, 1, 0.25, 0.4375, 1, 0.25, 0.25, 0.25])
    more = spark.createDataFrame([(2,), (3,), (39,), (None,)], "g long").select(label_weight("g")).collect()
    assert [r[0] for r in more][:2] == pytest.approx([2 / 3, 5 / 6])
    assert more[2][0] is None and more[3][0] is None


def test_time_split(spark):
    df = spark.createDataFrame([(g,) for g in range(1, 11)] + [(None,)], "g long")
    got = [r[0] for r in df.select(time_split("g", F.lit(10), 1, 0.8)).collect()]
    assert got == ["cold_start"] + ["train"] * 7 + ["test"] * 2 + [None]


def test_time_split_compares_in_double_precision(spark):
    # 0.7 * 90 is 62.99999999999999 in double precision, so gameweek 63 is test.
    df = spark.createDataFrame([(63,)], "g long")
    assert df.select(time_split("g", F.lit(90), 1, 0.7)).first()[0] == "test"


def test_parse_decimal(spark):
    df = spark.createDataFrame([(" 1.5 ",), ("",), ("abc",), ("NaN",), (None,), ("0.47",)], "t string")
    assert [r[0] for r in df.select(parse_decimal("t")).collect()] == [1.5, None, None, None, None, 0.47]


def test_parse_decimal_takes_finite_decimal_numbers_only(spark):
    texts = ["1.5d", "0x1p3", "Infinity", "1e999", "NaN", " -2.5 ", "3.", ".5", "1e2"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r.d for r in rows.select("i", parse_decimal("t").alias("d")).orderBy("i").collect()]
    assert got == [None, None, None, None, None, -2.5, 3.0, 0.5, 100.0]
