from pyspark.sql import types as T

from panelcast.operators.quality import column_profile, missing_periods, validate_columns
from panelcast.plans.fact import validation_report
from panelcast.plans.ingest import next_gameweek


def test_validation_counts_without_dropping(spark):
    expected = T.StructType([T.StructField("gameweek", T.LongType()), T.StructField("minutes", T.LongType()),
                             T.StructField("name", T.StringType())])
    df = spark.createDataFrame([(0, 10), (39, None), (5, 3), (None, 1)], "gameweek long, minutes long")
    out = {(r.column_name, r.rule): r.violations for r in
           validate_columns(df, expected, nullable=["gameweek"], ranges={"gameweek": (1, 38)}).collect()}
    assert out[("gameweek", "range")] == 2
    assert out[("minutes", "not_null")] == 1
    assert out[("name", "present")] == 1 and out[("name", "type")] == 1
    assert ("gameweek", "not_null") not in out


def test_fact_validation_has_129_rules(spark):
    from panelcast.sources.schemas import FACT_TABLE

    empty = spark.createDataFrame([], FACT_TABLE)
    rows = validation_report(empty).collect()
    assert len(rows) == 129 and all(r.violations == 0 for r in rows)


def test_missing_periods(spark):
    df = spark.createDataFrame([(1, 1), (1, 4), (1, 5), (2, 3), (2, None), (3, 7)], "p long, g long")
    got = sorted(tuple(r) for r in missing_periods(df, ["p"], "g").collect())
    assert got == [(1, 2), (1, 3)]


def test_profile(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "x long, y string")
    got = [tuple(r) for r in column_profile(df).orderBy("position").collect()]
    assert got == [("x", "bigint", 1, 2, 2), ("y", "string", 2, 2, 2)]


def test_next_gameweek(spark):
    fx = spark.createDataFrame([(3, True), (5, False), (None, False), (4, None)], "event long, started boolean")
    assert next_gameweek(fx).first()[0] == 5
    none_left = spark.createDataFrame([(3, True)], "event long, started boolean")
    assert next_gameweek(none_left).first()[0] is None
