"""A side is broadcast only when its counted size is within the limit."""

from panelcast.operators.joins import join_small


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_row_limit(spark):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(1000).withColumnRenamed("id", "k")
        small = spark.range(10).withColumnRenamed("id", "k")
        within = join_small(big, small, "k", max_rows=10)
        above = join_small(big, small, "k", max_rows=9)
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(above) and "SortMergeJoin" in _plan(above)
        assert within.count() == above.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
