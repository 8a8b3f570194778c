"""Keep-first and latest-record selection on small tables with ties, NULL
keys and a key holding most of the rows."""

from panelcast.operators.dedup import keep_first, latest_per_key


def test_latest_per_key_compares_columns_left_to_right(spark):
    rows = [(1, 5, 10), (1, 5, 12), (1, 4, 99), (2, 1, 1), (None, 3, 3), (None, 7, 0)]
    hot = [(3, t, t) for t in range(500)]
    df = spark.createDataFrame(rows + hot, "k long, at long, id long").repartition(6)
    got = {r.k: (r.at, r.id) for r in latest_per_key(df, "k", ["at", "id"]).collect()}
    assert got == {1: (5, 12), 2: (1, 1), None: (7, 0), 3: (499, 499)}


def test_keep_first_takes_smallest_order_value_per_key(spark):
    rows = [(1, 1, 2, "b"), (1, 1, 0, "a"), (1, 2, 5, "c"), (1, None, 3, "d"), (1, None, 1, "e")]
    df = spark.createDataFrame(rows, "p long, g long, pos long, v string").repartition(3)
    got = sorted((r.g if r.g is not None else -1, r.v) for r in keep_first(df, ["p", "g"], ["pos"]).collect())
    assert got == [(-1, "e"), (1, "a"), (2, "c")]
