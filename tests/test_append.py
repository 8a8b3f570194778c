"""Extending a stored training table equals building it anew."""

import pytest
from pyspark.sql import functions as F

from panelcast.plans.fact import fact_table_frames
from panelcast.plans.features import training_rows
from panelcast.plans.maintenance import append_latest_gameweek
from panelcast.sources.store import write_table


@pytest.mark.parametrize("stored", ["two gameweeks behind", "newest gameweek half stored"])
def test_append_adds_every_missing_row(spark, sf001, tmp_path, stored):
    fact = fact_table_frames(spark, sf001).checkpoint()
    newest = fact.agg(F.max("gameweek")).first()[0]
    whole = training_rows(fact).checkpoint()
    before = {
        "two gameweeks behind": F.col("gameweek") < newest - 1,
        "newest gameweek half stored": (F.col("gameweek") < newest) | (F.col("player_id") % 2 == 0),
    }[stored]
    write_table(whole.where(before), str(tmp_path / "before"))
    after = append_latest_gameweek(spark, fact, str(tmp_path / "before"), str(tmp_path / "after"))
    assert 0 < whole.where(before).count() < whole.count()
    assert after.exceptAll(whole.select(*after.columns)).isEmpty()
    assert whole.select(*after.columns).exceptAll(after).isEmpty()
