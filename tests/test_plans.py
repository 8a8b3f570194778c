"""Shape of the clean-history plan: the fetch log is shuffled only on the
element key, and the per-player window reuses that partitioning."""

import os
import re

from panelcast.plans import histories


def test_history_plan_shuffles_by_element_only(spark, data_root):
    df = histories.player_histories(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert keys and set(keys) <= {"element", "id"}, keys
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "posexplode" in plan and "WindowGroupLimit" in plan


def test_training_rows_shuffle_the_fact_table_at_most_once(spark, data_root):
    from panelcast.plans import fact, features

    rows = features.training_rows(fact.fact_table_frames(spark, os.path.join(data_root, "sf0.001")))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # At most one shuffle of the fact table, by player, for the player windows;
    # team form is joined by broadcast.
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert keys in ([], ["player_id"]), keys
    assert plan.count("BroadcastHashJoin") == 2
