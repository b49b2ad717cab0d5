from __future__ import annotations

import re

import pytest

from cupel import Workspace
from cupel.llm.components import with_components
from cupel.operators.skew import ROWS_PER_SAMPLE_SETTING
from cupel.session import temporary_conf, create_small_df
from tests.support import assert_rows, get_physical_plan


@pytest.mark.parametrize("hot_keys", [False, True])
def test_with_components_does_not_broadcast_nodes_edges_or_components(
    spark, space, monkeypatch, hot_keys
):
    plans, materialize = [], Workspace.materialize

    def materialize_spy(workspace, df):
        # AQE can switch to a broadcast join at runtime, so execute first and capture the final plan.
        df.collect()
        plans.append(get_physical_plan(df))
        return materialize(workspace, df)

    monkeypatch.setattr(Workspace, "materialize", materialize_spy)
    nodes = [*range(10), *[3] * 100]
    nodes_df = create_small_df(spark, enumerate(nodes), "id long, node long")
    edges_df = create_small_df(
        spark, [(n + 1, n) for n in range(7)], "node long, parent long"
    )
    attributes_df = create_small_df(
        spark, [(n, -n) for n in range(10)], "node long, fact long"
    )
    with temporary_conf(spark, ROWS_PER_SAMPLE_SETTING, "1" if hot_keys else "1000000"):
        components_df = space.materialize(
            with_components(space, nodes_df, edges_df, attributes_df)
        )

    expected = [(key, -node, 0 if node < 8 else node) for key, node in enumerate(nodes)]
    assert_rows(components_df.select("id", "fact", "component_id"), expected)
    joins = re.findall(r"(\w+Join)\S* \[(?:node|parent|root)#", "".join(plans))
    assert set(joins) == {"SortMergeJoin"}
    assert ("_salt" in plans[-1]) == hot_keys
