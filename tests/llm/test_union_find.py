import random
from itertools import pairwise

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import reference_connected_components
from threadtide.llm.common.union_find import connected_components, union_edges


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_each_node_maps_to_min_node_in_its_component(edges):
    src, dst = np.array(edges, np.int64).reshape(-1, 2).T
    groups = reference_connected_components(range(30), edges)
    assert union_edges(np.arange(30), src, dst).tolist() == [
        min(groups[node]) for node in range(30)
    ]


def test_connected_components_handles_chains_and_hubs_across_partitions(
    spark, large_input_plans
):
    rng = random.Random(1)
    edges = [
        *pairwise(range(150)),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (7000, 7000),
        (-1, -2),
        (-2, -1),
    ]
    edges += [(rng.randrange(2000, 2100), rng.randrange(2000, 2100)) for _ in range(50)]
    labels = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    ).frame.collect()

    groups = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(node for node, _ in labels) == sorted(groups)
    assert all(component in groups[node] for node, component in labels)
    assert len({component for _, component in labels}) == len(
        {min(group) for group in groups.values()}
    )
