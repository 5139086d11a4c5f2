import random

import numpy as np

from feira.llm.array_sums import sum_partition_arrays
from feira.llm.components import connected_components
from tests.llm.support import find_connected_components
from tests.support import collect_by_key


def test_connected_components_when_edges_exceed_task_limit(spark):
    rng = random.Random(1)
    path = rng.sample(range(1000), 300)
    edges = [
        *zip(path, path[1:]),
        *((5000, n) for n in range(2000, 2400)),
        (7, 7),
        (-1, 3000),
        (3000, -1),
    ]
    edges += [
        (rng.randrange(4000, 4300), rng.randrange(4000, 4300)) for _ in range(150)
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    result = connected_components(
        spark.createDataFrame([*edges, (None, 1)], "a long, b long"), task_edges=250
    )
    assert collect_by_key(result, "node", "component_id") == {
        node: root for node, root in expected.items() if node != root
    }


def test_sums_arrays_across_partitions(spark):
    def build_histogram(batches):
        counts = (
            np.bincount(batch["id"].to_numpy() % 20_000, minlength=30_000)
            for batch in batches
        )
        return sum(counts, np.zeros(30_000))

    assert (
        sum_partition_arrays(
            spark.range(60_000, numPartitions=5), 30_000, build_histogram
        ).tolist()
        == [3] * 20_000 + [0] * 10_000
    )
