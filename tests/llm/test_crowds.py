"""Groups of similar sets are joined as by comparing all pairs, whether one task settles them or not."""

import random

import pytest

from routepulse.llm.crowds import link_crowds


@pytest.mark.parametrize("task_members", [8, 4096])
def test_all_links_within_a_group_are_found(spark, task_members):
    pick = random.Random(2)
    sets = {}
    for i in range(90):  # a common core, with some items swapped for others of a small choice
        lost = set(pick.sample(range(60), pick.randint(0, 8)))
        sets[i] = (set(range(60)) - lost) | set(pick.sample(range(100, 130), len(lost)))
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = {i: i for i in sets}
    for _ in sets:
        for a, b in linked:
            expected[a] = expected[b] = min(expected[a], expected[b])
    members = [(1, i, i, len(s), list(s ^ sets[0])) for i, s in sets.items()]
    members = spark.createDataFrame(members, "`group` long, id long, root long, n long, items array<long>")
    found = link_crowds(members, members.select("id", "root"), 85, task_members=task_members)
    assert 1 < len(set(expected.values())) < 80 and {r.id: r.root for r in found.collect()} == expected
