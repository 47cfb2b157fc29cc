"""Connected components of links that are spread over many tasks."""

import pytest

from txlens.operators import components


@pytest.fixture()
def links(spark):
    """Two paths of 300 nodes, a link of a node to itself and one with a null end."""
    rows = [(start + (i * 7) % 300, start + (i * 7 + 7) % 300) for start in (0, 1000) for i in range(299)]
    return spark.createDataFrame([*rows, (5000, 5000), (5001, None)], "a bigint, b bigint").repartition(40)


def test_links_that_fit_into_one_task_take_no_rounds(links, monkeypatch):
    monkeypatch.setattr(components, "_to_smallest", lambda edges: pytest.fail("a round of shuffles for a few links"))
    found = {r.id: r.component for r in components.components(links).collect()}
    assert found == {start + i: start for start in (0, 1000) for i in range(300)}


def test_more_links_are_joined_in_rounds(links, monkeypatch):
    monkeypatch.setattr(components, "_LINKS", 50)
    found = components.components(links).collect()
    assert len(found) == 600 and {(r.id, r.component) for r in found} == {(start + i, start) for start in (0, 1000) for i in range(300)}
