"""Connected components of link tables."""

from __future__ import annotations

from orderlens.llm import components


def test_shuffles_behind_the_links_are_released_before_the_rounds(spark, monkeypatch):
    steps, state = [], components._state
    monkeypatch.setattr(components, "release_shuffles", lambda session: steps.append("release"))
    monkeypatch.setattr(components, "_state", lambda edges: steps.append("round") or state(edges))
    links = spark.createDataFrame([(1, 2), (2, 3), (7, 8)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(links, "a", "b").collect()}
    assert found == {1: 1, 2: 1, 3: 1, 7: 7, 8: 7}
    assert steps[0] == "release" and steps.count("release") == 1
