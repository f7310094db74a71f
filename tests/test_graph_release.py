"""Full releases of a graph: changes, repeats, stops and the way back."""

from __future__ import annotations

import pytest

from omicsweave.operators.graph import EdgeSpec, NodeSpec
from omicsweave.plans.graph_load import FileRows
from omicsweave.plans.graph_release import apply_release, read_release
from omicsweave.session import work_dir
from omicsweave.sources.graph_store import GraphStore

NODES = [NodeSpec("Thing", "thing", ("id",), (("name", "name"), ("size", "size")), numeric=("size",))]
EDGES = [EdgeSpec("NEAR", "NEAR", "Thing", "a", "Thing", "b", ("role",))]


def files(spark, things, near):
    return {
        "Thing": FileRows(spark.createDataFrame(things, "id string, name string, size string, line int"), ("line",)),
        "NEAR": FileRows(spark.createDataFrame(near, "a string, b string, role string, line int"), ("line",)),
    }


@pytest.fixture(scope="module")
def releases(spark):
    one = files(
        spark,
        [("1", "one", "NaN", 1), ("2", None, "2", 2), ("3", "three", "3", 3), ("4", "", None, 4), ("1", "later", "9", 5)],
        [("1", "2", "x", 1), ("1", "3", None, 2), ("2", "3", "x", 3), ("1", "9", "x", 4)],
    )
    two = files(
        spark,
        [("1", "one", "NaN", 7), ("2", "", "2", 2), ("4", "", None, 4), ("9", "nine", "9", 5)],
        [("1", "2", "y", 1), ("1", "3", None, 2), ("2", "3", "x", 3), ("1", "9", "x", 4)],
    )
    return one, two


def found(changes):
    rows = [tuple(row) for row in changes.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


FORWARD = {
    ("Thing", "2", "", "changed"), ("Thing", "3", "", "removed"), ("Thing", "9", "", "added"),
    ("NEAR", "1", "2", "changed"), ("NEAR", "1", "3", "removed"), ("NEAR", "2", "3", "removed"), ("NEAR", "1", "9", "added"),
}


def test_changes_repeats_and_the_way_back(spark, releases):
    one, two = releases
    store = GraphStore(spark, work_dir(spark, "test_releases"))
    assert {row[3] for row in found(apply_release(store, NODES, EDGES, one))} == {"added"}
    assert found(apply_release(store, NODES, EDGES, two)) == FORWARD
    assert found(apply_release(store, NODES, EDGES, two)) == FORWARD and len(store.deliveries()) == 2
    assert sorted(map(tuple, read_release(store, "NEAR").collect())) == [("1", "2", "y"), ("1", "9", "x")]
    back = {"added": "removed", "removed": "added", "changed": "changed"}
    assert found(apply_release(store, NODES, EDGES, one)) == {(*row[:3], back[row[3]]) for row in FORWARD}


def test_stopped_release_stays_invisible_and_is_resumed(spark, releases, monkeypatch):
    one, two = releases
    store = GraphStore(spark, work_dir(spark, "test_releases"))
    apply_release(store, NODES, EDGES, one, "one")
    add = GraphStore.add

    def stop_at_edges(self, table, entry, rows):
        if table == "NEAR":
            raise RuntimeError("stopped")
        add(self, table, entry, rows)

    with monkeypatch.context() as patch:
        patch.setattr(GraphStore, "add", stop_at_edges)
        with pytest.raises(RuntimeError, match="stopped"):
            apply_release(store, NODES, EDGES, two, "two")
    assert {row.thing for row in read_release(store, "Thing").collect()} == {"1", "2", "3", "4"}
    assert found(apply_release(store, NODES, EDGES, two, "two")) == FORWARD
