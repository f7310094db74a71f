"""Alignment exports under the instrument's headers, with a delivered lookup file."""

from __future__ import annotations

import pytest

from omicsweave.plans.instrument_annotations import HEADERS, load_annotations, read_compound_lookup, read_instrument_alignments
from omicsweave.sources.graph_store import GraphStore

PREAMBLE = "made up\n\nfor\ttests\n-\n"


def write(folder, name, headers, *rows):
    folder.mkdir(exist_ok=True)
    (folder / name).write_text(PREAMBLE + "\n".join("\t".join(row) for row in [headers, *rows]) + "\n", encoding="utf-8")


def test_features_are_linked_and_reported(spark, tmp_path):
    headers, files = [*HEADERS.values()], tmp_path / "files"
    write(files, "a.txt", headers, ["1", "2.5", "100", "sugar", "", "", "", "K1"], ["2", "x", "", "w/o MS2: salt", "", "", "", "K1"], ["3", "", "", "fat", "", "", "", "k1"])
    # Columns in another order, one more column.
    write(files, "b.txt", ["Score", *headers[::-1]], ["9", "K1", "C6", "ok", "+H", "tea", "1", "2", "1"], ["9", "NA", "", "", "", "tea", "1", "2", "2"])
    (tmp_path / "lookup.csv").write_text("InChIKey,note,chebi_id\nK1,x,7\nK1,y,7\nK1,,8\nNA,,9\nK2,,\n")
    described = spark.createDataFrame([("a.txt", "A", "pos"), ("b.txt", "B", "neg"), ("c.txt", "C", "neg")], "file string, source_file string, ion_mode string")
    features = read_instrument_alignments(spark, str(files), described)
    lookup = read_compound_lookup(spark, str(tmp_path / "lookup.csv"))
    store = GraphStore(spark, str(tmp_path / "graph"))
    links = [("A", 1, "pos", "K1", 7), ("A", 1, "pos", "K1", 8), ("B", 1, "neg", "K1", 7), ("B", 1, "neg", "K1", 8)]
    for rows in (features, features.repartition(3)):
        assert sorted(map(tuple, load_annotations(store, rows, lookup).collect())) == links
    assert len(store.deliveries()) == 1 and store.read("Feature").count() == 3
    assert [tuple(row) for row in store.read("UNMAPPED").collect()] == [("A", 3, "k1")]
    with pytest.raises(ValueError, match="ion mode"):
        read_instrument_alignments(spark, str(files), described.where("file = 'a.txt'"))
    write(files, "c.txt", headers[1:])
    with pytest.raises(ValueError, match="Alignment ID"):
        read_instrument_alignments(spark, str(files), described)
