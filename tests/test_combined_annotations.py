"""The combined annotation table and the report written beside it."""

from __future__ import annotations

import tempfile

from omicsweave.plans import annotations as ann
from omicsweave.sources.tables import read_table
from tests.conftest import table_dir


def test_features_without_a_compound_are_reported_beside_the_table(spark):
    folder = table_dir("sf0.001")
    features = ann.confident_annotations(read_table(spark, folder, "ms_alignments"))
    lookup = ann.structure_lookup(read_table(spark, folder, "compound_structures"))
    out = tempfile.mkdtemp(prefix="annotations-")
    combined = ann.write_combined_annotations(spark, features, lookup, out)
    unmatched = combined.where("matched_inchikey is null").groupBy("source_file").count()
    reported = spark.read.parquet(f"{out}/unmapped")
    assert reported.count() == features.select("source_file").distinct().count()
    got = {r["source_file"]: r["n_unmapped"] for r in reported.where("n_unmapped > 0").collect()}
    assert got == {r["source_file"]: r["count"] for r in unmatched.collect()} and got
