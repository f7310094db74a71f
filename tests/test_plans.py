"""Physical plans: native expressions only, narrow multiset outputs, pruned scans, bounded windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from omicsweave.plans import annotations as ann
from omicsweave.plans import multiomic as mo
from omicsweave.plans import proteomics as pg
from omicsweave.plans import reaction_graph as rg
from tests.conftest import table_dir

QUERIES = {
    "contains_edges": rg.contains_edges_from_tables,
    "pathway_metabolites": rg.pathway_metabolites_from_tables,
    "metabolite_pathway_counts": rg.metabolite_pathway_counts_from_tables,
    "dropped_edge_rows": rg.dropped_edge_rows_from_tables,
    "reaction_role_conflicts": rg.reaction_role_conflicts_from_tables,
    "peptide_nodes": pg.peptide_nodes_from_tables,
    "inference_edges": pg.inference_edges_from_tables,
    "quantification_edges": pg.quantification_edges_from_tables,
    "protein_peptide_counts": pg.protein_peptide_counts_from_tables,
    "confident_annotations": ann.confident_annotations_from_tables,
    "library_id_rank": ann.library_id_rank_from_tables,
    "library_crosswalk_first_tie": ann.library_crosswalk_first_tie_from_tables,
    "annotated_pathway_coverage": mo.annotated_pathway_coverage_from_tables,
}


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_no_python_in_the_plan(spark, name):
    plan = plan_of(QUERIES[name](spark, table_dir("sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", ["inference_edges", "quantification_edges"])
def test_multiset_outputs_shuffle_once_for_the_dedupe(spark, name):
    plan = plan_of(QUERIES[name](spark, table_dir("sf0.01")))
    partitioning = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert len(partitioning) == 1
    assert re.search(r"\bexperiment_id#", partitioning[0]) and re.search(r"\bid#", partitioning[0])
    assert len(re.findall(r"\+- Exchange", plan)) == 1
    read_schema = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "fasta_headers" not in read_schema and "protein_names" not in read_schema


def unpartitioned_windows(plan: str) -> list[str]:
    """Window definitions whose first item is an order or a frame, so that one task gets all rows."""
    firsts = re.findall(r"windowspecdefinition\(([^,]*)", plan)
    return [first for first in firsts if re.search(r" (ASC|DESC) |specifiedwindowframe", first)]


def test_windows_are_partitioned(spark):
    everything = spark.range(5).select(F.row_number().over(Window.orderBy("id")))
    assert unpartitioned_windows(plan_of(everything))
    for name, run in QUERIES.items():
        assert not unpartitioned_windows(plan_of(run(spark, table_dir("sf0.01")))), name
