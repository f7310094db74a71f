"""Each query against its SQL restatement in DuckDB, on the regular and the odd tables."""

from __future__ import annotations

import pytest

from omicsweave.plans import annotations as ann
from omicsweave.plans import annotations_sql as ann_sql
from omicsweave.plans import library_match as lm
from omicsweave.plans import multiomic as mo
from omicsweave.plans import multiomic_sql as mo_sql
from omicsweave.plans import protein_inference as pi
from omicsweave.plans import proteomics as pg
from omicsweave.plans import proteomics_graph as pgr
from omicsweave.plans import proteomics_sql as pg_sql
from omicsweave.plans import reaction_graph as rg
from omicsweave.plans import reaction_graph_sql as rg_sql
from tests.conftest import assert_same_rows, duck_connection, table_dir

CASES = {
    "reaction_omic_evidence": (mo.reaction_omic_evidence_from_tables, mo_sql.REACTION_OMIC_EVIDENCE_SQL),
    "producible_metabolites": (mo.producible_metabolites_from_tables, mo_sql.PRODUCIBLE_METABOLITES_SQL),
    "protein_inference": (pi.protein_inference_from_tables, pi.PROTEIN_INFERENCE_SQL),
    "inferred_quantification": (pi.inferred_quantification_from_tables, pi.INFERRED_QUANTIFICATION_SQL),
    "proteomics_graph": (pgr.proteomics_graph_from_tables, pgr.PROTEOMICS_GRAPH_SQL),
    "feature_library_match": (lm.feature_library_match_from_tables, lm.FEATURE_LIBRARY_MATCH_SQL),
    "node_lookup_by_name": (mo.node_lookup_by_name_from_tables, mo_sql.NODE_LOOKUP_BY_NAME_SQL),
    "pathway_sample_quantification": (
        mo.pathway_sample_quantification_from_tables,
        mo_sql.PATHWAY_SAMPLE_QUANTIFICATION_SQL,
    ),
    "metabolite_nodes": (rg.metabolite_nodes_from_tables, rg_sql.METABOLITE_NODES_SQL),
    "reaction_nodes": (rg.reaction_nodes_from_tables, rg_sql.REACTION_NODES_SQL),
    "pathway_nodes": (rg.pathway_nodes_from_tables, rg_sql.PATHWAY_NODES_SQL),
    "protein_nodes": (rg.protein_nodes_from_tables, rg_sql.PROTEIN_NODES_SQL),
    "contains_edges": (rg.contains_edges_from_tables, rg_sql.CONTAINS_EDGES_SQL),
    "includes_edges": (rg.includes_edges_from_tables, rg_sql.INCLUDES_EDGES_SQL),
    "catalyzes_edges": (rg.catalyzes_edges_from_tables, rg_sql.CATALYZES_EDGES_SQL),
    "dropped_edge_rows": (rg.dropped_edge_rows_from_tables, rg_sql.DROPPED_EDGE_ROWS_SQL),
    "node_key_repeats": (rg.node_key_repeats_from_tables, rg_sql.NODE_KEY_REPEATS_SQL),
    "reaction_graph_build": (rg.reaction_graph_build_from_tables, rg_sql.REACTION_GRAPH_BUILD_SQL),
    "pathway_reaction_metabolite_counts": (
        rg.pathway_reaction_metabolite_counts_from_tables,
        rg_sql.PATHWAY_REACTION_METABOLITE_COUNTS_SQL,
    ),
    "pathway_metabolites": (rg.pathway_metabolites_from_tables, rg_sql.PATHWAY_METABOLITES_SQL),
    "metabolite_pathway_counts": (rg.metabolite_pathway_counts_from_tables, rg_sql.METABOLITE_PATHWAY_COUNTS_SQL),
    "pathway_proteins": (rg.pathway_proteins_from_tables, rg_sql.PATHWAY_PROTEINS_SQL),
    "hub_metabolites_top": (rg.hub_metabolites_top_from_tables, rg_sql.HUB_METABOLITES_TOP_SQL),
    "orphan_reactions": (rg.orphan_reactions_from_tables, rg_sql.ORPHAN_REACTIONS_SQL),
    "reaction_role_conflicts": (rg.reaction_role_conflicts_from_tables, rg_sql.REACTION_ROLE_CONFLICTS_SQL),
    "peptide_nodes": (pg.peptide_nodes_from_tables, pg_sql.PEPTIDE_NODES_SQL),
    "experiment_peptide_edges": (pg.experiment_peptide_edges_from_tables, pg_sql.EXPERIMENT_PEPTIDE_EDGES_SQL),
    "inference_edges": (pg.inference_edges_from_tables, pg_sql.INFERENCE_EDGES_SQL),
    "quantification_edges": (pg.quantification_edges_from_tables, pg_sql.QUANTIFICATION_EDGES_SQL),
    "protein_peptide_counts": (pg.protein_peptide_counts_from_tables, pg_sql.PROTEIN_PEPTIDE_COUNTS_SQL),
    "shared_peptides": (pg.shared_peptides_from_tables, pg_sql.SHARED_PEPTIDES_SQL),
    "protein_sample_intensity": (pg.protein_sample_intensity_from_tables, pg_sql.PROTEIN_SAMPLE_INTENSITY_SQL),
    "experiment_summary": (pg.experiment_summary_from_tables, pg_sql.EXPERIMENT_SUMMARY_SQL),
    "peptide_experiment_counts": (pg.peptide_experiment_counts_from_tables, pg_sql.PEPTIDE_EXPERIMENT_COUNTS_SQL),
    "protein_group_checks": (pg.protein_group_checks_from_tables, pg_sql.PROTEIN_GROUP_CHECKS_SQL),
    "protein_group_export": (pg.protein_group_export_from_tables, pg_sql.PROTEIN_GROUP_EXPORT_SQL),
    "structure_lookup": (ann.structure_lookup_from_tables, ann_sql.STRUCTURE_LOOKUP_SQL),
    "confident_annotations": (ann.confident_annotations_from_tables, ann_sql.CONFIDENT_ANNOTATIONS_SQL),
    "combined_annotations": (ann.combined_annotations_from_tables, ann_sql.COMBINED_ANNOTATIONS_SQL),
    "unmapped_annotation_report": (ann.unmapped_annotation_report_from_tables, ann_sql.UNMAPPED_ANNOTATION_REPORT_SQL),
    "library_compounds": (ann.library_compounds_from_tables, ann_sql.LIBRARY_COMPOUNDS_SQL),
    "library_crosswalk": (ann.library_crosswalk_from_tables, ann_sql.LIBRARY_CROSSWALK_SQL),
    "library_crosswalk_first_tie": (
        ann.library_crosswalk_first_tie_from_tables,
        ann_sql.LIBRARY_CROSSWALK_FIRST_TIE_SQL,
    ),
    "library_id_rank": (ann.library_id_rank_from_tables, ann_sql.LIBRARY_ID_RANK_SQL),
    "inchikey_multi_chebi": (ann.inchikey_multi_chebi_from_tables, ann_sql.INCHIKEY_MULTI_CHEBI_SQL),
    "compound_batch_counts": (ann.compound_batch_counts_from_tables, ann_sql.COMPOUND_BATCH_COUNTS_SQL),
    "annotation_library_support": (ann.annotation_library_support_from_tables, ann_sql.ANNOTATION_LIBRARY_SUPPORT_SQL),
    "annotation_metabolite_match": (mo.annotation_metabolite_match_from_tables, ann_sql.ANNOTATION_METABOLITE_MATCH_SQL),
    "annotated_pathway_coverage": (mo.annotated_pathway_coverage_from_tables, ann_sql.ANNOTATED_PATHWAY_COVERAGE_SQL),
}

_CONNECTIONS = {}


def _duck(folder):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_connection(table_dir(folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_its_sql_restatement(spark, name, folder):
    run, sql = CASES[name]
    result = run(spark, table_dir(folder))
    rel = _duck(folder).sql(sql)
    assert result.columns == rel.columns
    assert_same_rows(result, rel.fetchall())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_graph_csv_export_reads_back_contains_edges(spark, folder):
    result = rg.graph_csv_export_from_tables(spark, table_dir(folder))
    assert_same_rows(result, _duck(folder).sql(rg_sql.CONTAINS_EDGES_SQL).fetchall())
