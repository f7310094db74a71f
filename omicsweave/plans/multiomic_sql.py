"""SQL restatements of the joins of protein groups and annotations with the reaction graph."""

from omicsweave.plans.annotations_sql import ANNOTATION_CTES
from omicsweave.plans.proteomics_sql import PROTEIN_CTES
from omicsweave.plans.reaction_graph_sql import GRAPH_CTES

NODE_LOOKUP_BY_NAME_SQL = GRAPH_CTES + ", " + ANNOTATION_CTES + """
, names AS (
  SELECT metabolite_name AS name FROM features
  UNION SELECT unnest(string_split(protein_names, ';')) FROM protein_groups
  UNION SELECT unnest(string_split(lower(gene_names), ';')) FROM protein_groups),
properties AS (
  SELECT name AS value, 'Metabolite' AS label, 'name' AS property, metaboliteID AS node_id FROM metabolite_nodes
  UNION ALL SELECT name, 'Reaction', 'name', reactionID FROM reaction_nodes
  UNION ALL SELECT name, 'Pathway', 'name', pathwayID FROM pathway_nodes
  UNION ALL SELECT product, 'Protein', 'product', proteinID FROM protein_nodes
  UNION ALL SELECT gene, 'Protein', 'gene', proteinID FROM protein_nodes)
SELECT n.name, p.label, p.property, p.node_id FROM names n JOIN properties p ON p.value = n.name
"""

PATHWAY_SAMPLE_QUANTIFICATION_SQL = GRAPH_CTES + ", " + PROTEIN_CTES.strip().removeprefix("WITH") + """
, members AS (
  SELECT DISTINCT i.pathway_id, k.protein_id
  FROM includes_edges i JOIN catalyzes_edges k ON k.reaction_id = i.reaction_id)
SELECT m.pathway_id, q.experiment_id, q.sample_name,
       (SELECT count(*) FROM members t WHERE t.pathway_id = m.pathway_id) AS n_proteins,
       count(DISTINCT m.protein_id) AS n_quantified
FROM members m
JOIN cyc_protein_accession a ON a.protein_id = m.protein_id
JOIN quant q ON q.uniprot_id = a.uniprot_id
GROUP BY m.pathway_id, q.experiment_id, q.sample_name
"""

REACTION_OMIC_EVIDENCE_SQL = GRAPH_CTES + ", " + ANNOTATION_CTES + ", " + PROTEIN_CTES.strip().removeprefix("WITH") + """
, metabolites AS (
  SELECT reaction_id, count(*) AS n_metabolites,
         count(*) FILTER (WHERE metabolite_id IN (
           SELECT metaboliteID FROM metabolite_nodes WHERE name IN (SELECT metabolite_name FROM features))) AS n_detected
  FROM contains_edges GROUP BY reaction_id),
proteins AS (
  SELECT reaction_id, count(*) AS n_proteins,
         count(*) FILTER (WHERE protein_id IN (
           SELECT protein_id FROM cyc_protein_accession WHERE uniprot_id IN (SELECT uniprot_id FROM quant))) AS n_quantified
  FROM catalyzes_edges GROUP BY reaction_id)
SELECT reaction_id, n_metabolites, n_detected, n_proteins, n_quantified
FROM metabolites JOIN proteins USING (reaction_id) WHERE n_detected > 0 AND n_quantified > 0
"""

# Every step of the recursion holds all metabolites available so far; the last one is the result.
PRODUCIBLE_METABOLITES_SQL = GRAPH_CTES.replace("WITH", "WITH RECURSIVE", 1) + ", " + ANNOTATION_CTES + ", " + PROTEIN_CTES.strip().removeprefix("WITH") + """
, parts AS MATERIALIZED (
  SELECT reaction_id, metabolite_id, role FROM contains_edges WHERE reaction_id IN (
    SELECT reaction_id FROM catalyzes_edges WHERE protein_id IN (
      SELECT protein_id FROM cyc_protein_accession WHERE uniprot_id IN (SELECT uniprot_id FROM quant)))),
at_hand AS MATERIALIZED (
  SELECT metaboliteID AS metabolite_id FROM metabolite_nodes WHERE name IN (SELECT metabolite_name FROM features)
  UNION SELECT metabolite_id FROM contains_edges GROUP BY metabolite_id
        HAVING 100 * count(*) >= (SELECT count(*) FROM contains_edges)),
available AS (
  SELECT metabolite_id, 0 AS round, 0 AS step FROM at_hand
  UNION ALL (
  WITH running AS (
    SELECT p.reaction_id FROM parts p LEFT JOIN available a ON a.metabolite_id = p.metabolite_id
    WHERE p.role = 'reactant' GROUP BY p.reaction_id HAVING count(a.metabolite_id) = count(*)),
  made AS (
    SELECT DISTINCT metabolite_id FROM parts
    WHERE role = 'product' AND reaction_id IN (SELECT reaction_id FROM running)
      AND metabolite_id NOT IN (SELECT metabolite_id FROM available)),
  next AS (SELECT max(step) + 1 AS step FROM available)
  SELECT a.metabolite_id, a.round, next.step FROM available a, next WHERE EXISTS (SELECT * FROM made)
  UNION ALL SELECT made.metabolite_id, next.step, next.step FROM made, next))
SELECT metabolite_id, round FROM available WHERE step = (SELECT max(step) FROM available)
"""
