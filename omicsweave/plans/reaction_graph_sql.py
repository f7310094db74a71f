"""SQL restatements (DuckDB, over the input tables registered as views) for the reaction graph.

Each statement restates a query's result plainly, row for row, so tests can compare the
Spark jobs against an independent formulation.
"""

# First listing per id (smallest line_no) for every node file, and the edges between
# existing node ids, one per pair with the first listing's role.
GRAPH_CTES = r"""
WITH
metabolite_nodes AS (
  SELECT metabolite_id AS metaboliteID, metabolite_name AS name, chemical_formula,
         CASE WHEN trim(molecular_weight) = 'NaN' THEN CAST('NaN' AS DOUBLE)
              WHEN regexp_full_match(trim(molecular_weight), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                THEN CAST(trim(molecular_weight) AS DOUBLE)
         END AS molecular_weight
  FROM (SELECT *, row_number() OVER (PARTITION BY metabolite_id ORDER BY line_no) AS rn FROM cyc_metabolites)
  WHERE rn = 1),
reaction_nodes AS (
  SELECT reaction_id AS reactionID, reaction_name AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY reaction_id ORDER BY line_no) AS rn FROM cyc_reactions)
  WHERE rn = 1),
pathway_nodes AS (
  SELECT pathway_id AS pathwayID, pathway_name AS name
  FROM (SELECT *, row_number() OVER (PARTITION BY pathway_id ORDER BY line_no) AS rn FROM cyc_pathways)
  WHERE rn = 1),
protein_nodes AS (
  SELECT protein_id AS proteinID, product_name AS product, gene_name AS gene
  FROM (SELECT *, row_number() OVER (PARTITION BY protein_id ORDER BY line_no) AS rn FROM cyc_proteins)
  WHERE rn = 1),
counted_contains AS (
  SELECT * FROM cyc_reaction_metabolite
  WHERE reaction_id IN (SELECT reactionID FROM reaction_nodes)
    AND metabolite_id IN (SELECT metaboliteID FROM metabolite_nodes)),
contains_edges AS (
  SELECT reaction_id, metabolite_id, role
  FROM (SELECT *, row_number() OVER (PARTITION BY reaction_id, metabolite_id ORDER BY line_no) AS rn
        FROM counted_contains)
  WHERE rn = 1),
includes_edges AS (
  SELECT DISTINCT pathway_id, reaction_id FROM cyc_pathway_reaction
  WHERE pathway_id IN (SELECT pathwayID FROM pathway_nodes)
    AND reaction_id IN (SELECT reactionID FROM reaction_nodes)),
catalyzes_edges AS (
  SELECT DISTINCT protein_id, reaction_id FROM cyc_protein_reaction
  WHERE protein_id IN (SELECT proteinID FROM protein_nodes)
    AND reaction_id IN (SELECT reactionID FROM reaction_nodes)),
dropped AS (
  SELECT 'CONTAINS' AS edge_type, line_no, reaction_id AS source_id, metabolite_id AS target_id,
         NOT coalesce(reaction_id IN (SELECT reactionID FROM reaction_nodes), false) AS source_missing,
         NOT coalesce(metabolite_id IN (SELECT metaboliteID FROM metabolite_nodes), false) AS target_missing
  FROM cyc_reaction_metabolite
  UNION ALL
  SELECT 'INCLUDES', line_no, pathway_id, reaction_id,
         NOT coalesce(pathway_id IN (SELECT pathwayID FROM pathway_nodes), false),
         NOT coalesce(reaction_id IN (SELECT reactionID FROM reaction_nodes), false)
  FROM cyc_pathway_reaction
  UNION ALL
  SELECT 'CATALYZES', line_no, protein_id, reaction_id,
         NOT coalesce(protein_id IN (SELECT proteinID FROM protein_nodes), false),
         NOT coalesce(reaction_id IN (SELECT reactionID FROM reaction_nodes), false)
  FROM cyc_protein_reaction)
"""

METABOLITE_NODES_SQL = GRAPH_CTES + "SELECT * FROM metabolite_nodes"
REACTION_NODES_SQL = GRAPH_CTES + "SELECT * FROM reaction_nodes"
PATHWAY_NODES_SQL = GRAPH_CTES + "SELECT * FROM pathway_nodes"
PROTEIN_NODES_SQL = GRAPH_CTES + "SELECT * FROM protein_nodes"
CONTAINS_EDGES_SQL = GRAPH_CTES + "SELECT * FROM contains_edges"
INCLUDES_EDGES_SQL = GRAPH_CTES + "SELECT * FROM includes_edges"
CATALYZES_EDGES_SQL = GRAPH_CTES + "SELECT * FROM catalyzes_edges"
DROPPED_EDGE_ROWS_SQL = GRAPH_CTES + "SELECT * FROM dropped WHERE source_missing OR target_missing"

REACTION_GRAPH_BUILD_SQL = GRAPH_CTES + """
SELECT 'Metabolite' AS output, count(*) AS row_count FROM metabolite_nodes
UNION ALL SELECT 'Reaction', count(*) FROM reaction_nodes
UNION ALL SELECT 'Pathway', count(*) FROM pathway_nodes
UNION ALL SELECT 'Protein', count(*) FROM protein_nodes
UNION ALL SELECT 'CONTAINS', count(*) FROM contains_edges
UNION ALL SELECT 'INCLUDES', count(*) FROM includes_edges
UNION ALL SELECT 'CATALYZES', count(*) FROM catalyzes_edges
UNION ALL SELECT 'DROPPED', count(*) FROM dropped WHERE source_missing OR target_missing
"""

NODE_KEY_REPEATS_SQL = """
SELECT 'Metabolite' AS label, metabolite_id AS node_id, sum(n) AS n_rows, count(*) AS n_variants
FROM (SELECT metabolite_id, metabolite_name, chemical_formula, molecular_weight, count(*) AS n
      FROM cyc_metabolites GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'Reaction', reaction_id, sum(n), count(*)
FROM (SELECT reaction_id, reaction_name, count(*) AS n FROM cyc_reactions GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'Pathway', pathway_id, sum(n), count(*)
FROM (SELECT pathway_id, pathway_name, count(*) AS n FROM cyc_pathways GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) >= 2
UNION ALL
SELECT 'Protein', protein_id, sum(n), count(*)
FROM (SELECT protein_id, product_name, gene_name, count(*) AS n FROM cyc_proteins GROUP BY ALL)
GROUP BY 1, 2 HAVING sum(n) >= 2
"""

PATHWAY_REACTION_METABOLITE_COUNTS_SQL = GRAPH_CTES + """
SELECT i.pathway_id, count(DISTINCT c.reaction_id) AS n_reactions, count(DISTINCT c.metabolite_id) AS n_metabolites
FROM includes_edges i JOIN contains_edges c ON c.reaction_id = i.reaction_id
GROUP BY i.pathway_id
"""

PATHWAY_METABOLITES_SQL = GRAPH_CTES + """
SELECT i.pathway_id, c.metabolite_id, count(DISTINCT c.reaction_id) AS n_reactions
FROM includes_edges i JOIN contains_edges c ON c.reaction_id = i.reaction_id
GROUP BY i.pathway_id, c.metabolite_id
"""

METABOLITE_PATHWAY_COUNTS_SQL = GRAPH_CTES + """
SELECT c.metabolite_id, count(DISTINCT c.reaction_id) AS n_reactions, count(DISTINCT i.pathway_id) AS n_pathways
FROM contains_edges c LEFT JOIN includes_edges i ON i.reaction_id = c.reaction_id
GROUP BY c.metabolite_id
"""

PATHWAY_PROTEINS_SQL = GRAPH_CTES + """
SELECT i.pathway_id, k.protein_id, count(DISTINCT i.reaction_id) AS n_reactions
FROM includes_edges i JOIN catalyzes_edges k ON k.reaction_id = i.reaction_id
GROUP BY i.pathway_id, k.protein_id
"""

HUB_METABOLITES_TOP_SQL = GRAPH_CTES + """
SELECT CAST(row_number() OVER (ORDER BY n_reactions DESC, metabolite_id) AS INTEGER) AS rank,
       metabolite_id, name, n_reactions
FROM (SELECT c.metabolite_id, m.name, count(*) AS n_reactions
      FROM contains_edges c LEFT JOIN metabolite_nodes m ON m.metaboliteID = c.metabolite_id
      GROUP BY c.metabolite_id, m.name)
ORDER BY rank
LIMIT 20
"""

ORPHAN_REACTIONS_SQL = GRAPH_CTES + """
SELECT r.reactionID AS reaction_id,
       (SELECT count(*) FROM contains_edges c WHERE c.reaction_id = r.reactionID) AS n_metabolites
FROM reaction_nodes r
WHERE NOT EXISTS (SELECT 1 FROM includes_edges i WHERE i.reaction_id = r.reactionID)
"""

REACTION_ROLE_CONFLICTS_SQL = GRAPH_CTES + """
SELECT p.reaction_id, p.metabolite_id, p.n_roles, c.role AS kept_role
FROM (SELECT reaction_id, metabolite_id, count(DISTINCT role) AS n_roles
      FROM counted_contains GROUP BY reaction_id, metabolite_id HAVING count(DISTINCT role) >= 2) p
JOIN contains_edges c USING (reaction_id, metabolite_id)
"""
