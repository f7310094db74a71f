"""SQL restatements (DuckDB, over the input tables registered as views) for protein-group tables.

The sample list is the one the protein-group table carries (its ``peptides_<sample>`` headers).
"""

# Samples of the protein-group table.
SAMPLES = ("ctrl_1", "ctrl_2", "ctrl_3", "heat_1", "heat_2", "heat_3", "cold_1", "cold_2", "cold_3", "pool")

_QUANT_UNION = "\n  UNION ALL ".join(
    f"SELECT experiment_id, protein_ids, lfq_intensity_{s} AS lfq_intensity, '{s}' AS sample_name FROM src"
    for s in SAMPLES
)

# One row per source row; tokens of both list columns with their positions.
PROTEIN_CTES = f"""
WITH
src AS (SELECT DISTINCT ON (experiment_id, id) * FROM protein_groups),
pep AS (
  SELECT experiment_id, id,
         unnest(string_split(peptide_sequences, ';')) AS peptide_sequence,
         unnest(generate_series(1, len(string_split(peptide_sequences, ';')))) AS pos
  FROM src WHERE peptide_sequences IS NOT NULL),
prot AS (
  SELECT experiment_id, id, unnest(string_split(protein_ids, ';')) AS uniprot_id
  FROM src WHERE protein_ids IS NOT NULL),
pairs AS (
  SELECT prot.experiment_id, prot.id, prot.uniprot_id, pep.peptide_sequence
  FROM prot JOIN pep ON pep.experiment_id = prot.experiment_id AND pep.id = prot.id),
wide AS (
  {_QUANT_UNION}),
quant AS (
  SELECT experiment_id, unnest(string_split(protein_ids, ';')) AS uniprot_id, lfq_intensity, sample_name
  FROM wide WHERE lfq_intensity IS DISTINCT FROM 0 AND protein_ids IS NOT NULL)
"""

PEPTIDE_NODES_SQL = PROTEIN_CTES + """
SELECT experiment_id, row_number() OVER (PARTITION BY experiment_id ORDER BY id, pos) - 1 AS peptide_id, peptide_sequence
FROM (SELECT *, row_number() OVER (PARTITION BY experiment_id, peptide_sequence ORDER BY id, pos) AS rn FROM pep)
WHERE rn = 1
"""

EXPERIMENT_PEPTIDE_EDGES_SQL = PROTEIN_CTES + "SELECT DISTINCT peptide_sequence, experiment_id FROM pep"

INFERENCE_EDGES_SQL = PROTEIN_CTES + "SELECT experiment_id, uniprot_id, peptide_sequence FROM pairs"

QUANTIFICATION_EDGES_SQL = PROTEIN_CTES + "SELECT experiment_id, uniprot_id, lfq_intensity, sample_name FROM quant"

PROTEIN_PEPTIDE_COUNTS_SQL = PROTEIN_CTES + """
SELECT g.experiment_id, g.uniprot_id, g.n_groups, coalesce(p.n_peptides, 0) AS n_peptides
FROM (SELECT experiment_id, uniprot_id, count(DISTINCT id) AS n_groups FROM prot GROUP BY 1, 2) g
LEFT JOIN (SELECT experiment_id, uniprot_id, count(DISTINCT peptide_sequence) AS n_peptides FROM pairs GROUP BY 1, 2) p
USING (experiment_id, uniprot_id)
"""

SHARED_PEPTIDES_SQL = PROTEIN_CTES + """
SELECT experiment_id, peptide_sequence, count(DISTINCT uniprot_id) AS n_proteins
FROM pairs GROUP BY 1, 2 HAVING count(DISTINCT uniprot_id) >= 2
"""

PROTEIN_SAMPLE_INTENSITY_SQL = PROTEIN_CTES + """
SELECT experiment_id, sample_name, uniprot_id, count(*) AS n_edges, max(lfq_intensity) AS max_intensity
FROM quant GROUP BY 1, 2, 3
"""

EXPERIMENT_SUMMARY_SQL = PROTEIN_CTES + """
SELECT e.experiment_id, e.n_groups,
       (SELECT count(DISTINCT uniprot_id) FROM prot WHERE prot.experiment_id = e.experiment_id) AS n_proteins,
       (SELECT count(DISTINCT peptide_sequence) FROM pep WHERE pep.experiment_id = e.experiment_id) AS n_peptides,
       (SELECT count(*) FROM quant WHERE quant.experiment_id = e.experiment_id) AS n_quant_edges
FROM (SELECT experiment_id, count(*) AS n_groups FROM src GROUP BY 1) e
"""

PEPTIDE_EXPERIMENT_COUNTS_SQL = PROTEIN_CTES + """
SELECT peptide_sequence, count(DISTINCT experiment_id) AS n_experiments FROM pep GROUP BY 1
"""

PROTEIN_GROUP_CHECKS_SQL = PROTEIN_CTES + """
SELECT r.experiment_id, r.n_rows, s.n_source_rows, r.n_rows - s.n_source_rows AS n_repeats,
       s.n_no_proteins, s.n_no_peptides, s.n_empty_tokens, s.n_decoy, s.n_contaminant
FROM (SELECT experiment_id, count(*) AS n_rows FROM protein_groups GROUP BY 1) r
JOIN (SELECT experiment_id, count(*) AS n_source_rows,
             count(*) FILTER (WHERE protein_ids IS NULL) AS n_no_proteins,
             count(*) FILTER (WHERE peptide_sequences IS NULL) AS n_no_peptides,
             coalesce(sum(len(list_filter(string_split(peptide_sequences, ';'), lambda t: t = ''))), 0) AS n_empty_tokens,
             count(*) FILTER (WHERE reverse = '+') AS n_decoy,
             count(*) FILTER (WHERE potential_contaminant = '+') AS n_contaminant
      FROM src GROUP BY 1) s USING (experiment_id)
"""

PROTEIN_GROUP_EXPORT_SQL = PROTEIN_CTES + """
, nodes AS (SELECT experiment_id, count(*) AS n FROM (SELECT DISTINCT experiment_id, peptide_sequence FROM pep) GROUP BY 1)
, inf AS (SELECT experiment_id, count(*) AS n FROM pairs GROUP BY 1)
, qn AS (SELECT experiment_id, count(*) AS n FROM quant GROUP BY 1)
, ex AS (SELECT DISTINCT experiment_id FROM src)
SELECT ex.experiment_id, 'peptide_nodes' AS output, coalesce(nodes.n, 0) AS row_count FROM ex LEFT JOIN nodes USING (experiment_id)
UNION ALL SELECT ex.experiment_id, 'experiment_peptide', coalesce(nodes.n, 0) FROM ex LEFT JOIN nodes USING (experiment_id)
UNION ALL SELECT ex.experiment_id, 'inference', coalesce(inf.n, 0) FROM ex LEFT JOIN inf USING (experiment_id)
UNION ALL SELECT ex.experiment_id, 'quantification', coalesce(qn.n, 0) FROM ex LEFT JOIN qn USING (experiment_id)
"""
