"""SQL restatements (DuckDB, over the input tables registered as views) for annotations and libraries."""

from omicsweave.functions.text import MISSING_TOKENS
from omicsweave.plans.reaction_graph_sql import GRAPH_CTES

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def _clean(col: str) -> str:
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END AS {col}"


# Confident features (one per source_file and alignment_id), the structure lookup,
# mode-tagged library records and their valid keys.
ANNOTATION_CTES = f"""
cleaned AS (
  SELECT source_file, alignment_id, ion_mode, average_rt_min, average_mz,
         {_clean('metabolite_name')}, {_clean('adduct_type')}, {_clean('post_curation_result')},
         {_clean('formula')}, {_clean('inchikey')}, batch_id, acquired_at
  FROM ms_alignments),
features AS (
  SELECT DISTINCT ON (source_file, alignment_id) * FROM cleaned
  WHERE inchikey IS NOT NULL AND metabolite_name IS NOT NULL AND NOT contains(metabolite_name, 'w/o MS2')),
lookup AS (
  SELECT compound_id AS chebi_id, structure AS InChIKey FROM compound_structures WHERE type = 'InChIKey'),
library AS (
  SELECT ID, Name, InChIKey, Formula, PrecursorMz, Adduct, RetentionTime, Comment,
         CASE source_db WHEN 'positive.db' THEN 'Positive' WHEN 'negative.db' THEN 'Negative' END AS ion_mode,
         source_db
  FROM library_spectra WHERE source_db IN ('positive.db', 'negative.db')),
valid_library AS (
  SELECT * FROM library WHERE InChIKey IS NOT NULL AND InChIKey NOT IN ('', 'Internal Standard'))
"""

_WITH = "WITH " + ANNOTATION_CTES

CONFIDENT_ANNOTATIONS_SQL = _WITH + """
SELECT source_file, alignment_id, ion_mode, average_rt_min, average_mz, metabolite_name, adduct_type,
       post_curation_result, formula, inchikey
FROM features
"""

STRUCTURE_LOOKUP_SQL = _WITH + "SELECT chebi_id, InChIKey FROM lookup"

COMBINED_ANNOTATIONS_SQL = _WITH + """
SELECT f.source_file, f.alignment_id, f.average_rt_min, f.average_mz, f.metabolite_name, f.adduct_type,
       f.post_curation_result, f.formula, f.inchikey, l.InChIKey AS matched_inchikey, l.chebi_id
FROM features f LEFT JOIN lookup l ON l.InChIKey = f.inchikey
"""

UNMAPPED_ANNOTATION_REPORT_SQL = _WITH + """
SELECT source_file, count(*) AS n_confident,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM lookup l WHERE l.InChIKey = f.inchikey)) AS n_unmapped
FROM features f GROUP BY source_file
"""

LIBRARY_COMPOUNDS_SQL = _WITH + """
SELECT ID, Name, InChIKey, Formula, PrecursorMz, Adduct, RetentionTime, Comment, ion_mode FROM library
"""

LIBRARY_ID_RANK_SQL = _WITH + """
SELECT source_db, ID, InChIKey,
       (rank() OVER w) + (count(*) OVER (PARTITION BY InChIKey, ID) - 1) / 2.0 AS id_rank
FROM valid_library
WINDOW w AS (PARTITION BY InChIKey ORDER BY ID)
"""

LIBRARY_CROSSWALK_SQL = _WITH + """
, ranked AS (
  SELECT InChIKey, rank() OVER (PARTITION BY InChIKey ORDER BY ID)
                   + (count(*) OVER (PARTITION BY InChIKey, ID) - 1) / 2.0 AS r
  FROM valid_library)
SELECT k.InChIKey, l.chebi_id FROM ranked k JOIN lookup l ON l.InChIKey = k.InChIKey WHERE k.r = 1
"""

LIBRARY_CROSSWALK_FIRST_TIE_SQL = _WITH + """
SELECT k.InChIKey, l.chebi_id
FROM (SELECT DISTINCT InChIKey FROM valid_library) k JOIN lookup l ON l.InChIKey = k.InChIKey
"""

INCHIKEY_MULTI_CHEBI_SQL = _WITH + """
SELECT InChIKey, count(DISTINCT chebi_id) AS n_chebi_ids
FROM lookup WHERE InChIKey <> '' GROUP BY InChIKey HAVING count(DISTINCT chebi_id) >= 2
"""

COMPOUND_BATCH_COUNTS_SQL = _WITH + """
SELECT l.chebi_id, count(DISTINCT f.batch_id) AS n_batches,
       count(DISTINCT (f.source_file, f.alignment_id)) AS n_features
FROM features f JOIN lookup l ON l.InChIKey = f.inchikey
WHERE l.chebi_id IS NOT NULL
GROUP BY l.chebi_id
"""

ANNOTATION_LIBRARY_SUPPORT_SQL = _WITH + """
SELECT source_file, count(*) AS n_confident,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM valid_library v WHERE v.InChIKey = f.inchikey)) AS n_in_library
FROM features f GROUP BY source_file
"""

ANNOTATION_METABOLITE_MATCH_SQL = GRAPH_CTES + ", " + ANNOTATION_CTES + """
SELECT f.source_file, f.alignment_id, m.metaboliteID
FROM features f JOIN metabolite_nodes m ON m.name = f.metabolite_name
"""

ANNOTATED_PATHWAY_COVERAGE_SQL = GRAPH_CTES + ", " + ANNOTATION_CTES + """
, members AS (
  SELECT DISTINCT i.pathway_id, c.metabolite_id
  FROM includes_edges i JOIN contains_edges c ON c.reaction_id = i.reaction_id),
detected AS (
  SELECT DISTINCT m.metaboliteID FROM features f JOIN metabolite_nodes m ON m.name = f.metabolite_name)
SELECT pathway_id, count(*) AS n_metabolites,
       count(*) FILTER (WHERE metabolite_id IN (SELECT metaboliteID FROM detected)) AS n_detected
FROM members GROUP BY pathway_id
"""

DAILY_CONFIDENT_FEATURES_SQL = _WITH + """
SELECT CAST(acquired_at AS DATE) AS acquired_day, ion_mode, count(*) AS n_features
FROM features GROUP BY 1, 2
"""
