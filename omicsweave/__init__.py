"""omicsweave: Spark jobs that integrate multi-omic results into a queryable property graph.

The package reshapes wide proteomics exports into peptide and protein tables, cleans
metabolomics annotations and resolves them to reference compound ids, and loads
reaction and metabolite reference graphs as node and edge DataFrames that can be
merged again safely and queried with ordinary Spark joins.

Layout:

- ``functions``: column expressions (missing-value tokens, number parsing, list splitting).
- ``operators``: DataFrame to DataFrame building blocks (explode, unpivot, first-row
  merges, dense ids, average ranks, graph merges and traversals).
- ``sources``: readers and writers (parquet tables, CSV, tab-separated exports with
  preambles, SQLite library files, append-only graph store).
- ``plans``: the jobs that combine them, one module per domain.
- ``streaming``: incremental versions of the jobs on Structured Streaming.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
