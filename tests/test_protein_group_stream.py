"""Protein-group rows delivered one batch at a time: late, repeated and empty ones."""

from __future__ import annotations

from omicsweave.plans import proteomics as pg
from omicsweave.session import work_dir
from omicsweave.streaming.proteomics import STORED, read_export_counts, read_stream_tables, start_export_stream

GROUPS = "experiment_id string, id long, protein_ids string, peptide_sequences string, peptides_a int, lfq_intensity_a double, peptides_b int, lfq_intensity_b double"
BATCHES = [
    [("x", 20, "P1;P2", "CCR;AAK;CCR", 1, 5.0, 1, 0.0), ("x", 30, "P1", "EEK", 1, None, 1, float("nan")), ("y", 1, None, None, 1, 3.0, 1, 3.0)],
    # A late row with a new and a known peptide comes before all others.
    [("x", 10, "P3;", "DDK;EEK", 1, 7.0, 1, 0.0)],
    [("x", 20, "P1;P2", "CCR;AAK;CCR", 1, 5.0, 1, 0.0), ("y", 2, "P9", "", 1, 0.0, 1, -1.0), ("y", 2, "P9", "", 1, 0.0, 1, -1.0)],
]


def test_batches_add_their_own_rows_and_ids_follow_source_order(spark):
    base = work_dir(spark, "test_group_stream")
    schema = spark.createDataFrame([], GROUPS).schema
    sizes, ids = [], []
    for k, batch in enumerate(BATCHES):
        spark.createDataFrame(batch, GROUPS).write.parquet(f"{base}/incoming/k{k}")
        # Every batch starts the stream anew from its checkpoint.
        query = start_export_stream(spark, f"{base}/incoming/*", schema, f"{base}/tables", f"{base}/checkpoint")
        query.awaitTermination()
        assert query.exception() is None
        sizes.append(spark.read.schema(STORED).parquet(f"{base}/tables").count())
        nodes = read_stream_tables(spark, f"{base}/tables")["peptide_nodes"].where("experiment_id = 'x'")
        ids.append([row.peptide_sequence for row in nodes.orderBy("peptide_id").collect()])
    assert ids == [["CCR", "AAK", "EEK"], ["DDK", "EEK", "CCR", "AAK"], ["DDK", "EEK", "CCR", "AAK"]]
    # The second batch holds one row with 2 peptides, 2 proteins and 1 measured sample, the third one new row.
    assert [b - a for a, b in zip(sizes, sizes[1:])] == [1 + 2 + 4 + 2, 1 + 1 + 1 + 1]

    everything = spark.createDataFrame([row for batch in BATCHES for row in batch], GROUPS)
    want = {
        "peptide_nodes": pg.peptide_nodes(everything), "experiment_peptide": pg.experiment_peptide_edges(everything),
        "inference": pg.inference_edges(everything), "quantification": pg.quantification_edges(everything),
    }
    for name, table in read_stream_tables(spark, f"{base}/tables").items():
        assert table.columns == want[name].columns
        assert sorted(map(str, table.collect())) == sorted(map(str, want[name].collect()))
    counts = {(row[0], row[1]): row[2] for row in read_export_counts(spark, f"{base}/tables").collect()}
    assert counts["y", "inference"] == 1 and counts["x", "peptide_nodes"] == 4 and len(counts) == 8
