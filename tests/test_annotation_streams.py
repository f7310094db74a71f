"""Annotation streams whose files arrive late and more than once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from omicsweave.plans import annotations as ann
from omicsweave.sources.tables import read_table
from omicsweave.streaming import annotations as sa
from tests.conftest import normalized_rows, table_dir


@pytest.fixture
def deliveries(spark, tmp_path):
    """Alignments in three deliveries: the newest files, older ones with copies of the newest, the oldest."""
    table = read_table(spark, table_dir("sf0.001"), "ms_alignments")
    times = sorted(r[0] for r in table.select("ingested_at").distinct().collect())
    new, old = times[2 * len(times) // 3], times[len(times) // 3]
    parts = [table.where(F.col("ingested_at") >= new), table.where(F.col("ingested_at") >= old), table.where(F.col("ingested_at") < old)]

    def run(start):
        for number, part in enumerate(parts):
            part.write.parquet(str(tmp_path / f"in/{number}"))
            start(str(tmp_path / "in/*"), table.schema, str(tmp_path / "sink"), str(tmp_path / "checkpoint")).awaitTermination()
        return str(tmp_path / "sink")

    return table, run


def test_late_and_repeated_files_are_annotated_once(spark, deliveries):
    table, run = deliveries
    lookup = ann.structure_lookup(read_table(spark, table_dir("sf0.001"), "compound_structures")).cache()
    sink = run(lambda source, schema, sink, log: sa.start_annotation_stream(spark, source, schema, lookup, sink, log))
    want = ann.combined_annotations(ann.confident_annotations(table), lookup)
    got = sa.read_annotations(spark, sink)
    assert got.count() > 0
    assert normalized_rows(got.select(want.columns).collect()) == normalized_rows(want.collect())


def test_late_files_count_on_their_day(spark, deliveries):
    table, run = deliveries
    sink = run(lambda source, schema, sink, log: sa.start_daily_counts_stream(spark, source, schema, sink, log))
    features = ann.confident_annotations(table, extra=("acquired_at",))
    want = features.groupBy(F.to_date("acquired_at").alias("day"), "ion_mode").count()
    assert normalized_rows(sa.read_daily_counts(spark, sink).collect()) == normalized_rows(want.collect())
