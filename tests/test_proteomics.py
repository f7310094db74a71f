"""Protein-group tables on a hand-built export, approximate monitors against exact values."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.sql import functions as F

from omicsweave.plans import proteomics as pg
from omicsweave.sources.tables import read_table
from tests.conftest import table_dir

SCHEMA = (
    "experiment_id string, id long, protein_ids string, peptide_sequences string, "
    "peptides_a int, peptides_b int, lfq_intensity_a double, lfq_intensity_b double, lfq_intensity_c double"
)
ROWS = [
    ("X", 0, "P1;P2", "GGR;AAK", 1, 1, 10.0, 0.0, 1.0),
    ("X", 1, "P2", "AAK;CCK", 1, 1, None, 5.0, 1.0),
    ("X", 1, "P2", "AAK;CCK", 1, 1, None, 5.0, 1.0),
    ("X", 2, "P3", None, 1, 1, 0.0, 7.0, 1.0),
    ("X", 3, None, "DDK;", 1, 1, 3.0, 3.0, 1.0),
    ("Y", 5, "P1", "CCK", 1, 1, float("nan"), -1.0, 1.0),
    ("Y", 4, "P9", "ZZK;ZZK", 1, 1, 0.0, 0.0, 1.0),
]


@pytest.fixture
def groups(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_peptide_ids_follow_first_appearance_per_experiment(spark, groups):
    got = sorted(tuple(r) for r in pg.peptide_nodes(groups, bucket_width=2).collect())
    assert got == [
        ("X", 0, "GGR"), ("X", 1, "AAK"), ("X", 2, "CCK"), ("X", 3, "DDK"), ("X", 4, ""),
        ("Y", 0, "ZZK"), ("Y", 1, "CCK"),
    ]


def test_inference_pairs_every_protein_with_every_peptide_once_per_source_row(spark, groups):
    got = sorted(tuple(r) for r in pg.inference_edges(groups).collect())
    assert got == sorted([
        ("X", "P1", "GGR"), ("X", "P2", "GGR"), ("X", "P1", "AAK"), ("X", "P2", "AAK"),
        ("X", "P2", "AAK"), ("X", "P2", "CCK"), ("Y", "P1", "CCK"), ("Y", "P9", "ZZK"), ("Y", "P9", "ZZK"),
    ])


def test_quantification_keeps_missing_nan_and_negative_intensities(spark, groups):
    got = sorted(
        [
            (e, p, "nan" if v is not None and math.isnan(v) else v, s)
            for e, p, v, s in (tuple(r) for r in pg.quantification_edges(groups).collect())
        ],
        key=str,
    )
    want = sorted([
        ("X", "P1", 10.0, "a"), ("X", "P2", 10.0, "a"), ("X", "P2", None, "a"), ("X", "P2", 5.0, "b"),
        ("X", "P3", 7.0, "b"), ("Y", "P1", "nan", "a"), ("Y", "P1", -1.0, "b"),
    ], key=str)
    assert got == want


def test_checks_count_repeats_and_empty_tokens(spark, groups):
    got = {r["experiment_id"]: r.asDict() for r in pg.protein_group_checks(
        groups.withColumn("reverse", F.lit(None).cast("string")).withColumn("potential_contaminant", F.lit("+"))
    ).collect()}
    assert got["X"]["n_rows"] == 5 and got["X"]["n_source_rows"] == 4 and got["X"]["n_repeats"] == 1
    assert got["X"]["n_no_proteins"] == 1 and got["X"]["n_no_peptides"] == 1 and got["X"]["n_empty_tokens"] == 1
    assert got["X"]["n_contaminant"] == 4 and got["X"]["n_decoy"] == 0


def test_export_fails_before_writing_without_lfq_column(spark, groups):
    broken = groups.withColumn("peptides_d", F.lit(1))
    out = tempfile.mkdtemp(prefix="export-")
    with pytest.raises(ValueError, match="lfq_intensity_d"):
        pg.protein_group_export(spark, broken, out)


def test_export_rerun_replaces_instead_of_duplicating(spark, groups):
    out = tempfile.mkdtemp(prefix="export-")
    first = sorted(tuple(r) for r in pg.protein_group_export(spark, groups, out).collect())
    second = sorted(tuple(r) for r in pg.protein_group_export(spark, groups, out).collect())
    assert first == second
    assert ("X", "inference", 6) in first and ("Y", "quantification", 2) in first
    # A rerun with fewer rows replaces the experiment's tables; the other experiment keeps its run.
    third = sorted(tuple(r) for r in pg.protein_group_export(spark, groups.where("id = 0"), out).collect())
    assert ("X", "inference", 4) in third
    y_rows = pg.read_export_table(spark, out, "quantification").where("experiment_id = 'Y'").count()
    assert y_rows == 2


def test_export_splits_a_large_experiment(spark):
    groups = read_table(spark, table_dir("sf0.01"), "protein_groups")
    largest = groups.groupBy("experiment_id").count().orderBy(F.desc("count")).first()["experiment_id"]
    out = tempfile.mkdtemp(prefix="export-")
    # Small partitions stand in for large data.
    small = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        pg.protein_group_export(spark, groups, out)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    written = spark.read.parquet(f"{out}/inference").where(F.col("experiment_id") == largest)
    assert written.select(F.input_file_name()).distinct().count() > 1
    assert written.count() == pg.inference_edges(groups).where(F.col("experiment_id") == largest).count()


def test_approximate_monitors_stay_within_their_bounds(spark):
    groups = read_table(spark, table_dir("sf0.01"), "protein_groups")
    exact = {
        r["experiment_id"]: r["n"]
        for r in pg.experiment_peptide_edges(groups).groupBy("experiment_id").agg(F.count("*").alias("n")).collect()
    }
    for r in pg.approx_distinct_peptides(groups).collect():
        assert abs(r["approx_peptides"] - exact[r["experiment_id"]]) <= 0.05 * exact[r["experiment_id"]]
    rows = pg.source_rows(groups, [f"lfq_intensity_{s}" for s in pg.sample_names(groups)]).collect()
    for r in pg.approx_intensity_quantiles(groups).collect():
        values = sorted(
            v for v in (row[f"lfq_intensity_{r['sample_name']}"] for row in rows)
            if v is not None and not math.isnan(v) and v > 0
        )
        n = len(values)
        for q, col in ((25, "q25"), (50, "q50"), (75, "q75")):
            target = math.ceil(q / 100 * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n
