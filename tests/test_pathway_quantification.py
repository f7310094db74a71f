"""Quantified proteins per pathway and sample."""

from __future__ import annotations

from omicsweave.plans.multiomic import pathway_sample_quantification, quantified_proteins


def small_graph(spark):
    pathways = spark.createDataFrame([("w1", "r1"), ("w1", "r2"), ("w2", "r2")], "pathway_id string, reaction_id string")
    proteins = [("p1", "r1"), ("p1", "r2"), ("p2", "r2"), ("p3", "r1")]
    return {"INCLUDES": pathways, "CATALYZES": spark.createDataFrame(proteins, "protein_id string, reaction_id string")}


def test_samples_are_counted_side_by_side(spark):
    """More samples than one bitmap word holds; rows of samples appear only after the last shuffle."""
    samples = [f"s{i}" for i in range(130)]
    edges = [("e", "A", s) for s in samples[::3]] + [("e", "B", s) for s in samples[60:70]] + [("f", "A", "s129"), ("f", "none", "s0")]
    quantification = spark.createDataFrame([*edges, *edges[:5]], "experiment_id string, uniprot_id string, sample_name string")
    accessions = spark.createDataFrame([("A", "p1"), ("A", "p1"), ("B", "p2"), ("B", "p1"), (None, "p3")], "uniprot_id string, protein_id string")
    found = pathway_sample_quantification(small_graph(spark), quantified_proteins(quantification, accessions, samples), samples)

    proteins = {"A": {"p1"}, "B": {"p1", "p2"}, "none": set()}
    expected = {}
    for experiment, accession, sample in edges:
        for pathway, members in (("w1", {"p1", "p2", "p3"}), ("w2", {"p1", "p2"})):
            hit = expected.setdefault((pathway, experiment, sample, len(members)), set())
            hit |= members & proteins[accession]
    assert sorted(map(tuple, found.collect())) == sorted((*key, len(hit)) for key, hit in expected.items() if hit)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "sample_name" in line]


def test_no_samples(spark):
    quantification = spark.createDataFrame([], "experiment_id string, uniprot_id string, sample_name string")
    accessions = spark.createDataFrame([("A", "p1")], "uniprot_id string, protein_id string")
    assert pathway_sample_quantification(small_graph(spark), quantified_proteins(quantification, accessions, []), []).collect() == []
