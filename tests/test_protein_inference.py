"""Protein inference on random groups against plain set operations."""

from __future__ import annotations

import random

import pytest

from omicsweave.plans.protein_inference import accession_groups, peptide_sets, protein_inference

SCHEMA = "experiment_id string, id long, protein_ids string, peptide_sequences string"


def plain_inference(rows):
    held = {}
    for experiment, _, proteins, peptides in rows:
        for protein in (proteins or "").split(";"):
            held.setdefault((experiment, protein), set()).update((peptides or "").split(";"))
    held = {key: frozenset(peptides - {""}) for key, peptides in held.items() if key[1] and peptides - {""}}
    out = []
    for (experiment, protein), peptides in held.items():
        others = {name: found for (e, name), found in held.items() if e == experiment}
        group = min(name for name, found in others.items() if found == peptides)
        outside = [found for found in others.values() if found != peptides]
        unique = peptides - frozenset().union(*outside)
        out.append((experiment, protein, group, len(peptides), len(unique), any(peptides < found for found in outside)))
    return sorted(out)


@pytest.mark.parametrize("n_peptides", [6, 40])
def test_equals_plain_sets(spark, n_peptides):
    rng = random.Random(n_peptides)

    def some(prefix, n, least):
        return ";".join(rng.choice([prefix, prefix.lower()]) + str(rng.randrange(n)) for _ in range(rng.randint(least, 6)))

    rows = [("a" if i % 3 else "b", i, some("P", 60, 1), some("T", n_peptides, 0)) for i in range(150)]
    # A chain of subsets, equal sets under several names, empty tokens, missing cells, a repeated row.
    rows += [("c", i, f"C{i};D{i}", ";".join(f"s{k}" for k in range(i + 1))) for i in range(8)]
    rows += [("c", 20, "X;;é", "s0;"), ("c", 21, None, "s1"), ("c", 22, "Y", None), ("c", 23, "Z", ";"), ("c", 24, "W", "s0;other"), rows[0]]
    got = protein_inference(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got)) == plain_inference(rows)


def test_every_peptide_is_explained(spark):
    """Groups that are not subsumed cover all peptides; subsumed ones have no peptide of their own."""
    assert protein_inference(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [("a", i, f"P{i % 7};P{i % 11}", f"t{i % 13};t{i % 5}") for i in range(60)]
    got = protein_inference(spark.createDataFrame(rows, SCHEMA)).collect()
    kept = {row["uniprot_id"] for row in got if not row["is_subsumed"]}
    assert {t for _, _, ps, ts in rows if kept & set(ps.split(";")) for t in ts.split(";")} == {t for *_, ts in rows for t in ts.split(";")}
    assert all(row["n_unique_peptides"] == 0 for row in got if row["is_subsumed"])


def test_peptides_of_an_accession_move_as_one_list(spark):
    """An accession is one shuffled row, however many peptides its rows list."""
    rows = [("a", i, "P;Q;;P", ";".join(f"t{k}" for k in range(i, i + 50)) + ";;t1") for i in range(20)] + [("a", 99, "R", ";")]
    sets = peptide_sets(spark.createDataFrame(rows, SCHEMA).repartition(3))
    expected = sorted({f"t{k}" for k in range(69)})
    assert sorted(map(tuple, accession_groups(sets).collect())) == [("a", name, "P", 69, expected) for name in "PQ"]
    plan = sets._jdf.queryExecution().executedPlan().toString()
    exchange = plan.index("Exchange hashpartitioning(experiment_id")
    assert "explode" not in plan[:exchange] and plan.count("Exchange hashpartitioning(experiment_id") == 1
