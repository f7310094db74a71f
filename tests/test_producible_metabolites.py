"""Metabolites made round by round, against a plain repetition over random networks."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from omicsweave.plans.multiomic import evidence_from_tables, producible_metabolites
from tests.conftest import table_dir


def plain_rounds(contains, catalyzes, detected, quantified):
    degree = Counter(metabolite for _, metabolite, _ in contains)
    rounds = {m: 0 for m in detected} | {m: 0 for m, n in degree.items() if 100 * n >= len(contains)}
    needs, makes = {}, {}
    for reaction in {reaction for protein, reaction in catalyzes if protein in quantified}:
        needs[reaction] = set()
    for reaction, metabolite, role in contains:
        if reaction in needs and role == "reactant":
            needs[reaction].add(metabolite)
        if role == "product":
            makes.setdefault(reaction, set()).add(metabolite)
    number = 0
    while True:
        number += 1
        made = {m for reaction, wanted in needs.items() if wanted and wanted <= rounds.keys() for m in makes.get(reaction, ())} - rounds.keys()
        if not made:
            return rounds
        rounds |= {m: number for m in made}


def collected(found):
    rows = [tuple(row) for row in found.collect()]
    assert found.columns == ["metabolite_id", "round"] and len(rows) == len(dict(rows))
    return dict(rows)


def test_random_networks_with_chains(spark):
    rng = random.Random(4)
    edges = {}
    for reaction in range(150):
        for _ in range(rng.randint(1, 4)):
            edges[f"r{reaction}", f"m{rng.randrange(250)}"] = rng.choice(["reactant", "product", "product", None, "Reactant"])
        # Water takes part in a third of the reactions.
        if reaction % 3 == 0:
            edges[f"r{reaction}", "water"] = "reactant"
    # A chain takes one round per link; its last reaction has no measured protein.
    for link in range(5):
        edges[f"c{link}", f"k{link}"], edges[f"c{link}", f"k{link + 1}"] = "reactant", "product"
    contains = [(*pair, role) for pair, role in edges.items()]
    catalyzes = [(f"p{i % 40}", f"r{i}") for i in range(150)] + [("p1", f"c{link}") for link in range(4)] + [("p39", "c4")]
    detected, quantified = ["k0", "k0", "elsewhere", *(f"m{i}" for i in range(0, 250, 4))], [f"p{i}" for i in range(35)] * 2
    graph = {
        "CONTAINS": spark.createDataFrame(contains, "reaction_id string, metabolite_id string, role string"),
        "CATALYZES": spark.createDataFrame(catalyzes, "protein_id string, reaction_id string"),
    }
    metabolites = spark.createDataFrame([(i,) for i in [*detected, None]], "metabolite_id string")
    proteins = spark.createDataFrame([(i,) for i in [*quantified, None]], "protein_id string")
    got = collected(producible_metabolites(graph, metabolites, proteins))
    assert got == plain_rounds(contains, catalyzes, set(detected), set(quantified))
    assert got["water"] == 0 and got["k4"] == 4 and "k5" not in got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables(spark, folder):
    graph, detected, quantified = evidence_from_tables(spark, table_dir(folder))
    contains = [tuple(row) for row in graph["CONTAINS"].select("reaction_id", "metabolite_id", "role").collect()]
    catalyzes = [tuple(row) for row in graph["CATALYZES"].select("protein_id", "reaction_id").collect()]
    found = {row[0] for row in detected.collect()}, {row[0] for row in quantified.collect()}
    assert collected(producible_metabolites(graph, detected, quantified)) == plain_rounds(contains, catalyzes, *found)
