"""Mass and time matching at the bounds and across borders of buckets."""

from __future__ import annotations

import random

from omicsweave.plans.library_match import match_features

FEATURES = "source_file string, alignment_id long, ion_mode string, average_mz double, average_rt_min double"
LIBRARY = "ID long, source_db string, PrecursorMz double, RetentionTime double"
NAN, INF = float("nan"), float("inf")


def test_bounds_and_borders_equal_all_pairs(spark):
    rng = random.Random(2)
    library = [(i, rng.choice(["positive.db", "negative.db"]), rng.uniform(50, 52), rng.uniform(0, 4)) for i in range(150)]
    library += [(200, "positive.db", 0.0, 1.0), (201, "positive.db", -5.0, 1.0), (202, "positive.db", None, 1.0), (203, "positive.db", NAN, NAN)]
    library += [(204, "positive.db", INF, 1.0), (205, "positive.db", 100.0, 0.49999999999999994), (206, "positive.db", 1e-5, -0.25)]
    features = [("f", i, rng.choice(["pos", "neg", "other"]), rng.uniform(50, 52), rng.uniform(0, 4)) for i in range(2000)]
    # Features at and just beyond both bounds of every record.
    for i, db, mass, time in library[:150]:
        for k, (m, t) in enumerate([(1e-5, 0.5), (-1e-5, -0.5), (1e-5, -0.5), (1.0001e-5, 0), (0, 0.5000001), (0, 0)]):
            features.append(("g", 10 * i + k, "pos" if db == "positive.db" else "neg", mass + m * mass, time + t))
    features += [("h", 1, "pos", 0.0, 1.0), ("h", 2, "pos", NAN, 1.0), ("h", 3, "pos", None, 1.0), ("h", 4, "pos", 100.0, 1.0), ("h", 4, "pos", 100.0, 1.0)]
    want = set()
    for file, number, mode, mz, rt in features:
        for record, db, mass, time in library:
            if None in (mz, rt, mass, time) or INF in (mass, mz) or db != {"pos": "positive.db", "neg": "negative.db"}.get(mode):
                continue
            if abs(mz - mass) <= 1e-5 * mass and abs(rt - time) <= 0.5:
                want.add((file, number, db, record, mz - mass, rt - time))
    got = match_features(spark.createDataFrame(features, FEATURES), spark.createDataFrame(library, LIBRARY))
    found = [tuple(row) for row in got.collect()]
    assert len(found) == len(set(found)) and set(found) == want and len(want) > 300
    assert {("h", 1, "positive.db", 200, 0.0, 0.0), ("h", 4, "positive.db", 205, 0.0, 0.5)} <= want


def test_no_plan_compares_all_pairs(spark):
    plan = match_features(spark.createDataFrame([], FEATURES), spark.createDataFrame([], LIBRARY))._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan
