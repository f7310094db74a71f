"""Alignment features matched to spectral-library records by precursor mass and retention time.

The mass tolerance is relative, so records are dealt into buckets of logarithmic mass and of
time, each somewhat wider than its tolerance. A record enters the buckets around its own, a
feature only its own: whatever lies within both bounds meets there once, and the exact test
runs inside an ordinary equality join.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.operators.tabular import dedupe_copies
from omicsweave.sources.tables import read_table

LIBRARY_OF_MODE = {"pos": "positive.db", "neg": "negative.db"}
# Buckets are wider than the tolerance by this factor, which leaves room for rounding.
WIDER = 1.01


def is_finite(value: Column) -> Column:
    return ~F.isnan(value) & (F.abs(value) < float("inf"))


def mass_bucket(mass: Column, tolerance: float) -> Column:
    """Whole number that grows with the logarithm of a mass; a mass of 0 is alone in its bucket."""
    # Masses within the tolerance differ by at most -ln(1 - tolerance) in their logarithm.
    width = WIDER * tolerance / (1 - tolerance)
    return F.when(mass > 0, F.floor(F.ln(mass) / width)).when(mass == 0, F.lit(-(1 << 60)))


def match_features(features: DataFrame, library: DataFrame, mass_tolerance: float = 1e-5, time_tolerance: float = 0.5) -> DataFrame:
    """Every feature of ``ms_alignments`` with every library record of its ion mode within both bounds.

    The differences, feature minus record, are compared as they are returned, bounds
    included; the mass tolerance is a share of the record's ``PrecursorMz``. Re-delivered
    features count once; missing, NaN and infinite values match nothing.
    """
    mode = F.create_map(*[F.lit(x) for pair in LIBRARY_OF_MODE.items() for x in pair])
    mass, time = F.col("average_mz"), F.col("average_rt_min")
    placed = dedupe_copies(
        features.select("source_file", "alignment_id", mode[F.col("ion_mode")].alias("source_db"), mass, time), ["source_file", "alignment_id"]
    ).where(is_finite(mass) & is_finite(time))
    placed = placed.withColumns({"mass_bucket": mass_bucket(mass, mass_tolerance), "time_bucket": F.floor(time / (WIDER * time_tolerance))})

    mass, time = F.col("PrecursorMz"), F.col("RetentionTime")
    around = F.explode(F.array(*[F.struct(F.lit(m).alias("m"), F.lit(t).alias("t")) for m, t in product((-1, 0, 1), repeat=2)]))
    records = library.where(is_finite(mass) & is_finite(time)).select(F.col("ID").alias("library_id"), "source_db", mass, time, around.alias("around"))
    records = records.select(
        "library_id", "source_db", "PrecursorMz", "RetentionTime",
        (mass_bucket(mass, mass_tolerance) + F.col("around.m")).alias("mass_bucket"),
        (F.floor(time / (WIDER * time_tolerance)) + F.col("around.t")).alias("time_bucket"),
    )
    met = placed.join(records, ["source_db", "mass_bucket", "time_bucket"]).select(
        "source_file", "alignment_id", "source_db", "library_id",
        (F.col("average_mz") - F.col("PrecursorMz")).alias("mz_difference"),
        (F.col("average_rt_min") - F.col("RetentionTime")).alias("rt_difference"),
        (mass_tolerance * F.col("PrecursorMz")).alias("mz_bound"),
    )
    near = (F.abs("mz_difference") <= F.col("mz_bound")) & (F.abs("rt_difference") <= time_tolerance)
    return met.where(near).drop("mz_bound")


def feature_library_match_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches within 10 millionths of the mass and half a minute."""
    return match_features(read_table(spark, data_dir, "ms_alignments"), read_table(spark, data_dir, "library_spectra"))


FEATURE_LIBRARY_MATCH_SQL = """
SELECT source_file, alignment_id, source_db, ID AS library_id,
    average_mz - PrecursorMz AS mz_difference, average_rt_min - RetentionTime AS rt_difference
FROM (SELECT DISTINCT source_file, alignment_id, ion_mode, average_mz, average_rt_min FROM ms_alignments)
JOIN library_spectra ON source_db = CASE ion_mode WHEN 'pos' THEN 'positive.db' WHEN 'neg' THEN 'negative.db' END
    AND abs(average_mz - PrecursorMz) <= 0.00001::DOUBLE * PrecursorMz AND abs(average_rt_min - RetentionTime) <= 0.5
"""
