"""Protein inference: which accessions the observed peptides can tell apart, and which they need.

Accessions with exactly the same peptides form one group; a group whose peptides all belong
to a single larger group is subsumed by it. Containment is searched without comparing all
pairs of groups: a larger group must hold the smaller one's rarest peptide, so only the
groups listed there are candidates, and bitmaps of their peptides rule most of them out
inside the join. What is left is confirmed on the full sets.

The peptides of an accession travel as one list, so its name is not repeated for each of
them. Only peptides that several groups hold are looked at one by one: a group with a peptide
of its own cannot be subsumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from omicsweave.functions.text import split_tokens
from omicsweave.operators.tabular import split_explode, unpivot_samples
from omicsweave.plans.proteomics import EXPERIMENT, LFQ_PREFIX, PEPTIDES, PROTEINS, ROW_ID, sample_names, source_rows
from omicsweave.plans.proteomics_sql import SAMPLES
from omicsweave.session import cut_lineage
from omicsweave.sources.tables import read_table

PEPTIDE = "peptide_sequence"
# 64-bit words of the bitmap of a group's peptides.
MAP_WORDS = 4


def peptide_sets(groups: DataFrame) -> DataFrame:
    """Each accession with its distinct ``peptides`` as one sorted list; empty tokens do not count."""

    def tokens(column: str) -> Column:
        return F.filter(F.array_distinct(split_tokens(column)), lambda token: token != "")

    listed = groups.select(EXPERIMENT, F.explode(tokens(PROTEINS)).alias("uniprot_id"), PEPTIDES)
    cells = listed.groupBy(EXPERIMENT, "uniprot_id").agg(F.concat_ws(";", F.collect_set(PEPTIDES)).alias(PEPTIDES))
    return cells.select(EXPERIMENT, "uniprot_id", F.sort_array(tokens(PEPTIDES)).alias("peptides")).where(F.size("peptides") > 0)


def bitmap(number: int) -> Column:
    """Word ``number`` of a bitmap in which every peptide of a group sets one bit."""
    place = F.pmod(F.xxhash64(PEPTIDE), F.lit(64 * MAP_WORDS)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), place % 64)
    return F.bit_or(F.when(F.floor(place / 64) == number, bit).otherwise(F.lit(0).cast("long"))).alias(f"map_{number}")


def accession_groups(sets: DataFrame) -> DataFrame:
    """``group_id``, the smallest accession with the same peptides, and their number for each accession.

    Sets are compared by their size and a 128-bit key of the sorted list.
    """
    keys = [F.xxhash64(F.lit(salt), "peptides").alias(f"key_{salt}") for salt in range(2)]
    keyed = sets.select(EXPERIMENT, "uniprot_id", "peptides", F.size("peptides").cast("long").alias("n_peptides"), *keys)
    same = Window.partitionBy(EXPERIMENT, "n_peptides", "key_0", "key_1")
    return keyed.withColumn("group_id", F.min("uniprot_id").over(same)).select(EXPERIMENT, "uniprot_id", "group_id", "n_peptides", "peptides")


def subsumed_groups(held: DataFrame, shared: DataFrame, profiles: DataFrame) -> DataFrame:
    """``(experiment_id, group_id)`` of groups whose peptides all belong to one larger group.

    ``held`` has the peptides of each group as a list, ``shared`` one row for each that other
    groups hold too; ``profiles`` has the number of these, the rarest and their bitmap.
    """
    maps = [f"map_{i}" for i in range(MAP_WORDS)]
    covered = profiles.join(held, [EXPERIMENT, "group_id"]).where(F.col("n_shared") == F.size("peptides"))
    # The only peptide of a group lies in another group, which then is larger.
    single = profiles.where("n_shared = 1").join(held.where(F.size("peptides") == 1), [EXPERIMENT, "group_id"], "left_semi")
    small = covered.where("n_shared > 1").select(EXPERIMENT, F.col(f"rarest.{PEPTIDE}").alias(PEPTIDE), "group_id", "n_shared", "peptides", *maps)
    small = cut_lineage(small)
    large = shared.join(small.select(EXPERIMENT, PEPTIDE), [EXPERIMENT, PEPTIDE], "left_semi").join(profiles, [EXPERIMENT, "group_id"])
    large = large.select(
        EXPERIMENT, PEPTIDE, F.col("group_id").alias("larger"), F.col("n_shared").alias("n_larger"), *[F.col(m).alias(f"of_{m}") for m in maps]
    )
    # Two groups never have the same peptides, so one that holds all of another's has more.
    fits = (F.col("larger") != F.col("group_id")) & (F.col("n_larger") >= F.col("n_shared"))
    for m in maps:
        fits &= F.col(m).bitwiseAND(F.col(f"of_{m}")) == F.col(m)
    candidates = small.join(large, [EXPERIMENT, PEPTIDE]).where(fits).select(EXPERIMENT, "group_id", "larger", "peptides")
    others = held.select(EXPERIMENT, F.col("group_id").alias("larger"), F.col("peptides").alias("of_larger"))
    confirmed = candidates.join(others, [EXPERIMENT, "larger"]).where(F.size(F.array_except("peptides", "of_larger")) == 0)
    return single.select(EXPERIMENT, "group_id").unionByName(confirmed.select(EXPERIMENT, "group_id").distinct())


def protein_inference(groups: DataFrame) -> DataFrame:
    """One row per experiment and accession with at least one peptide.

    ``group_id`` names its group of accessions with exactly the same peptides,
    ``n_unique_peptides`` counts those that no accession outside the group has, and
    ``is_subsumed`` tells whether a single other group has all of them and more. Repeated
    rows and the order of rows and lists make no difference.
    """
    members = cut_lineage(accession_groups(peptide_sets(groups)))
    held = members.where("uniprot_id = group_id").select(EXPERIMENT, "group_id", "peptides")
    listed = held.select(EXPERIMENT, "group_id", F.explode("peptides").alias(PEPTIDE))
    n_groups = F.count("*").over(Window.partitionBy(EXPERIMENT, PEPTIDE))
    shared = cut_lineage(listed.withColumn("n_groups", n_groups).where("n_groups > 1"))
    profiles = shared.groupBy(EXPERIMENT, "group_id").agg(
        F.count("*").alias("n_shared"), F.min(F.struct("n_groups", PEPTIDE)).alias("rarest"), *[bitmap(i) for i in range(MAP_WORDS)]
    )
    profiles = cut_lineage(profiles)
    subsumed = subsumed_groups(held, shared.drop("n_groups"), profiles).withColumn("found", F.lit(True))
    described = profiles.select(EXPERIMENT, "group_id", "n_shared").join(subsumed, [EXPERIMENT, "group_id"], "left")
    return members.join(described, [EXPERIMENT, "group_id"], "left").select(
        EXPERIMENT,
        "uniprot_id",
        "group_id",
        "n_peptides",
        (F.col("n_peptides") - F.coalesce("n_shared", F.lit(0))).alias("n_unique_peptides"),
        F.coalesce("found", F.lit(False)).alias("is_subsumed"),
    )


def inferred_quantification(groups: DataFrame) -> DataFrame:
    """Intensity of each inferred group of accessions per experiment and sample.

    A source row counts for one group only, the one with the most peptides among those of its
    accessions (then the smallest id), so intensities add up to what was measured. ``n_rows``
    counts the rows behind each sum. Only positive, finite intensities are measured ones;
    rows delivered again count once, rows without a group not at all.
    """
    rows = cut_lineage(source_rows(groups, [PROTEINS, *[f"`{LFQ_PREFIX}{s}`" for s in sample_names(groups)]]))
    members = accession_groups(peptide_sets(groups)).drop("peptides")
    listed = split_explode(rows, PROTEINS, "uniprot_id", keep=[EXPERIMENT, ROW_ID]).join(members, [EXPERIMENT, "uniprot_id"])
    best = F.min(F.struct((-F.col("n_peptides")).alias("order"), "group_id"))
    owner = listed.groupBy(EXPERIMENT, ROW_ID).agg(best.alias("best")).select(EXPERIMENT, ROW_ID, "best.group_id")
    owned = rows.join(owner, [EXPERIMENT, ROW_ID])
    long = unpivot_samples(owned, [EXPERIMENT, "group_id"], sample_names(groups), LFQ_PREFIX, "value", "sample_name")
    measured = long.where((F.col("value") > 0) & (F.col("value") < float("inf")))
    return measured.groupBy(EXPERIMENT, "group_id", "sample_name").agg(F.sum("value").alias("intensity"), F.count("*").alias("n_rows"))


def inferred_quantification_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return inferred_quantification(read_table(spark, data_dir, "protein_groups"))


def protein_inference_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return protein_inference(read_table(spark, data_dir, "protein_groups"))


PROTEIN_INFERENCE_SQL = """
WITH pairs AS (
    SELECT DISTINCT experiment_id, uniprot_id, unnest(string_split(peptide_sequences, ';')) AS peptide
    FROM (SELECT experiment_id, peptide_sequences, unnest(string_split(protein_ids, ';')) AS uniprot_id FROM protein_groups)
), held AS (
    SELECT experiment_id, uniprot_id, list(peptide ORDER BY peptide) AS peptides
    FROM pairs WHERE peptide <> '' AND uniprot_id <> '' GROUP BY ALL
), sets AS (
    SELECT experiment_id, peptides, min(uniprot_id) AS group_id FROM held GROUP BY ALL
), owners AS (
    SELECT experiment_id, peptide, count(*) AS n
    FROM (SELECT experiment_id, unnest(peptides) AS peptide FROM sets) GROUP BY ALL
), own AS (
    SELECT experiment_id, group_id, count(*) AS n
    FROM (SELECT experiment_id, group_id, unnest(peptides) AS peptide FROM sets) JOIN owners USING (experiment_id, peptide)
    WHERE n = 1 GROUP BY experiment_id, group_id
)
SELECT held.experiment_id, uniprot_id, sets.group_id, len(held.peptides) AS n_peptides, coalesce(own.n, 0) AS n_unique_peptides,
    EXISTS (
        FROM sets larger WHERE larger.experiment_id = sets.experiment_id
        AND len(larger.peptides) > len(sets.peptides) AND list_has_all(larger.peptides, sets.peptides)
    ) AS is_subsumed
FROM held JOIN sets USING (experiment_id, peptides)
LEFT JOIN own ON own.experiment_id = sets.experiment_id AND own.group_id = sets.group_id
"""

_LONG = " UNION ALL ".join(f"SELECT experiment_id, id, '{s}' AS sample_name, lfq_intensity_{s} AS value FROM src" for s in SAMPLES)
INFERRED_QUANTIFICATION_SQL = f"""
WITH inferred AS ({PROTEIN_INFERENCE_SQL}),
src AS (SELECT DISTINCT ON (experiment_id, id) * FROM protein_groups),
listed AS (SELECT experiment_id, id, unnest(string_split(protein_ids, ';')) AS uniprot_id FROM src),
owner AS (
    SELECT DISTINCT ON (experiment_id, id) experiment_id, id, group_id FROM listed JOIN inferred USING (experiment_id, uniprot_id)
    ORDER BY experiment_id, id, n_peptides DESC, group_id
)
SELECT experiment_id, group_id, sample_name, sum(value) AS intensity, count(*) AS n_rows
FROM ({_LONG}) JOIN owner USING (experiment_id, id) WHERE value > 0 AND isfinite(value) GROUP BY ALL
"""
