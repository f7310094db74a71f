"""Personal data in texts, found and removed with Spark's own string functions.

A regular expression proposes the spans of each kind, a check of their digits confirms them
(Luhn for payment cards, modulo 97 for bank accounts, ranges for addresses and phone
numbers), and words shortly before a span, or before the list it stands in, raise its score.
Kinds that a pattern alone cannot tell from other text count only with such a word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from omicsweave.sources.tables import read_table


def digits_of(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda done, value: done + value)


def is_address(found: Column) -> Column:
    return F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("long") <= 255, F.lit(False)))


def passes_luhn(found: Column) -> Column:
    digits = digits_of(found)

    def weigh(digit: Column, place: Column) -> Column:
        value = digit.cast("int") * (place % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    fits = F.length(digits).between(13, 19)
    return F.when(fits, total(F.transform(F.split(F.reverse(digits), "(?<=.)(?=.)"), weigh)) % 10 == 0).otherwise(False)


def passes_mod_97(found: Column) -> Column:
    account = F.regexp_replace(found, " ", "")
    turned = F.concat(F.substring(account, 5, 34), F.substring(account, 1, 4))

    def append(done: Column, sign: Column) -> Column:
        letter = F.ascii(sign) >= F.ascii(F.lit("A"))
        return F.when(letter, (done * 100 + F.ascii(sign) - 55) % 97).otherwise((done * 10 + F.ascii(sign) - 48) % 97)

    fits = F.length(account).between(15, 34)
    return F.when(fits, F.aggregate(F.split(turned, "(?<=.)(?=.)"), F.lit(0), append) == 1).otherwise(False)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how it is proposed, confirmed and scored."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    # Text without this cannot match; None: any digit will do.
    needs: str | None = None


# Patterns take characters possessively where nothing after them could use what they give
# back, and start only where a run of their first characters starts or the previous match
# ended, so that long runs cost no repeated attempts.
KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda found: F.lit(True), 0.9, "mail|contact|write|address", "@",
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        is_address, 0.6, "ip|host|server|login|address",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        passes_luhn, 0.8, "card|visa|credit|debit|pay",
    ),
    Kind(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda found: F.length(digits_of(found)).between(9, 15), 0.6, "phone|call|tel|mobile|fax", "+",
    ),
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        passes_mod_97, 0.9, "iban|account|bank|transfer",
    ),
    Kind(
        "national_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda found: F.lit(True), 0.3, "ssn|social security|tax id|national id",
    ),
)
BASE_KINDS = ("email", "ip", "card", "phone")
# A word of context within this many characters before a span, but after the previous match of
# its kind, adds this much to its score.
CONTEXT_CHARS, CONTEXT_SCORE, LEAST_SCORE = 40, 0.3, 0.5
# Parts of a text whose spans are added up together.
BLOCK_PARTS = 500
# Between the members of a list, which share the context of the first.
LIST_GAP = r"^[\s,;/|&+]*(?:(?:and|or)\s+)?$"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def cut_text(text: Column, kind: Kind) -> Column:
    """The text as an array of ``before`` (text up to a match), ``found`` (the match) and its ``score``.

    The score is null where the check fails. The last element holds the rest of the text.
    """
    whole = F.array(F.struct(text.alias("before"), F.lit(None).cast("string").alias("found")))
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))

    def align(found: Column) -> Column:
        gaps = F.split(text, kind.pattern, -1)
        return F.when(F.size(found) == 0, whole).otherwise(
            F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("before"), match.alias("found")))
        )

    def mark(part: Column) -> Column:
        near = F.lower(F.right(part["before"], F.lit(CONTEXT_CHARS))).rlike(rf"\b(?:{kind.context})")
        holds = part["found"].isNotNull() & kind.confirm(part["found"])
        sign = F.when(near, "c").when(F.lower(part["before"]).rlike(LIST_GAP), "l").otherwise("s")
        return F.when(holds, sign).otherwise("-")

    def score(parts: Column) -> Column:
        # One sign per part: with context, next in a list, single, not confirmed. Context passes on along a list.
        signs = F.regexp_replace(F.array_join(F.transform(parts, mark), ""), r"(c|(?!^)\G)l", "$1c")
        high, low = min(1.0, kind.score + CONTEXT_SCORE), kind.score if kind.score >= LEAST_SCORE else None

        def scored(part: Column, sign: Column) -> Column:
            value = F.when(sign == "c", F.lit(high)).when(sign != "-", F.lit(low).cast("double"))
            return F.struct(part["before"], part["found"], value.alias("score"))

        return F.zip_with(parts, F.split(signs, "(?<=.)(?=.)"), scored)

    possible = text.contains(kind.needs) if kind.needs else text.rlike("[0-9]")
    return bind(F.when(possible, bind(matches, align)).otherwise(whole), score)


def spans_of(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one kind: kind, start, end (exclusive) in code points, and score."""
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        span = F.struct(F.lit(kind.name).alias("kind"), start.alias("start"), end.alias("end"), part["score"].alias("score"))
        spans = F.when(part["score"].isNotNull(), F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    def add_block(done: Column, block: Column) -> Column:
        added = F.aggregate(block, F.struct(done["at"].alias("at"), nothing.alias("spans")), add)
        return bind(added, lambda new: F.struct(new["at"].alias("at"), F.concat(done["spans"], new["spans"]).alias("spans")))

    def in_blocks(parts: Column) -> Column:
        # Each span copies those before it in its block only.
        blocks = F.sequence(F.lit(1), F.size(parts), F.lit(BLOCK_PARTS))
        return F.transform(blocks, lambda first: F.slice(parts, first, BLOCK_PARTS))

    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))
    return F.aggregate(bind(cut_text(text, kind), in_blocks), start, add_block, lambda done: done["spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each text of ``docs`` (``doc_id``, ``text``), one row per row.

    Counts of the base kinds, the checksum of their spans, all spans as text
    (``kind:start:end``, by kind, then place) and the scored ``findings``. A null or empty
    text has none; repeated rows and missing ids are kept.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *(spans_of(text, kind).alias(f"of_{kind.name}") for kind in KINDS))

    def written(kinds: tuple[str, ...]) -> Column:
        spans = F.concat(*(F.col(f"of_{name}") for name in kinds))
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    names = tuple(kind.name for kind in KINDS)
    return found.select(
        "doc_id",
        *(F.size(f"of_{name}").cast("long").alias(f"n_{name}") for name in BASE_KINDS),
        F.sha2(written(BASE_KINDS), 256).alias("base_sha256"),
        written(names).alias("spans"),
        F.concat(*(F.col(f"of_{name}") for name in names)).alias("findings"),
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets.

    All rows and columns stay; a null text stays null, ``n_chars`` follows the new text.
    """

    def replaced(kind: Kind) -> Column:
        def written(part: Column) -> Column:
            found = F.when(part["score"].isNotNull(), F.lit(f"[{kind.name}]")).otherwise(F.coalesce(part["found"], F.lit("")))
            return F.concat(part["before"], found)

        return F.array_join(F.transform(cut_text(F.col("text"), kind), written), "")

    out = docs
    for kind in KINDS:
        out = out.withColumn("text", F.when(F.col("text").isNotNull(), replaced(kind)))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def personal_data_from_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents."""
    return find_personal_data(read_table(spark, data_dir, "documents"))
