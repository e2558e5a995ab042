"""Finding customer ids that belong to one person despite typing errors.

Two registrations are linked when they agree in one of name and social security
number and nearly agree in the other. Only records that share a key made for
such errors are compared, never all records with one name or number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelake.operators.components import connected_components
from featurelake.plans.lending import ENTITY

VALID_SSN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"
#: Typing errors that a name may have.
NAME_EDITS = 2


def link_people(records: DataFrame) -> DataFrame:
    """The person behind every ``Customer_ID`` of ``records``, which also hold ``Name`` and ``SSN``.

    Links ids with equal numbers and names at most two edits apart, and ids with
    equal names and numbers that differ in one digit. Names compare without case
    and outer spaces; missing names and malformed numbers match nothing. Links
    chain. Returns per id ``person_id``, the smallest id of its group, and
    ``linked_ids``, the number of ids in it.
    """
    rows = records.select(ENTITY, F.lower(F.trim("Name")).alias("name"), F.col("SSN").alias("ssn"))
    known = rows.where((F.col("name") != "") & F.col("ssn").rlike(VALID_SSN)).distinct().checkpoint()
    # One id stands for all that share a name and a number.
    people = known.groupBy("name", "ssn").agg(F.min(ENTITY).alias("person")).checkpoint()
    same = known.join(people, ["name", "ssn"]).select(F.col(ENTITY).alias("a"), F.col("person").alias("b"))
    groups = connected_components(same.unionByName(near_numbers(people)).unionByName(near_names(people)))
    of = (records.select(ENTITY).distinct().join(groups.withColumnRenamed("node", ENTITY), ENTITY, "left")
          .select(ENTITY, F.coalesce("component", ENTITY).alias("person_id")))
    return (of.join(of.groupBy("person_id").agg(F.count(F.lit(1)).alias("linked_ids")), "person_id")
            .select(ENTITY, "person_id", "linked_ids"))


def near_numbers(people: DataFrame) -> DataFrame:
    """Links between people of one name whose numbers differ in a single digit.

    With one digit blanked such numbers are equal. Ten at most share a blanked
    number, and all of them are linked.
    """
    digits = F.array(*(F.lit(k) for k in range(1, 12) if k not in (4, 7)))
    blanked = F.transform(digits, lambda k: F.overlay("ssn", F.lit("_"), k))
    return (people.select("name", "person", F.explode(blanked).alias("blanked"))
            .groupBy("name", "blanked").agg(F.min("person").alias("b"), F.collect_set("person").alias("a"))
            .where(F.size("a") > 1).select(F.explode("a").alias("a"), "b"))


def near_names(people: DataFrame) -> DataFrame:
    """Links between people of one number whose names are at most two edits apart.

    Of a name cut into three parts, two edits leave one part whole. The other
    name holds it within two places of where it was, so names meet by their
    parts and only those that share one are compared.
    """
    several = people.groupBy("ssn").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    names = people.join(several, "ssn", "left_semi").withColumn("chars", F.length("name"))
    every = lambda low, high: F.explode(F.sequence(low, high))
    part = F.col("part")
    start = lambda k: F.floor(k * F.col("chars") / (NAME_EDITS + 1)).cast("int")
    piece = lambda shift: F.substring("name" if shift is None else "other_name",
                                      start(part) + 1 + (0 if shift is None else shift), start(part + 1) - start(part))
    parts = names.withColumn("part", every(F.lit(0), F.lit(NAME_EDITS))).withColumn("piece", piece(None))
    edits = F.lit(NAME_EDITS)
    held = (names.select("ssn", F.col("name").alias("other_name"), F.col("person").alias("other"),
                         F.col("chars").alias("other_chars"))
            .withColumn("chars", every(F.greatest(F.lit(0), F.col("other_chars") - edits), F.col("other_chars")))
            .withColumn("part", every(F.lit(0), edits)).withColumn("shift", every(-edits, edits))
            .where(inside(start(part) + F.col("shift"), start(part + 1) + F.col("shift"), F.col("other_chars")))
            .withColumn("piece", piece(F.col("shift"))).drop("shift", "other_chars").distinct())
    return (parts.join(held, ["ssn", "chars", "part", "piece"])
            .where((F.col("name") != F.col("other_name")) & (F.levenshtein("name", "other_name", NAME_EDITS) >= 0))
            .select(F.col("person").alias("a"), F.col("other").alias("b")))


def inside(start: Column, end: Column, chars: Column) -> Column:
    return (start >= 0) & (end <= chars)
