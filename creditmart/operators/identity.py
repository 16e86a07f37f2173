"""Finding persons who hold several customer keys under slightly different names or numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmart.sources.lake import shared_root

#: Positions of the digits in an identity number such as 123-45-6789.
DIGITS = (1, 2, 3, 5, 6, 8, 9, 10, 11)

#: Persons that may share all digits of a number but one before their names are looked at too.
MAX_BLOCK = 50


def customer_records(attributes: DataFrame) -> DataFrame:
    """One row per customer key with its greatest name and its greatest well-formed identity number."""
    well_formed = F.when(F.col("SSN").rlike(r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"), F.col("SSN"))
    return attributes.groupBy("Customer_ID").agg(F.max("Name").alias("Name"), F.max(well_formed).alias("SSN"))


def _without_a_character(text: Column) -> Column:
    """The text, and the text without each of its characters. Texts one edit apart have one of these in common."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.concat(F.array(text), F.when(F.length(text) > 0, shorter).otherwise(F.array().cast("array<string>"))))


def _matches(people: DataFrame) -> DataFrame:
    """Pairs (a, b) of people (id, name, number) whose names and numbers are each at most one edit apart.

    Numbers have one form, so one edit is another digit at one place. People meet where
    all digits but one agree. Where too many do, as under made-up numbers, they also
    have to agree in a name without one character.
    """
    masked = F.explode(F.array(*[F.overlay("number", F.lit("?"), at) for at in DIGITS])).alias("block")
    blocks = people.select("id", "name", masked)
    sizes = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    blocks = blocks.join(sizes, "block")
    small = blocks.where(F.col("n") <= MAX_BLOCK).withColumn("part", F.lit(""))
    large = blocks.where(F.col("n") > MAX_BLOCK).withColumn("part", F.explode(_without_a_character(F.col("name"))))
    blocks = small.unionByName(large).select("block", "part", "id", "name")
    other = blocks.select("block", "part", F.col("id").alias("b"), F.col("name").alias("name_b"))
    close = F.levenshtein("name", "name_b", 1) >= 0
    return blocks.join(other, ["block", "part"]).where((F.col("id") < F.col("b")) & close).select(F.col("id").alias("a"), "b").distinct()


def _groups(pairs: DataFrame) -> DataFrame:
    """(id, person) for every id of `pairs` (a, b): the smallest id that pairs lead to.

    Each round takes the smallest label among neighbours and then that label's own label,
    so the rounds grow with the logarithm of the longest chain.
    """
    pairs = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = pairs.select(F.col("a").alias("id"), F.col("a").alias("person")).distinct()
    while True:
        near = pairs.join(labels, pairs["b"] == labels["id"]).groupBy("a").agg(F.min("person").alias("near"))
        nearer = labels.join(near, labels["id"] == near["a"]).select("id", F.col("person").alias("before"), F.least("person", "near").alias("next"))
        theirs = nearer.select(F.col("id").alias("next"), F.col("next").alias("person"))
        labels = nearer.join(theirs, "next").select("id", "before", "person").checkpoint()
        if labels.where("before <> person").isEmpty():
            return labels.select("id", "person")
        labels = labels.select("id", "person")


def identity_groups(records: DataFrame) -> DataFrame:
    """Customer keys of persons who hold several: Customer_ID, person_id and the number of the person's keys.

    `records` has one row per Customer_ID with Name and SSN. Two match when their names, in
    lower case and with single spaces, are at most one edit apart and their numbers too.
    Matches are passed on: all that are linked are one person, named by the smallest key.
    Records without name or number match none. Records that agree in both are compared as one.
    """
    shared_root(records.sparkSession)
    name = F.lower(F.trim(F.regexp_replace("Name", r"\s+", " ")))
    records = records.where("Name IS NOT NULL AND SSN IS NOT NULL").select("Customer_ID", name.alias("name"), F.col("SSN").alias("number"))
    people = records.groupBy("name", "number").agg(F.min("Customer_ID").alias("id")).checkpoint()
    persons = people.join(_groups(_matches(people)), "id", "left").select("name", "number", F.coalesce("person", "id").alias("person"))
    held = records.join(persons, ["name", "number"]).select("Customer_ID", "person")
    several = held.groupBy("person").agg(F.min("Customer_ID").alias("person_id"), F.count(F.lit(1)).alias("keys")).where("keys > 1")
    return held.join(several, "person").select("Customer_ID", "person_id", "keys")
