"""Demographic encodings of the attributes feed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmart.functions.casts import lenient_int

# Occupation classes: exact, case-sensitive job titles per class.
OCCUPATION_CLASSES = {
    "Professional": ["Doctor", "Engineer", "Lawyer", "Scientist", "Teacher"],
    "Management": ["Executive", "Manager"],
    "Technology": ["Architect", "Developer"],
    "Business": ["Business", "Entrepreneur"],
    "Skilled_Trade": ["Mechanic", "Technician"],
}
OTHER_OCCUPATION = "Other"
MAPPED_TITLES = [title for titles in OCCUPATION_CLASSES.values() for title in titles]

# Age bands: (exclusive upper bound, band); older ages and unknown age are retirement age.
AGE_BANDS = [(25, "Young_Adult"), (35, "Young_Professional"), (50, "Mid_Career"), (65, "Senior_Professional")]
AGE_BAND_ELSE = "Retirement_Age"

# Age risk score: (exclusive upper bound, score); U-shaped, 3 for unknown age.
AGE_RISK = [(22, 3), (30, 2), (50, 1), (65, 2)]
AGE_RISK_ELSE = 3


def age_years(age: Column) -> Column:
    return lenient_int(age)


def occupation_class(occupation: Column) -> Column:
    expr = None
    for klass, titles in OCCUPATION_CLASSES.items():
        cond = occupation.isin(titles)
        expr = F.when(cond, klass) if expr is None else expr.when(cond, klass)
    return expr.otherwise(OTHER_OCCUPATION)


def age_group(age: Column) -> Column:
    expr = None
    for bound, band in AGE_BANDS:
        expr = F.when(age < bound, band) if expr is None else expr.when(age < bound, band)
    return expr.otherwise(AGE_BAND_ELSE)


def age_risk_score(age: Column) -> Column:
    expr = None
    for bound, score in AGE_RISK:
        expr = F.when(age < bound, score) if expr is None else expr.when(age < bound, score)
    return expr.otherwise(AGE_RISK_ELSE).cast("int")


def near_title(occupation: Column) -> Column:
    """The mapped title equal to the text after trimming and case folding, else NULL."""
    folded = F.lower(F.regexp_replace(occupation, r"^\s+|\s+$", ""))
    expr = None
    for title in MAPPED_TITLES:
        cond = folded == F.lit(title.lower())
        expr = F.when(cond, title) if expr is None else expr.when(cond, title)
    return expr
