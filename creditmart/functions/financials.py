"""Cleaning of the financials feed and affordability ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmart.functions.casts import lenient_double, lenient_int, strip_trailing_underscores
from creditmart.functions.loans import EPSILON

# "Y Years and M Months": plural words only, case-sensitive, first match anywhere.
CREDIT_HISTORY = r"([0-9]+) Years and ([0-9]+) Months"

# LIKE patterns of the spending classes; '_' matches any one character.
LOW_SPENT = "%Low_spent%"
HIGH_SPENT = "%High_spent%"


def annual_income_clean(income: Column) -> Column:
    return strip_trailing_underscores(income).try_cast("float")


def num_of_loan_clean(loans: Column) -> Column:
    return lenient_int(strip_trailing_underscores(loans))


def credit_history_months(text: Column) -> Column:
    """12 * years + months of the first duration found; 0 when none (or on overflow)."""
    years = F.regexp_extract(text, CREDIT_HISTORY, 1).try_cast("int")
    months = F.regexp_extract(text, CREDIT_HISTORY, 2).try_cast("int")
    return F.coalesce(F.try_add(F.try_multiply(F.lit(12), years), months), F.lit(0))


def debt_to_income(emi: Column, salary: Column) -> Column:
    return F.try_divide(emi.cast("double"), salary.cast("double") + F.lit(EPSILON))


def savings_rate(invested: Column, salary: Column) -> Column:
    return F.try_divide(lenient_double(invested), salary.cast("double") + F.lit(EPSILON))


def credit_card_intensity(cards: Column, accounts: Column) -> Column:
    """Cards per bank account; a NULL, zero or negative account count counts as 1."""
    return F.try_divide(cards.cast("double"), F.greatest(accounts, F.lit(1)).cast("double"))


def spending_class(behaviour: Column) -> Column:
    return (
        F.when(behaviour.like(LOW_SPENT), "Low_Spender")
        .when(behaviour.like(HIGH_SPENT), "High_Spender")
        .otherwise("Medium_Spender")
    )


def is_classified_behaviour(behaviour: Column) -> Column:
    """True when the text names a low or high spending class; NULL text is not classified."""
    return F.coalesce(behaviour.like(LOW_SPENT) | behaviour.like(HIGH_SPENT), F.lit(False))


def financial_columns() -> dict[str, Column]:
    """The seven derived financial columns, keyed by output name, in output order."""
    return {
        "Annual_Income_Clean": annual_income_clean(F.col("Annual_Income")),
        "Num_of_Loan_Clean": num_of_loan_clean(F.col("Num_of_Loan")),
        "Credit_History_Age_Months": credit_history_months(F.col("Credit_History_Age")),
        "debt_to_income_ratio": debt_to_income(F.col("Total_EMI_per_month"), F.col("Monthly_Inhand_Salary")),
        "savings_rate": savings_rate(F.col("Amount_invested_monthly"), F.col("Monthly_Inhand_Salary")),
        "credit_card_intensity": credit_card_intensity(F.col("Num_Credit_Card"), F.col("Num_Bank_Accounts")),
        "Payment_Behaviour_Category": spending_class(F.col("Payment_Behaviour")),
    }
