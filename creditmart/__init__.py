"""Credit-risk data mart on Spark.

Lands four monthly raw feeds (loan ledger, customer attributes, customer
financials, clickstream) into bronze, cleans and enriches them into silver, and
publishes a loan-default label store and a customer feature store. Every step
is a DataFrame transform of built-in Spark expressions, so a backfill over any
range of months is one distributed write per table.
"""

__version__ = "0.1.0"
