"""Membership-business analytics on Spark.

Revenue and ledger postings, receivables, recurring billing, point of sale,
membership lifecycle, facility usage, prepaid packages, partner programmes and
data-quality checks, each written as a function from DataFrames to DataFrames
on Spark's own operators.
"""

__version__ = "0.1.0"
