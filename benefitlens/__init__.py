"""Benefit-feed analytics on Spark.

Reports on plan coverage gaps, claim-cost spikes and roster headcounts, and an
incremental load that cleans, validates and enriches the employees, plans and
claims feeds. Every operator is a DataFrame-to-DataFrame function; the jobs in
``benefitlens.plans`` read tables from a folder and return DataFrames.
"""

__version__ = "0.1.0"
