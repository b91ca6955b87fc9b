"""Repeat-payment propensity scoring for daily cohorts, on Spark.

A daily cohort is the set of users who paid on that day. This package builds cohorts from raw
logs, trains models to predict repeat payments, ranks new cohorts into campaign audiences and
reports ranking quality.
"""

__version__ = "0.1.0"
