"""featurekit: turn raw loan-application and repayment-history tables into
model-ready feature matrices with Spark DataFrame jobs.

Subpackages:
  functions  row-wise Column builders
  operators  cleaning, statistics, encoders, joins and profiles
  sources    table, CSV and fitted-state readers and writers
  plans      end-to-end jobs and one query function per report
  streaming  incremental history aggregates and CSV intake
"""

__version__ = "0.1.0"
