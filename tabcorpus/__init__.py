"""tabcorpus: curate many tabular machine-learning datasets into one indexed
Parquet corpus with Spark.

Every operator is a DataFrame transformation keyed by dataset, so one plan
handles all datasets at once.  See README.md for the job list.
"""

__version__ = "0.1.0"
