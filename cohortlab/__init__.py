"""cohortlab: DataFrame operators for longitudinal patient event data on Spark.

The package turns raw clinical tables (coded events, outcomes, orders, lab
results, ICU admissions, EEG segments) into cohort statistics, windowed
mortality features, phenotype labels, patient graphs, visit sequences and
model scores.  Every operator takes and returns Spark DataFrames, so the
work is planned by Catalyst and runs wherever the session runs.
"""

from cohortlab.session import build_session, checkpoint, output_dir

__all__ = ["build_session", "checkpoint", "output_dir"]
