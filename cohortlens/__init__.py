"""cohortlens: cohort selection and time-to-event analytics on Spark.

The library turns longitudinal clinical records in the OMOP common data model
into study cohorts and analyses them: code-set expansion through the concept
hierarchy, temporal inclusion and exclusion rules, analysis frames,
descriptive tables, Kaplan-Meier curves, log-rank and rank-sum tests, Cox
proportional-hazards models (batched Newton fits with Efron ties), subgroup
and interaction screens, and treatment pathways.

Every operator takes and returns Spark DataFrames; the person-level work runs
as Spark joins, aggregations and windows, and only fixed-size model sums reach
the driver.
"""

__all__ = ["sources", "functions", "operators", "plans"]
