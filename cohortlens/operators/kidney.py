"""Kidney disease by measured function, compared with recorded diagnoses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.functions.text import strip_edges
from cohortlens.operators.temporal import KEY

# Filtration below this value is low, and must stay low for this many days.
LOW_FILTRATION = 60
LASTING_DAYS = 90


def lasting_low_days(tests: DataFrame) -> DataFrame:
    """Per person the first day on which filtration has been low for long (``lab_date``), and
    how many days have a usable test (``n_days``).

    A number decides; without one, the text ``>60`` counts as normal.  A day with a normal test is
    normal.  A normal day ends a spell of low ones.
    """
    value = F.col("value_as_number")
    normal = F.when(value.isNotNull(), value >= LOW_FILTRATION).when(strip_edges(F.col("value_source_value")) == ">60", True)
    days = tests.select(KEY, F.col("measurement_date").alias("day"), normal.alias("normal")).where("normal is not null")
    days = days.groupBy(KEY, "day").agg(F.max("normal").alias("normal"))
    spell = F.sum(F.col("normal").cast("int")).over(W.partitionBy(KEY).orderBy("day"))
    low_day = F.when(~F.col("normal"), F.col("day"))
    spells = days.withColumn("spell", spell).withColumn("since", F.min(low_day).over(W.partitionBy(KEY, "spell")))
    lasting = F.when(F.datediff(low_day, "since") >= LASTING_DAYS, F.col("day"))
    return spells.groupBy(KEY).agg(F.min(lasting).alias("lab_date"), F.count("*").alias("n_days"))


def kidney_disease(tests: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Everyone with lasting low filtration or a diagnosis, and which of both shows it."""
    diagnosed = diagnoses.groupBy(KEY).agg(F.min("condition_start_date").alias("diagnosis_date"))
    both = lasting_low_days(tests).join(diagnosed, KEY, "full").where("lab_date is not null or diagnosis_date is not null")
    finding = F.when(F.col("lab_date").isNull(), "diagnosis only").when(F.col("diagnosis_date").isNull(), "lab only").otherwise("both")
    return both.select(KEY, "lab_date", "diagnosis_date", finding.alias("finding"), F.coalesce("n_days", F.lit(0)).cast("bigint").alias("n_days"))
