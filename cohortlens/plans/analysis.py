"""From a cohort extract to the two analysis frames and the model features.

* exposure frame: every second-line exposure inside the person's follow-up,
  cleaned; the input of all pathway results.
* patient frame: one row per person at their first second-line exposure,
  with time to escalation and the duration and age bands; the input of every
  statistic.
* patient features: indicators, drug class, comorbidity count and dummies.

The first row per person is a per-person ``min`` over an ordering struct,
which aggregates map-side, so a person with many rows never becomes one
large window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlens.functions.text import clean_lower, clean_upper, strip_edges
from cohortlens.operators.features import bin_column, count_flags, indicator, map_values, one_hot
from cohortlens.operators.temporal import first_per_key
from cohortlens.plans import study

KEY = "person_id"

EXPOSURE_COLUMNS = [
    "person_id", "gender", "race", "ethnicity", "age_at_index", "cohort_start_date",
    "first_t2dm_date", "diabetes_duration_days", "cohort_end_date",
    "observation_period_start_date", "observation_period_end_date", "second_line_drug_name",
    "second_line_start_date", "second_line_end_date", "hypertension", "depression", "chd", "ckd",
    "censor_date", "days_to_drug", "study_period_days",
]

PATIENT_COLUMNS = [
    "person_id", "gender", "race", "ethnicity", "age_at_index", "cohort_start_date",
    "diabetes_duration_days", "cohort_end_date", "second_line_drug_name", "second_line_start_date",
    "hypertension", "depression", "chd", "ckd", "study_period_days", "time_to_escalation",
    "diabetes_duration", "event", "age_group",
]


def within_follow_up(extract: DataFrame) -> DataFrame:
    """Exposures starting on or before the cohort end (nulls on either side drop)."""
    return extract.where(F.col("second_line_start_date") <= F.col("cohort_end_date"))


def clean_text(df: DataFrame) -> DataFrame:
    """Edge white space removed from four text columns; drug lower-case, gender upper-case."""
    return df.withColumns(
        {
            "second_line_drug_name": clean_lower(F.col("second_line_drug_name")),
            "gender": clean_upper(F.col("gender")),
            "race": strip_edges(F.col("race")),
            "ethnicity": strip_edges(F.col("ethnicity")),
        }
    )


def with_follow_up_days(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "days_to_drug": F.datediff("second_line_start_date", "cohort_start_date"),
            "study_period_days": F.datediff("cohort_end_date", "cohort_start_date"),
        }
    )


def exposure_frame(extract: DataFrame) -> DataFrame:
    """Cleaned second-line exposures from cohort start to cohort end; day-0 rows stay."""
    trimmed = with_follow_up_days(clean_text(within_follow_up(extract)))
    kept = trimmed.where(F.col("days_to_drug") >= 0)
    renamed = kept.withColumnsRenamed({f"{f}_flag": f for f in study.FLAG_NAMES})
    return renamed.select(*EXPOSURE_COLUMNS)


def first_per_person(exposures: DataFrame) -> DataFrame:
    """Each person's earliest exposure row: start date, then drug name, then end date (nulls last)."""
    return first_per_key(
        exposures, [KEY], ["second_line_start_date", "second_line_drug_name", "second_line_end_date"]
    ).select(*exposures.columns)


def patient_steps(first: DataFrame) -> dict[str, object]:
    """The successive patient-frame filters, as columns over the first rows."""
    t = F.col("days_to_drug")
    return {
        "positive_time": t != 0,
        "positive_duration": F.col("diabetes_duration_days") > 0,
        "before_period_end": F.col("study_period_days") > t,
    }


def patient_frame(exposures: DataFrame) -> DataFrame:
    """One row per person: time to first second-line drug, bands and ``event = 1``.

    A person whose first exposure is on day 0, whose diabetes duration is
    missing or not positive, or whose first exposure is on or after the end of
    follow-up is dropped whole (not moved to a later exposure).
    """
    first = first_per_person(exposures)
    cond = F.lit(True)
    for c in patient_steps(first).values():
        cond = cond & c
    kept = first.where(cond)
    out = kept.withColumns(
        {
            "time_to_escalation": F.col("days_to_drug"),
            "diabetes_duration": bin_column(
                F.col("diabetes_duration_days"), study.DURATION_EDGES, study.DURATION_LABELS
            ),
            "event": F.lit(1),
            "age_group": bin_column(F.col("age_at_index"), study.AGE_EDGES, study.AGE_LABELS),
        }
    )
    return out.select(*PATIENT_COLUMNS)


def extract_attrition(typed_extract: DataFrame) -> DataFrame:
    """Rows and people through each cleaning step; day-0 rows counted at step 3.

    One aggregate per person counts the rows of steps 1-3 and picks the first row
    that the steps 4-7 look at; one total over it gives all steps.
    """
    t = F.col("days_to_drug")
    in_time = F.col("second_line_start_date") <= F.col("cohort_end_date")
    rows = with_follow_up_days(clean_text(typed_extract))
    order = ["second_line_start_date", "second_line_drug_name", "second_line_end_date"]
    rest = [c for c in EXPOSURE_COLUMNS if c in rows.columns and c not in (KEY, *order)]
    first = F.struct(
        *[part for i, c in enumerate(order) for part in (F.col(c).isNull().alias(f"null_{i}"), F.col(c))], *rest
    )
    people = rows.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("raw"),
        F.count_if(in_time).alias("within_follow_up"),
        F.count_if(in_time & (t >= 0)).alias("non_negative"),
        F.count_if(in_time & (t == 0)).alias("day0"),
        F.min(F.when(in_time & (t >= 0), first)).alias("first"),
    )
    people = people.select(KEY, "raw", "within_follow_up", "non_negative", "day0", "first.*")
    kept = {"first_per_person": F.col("non_negative") > 0}
    for name, passes in patient_steps(people).items():
        kept[name] = F.coalesce([*kept.values()][-1] & passes, F.lit(False))
    steps = {name: F.col(name) for name in ("raw", "within_follow_up", "non_negative")}
    steps |= {name: passes.cast("bigint") for name, passes in kept.items()}
    known = F.col(KEY).isNotNull()
    totals = people.agg(
        F.array(*[
            F.struct(
                F.lit(i).alias("step"), F.lit(name).alias("step_name"),
                F.coalesce(F.sum(n), F.lit(0)).alias("rows"), F.count_if(known & (n > 0)).alias("persons"),
                (F.coalesce(F.sum("day0"), F.lit(0)) if name == "non_negative" else F.lit(None).cast("bigint")).alias("day0_rows"),
            )
            for i, (name, n) in enumerate(steps.items(), 1)
        ]).alias("steps")
    )
    return totals.select(F.inline("steps"))


def patient_features(patients: DataFrame) -> DataFrame:
    """Indicators, first drug class, comorbidity count and race and duration dummies."""
    out = patients.withColumns(
        {
            "male": indicator(F.col("gender") == "MALE"),
            "age_65plus": indicator(F.col("age_at_index") >= 65),
            "dm_long": indicator(F.col("diabetes_duration_days") >= 365),
            "comorbidity_count": count_flags(study.FLAG_NAMES),
            "first_drug_class": map_values(
                F.col("second_line_drug_name"), study.DRUG_CLASSES, study.OTHER_CLASS
            ),
        }
    )
    out = one_hot(out, "diabetes_duration", None, names=study.DURATION_DUMMIES)
    return one_hot(out, "race", None, names=study.RACE_DUMMIES)


FEATURE_COLUMNS = [
    "person_id", "male", "age_65plus", "dm_long", "comorbidity_count", "first_drug_class",
    "dur_6_12", "dur_12_18", "dur_18_24", "race_black", "race_asian", "race_native_american",
    "race_pacific_islander",
]
