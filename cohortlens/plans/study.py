"""The diabetes escalation study as a preset.

Adults with type 2 diabetes who start metformin, followed for the start of a
second-line glucose-lowering drug.  This module is the only place that holds
study-specific codes, windows, bands and model lists; the operators take
them as arguments.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from cohortlens.operators.cohort import (
    ENTRY_FIRST_EVER,
    EXCLUDE_TWO_ANCHOR,
    CohortSpec,
)
from cohortlens.operators.temporal import ANY_TIME, DayWindow, FlagRule, OccurrenceRule
from cohortlens.operators.vocabulary import ConceptSet

# Root concept ids of the study's code sets (OMOP standard vocabulary ids).
METFORMIN = ConceptSet("metformin", (1503297,))
T2DM = ConceptSet("t2dm", (201826,))
PREGNANCY = ConceptSet("pregnancy", (4088927,))
HYPERTENSION = ConceptSet("hypertension", (320128,))
DEPRESSION = ConceptSet("depression", (440383,))
CHD = ConceptSet("chd", (317576,))
CKD = ConceptSet("ckd", (46271022,))
# The 22 second-line ingredients: SGLT2 inhibitors, GLP-1 agonists, DPP-4
# inhibitors, sulfonylureas, basal insulins, thiazolidinediones, meglitinides.
SECOND_LINE = ConceptSet(
    "second_line",
    (
        45774751, 44785829, 43526465, 793293, 793143, 40170911, 45774435, 1583722,
        1580747, 40166035, 40239216, 43013884, 1560171, 1559684, 1597756, 1502905,
        1516976, 35602717, 1525215, 1547504, 1516766, 1502826,
    ),
)
# The 15 kidney-function (eGFR) measurement codes.
EGFR = ConceptSet(
    "egfr",
    (
        3053283, 36306178, 3030104, 40771922, 3029859, 40764999, 36303797, 46236952,
        44790183, 42869913, 3049187, 3029829, 1619025, 1619026, 36660257,
    ),
)

STUDY_SETS = (METFORMIN, T2DM, PREGNANCY, HYPERTENSION, DEPRESSION, CHD, CKD, SECOND_LINE)
STUDY_SETS_WITH_LABS = STUDY_SETS + (EGFR,)

# Allowed demographic codes: female, male; five races; two ethnicities.
GENDERS = (8532, 8507)
RACES = (8657, 8515, 8516, 8557, 8527)
ETHNICITIES = (38003563, 38003564)

COMORBIDITY_FLAGS = (
    FlagRule("hypertension", "hypertension", DayWindow(-365, 0)),
    FlagRule("depression", "depression", ANY_TIME),
    FlagRule("chd", "chd", ANY_TIME),
    FlagRule("ckd", "ckd", ANY_TIME),
)

STUDY = CohortSpec(
    concept_sets=STUDY_SETS,
    entry_set="metformin",
    entry_start=dt.date(2009, 1, 15),
    entry_end=dt.date(2009, 12, 15),
    follow_set="second_line",
    diagnosis_set="t2dm",
    exclusion_set="pregnancy",
    prior_days=365,
    exit_days=334,
    censor_after=dt.date(2009, 12, 15),
    min_age=18,
    exclusion_window=DayWindow(-270, 365),
    genders=GENDERS,
    races=RACES,
    ethnicities=ETHNICITIES,
    flags=COMORBIDITY_FLAGS,
)

# Older rule version: two-anchor pregnancy rule and the latest eGFR at index.
STUDY_WITH_LABS = replace(
    STUDY,
    concept_sets=STUDY_SETS_WITH_LABS,
    exclusion_rule=EXCLUDE_TWO_ANCHOR,
    exclusion_anchor_window=DayWindow(-270, 0),
    exclusion_end_offset=-60,
    lab_set="egfr",
    lab_prefix="egfr",
)

# Declared new-user entry: the first metformin exposure ever must fall in the window.
STUDY_NEW_USERS = replace(STUDY, entry_mode=ENTRY_FIRST_EVER)

# Declared counted rules of the cohort definition.
OCCURRENCE_RULES = (
    OccurrenceRule("t2dm", "t2dm", ANY_TIME, "at_least", 1),
    OccurrenceRule("pregnancy", "pregnancy", DayWindow(-270, 365), "exactly", 0),
    OccurrenceRule("second_line", "second_line", DayWindow(0, None), "at_least", 1),
    OccurrenceRule("hypertension", "hypertension", DayWindow(-365, 0), "at_least", 0),
    OccurrenceRule("depression", "depression", ANY_TIME, "at_least", 0),
    OccurrenceRule("chd", "chd", ANY_TIME, "at_least", 0),
    OccurrenceRule("ckd", "ckd", ANY_TIME, "at_least", 0),
)

# Diabetes duration bands, right-closed (a, b], with en dashes.
DURATION_EDGES = (0, 180, 365, 547, 730)
DURATION_LABELS = ("0–6 mo", "6–12 mo", "12–18 mo", "18–24 mo")
# Age bands, right-closed, with hyphens.
AGE_EDGES = (17, 44, 64, 74, 120)
AGE_LABELS = ("18-44", "45-64", "65-74", "75+")

# First second-line drug to class; anything else is "Other".
DRUG_CLASSES = {
    "glyburide": "Sulfonylurea",
    "glipizide": "Sulfonylurea",
    "glimepiride": "Sulfonylurea",
    "pioglitazone": "Thiazolidinedione",
    "rosiglitazone": "Thiazolidinedione",
    "sitagliptin": "DPP-4 inhibitor",
    "nateglinide": "Meglitinide",
    "repaglinide": "Meglitinide",
}
OTHER_CLASS = "Other"

# The six drug classes of the pathway summary by class; other drugs are "Other".
PATHWAY_CLASSES = {
    "Sulfonylureas": ("glipizide", "glyburide", "glimepiride"),
    "TZDs": ("pioglitazone", "rosiglitazone"),
    "DPP-4i": ("sitagliptin", "saxagliptin", "linagliptin", "alogliptin"),
    "GLP-1 RA": ("semaglutide", "liraglutide", "dulaglutide", "exenatide"),
    "SGLT-2i": ("empagliflozin", "dapagliflozin", "canagliflozin", "ertugliflozin"),
    "Insulin": ("insulin glargine", "insulin detemir", "insulin degludec"),
}

FLAG_NAMES = ("hypertension", "depression", "chd", "ckd")

# Race dummies against White; duration dummies against the first band.
RACE_DUMMIES = {
    "race_black": "Black or African American",
    "race_asian": "Asian",
    "race_native_american": "American Indian or Alaska Native",
    "race_pacific_islander": "Native Hawaiian or Other Pacific Islander",
}
DURATION_DUMMIES = {"dur_6_12": "6–12 mo", "dur_12_18": "12–18 mo", "dur_18_24": "18–24 mo"}

BASE_COVARIATES = ("age_at_index", "male", "chd", "ckd", "depression", "hypertension")
MAIN_COVARIATES = BASE_COVARIATES + tuple(RACE_DUMMIES) + tuple(DURATION_DUMMIES)
RIDGE_PENALTY = 0.1

_DUR = tuple(DURATION_DUMMIES)
# Subgroup models: (label, split column, covariates).
SUBGROUP_SPLITS = (
    ("Diabetes duration", "diabetes_duration", BASE_COVARIATES),
    ("Gender", "gender", ("age_at_index", "chd", "ckd", "depression", "hypertension") + _DUR),
    ("Age", "age_group", ("male", "chd", "ckd", "depression", "hypertension") + _DUR),
    ("CHD", "chd", ("age_at_index", "male", "ckd", "depression", "hypertension") + _DUR),
    ("CKD", "ckd", ("age_at_index", "male", "chd", "depression", "hypertension") + _DUR),
    ("Depression", "depression", ("age_at_index", "male", "chd", "ckd", "hypertension") + _DUR),
    ("Hypertension", "hypertension", ("age_at_index", "male", "chd", "ckd", "depression") + _DUR),
    ("Ethnicity", "ethnicity", ("age_at_index", "male", "chd", "ckd", "depression") + _DUR),
)
SUBGROUP_MIN_N = 10

# Side-by-side contrasts: (name, flag column, covariates).
CONTRASTS = (
    ("sex", "male", ("age_at_index", "chd", "ckd", "depression", "hypertension")),
    ("age_65plus", "age_65plus", ("chd", "ckd", "depression", "hypertension")),
    ("dm_long", "dm_long", BASE_COVARIATES),
)
CONTRAST_MIN_N = 8

# Effect-modification tests: (label, primary, modifier, adjustment set).
INTERACTION_TESTS = (
    tuple((f"{c} × sex", c, "male", BASE_COVARIATES) for c in ("chd", "ckd", "depression", "hypertension"))
    + tuple(
        (f"{c} × age≥65", c, "age_65plus", BASE_COVARIATES + ("age_65plus",))
        for c in ("chd", "ckd", "depression", "hypertension")
    )
    + tuple(
        (f"{a} × {b}", a, b, BASE_COVARIATES)
        for a, b in (("chd", "ckd"), ("chd", "hypertension"), ("ckd", "hypertension"), ("depression", "hypertension"))
    )
)
DURATION_INTERACTION_TESTS = tuple(
    (f"{label} × DM≥12mo", primary, "dm_long", BASE_COVARIATES + ("dm_long",))
    for label, primary in (
        ("chd", "chd"),
        ("ckd", "ckd"),
        ("depression", "depression"),
        ("hypertension", "hypertension"),
        ("sex", "male"),
        ("age≥65", "age_65plus"),
    )
)

# Variables with one survival curve per level.
CURVE_VARIABLES = (
    "gender", "race", "age_group", "hypertension", "depression", "chd", "ckd", "diabetes_duration",
)
BOX_VARIABLES = (
    "age_group", "gender", "race", "hypertension", "depression", "chd", "ckd", "diabetes_duration",
)
