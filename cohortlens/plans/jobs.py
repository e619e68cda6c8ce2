"""Named jobs of the study, each a function of ``(spark, location)``.

``location`` is the folder holding one Parquet file per table.  Every job
reads the tables it needs, runs the operators, and returns a DataFrame whose
floating columns are rounded to six decimals for reporting.  Jobs that the
study persists (extracts and analysis frames) write their table to the
session's work folder and return it read back.
"""

from __future__ import annotations

import calendar
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.distributions import chi2_sf
from cohortlens.operators import cohort as co
from cohortlens.operators import cox as cx
from cohortlens.operators import describe as ds
from cohortlens.operators import pathways as pw
from cohortlens.operators import regimens as rg
from cohortlens.operators import survival as sv
from cohortlens.operators.episodes import risk_weights, split_at_onsets
from cohortlens.operators.kidney import kidney_disease
from cohortlens.operators.propensity import balance_rows, propensity_weights
from cohortlens.operators.quality import RECORD_TABLES, record_quality
from cohortlens.operators.screening import false_discovery_rate, screen_traits
from cohortlens.operators.sizing import broadcast_if_small
from cohortlens.operators.temporal import KEY, anchors, collapse_eras, latest_as_of, occurrence_rule
from cohortlens.operators.vocabulary import (
    decode_concepts,
    expand_concept_sets,
    match_events,
    rollup_to_ancestor,
)
from cohortlens.plans import analysis, starters, study
from cohortlens.sources.extract import type_extract
from cohortlens.sources.store import materialize
from cohortlens.sources.tables import RECORD_SCHEMAS, check_columns, load_table, load_tables, table_path

REPORT_DECIMALS = 6

COHORT_TABLES = (
    "person", "observation_period", "drug_exposure", "condition_occurrence", "concept",
    "concept_ancestor",
)


def report(df: DataFrame) -> DataFrame:
    """Round double columns to six decimals, but for p-values and copied laboratory values."""
    exact = lambda name: name in ("p", "q") or name.startswith("p_") or name.endswith(("_p", "_value"))
    return df.select(
        *[
            F.round(F.col(f.name), REPORT_DECIMALS).alias(f.name)
            if isinstance(f.dataType, T.DoubleType) and not exact(f.name)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def _tables(spark: SparkSession, location: str, names=COHORT_TABLES) -> dict[str, DataFrame]:
    return load_tables(spark, location, tuple(names))


def _inputs(spark, location, spec=study.STUDY, names=COHORT_TABLES, persist=False):
    tables = _tables(spark, location, names)
    return tables, co.tag_inputs(tables, spec, persist)


# ---------------------------------------------------------------- sources


def load_tables_job(spark: SparkSession, location: str) -> DataFrame:
    """Rows, columns and non-null values of the seven record tables after the schema check."""
    parts = []
    for name in RECORD_SCHEMAS:
        df = load_table(spark, location, name)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"), sum(F.count(F.col(c)) for c in df.columns).alias("n_values")
            ).select(F.lit(name).alias("table"), "n_rows", F.lit(len(df.columns)).alias("n_columns"), "n_values")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- vocabulary


def expand_concept_sets_job(spark: SparkSession, location: str) -> DataFrame:
    ancestors = load_table(spark, location, "concept_ancestor")
    return expand_concept_sets(ancestors, study.STUDY_SETS_WITH_LABS)


def rollup_to_ingredient_job(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, ("concept_ancestor", "concept"))
    return rollup_to_ancestor(t["concept_ancestor"], t["concept"], study.SECOND_LINE.roots)


def match_drug_events_job(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, ("concept_ancestor", "drug_exposure"))
    codes = expand_concept_sets(t["concept_ancestor"], (study.METFORMIN, study.SECOND_LINE))
    return match_events(t["drug_exposure"], "drug_concept_id", codes)


def decode_demographics_job(spark: SparkSession, location: str) -> DataFrame:
    t = _tables(spark, location, ("person", "concept"))
    out = decode_concepts(
        t["person"],
        t["concept"],
        {"gender": "gender_concept_id", "race": "race_concept_id", "ethnicity": "ethnicity_concept_id"},
    )
    return out.select(KEY, "year_of_birth", "gender", "race", "ethnicity")


# ---------------------------------------------------------------- cohort steps

_INDEX_TABLES = ("drug_exposure", "observation_period", "concept_ancestor")
_RULE_TABLES = ("person", "observation_period", "drug_exposure", "condition_occurrence", "concept_ancestor")


def index_events_job(spark: SparkSession, location: str) -> DataFrame:
    tables, inputs = _inputs(spark, location, names=_INDEX_TABLES)
    return co.index_events(inputs, tables["observation_period"], study.STUDY)


def first_ever_index_job(spark: SparkSession, location: str) -> DataFrame:
    tables, inputs = _inputs(spark, location, study.STUDY_NEW_USERS, _INDEX_TABLES)
    return co.index_events(inputs, tables["observation_period"], study.STUDY_NEW_USERS)


def _screen(tables, spec=study.STUDY):
    """Tagged inputs, index events, condition summary and rule flags, each written once.

    All of them are keyed by person, so unwritten they would run as one stage whose tasks hold
    the sorted rows of every join at once.
    """
    inputs = co.tag_inputs(tables, spec, persist=True)
    index = materialize(co.index_events(inputs, tables["observation_period"], spec), "index_events")
    cond = materialize(co.condition_summary(index, inputs, spec), "condition_summary")
    return inputs, index, cond, materialize(co.rule_flags(index, inputs, spec, cond), "rule_flags")


def _rule_flags(spark, location, spec=study.STUDY):
    tables = _tables(spark, location, _RULE_TABLES)
    _, index, _, flags = _screen(tables, spec)
    return tables["person"], index, flags


def cohort_rule_flags_job(spark: SparkSession, location: str) -> DataFrame:
    return _rule_flags(spark, location)[2]


def cohort_rule_attrition_job(spark: SparkSession, location: str) -> DataFrame:
    return co.rule_attrition(*_rule_flags(spark, location))


def cohort_rule_overlap_job(spark: SparkSession, location: str) -> DataFrame:
    """How many index people each pair of inclusion rules removes, and how many only that pair does."""
    return co.rule_overlap(_rule_flags(spark, location)[2])


def cohort_attrition_with_labs_job(spark: SparkSession, location: str) -> DataFrame:
    """Step counts under the older rule version, whose pregnancy rule needs two anchors."""
    return co.rule_attrition(*_rule_flags(spark, location, study.STUDY_WITH_LABS))


def pregnancy_exclusion_v23_job(spark: SparkSession, location: str) -> DataFrame:
    spec = study.STUDY_WITH_LABS
    tables, inputs = _inputs(spark, location, spec, ("drug_exposure", "observation_period", "condition_occurrence", "concept_ancestor"))
    index = materialize(co.index_events(inputs, tables["observation_period"], spec), "index_events")
    cond = co.condition_summary(index, inputs, spec)
    return cond.where("excl_two_anchor").select(KEY, "index_date")


def _members(spark, location):
    """Tagged inputs, index events of the members and their condition summary."""
    inputs, index, cond, flags = _screen(_tables(spark, location, _RULE_TABLES))
    passed = flags.where("passes_all").select(KEY)
    return inputs, index.join(passed, KEY, "left_semi"), cond.join(passed, KEY, "left_semi")


def comorbidity_flags_job(spark: SparkSession, location: str) -> DataFrame:
    _, _, cond = _members(spark, location)
    return cond.select(KEY, *[F.col(f.name).cast("int").alias(f"{f.name}_flag") for f in study.COMORBIDITY_FLAGS])


def latest_egfr_at_index_job(spark: SparkSession, location: str) -> DataFrame:
    spec = study.STUDY_WITH_LABS
    tables, inputs = _inputs(spark, location, spec, ("measurement",) + _INDEX_TABLES)
    index = co.index_events(inputs, tables["observation_period"], spec)
    labs = co.lab_values(tables["measurement"], inputs.codes, spec)
    out = latest_as_of(
        anchors(index, "index_date"), labs, "index_date", "measurement_date", "value_as_number",
        "unit_source_value", "egfr",
    )
    return report(out.select(KEY, "egfr_date", "egfr_value", "egfr_unit", F.col("egfr_flag").cast("int")))


def second_line_after_index_job(spark: SparkSession, location: str) -> DataFrame:
    tables, inputs = _inputs(spark, location, names=_INDEX_TABLES + ("concept",))
    index = co.index_events(inputs, tables["observation_period"], study.STUDY)
    return co.follow_exposures(index, inputs, study.STUDY)


def diabetes_duration_at_index_job(spark: SparkSession, location: str) -> DataFrame:
    tables, inputs = _inputs(spark, location, names=_INDEX_TABLES + ("condition_occurrence",))
    index = materialize(co.index_events(inputs, tables["observation_period"], study.STUDY), "index_events")
    cond = co.condition_summary(index, inputs, study.STUDY)
    return cond.where("has_diagnosis").select(
        KEY,
        F.col("first_diagnosis_date").alias("first_t2dm_date"),
        F.datediff("index_date", "first_diagnosis_date").alias("diabetes_duration_days"),
    )


def censor_dates_job(spark: SparkSession, location: str) -> DataFrame:
    _, inputs = _inputs(spark, location, names=("drug_exposure", "concept_ancestor"))
    return co.censor_dates(inputs, study.STUDY)


def cohort_end_dates_job(spark: SparkSession, location: str) -> DataFrame:
    inputs, members, _ = _members(spark, location)
    censor = co.censor_dates(inputs, study.STUDY)
    out = co.cohort_end(
        members.join(censor, KEY, "left"), "planned_end_date", "censor_date", "observation_period_end_date"
    )
    return out.select(KEY, "index_date", "observation_period_end_date", "censor_date", "cohort_end_date")


def occurrence_rule_counts_job(spark: SparkSession, location: str) -> DataFrame:
    tables, inputs = _inputs(spark, location, names=("drug_exposure", "observation_period", "condition_occurrence", "concept_ancestor"))
    index = co.index_events(inputs, tables["observation_period"], study.STUDY)
    events = inputs.conditions.select(KEY, "set_name", F.col("condition_start_date").alias("event_date")).unionByName(
        inputs.drugs.where(F.col("set_name") == study.STUDY.follow_set).select(
            KEY, "set_name", F.col("drug_exposure_start_date").alias("event_date")
        )
    )
    return occurrence_rule(index, events, study.OCCURRENCE_RULES, "index_date", "event_date")


def top_measurement_concepts_job(spark: SparkSession, location: str, k: int = 100) -> DataFrame:
    t = _tables(spark, location, ("measurement", "concept"))
    counts = t["measurement"].groupBy("measurement_concept_id").agg(
        F.count(F.lit(1)).alias("n"), F.count("value_as_number").alias("n_valued")
    )
    named = counts.join(
        t["concept"].select(F.col("concept_id").alias("measurement_concept_id"), "concept_name"),
        "measurement_concept_id",
        "inner",
    )
    top = named.orderBy(F.desc("n"), F.asc("measurement_concept_id")).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(W.orderBy(F.desc("n"), F.asc("measurement_concept_id"))))
    return ranked.select(F.col("rank").cast("int"), "measurement_concept_id", "concept_name", "n", "n_valued")


def collapse_drug_eras_job(spark: SparkSession, location: str, pad: int = 0) -> DataFrame:
    t = _tables(spark, location, ("drug_exposure", "concept_ancestor", "concept"))
    roots = study.METFORMIN.roots + study.SECOND_LINE.roots
    rollup = rollup_to_ancestor(t["concept_ancestor"], t["concept"], roots)
    ex = t["drug_exposure"].where(
        F.col("drug_exposure_end_date").isNotNull()
        & (F.col("drug_exposure_end_date") >= F.col("drug_exposure_start_date"))
    )
    rollup = broadcast_if_small(rollup)
    mapped = ex.join(rollup, ex.drug_concept_id == rollup.concept_id, "inner").select(
        KEY, "ingredient_name", "drug_exposure_start_date", "drug_exposure_end_date"
    )
    return collapse_eras(
        mapped, [KEY, "ingredient_name"], "drug_exposure_start_date", "drug_exposure_end_date", pad
    )


# ---------------------------------------------------------------- extracts


def _build(spark, location, spec, names, name):
    tables, inputs = _inputs(spark, location, spec, names, persist=True)
    extract = co.build_cohort(tables, spec, inputs, persist=True)
    return materialize(extract, name, order_by=co.EXTRACT_ORDER)


def build_cohort_job(spark: SparkSession, location: str) -> DataFrame:
    return report(_build(spark, location, study.STUDY, COHORT_TABLES, "extract"))


def build_cohort_with_labs_job(spark: SparkSession, location: str) -> DataFrame:
    return report(
        _build(spark, location, study.STUDY_WITH_LABS, COHORT_TABLES + ("measurement",), "extract_labs")
    )


def build_cohort_new_users_job(spark: SparkSession, location: str) -> DataFrame:
    return report(_build(spark, location, study.STUDY_NEW_USERS, COHORT_TABLES, "extract_new_users"))


# ---------------------------------------------------------------- analysis frames


def typed_extract(spark: SparkSession, location: str) -> DataFrame:
    return type_extract(spark.read.parquet(table_path(location, "cohort_extract")))


def read_extract_job(spark: SparkSession, location: str) -> DataFrame:
    return materialize(typed_extract(spark, location), "typed_extract")


def exposure_frame_job(spark: SparkSession, location: str) -> DataFrame:
    return materialize(analysis.exposure_frame(typed_extract(spark, location)), "exposure_frame")


def patient_frame_job(spark: SparkSession, location: str) -> DataFrame:
    return materialize(export_frames(spark, location).patients, "patient_frame")


@dataclass
class Frames:
    """The cohort extract, the exposure frame, the patient frame and that with features."""

    extract: DataFrame
    exposures: DataFrame
    patients: DataFrame
    features: DataFrame
    cache: dict = field(default_factory=dict)

    @property
    def spark(self) -> SparkSession:
        return self.exposures.sparkSession


def frames_from_extract(extract: DataFrame, persist: bool = False) -> Frames:
    """Analysis frames of a typed extract; ``persist`` writes them to the work folder once."""
    ex = analysis.exposure_frame(extract)
    if persist:
        ex = materialize(ex, "exposure_frame")
    feats = analysis.patient_features(analysis.patient_frame(ex))
    if persist:
        feats = materialize(feats, "patient_features")
    return Frames(extract, ex, feats.select(*analysis.PATIENT_COLUMNS), feats)


def export_frames(spark: SparkSession, location: str) -> Frames:
    """Frames of the delivered text export ``cohort_extract``."""
    return frames_from_extract(typed_extract(spark, location))


def records_frames(spark: SparkSession, location: str, persist: bool = False) -> Frames:
    """Frames computed straight from the record tables; the extract is written once."""
    tables, inputs = _inputs(spark, location, persist=True)
    extract = materialize(co.build_cohort(tables, study.STUDY, inputs, persist=True), "extract")
    return frames_from_extract(extract, persist)


def extract_attrition_job(spark: SparkSession, location: str) -> DataFrame:
    return analysis.extract_attrition(typed_extract(spark, location))


def patient_features_job(spark: SparkSession, location: str) -> DataFrame:
    return export_frames(spark, location).features.select(*analysis.FEATURE_COLUMNS)


def patient_frame_from_records_job(spark: SparkSession, location: str) -> DataFrame:
    """The patient frame computed straight from the record tables, written as a table."""
    return materialize(records_frames(spark, location).patients, "patient_frame_records")


# ---------------------------------------------------------------- descriptive

TIME, EVENT = "time_to_escalation", "event"


def describe_numeric_from(f: Frames) -> DataFrame:
    pf = f.patients
    return report(ds.describe_numeric(pf, ["time_to_escalation", "age_at_index", "diabetes_duration_days"]))


def model_covariate_summary_from(f: Frames) -> DataFrame:
    """Every variable of the main Cox model described before it is fitted, also those without values."""
    variables = ["time_to_escalation", "event", *study.MAIN_COVARIATES]
    described = ds.describe_numeric(f.features, variables)
    names = f.spark.createDataFrame([(v,) for v in variables], "variable string")
    return report(names.join(described, "variable", "left").withColumn("n", F.coalesce("n", F.lit(0).cast("bigint"))))


def frequency_tables_from(f: Frames) -> DataFrame:
    pf = f.features
    out = ds.frequency_table(
        pf,
        ["diabetes_duration", "second_line_drug_name", "first_drug_class", "comorbidity_count", "dm_long"],
        declared_levels={"diabetes_duration": study.DURATION_LABELS},
        numeric_order=["comorbidity_count", "dm_long"],
    )
    return report(out)


def comorbidity_count_distribution_from(f: Frames) -> DataFrame:
    pf = f.features
    out = ds.level_counts(pf, ["comorbidity_count"])
    return report(out.select(F.col("level").cast("int").alias("comorbidity_count"), "n", "percent"))


def _baseline(pf: DataFrame) -> DataFrame:
    with_count = pf.withColumn("comorbidity_count", analysis.count_flags(study.FLAG_NAMES))
    return ds.baseline_table(
        with_count,
        continuous=["age_at_index", "time_to_escalation"],
        categorical=["gender", "race", "ethnicity", "age_group", "diabetes_duration"],
        flags=list(study.FLAG_NAMES),
        count_col="comorbidity_count",
        band_orders={"age_group": study.AGE_LABELS, "diabetes_duration": study.DURATION_LABELS},
    )


def baseline_table_from(f: Frames) -> DataFrame:
    return report(_baseline(f.patients))


def baseline_table_text_from(f: Frames) -> DataFrame:
    table = _baseline(f.patients)
    return ds.baseline_table_text(table, ["age_at_index", "time_to_escalation"], ["comorbidity_count"])


def histograms_from(f: Frames) -> DataFrame:
    pf = f.patients
    return report(ds.histogram(pf, {"time_to_escalation": 20, "diabetes_duration_days": 30}))


def box_stats_from(f: Frames) -> DataFrame:
    return report(ds.box_stats(f.patients, TIME, study.BOX_VARIABLES))


def comorbidity_co_occurrence_from(f: Frames) -> DataFrame:
    return ds.co_occurrence(f.patients, study.FLAG_NAMES)


def duration_drug_share_from(f: Frames) -> DataFrame:
    out = ds.crosstab_share(f.patients, "diabetes_duration", "second_line_drug_name")
    return report(out)


def duration_class_share_from(f: Frames) -> DataFrame:
    out = ds.crosstab_share(f.features, "diabetes_duration", "first_drug_class")
    return report(out)


def screen_strata_from(f: Frames) -> DataFrame:
    pf = f.features
    return ds.screen_strata(pf, study.SUBGROUP_SPLITS, study.SUBGROUP_MIN_N)


# ---------------------------------------------------------------- survival


def kaplan_meier_from(f: Frames) -> DataFrame:
    return report(sv.kaplan_meier(f.patients, TIME, EVENT))


def kaplan_meier_by_from(f: Frames) -> DataFrame:
    return report(sv.kaplan_meier_by(f.patients, TIME, EVENT, study.CURVE_VARIABLES))


def kaplan_meier_by_class_from(f: Frames) -> DataFrame:
    pf = f.features
    out = sv.kaplan_meier_by(pf, TIME, EVENT, ["first_drug_class"])
    return report(out.drop("variable").withColumnRenamed("level", "first_drug_class"))


def survival_summary_from(f: Frames) -> DataFrame:
    pf = f.features
    return report(sv.survival_summary(pf, TIME, EVENT, study.CURVE_VARIABLES + ("first_drug_class",)))


def logrank_by_from(f: Frames) -> DataFrame:
    return report(sv.logrank(f.patients, TIME, EVENT, study.CURVE_VARIABLES))


def logrank_by_class_from(f: Frames) -> DataFrame:
    """k-sample log-rank test of time to escalation across first second-line drug classes."""
    return report(sv.logrank(f.features, TIME, EVENT, ["first_drug_class"]))


def mann_whitney_by_flag_from(f: Frames) -> DataFrame:
    return report(sv.mann_whitney(f.patients, TIME, study.FLAG_NAMES))


# ---------------------------------------------------------------- Cox models


def _coef_frame(spark: SparkSession, results, name: str) -> DataFrame:
    rows = [r[1:] for r in cx.coefficient_rows(results, [name])]
    schema = (
        "covariate string, coef double, se double, hr double, ci_low double, ci_high double, "
        "z double, p double"
    )
    return spark.createDataFrame(rows, schema)


def _main_models() -> list[cx.CoxModel]:
    return [
        cx.CoxModel("main", study.MAIN_COVARIATES, 0.0),
        cx.CoxModel("ridge", study.MAIN_COVARIATES, study.RIDGE_PENALTY),
    ]


MAIN_NAMES = ("main", "ridge")


def _cox_frame(f: Frames) -> DataFrame:
    """Patient features with every interaction product the study's screens use."""
    if "cox_frame" not in f.cache:
        terms = {
            f"{a}_x_{b}": F.col(a) * F.col(b)
            for _, a, b, _ in study.INTERACTION_TESTS + study.DURATION_INTERACTION_TESTS
        }
        f.cache["cox_frame"] = f.features.withColumns(terms)
    return f.cache["cox_frame"]


def _fits(f: Frames, models: list[cx.CoxModel]) -> dict[str, cx.CoxResult]:
    """Fit the models not fitted yet for these frames, all in one batch; return every fit."""
    fits = f.cache.setdefault("fits", {})
    missing = [m for m in models if m.name not in fits]
    if missing:
        wanted = [n for n in MAIN_NAMES if any(m.name == n for m in missing)]
        fits.update(cx.fit_cox(_cox_frame(f), TIME, EVENT, missing, concordance=wanted))
    return fits


def _main_fits(f: Frames) -> dict[str, cx.CoxResult]:
    """The main model and its ridge refit (with concordance), fitted together."""
    return _fits(f, _main_models())


def cox_main_from(f: Frames) -> DataFrame:
    return report(_coef_frame(f.spark, _main_fits(f), "main"))


def cox_ridge_main_from(f: Frames) -> DataFrame:
    return report(_coef_frame(f.spark, _main_fits(f), "ridge"))


def cox_fit_stats_from(f: Frames) -> DataFrame:
    res = _main_fits(f)
    rows = [(name, *cx.fit_stats_row(res[name])) for name in ("main", "ridge")]
    schema = (
        "model string, n bigint, events bigint, p int, log_likelihood double, "
        "log_likelihood_null double, partial_aic double, lr_statistic double, lr_df int, "
        "lr_p double, concordance double"
    )
    return report(f.spark.createDataFrame(rows, schema))


def proportional_hazards_test_from(f: Frames) -> DataFrame:
    """Whether each covariate's effect in the main model stays constant over time."""
    main = _main_fits(f)["main"]
    chi2 = [None] * len(main.covariates) if main.hazards_chi2 is None else main.hazards_chi2.tolist()
    tails = [chi2_sf(x, 1) for x in chi2]
    rows = [(c, x, p, None if p is None else p < 0.05) for c, x, p in zip(main.covariates, chi2, tails)]
    return report(f.spark.createDataFrame(rows, "covariate string, chi2 double, p double, violated boolean"))


def forest_table_from(f: Frames) -> DataFrame:
    coef = cox_main_from(f)
    rank = F.row_number().over(W.orderBy(F.asc("hr"), F.asc("covariate")))
    return coef.select("covariate", "hr", "ci_low", "ci_high", rank.cast("int").alias("rank"))


def _sql_text(value: str) -> str:
    """A SQL string literal."""
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _subgroup_models(pf: DataFrame) -> tuple[list[cx.CoxModel], list[tuple[str, str, str]]]:
    """Ridge models per level of each split; skips levels under the minimum size.

    The level lists and their sizes come from one small aggregate.
    """
    screen = ds.screen_strata(pf, study.SUBGROUP_SPLITS, study.SUBGROUP_MIN_N)
    kept = screen.where("varies").groupBy("stratum", "n").agg(F.collect_list("covariate").alias("covs"))
    by_stratum = {r["stratum"]: (r["n"], set(r["covs"])) for r in kept.collect()}
    models, labels = [], []
    for label, col, covs in study.SUBGROUP_SPLITS:
        prefix = f"{label}="
        for stratum, (n, varying) in sorted(by_stratum.items()):
            if not stratum.startswith(prefix) or n < study.SUBGROUP_MIN_N:
                continue
            level = stratum[len(prefix):]
            use = tuple(c for c in covs if c in varying)
            if not use:
                continue
            models.append(
                cx.CoxModel(
                    stratum, use, study.RIDGE_PENALTY, rows=stratum,
                    where=f"CAST(`{col}` AS STRING) = {_sql_text(level)}",
                )
            )
            labels.append((stratum, label, level))
    return models, labels


def cox_by_group_from(f: Frames) -> DataFrame:
    models, _ = _subgroup_models(f.features)
    res = _fits(f, models)
    rows = []
    for m in models:
        r = res[m.name]
        if r.coef is None or r.n < study.SUBGROUP_MIN_N:
            continue
        for cov, _, _, hr, lo, hi, _, p in r.table():
            rows.append((m.name, r.n, cov, hr, lo, hi, p))
    schema = "stratum string, n bigint, covariate string, hr double, ci_low double, ci_high double, p double"
    return report(f.spark.createDataFrame(rows, schema))


def _contrast_models(pf: DataFrame) -> list[cx.CoxModel]:
    """Ridge models for both values of each contrast flag with enough patients."""
    sizes = {
        (r["flag"], r["side"]): r["count"]
        for r in ds.unpivot_levels(pf, [c[1] for c in study.CONTRASTS])
        .groupBy(F.col("variable").alias("flag"), F.col("level").alias("side"))
        .count()
        .collect()
    }
    models = []
    for name, flag, covs in study.CONTRASTS:
        for side in (0, 1):
            if sizes.get((flag, str(side)), 0) < study.CONTRAST_MIN_N:
                continue
            models.append(
                cx.CoxModel(f"{name}|{side}", tuple(covs), study.RIDGE_PENALTY, rows=f"{flag}={side}", where=f"`{flag}` = {side}")
            )
    return models


def subgroup_contrast_from(f: Frames) -> DataFrame:
    models = _contrast_models(f.features)
    res = {m.name: r for m in models for r in [_fits(f, models)[m.name]]}
    rows = []
    for name, flag, covs in study.CONTRASTS:
        sides = {s: res.get(f"{name}|{s}") for s in (0, 1)}
        for cov in covs:
            vals = []
            seen = False
            for s in (0, 1):
                r = sides[s]
                row = None
                if r is not None and r.coef is not None:
                    for t in r.table():
                        if t[0] == cov:
                            row = t
                if row is None:
                    vals += [None] * 5
                else:
                    seen = True
                    vals += [r.n, row[3], row[4], row[5], row[7]]
            if seen:
                rows.append((name, cov, *vals))
    schema = (
        "contrast string, covariate string, n_0 bigint, hr_0 double, ci_low_0 double, ci_high_0 double, "
        "p_0 double, n_1 bigint, hr_1 double, ci_low_1 double, ci_high_1 double, p_1 double"
    )
    return report(f.spark.createDataFrame(rows, schema))


def _interaction_models(tests) -> list[cx.CoxModel]:
    """Reduced and full ridge models of each effect-modification test, on complete cases."""
    models = []
    for label, a, b, adjust in tests:
        term = f"{a}_x_{b}"
        main = tuple(dict.fromkeys((a, b) + tuple(adjust)))
        need = " AND ".join(f"`{c}` IS NOT NULL" for c in main)
        rows_key = "complete:" + ",".join(sorted(main))
        models.append(cx.CoxModel(f"{label}|reduced", main, study.RIDGE_PENALTY, rows=rows_key, where=need))
        models.append(cx.CoxModel(f"{label}|full", main + (term,), study.RIDGE_PENALTY, rows=rows_key, where=need))
    return models


def _study_models(f: Frames) -> list[cx.CoxModel]:
    """Every Cox model of the study."""
    models = _main_models() + _subgroup_models(f.features)[0] + _contrast_models(f.features)
    return models + _interaction_models(study.INTERACTION_TESTS + study.DURATION_INTERACTION_TESTS)


def _interaction_screen(f: Frames, tests) -> DataFrame:
    res = _fits(f, _interaction_models(tests))
    rows = []
    for label, a, b, _ in tests:
        full, reduced = res[f"{label}|full"], res[f"{label}|reduced"]
        term = f"{a}_x_{b}"
        row = next((t for t in full.table() if t[0] == term), None)
        if reduced.loglik is None or full.loglik is None:
            rows.append((label, full.n, None, None, None, None, None, None, None))
            continue
        if row is None:  # the product is constant, so both models are the same
            rows.append((label, full.n, None, None, None, None, 0.0, 1.0, "No"))
            continue
        lr = 2.0 * (full.loglik - reduced.loglik)
        lr_p = chi2_sf(lr, 1)
        rows.append((label, full.n, row[3], row[4], row[5], row[7], lr, lr_p, "Yes" if lr_p is not None and lr_p < 0.05 else "No"))
    schema = (
        "test string, n bigint, interaction_hr double, ci_low double, ci_high double, wald_p double, "
        "lr_statistic double, lr_p double, modifier string"
    )
    return report(f.spark.createDataFrame(rows, schema))


def interaction_screen_from(f: Frames) -> DataFrame:
    return _interaction_screen(f, study.INTERACTION_TESTS)


def duration_interaction_screen_from(f: Frames) -> DataFrame:
    return _interaction_screen(f, study.DURATION_INTERACTION_TESTS)


def model_fit_report_from(f: Frames) -> DataFrame:
    """Every survival model the study attempts: its patients, the rows used and how the fit went."""
    patients = f.features.count()
    screen = ds.screen_strata(f.features, study.SUBGROUP_SPLITS, study.SUBGROUP_MIN_N)
    strata = {r["stratum"]: r["n"] for r in screen.select("stratum", "n").distinct().collect()}
    sides = {
        (r["variable"], r["level"]): r["count"]
        for r in ds.unpivot_levels(f.features, [c[1] for c in study.CONTRASTS]).groupBy("variable", "level").count().collect()
    }
    # (family, model, name of its fit, patients, fewest patients)
    attempts = [("main", name, name, patients, 0) for name in MAIN_NAMES]
    attempts += [("group", stratum, stratum, n, study.SUBGROUP_MIN_N) for stratum, n in strata.items()]
    attempts += [
        ("contrast", f"{name}={side}", f"{name}|{side}", sides.get((flag, str(side)), 0), study.CONTRAST_MIN_N)
        for name, flag, _ in study.CONTRASTS
        for side in (0, 1)
    ]
    tests = study.INTERACTION_TESTS + study.DURATION_INTERACTION_TESTS
    attempts += [("interaction", label, f"{label}|full", patients, 0) for label, *_ in tests]
    fits = _fits(f, _study_models(f))
    rows = []
    for family, model, name, n, fewest in attempts:
        fit = fits.get(name)
        if n < fewest or (family == "group" and fit is not None and fit.n < fewest):
            rows.append((family, model, n, None, "too small", None))
        elif fit is None or not fit.covariates:
            rows.append((family, model, n, None, "no covariates", None))
        else:
            rows.append((family, model, n, fit.n, "fitted" if fit.status == "ok" else cx.NO_MAXIMUM, fit.iterations))
    return f.spark.createDataFrame(rows, "family string, model string, n bigint, n_used bigint, status string, iterations int")


# ---------------------------------------------------------------- pathways

DATE, DRUG = "second_line_start_date", "second_line_drug_name"


def drug_sequences_from(f: Frames) -> DataFrame:
    return pw.event_sequences(f.exposures, KEY, DATE, DRUG)


def sequence_diversity_from(f: Frames) -> DataFrame:
    return pw.sequence_diversity(f.exposures, KEY, DRUG)


def distinct_drug_distribution_from(f: Frames) -> DataFrame:
    div = sequence_diversity_from(f)
    out = ds.level_counts(div, ["n_distinct_drugs"])
    return report(out.select(F.col("level").cast("int").alias("n_distinct_drugs"), "n", "percent"))


def collapsed_pathways_from(f: Frames) -> DataFrame:
    return pw.pathways(f.exposures, KEY, DATE, DRUG)


def top_pathways_from(f: Frames) -> DataFrame:
    paths = collapsed_pathways_from(f)
    return report(pw.top_pathways(paths, k=15))


def class_pathways_from(f: Frames) -> DataFrame:
    """How many people follow each pathway of drug classes."""
    return report(pw.grouped_pathways(collapsed_pathways_from(f), study.PATHWAY_CLASSES))


def drug_transitions_from(f: Frames) -> DataFrame:
    return pw.transitions(f.exposures, KEY, DATE, DRUG)


def transition_matrix_from(f: Frames) -> DataFrame:
    return pw.transition_matrix(drug_transitions_from(f))


def transition_matrix_margins_from(f: Frames) -> DataFrame:
    return pw.transition_matrix(drug_transitions_from(f), margins=True)


def top_transitions_from(f: Frames) -> DataFrame:
    return pw.top_transitions(drug_transitions_from(f), k=10)




# ---------------------------------------------------------------- jobs over the delivered export


def describe_numeric_job(spark: SparkSession, location: str) -> DataFrame:
    return describe_numeric_from(export_frames(spark, location))


def frequency_tables_job(spark: SparkSession, location: str) -> DataFrame:
    return frequency_tables_from(export_frames(spark, location))


def comorbidity_count_distribution_job(spark: SparkSession, location: str) -> DataFrame:
    return comorbidity_count_distribution_from(export_frames(spark, location))


def baseline_table_job(spark: SparkSession, location: str) -> DataFrame:
    return baseline_table_from(export_frames(spark, location))


def baseline_table_text_job(spark: SparkSession, location: str) -> DataFrame:
    return baseline_table_text_from(export_frames(spark, location))


def histograms_job(spark: SparkSession, location: str) -> DataFrame:
    return histograms_from(export_frames(spark, location))


def box_stats_job(spark: SparkSession, location: str) -> DataFrame:
    return box_stats_from(export_frames(spark, location))


def comorbidity_co_occurrence_job(spark: SparkSession, location: str) -> DataFrame:
    return comorbidity_co_occurrence_from(export_frames(spark, location))


def duration_drug_share_job(spark: SparkSession, location: str) -> DataFrame:
    return duration_drug_share_from(export_frames(spark, location))


def duration_class_share_job(spark: SparkSession, location: str) -> DataFrame:
    return duration_class_share_from(export_frames(spark, location))


def screen_strata_job(spark: SparkSession, location: str) -> DataFrame:
    return screen_strata_from(export_frames(spark, location))


def kaplan_meier_job(spark: SparkSession, location: str) -> DataFrame:
    return kaplan_meier_from(export_frames(spark, location))


def kaplan_meier_by_job(spark: SparkSession, location: str) -> DataFrame:
    return kaplan_meier_by_from(export_frames(spark, location))


def kaplan_meier_by_class_job(spark: SparkSession, location: str) -> DataFrame:
    return kaplan_meier_by_class_from(export_frames(spark, location))


def survival_summary_job(spark: SparkSession, location: str) -> DataFrame:
    return survival_summary_from(export_frames(spark, location))


def logrank_by_job(spark: SparkSession, location: str) -> DataFrame:
    return logrank_by_from(export_frames(spark, location))


def logrank_by_class_job(spark: SparkSession, location: str) -> DataFrame:
    return logrank_by_class_from(export_frames(spark, location))


def mann_whitney_by_flag_job(spark: SparkSession, location: str) -> DataFrame:
    return mann_whitney_by_flag_from(export_frames(spark, location))


def cox_main_job(spark: SparkSession, location: str) -> DataFrame:
    return cox_main_from(export_frames(spark, location))


def cox_ridge_main_job(spark: SparkSession, location: str) -> DataFrame:
    return cox_ridge_main_from(export_frames(spark, location))


def cox_fit_stats_job(spark: SparkSession, location: str) -> DataFrame:
    return cox_fit_stats_from(export_frames(spark, location))


def forest_table_job(spark: SparkSession, location: str) -> DataFrame:
    return forest_table_from(export_frames(spark, location))


def proportional_hazards_test_job(spark: SparkSession, location: str) -> DataFrame:
    return proportional_hazards_test_from(export_frames(spark, location))


def model_fit_report_job(spark: SparkSession, location: str) -> DataFrame:
    return model_fit_report_from(export_frames(spark, location))


def cox_by_group_job(spark: SparkSession, location: str) -> DataFrame:
    return cox_by_group_from(export_frames(spark, location))


def subgroup_contrast_job(spark: SparkSession, location: str) -> DataFrame:
    return subgroup_contrast_from(export_frames(spark, location))


def interaction_screen_job(spark: SparkSession, location: str) -> DataFrame:
    return interaction_screen_from(export_frames(spark, location))


def duration_interaction_screen_job(spark: SparkSession, location: str) -> DataFrame:
    return duration_interaction_screen_from(export_frames(spark, location))


def drug_sequences_job(spark: SparkSession, location: str) -> DataFrame:
    return drug_sequences_from(export_frames(spark, location))


def sequence_diversity_job(spark: SparkSession, location: str) -> DataFrame:
    return sequence_diversity_from(export_frames(spark, location))


def distinct_drug_distribution_job(spark: SparkSession, location: str) -> DataFrame:
    return distinct_drug_distribution_from(export_frames(spark, location))


def collapsed_pathways_job(spark: SparkSession, location: str) -> DataFrame:
    return collapsed_pathways_from(export_frames(spark, location))


def top_pathways_job(spark: SparkSession, location: str) -> DataFrame:
    return top_pathways_from(export_frames(spark, location))


def class_pathways_job(spark: SparkSession, location: str) -> DataFrame:
    return class_pathways_from(export_frames(spark, location))


def model_covariate_summary_job(spark: SparkSession, location: str) -> DataFrame:
    return model_covariate_summary_from(export_frames(spark, location))


def drug_transitions_job(spark: SparkSession, location: str) -> DataFrame:
    return drug_transitions_from(export_frames(spark, location))


def transition_matrix_job(spark: SparkSession, location: str) -> DataFrame:
    return transition_matrix_from(export_frames(spark, location))


def transition_matrix_margins_job(spark: SparkSession, location: str) -> DataFrame:
    return transition_matrix_margins_from(export_frames(spark, location))


def top_transitions_job(spark: SparkSession, location: str) -> DataFrame:
    return top_transitions_from(export_frames(spark, location))


def top_pathways_from_records_job(spark: SparkSession, location: str) -> DataFrame:
    """The most common pathways, computed straight from the record tables."""
    return top_pathways_from(records_frames(spark, location))


def survival_summary_from_records_job(spark: SparkSession, location: str) -> DataFrame:
    """Median survival per curve level, computed straight from the record tables."""
    return survival_summary_from(records_frames(spark, location))


def cox_main_from_records_job(spark: SparkSession, location: str) -> DataFrame:
    """The main Cox model fitted on the patient frame built straight from the record tables."""
    return cox_main_from(records_frames(spark, location))


# ---------------------------------------------------------------- all metformin starters


def _starters(spark: SparkSession, location: str) -> tuple[DataFrame, co.CohortInputs]:
    """The starter frame, written once, and the tagged record rows it was built from."""
    tables, inputs = _inputs(spark, location, names=COHORT_TABLES + ("measurement",), persist=True)
    index = materialize(co.index_events(inputs, tables["observation_period"], study.STUDY), "index_events")
    return materialize(starters.starter_frame(tables, inputs, index), "starter_frame"), inputs


def starter_frame_job(spark: SparkSession, location: str) -> DataFrame:
    """Every eligible metformin starter with follow-up time and an escalation flag."""
    return _starters(spark, location)[0]


def cox_all_starters_job(spark: SparkSession, location: str) -> DataFrame:
    """Hazard ratios for escalating at all, people who never escalate included as censored."""
    rows = materialize(analysis.patient_features(_starters(spark, location)[0]), "starter_features")
    return _starters_model(rows, _varying(rows.where("event = 1")))


def _varying(rows: DataFrame) -> tuple[str, ...]:
    """The covariates of the starters' models that differ between ``rows``."""
    covariates = study.MAIN_COVARIATES + ("contact_days",)
    spread = rows.agg(*[(F.min(c) < F.max(c)).alias(c) for c in covariates]).first()
    return tuple(c for c in covariates if spread[c])


def _starters_model(rows: DataFrame, covariates: tuple[str, ...], weight: str | None = None) -> DataFrame:
    schema = (
        "covariate string, n bigint, events bigint, coef double, se double, hr double, ci_low double, "
        "ci_high double, z double, p double, status string"
    )
    if not covariates:
        return rows.sparkSession.createDataFrame([], schema)
    fit = cx.fit_cox(rows, "time", "event", [cx.CoxModel("starters", covariates)], weight=weight)["starters"]
    table = [(r[0], fit.n, fit.events, *r[1:], fit.status) for r in fit.table()]
    return report(rows.sparkSession.createDataFrame(table, schema))


def cox_time_varying_job(spark: SparkSession, location: str) -> DataFrame:
    """Hazard ratios for escalating, each comorbidity counting from the day after its first record."""
    people, inputs = _starters(spark, location)
    onsets = {f.name: f"{f.name}_onset" for f in study.STUDY.flags}
    rows = split_at_onsets(starters.onset_days(analysis.patient_features(people), inputs), onsets)
    rows = materialize(rows, "starter_episodes")
    # At most one entry per day of follow-up.
    event_days = sorted(r["time"] for r in rows.where("event = 1").select("time").distinct().collect())
    if not event_days:
        return _starters_model(rows, ())
    days = F.array(*[F.lit(d) for d in event_days])
    at_risk = rows.where(F.exists(days, lambda d: (d > F.col("start")) & (d <= F.col("time"))))
    among_events = _varying(rows.where("event = 1"))
    used = tuple(c for c in _varying(at_risk) if c in among_events)
    return _starters_model(risk_weights(rows), used, "weight")


def baseline_code_screen_job(spark: SparkSession, location: str) -> DataFrame:
    """Every code on record in the year before metformin, tested for faster or slower escalation."""
    people, inputs = _starters(spark, location)
    held = starters.baseline_codes(inputs.tables, people)
    tests = materialize(screen_traits(people, held, KEY, "concept_id"), "code_tests")
    named = decode_concepts(false_discovery_rate(tests), inputs.tables["concept"], {"concept_name": "concept_id"})
    return report(named.select("concept_id", "concept_name", "n_with", "events", "expected", "chi2", "p", "q"))


def escalation_incidence_job(spark: SparkSession, location: str) -> DataFrame:
    """Probability of having escalated to each drug class by each day."""
    return report(starters.escalation_incidence(_starters(spark, location)[0]))


def metformin_adherence_job(spark: SparkSession, location: str) -> DataFrame:
    """Share of days with metformin at hand, per starter."""
    return report(starters.metformin_adherence(*_starters(spark, location)))


def escalation_type_job(spark: SparkSession, location: str) -> DataFrame:
    """Whether each escalated person added the second-line drug to metformin or replaced it."""
    _, inputs = _inputs(spark, location, names=("drug_exposure", "concept_ancestor"))
    return starters.escalation_type(records_frames(spark, location).patients, inputs)


def cohort_refresh_changes_job(spark: SparkSession, location: str) -> DataFrame:
    """Who joined, left or moved since the entry window closed, as late records arrived."""
    tables = _tables(spark, location, _RULE_TABLES)
    closed = F.timestamp_seconds(F.lit(calendar.timegm(study.STUDY.entry_end.timetuple())))
    early = dict(tables)
    for name in ("drug_exposure", "condition_occurrence"):
        loaded = spark.read.parquet(table_path(location, name)).where(F.col("loaded_at") < closed)
        early[name] = check_columns(loaded, RECORD_SCHEMAS[name], name)

    def members(version: dict[str, DataFrame]) -> DataFrame:
        return _screen(version)[3].where("passes_all").select(KEY, "index_date")

    return starters.cohort_changes(members(early), members(tables))


# ---------------------------------------------------------------- treatment over time


def regimen_timeline_job(spark: SparkSession, location: str) -> DataFrame:
    """Each cohort member's follow-up as runs of days with the same diabetes drugs in use."""
    tables, inputs = _inputs(spark, location, persist=True)
    cohort = co.build_cohort(tables, study.STUDY, inputs, persist=True)
    people = cohort.groupBy(KEY).agg(F.min("cohort_start_date").alias("start_date"), F.max("cohort_end_date").alias("end_date"))
    roots = study.METFORMIN.roots + study.SECOND_LINE.roots
    ingredients = broadcast_if_small(rollup_to_ancestor(tables["concept_ancestor"], tables["concept"], roots))
    drugs = inputs.drugs.join(ingredients, inputs.drugs.drug_concept_id == ingredients.concept_id)
    use = drugs.select(
        KEY, F.lower("ingredient_name").alias("item"),
        F.col("drug_exposure_start_date").alias("start"), F.col("drug_exposure_end_date").alias("end"),
    ).where("start <= end")
    return materialize(rg.regimen_timeline(materialize(people, "follow-up"), use), "regimen_timeline")


def treatment_state_rates_job(spark: SparkSession, location: str) -> DataFrame:
    """How fast cohort members move between no drug, metformin, combinations and second-line drugs."""
    return report(rg.treatment_state_rates(regimen_timeline_job(spark, location), study.METFORMIN.name))


def median_time_interval_job(spark: SparkSession, location: str) -> DataFrame:
    """The median time to escalation of every subgroup, with an interval from resampled patients."""
    features = records_frames(spark, location).features
    return sv.median_interval(features, TIME, study.CURVE_VARIABLES + ("first_drug_class",))


def kidney_disease_by_lab_job(spark: SparkSession, location: str) -> DataFrame:
    """Lasting low kidney function in the tests against recorded kidney disease."""
    codes = expand_concept_sets(load_table(spark, location, "concept_ancestor"), (study.EGFR, study.CKD))
    measurement, condition = (spark.read.parquet(table_path(location, t)) for t in ("measurement", "condition_occurrence"))
    tests = match_events(measurement, "measurement_concept_id", codes.where(F.col("set_name") == study.EGFR.name))
    diagnoses = match_events(condition, "condition_concept_id", codes.where(F.col("set_name") == study.CKD.name))
    return kidney_disease(tests, diagnoses)


def record_quality_report_job(spark: SparkSession, location: str) -> DataFrame:
    """Rows of the record tables that break basic rules; those rows' ids are written as a table."""
    tables = _tables(spark, location, ("person", "observation_period", "concept"))
    tables |= {t.name: spark.read.parquet(table_path(location, t.name)) for t in RECORD_TABLES}
    return report(record_quality(tables)[0])


def propensity_balance_job(spark: SparkSession, location: str) -> DataFrame:
    """How alike fast and slow escalators are before and after propensity weighting.

    Fast means escalation within the median time.  Everyone's propensity and weight are written as a table.
    """
    covariates = list(study.MAIN_COVARIATES)
    rows = materialize(records_frames(spark, location).features.select(KEY, TIME, *covariates).dropna(subset=covariates), "escalators")
    median = rows.agg(F.percentile(TIME, 0.5)).first()[0]
    schema = "covariate string, mean_fast double, mean_slow double, smd double, smd_weighted double"
    if median is None:
        return spark.createDataFrame([], schema)
    fast = rows.withColumn("fast", (F.col(TIME) <= median).cast("int"))
    weighted, used = propensity_weights(fast, "fast", covariates)
    weighted = materialize(weighted, "propensity_weights")
    return report(spark.createDataFrame(balance_rows(weighted, "fast", used), schema))


# ---------------------------------------------------------------- the whole study

STUDY_RESULTS = {
    "describe_numeric": describe_numeric_from,
    "model_covariate_summary": model_covariate_summary_from,
    "frequency_tables": frequency_tables_from,
    "comorbidity_count_distribution": comorbidity_count_distribution_from,
    "baseline_table": baseline_table_from,
    "baseline_table_text": baseline_table_text_from,
    "histograms": histograms_from,
    "box_stats": box_stats_from,
    "comorbidity_co_occurrence": comorbidity_co_occurrence_from,
    "duration_drug_share": duration_drug_share_from,
    "duration_class_share": duration_class_share_from,
    "screen_strata": screen_strata_from,
    "kaplan_meier": kaplan_meier_from,
    "kaplan_meier_by": kaplan_meier_by_from,
    "kaplan_meier_by_class": kaplan_meier_by_class_from,
    "survival_summary": survival_summary_from,
    "logrank_by": logrank_by_from,
    "logrank_by_class": logrank_by_class_from,
    "mann_whitney_by_flag": mann_whitney_by_flag_from,
    "cox_main": cox_main_from,
    "cox_ridge_main": cox_ridge_main_from,
    "cox_fit_stats": cox_fit_stats_from,
    "proportional_hazards_test": proportional_hazards_test_from,
    "forest_table": forest_table_from,
    "cox_by_group": cox_by_group_from,
    "subgroup_contrast": subgroup_contrast_from,
    "interaction_screen": interaction_screen_from,
    "duration_interaction_screen": duration_interaction_screen_from,
    "model_fit_report": model_fit_report_from,
    "drug_sequences": drug_sequences_from,
    "sequence_diversity": sequence_diversity_from,
    "distinct_drug_distribution": distinct_drug_distribution_from,
    "collapsed_pathways": collapsed_pathways_from,
    "top_pathways": top_pathways_from,
    "class_pathways": class_pathways_from,
    "drug_transitions": drug_transitions_from,
    "transition_matrix": transition_matrix_from,
    "transition_matrix_margins": transition_matrix_margins_from,
    "top_transitions": top_transitions_from,
}


def run_study(spark: SparkSession, location: str) -> dict[str, DataFrame]:
    """Every result of the study as named tables, computed from the record tables.

    The extract and both analysis frames are written once to the work folder;
    every result is then built from those written frames, and all Cox models
    of the study are fitted in one batch.
    """
    frames = records_frames(spark, location, persist=True)
    _fits(frames, _study_models(frames))
    results = {"cohort": frames.extract, "exposure_frame": frames.exposures, "patient_frame": frames.patients}
    for name, build in STUDY_RESULTS.items():
        results[name] = build(frames)
    return results


def run_study_job(spark: SparkSession, location: str) -> DataFrame:
    """Run the whole study, write every result table, and list them with their row counts."""
    rows = []
    for name, df in run_study(spark, location).items():
        written = materialize(df, f"study_{name}")
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "result string, n_rows bigint")
