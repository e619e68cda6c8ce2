"""Cohort selection: index events, inclusion rules, exit dates and the extract.

A :class:`CohortSpec` holds every parameter of a cohort definition (code
sets, entry window, rule windows, allow-lists, exit and censoring).  The
builders read the record tables once each: drug and condition rows are
tagged with their code sets through a broadcast lookup, and every rule,
flag and derived date is then a conditional aggregate over one join of the
tagged rows with the per-person index.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.operators.temporal import (
    KEY,
    DayWindow,
    FlagRule,
    anchors,
    in_day_window,
    join_containing_period,
    latest_as_of,
    require_observation,
    two_anchor_hit,
)
from cohortlens.functions.dates import date_pair_key, first_of_pair, second_of_pair
from cohortlens.operators.sizing import broadcast_if_small
from cohortlens.sources.store import materialize
from cohortlens.operators.vocabulary import (
    ConceptSet,
    decode_concepts,
    expand_concept_sets,
    match_events,
    rollup_to_ancestor,
)

ENTRY_FIRST_IN_WINDOW = "first_in_window"
ENTRY_FIRST_EVER = "first_ever"
EXCLUDE_WINDOW = "window"
EXCLUDE_TWO_ANCHOR = "two_anchor"


@dataclass(frozen=True)
class CohortSpec:
    """A cohort definition.  Set names refer to ``concept_sets``."""

    concept_sets: tuple[ConceptSet, ...]
    entry_set: str
    entry_start: dt.date
    entry_end: dt.date  # exclusive
    follow_set: str  # the later treatment whose exposures make the extract rows
    diagnosis_set: str
    exclusion_set: str
    entry_mode: str = ENTRY_FIRST_IN_WINDOW
    prior_days: int = 365
    exit_days: int = 334
    censor_after: dt.date | None = None
    min_age: int = 18
    exclusion_rule: str = EXCLUDE_WINDOW
    exclusion_window: DayWindow = DayWindow(-270, 365)
    exclusion_anchor_window: DayWindow = DayWindow(-270, 0)
    exclusion_end_offset: int = -60
    genders: tuple[int, ...] = ()
    races: tuple[int, ...] = ()
    ethnicities: tuple[int, ...] = ()
    flags: tuple[FlagRule, ...] = ()
    lab_set: str | None = None
    lab_prefix: str = "lab"

    def roots(self, name: str) -> tuple[int, ...]:
        for s in self.concept_sets:
            if s.name == name:
                return s.roots
        raise KeyError(name)


@dataclass
class CohortInputs:
    """Record tables reduced to what a cohort needs, tagged with their code sets."""

    codes: DataFrame  # (set_name, concept_id)
    drugs: DataFrame  # drug rows of the entry or follow set, with set_name
    conditions: DataFrame  # condition rows of any set, with set_name
    rollup: DataFrame  # (concept_id, ingredient_id, ingredient_name) under the follow roots
    tables: dict[str, DataFrame] = field(default_factory=dict)


def tag_inputs(tables: dict[str, DataFrame], spec: CohortSpec, persist: bool = False) -> CohortInputs:
    """Expand the code sets and tag drug and condition rows with them (one scan each).

    With ``persist`` the tagged rows -- the study's drugs and diagnoses, a
    small share of the record tables -- are written once to the work folder,
    so the several rules that read them do not rescan the record tables.
    """
    codes = expand_concept_sets(tables["concept_ancestor"], spec.concept_sets)
    drug_codes = codes.where(F.col("set_name").isin(spec.entry_set, spec.follow_set))
    drugs = match_events(tables["drug_exposure"], "drug_concept_id", drug_codes)
    cond_sets = [s.name for s in spec.concept_sets if s.name not in (spec.entry_set, spec.follow_set)]
    cond_codes = codes.where(F.col("set_name").isin(*cond_sets))
    conditions = (
        match_events(tables["condition_occurrence"], "condition_concept_id", cond_codes)
        if "condition_occurrence" in tables
        else None
    )
    rollup = rollup_to_ancestor(
        tables["concept_ancestor"], tables["concept"], spec.roots(spec.follow_set)
    ) if "concept" in tables else None
    if persist:
        drugs = materialize(drugs, "tagged_drugs")
        if conditions is not None:
            conditions = materialize(conditions, "tagged_conditions")
    return CohortInputs(codes, drugs, conditions, rollup, tables)


def _first_exposure(exposures: DataFrame) -> DataFrame:
    """Per person the earliest exposure: start, then end (nulls last); repeats are one.

    Both dates are packed into one long that sorts like the pair, so the pick
    is a hash aggregate of a ``min``, combined map-side.
    """
    key = date_pair_key(F.col("drug_exposure_start_date"), F.col("drug_exposure_end_date"))
    return exposures.groupBy(KEY).agg(F.min(key).alias("_f")).select(
        KEY,
        first_of_pair(F.col("_f")).alias("index_date"),
        second_of_pair(F.col("_f")).alias("index_end_date"),
    )


def index_events(inputs: CohortInputs, periods: DataFrame, spec: CohortSpec) -> DataFrame:
    """Each person's index exposure joined to every qualifying observation period.

    ``first_in_window``: the earliest entry-set start inside the entry window;
    a person whose first in-window exposure lacks prior observation gets no
    second try.  ``first_ever``: the earliest entry-set exposure in the whole
    history, kept only if it starts on or after the window start and ends
    before the window end.
    """
    entry = inputs.drugs.where(F.col("set_name") == spec.entry_set)
    if spec.entry_mode == ENTRY_FIRST_IN_WINDOW:
        start = F.col("drug_exposure_start_date")
        entry = entry.where((start >= F.lit(spec.entry_start)) & (start < F.lit(spec.entry_end)))
        first = _first_exposure(entry)
    elif spec.entry_mode == ENTRY_FIRST_EVER:
        first = _first_exposure(entry).where(
            (F.col("index_date") >= F.lit(spec.entry_start))
            & (F.col("index_end_date") < F.lit(spec.entry_end))
        )
    else:
        raise ValueError(f"unknown entry mode {spec.entry_mode!r}")
    with_period = join_containing_period(first, periods, "index_date")
    observed = require_observation(with_period, "index_date", spec.prior_days)
    return observed.select(
        KEY,
        "index_date",
        "index_end_date",
        F.date_add("index_date", spec.exit_days).alias("planned_end_date"),
        "observation_period_start_date",
        "observation_period_end_date",
    )


def condition_summary(index: DataFrame, inputs: CohortInputs, spec: CohortSpec) -> DataFrame:
    """Per index person: every condition-based rule, flag and the first diagnosis date.

    One join of the tagged conditions with the per-person anchors and one
    conditional aggregate.
    """
    anchor = anchors(index, "index_date", ["index_end_date"])
    ev = inputs.conditions.select(KEY, "set_name", "condition_start_date").join(anchor, KEY, "inner")
    d, idx = F.col("condition_start_date"), F.col("index_date")

    def is_set(name: str):
        return F.col("set_name") == name

    aggs = [
        F.max(is_set(spec.diagnosis_set)).alias("has_diagnosis"),
        F.min(F.when(is_set(spec.diagnosis_set), d)).alias("first_diagnosis_date"),
        F.max(is_set(spec.exclusion_set) & in_day_window(d, idx, spec.exclusion_window)).alias(
            "excl_window"
        ),
        F.max(
            is_set(spec.exclusion_set)
            & two_anchor_hit(
                d, idx, F.col("index_end_date"), spec.exclusion_anchor_window,
                spec.exclusion_end_offset,
            )
        ).alias("excl_two_anchor"),
    ]
    aggs += [
        F.max(F.when(is_set(f.set_name) & in_day_window(d, idx, f.window), 1)).alias(f.name)
        for f in spec.flags
    ]
    per_person = ev.groupBy(KEY).agg(*aggs)
    out = anchor.join(per_person, KEY, "left")
    return out.fillna(0, subset=[f.name for f in spec.flags]).fillna(
        False, subset=["has_diagnosis", "excl_window", "excl_two_anchor"]
    )


def follow_exposures(index: DataFrame, inputs: CohortInputs, spec: CohortSpec) -> DataFrame:
    """Every follow-set exposure of each index person on or after the index date, per ingredient.

    Repeated exposure rows stay; a product under two ingredients gives two rows.
    """
    anchor = anchors(index, "index_date")
    ex = inputs.drugs.where(F.col("set_name") == spec.follow_set)
    joined = ex.join(anchor, KEY, "inner").where(F.col("drug_exposure_start_date") >= F.col("index_date"))
    rollup = broadcast_if_small(inputs.rollup)
    rolled = joined.join(rollup, joined.drug_concept_id == rollup.concept_id, "inner")
    return rolled.select(
        KEY,
        F.col("ingredient_name").alias("second_line_drug_name"),
        F.col("drug_exposure_start_date").alias("second_line_start_date"),
        F.col("drug_exposure_end_date").alias("second_line_end_date"),
    )


def censor_dates(inputs: CohortInputs, spec: CohortSpec) -> DataFrame:
    """Per person the earliest follow-set start strictly after ``spec.censor_after``."""
    ex = inputs.drugs.where(
        (F.col("set_name") == spec.follow_set)
        & (F.col("drug_exposure_start_date") > F.lit(spec.censor_after))
    )
    return ex.groupBy(KEY).agg(F.min("drug_exposure_start_date").alias("censor_date"))


def cohort_end(df: DataFrame, planned_col: str, censor_col: str, obs_end_col: str) -> DataFrame:
    """``cohort_end_date`` = earliest of planned end, censor date and observation end.

    ``F.least`` skips nulls, so a missing censor date is ignored.
    """
    return df.withColumn(
        "cohort_end_date", F.least(F.col(planned_col), F.col(censor_col), F.col(obs_end_col))
    )


def rule_flags(
    index: DataFrame, inputs: CohortInputs, spec: CohortSpec, cond: DataFrame | None = None
) -> DataFrame:
    """One row per index person: the five inclusion rules, their AND and their OR."""
    person = inputs.tables["person"]
    cond = cond if cond is not None else condition_summary(index, inputs, spec)
    anchor = anchors(index, "index_date")
    follow = (
        inputs.drugs.where(F.col("set_name") == spec.follow_set)
        .select(KEY, "drug_exposure_start_date")
        .join(anchor, KEY, "inner")
        .where(F.col("drug_exposure_start_date") >= F.col("index_date"))
        .select(KEY)
        .distinct()
        .withColumn("has_second_line", F.lit(True))
    )
    excluded = "excl_window" if spec.exclusion_rule == EXCLUDE_WINDOW else "excl_two_anchor"
    demo_ok = attributes_allowed(
        {
            "gender_concept_id": spec.genders,
            "race_concept_id": spec.races,
            "ethnicity_concept_id": spec.ethnicities,
        }
    )
    out = (
        cond.select(KEY, "index_date", "has_diagnosis", excluded)
        .join(person, KEY, "left")
        .join(follow, KEY, "left")
        .select(
            KEY,
            "index_date",
            F.col("has_diagnosis").alias("has_t2dm"),
            old_enough("index_date", "year_of_birth", spec.min_age).alias("adult"),
            (~F.col(excluded)).alias("no_pregnancy"),
            F.coalesce(F.col("has_second_line"), F.lit(False)).alias("has_second_line"),
            demo_ok.alias("allowed_demographics"),
        )
    )
    rules = [r for _, r in RULE_STEPS]
    return out.withColumns({"passes_all": combine_rules(rules, "all"), "passes_any": combine_rules(rules, "any")})


def age_at(index_col: str, birth_year_col: str) -> Column:
    """Age as index year minus birth year, ignoring birthdays."""
    return F.year(index_col) - F.col(birth_year_col)


def old_enough(index_col: str, birth_year_col: str, min_age: int) -> Column:
    """``age_at >= min_age``; a missing birth year fails."""
    return F.coalesce(age_at(index_col, birth_year_col) >= min_age, F.lit(False))


def attributes_allowed(allowed: dict[str, tuple[int, ...]]) -> Column:
    """AND of allow-lists over code columns; a null code fails."""
    cond = F.lit(True)
    for col, codes in allowed.items():
        cond = cond & F.col(col).isin(*codes)
    return F.coalesce(cond, F.lit(False))


def combine_rules(rules: list[str], mode: str = "all") -> Column:
    """AND (``all``) or OR (``any``) of boolean rule columns."""
    cols = [F.col(r) for r in rules]
    out = cols[0]
    for c in cols[1:]:
        out = (out & c) if mode == "all" else (out | c)
    return out


RULE_STEPS = (
    ("t2dm", "has_t2dm"),
    ("adult", "adult"),
    ("no_pregnancy", "no_pregnancy"),
    ("second_line", "has_second_line"),
    ("demographics", "allowed_demographics"),
)


def rule_overlap(flags: DataFrame) -> DataFrame:
    """For every pair of rules, each also with itself: ``removed`` people fail both, and
    ``removed_only`` of them pass all others."""
    names = ("has_t2dm", "adult", "no_pregnancy", "has_second_line", "allowed_demographics")
    people = flags.groupBy(KEY).agg(*[F.min(F.coalesce(name, F.lit(False))).alias(name) for name in names])
    rows = []
    for i, a in enumerate(names):
        for b in names[i:]:
            both = ~F.col(a) & ~F.col(b)
            alone = both
            for other in set(names) - {a, b}:
                alone = alone & F.col(other)
            counts = (F.count_if(both).alias("removed"), F.count_if(alone).alias("removed_only"))
            rows.append(F.struct(F.lit(a).alias("rule_a"), F.lit(b).alias("rule_b"), *counts))
    return people.agg(F.array(*rows).alias("pairs")).select(F.inline("pairs"))


def rule_attrition(person: DataFrame, index: DataFrame, flags: DataFrame) -> DataFrame:
    """Cumulative person counts through the cohort steps, in the order applied.

    Steps: all people, people with an index event, then each rule of
    ``RULE_STEPS`` added in turn.  ``dropped`` is the previous count minus this one.
    """
    def step(n: int, name: str, frame: DataFrame, count) -> DataFrame:
        return frame.agg(count.cast("bigint").alias("persons")).select(
            F.lit(n).alias("step"), F.lit(name).alias("step_name"), "persons"
        )

    parts = [
        step(1, "people", person, F.count_distinct(KEY)),
        step(2, "index_event", index, F.count_distinct(KEY)),
    ]
    cum = F.lit(True)
    for i, (name, col) in enumerate(RULE_STEPS):
        cum = cum & F.col(col)
        parts.append(step(i + 3, name, flags, F.count_if(cum)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = W.orderBy("step")
    return out.withColumn(
        "dropped", F.coalesce(F.lag("persons").over(w) - F.col("persons"), F.lit(0)).cast("bigint")
    )


def build_cohort(
    tables: dict[str, DataFrame],
    spec: CohortSpec,
    inputs: CohortInputs | None = None,
    persist: bool = False,
) -> DataFrame:
    """The cohort extract: one row per member × qualifying period × later exposure × ingredient.

    With ``persist`` the index events, the per-person condition summary and the
    members, each read several times, are written once to the work folder.  Names
    and later exposures are looked up for members only.
    """
    inputs = inputs or tag_inputs(tables, spec, persist)
    index = index_events(inputs, tables["observation_period"], spec)
    if persist:
        index = materialize(index, "index_events")
    cond = condition_summary(index, inputs, spec)
    if persist:
        cond = materialize(cond, "condition_summary")
    flags = rule_flags(index, inputs, spec, cond)
    members = index.join(flags.where("passes_all").select(KEY), KEY, "left_semi")
    if persist:
        members = materialize(members, "members")
    demo = decode_concepts(
        tables["person"].join(members.select(KEY), KEY, "left_semi"),
        tables["concept"],
        {"gender": "gender_concept_id", "race": "race_concept_id", "ethnicity": "ethnicity_concept_id"},
    ).select(KEY, "gender", "race", "ethnicity", "year_of_birth")
    censor = censor_dates(inputs, spec)
    base = (
        members.join(demo, KEY, "left")
        .join(cond.drop("index_date", "index_end_date"), KEY, "left")
        .join(censor, KEY, "left")
    )
    base = cohort_end(base, "planned_end_date", "censor_date", "observation_period_end_date")
    if spec.lab_set is not None:
        labs = lab_values(inputs.tables["measurement"], inputs.codes, spec)
        base = latest_as_of(
            base, labs, "index_date", "measurement_date", "value_as_number", "unit_source_value",
            spec.lab_prefix,
        )
    rows = base.join(follow_exposures(members, inputs, spec), KEY, "inner")
    cols = [
        F.col(KEY),
        "gender",
        "race",
        "ethnicity",
        (F.year("index_date") - F.col("year_of_birth")).cast("int").alias("age_at_index"),
        F.col("index_date").alias("cohort_start_date"),
        F.col("first_diagnosis_date").alias("first_t2dm_date"),
        F.datediff("index_date", "first_diagnosis_date").alias("diabetes_duration_days"),
        "cohort_end_date",
        "observation_period_start_date",
        "observation_period_end_date",
        "second_line_drug_name",
        "second_line_start_date",
        "second_line_end_date",
    ]
    if spec.lab_set is not None:
        p = spec.lab_prefix
        cols += [f"{p}_date", f"{p}_value", f"{p}_unit", F.col(f"{p}_flag").cast("int").alias(f"{p}_flag")]
    cols += [F.col(f.name).cast("int").alias(f"{f.name}_flag") for f in spec.flags]
    cols += ["censor_date"]
    return rows.select(*cols)


def lab_values(measurement: DataFrame, codes: DataFrame, spec: CohortSpec) -> DataFrame:
    """Measurements whose code is in the lab set."""
    lab_codes = codes.where(F.col("set_name") == spec.lab_set)
    return match_events(measurement, "measurement_concept_id", lab_codes).drop("set_name")


EXTRACT_ORDER = ["person_id", "second_line_start_date", "second_line_drug_name"]
