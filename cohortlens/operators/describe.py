"""Descriptive statistics over an analysis frame.

Multi-variable tables unpivot the frame once (one row per patient and
variable) and aggregate per ``(variable, level)``, so a table of eight
variables costs one scan.  Quantiles use Spark's exact ``percentile`` with
linear interpolation between order statistics; its buffer holds one count
per distinct value, which for day counts and ages is small and bounded.
Where rows are first reduced to ``(group, value, count)``, the counts are
passed as ``percentile``'s frequency argument.
"""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortlens.functions import labels

QUARTILES = [0.25, 0.5, 0.75]


def unpivot_levels(df: DataFrame, variables: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and variable: ``(variable, level)`` with the level as text."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(v).alias("variable"), F.col(v).cast("string").alias("level"))
                for v in variables
            ]
        )
    )
    return df.select(*keep, pairs.alias("_p")).select(*keep, "_p.variable", "_p.level")


def unpivot_values(df: DataFrame, variables: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """One row per input row and variable: ``(variable, value)`` with the value as double."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("value"))
                for v in variables
            ]
        )
    )
    return df.select(*keep, pairs.alias("_p")).select(*keep, "_p.variable", "_p.value")


def describe_numeric(df: DataFrame, cols: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Count, mean, sample deviation, min, quartiles and max per variable (nulls ignored)."""
    long = unpivot_values(df, cols, by).where(F.col("value").isNotNull())
    out = long.groupBy(*by, "variable").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.percentile(F.col("value"), F.lit(QUARTILES)).alias("_q"),
        F.max("value").alias("max"),
    )
    return out.select(
        *by,
        "variable",
        F.col("n").cast("bigint").alias("n"),
        "mean",
        F.when(F.col("n") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        "max",
    )


def level_counts(df: DataFrame, variables: Sequence[str]) -> DataFrame:
    """``(variable, level, n, percent)`` with percent of all rows, null levels in the denominator.

    Null levels are counted for the denominator and then left out.
    """
    long = unpivot_levels(df, variables)
    counts = long.groupBy("variable", "level").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(W.partitionBy("variable"))
    return (
        counts.withColumn("percent", F.col("n") * 100.0 / total)
        .where(F.col("level").isNotNull())
        .select("variable", "level", F.col("n").cast("bigint"), "percent")
    )


def frequency_table(
    df: DataFrame,
    variables: Sequence[str],
    declared_levels: Mapping[str, Sequence[str]] | None = None,
    numeric_order: Sequence[str] = (),
) -> DataFrame:
    """Count and percent of rows per variable and level, with an ``ordinal``.

    ``declared_levels`` lists every level of some variables (empty ones get
    ``n = 0``) and orders them; ``numeric_order`` variables are ordered by
    value; the rest by ``n`` descending, then level.
    """
    declared_levels = dict(declared_levels or {})
    counts = level_counts(df, variables)
    if declared_levels:
        rows = [(v, lvl, i + 1) for v, lvls in declared_levels.items() for i, lvl in enumerate(lvls)]
        decl = df.sparkSession.createDataFrame(rows, "variable string, level string, decl_ordinal int")
        filled = decl.join(counts, ["variable", "level"], "left").select(
            "variable", "level", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("percent", F.lit(0.0)).alias("percent"), "decl_ordinal",
        )
        counts = counts.where(~F.col("variable").isin(*declared_levels)).withColumn(
            "decl_ordinal", F.lit(None).cast("int")
        ).unionByName(filled)
    else:
        counts = counts.withColumn("decl_ordinal", F.lit(None).cast("int"))
    by_n = F.row_number().over(W.partitionBy("variable").orderBy(F.desc("n"), F.asc("level")))
    by_value = F.row_number().over(
        W.partitionBy("variable").orderBy(F.col("level").try_cast("double"), F.col("level"))
    )
    ordinal = (
        F.when(F.col("decl_ordinal").isNotNull(), F.col("decl_ordinal"))
        .when(F.col("variable").isin(*numeric_order) if numeric_order else F.lit(False), by_value)
        .otherwise(by_n)
    )
    return counts.select("variable", "level", ordinal.cast("int").alias("ordinal"), "n", "percent")


def baseline_table(
    df: DataFrame,
    continuous: Sequence[str],
    categorical: Sequence[str],
    flags: Sequence[str],
    count_col: str,
    band_orders: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Table 1: median and quartiles of ``continuous``; n and percent per level of
    ``categorical`` (nulls hidden but in the denominator); n and percent flagged
    for each flag (level ``'1'``); median and mean of ``count_col``."""
    cont = describe_numeric(df, list(continuous) + [count_col])
    cont_rows = cont.select(
        "variable",
        F.lit("all").alias("level"),
        F.lit(1).alias("ordinal"),
        F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("double").alias("percent"),
        "median",
        F.when(F.col("variable") != count_col, F.col("q1")).alias("q1"),
        F.when(F.col("variable") != count_col, F.col("q3")).alias("q3"),
        F.when(F.col("variable") == count_col, F.col("mean")).alias("mean"),
    )
    cats = level_counts(df, categorical)
    band_rank = None
    for var, lvls in band_orders.items():
        for i, lvl in enumerate(lvls, start=1):
            cond = (F.col("variable") == var) & (F.col("level") == lvl)
            band_rank = F.when(cond, i) if band_rank is None else band_rank.when(cond, i)
    text_rank = F.row_number().over(W.partitionBy("variable").orderBy("level"))
    ordinal = (
        F.when(F.col("variable").isin(*band_orders), band_rank).otherwise(text_rank)
        if band_orders
        else text_rank
    )
    nulls = [F.lit(None).cast("double").alias(c) for c in ("median", "q1", "q3", "mean")]
    cat_rows = cats.select("variable", "level", ordinal.cast("int").alias("ordinal"), "n", "percent", *nulls)
    n_all = F.count(F.lit(1))
    flag_rows = df.agg(
        *[F.count_if(F.col(f) == 1).alias(f"n_{f}") for f in flags], n_all.alias("_N")
    ).select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("variable"),
                        F.col(f"n_{f}").cast("bigint").alias("n"),
                        (F.col(f"n_{f}") * 100.0 / F.col("_N")).alias("percent"),
                    )
                    for f in flags
                ]
            )
        ).alias("_f")
    ).select(
        "_f.variable", F.lit("1").alias("level"), F.lit(1).alias("ordinal"), "_f.n", "_f.percent", *nulls
    )
    return cont_rows.unionByName(cat_rows).unionByName(flag_rows)


def baseline_table_text(table: DataFrame, median_iqr_vars: Sequence[str], median_mean_vars: Sequence[str]) -> DataFrame:
    """Display text of :func:`baseline_table`: ``M (A–B)``, ``M (X)``, counts and ``12.3%``."""
    value = (
        F.when(
            F.col("variable").isin(*median_iqr_vars),
            labels.median_iqr_text(F.col("median"), F.col("q1"), F.col("q3")),
        )
        .when(F.col("variable").isin(*median_mean_vars), labels.median_mean_text(F.col("median"), F.col("mean")))
        .otherwise(F.col("n").cast("string"))
    )
    return table.select(
        "variable", "level", "ordinal", value.alias("value"), labels.percent_text(F.col("percent")).alias("percent_text")
    )


def histogram(df: DataFrame, bins: Mapping[str, int]) -> DataFrame:
    """Equal-width bins from min to max per variable, the last bin closed; empty bins kept.

    A constant variable gets the range ``[v - 0.5, v + 0.5]``.  Rows are first
    reduced to counts per distinct value, so the windows run over distinct
    values only.
    """
    long = unpivot_values(df, list(bins)).where(F.col("value").isNotNull())
    counts = long.groupBy("variable", "value").agg(F.count(F.lit(1)).alias("c"))
    k_map = F.create_map(*[x for v, k in bins.items() for x in (F.lit(v), F.lit(k))])
    per_var = W.partitionBy("variable")
    framed = counts.withColumns(
        {"_min": F.min("value").over(per_var), "_max": F.max("value").over(per_var), "_k": k_map[F.col("variable")]}
    )
    lo0 = F.when(F.col("_max") == F.col("_min"), F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi0 = F.when(F.col("_max") == F.col("_min"), F.col("_max") + 0.5).otherwise(F.col("_max"))
    framed = framed.withColumns({"_lo": lo0, "_hi": hi0})
    width = (F.col("_hi") - F.col("_lo")) / F.col("_k")
    idx = F.least(F.floor((F.col("value") - F.col("_lo")) / width), F.col("_k") - 1).cast("int")
    binned = framed.withColumn("bin", idx).groupBy("variable", "bin").agg(F.sum("c").alias("n"))
    ranges = framed.groupBy("variable").agg(
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"), F.first("_k").alias("_k")
    )
    grid = ranges.select(
        "variable", "_lo", "_hi", "_k", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("bin")
    )
    w = (F.col("_hi") - F.col("_lo")) / F.col("_k")
    return grid.join(binned, ["variable", "bin"], "left").select(
        "variable",
        F.col("bin").cast("int"),
        (F.col("_lo") + F.col("bin") * w).alias("lo"),
        (F.col("_lo") + (F.col("bin") + 1) * w).alias("hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def box_stats(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts of ``value`` per variable and level."""
    long = unpivot_levels(df.where(F.col(value).isNotNull()), by, [value]).where(F.col("level").isNotNull())
    counts = long.groupBy("variable", "level", value).agg(F.count(F.lit(1)).alias("c"))
    v = F.col(value).cast("double")
    quart = counts.groupBy("variable", "level").agg(
        F.sum("c").alias("n"), F.percentile(v, F.lit(QUARTILES), F.col("c")).alias("_q")
    ).select(
        "variable", "level", "n",
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )
    iqr = F.col("q3") - F.col("q1")
    joined = counts.join(quart, ["variable", "level"], "inner")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    whisk = joined.groupBy("variable", "level").agg(
        F.min(F.when(v >= lo_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= hi_fence, v)).alias("whisker_high"),
    )
    out = joined.join(whisk, ["variable", "level"], "inner")
    outliers = out.groupBy("variable", "level").agg(
        F.sum(F.when((v < F.col("whisker_low")) | (v > F.col("whisker_high")), F.col("c")).otherwise(0)).alias(
            "n_outliers"
        )
    )
    return quart.join(whisk, ["variable", "level"]).join(outliers, ["variable", "level"]).select(
        "variable", "level", F.col("n").cast("bigint"), "q1", "median", "q3",
        "whisker_low", "whisker_high", F.col("n_outliers").cast("bigint"),
    )


def co_occurrence(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """``(row_flag, col_flag, n)``: rows with both flags 1; the diagonal is each flag's total."""
    def one(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    sums = df.agg(
        *[F.sum(F.when((one(a) == 1) & (one(b) == 1), 1).otherwise(0)).alias(f"{a}|{b}") for a in flags for b in flags]
    )
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("row_flag"), F.lit(b).alias("col_flag"), F.col(f"`{a}|{b}`").cast("bigint").alias("n"))
            for a in flags
            for b in flags
        ]
    )
    return sums.select(F.inline(cells))


def zero_filled_counts(df: DataFrame, row: str, col: str, value: str = "n") -> DataFrame:
    """Counts per ``(row, col)`` for every present row level × every present column level.

    The cells are counted first and gathered by row level.  Each row level then gets the
    column levels of all of them, so the window holds no more than the result does, and
    any number of levels works.
    """
    cells = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("_n"))
    rows = cells.groupBy(row).agg(F.map_from_entries(F.collect_list(F.struct(col, "_n"))).alias("_cells"))
    levels = F.array_distinct(F.flatten(F.collect_list(F.map_keys("_cells")).over(W.partitionBy())))
    grid = rows.withColumn("_levels", levels).select(row, "_cells", F.explode("_levels").alias(col))
    return grid.select(row, col, F.coalesce(F.col("_cells")[F.col(col)], F.lit(0)).cast("bigint").alias(value))


def crosstab_share(df: DataFrame, row: str, col: str) -> DataFrame:
    """Row-normalised crosstab: ``n`` and ``share = n / row total``; null keys drop; empty cells 0."""
    present = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    counts = zero_filled_counts(present, row, col)
    total = F.sum("n").over(W.partitionBy(row))
    return counts.withColumn("share", F.col("n") / total)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def screen_strata(
    df: DataFrame, splits: Sequence[tuple[str, str, Sequence[str]]], min_n: int
) -> DataFrame:
    """Per subgroup of each split: its size and which covariates take two or more values.

    One scan: every row is unpivoted into its split levels, and min and max of
    each covariate per ``(label, level)`` decide whether it varies.  The
    expressions are SQL text, so their size does not multiply JVM calls.
    """
    all_covs = sorted({c for _, _, covs in splits for c in covs})
    pairs = ", ".join(
        f"named_struct('label', {_lit(label)}, 'level', CAST({_q(col)} AS STRING))" for label, col, _ in splits
    )
    long = df.selectExpr(f"explode(array({pairs})) AS _s", *[_q(c) for c in all_covs]).selectExpr(
        "_s.label AS label", "_s.level AS level", *[_q(c) for c in all_covs]
    ).where("level IS NOT NULL")
    aggs = [F.expr("count(1) AS n")] + [
        F.expr(f"coalesce(min({_q(c)}) <> max({_q(c)}), false) AS {_q('v_' + c)}") for c in all_covs
    ]
    per = long.groupBy("label", "level").agg(*aggs)
    cases = " ".join(
        f"WHEN {_lit(label)} THEN array("
        + ", ".join(f"named_struct('covariate', {_lit(c)}, 'varies', {_q('v_' + c)})" for c in covs)
        + ")"
        for label, _, covs in splits
    )
    rows = per.selectExpr("label", "level", "n", f"explode(CASE label {cases} END) AS _c")
    return rows.selectExpr(
        "concat(label, '=', level) AS stratum",
        "_c.covariate AS covariate",
        "CAST(n AS BIGINT) AS n",
        "_c.varies AS varies",
        f"n >= {int(min_n)} AND max(CAST(_c.varies AS INT)) OVER (PARTITION BY label, level) = 1 AS fitted",
    )
