"""DataFrame-in, DataFrame-out operators: vocabulary, temporal rules, cohorts,
features, descriptive statistics, survival analysis, Cox models and pathways."""
