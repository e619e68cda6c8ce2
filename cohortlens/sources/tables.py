"""Scan the OMOP record tables with a checked schema.

Each table is read from ``<location>/<name>.parquet`` (or a registered table
when ``location`` is None), then reduced to the columns the library uses and
cast to the declared types.  A missing column or a type that cannot be cast
raises ``ValueError`` before any job runs.  Only the listed columns are
selected, so Parquet column pruning keeps the scan narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_L, _I, _D, _S, _F, _TS = (
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.StringType(),
    T.DoubleType(),
    T.TimestampType(),
)

# Columns read from each record table, with the Spark type they are cast to.
RECORD_SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "person": [
        ("person_id", _L),
        ("gender_concept_id", _L),
        ("year_of_birth", _I),
        ("race_concept_id", _L),
        ("ethnicity_concept_id", _L),
    ],
    "observation_period": [
        ("person_id", _L),
        ("observation_period_start_date", _D),
        ("observation_period_end_date", _D),
    ],
    "drug_exposure": [
        ("drug_exposure_id", _L),
        ("person_id", _L),
        ("drug_concept_id", _L),
        ("drug_exposure_start_date", _D),
        ("drug_exposure_end_date", _D),
    ],
    "condition_occurrence": [
        ("condition_occurrence_id", _L),
        ("person_id", _L),
        ("condition_concept_id", _L),
        ("condition_start_date", _D),
    ],
    "measurement": [
        ("measurement_id", _L),
        ("person_id", _L),
        ("measurement_concept_id", _L),
        ("measurement_date", _D),
        ("value_as_number", _F),
        ("unit_source_value", _S),
    ],
    "concept": [
        ("concept_id", _L),
        ("concept_name", _S),
    ],
    "concept_ancestor": [
        ("ancestor_concept_id", _L),
        ("descendant_concept_id", _L),
    ],
}

_CASTABLE = {
    T.LongType: (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType: (T.IntegerType, T.ShortType, T.ByteType, T.LongType),
    T.DateType: (T.DateType, T.TimestampType, T.TimestampNTZType),
    T.StringType: (T.StringType,),
    T.DoubleType: (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.DecimalType),
    T.TimestampType: (T.TimestampType, T.TimestampNTZType),
}


def check_columns(df: DataFrame, spec: list[tuple[str, T.DataType]], table: str) -> DataFrame:
    """Select ``spec``'s columns from ``df`` cast to their types, or raise ``ValueError``."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [name for name, _ in spec if name not in present]
    if missing:
        raise ValueError(f"table {table!r} lacks columns {missing}")
    wrong = [
        (name, present[name].simpleString())
        for name, want in spec
        if not isinstance(present[name], _CASTABLE[type(want)])
    ]
    if wrong:
        raise ValueError(f"table {table!r} has columns of unusable types {wrong}")
    return df.select(
        *[
            (F.col(name) if present[name] == want else F.col(name).cast(want)).alias(name)
            for name, want in spec
        ]
    )


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, location: str | None, name: str) -> DataFrame:
    """Read one record table with its checked schema."""
    raw = spark.table(name) if location is None else spark.read.parquet(table_path(location, name))
    return check_columns(raw, RECORD_SCHEMAS[name], name)


def load_tables(
    spark: SparkSession, location: str | None, names: tuple[str, ...] | None = None
) -> dict[str, DataFrame]:
    """Read the record tables (all seven by default) as a dict of checked DataFrames."""
    return {n: load_table(spark, location, n) for n in (names or tuple(RECORD_SCHEMAS))}
