"""Read a delivered cohort export (text dates) into typed columns.

An earlier cohort run may arrive as a text export: a header CSV, or a table
whose date columns are ISO text.  ``type_extract`` validates the column set,
then turns each date column into ``DateType`` when the text (edge white space
removed) is a real calendar date written ``yyyy-MM-dd``; anything else --
``NULL``, empty, ``n/a``, ``2009-02-30``, ``01/02/2009``, ``2009-7-4`` --
becomes null.  All other columns are copied.  Repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.functions.dates import parse_iso_date

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()

# Column order and text-side types of an exported cohort extract.
EXTRACT_TEXT_SCHEMA: list[tuple[str, T.DataType]] = [
    ("person_id", _L),
    ("gender", _S),
    ("race", _S),
    ("ethnicity", _S),
    ("age_at_index", _I),
    ("cohort_start_date", _S),
    ("first_t2dm_date", _S),
    ("diabetes_duration_days", _I),
    ("cohort_end_date", _S),
    ("observation_period_start_date", _S),
    ("observation_period_end_date", _S),
    ("second_line_drug_name", _S),
    ("second_line_start_date", _S),
    ("second_line_end_date", _S),
    ("hypertension_flag", _I),
    ("depression_flag", _I),
    ("chd_flag", _I),
    ("ckd_flag", _I),
    ("censor_date", _S),
]

EXTRACT_DATE_COLUMNS = (
    "cohort_start_date",
    "first_t2dm_date",
    "cohort_end_date",
    "observation_period_start_date",
    "observation_period_end_date",
    "second_line_start_date",
    "second_line_end_date",
    "censor_date",
)


def validate_extract(df: DataFrame) -> DataFrame:
    """Check the export's column set and types; return it in export column order."""
    present = {f.name: f.dataType for f in df.schema.fields}
    missing = [c for c, _ in EXTRACT_TEXT_SCHEMA if c not in present]
    if missing:
        raise ValueError(f"cohort export lacks columns {missing}")
    out = []
    for name, want in EXTRACT_TEXT_SCHEMA:
        have = present[name]
        if isinstance(want, T.StringType):
            if not isinstance(have, (T.StringType, T.DateType)):
                raise ValueError(f"export column {name!r} is {have.simpleString()}, expected text")
            out.append(F.col(name).cast(_S).alias(name))
        elif isinstance(have, T.StringType):
            # Numbers in a header CSV arrive as text; unreadable values become null.
            out.append(F.col(name).try_cast(want).alias(name))
        elif isinstance(have, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            out.append(F.col(name).cast(want).alias(name))
        else:
            raise ValueError(f"export column {name!r} is {have.simpleString()}, expected integer")
    return df.select(*out)


def type_extract(df: DataFrame) -> DataFrame:
    """Validated export with its eight date columns parsed strictly."""
    checked = validate_extract(df)
    return checked.select(
        *[
            parse_iso_date(F.col(c)).alias(c) if c in EXTRACT_DATE_COLUMNS else F.col(c)
            for c in checked.columns
        ]
    )


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Typed extract from a Parquet export whose dates are text."""
    return type_extract(spark.read.parquet(path))


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Typed extract from a header CSV export; every field is read as text first."""
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return type_extract(raw)
