"""Reading a delivered text export: strict dates and cleaned text.

The export rows here are made up for the test, including the malformed dates.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from cohortlens.functions.dates import parse_iso_date
from cohortlens.plans import analysis
from cohortlens.sources.extract import EXTRACT_TEXT_SCHEMA, read_extract_csv


def test_only_real_iso_dates_parse(spark):
    texts = ["2009-07-04", " 2009-07-04\t", "NULL", "", "n/a", "2009-02-30", "01/02/2009", "2009-7-4", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("s"))).collect()]
    assert got == [dt.date(2009, 7, 4), dt.date(2009, 7, 4)] + [None] * 7


def test_csv_export_to_exposure_frame(spark):
    header = ",".join(c for c, _ in EXTRACT_TEXT_SCHEMA)
    good = "1,female ,White\t, Not Hispanic or Latino,69,2009-03-01,2008-09-01,181,2010-01-29,2008-01-01,2010-12-31, Glyburide ,2009-04-10,2009-05-09,0,0,0,0,NULL"
    bad_start = "1,FEMALE,White,Not Hispanic or Latino,69,2009-03-01,2008-09-01,181,2010-01-29,2008-01-01,2010-12-31,glipizide,NULL,2009-05-09,0,0,0,0,NULL"
    folder = tempfile.mkdtemp(prefix="cohortlens-csv-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w") as fh:
        fh.write("\n".join([header, good, bad_start]) + "\n")
    typed = read_extract_csv(spark, path)
    assert typed.count() == 2
    ex = analysis.exposure_frame(typed).collect()
    assert len(ex) == 1
    r = ex[0]
    assert (r["second_line_drug_name"], r["gender"], r["race"], r["ethnicity"]) == (
        "glyburide", "FEMALE", "White", "Not Hispanic or Latino",
    )
    assert (r["days_to_drug"], r["study_period_days"], r["censor_date"]) == (40, 334, None)


def test_built_extract_round_trips_through_csv_and_parquet_exports(spark):
    from cohortlens.operators.cohort import EXTRACT_ORDER
    from cohortlens.plans import jobs
    from cohortlens.sources.extract import read_extract
    from cohortlens.sources.store import write_table
    from support import data_dir

    built = jobs.build_cohort_job(spark, data_dir("sf0.001"))
    names = [c for c, _ in EXTRACT_TEXT_SCHEMA]
    expected = sorted(tuple(r) for r in built.select(*names).collect())
    assert expected
    folder = tempfile.mkdtemp(prefix="cohortlens-export-")
    as_text = built.select(
        *[F.col(c).cast("string").alias(c) if t == "date" else F.col(c) for c, t in built.dtypes if c in names]
    )
    write_table(built.select(*names), os.path.join(folder, "csv"), "csv", order_by=EXTRACT_ORDER)
    write_table(as_text.select(*names), os.path.join(folder, "parquet"), "parquet", order_by=EXTRACT_ORDER)
    from_csv = read_extract_csv(spark, os.path.join(folder, "csv"))
    from_parquet = read_extract(spark, os.path.join(folder, "parquet"))
    for typed in (from_csv, from_parquet):
        assert sorted(tuple(r) for r in typed.select(*names).collect()) == expected
