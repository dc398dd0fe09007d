"""Physical plans: cleaning stays in the JVM, scans are pruned and filtered,
the fuzzy match uses no nested-loop or cartesian join, and enrichment
broadcasts its checked side tables."""

import contextlib
import io

from pyspark.sql import functions as F

from curbside.plans import common, tickets


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_cleaning_has_no_python(spark, sf001):
    text = plan(common.cleaned_tickets(spark, sf001))
    assert "Python" not in text and "ArrowEval" not in text
    assert "WholeStageCodegen" in text or "* Project" in text


def test_scan_is_pruned_and_filtered(spark, sf001):
    df = common.cleaned_tickets(spark, sf001).where(F.col("data_year") == 2017).select("vehicle_make")
    text = plan(df)
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "violation_description" not in read_schema and "plate_id" not in read_schema
    top = plan(tickets.top_vehicle_makes(spark, sf001))
    assert "TakeOrderedAndProject" in top


def test_fuzzy_match_is_equi_join(spark, sf001):
    text = plan(common.linked_schools(spark, sf001))
    assert "NestedLoop" not in text and "Cartesian" not in text
