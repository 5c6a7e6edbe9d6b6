"""Reports against SQL statements of their results, and CSV record counts by hand."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from patent_tables.plans import reports
from patent_tables.sources.tables import read_table

from .conftest import assert_same_rows, duck


@pytest.mark.parametrize("name", ["citation_network", "export_coverage", "firm_year_patents"])
@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_report_matches_its_statement(spark, request, name, folder):
    path = request.getfixturevalue(folder)
    statement = getattr(reports, f"{name.upper()}_SQL")
    assert_same_rows(getattr(reports, name)(spark, path), duck(path).sql(statement).df())


def test_csv_records_match_a_csv_reader(spark, sf_dir):
    files = read_table(spark, sf_dir, "export_files").where(F.length("content") > 0)
    rows = files.select("content", reports.csv_records(F.col("content")).alias("n")).collect()
    csv.field_size_limit(1 << 30)
    assert rows and all(r["n"] == sum(1 for _ in csv.reader(io.StringIO(r["content"], newline=""))) - 1 for r in rows)
    states = {r["state"] for r in reports.verify_exports(spark, sf_dir).collect()}
    assert states <= {"match", "mismatch", "missing"} and "match" in states
