"""Names and CSV files keep every character."""

from basketlens.functions.text import title_case_runs
from basketlens.sources.stages import write_csv
from basketlens.sources.tables import read_legacy_export


def test_title_case_keeps_a_dotted_capital_in_one_word(spark):
    names = spark.createDataFrame([("İSTANBUL ann",), ("o'BRIEN",), (None,)], "name string")
    found = [row[0] for row in names.select(title_case_runs("name")).collect()]
    assert found == ["İstanbul Ann", "O'Brien", None]


def test_csv_round_trip_by_value(spark, work_dir):
    # Values made up to be hard on a CSV file.
    rows = [("  padded ", "a@b.c", "x,y", 'say "hi"', "two\nlines"), (None, "\ttab", "é", "1", "end\\")]
    columns = "customer_name string, email_addr string, signup_dt string, home_city string, marketing_segment string"
    path = write_csv(spark.createDataFrame(rows, columns), f"{work_dir}/legacy")
    found = [tuple(row) for row in read_legacy_export(spark, path, "csv").collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)
