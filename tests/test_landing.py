"""CSV landing parser on hand-built export lines, including malformed ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlens.sources import landing

HEADER = ",".join(
    [
        "person_age",
        "person_income",
        "person_home_ownership",
        "person_emp_length",
        "loan_intent",
        "loan_grade",
        "loan_amnt",
        "loan_int_rate",
        "loan_status",
        "loan_percent_income",
        "cb_person_default_on_file",
        "cb_person_cred_hist_length",
    ]
)


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_parse_rules(spark):
    rows = [
        ("a.csv", 1, "\ufeff" + HEADER + "\r"),
        ("a.csv", 2, "22,59000,RENT,123.0,PERSONAL,D,35000,16.02,1,0.59,Y,3\r"),
        ("a.csv", 3, ""),
        ("a.csv", 4, '25,9600,"OWN",5.0,"DEBT, CONSOLIDATION",B,1000,11.14,0,0.10,N,2'),
        ("a.csv", 5, "21,9600,MORTGAGE,1.0,EDUCATION,B,5500,12.87,1,0.57,N"),
        ("a.csv", 6, "21,9600,MORTGAGE,1.0,EDUCATION,B,5500,12.87,1,0.57,N,3,extra"),
        ("a.csv", 7, "n/a,9600,MORTGAGE,1.0,EDUCATION,B,5500,12.87,1,0.57,N,3"),
        ("a.csv", 8, "21,1e400,MORTGAGE,1.0,EDUCATION,B,5500,12.87,1,0.57,N,3"),
        ("a.csv", 9, "21,NaN,MORTGAGE,1.0,EDUCATION,B,5500,12.87,1,0.57,N,3"),
        ("a.csv", 10, "٢١,9600,MORTGAGE,1.0,EDUCATION,B,5500,12.87,1,0.57,N,3"),
        ("a.csv", 11, "144,,rent ,1.5e1, PERSONAL,b,,,,,,"),
        ("a.csv", 12, "\r"),
        ("a.csv", 13, " 30,9600,OWN,1,EDUCATION,A,100,5,0,0.01,N,1"),
        ("b.csv", 1, "loan_status," + HEADER.replace("loan_status,", "")),
        ("b.csv", 2, "1,40,50000,RENT,2,MEDICAL,C,9000,13.5,0.18,Y,4"),
    ]
    parsed = landing.parse_landing(lines_df(spark, rows))
    got = {(r.file_name, r.line_no): r for r in parsed.collect()}
    assert set(got) == {("a.csv", n) for n in (2, 4, 5, 6, 7, 8, 9, 10, 11, 13)} | {("b.csv", 2)}
    accepted = {k for k, r in got.items() if r.accepted}
    assert accepted == {("a.csv", 2), ("a.csv", 4), ("a.csv", 11), ("b.csv", 2)}
    r = got[("a.csv", 4)]
    assert r.loan_intent == "DEBT, CONSOLIDATION" and r.person_home_ownership == "OWN"
    r = got[("a.csv", 11)]
    assert r.person_age == 144 and r.person_home_ownership == "rent " and r.loan_grade == "b"
    assert r.person_emp_length == 15.0 and r.loan_intent == " PERSONAL"
    assert r.loan_amnt is None and r.cb_person_cred_hist_length is None
    r = got[("b.csv", 2)]
    assert (r.loan_status, r.person_age, r.loan_grade, r.loan_percent_income) == (1, 40, "C", 0.18)
    assert got[("a.csv", 2)].cb_person_cred_hist_length == 3


def test_rejects_by_file(spark):
    rows = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, "22,59000,RENT,1.0,PERSONAL,D,35000,16.02,1,0.59,Y,3"),
        ("a.csv", 3, "\r"),
        ("a.csv", 4, "22,59000,RENT,1.0,PERSONAL,D,35000,16.02,1,0.59,Y"),
        ("c.csv", 1, HEADER),
    ]
    out = {r.file_name: r for r in landing.rejects_by_file(lines_df(spark, rows)).collect()}
    assert (out["a.csv"].data_lines, out["a.csv"].accepted, out["a.csv"].rejected, out["a.csv"].empty_lines) == (2, 1, 1, 1)
    assert (out["c.csv"].data_lines, out["c.csv"].accepted, out["c.csv"].rejected, out["c.csv"].empty_lines) == (0, 0, 0, 0)


def test_long_fields_and_line_ends(spark):
    """Made-up lines: a very long field, two carriage returns, and a number that ends with one."""
    row = "22,59000,{},1.0,PERSONAL,D,35000,16.02,1,0.59,Y,{}"
    rows = [
        ("a.csv", 1, HEADER),
        ("a.csv", 2, row.format("x" * 1_000_000, "3\r")),
        ("a.csv", 3, row.format('"' + "a,b" * 300_000 + '"', "3")),
        ("a.csv", 4, row.format("RENT", "3\r\r")),
        ("a.csv", 5, row.format("RENT", "3").replace("22,", "22\r,")),
        ("a.csv", 6, row.format("RENT", "3").replace("22,", "22\n,")),
    ]
    accepted = {r.line_no: r for r in landing.accepted_rows(landing.parse_landing(lines_df(spark, rows))).collect()}
    assert set(accepted) == {2, 3}
    assert accepted[2].person_home_ownership == "x" * 1_000_000 and len(accepted[3].person_home_ownership) == 900_000


@pytest.mark.parametrize("inner", ["a\rb", "a\u0085b", "a\u2028b", "a\nb", "", 'a""b', "a,b"])
def test_enclosing_quotes_go_whatever_they_enclose(spark, inner):
    rows = spark.createDataFrame([(f'1,"{inner}",2',)], "line string")
    assert rows.select(landing.split_fields(F.col("line"))).first()[0] == ["1", inner, "2"]
