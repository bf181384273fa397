"""Column rules on small hand-built rows, including odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.functions import (
    COUNTRY_NAMES, CRM_GENDER, ERP_GENDER, MAINTENANCE_FLAG, PRODUCT_LINE, compact_date_status,
    first_known, format_date, integer_value, key_head, key_tail, number_or, parse_compact_date,
    parse_date, recode, repair_unit_price, strip_prefix, strip_separators,
)
from starmart.operators import rename_columns, trim_strings


def one_column(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def apply(spark, values, rule, dtype="string"):
    df = one_column(spark, values, dtype)
    return [r[0] for r in df.select(rule(F.col("v"))).collect()]


def test_trim_strings_only_spaces_and_only_text(spark):
    df = spark.createDataFrame([(" a ", "\ta\t", " ", " b", None, 7)],
                               "s string, t string, u string, n string, x string, i int")
    row = trim_strings(df).first()
    assert tuple(row) == ("a", "\ta\t", "", " b", None, 7)
    assert trim_strings(df).schema == df.schema


def test_rename_is_case_insensitive_positional_and_allows_swaps(spark):
    df = spark.createDataFrame([(1, 2, 3)], "ID int, b int, c int")
    out = rename_columns(df, {"id": "x", "b": "c", "c": "b", "missing": "zzz"})
    assert out.columns == ["x", "c", "b"]
    assert tuple(out.first()) == (1, 2, 3)


def test_crm_gender_is_case_sensitive(spark):
    got = apply(spark, ["M", "F", "m", "Male", "", None], lambda c: recode(c, CRM_GENDER))
    assert got == ["Male", "Female", "n/a", "n/a", "n/a", "n/a"]


def test_product_line_ignores_case(spark):
    got = apply(spark, ["r", "S", "X", None], lambda c: recode(c, PRODUCT_LINE, ignore_case=True))
    assert got == ["Road", "Other Sales", "n/a", "n/a"]


def test_erp_gender_synonyms(spark):
    got = apply(spark, ["female", "f", "MALE", "", None],
                lambda c: recode(c, ERP_GENDER, ignore_case=True))
    assert got == ["Female", "Female", "Male", "n/a", "n/a"]


def test_country_passes_unknown_values_through(spark):
    got = apply(spark, ["DE", "USA", "de", "", None, "FR"],
                lambda c: recode(c, COUNTRY_NAMES, default=c, blank="n/a"))
    assert got == ["Germany", "United States", "de", "n/a", "n/a", "FR"]


def test_maintenance_flag_is_text(spark):
    got = apply(spark, ["yes", "No", "maybe", None],
                lambda c: recode(c, MAINTENANCE_FLAG, ignore_case=True, default="None"))
    assert got == ["True", "False", "None", "None"]


def test_number_or(spark):
    got = apply(spark, [None, "12", "-3", "abc", "12.50", "", "+4"], number_or)
    assert got == [0, 12, -3, None, None, None, None]


def test_integer_value_allows_sign_and_leading_zeros(spark):
    got = apply(spark, ["007", "+7", "-7", "7A", "", None, "99999999999999999999"], integer_value)
    assert got == [7, 7, -7, None, None, None, None]


def test_repair_unit_price(spark):
    rows = [(5, 99, 2), (None, 7, 2), (-5, 20, 2), (0, -8, 2), (0, 8, 0), (0, 8, None), (0, None, 2)]
    df = spark.createDataFrame(rows, "p int, a int, q int")
    got = [r[0] for r in df.select(repair_unit_price(F.col("p"), F.col("a"), F.col("q"))).collect()]
    assert got == [5.0, 3.5, 10.0, -4.0, None, None, None]


def test_first_known(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), (None, "Female"), ("n/a", None)],
                               "a string, b string")
    got = [r[0] for r in df.select(first_known(F.col("a"), F.col("b"))).collect()]
    assert got == ["Male", "Female", "Female", "n/a"]


def test_key_rules(spark):
    assert apply(spark, ["AB-CD-EF-12", "A-B", None], key_head) == ["AB_CD", "A_B", None]
    assert apply(spark, ["AB-CD-EF-12", "A-B", None], key_tail) == ["EF-12", "", None]
    assert apply(spark, ["NASX1", "NASNASX", "nasX1", "XNAS"],
                 lambda c: strip_prefix(c, "NAS")) == ["X1", "NASX", "nasX1", "XNAS"]
    assert apply(spark, ["A-B-1", "--"], strip_separators) == ["AB1", ""]


def test_dates(spark):
    parsed = apply(spark, ["2024-02-29", None, "junk", "2021-02-30", "2021-2-3", " 2021-02-03"],
                   parse_date)
    assert parsed == [dt.date(2024, 2, 29), None, None, None, None, None]
    assert apply(spark, ["2024-02-29"], lambda c: format_date(parse_date(c))) == ["29-02-2024"]


def test_compact_dates(spark):
    values = [20240229, 0, 2024011, 202401011, None, 20230229, -2024010, 20251232]
    assert apply(spark, values, parse_compact_date, "int") == [
        dt.date(2024, 2, 29), None, None, None, None, None, None, None]
    assert apply(spark, values, compact_date_status, "int") == [
        "valid", "zero", "wrong_length", "wrong_length", "null", "impossible", "wrong_length",
        "impossible"]
