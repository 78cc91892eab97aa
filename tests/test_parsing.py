import datetime as dt

from pyspark.sql import functions as F

from tillwise.functions.parsing import clean_id, label, money_text, parse_date, parse_number


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_dates_accept_three_layouts_and_reject_the_rest(spark):
    got = _one(spark, [" 2024-03-05 ", "03/05/2024", "2024-03-05 10:11:12", "31/02/2024", "2024-02-30", "TBD", "",
                       None, "2024-3-5"], parse_date)
    d = dt.date(2024, 3, 5)
    assert got == [d, d, d, None, None, None, None, None, None]


def test_numbers_must_be_plain_decimal_text(spark):
    got = _one(spark, ["12", " -3.5 ", "+.5", "2.", "$1,299.00", "15%", "", None, "1e3", "NaN"], parse_number)
    assert got == [12.0, -3.5, 0.5, 2.0, None, None, None, None, None, None]


def test_labels_follow_python_title_rule(spark):
    values = [" online store  ", "MAIN-street x_y", "o'neil 3rd", "", None, "ÉLAN vital"]
    assert _one(spark, values, label) == [v.strip().title() if v and v.strip() else None for v in values]


def test_ids_are_trimmed_and_blank_is_null(spark):
    assert _one(spark, [" ORD-1 ", "   ", None], clean_id) == ["ORD-1", None, None]


def test_money_text(spark):
    # Made-up spreadsheet cells covering every money format the importer accepts.
    values = ["$1,250.50", "($300.00)", "€ 12", "15.5%", "n/a", "-", "NULL", "", None, "abc", "1 000"]
    assert _one(spark, values, money_text) == [1250.5, -300.0, 12.0, 0.155, None, None, None, None, None, None,
                                               1000.0]
