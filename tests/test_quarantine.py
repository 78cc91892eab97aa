"""Lines that cleaning rejects, replaces or strips of a value."""
import pytest

from tillwise.operators.quarantine import CLEANING, quarantined
from tillwise.plans.warehouse import Warehouse


@pytest.mark.parametrize("entity", sorted(CLEANING))
def test_lines_are_either_in_silver_or_rejected(spark, small_dir, entity):
    w = Warehouse(spark, small_dir, persist=False)
    found = quarantined(w.bronze(entity), entity).where("rejected").select("source_file", "raw_row").distinct().count()
    assert w.bronze(entity).count() == w.silver(entity).count() + found


def test_problems_of_payment_lines(spark):
    rows = [("P1", "O1", "TBD", "card", "5", "SUCCESS", None, "a", 1), ("P1", "O1", "", "card", "$5", "SUCCESS", None, "a", 2),
            ("P2", " ", "2024-01-01", "card", "x", "SUCCESS", None, "a", 3), ("P3", "O1", None, None, "-1", None, None, "a", 4)]
    bronze = spark.createDataFrame(rows, "payment_id string, order_id string, payment_date string, payment_method string, "
                                   "amount string, payment_status string, failure_reason string, source_file string, raw_row long")
    got = sorted(tuple(r)[2:] for r in quarantined(bronze, "payments").collect())
    assert got == [(1, "payment_date", "unparseable", "TBD", True), (1, "payment_id", "superseded", "P1", True),
                   (2, "amount", "unparseable", "$5", False), (3, "amount", "unparseable", "x", True),
                   (3, "order_id", "missing", " ", True)]
