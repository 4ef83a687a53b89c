"""Parsing and cleaning rules on small hand-written rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from cartlens.functions import parsing
from cartlens.operators import cleaning
from cartlens.sources.feeds import CUSTOMER_FEED, DEAL_FEED, TRANSACTION_FEED, extract


def _one(spark, expr, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_title_case_restarts_after_any_non_letter(spark):
    got = _one(spark, lambda c: parsing.title_case(parsing.strip(c)), [" o'neil ", "mary-jane", "NY", "éLODIE", "\tann\n", None, ""])
    assert got == ["O'Neil", "Mary-Jane", "Ny", "Élodie", "Ann", None, ""]


def test_strip_removes_unicode_white_space(spark):
    assert _one(spark, parsing.strip, ["  x\t", "　y "]) == ["x", "y"]


def test_null_tokens_match_exactly(spark):
    got = _one(spark, parsing.null_if_token, ["NA", " NA", "n/a", "N/a", "", "null", "NULL", "Null", "-NaN", "x"])
    assert got == [None, " NA", None, "N/a", None, None, None, "Null", None, "x"]


def test_iso_dates_only(spark):
    got = _one(spark, parsing.iso_date, ["2024-02-29", "2023-02-29", "2024-13-05", "03/15/2024", " 2024-01-05", "soon", "2024-01-05 14:35:00"])
    assert got == [dt.date(2024, 2, 29), None, None, None, dt.date(2024, 1, 5), None, None]


def test_numbers_in_decimal_or_exponent_notation(spark):
    got = _one(spark, parsing.number, ["2.7", "1e1", "-3", " 3", "abc", "$12.50", "10%", "1d", "NaN", "inf", ".5"])
    assert got == [2.7, 10.0, -3.0, 3.0, None, None, None, None, None, None, 0.5]


def _tx(spark, rows):
    # Made-up feed lines for the test.
    cols = [f.name for f in TRANSACTION_FEED.fields]
    full = [dict(zip(cols, [i + 1, 1] + [None] * (len(cols) - 2))) | r for i, r in enumerate(rows)]
    return extract(spark.createDataFrame([tuple(r[c] for c in cols) for r in full], TRANSACTION_FEED), TRANSACTION_FEED)


def test_coercion_defaults_and_truncation(spark):
    raw = _tx(spark, [{"quantity": "2.7"}, {"quantity": "abc"}, {"quantity": None}, {"quantity": "-2.7"}, {"quantity": "1e1"}])
    got = [r.quantity for r in cleaning.coerce_transactions(raw).orderBy("feed_line").collect()]
    assert got == [2, 1, 1, -2, 10]


def test_return_flags(spark):
    raw = _tx(spark, [{"return_flag": v} for v in ["0", "1", "2", "1.0", "0.0", None, "TRUE", "false", "NA"]])
    got = [r.return_flag for r in cleaning.coerce_transactions(raw).orderBy("feed_line").collect()]
    assert got == [False, True, True, True, False, False, True, False, False]


def test_unreadable_return_flag_fails_on_dropped_lines_too(spark):
    nobody = spark.createDataFrame([("C1",)], "customer_id string")
    deals = spark.createDataFrame([], "deal_id string")
    good = {"transaction_id": "T1", "customer_id": "C1", "transaction_date": "2025-01-01", "return_flag": "0"}
    for dropped in ({"customer_id": None}, {"transaction_date": "soon"}, {"customer_id": "C2"}):
        raw = _tx(spark, [good, good | dropped | {"return_flag": "maybe"}])
        with pytest.raises(Exception, match="unreadable return_flag"):
            cleaning.clean_transactions(raw, nobody, deals).collect()


def test_unreadable_return_flag_fails_the_job(spark):
    raw = _tx(spark, [{"return_flag": "maybe"}])
    with pytest.raises(Exception):
        cleaning.coerce_transactions(raw).collect()


def test_amounts_round_step_by_step(spark):
    raw = _tx(spark, [
        {"quantity": "2", "unit_price": "40.00", "discount": "0.25", "return_flag": "0"},
        {"quantity": "2", "unit_price": "40.00", "discount": "0.25", "return_flag": "1"},
        {"quantity": "1", "unit_price": "0.50", "discount": "0.25", "return_flag": "0"},
        {"quantity": "-3", "unit_price": "1.10", "discount": "0", "return_flag": "0"},
    ])
    got = [(float(r.gross_amount), float(r.discount_amount), float(r.net_amount))
           for r in cleaning.transaction_amounts(cleaning.coerce_transactions(raw)).orderBy("feed_line").collect()]
    assert got == [(80.0, 20.0, 60.0), (80.0, 20.0, 0.0), (0.5, 0.12, 0.38), (-3.3, 0.0, -3.3)]


def _customers(spark, rows):
    # Made-up customer records for the test.
    cols = [f.name for f in CUSTOMER_FEED.fields]
    data = [tuple(r.get(c) for c in cols) for r in rows]
    return extract(spark.createDataFrame(data, CUSTOMER_FEED), CUSTOMER_FEED)


def test_customer_without_email_never_hides_a_complete_record(spark):
    raw = _customers(spark, [
        {"feed_line": 1, "batch_no": 1, "customer_id": "C1", "email": None, "city": "first"},
        {"feed_line": 2, "batch_no": 1, "customer_id": "C1", "email": " A@X.EXAMPLE.TEST ", "city": "second"},
        {"feed_line": 3, "batch_no": 1, "customer_id": "C1", "email": "b@x.example.test", "city": "third"},
        {"feed_line": 4, "batch_no": 1, "customer_id": "C2", "email": "   ", "city": "blank"},
        {"feed_line": 5, "batch_no": 1, "customer_id": None, "email": "c@x.example.test"},
    ])
    got = {r.customer_id: (r.email, r.city) for r in cleaning.clean_customers(raw).collect()}
    assert got == {"C1": ("a@x.example.test", "Second"), "C2": ("", "Blank")}


def test_unknown_customer_dropped_unknown_deal_kept(spark):
    customers = cleaning.clean_customers(_customers(spark, [
        {"feed_line": 1, "batch_no": 1, "customer_id": "C1", "email": "a@x.example.test"},
    ]))
    cols = [f.name for f in DEAL_FEED.fields]
    deals = cleaning.clean_deals(extract(spark.createDataFrame(
        [tuple({"feed_line": 1, "batch_no": 1, "deal_id": "D001", "discount_percent": "ten"}.get(c) for c in cols)],
        DEAL_FEED), DEAL_FEED))
    raw = _tx(spark, [
        {"transaction_id": "T1", "customer_id": "C1", "transaction_date": "2024-01-01", "deal_id": "D099"},
        {"transaction_id": "T2", "customer_id": "C9", "transaction_date": "2024-01-01"},
        {"transaction_id": "T3", "customer_id": "C1", "transaction_date": "2024-02-30"},
        {"transaction_id": "T4", "customer_id": " C1", "transaction_date": "2024-01-02", "deal_id": "D001"},
        {"transaction_id": "T1", "customer_id": "C1", "transaction_date": "2024-01-03", "deal_id": "D001"},
    ])
    got = [(r.transaction_id, r.deal_id, str(r.transaction_date)) for r in cleaning.clean_transactions(raw, customers, deals).collect()]
    assert got == [("T1", None, "2024-01-01")]
    assert [float(r.discount_percent) for r in deals.collect()] == [0.0]


def test_rejected_line_never_hides_a_valid_repeat(spark):
    customers = cleaning.clean_customers(_customers(spark, [
        {"feed_line": 1, "batch_no": 1, "customer_id": "C1", "email": "a@x.example.test"},
    ]))
    deals = cleaning.clean_deals(spark.createDataFrame([], DEAL_FEED))
    raw = _tx(spark, [
        {"transaction_id": "T1", "customer_id": "C9", "transaction_date": "2024-01-01", "quantity": "5"},
        {"transaction_id": "T1", "customer_id": "C1", "transaction_date": "2024-01-01", "quantity": "2"},
    ])
    got = [(r.transaction_id, r.quantity) for r in cleaning.clean_transactions(raw, customers, deals).collect()]
    assert got == [("T1", 2)]


def test_run_timestamps_keep_their_wall_clock_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = spark.range(1).select(parsing.timestamp_literal(dt.datetime(2026, 7, 1, 0, 0, 0)).alias("t")).first().t
        assert got == dt.datetime(2026, 7, 1, 0, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


@pytest.mark.parametrize("read", [parsing.number, parsing.iso_date, lambda c: parsing.decimal_number(c, 18, 2)])
def test_each_cell_is_read_once(spark, read):
    assert str(read(F.col("cell"))).count("cell") == 1


def test_ranges_of_white_space_hold_every_such_character_and_no_other():
    space = re.compile(parsing._SPACE)
    assert "".join(chr(i) for i in range(0x10000) if space.fullmatch(chr(i))) == parsing.WHITESPACE
