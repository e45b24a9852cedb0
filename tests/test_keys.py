"""Key normalisation, product-key repair and period helpers on rows made up for the tests."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ledgerline.functions import keys as K


def test_numeric_key_accepts_only_short_digit_codes(spark):
    # Made-up codes covering junk, padding and length limits.
    codes = [" 000123 ", "123", "12 34", "N/A", "", "   ", None, "9" * 18, "9" * 19, "123\n", "0", "-5", "１２"]
    df = spark.createDataFrame([(c,) for c in codes], "code string")
    got = [r[0] for r in df.select(K.numeric_key("code")).collect()]
    assert got == [123, 123, None, None, None, None, None, int("9" * 18), None, None, 0, None, None]


def _key(spark, source, product, subproduct, period=202608, tax_id="20100000001"):
    df = spark.createDataFrame(
        [(period, source, tax_id, product, subproduct)],
        "period int, source string, tax_id string, product string, subproduct string",
    )
    return df.select(K.repaired_product_key()).first()[0]


def test_product_key_rules(spark):
    assert _key(spark, "MAIN", None, None) == "BS-BP"
    assert _key(spark, "SUB", "", "") == "PK-BA"
    assert _key(spark, "MAIN", "0", "") == "BS-0"
    assert _key(spark, "MAIN", "AB", "") == "AB-AB"
    assert _key(spark, "MAIN", "AB", "20") == "AB-AB"
    assert _key(spark, "MAIN", "AB", "BP") == "BS-BP"
    assert _key(spark, "SUB", "AB", "PR") == "PK-PR"
    assert _key(spark, "MAIN", "VD", "2", period=202312) == "VD-2"
    assert _key(spark, "MAIN", "VD", "2", period=202401) == "VD-8"
    assert _key(spark, "MAIN", "AB", None) is None
    assert _key(spark, None, None, None) is None
    assert _key(spark, "SUB", "XX", "9", tax_id=K.OVERRIDE_TAX_ID) == "VL-5"
    assert _key(spark, "MAIN", " VT", "1 ") == "VT-1"


def test_sponsored_merchant_has_no_fallback(spark):
    df = spark.createDataFrame(
        [("MAIN", K.FACILITATOR_TAX_ID, "111", "222"), ("MAIN", K.FACILITATOR_TAX_ID, "111", None),
         ("SUB", K.FACILITATOR_TAX_ID, "111", "222"), (None, K.FACILITATOR_TAX_ID, "111", "222")],
        "source string, tax_id string, merchant_code string, sponsored_code string",
    )
    got = [r[0] for r in df.select(K.sponsored_merchant_text()).collect()]
    assert got == ["222", None, "111", "111"]


def test_month_arithmetic(spark):
    df = spark.createDataFrame([(202601,), (202612,), (202301,)], "period int")
    rows = df.select(K.previous_month("period"), K.next_month("period"), K.month_index("period")).collect()
    assert [tuple(r) for r in rows] == [(202512, 202602, 2026 * 12), (202611, 202701, 2026 * 12 + 11),
                                        (202212, 202302, 2023 * 12)]


def test_valid_months(spark):
    df = spark.createDataFrame([(202608,), (202613,), (202600,), (189912,), (None,), (300001,)], "period int")
    assert [r[0] for r in df.select(K.is_valid_month("period")).collect()] == [True, False, False, False, False,
                                                                              False]


def test_late_load_cutoff_is_thirty_days_after_month_close(spark):
    utc = datetime.timezone.utc
    rows = [
        (202601, datetime.datetime(2026, 3, 2, 23, 59, 59, tzinfo=utc)),
        (202601, datetime.datetime(2026, 3, 3, 0, 0, 0, tzinfo=utc)),
        (202612, datetime.datetime(2027, 1, 31, 0, 0, 0, tzinfo=utc)),
    ]
    df = spark.createDataFrame(rows, "period int, loaded_at timestamp")
    assert [r[0] for r in df.select(K.is_late_load()).collect()] == [False, True, True]


def test_six_digit_period(spark):
    df = spark.createDataFrame([("202608",), ("2026-08",), (" 202608",), (None,)], "p string")
    assert [r[0] for r in df.select(K.six_digit_period(F.col("p"))).collect()] == [202608, None, None, None]


def test_dataframe_key_operators(spark):
    from ledgerline.operators.keys import normalize_keys, product_key, sponsored_merchant_key

    df = spark.createDataFrame(
        [(202608, "MAIN", K.FACILITATOR_TAX_ID, " 0042", "77", "VD", "2")],
        "period int, source string, tax_id string, merchant_code string, sponsored_code string, "
        "product string, subproduct string",
    )
    out = product_key(sponsored_merchant_key(normalize_keys(df, {"code_key": "merchant_code"}))).first()
    assert (out["code_key"], out["merchant"], out["product_key"]) == (42, 77, "VD-8")
    assert sponsored_merchant_key(df, enabled=False).first()["merchant"] == 42
