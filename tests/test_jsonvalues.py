"""JSON values that look valid to a lenient parser."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerloom.functions import jsonvalues as J


def test_text_after_a_value_is_invalid(spark):
    # Made-up bodies, most of them broken on purpose.
    cases = {'{"a":1}': True, ' [1] ': True, '{"a":1} x': False, "{}] x": False, "{}} x": False, "{},{}": False, "": False, None: False}
    df = spark.createDataFrame([(c,) for c in cases], "body string")
    assert {r.body: r.ok for r in df.select("body", J.parse(F.col("body")).isNotNull().alias("ok")).collect()} == cases


def test_number_texts_and_exact_decimals(spark):
    cases = {"2": True, " -1.5e3 ": True, ".5": True, "2d": False, "NaN": False, "Infinity": False, "": False, "1.2.3": False}
    df = spark.createDataFrame([(c,) for c in cases], "body string")
    v = F.try_parse_json(F.concat(F.lit('"'), "body", F.lit('"')))
    assert {r.body: r.ok for r in df.select("body", J.is_numeric_text(v).alias("ok")).collect()} == cases
    number = J.exact_decimal(F.try_parse_json(F.lit("[1.0049999999999999, -1.0049999999999999]")), "$[0]")
    assert spark.range(1).select(F.round(number, 2).alias("x")).first().x == Decimal("1.00")
