"""Cleansing and conversion cases, including dirty cells made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillflow.functions import cleanse as CL
from tillflow.functions.scalars import tax_base_code


def col(df, name):
    return [r[name] for r in df.collect()]


def test_normalize_nulls(spark):
    df = spark.createDataFrame([("None", 1.0), ("nan", float("nan")), ("", 2.0), ("None left", None), (" nan", 3.0),
                                ("NONE", 4.0), ("NaT", 5.0)], "v string, x double")
    out = CL.normalize_nulls(df)
    assert col(out, "v") == [None, None, None, "None left", " nan", "NONE", None]
    assert col(out, "x")[1] is None


def test_fill_defaults(spark):
    df = spark.createDataFrame([(None, None), ("", 1), ("nan", 0), ("None", 2)], "v string, f int")
    out = CL.fill_defaults(df, {"v": "-", "f": 0})
    assert col(out, "v") == ["-", "-", "-", "None"] and col(out, "f") == [0, 1, 0, 2]


def test_clean_by_regex_and_strip(spark):
    df = spark.createDataFrame([("a\r\n\tb",), ("a\x00b\r",), (None,)], "v string")
    assert col(CL.clean_by_regex(df), "v") == ["a b", "a\x00b ", None]
    assert col(CL.strip_control_chars(df), "v") == ["a\n\tb", "a b", None]


@pytest.mark.parametrize("values,expected", [([1.0, None], "bigint"), ([1.5, None], "double"), ([1.0, 2.0], "double")])
def test_narrow_integral_floats(spark, values, expected):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    assert CL.narrow_integral_floats(df).schema["x"].dataType.simpleString() == expected


def test_cast_columns(spark):
    df = spark.createDataFrame([(Decimal("3.00"), "2", 0), (Decimal("-7.00"), "3.0", None)],
                               "m decimal(18,2), s string, f int")
    out = CL.cast_columns(df, {"m": "bigint", "s": "tinyint", "f": "bool"})
    assert [tuple(r) for r in out.collect()] == [(3, 2, False), (-7, 3, None)]
    assert out.schema["s"].dataType.simpleString() == "smallint"


def test_cast_fraction_fails(spark):
    df = spark.createDataFrame([(Decimal("3.50"),)], "m decimal(18,2)")
    with pytest.raises(Exception):
        CL.cast_columns(df, {"m": "bigint"}).collect()


def test_null_epoch_timestamps(spark):
    df = spark.createDataFrame([(dt.datetime(1970, 1, 1), "10"), (dt.datetime(1970, 1, 1, 0, 0, 1), "10")],
                               "t timestamp_ntz, s string")
    out = CL.null_epoch_timestamps(df)
    assert col(out, "t") == [None, dt.datetime(1970, 1, 1, 0, 0, 1)] and col(out, "s") == ["10", "10"]


def test_array_to_string(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), (None,), (["x", None, " y"],)], "t array<string>")
    assert col(CL.array_to_string(df, ["t"]), "t") == ["a, b", "", None, "x,  y"]


def test_convert_binary_and_decimal(spark):
    df = spark.createDataFrame([(bytearray(b"\x01\x02"), bytearray(b"\x01\x02"), Decimal("1.25"))],
                               "b binary, n binary, m decimal(18,2)")
    out = CL.convert_for_export(df, {"n": "INTEGER"}).first()
    assert out["b"] == "AQI=" and int(out["n"]) == 258 and out["m"] == 1.25


def test_nested_to_json_keeps_nulls(spark):
    df = spark.createDataFrame([(["a", None], (None, "it's"), [])], "t array<string>, m struct<k:int,note:string>, e array<string>")
    out = CL.nested_to_json(df).first()
    assert out["t"] == '["a",null]' and out["m"] == '{"k":null,"note":"it\'s"}' and out["e"] == "[]"


@pytest.mark.parametrize("text,code", [('{"tax_base_type":2}', 2), ('{"tax_base_type":"3"}', 3), ('{"tax_base_type":0}', 1),
                                       ('{"tax_base_type":-1}', 1), ('{"tax_base_type":1.5}', 1), ('{"tax_base_type":', 1),
                                       ("", 1), (None, 1), ("{}", 1), ('{"a":{"tax_base_type":5}}', 1)])
def test_tax_base_code(spark, text, code):
    df = spark.createDataFrame([(text,)], "j string")
    assert df.select(tax_base_code(F.col("j"))).first()[0] == code
