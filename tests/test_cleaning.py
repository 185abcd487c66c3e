import io
from datetime import date, datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql.functions import col

from reelstage import schemas
from reelstage.functions import values
from reelstage.operators import cleaning, columns
from reelstage.sources.files import read_csv
from tests.support import to_multiset, frame

NON_NUMERIC_VALUES = [
    None,
    "",
    " ",
    "abc",
    "1 2",
    "1,5",
    "0x1F",
    "1d",
    "Infinity",
    "١",
    "\t1",
    "1\n",
    "+",
    ".",
]

CONVERSIONS = {
    "integer": (
        values.to_integer,
        {
            " +007 ": 7,
            "-2147483648": -(2**31),
            "2147483648": None,
            "6.0": None,
            "1e2": None,
        },
    ),
    "decimal": (
        values.to_decimal,
        {
            "2.5555": Decimal("2.556"),
            "-2.5555": Decimal("-2.556"),
            " .5 ": Decimal("0.5"),
            "+7.": Decimal(7),
            "1.5e2": Decimal(150),
            "0." + "0" * 60 + "1": Decimal(0),
            "99999.9994": Decimal("99999.999"),
            "99999.9995": None,
            "1e-999999999": None,
        },
    ),
    "key": (
        values.to_key,
        {
            "17850": 17850,
            " 17850.9 ": 17850,
            "-1.9": -1,
            "-.5": 0,
            "1." + "9" * 30: 1,
            "1.785e4": 17850,
            "2147483647.9": 2**31 - 1,
            "-2147483648.9": -(2**31),
            "2147483648": None,
            "1e999": None,
        },
    ),
    "date": (
        values.to_date,
        {
            "04-25-2021": date(2021, 4, 25),
            "02-29-2020": date(2020, 2, 29),
            "10-10-1582": date(1582, 10, 10),
            **dict.fromkeys(
                ["02-30-2021", "4-5-2021", " 04-25-2021", "04-25-2021\n", "2021-04-25"]
            ),
            **dict.fromkeys(["13-01-2021", "00-01-2021", "01-01-0000", "01-01-20211"]),
        },
    ),
    "time": (
        values.to_time,
        {
            "2021-03-14 02:30:00": datetime(2021, 3, 14, 2, 30),
            " 3/14/2021 2:30 ": datetime(2021, 3, 14, 2, 30),
            "12/01/2010 08:26": datetime(2010, 12, 1, 8, 26),
            **dict.fromkeys(
                ["31/12/2021 9:05", "1/1/2021 24:00", "1/1/2021 1:5", "1/1/21 1:05"]
            ),
            **dict.fromkeys(
                ["2021-01-01", "2021-01-01T00:00:00", "2021-01-01 00:00:60"]
            ),
        },
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CONVERSIONS)
def test_conversions(spark, kind, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    convert, cases = CONVERSIONS[kind]
    cases = cases | dict.fromkeys(NON_NUMERIC_VALUES)
    df = frame(session, [(text,) for text in cases], "text string")
    assert dict(df.select("text", convert(col("text"))).collect()) == cases


def test_varchar_truncates_only_trailing_spaces_and_counts_characters(spark):
    cases = {
        "ab ": "ab ",
        "ab    ": "ab ",
        "é🎬ü": "é🎬ü",
        "abcd": None,
        "abc\t": None,
        " abc": None,
    }
    df = frame(spark, [(text,) for text in cases], "text string")
    assert dict(df.select("text", values.to_varchar(col("text"), 3)).collect()) == cases


def test_custom_date_and_timestamp_formats(spark):
    df = frame(spark, [("2021.4.05", "05.04.2021 7h08")], "day string, time string")
    parsed_df = cleaning.parse_date(df, "day", "yyyy.M.dd")
    row = parsed_df.select(
        "day", values.to_time(col("time"), ["dd.MM.yyyy Hhmm"])
    ).first()
    assert tuple(row) == (date(2021, 4, 5), datetime(2021, 4, 5, 7, 8))
    with pytest.raises(ValueError):
        values.to_date(col("day"), "MM-dd")


def test_null_markers_inferred_types_and_keys_match_pandas(spark, tmp_path):
    lines = [
        f"{n},{n}.5,x{n},{marker},{n}.9"
        for n, marker in enumerate(values.MISSING_MARKERS)
    ]
    lines += [f"1,2,na,,{marker}" for marker in values.MISSING_MARKERS]
    content = "\n".join(["whole,unit.price,word,nothing,key", *lines])
    (tmp_path / "in.csv").write_text(content)
    expected = pd.read_csv(io.StringIO(content)).dropna(subset=["key"])
    expected["key"] = expected["key"].apply(int)

    typed_df = cleaning.with_inferred_types(read_csv(spark, str(tmp_path / "in.csv")))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
        "double",
    ]
    cleaned_df = cleaning.key_to_int(
        cleaning.drop_missing_keys(typed_df, ["key"]), "key"
    )
    pd.testing.assert_frame_equal(cleaned_df.toPandas(), expected, check_dtype=False)


def test_integer_beyond_64_bits_is_inferred_as_double(spark):
    df = frame(spark, [(" +09", "9223372036854775808")], "small string, huge string")
    assert cleaning.with_inferred_types(df).dtypes == [
        ("small", "bigint"),
        ("huge", "double"),
    ]


def test_key_to_int_fails_on_non_numeric_value(spark):
    with pytest.raises(Exception, match="does not fit column key: abc"):
        cleaning.key_to_int(frame(spark, [("abc",)], "key string"), "key").collect()


def test_conform_schema_maps_columns_by_position_and_fails_on_invalid_value(spark):
    converters = cleaning.build_converters(schemas.PURCHASE_TABLE)
    row = ["1", "A", None, "-2", "12/1/2010 8:26", "2.5555", "7", "X" * 20 + "  "]
    input_schema = schemas.string_schema(list("abcdefgh"))
    conformed_df = cleaning.conform_schema(
        frame(spark, [row], input_schema), converters
    )
    assert conformed_df.schema.simpleString() == schemas.PURCHASES.simpleString()
    assert tuple(conformed_df.first()) == (
        *(
            "1",
            "A",
            None,
            -2,
            datetime(2010, 12, 1, 8, 26),
            Decimal("2.556"),
            7,
            "X" * 20,
        ),
    )
    with pytest.raises(Exception, match="does not fit column country"):
        cleaning.conform_schema(
            frame(spark, [[*row[:7], "X" * 21]], input_schema), converters
        ).collect()


def test_project_and_flatten_preserve_column_order_and_duplicates(spark):
    df = frame(
        spark,
        [(1, {"a": "x", "b": None}, 2)] * 2,
        "id int, info struct<a:string,b:int>, n int",
    )
    assert columns.flatten_struct(df, "info").columns == ["id", "n", "a", "b"]
    assert to_multiset(columns.flatten_struct(df, "info", keep=["id"])) == {
        (1, "x", None): 2
    }
    assert to_multiset(columns.project(df, ["n", "id"])) == {(2, 1): 2}
