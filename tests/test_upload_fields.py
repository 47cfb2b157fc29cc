"""Fields of upload lines with unusual quoting. All lines are made up for the test."""

import pytest

from txlens.sources.uploads import clean_line, split_fields


def fields(spark, line):
    return spark.createDataFrame([(line,)], "line string").select(split_fields(clean_line("line")).alias("f")).first().f


@pytest.mark.parametrize(
    "line, expected",
    [
        ('1,Joe "a,b" x,2', ["1", 'Joe "a,b" x', "2"]),
        ('1,"5"9,2', ["1", '"5"9', "2"]),
        ('"a ""b"", c",d', ['a "b", c', "d"]),
        ("a,,", ["a", "", ""]),
        ('"",x', ["", "x"]),
        ("", [""]),
        ("a,b\r\r", ["a", "b\r"]),
    ],
)
def test_fields(spark, line, expected):
    assert fields(spark, line) == expected


def test_long_quoted_fields(spark):
    long, doubled = "x," * 500_000, '""' * 50_000
    assert fields(spark, f'1,"{long}",2') == ["1", long, "2"]
    assert fields(spark, f'1,"{doubled}",2') == ["1", '"' * 50_000, "2"]
