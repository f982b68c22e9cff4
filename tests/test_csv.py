"""Tests for CSV parsing and type casting. The malformed lines are synthetic test data."""

from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.types import (
    BooleanType,
    DateType,
    StringType,
    TimestampNTZType,
    VarcharType,
)

from tests.support import bag, create_df, money, session_settings, upload
from tillhouse.schemas import BIGINT, MONEY, layout
from tillhouse.sources.csv import (
    MaterializedLines,
    cast_to_schema,
    read_csv,
    read_lines,
)
from tillhouse.sources.feeds import RETAIL_FORMAT, CsvFormat, Feed, configure_feeds

PAIR_SCHEMA = layout(left=StringType(), right=StringType())
DEFAULT_FEED = Feed("pairs", "pairs", PAIR_SCHEMA)


def read_fields(spark, stage, feed=DEFAULT_FEED):
    return bag(read_csv(spark, str(stage), feed).drop("file_name"))


def test_parses_quoted_commas_and_escaped_quotes(spark, tmp_path):
    upload(
        tmp_path,
        DEFAULT_FEED,
        "a.csv",
        '"a,b","say ""hi"""',
        ' x ,""',
        ",NULL",
        '"""",\\',
    )
    assert read_fields(spark, tmp_path) == bag(
        [("a,b", 'say "hi"'), (" x ", ""), (None, "NULL"), ('"', "\\")]
    )


def test_malformed_line_does_not_affect_other_lines(spark, tmp_path):
    upload(
        tmp_path,
        DEFAULT_FEED,
        "a.csv",
        '"open,1',
        "a,1",
        'in"side,2',
        '"a"b,3',
        ' "a",4',
        "one",
        "a,b,c",
        "b,2",
    )
    assert read_fields(spark, tmp_path) == bag([("a", "1"), ("b", "2")])


def test_null_tokens_match_exactly_whether_quoted_or_unquoted(spark, tmp_path):
    feed = Feed("pairs", "pairs", PAIR_SCHEMA, RETAIL_FORMAT)
    upload(tmp_path, feed, "a.csv", 'null,"NULL"', ',""', "Null,NULL ")
    assert read_fields(spark, tmp_path, feed) == bag(
        [(None, None), (None, None), ("Null", "NULL ")]
    )


@pytest.mark.parametrize("delimiter", ["|", "\t", ";", "\\", "'", "^"])
def test_reads_custom_delimiter_without_header(spark, tmp_path, delimiter):
    feed = Feed("pairs", "pairs", PAIR_SCHEMA, CsvFormat(delimiter, header=False))
    upload(
        tmp_path,
        feed,
        "a.csv",
        f'"c{delimiter}"{delimiter}d',
        header=f"a,b{delimiter}b",
    )
    assert read_fields(spark, tmp_path, feed) == bag(
        [("a,b", "b"), (f"c{delimiter}", "d")]
    )


def test_skips_first_line_as_header_regardless_of_content(spark, tmp_path):
    upload(tmp_path, DEFAULT_FEED, "empty.csv", "a,1", header="")
    upload(tmp_path, DEFAULT_FEED, "record.csv", "b,2", "b,2", header="b,2")
    (tmp_path / "pairs" / "unix.csv").write_bytes(b"left,right\nc,3")
    assert read_fields(spark, tmp_path) == bag(
        [("a", "1"), ("b", "2"), ("b", "2"), ("c", "3")]
    )


def test_long_quoted_field_is_not_truncated(spark, tmp_path):
    upload(tmp_path, DEFAULT_FEED, "a.csv", '"' + 'ab"",' * 100_000 + '",end')
    assert read_fields(spark, tmp_path) == bag([('ab",' * 100_000, "end")])


@given(
    st.lists(
        st.tuples(*[st.none() | st.text('ab ,"\\é\U0001f600', max_size=6)] * 2),
        min_size=40,
        max_size=60,
    )
)
def test_fields_round_trip(spark, tmp_path_factory, rows):
    stage = tmp_path_factory.mktemp("stage")
    lines = [
        ",".join(
            "" if text is None else '"' + text.replace('"', '""') + '"' for text in row
        )
        for row in rows
    ]
    upload(stage, DEFAULT_FEED, "a.csv", *lines)
    assert read_fields(spark, stage) == bag(rows)


def test_lines_are_numbered_across_splits(spark, tmp_path, any_size):
    for name in ("a.csv", "b.csv"):
        upload(tmp_path, DEFAULT_FEED, name, *map(str, range(2, 2001)), header="1")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        lines_df = read_lines(spark, [str(tmp_path / "pairs")])
        assert lines_df.select("split_start").distinct().count() > 2
        numbered_df = (
            MaterializedLines(lines_df, DEFAULT_FEED.format)
            .read()
            .select("file_name", "line_no", "line_text")
        )
    assert bag(numbered_df) == bag(
        (name, n, str(n)) for name in ("a.csv", "b.csv") for n in range(1, 2001)
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            BIGINT,
            {
                "+7": 7,
                "-007": -7,
                "9223372036854775807": 2**63 - 1,
                "-9223372036854775808": -(2**63),
            },
            ["", "1.0", " 1", "1 ", "1e3", "-", "9223372036854775808", "١", "1 "],
        ),
        (
            MONEY,
            {
                "1.005": money("1.01"),
                "-1.005": money("-1.01"),
                "+3": money(3),
                "99999999.994": money("99999999.99"),
                "0" * 50 + "1.004" + "9" * 50: money(1),
            },
            ["99999999.995", "1" * 50, ".5", "5.", "1e2", "1,000.00", "NaN"],
        ),
        (
            DateType(),
            {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)},
            ["2026-02-29", "2026-7-01", "2026", "2026-07-01 junk", "0000-01-01"],
        ),
        (
            TimestampNTZType(),
            {"2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30)},
            [
                f"2026-07-01{time}"
                for time in ("", " 24:00:00", " 23:59:60", "T10:00:00", " 10:00:00.5")
            ],
        ),
        (VarcharType(2), {"": "", "\U0001f600" * 2: "\U0001f600" * 2}, ["abc", "ab "]),
    ],
    ids=["bigint", "money", "date", "timestamp", "varchar"],
)
def test_cast_accepts_only_strictly_formatted_values(spark, data_type, good, bad):
    raw_df = create_df(
        spark,
        [(text, text) for text in (None, *good, *bad)],
        layout(text=StringType(), value=StringType()),
    )
    expected = [(text, value, None) for text, value in good.items()] + [
        (text, None, "value") for text in bad
    ]
    assert bag(cast_to_schema(raw_df, layout(value=data_type))) == bag(
        [(None, None, None), *expected]
    )


def test_rejects_invalid_feed_configuration(spark):
    with pytest.raises(ValueError, match="cannot separate"):
        CsvFormat('"')
    with pytest.raises(ValueError, match="No feed fills"):
        configure_feeds([DEFAULT_FEED], {"mistyped": {"delimiter": ";"}})
    with pytest.raises(TypeError, match="boolean"):
        cast_to_schema(create_df(spark, [], PAIR_SCHEMA), layout(left=BooleanType()))
