"""Raw rows become typed ones by exact rules. The malformed values here are made up for the tests."""

from datetime import date
from unittest.mock import MagicMock

import pytest
from pyspark.sql.functions import col

from shoptrail.functions.text import (
    is_malformed_id_list,
    is_present,
    search_term,
    split_ids,
)
from shoptrail.functions.times import parse_date, parse_time
from shoptrail.sources.actions import filter_date_range
from shoptrail.sources.conditions import Conditions
from shoptrail.sources.messages import (
    encode_ad_clicks,
    parse_ad_clicks,
    rejected_messages,
)
from shoptrail.sources.streams import MessageFolder, KafkaTopic
from tests.odd_shop import INVALID_TIMESTAMPS
from tests.support import (
    make_action,
    parse_timestamp,
    bag,
    click,
    make_df,
    make_actions_df,
    make_clicks_df,
)

NOON = parse_timestamp("2025-03-05 12:00:00")


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            is_present,
            {
                None: False,
                "": False,
                " \t\x00\n": False,
                " a": True,
                "!": True,
                " ": True,
            },
        ),
        (
            split_ids,
            {
                None: None,
                " ": None,
                ",": [],
                "7,8,8,": ["7", "8", "8"],
                " 1, ,\t,a b ": [" 1", "a b "],
            },
        ),
        (
            is_malformed_id_list,
            {
                None: False,
                " ": False,
                "07,8": False,
                "1,": True,
                "1,,2": True,
                "1\n": True,
            },
        ),
        (
            search_term,
            {
                "\t Green TEA\n": "green tea",
                "É": "é",
                "a\nB": "a\nb",
                "　X": "　x",
                None: None,
            },
        ),
        (
            parse_date,
            {
                "2024-02-29": date(2024, 2, 29),
                "2025-02-29": None,
                "2025-3-05": None,
                "2025-03-05 ": None,
            },
        ),
        (
            parse_time,
            {
                "2024-02-29 23:59:59": parse_timestamp("2024-02-29 23:59:59"),
                **dict.fromkeys(INVALID_TIMESTAMPS),
            },
        ),
    ],
)
def test_string_parsing_and_validation(spark, function, cases):
    text_df = spark.createDataFrame([(text,) for text in cases], "text string")
    assert dict(text_df.select("text", function(col("text"))).collect()) == cases


def test_action_kind_uses_first_matching_rule(spark):
    all_fields = {
        "click_category_id": 7,
        "order_category_ids": ",",
        "pay_category_ids": "1",
        "search_keyword": "a",
    }
    rows = [
        make_action("s", NOON, page, **dict(list(all_fields.items())[page:]))
        for page in range(5)
    ]
    kinds_df = make_actions_df(spark, rows).select("page_id", "action_kind")
    assert bag(kinds_df) == bag(enumerate(["click", "order", "pay", "search", "other"]))


@pytest.mark.parametrize(
    ("start", "end", "kept"),
    [
        (None, " ", [0, 1, 2, 3, 4]),
        ("2025-03-05", "", [3, 4]),
        (None, "2025-03-04", [1, 2]),
        ("2025-03-05", "2025-03-04", []),
    ],
)
def test_date_filter_compares_strings_and_ignores_blank_bounds(spark, start, end, kept):
    dates = [None, "", "2025-03-04", "2025-03-05", "2025/03/01"]
    raw_df = make_df(
        spark,
        "user_visit_action",
        [make_action("s", NOON, n, action_date=day) for n, day in enumerate(dates)],
    )
    assert (
        sorted(row.page_id for row in filter_date_range(raw_df, start, end).collect())
        == kept
    )


def test_every_message_is_parsed_or_rejected(spark):
    valid_cases = {
        "007 N a u 1  ": "7 N a u 1",
        "1 N a u 1 extra": "1 N a u 1",
        "1     x": "1    ",
        "1 N a u \t": "1 N a u \t",
    }
    invalid_cases = {
        None: (0, "empty"),
        "  ": (0, "empty"),
        "1 N a u  ": (4, "too_few_fields"),
        "1\tN\ta\tu\t1": (1, "too_few_fields"),
        " 1 N a u 1": (6, "bad_timestamp"),
        "1" * 14 + " N a u 1": (5, "bad_timestamp"),
    }
    messages_df = make_df(
        spark,
        "ads_log",
        [
            {"arrived_at": NOON, "message": text}
            for text in [*valid_cases, *invalid_cases]
        ],
    )
    assert bag(encode_ad_clicks(parse_ad_clicks(messages_df))) == bag(
        [text] for text in valid_cases.values()
    )
    assert {
        row.message: row[3:] for row in rejected_messages(messages_df).collect()
    } == invalid_cases


def test_conditions_are_parsed_from_json():
    conditions = Conditions.from_json(
        '{"startDate": " ", "endDate": 2025, "targetPageFlow": "1, 2,03,4,", "x": []}'
    )
    assert (conditions.start_date, conditions.end_date) == (None, "2025")
    assert conditions.flow() == [1, None, None, 4, None]
    for text in ("[]", "{", '{"endDate": []}'):
        with pytest.raises(ValueError):
            Conditions.from_json(text)


@pytest.mark.parametrize(
    ("file_format", "ad"), [("text", "广\r告"), ("parquet", "广\n告")]
)
def test_clicks_round_trip_through_message_folder(spark, tmp_path, file_format, ad):
    clicks_df = make_clicks_df(
        spark, [click(NOON, ad=ad), click(NOON, area=""), click(NOON, area="")]
    )
    folder = MessageFolder(str(tmp_path), file_format)
    folder.write(encode_ad_clicks(clicks_df))
    result_df = parse_ad_clicks(folder.read(spark))
    assert bag(result_df.drop("record_id", "arrived_at")) == bag(
        clicks_df.drop("record_id", "arrived_at")
    )


def test_text_format_rejects_messages_with_line_breaks(spark, tmp_path):
    with pytest.raises(Exception, match="line break"):
        MessageFolder(str(tmp_path), "text").write(
            encode_ad_clicks(make_clicks_df(spark, [click(NOON, ad="a\nb")]))
        )


def test_kafka_stream_starts_at_latest_offset_and_decodes_records(spark):
    kafka_df = spark.createDataFrame(
        [(0, 5, NOON, "1 区 a u 1".encode()), (1, 5, NOON, None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    mock_spark = MagicMock()
    mock_spark.readStream.load.return_value = kafka_df
    messages_df = KafkaTopic(
        "broker:9092", options={"maxOffsetsPerTrigger": "9"}
    ).stream(mock_spark)
    assert mock_spark.readStream.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "ads_log",
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": "9",
    }
    assert bag(messages_df) == bag([(5, NOON, "1 区 a u 1"), (2**48 + 5, NOON, None)])
