"""Tests for message decoding and encoding. All malformed values are synthetic."""

from datetime import UTC, datetime
from decimal import Decimal
from random import Random

import pytest

from stakewatch.plans.quality import message_quarantine
from stakewatch.schemas import (
    BETS,
    CONFIG_CHANGES,
    LIFETIME_TOTALS,
    MESSAGES,
    WITHDRAWALS,
)
from stakewatch.sources.feeds import from_kafka_records, read_message_stream
from stakewatch.sources.messages import (
    BET_TOPIC,
    CONFIG_TOPIC,
    DECODERS,
    WITHDRAWAL_TOPIC,
    decode_totals,
    encode_totals,
)
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.rows import create_df, make_message, read_rows

BAD, NOT_OBJECT = "bad_field", "not_object"


def decode_payloads(spark, topic, column, payloads):
    """Map each payload to its rejection reason, or to the decoded column value if it is valid."""
    messages_df = create_df(
        spark,
        [make_message(seq, payload) for seq, payload in enumerate(payloads)],
        MESSAGES,
    )
    rows = DECODERS[topic](messages_df).orderBy("seq").collect()
    return dict(zip(payloads, (row.reason or row[column] for row in rows)))


def decode_field_values(spark, topic, field, column, tokens):
    return dict(
        zip(
            tokens,
            decode_payloads(
                spark, topic, column, [f'{{"{field}":{token}}}' for token in tokens]
            ).values(),
        )
    )


def test_amounts_are_parsed_as_exact_decimals(spark):
    expected = {
        "12345678901234.5678": Decimal("12345678901234.5678"),
        "1.23456789012345678e13": Decimal("12345678901234.5678"),
        '"-2.50"': Decimal("-2.5"),
        '"\\u0031E+3"': Decimal(1000),
        "0.00005": Decimal("0.0001"),
        "-0.00005": Decimal("-0.0001"),
        "0.0000499999999999999999999999999999999999999999": Decimal(0),
        "99999999999999.99994": Decimal("99999999999999.9999"),
        "0e500": Decimal(0),
        "1e-999999999999": Decimal(0),
        "null": None,
        **dict.fromkeys(
            ["99999999999999.99995", "1e14", "1e999999999", "true", "[1]", '{"a":1}'],
            BAD,
        ),
        **dict.fromkeys(
            [
                '""',
                '" 1"',
                '"1,000"',
                '"+1"',
                '".5"',
                '"01"',
                '"NaN"',
                '"1:"',
                '"1d"',
                '"1\\n"',
            ],
            BAD,
        ),
        **dict.fromkeys(
            ["01", "1.", ".5", "+1", "NaN", "-Infinity", "1e", "0x1"], NOT_OBJECT
        ),
    }
    assert (
        decode_field_values(spark, BET_TOPIC, "settle", "settle", list(expected))
        == expected
    )


def test_timestamps_are_validated_and_truncated_to_microseconds(spark):
    expected = {
        '"2024-02-29T23:59:59.999999999"': datetime(2024, 2, 29, 23, 59, 59, 999999),
        '"2024-03-10T02:30:00.5"': datetime(2024, 3, 10, 2, 30, 0, 500000),
        '"1969-12-31T23:59:59.0000009"': datetime(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            ['"2023-02-29T00:00:00"', '"2024-01-01T24:00:00"', '"2024-01-01T23:59:60"'],
            BAD,
        ),
        **dict.fromkeys(
            ['"2024-01-01 10:00:00"', '"2024-01-01T10:00"', '"2024-01-01T10:00:00Z"'],
            BAD,
        ),
        **dict.fromkeys(
            [
                '"2024-01-01T10:00:00."',
                '"2024-01-01T10:00:00.0123456789"',
                "1704103200",
            ],
            BAD,
        ),
    }
    assert (
        decode_field_values(
            spark, WITHDRAWAL_TOPIC, "finishedTime", "finished_time", list(expected)
        )
        == expected
    )


def test_integer_fields_require_int32_literals(spark):
    expected = {
        "-2147483648": -(2**31),
        "-0": 0,
        **dict.fromkeys(["2147483648", "2.0", "2e0", '"2"'], BAD),
    }
    assert (
        decode_field_values(
            spark, CONFIG_TOPIC, "rewardBet", "reward_bet", list(expected)
        )
        == expected
    )


def test_payload_must_be_single_json_object(spark):
    expected = {
        ' {\n"username" : "a\\"\\u00e9:1" }\r\n': 'a"é:1',
        '{"username":7,"username":"last"}': "last",
        '{"username":"first","username":null}': None,
        '{"\\u0075sername":"escaped"}': "escaped",
        '{"Username":"x","inner":{"username":"y"},"end":true,"error":"z"}': None,
        '{"username":""}': "",
        '{"username":7}': BAD,
        None: "no_value",
        "": "no_value",
        **dict.fromkeys(
            [" ", "null", "7", '"text"', "[]", "[{}]", "{", "{}{}", "{} x", "{},{}"],
            NOT_OBJECT,
        ),
        **dict.fromkeys(
            ['{},{"end":true}]}', "{'a':1}", '{"a":1,}', '{"a":"\t"}', '{"a":"\\x"}'],
            NOT_OBJECT,
        ),
        **dict.fromkeys(
            ["{1:2}", '{"a":"\\1}', "﻿{}", b'{"a":"\xff"}', "{}".encode("utf-16-le")],
            NOT_OBJECT,
        ),
    }
    assert (
        decode_payloads(spark, WITHDRAWAL_TOPIC, "username", list(expected)) == expected
    )


def test_only_null_config_value_clears_threshold(spark):
    assert decode_payloads(spark, CONFIG_TOPIC, "reward_bet", [None, ""]) == {
        None: None,
        "": "no_value",
    }


def test_bet_key_must_be_utf8(spark):
    messages = [
        make_message(1, "{}", b"\xff"),
        make_message(2, "{}"),
        make_message(3, "{}", ""),
        make_message(4, "[", b"\xff"),
    ]
    decoded_df = DECODERS[BET_TOPIC](create_df(spark, messages, MESSAGES)).select(
        "seq", "username", "reason"
    )
    assert_same_rows(
        decoded_df,
        [(1, None, BAD), (2, None, None), (3, "", None), (4, None, NOT_OBJECT)],
    )


def test_ignored_fields_have_no_depth_or_length_limit(spark):
    open_brackets = "[" * 50_000
    long_name = 'n\\u00e9\\"' * 20_000
    valid_fields = [
        f'"a":{open_brackets}{"]" * len(open_brackets)}',
        f'"a":[{"7" * 1200}]',
        f'"{long_name}" :1',
    ]
    valid_fields += [f'"a":{{"{"é" * 60_000}":"{long_name}"}}']
    malformed_fields = [
        f'"a":{open_brackets}]',
        f'"a":[{"7" * 1200}x]',
        f'"{long_name}\\x":1',
        f'"{long_name}\t":1',
    ]
    payloads = [
        f'{{{field},"username":"kept"}}' for field in valid_fields + malformed_fields
    ]
    assert (
        list(decode_payloads(spark, WITHDRAWAL_TOPIC, "username", payloads).values())
        == ["kept"] * 4 + [NOT_OBJECT] * 4
    )


def test_large_payloads_are_not_truncated(spark):
    payload = '{"note":"' + 'a\\"' * 300_000 + '","username":"at the end"}'
    assert list(
        decode_payloads(
            spark, WITHDRAWAL_TOPIC, "username", [payload, payload[:-30]]
        ).values()
    ) == [
        "at the end",
        NOT_OBJECT,
    ]


@pytest.mark.parametrize(
    ("topic", "schema"),
    [
        (BET_TOPIC, BETS),
        (WITHDRAWAL_TOPIC, WITHDRAWALS),
        (CONFIG_TOPIC, CONFIG_CHANGES),
    ],
)
def test_decoder_matches_strict_parser_on_fuzzed_payloads(spark, topic, schema):
    rng = Random(3)
    valid_payload = (
        '{"eventType":"A\\"","settle":-1.5e2,"x":[1,{"y":"2"},true],"winLoss":"10","username":"é",'
        '"finishedTime":"2024-01-15T10:00:00.25","rewardBet":12}'
    )
    messages = []
    for seq in range(4000):
        chars = list(valid_payload)
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(chars) + 1)
            chars[index : index + rng.choice([0, 1, 1, 8])] = rng.choice(
                ['"', "", *"\\{}[]:,.-e019 \n\0"]
            )
        messages.append(make_message(seq, "".join(chars)))
    valid_rows, malformed = brute_force.decode(topic, messages)
    decoded_df = DECODERS[topic](create_df(spark, messages, MESSAGES))
    assert_same_rows(
        decoded_df.where("reason IS NULL").select(*schema.names),
        [tuple(row.values()) for row in valid_rows],
    )
    rejected_df = decoded_df.where("reason IS NOT NULL").select("msg_value", "reason")
    assert_same_rows(
        rejected_df, [(message["msg_value"], reason) for message, reason in malformed]
    )


def test_quarantine_preserves_raw_bytes_and_is_idempotent(
    spark, sample_folder, warehouse
):
    malformed = [
        (topic, *message.values(), reason)
        for topic in DECODERS
        for message, reason in brute_force.decode(
            topic, read_rows(sample_folder, topic)
        )[1]
    ]
    message_quarantine(spark, sample_folder, warehouse=warehouse.path)
    report_df = message_quarantine(spark, sample_folder, warehouse=warehouse.path)
    assert_same_rows(
        report_df,
        [
            (*metadata, reason, None if value is None else len(value))
            for *metadata, _, value, reason in malformed
        ],
    )
    assert_same_rows(
        spark.read.parquet((warehouse / "message_quarantine").path), malformed
    )


def test_totals_round_trip_without_precision_loss(spark):
    totals = (
        'o"neil',
        Decimal("999999999999999999999999.9999"),
        Decimal("-0.0001"),
        Decimal(0),
    )
    encoded_df = encode_totals(
        create_df(spark, [dict(zip(LIFETIME_TOTALS.names, totals))], LIFETIME_TOTALS)
    )
    assert_same_rows(
        decode_totals(encoded_df.repartition(1)).drop("msg_value"),
        [(*totals, None, None)],
    )


@pytest.mark.usefixtures("hostile_session")
def test_kafka_records_get_utc_timestamps_and_unique_increasing_seqs(spark):
    sent_at = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    records_df = spark.createDataFrame(
        [
            (b"k", b"v", sent_at, partition, offset)
            for offset in (0, 1)
            for partition in (0, 1)
        ],
        "key BINARY, value BINARY, timestamp TIMESTAMP, partition INT, offset BIGINT",
    )
    rows = from_kafka_records(records_df).collect()
    assert [row.seq for row in rows] == sorted({row.seq for row in rows})
    assert {row[1:] for row in rows} == {(sent_at.replace(tzinfo=None), b"k", b"v")}


def test_kafka_uri_requires_topic(spark):
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        read_message_stream(spark, "kafka://only-servers")
