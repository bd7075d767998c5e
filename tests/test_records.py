"""JSON validation and parsing. The broken lines are made up for these tests."""

import json
import random
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from insightmill.functions.json_values import parse_object
from insightmill.operators.records import (
    validate_json,
    validate_key,
    filter_valid_json,
    filter_valid_key,
    parse_json_decimal,
)
from insightmill.operators.settings import filter_active
from tests.support import assert_rows, make_df, explain_plan

EXPECTED_KEYS_OR_ERRORS = {
    '{"k":"ca"}': ("ca", None),
    ' {"k":" ca "}\r': (" ca ", None),
    '{"\\u006b":"\\u00e9\\n"}': ("é\n", None),
    '{"k":"\\u200b"}': ("\u200b", None),
    "": (None, "short_line"),
    "😀😀😀😀": (None, "short_line"),
    '{"k":': (None, "bad_json"),
    "{'k':'a'}": (None, "bad_json"),
    '{"k":"a",}': (None, "bad_json"),
    '{"k":"a","n":01}': (None, "bad_json"),
    '\ufeff{"k":"a"}': (None, "bad_json"),
    "      ": (None, "bad_json"),
    '{"K":"a"}': (None, "missing_key"),
    '{"k":null}': (None, "missing_key"),
    '{"o":{"k":"a"}}': (None, "missing_key"),
    '[{"k":"a"}]': (None, "missing_key"),
    '"{\\"k\\":\\"a\\"}"': (None, "missing_key"),
    '{"k":7}': (None, "non_string_key"),
    '{"k":["a"]}': (None, "non_string_key"),
    f'{{"k":"{"7" * 1200}","n":-{"1" * 1200}.{"2" * 1200}}}': ("7" * 1200, None),
    f'{{"k":"a","n":0{"1" * 1200}}}': (None, "bad_json"),
    f'{{"k":"a","n":{"[" * 900}{"]" * 900}}}': ("a", None),
    f'{{"k":"a","n":{"[" * 1100}{"]" * 1100}}}': ("a", None),
    f'{{"k":"{"[" * 1100}"': (None, "bad_json"),
    '{"k":""}': (None, "blank_key"),
    '{"k":" \\t\\n\\u00a0\\u001c\\u0085\\u3000"}': (None, "blank_key"),
}


def make_lines_df(spark, texts):
    return make_df(spark, "line_text string", [(text,) for text in texts])


def test_each_line_gets_a_key_or_the_first_reason(spark):
    checked = validate_key(
        validate_json(make_lines_df(spark, EXPECTED_KEYS_OR_ERRORS)), "k"
    ).select("line_text", "item_key", "reason")
    assert_rows(
        checked, [(line, *verdict) for line, verdict in EXPECTED_KEYS_OR_ERRORS.items()]
    )


def test_accepted_and_rejected_lines_make_up_the_input(spark):
    records, unparsed = filter_valid_json(make_lines_df(spark, EXPECTED_KEYS_OR_ERRORS))
    keyed, unkeyed = filter_valid_key(records, "k")
    assert_rows(
        [
            row.line_text
            for part in (keyed, unkeyed, unparsed)
            for row in part.collect()
        ],
        EXPECTED_KEYS_OR_ERRORS,
    )
    assert {row.reason for row in unparsed.collect()} == {"short_line", "bad_json"}


def test_lines_beyond_the_parsers_limits_are_judged_as_python_judges_them(spark):
    generator = random.Random(1)
    long_text = "é\\n😀\\u0041" * 20_000
    sound = [
        '{"n":' + '[{"a]":"}\\"",\t"b":' * 800 + "1e5" + "},2]" * 800 + ',"k":"a"}',
        '{"k":"a","n":[' + ",".join(["[" * 1001 + "]" * 1001] * 3) + "]}",
        f'{{"v":"{long_text}","{long_text}" : {{"{long_text}x":1}},"k":"a"}}',
    ]
    texts = [*sound, f'{{"v":"{"x" * 21_000_000}","k":"a"}}']
    for text in sound * 25:
        place = generator.randrange(9, len(text) - 9)
        texts.append(
            text[:place]
            + generator.choice(["", "]", "{", ",", "\\", "\x01", "0"])
            + text[place + 1 :]
        )

    def verdict(text: str) -> tuple:
        try:
            return json.JSONDecoder().raw_decode(text)[0]["k"], None
        except ValueError:
            return None, "bad_json"

    checked = validate_key(
        validate_json(make_df(spark, "n int, line_text string", enumerate(texts))), "k"
    )
    assert_rows(
        checked.select("n", "item_key", "reason"),
        [(n, *verdict(text)) for n, text in enumerate(texts)],
    )
    priced = make_lines_df(spark, [text[:-1] + ',"d":0.1}' for text in sound])
    assert_rows(
        parse_json_decimal(priced, "line_text", "d decimal(2,1)"),
        [(Decimal("0.1"),)] * 3,
    )


def test_numeric_keys_become_text_on_request(spark):
    lines = make_lines_df(
        spark, ['{"k":-7}', '{"k":9223372036854775807}', '{"k":"7"}', '{"k":true}']
    )
    checked = validate_key(validate_json(lines), "k", numeric_keys=True).select(
        "item_key", "reason"
    )
    assert_rows(
        checked,
        [
            ("-7", None),
            ("9223372036854775807", None),
            ("7", None),
            (None, "non_string_key"),
        ],
    )


def test_a_line_is_parsed_once_however_it_is_filtered(spark):
    lines = spark.range(1).selectExpr("CAST(id AS string) AS line_text")
    accepted = filter_valid_key(filter_valid_json(lines).accepted, "k").accepted
    assert explain_plan(accepted).count("parseJson(line_text") == 1


def test_numbers_keep_their_digits(spark):
    expected = {
        "0.12345678901234567890": Decimal("0.12345678901234567890"),
        "-0.000000000000000000005": Decimal("-1e-20"),
        "1.2345678901234567890123E2": Decimal("123.45678901234567890123"),
        "999999999999999999.99999999999999999999": Decimal(
            "999999999999999999.99999999999999999999"
        ),
        "999999999999999999.999999999999999999995": None,
        "0." + "3" * 60: Decimal("0." + "3" * 20),
        "0." + "6" * 1200: Decimal("0." + "6" * 19 + "7"),
        "1" * 1200: None,
        "1e-999999999": 0,
        "0e50": 0,
        "1e999999999": None,
        '"1.5"': None,
        "true": None,
    }
    lines = make_df(
        spark,
        "number string, text string",
        [(n, f'{{"s":"9 \\" 8\\\\","v":{n}}}') for n in expected],
    )
    parsed = parse_json_decimal(lines, "text", "v decimal(38,20), s string")
    assert_rows(
        parsed, [(number, value, '9 " 8\\') for number, value in expected.items()]
    )


def test_a_mistyped_part_leaves_its_neighbours_intact(spark):
    text = '{"n":1.0,"list":[0.1,"2",null,1e30,[3]],"o":{"m":{"a":2.5,"b":{}},"on":true,"day":"2025-03-09"}}'
    schema = "n bigint, list array<decimal(5,1)>, o struct<m: map<string,decimal(5,1)>, on: boolean, day: date, x: int>"
    assert_rows(
        parse_json_decimal(
            make_lines_df(spark, [text, '{"n":-3,"list":{},"o":[]}', "[1]", "{"]),
            "line_text",
            schema,
        ),
        [
            (
                None,
                [Decimal("0.1"), *[None] * 4],
                ({"a": Decimal("2.5"), "b": None}, True, date(2025, 3, 9), None),
            ),
            (-3, None, None),
        ],
    )


def test_only_the_exact_word_parks(spark):
    active = ['{"run":"RUN"}', '{"run":"park"}', '{"run":null}', '{"run":["PARK"]}']
    configs = make_lines_df(
        spark, [*active, '{"run":"PARK"}', '{"Run":"RUN"}', '{"run":']
    )
    found = filter_active(
        configs.withColumn("config", parse_object(col("line_text"))), "run"
    )
    assert_rows([row.line_text for row in found.drop("config").collect()], active)
