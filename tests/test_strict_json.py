"""Test strict JSON parsing. The malformed inputs are synthetic and exercise parser edge cases."""

import json
import random
from fractions import Fraction

from pyspark.sql import functions as F

from cohortcast.functions.strict_json import parse_json


def read(spark, texts, getter) -> dict:
    df, root = parse_json(
        spark.createDataFrame([(text,) for text in texts], "text string"), "text"
    )
    return dict(df.select("text", getter(root)).collect())


def member(spark, values, getter) -> dict:
    parsed = read(
        spark, [f'{{"a": {value}}}' for value in values], lambda root: getter(root["a"])
    )
    return {value: parsed[f'{{"a": {value}}}'] for value in values}


def test_valid_json_requires_exactly_one_well_formed_value(spark):
    valid = [
        "1",
        "null",
        "[]",
        '"x"',
        ' {"a":1}\t\r',
        "-0.5e+3",
        '{"a":1,"a":2}',
        '"\\ud83d\\ude00"',
        "1" * 2000,
    ]
    invalid = [
        "",
        " ",
        "1,2",
        "1],[2",
        "1]",
        "[1",
        '{"a":1} x',
        "{'a':1}",
        '{"a":1,}',
        "NaN",
        "-Infinity",
        "01",
        "+1",
    ]
    invalid += [
        "\ufeff{}",
        '"a\tb"',
        '"\\x"',
        "1.",
        ".5",
        "{} // note",
        "True",
        "{a:1}",
        "\x0c1",
        "{}{}",
        None,
    ]
    assert read(spark, valid + invalid, lambda root: root.is_valid()) == {
        text: text in valid for text in valid + invalid
    }


def test_validation_matches_python_json_on_fuzzed_input(spark):
    def is_strict_json(text: str) -> bool:
        try:
            json.loads(text, parse_constant=int)
        except ValueError:
            return False
        return True

    rng = random.Random(1)
    original = '{"data":{"a":[1,-2.5e3,true,null],"b":"x\\n\\u00e9","c":{}}}'
    texts = set()
    for _ in range(3000):
        start = rng.randrange(len(original) + 1)
        noise = "".join(rng.choices("{}[],:\"\\ 0e.-n'", k=rng.randrange(3)))
        texts.add(original[:start] + noise + original[start + rng.randrange(3) :])
    assert read(spark, texts, lambda root: root.is_valid()) == {
        text: is_strict_json(text) for text in texts
    }


def test_strings_and_booleans_are_not_coerced_from_other_types(spark):
    values = ['"5"', '""', '"true"', "5", "true", "false", "null", "[]", '{"b": "c"}']
    all_nulls = dict.fromkeys(values)
    assert member(spark, values, lambda node: node.string()) == all_nulls | {
        '"5"': "5",
        '""': "",
        '"true"': "true",
    }
    assert member(spark, values, lambda node: node.boolean()) == all_nulls | {
        "true": True,
        "false": False,
    }


def test_keys_match_exactly_after_unescaping_and_duplicates_use_last_value(spark):
    expected = {
        '{"A":"x"}': None,
        '{"\\u0061":"x"}': "x",
        '{"a":"x","a":"y"}': "y",
        '{"a":"x","a":1}': None,
    }
    assert read(spark, expected, lambda root: root["a"].string()) == expected
    assert (
        read(spark, expected, lambda root: root.members({"a": "string"})["a"])
        == expected
    )


def test_integer_parsing_accepts_only_exact_int64_values(spark):
    def to_exact_int64(number: str) -> int | None:
        value = Fraction(number)
        return (
            int(value) if value.denominator == 1 and -(2**63) <= value < 2**63 else None
        )

    numbers = [
        "0",
        "-0",
        "0.0",
        "0e99",
        "1999",
        "-7",
        "1999.0",
        "1999.5",
        "2e3",
        "19990e-1",
        "1e-400",
        "1e400",
        "1e19",
    ]
    numbers += [
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
        f"{2**63 - 1}.000",
        "9.100000000000001e15",
        "0.001E+3",
    ]
    numbers += [
        "1999." + "0" * 50,
        "1999." + "0" * 50 + "1",
        "0." + "0" * 25 + "1",
        "9100000000009999",
    ]
    expected = {n: to_exact_int64(n) for n in numbers} | {
        f'"{n}"': to_exact_int64(n) for n in numbers
    }
    expected |= dict.fromkeys(
        ['" 1"', '"1 "', '"1\\n"', '"01"', '"+1"', '""', '"x"', "true", "null", "[1]"]
    )
    assert member(spark, expected, lambda node: node.integer()) == expected


def test_parser_limits_do_not_reject_valid_json(spark):
    nested = '[{"k":' * 30_000 + '"]}"' + "}]" * 30_000
    long_key = "k\\n" * 60_000
    valid = ["[" * 1001 + "]" * 1001, nested, f'{{"{long_key}": 1}}', "7" * 100_001]
    invalid = [
        nested[:-1],
        nested.replace('"]}"', "01"),
        f'{{"{long_key}\\x": 1}}',
        f'{{"{long_key}" 1}}',
        f"{nested}}},{{",
    ]
    texts = [
        f'{{"x": {value}, "a": {{"b": {{"y": {value}, "c": "kept"}}}}}}'
        for value in valid + invalid
    ]
    actual = read(
        spark,
        texts,
        lambda root: F.struct(root.is_valid(), root["a"]["b"]["c"].string()),
    )
    assert [tuple(actual[text]) for text in texts] == [(True, "kept")] * len(valid) + [
        (False, None)
    ] * len(invalid)


def test_long_keys_are_not_truncated_and_duplicates_use_last_value(spark):
    long, escaped = "k" * 60_000, 'é\n"' * 30_000
    members = [
        (f"{long}1", "failed"),
        ("short", long),
        (f"{long}2", "pending"),
        (escaped, ":"),
        (f"{long}1", "again"),
    ]
    text = f'{{"files": {{{", ".join(f"{json.dumps(key)} : {json.dumps(value)}" for key, value in members)}}}}}'
    df, root = parse_json(
        spark.createDataFrame([(text,)], "text string"), "text", depth=1
    )
    assert df.select(root.texts("files")).first()[0] == dict(members)
