"""Test the JSON helpers against Python's parser on synthetic documents, many of them malformed."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from fleetwake import schemas
from fleetwake.functions import json_text
from fleetwake.plans.pings.health import profile_fields
from tests.support.rows import column, create_df, message, records

KEYS = ["a", "b", "lat", "a.b", ":", '\\"lat\\": 5,', "é", "", "values", "flaw"]
STRINGS = [
    "",
    "x",
    "0",
    "null",
    "{}",
    "[",
    ": ",
    '\\"lat\\": 1.50}',
    "\\\\",
    "\\u007b}",
    "é🚌",
]
NUMBERS = ["0", "-0", "7", "1.50", "-41.8750", "1e3", "2.5E-1", "-1e999", "9" * 30]
CORRUPTION_TOKENS = ['"', ",", "}", "]", ":", "0", "x", "\\", "'", "\t", "NaN", " 1"]


class RawJsonNumber(str):
    """A JSON number that preserves its original text."""


def parse(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=RawJsonNumber,
            parse_float=RawJsonNumber,
            parse_constant=reject_constant,
        )
    except ValueError:
        return None


def tag_with_types(value):
    if isinstance(value, dict):
        return {key: tag_with_types(item) for key, item in value.items()}
    return (
        [tag_with_types(item) for item in value]
        if isinstance(value, list)
        else (type(value), value)
    )


def random_value(rng, depth):
    kind = rng.choice(
        ["string", "number", "word", "object", "array"][: 5 if depth else 3]
    )
    if kind == "object":
        return random_object(rng, depth - 1)
    if kind == "array":
        return f"[{', '.join(random_value(rng, depth - 1) for _ in range(rng.randrange(4)))}]"
    literals = {
        "string": [f'"{s}"' for s in STRINGS],
        "number": NUMBERS,
        "word": ["true", "null"],
    }
    return rng.choice(literals[kind])


def random_object(rng, depth):
    colon = rng.choice([": ", ": ", ":", " : ", "\n:\t"])
    fields = [
        f'"{rng.choice(KEYS)}"{colon}{random_value(rng, depth)}' for _ in range(4)
    ]
    return "{" + ", ".join(fields[: rng.randrange(5)]) + "}"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    valid_texts = [random_object(rng, 3) for _ in range(1500)]
    corrupted_texts = []
    for text in valid_texts:
        pos = rng.randrange(len(text) + 1)
        inserted = text[:pos] + rng.choice(CORRUPTION_TOKENS) + text[pos:]
        corrupted_texts.append(
            rng.choice([text[:pos], text[:pos] + text[pos + 1 :], inserted, text * 2])
        )
    return valid_texts + corrupted_texts + [random_value(rng, 1) for _ in range(50)]


def create_indexed_df(spark, texts):
    rows = [{"n": n, "text": text} for n, text in enumerate(texts)]
    return create_df(spark, rows, "n int, text string")


def evaluate(spark, texts, expression):
    result_df = create_indexed_df(spark, texts).select(
        "n", expression(col("text")).alias("value")
    )
    return column(result_df, "value", "n")


def test_is_object_matches_strict_parser(spark, texts):
    actual = evaluate(spark, texts, json_text.is_object)
    assert dict(zip(texts, actual)) == {
        text: isinstance(parse(text), dict) for text in texts
    }


def test_with_json_object_preserves_raw_numbers(spark, texts):
    schema = schemas.record(lat=schemas.STRING, a=schemas.DOUBLE)
    parsed_df = json_text.with_json_object(
        create_indexed_df(spark, texts), "value", "text", schema, ["lat"]
    )
    for text, actual in zip(texts, column(parsed_df, "value", "n"), strict=True):
        document = parse(text)
        assert (actual is not None) == isinstance(document, dict), text
        if actual and isinstance(document.get("lat"), str | None):
            assert actual["lat"] == document.get("lat"), text


def test_extract_raw_objects_preserves_fields_types_and_numbers(spark, texts):
    bodies = [f'{{"list": [{text}, 1, "{{}}", {{"n": 1.0}}]}}' for text in texts]
    actual = evaluate(
        spark, bodies, lambda text: json_text.extract_raw_objects(text, ["list"])
    )
    for body, elements in zip(bodies, actual):
        document = parse(body)
        assert (elements is None) == (document is None), body
        if elements:
            expected = [
                item if isinstance(item, dict) else None for item in document["list"]
            ]
            assert tag_with_types(
                [text and parse(text) for text in elements]
            ) == tag_with_types(expected), body


def test_profile_fields_counts_last_value_per_key_two_levels_deep(spark, texts):
    type_names = {
        RawJsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    expected = Counter()
    for document in filter(lambda value: isinstance(value, dict), map(parse, texts)):
        fields = [*document.items()]
        for key, value in document.items():
            if isinstance(value, dict):
                fields += [(f"{key}.{child}", item) for child, item in value.items()]
        expected.update(
            {(path, type_names.get(type(value), "null")) for path, value in fields}
        )

    messages_df = create_df(
        spark, map(message, range(len(texts)), texts), schemas.MESSAGES_SCHEMA
    )
    profile = records(profile_fields(messages_df))
    assert {
        (row["field_path"], row["json_type"]): row["messages"] for row in profile
    } == expected


def test_long_text_is_not_truncated(spark):
    body = json.dumps({"list": [{"des": 'a"b' * 100_000, "n": n} for n in range(3)]})
    [elements] = evaluate(
        spark, [body], lambda text: json_text.extract_raw_objects(text, ["list"])
    )
    assert [json.loads(text) for text in elements] == json.loads(body)["list"]
