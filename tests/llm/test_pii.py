"""PII detection and replacement tests. All names, addresses, numbers and secrets are synthetic."""

import ipaddress
import re
from collections import Counter

import pyarrow as pa
import pytest

from fleetwake.llm import queries
from fleetwake.llm.pii import names
from fleetwake.llm.pii.detection import find_mentions, iban_remainder, luhn_check_digit
from fleetwake.llm.pii.replacement import assign_surrogates, replace_personal_data
from fleetwake.llm.pii.surrogates import generate_surrogate, match_original_format
from tests.llm.corpus import doc, documents, make_edge_case_documents, generate_text
from tests.support.rows import create_df, records

KEY = b"made up for the tests"


def detect_mentions(text):
    [mentions] = find_mentions(pa.array([text]))
    return [(mention.kind, text[mention.start : mention.end]) for mention in mentions]


def get_replaced_texts(row):
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


def shape(text):
    return re.sub("[0-9]", "9", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def is_serial_number(value):
    return value.isdecimal() and (
        value[0] not in "23456" or value[-1] != luhn_check_digit(value[:-1])
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Write to Jo.Doe+7@mail.example.org.",
            [("email", "Jo.Doe+7@mail.example.org")],
        ),
        (
            "+1 (414) 555-0134 10.0.3.255",
            [("phone", "414) 555-0134"), ("ipv4", "10.0.3.255")],
        ),
        (
            "+49 30 5550123, 414.555.0134",
            [("phone", "30 5550123"), ("phone", "414.555.0134")],
        ),
        ("4111 1111 1111 1111 12", [("card", "4111 1111 1111 1111")]),
        ("DE89 3704 0044 0532 0130 00", [("iban", "DE89 3704 0044 0532 0130 00")]),
        (
            "078-05-1120 at 2001:db8::7",
            [("social_security", "078-05-1120"), ("ipv6", "2001:db8::7")],
        ),
        (
            'token = "00ff00ff" password=hunter22',
            [("secret", "00ff00ff"), ("secret", "hunter22")],
        ),
        ("Ask Mr. O'Neil. O'Neil knows.", [("family_name", "O'Neil")] * 2),
        ("Frau Dr. Imke Voß", [("female_name", "Imke"), ("family_name", "Voß")]),
        ("Иван Петров", [("male_name", "Иван"), ("family_name", "Петров")]),
        (
            "CC BY-NC 4.0, v1.2.3.4.5, 999.1.1.1, 2024-01-05 12:30:45, a@b, Mark the Text",
            [],
        ),
        ("Order 4111111111111112, or 4111 1111 1111 1113", []),
        ("The secret: patience. DE00 3704 0044 0532 0130 0X", []),
    ],
)
def test_detects_pii_without_false_positives(text, expected):
    assert detect_mentions(text) == expected


def test_surrogates_preserve_format_and_have_valid_check_digits():
    assert luhn_check_digit("7992739871") == "3"
    for attempt in range(16):
        card = generate_surrogate(KEY, "card", "4111111111111111", attempt)
        assert (card[0], len(card), card[-1]) == ("4", 16, luhn_check_digit(card[:-1]))
        iban = generate_surrogate(KEY, "iban", "GB82WEST12345698765432", attempt)
        assert (shape(iban), iban_remainder(iban)) == (
            shape("GB82WEST12345698765432"),
            1,
        )
        address = generate_surrogate(KEY, "ipv4", "10.0.3.255", attempt)
        assert shape(str(ipaddress.ip_address(address))) == "99.9.9.999"
        email = match_original_format(
            "email",
            generate_surrogate(KEY, "email", "jo.7@x.example.org", attempt),
            "Jo.7@X.example.org",
        )
        assert shape(email) == shape("Jo.7@X.example.org")
        assert re.fullmatch(
            "[а-я]{4}@[а-я]{5}.рф",
            generate_surrogate(KEY, "email", "иван@почта.рф", attempt),
        )


def test_name_surrogates_preserve_gender_and_script():
    for script in names.SCRIPTS.values():
        assert {
            generate_surrogate(KEY, names.FEMALE, name) for name in script.female
        } <= set(script.female)
        assert {
            generate_surrogate(KEY, names.MALE, name) for name in script.male
        } <= set(script.male)
    assert re.fullmatch("[а-я]+[ая]", generate_surrogate(KEY, names.FAMILY, "петрова"))
    assert re.fullmatch("[а-я]+[внй]", generate_surrogate(KEY, names.FAMILY, "петров"))
    assert re.fullmatch(
        "[\u0560-\u0588]{4}", generate_surrogate(KEY, names.FAMILY, "արամ")
    )


def test_surrogates_are_unique_and_disjoint_from_originals_in_dense_value_spaces(spark):
    entities = [
        ("ipv4", f"{n // 81 + 1}.{n // 9 % 9 + 1}.{n % 9 + 1}.1") for n in range(729)
    ]
    entities += [(names.FEMALE, name) for name in names.SCRIPTS["GREEK"].female]
    entities_df = create_df(
        spark,
        [{"kind": k, "value": v} for k, v in entities * 2],
        "kind string, value string",
    )
    assignments = assign_surrogates(entities_df, KEY).collect()
    assert sorted(row[:2] for row in assignments) == sorted(entities)
    surrogates = {row.surrogate for row in assignments}
    assert len(surrogates - {value for _, value in entities}) == len(entities)


def test_surrogates_are_consistent_across_formats_and_differ_by_key(spark):
    rows = [
        doc(1, "🚌 Anna Weber, a.w@example.org, 414-555-0134. WEBER and Anna again."),
        doc(
            2, f"{generate_text(2, 50_000)} Ms Weber A.W@EXAMPLE.ORG +1 (414) 555-0134"
        ),
    ]
    first, second = records(
        replace_personal_data(documents(spark, rows), KEY), "doc_id"
    )
    given, family, email, phone, family_upper, given_repeated = get_replaced_texts(
        first
    )
    assert (
        first["text"]
        == f"🚌 {given} {family}, {email}, {phone}. {family_upper} and {given_repeated} again."
    )
    assert (family_upper, given_repeated) == (family.upper(), given)
    assert second["text"].endswith(
        f"Ms {family} {email.upper()} +1 ({phone[:3]}) {phone[4:]}"
    )
    assert not re.search(r"(?i)anna|weber|a\.w@|0134", first["text"] + second["text"])

    [other_key_row] = records(
        replace_personal_data(documents(spark, rows[:1]), b"another")
    )
    assert not {family, email, phone} & set(get_replaced_texts(other_key_row))


def test_replacement_preserves_edge_case_documents_and_extra_columns(spark):
    rows = [*make_edge_case_documents(), *[doc(None, "at 10.0.3.255")] * 2]
    result = records(replace_personal_data(documents(spark, rows), KEY))
    unchanged = Counter(
        (row["doc_id"], row["text"]) for row in result if not row["n_replaced"]
    )
    assert unchanged == Counter(
        (row["doc_id"], row["text"]) for row in make_edge_case_documents()
    )
    first, second = [row for row in result if row["n_replaced"]]
    assert first == second
    assert first["text"] != "at 10.0.3.255"
    assert {row["mentions"] for row in result} == {"extra"}


def test_empty_input_returns_no_rows_and_empty_key_is_rejected(spark):
    assert replace_personal_data(documents(spark, []), KEY).count() == 0
    with pytest.raises(ValueError, match="key"):
        replace_personal_data(documents(spark, []), b"")


def test_query_modifies_exactly_the_documents_with_pii(spark, sample_dir):
    pii_pattern = re.compile(
        r"\S+@\S+\.\w+|\d+\.\d+\.\d+\.\d+|\d{3}-\d{4}|\b[\da-f]{16,}|AKIA\w{16}"
    )
    before = records(queries.read_table(spark, sample_dir, "documents"), "doc_id")
    after = records(queries.pseudonymised_documents(spark, sample_dir), "doc_id")
    assert sum(row["n_replaced"] for row in after) > 50
    for old, new in zip(before, after, strict=True):
        pii_values = [
            value
            for value in pii_pattern.findall(old["text"])
            if not is_serial_number(value)
        ]
        assert (old["text"] == new["text"]) == (not pii_values)
        assert not any(value in new["text"] for value in pii_values)
