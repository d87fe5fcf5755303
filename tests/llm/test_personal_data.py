"""Personal data in texts made up for the tests; no value here is real."""

import random
import time

import pytest

from claimscope.llm.personal_data import SHAPES, _valid, find_personal_data, mask, with_personal_data

PIECES = ["@", ".", "+", "-", " ", "1", "2", "55", "a", "B", "(", ")", "%", "_", "4111111111111111", "é", "\n",
          "192.168.1.1", "a@b.co", "+1 (017) 555-7713", "mailto:", "://"]


def test_shapes_equal_a_search_of_the_whole_text():
    draw = random.Random(5)
    for _ in range(20000):
        text = "".join(draw.choice(PIECES) for _ in range(draw.randint(0, 14)))
        found = find_personal_data(text)
        for kind, (_, form) in SHAPES.items():
            assert found[kind] == [m.span() for m in form.finditer(text) if _valid(kind, m[0])], text


@pytest.mark.parametrize("text", [
    "0" * 10**6, "7" * 10**6 + ".1.1.1", "3." + "7" * 10**6, "1." * 500_000, "a" * 10**6 + "@", "a@" * 500_000, "@" + "a" * 10**6,
    "a@" + "b-" * 500_000, "+1" + "(" * 10**6, "+1 " * 300_000, "account" + " " * 10**6 + "!", "token-" * 150_000, "http://" * 150_000, "mailto:" * 150_000])
def test_time_grows_with_the_length_alone(text):
    """Made-up worst cases of a million characters; a quadratic search would take hours."""
    start = time.process_time()
    find_personal_data(text)
    assert time.process_time() - start < 5


def test_long_numbers_and_zeros_are_no_error():
    assert find_personal_data("0" * 5000 + "1.1.1.1")["ip"] == [(0, 5007)]
    assert find_personal_data("9" * 5000 + ".1.1.1")["ip"] == []


def test_identifiers_after_several_cues():
    text = "secret token-account 12345678, token-token-token plain"
    assert [text[s:e] for s, e in find_personal_data(text)["account"]] == ["12345678"]


def test_cues_and_schemes():
    text = 'iban: DE89370400440532013000, see mailto:ann@example.com or ftp://bob@files.example.com/x; account of the year'
    found = find_personal_data(text)
    assert [text[s:e] for s, e in found["account"]] == ["DE89370400440532013000"]
    assert [text[s:e] for s, e in found["address"]] == ["mailto:ann@example.com", "ftp://bob@files.example.com/x"]


def test_mask_joins_overlapping_spans():
    text = "write to ann@example.com or +1 (017) 555-7713."
    assert mask(text, find_personal_data(text)) == "write to [EMAIL] or [PHONE]."
    assert mask("abcdef", {"email": [(1, 4)], "ip": [(2, 5)]}) == "a[EMAIL]f"


def test_odd_rows(corpus, odd_documents, no_documents):
    rows = with_personal_data(odd_documents, masked=True).collect()
    assert len(rows) == 10 and all(r.personal_data == [] for r in rows)
    assert {r.doc_id: r.text for r in rows}[1] is None
    assert with_personal_data(no_documents).count() == 0
