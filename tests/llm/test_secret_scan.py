"""Pattern and entropy checks detect secrets without flagging harmless strings.

All credentials in this module are fake.
"""

import math
import random
import string
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from belfry.llm.secret_scan import (
    Scanner,
    find_secrets,
    redact_secrets,
    window_entropies,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
)
from tests.support import collect_multiset, collect_rows

FAKE_API_KEY = "q7Zx2LpV9mKd4TgB8wNc1RyH"
FAKE_HEX_KEY = "9f86d081884c7d659a2feaa0"


def spans(text: str, scanner: Scanner = Scanner()) -> list[tuple]:
    return [finding[:3] for finding in scanner.scan(text)]


@given(st.text("abcd", max_size=40), st.integers(1, 12))
def test_incremental_entropy_matches_brute_force(text, window):
    window_counts = (
        Counter(text[i : i + window]).values() for i in range(len(text) - window + 1)
    )
    expected = [
        -sum(n / window * math.log2(n / window) for n in counts)
        for counts in window_counts
    ]
    assert list(window_entropies(text, window)) == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("🙂 API_KEY' : 'abc.de'", [("assign", 2, 20)]),
        ("password=abcde passwd:\nabcdef ſecret=abcdef", []),
        ("token:token:abcdef", []),
        ("AKIA" + "A" * 15 + " xAKIA" + "A" * 16, [("access", 21, 41)]),
        ("0" * 23 + " g" + "0" * 24, [("hex", 25, 49)]),
        (f'token = "{FAKE_HEX_KEY}"', [("assign", 0, 33), ("hex", 9, 33)]),
        (
            f"é {FAKE_API_KEY}, {FAKE_HEX_KEY.upper()}",
            [("entropy_base64", 2, 26), ("entropy_hex", 28, 52)],
        ),
        ("_" * 200 + FAKE_API_KEY, [("entropy_base64", 0, 224)]),
        ("secret=example-value", [("assign", 0, 20)]),
    ],
)
def test_scan_returns_expected_spans(text, expected):
    assert spans(text) == expected


@pytest.mark.parametrize(
    "harmless",
    [
        f"sha256-{FAKE_API_KEY}{FAKE_API_KEY[:19]}=",
        f"{FAKE_API_KEY}EXAMPLE",
        string.ascii_letters,
        "thequickbrownfoxjumpsoverthelazydog",
        "QuickBrownFoxJumpsOverLazyDog",
        "/docs/quick-brown_fox/2031/JUMPS",
    ],
)
def test_allow_list_suppresses_high_entropy_false_positives(harmless):
    assert spans(harmless, Scanner(allow_list=()))
    assert not spans(harmless)


@pytest.mark.parametrize(
    "alphabet",
    ["0123456789ABCDEF", string.digits + string.ascii_lowercase, string.printable[:62]],
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = random.Random(1)
    assert (
        sum(bool(spans("".join(rng.choices(alphabet, k=32)))) for _ in range(500))
        >= 475
    )


@pytest.mark.parametrize(
    "letters",
    ["ABCDEF", string.ascii_uppercase, string.ascii_lowercase, string.ascii_letters],
)
def test_detects_window_length_keys(letters):
    rng = random.Random(2)
    keys = ("".join(rng.choices(string.digits + letters, k=20)) for _ in range(4000))
    assert sum(bool(spans(key)) for key in keys) >= 3940


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (f"a.test/example/hooks/{FAKE_API_KEY}", "a.test/example#"),
        (f"{FAKE_API_KEY}/Placeholder/{FAKE_API_KEY}", "#Placeholder#"),
        (f"docs/{FAKE_API_KEY}EXAMPLE/setup", f"docs/{FAKE_API_KEY}EXAMPLE/setup"),
        (f"example/{FAKE_API_KEY[:12]}/{FAKE_API_KEY[12:]}", "example#"),
    ],
)
def test_placeholder_word_exempts_only_its_path_segment(text, expected):
    assert Scanner().redact(text, "#") == expected


@pytest.mark.parametrize(
    "lead", ["EXAMPLE_SERVICE_KEY_", "my-example-app-", "sha1-x/hooks/"]
)
def test_redacts_key_after_harmless_prefix(lead):
    assert FAKE_API_KEY not in Scanner().redact(lead + FAKE_API_KEY, "#")


@pytest.mark.parametrize("name", ["SSLCertVerificationError", "/usr/local/lib/python2"])
def test_ignores_identifiers_and_paths_with_borderline_entropy(name):
    assert not spans(name)


def test_scans_full_text_and_redacts_only_secrets(spark):
    padding = "word " * 100_000
    row_with_secrets = (1, f'{padding}token = "{FAKE_HEX_KEY}" and {FAKE_API_KEY}')
    docs_df = make_documents_df(spark, [row_with_secrets, *make_edge_case_rows()])
    findings_df = find_secrets(docs_df)
    assert [
        row for row in collect_rows(findings_df, "doc_id", "secrets.kind") if row[1]
    ] == [(1, ["assign", "hex", "entropy_base64"])]
    redacted_row = (1, f'{padding}token = "[REDACTED]" and [REDACTED]')
    assert collect_multiset(redact_secrets(docs_df), "doc_id", "text") == Counter(
        [redacted_row, *make_edge_case_rows()]
    )
    assert_colliding_columns_preserved(findings_df)
    assert (
        collect_rows(find_secrets(redact_secrets(make_documents_df(spark, [])))) == []
    )
