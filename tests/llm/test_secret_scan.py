"""Test secret detection rules on known cases and inferred formats on held-out strings. All credentials are fake."""

import hashlib
import random
import re
import string
from itertools import product

import pytest

from shelfatlas.llm.automata import Automaton
from shelfatlas.llm.jobs import secret_report
from shelfatlas.llm.secret_scan import scan_secrets
from tests.helpers import assert_rows_equal, make_df
from tests.llm.corpus import (
    make_documents,
    random_text,
    sample_texts,
    with_clashing_columns,
    words,
)

HEX_DIGITS = "0123456789abcdef"


def make_fake_secret(rng, prefix, alphabet, length):
    return prefix + "".join(rng.choices(alphabet, k=length))


def collect_spans(scanned_df):
    return [
        (row.doc_id, [span[:4] for span in row.spans]) for row in scanned_df.collect()
    ]


def test_state_merging_recovers_known_automaton():
    rng = random.Random(1)
    lengths = [next(n for n in range(1, 99) if rng.random() < 0.5) for _ in range(4000)]
    automaton = Automaton.infer(
        "x-" + "".join(rng.choices("01", k=length)) for length in lengths
    )
    assert len(automaton.states) == 4
    for length in (1, 2, 5):
        strings = ("x-" + "".join(digits) for digits in product("01", repeat=length))
        assert sum(
            2 ** automaton.log_likelihood(value) for value in strings
        ) == pytest.approx(0.5**length, rel=0.1)
    assert automaton.log_likelihood("-x01") < -30


def test_rules_handle_edge_case_documents(spark):
    key = "AKIA" + "Q7" * 8
    digits = "ab12" * 6
    filler = "é😀 " * 50_000
    cases = {
        None: [],
        "": [],
        f'😀 API_Key" :  "{digits}"': [("assign", 2, 39, 15), ("hex", 15, 39, 15)],
        f"token={key}": [("assign", 0, 26, 6), ("access", 6, 26, 6)],
        f"passwd=short {key[:-1]}": [],
        "token=token=abcdef": [("assign", 0, 18, 6)],
        "token=token: abcdefgh": [],
        "ſecret=abcdefgh toKen=abcdefgh secret\t=abcdefgh": [],
        f"{filler}{key}": [("access", 150_000, 150_020, 150_000)],
    }
    docs = with_clashing_columns(
        make_documents(spark, [(n or None, text) for n, text in enumerate(cases)] * 2)
    )
    assert_rows_equal(
        collect_spans(scan_secrets(docs)),
        [(n or None, spans) for n, spans in enumerate(cases.values())] * 2,
    )


def test_inferred_formats_detect_unlabelled_credentials_without_false_positives(spark):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits
    texts = [
        f"{random_text(rng, 5)} secret: {make_fake_secret(rng, 'demo_live_', alphabet, 24)}"
        for _ in range(300)
    ]
    texts += [
        "".join(words(rng, 12)) + " " + "/".join(words(rng, 8)) for _ in range(300)
    ]
    vault_keys = [
        ("vault", make_fake_secret(rng, "VT-", "ABCDEFGH2345", 25)) for _ in range(300)
    ]
    known_secrets = make_df(spark, "kind string, value string", vault_keys)
    positives = [
        (make_fake_secret(rng, "demo_live_", alphabet, 23) + "7", "like_assign")
        for _ in range(50)
    ]
    positives += [
        (make_fake_secret(rng, "VT-", "ABCDEFGH2345", 25), "like_vault")
        for _ in range(50)
    ]
    negatives = ["".join(words(rng, 12)) + "2024" for _ in range(50)] + [
        make_fake_secret(rng, "", string.digits, 22)
    ]
    negatives += ["docs.example.org/en/2024/index.html", "-" * 40, "." * 40]
    rows = [(0, text) for text in texts] + [
        (-1, f"see {text} here") for text in negatives
    ]
    rows += [(n, f"use {value}.") for n, (value, _) in enumerate(positives, start=1)]
    actual = collect_spans(
        scan_secrets(make_documents(spark, rows), known_secrets).filter("doc_id != 0")
    )
    expected = [
        (n, [(kind, 4, 4 + len(value), 4)])
        for n, (value, kind) in enumerate(positives, start=1)
    ]
    assert_rows_equal(actual, expected + [(-1, [])] * len(negatives))


def test_infers_no_formats_without_labelled_credentials(spark):
    assert collect_spans(scan_secrets(make_documents(spark, [(1, "Zx9" * 10)]))) == [
        (1, [])
    ]
    assert scan_secrets(make_documents(spark, [])).collect() == []


def test_sample_report_matches_regex_reference(spark, sample):
    def summarize_matches(text):
        assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        matches = {
            "assign": [
                m.span()
                for m in re.finditer(assignment_pattern, text, re.I | re.A)
                if len(m[2]) >= 6
            ],
            "access": [
                m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
            ],
            "hex": [
                m.span()
                for m in re.finditer(f"[{HEX_DIGITS}]+", text)
                if len(m[0]) >= 24
            ],
        }
        spans = sorted(
            (a, rank, f"{kind}:{a}:{b}")
            for rank, kind in enumerate(matches)
            for a, b in matches[kind]
        )
        return (
            *map(len, matches.values()),
            hashlib.sha256(",".join(span[2] for span in spans).encode()).hexdigest(),
        )

    expected = [
        (doc_id, *summarize_matches(text)) for doc_id, text in sample_texts(sample)
    ]
    report = secret_report(spark, sample).collect()
    assert any(row[1] for row in expected)
    assert_rows_equal([row[:5] for row in report], expected)
    assert not any("like_" in row.spans for row in report)
