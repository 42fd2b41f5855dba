"""Test detection rules against reference regexes, and learned formats on held-out credentials.

All credentials in this module are synthetic.
"""

import math
import re
import string
from random import Random

import pytest

from starloom.llm.automata import infer_automaton
from starloom.llm.queries import secret_findings
from starloom.llm.secret_scan import (
    LEARNED,
    ORDINARY,
    fit_formats,
    label_by_rules,
    scan_secrets,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    records,
    sha256,
    documents_with_ids,
)
from tests.support.answers import row_multiset
from tests.support.frames import create_dataframe

KINDS = ("assign", "access", "hex")
PATTERNS = (
    (
        r"""(?ai)(?:passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    (r"(AKIA[A-Z0-9]+)", 20),
    (r"([0-9a-f]+)", 24),
)
SECRET_GENERATORS = {
    "vendor": lambda rng: "zq_live_"
    + "".join(rng.choices(string.ascii_letters + string.digits, k=20)),
    "hex": lambda rng: "".join(rng.choices("0123456789abcdef", k=20)),
    ORDINARY: lambda rng: random_text(rng, 5).replace(" ", ""),
}


def reference_matches(text):
    matches = sorted(
        (match.start(), rule_index, match.end())
        for rule_index, (pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [f"{KINDS[rule_index]}:{start}:{end}" for start, rule_index, end in matches]


@pytest.fixture(scope="module")
def formats(spark):
    rng = Random(1)
    examples = [
        (kind, generate(rng))
        for kind, generate in SECRET_GENERATORS.items()
        for _ in range(300)
    ]
    examples += [(None, "x"), ("a", None)]
    return fit_formats(create_dataframe(spark, "kind string, value string", examples))


def test_state_merging_preserves_fixed_prefix_and_collapses_random_suffix():
    rng = Random(2)
    automaton = infer_automaton(SECRET_GENERATORS["vendor"](rng) for _ in range(500))
    assert len("zq_live_") < len(automaton.steps) < 20
    for transitions in automaton.steps:
        assert sum(
            math.exp(log_prob) for log_prob, _ in transitions.values()
        ) == pytest.approx(1)
    unseen = SECRET_GENERATORS["vendor"](rng)
    assert (
        automaton.log_likelihood(unseen) > automaton.log_likelihood(unseen[::-1]) + 20
    )
    assert math.isfinite(automaton.log_likelihood("é😀"))


def test_learned_formats_detect_held_out_credentials_and_ignore_benign_tokens(
    spark, formats
):
    rng = Random(3)
    cases = [
        (kind, generate(rng))
        for kind, generate in SECRET_GENERATORS.items()
        for _ in range(100)
    ]
    benign_tokens = ("internationalisation", "4000123412341234", "-" * 40, "a" * 20)
    cases += [(ORDINARY, value) for value in benign_tokens]
    rows = records(
        scan_secrets(documents(spark, [f"😀 see {v}." for _, v in cases]), formats)
    )
    for row, (kind, value) in zip(rows, cases, strict=True):
        findings = [
            (s["kind"], s["format"], s["start"], s["end"]) for s in row["secrets"]
        ]
        assert findings == (
            [] if kind == ORDINARY else [(LEARNED, kind, 6, 6 + len(value))]
        )


def test_query_returns_all_rule_matches(spark, tmp_path):
    rng = Random(4)
    fragments = [
        *("PassWord", "passwd", "SECRET", "token", "api_key", "apikey"),
        *("to\N{KELVIN SIGN}en", "ſecret"),
        *(
            "=",
            " = ",
            ":",
            '"',
            "'",
            " ",
            "\t",
            "😀",
            "abc",
            "0123456789ab",
            "AKIA",
            "QWERTY12",
        ),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=60)) for _ in range(400)),
    ]
    texts += ["token=token=x", f"{random_text(rng, 400_000)} secret: {'f' * 5000}"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = records(secret_findings(spark, str(tmp_path)))
    for row, text in zip(rows, texts, strict=True):
        spans = reference_matches(text)
        assert row["base_sha256"] == sha256(",".join(spans))
        for kind in KINDS:
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
        assert [
            span for span in row["spans"].split(",") if span.startswith(KINDS)
        ] == spans
    assert all(sum(row[f"n_{kind}"] for row in rows) for kind in KINDS)


def test_format_learned_from_corpus_detects_credential_without_keyword(spark):
    rng = Random(5)
    texts = [
        f"api_key={SECRET_GENERATORS['vendor'](rng)} {SECRET_GENERATORS[ORDINARY](rng)}"
        for _ in range(200)
    ]
    docs = documents(spark, [*texts, f"just {SECRET_GENERATORS['vendor'](rng)}"])
    rows = records(scan_secrets(docs, fit_formats(label_by_rules(docs))))
    assert [[s["kind"] for s in row["secrets"]] for row in rows] == [
        ["assign"]
    ] * 200 + [[LEARNED]]


def test_handles_duplicate_rows_null_ids_and_empty_training_data(spark):
    empty_df = documents(spark, [])
    empty_formats = fit_formats(label_by_rules(empty_df))
    docs = documents_with_ids(
        spark, [(1, "token=abcdef"), (1, "token=abcdef"), (None, "x" * 30)]
    )
    counts_df = scan_secrets(docs, empty_formats).selectExpr(
        "doc_id", "size(secrets)", "score"
    )
    assert row_multiset(counts_df) == {(1, 1, "extra"): 2, (None, 0, "extra"): 1}
    assert scan_secrets(empty_df, empty_formats).collect() == []
