"""Test secret scanning against a Python regex reference and on held-out tokens. All credentials are fake."""

import hashlib
import random
import re
import string

import pytest

from shelfrisk.llm import queries
from shelfrisk.llm.secret_scan import label_tokens, scan_secrets, train_secret_model
from tests.builders import table
from tests.llm.corpus import documents
from tests.support import assert_rows, physical_plan, run_sql, table_rows

IDENTIFIER_PARTS = "get set user account name value index buffer request handler config stream reader total count order".split()
SAMPLE_SCHEMA = "token string, is_secret boolean"
ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2


def key(chance):
    return "".join(
        chance.choices(string.ascii_letters + string.digits, k=chance.randint(24, 40))
    )


def identifier(chance):
    first, *rest = chance.sample(IDENTIFIER_PARTS, 5)
    return chance.choice(
        [
            first + "".join(map(str.title, rest)),
            "_".join([first, *rest]),
            "_".join(rest).upper(),
        ]
    )


def find_rule_matches(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    matches = {
        "assign": [
            match
            for match in re.finditer(assignment_pattern, text, re.I | re.A)
            if len(match[2]) >= 6
        ],
        "access": [
            match for match in re.finditer("AKIA[A-Z0-9]+", text) if len(match[0]) >= 20
        ],
        "hex": [
            match for match in re.finditer("[0-9a-f]+", text) if len(match[0]) >= 24
        ],
    }
    return sorted(
        ((*match.span(), kind) for kind in matches for match in matches[kind]),
        key=lambda span: span[0],
    )


def collect_secret_spans(spark, model, texts):
    scanned_df = scan_secrets(documents(spark, enumerate(texts)), model).orderBy(
        "doc_id"
    )
    assert "Python" not in physical_plan(scanned_df)
    return [
        list(map(tuple, row.secrets)) for row in scanned_df.select("secrets").collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labeled_tokens = [
        (make_token(rng), make_token is key)
        for make_token in (key, identifier)
        for _ in range(300)
    ]
    return train_secret_model(
        table(
            spark,
            SAMPLE_SCHEMA,
            [*labeled_tokens, (None, True), ("x", None), ("", False), ("é!", False)],
        )
    )


def test_untrained_model_returns_only_rule_spans_with_code_point_offsets(spark):
    rng = random.Random(1)
    fragments = [
        "PassWord",
        "token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        "😀",
        " ",
        "\n",
        "abc",
        "AKIA",
        ACCESS_KEY,
        HEX,
    ]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]
    texts += [
        None,
        "",
        HEX[:23],
        ACCESS_KEY[:19],
        "token=token: abcdef",
        HEX,
        HEX,
        f"é {HEX} " * 20_000,
    ]
    untrained_model = train_secret_model(table(spark, SAMPLE_SCHEMA, []))
    assert collect_secret_spans(spark, untrained_model, texts) == [
        find_rule_matches(text or "") for text in texts
    ]
    assert collect_secret_spans(spark, untrained_model, []) == []


def test_model_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    keys = [key(rng) for _ in range(100)]
    names = [identifier(rng) for _ in range(100)]
    spans = collect_secret_spans(
        spark, model, [f"😀 {name}({secret})" for name, secret in zip(names, keys)]
    )
    assert spans == [
        [(len(name) + 3, len(name + secret) + 3, "random")]
        for name, secret in zip(names, keys)
    ]


def test_labels_only_unambiguous_tokens(spark):
    text = f"{ACCESS_KEY} {HEX} {HEX} getUserAccountName2 short x7Kq9Zp2Lm4Vb8Rt"
    expected = [(ACCESS_KEY, True), (HEX, True), ("getUserAccountName2", False)]
    assert_rows(label_tokens(documents(spark, [(1, text), (2, None)])), expected)


def test_weakly_supervised_model_detects_keys_not_covered_by_rules(spark, data_dir):
    trained_model = train_secret_model(
        label_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    rng = random.Random(3)
    spans = collect_secret_spans(
        spark,
        trained_model,
        [make_token(rng) for make_token in (key, identifier) for _ in range(100)],
    )
    assert sum(map(bool, spans[:100])) >= 90 and sum(map(bool, spans[100:])) <= 5


def test_query_includes_all_rule_spans(spark, data_dir):
    findings = {
        row.doc_id: row for row in queries.secret_findings(spark, data_dir).collect()
    }
    for doc_id, text in table_rows(
        run_sql("SELECT doc_id, text FROM documents", data_dir)
    ):
        spans, row = [
            f"{kind}:{start}:{end}" for start, end, kind in find_rule_matches(text)
        ], findings[doc_id]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) and set(
            spans
        ) <= set(row.spans.split(","))
