"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    edge_case_documents,
    read_stored_documents,
)
from tests.support import as_multiset, executed_plan
from tillhouse.llm.queries import secret_findings
from tillhouse.llm.secrets import (
    PATTERN_KINDS,
    SecretRules,
    find_secrets,
    peak_entropy,
    redact_secrets,
)

HEX_SECRET = "9f3b1c7e5a2d4068bb71e0c95d8a3f62"
HIGH_ENTROPY_SECRET = "q8Zr2LmX0vT5bN7cKd1Wy4HsJ9aE"


def collect_secret_spans(spark, texts, rules=SecretRules()) -> list[list[tuple]]:
    rows = find_secrets(make_documents_df(spark, enumerate(texts)), rules).collect()
    return [
        [(secret.kind, secret.start, secret.end) for secret in row.secrets]
        for row in sorted(rows)
    ]


def test_samples_match_brute_force_without_python_udfs_or_shuffles(
    spark, larger_samples
):
    result = secret_findings(spark, larger_samples)
    rows_by_id = {row.doc_id: row for row in result.collect()}
    for doc_id, text in read_stored_documents(larger_samples):
        secrets = brute_force.find_pattern_secrets(text)
        expected_spans = [":".join(map(str, secret)) for secret in secrets]
        counts = [
            sum(secret[0] == kind for secret in secrets) for kind in PATTERN_KINDS
        ]
        assert rows_by_id[doc_id][1:5] == (
            *counts,
            brute_force.sha256_hex(",".join(expected_spans)),
        )
        assert set(expected_spans) <= set(rows_by_id[doc_id].spans.split(","))
    plan = executed_plan(result)
    assert "Python" not in plan and "Exchange" not in plan


def test_patterns_match_brute_force_on_edge_cases_and_fuzzed_texts(spark):
    parts = [
        "token",
        "API_KEY",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "😀é",
        "abcd",
    ]
    parts += ["AKIA", "Q7Q7Q7", HEX_SECRET[:16], "-"]
    rng = random.Random(0)
    texts = [text for _, text in edge_case_documents()]
    texts += [
        "token:token:abcdefghi",
        "AKIA" + "Z" * 11,
        "AKIA" + "Z" * 12,
        HEX_SECRET[1:],
    ]
    texts += ["".join(rng.choices(parts, k=300)) for _ in range(60)]
    texts.append(f"é passwd={HEX_SECRET} " * 700)
    spans_by_doc = collect_secret_spans(spark, texts, SecretRules(classes=()))
    assert spans_by_doc == [brute_force.find_pattern_secrets(text) for text in texts]
    assert {secret[0] for secrets in spans_by_doc for secret in secrets} == set(
        PATTERN_KINDS
    )


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window: tuple[str, ...]) -> float:
        return -sum(
            count / 8 * math.log2(count / 8) for count in Counter(window).values()
        )

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("abcdef"[: 1 + size % 6], k=size)) for size in range(8, 80)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    for text, bits in docs_df.select(
        "text", peak_entropy(col("text"), "abcdef", 8)
    ).collect():
        assert bits == pytest.approx(
            max(map(entropy, brute_force.windows(text, 8))), abs=1e-5
        )


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_uppercase + "234567",
        "0123456789ABCDEF",
    ],
)
def test_detects_full_span_of_nearly_all_random_keys(spark, alphabet):
    rng = random.Random(2)
    spans_by_doc = collect_secret_spans(
        spark, [f"é {''.join(rng.choices(alphabet, k=32))}." for _ in range(200)]
    )
    assert (
        sum(
            any(secret[1:] == (2, 34) for secret in secrets) for secrets in spans_by_doc
        )
        >= 194
    )


def test_sliding_window_detects_padded_key(spark):
    assert collect_secret_spans(spark, ["A" * 200 + HIGH_ENTROPY_SECRET]) == [
        [("entropy_base64", 0, 228)]
    ]


def test_long_random_string_is_detected_as_one_secret(spark):
    blob = "".join(
        random.Random(3).choices(string.ascii_letters + string.digits, k=300_000)
    )
    assert ("entropy_base64", 0, 300_000) in collect_secret_spans(spark, [blob])[0]


def test_allow_list_suppresses_false_positives_but_not_pattern_matches(spark):
    false_positives = [
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "src/main/java/quick_brown_fox/jumpy-dwarves",
        f"{HIGH_ENTROPY_SECRET}EXAMPLE",
    ]
    assert all(collect_secret_spans(spark, false_positives, SecretRules(allow_list=())))
    assert collect_secret_spans(spark, [*false_positives, "token=changeme"]) == [
        []
    ] * 4 + [[("assign", 0, 14)]]


def test_redaction_replaces_only_secret_values(spark):
    cases = [
        (
            f'ü token = "{HEX_SECRET}" and {HIGH_ENTROPY_SECRET}',
            'ü token = "[REDACTED]" and [REDACTED]',
        ),
        (f"{HEX_SECRET} é " * 600, "[REDACTED] é " * 600),
        *((text, text) for _, text in edge_case_documents()),
    ]
    docs_df = make_documents_df(spark, enumerate(before for before, _ in cases))
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        after for _, after in cases
    ]
    assert redact_secrets(make_documents_df(spark, [])).collect() == []


def test_scans_duplicate_rows_and_rows_with_null_ids(spark):
    docs_df = make_documents_df(
        spark, [(1, "passwd: hunter2222"), (1, "passwd: hunter2222"), (None, None)]
    )
    counts_df = find_secrets(docs_df).select("doc_id", F.size("secrets"))
    assert as_multiset(counts_df) == as_multiset([(1, 1), (1, 1), (None, 0)])
