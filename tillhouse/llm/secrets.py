"""Detect and redact credentials using fixed patterns and sliding-window Shannon entropy.

A candidate is a long run of one character class. It is flagged as a secret if any window reaches
that class's entropy threshold, unless it matches the allow list. Everything is a row-level built-in
expression, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    get,
    greatest,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tillhouse.llm.spans import let, regex_spans, replace_spans, span

REDACTED = "[REDACTED]"

# Fixed patterns: assignments to credential-like names, access key ids and long hex strings.
ASSIGNED_NAME_PATTERN = (
    r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
)
ASSIGNED_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]+"
MIN_ASSIGNED_LENGTH = 8
ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{12,}"
HEX_STRING_PATTERN = "[0-9a-f]{32,}"
PATTERN_KINDS = ("assign", "access", "hex")


@dataclass(frozen=True)
class CharacterClass:
    """An `alphabet` and its entropy threshold: `min_bits` per character over a sliding `window`."""

    kind: str
    alphabet: str
    window: int
    min_bits: float

    @property
    def pattern(self) -> str:
        escaped = "".join(
            char if char.isalnum() else f"\\{char}" for char in self.alphabet
        )
        return f"(?<![{escaped}])[{escaped}]{{{self.window},}}"


# Largest alphabet first. Each threshold is slightly below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_base64", ascii_letters + digits + "+/_-", 24, 4.0),
    CharacterClass("entropy_base32", ascii_uppercase + "234567", 24, 3.6),
    CharacterClass("entropy_hex", hexdigits, 24, 3.0),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # Numbers and UUIDs.
    "^[0-9+/_-]+$",
    "^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    # Words, paths and identifiers in lowercase, uppercase or camel case.
    "^(?!.*[a-z][0-9]+[a-z])[a-z0-9+/_-]+$",
    "^[A-Z+/_-]+$",
    "^(?!.*[A-Z](?![a-z]{2}))[A-Za-z+/_-]+$",
    # Placeholders and sequential characters.
    "(?i)example|sample|dummy|placeholder|changeme|x{8}|abcdefgh|01234567|12345678",
)


@dataclass(frozen=True)
class SecretRules:
    """Entropy detection settings. Allow-list regexes never suppress fixed-pattern matches."""

    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return `doc_id` and `secrets` (see `secret_spans`) for each row.

    A null or empty text has no secrets, and long texts are scanned in full. Duplicate rows and
    rows with a null id are scanned like any other. Other columns are ignored, and empty input
    produces empty output.
    """
    return docs.select("doc_id", secret_spans(col("text"), rules).alias("secrets"))


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), marker: str = REDACTED
) -> DataFrame:
    """Replace each secret's value in `text` with `marker`, preserving all rows and columns.

    Null texts and texts without secrets are unchanged.
    """
    text = col("text")

    def redact(secrets: Column) -> Column:
        value_spans = transform(
            secrets, lambda secret: span(secret["value_start"], secret["end"])
        )
        return when(
            size(secrets) > 0, replace_spans(text, value_spans, marker)
        ).otherwise(text)

    return docs.withColumn("text", let(secret_spans(text, rules), redact))


def secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return a text's secrets as (`start`, `end`, `kind`, `value_start`), sorted by `start`.

    Offsets are in code points. An assignment's span begins at its name, and its value at
    `value_start`. Spans of different kinds may overlap; fixed patterns sort first on ties.
    A null text is treated as empty.
    """
    text = coalesce(text, lit(""))
    secrets = concat(
        _find_assignments(text),
        _to_secret_spans(regex_spans(text, ACCESS_KEY_PATTERN), "access"),
        _to_secret_spans(
            regex_spans(text, f"(?<![0-9a-f]){HEX_STRING_PATTERN}"), "hex"
        ),
        _find_high_entropy_strings(text, rules),
    )
    with_sort_keys = transform(
        secrets,
        lambda secret, i: struct(
            secret["start"], i.alias("at"), secret.alias("secret")
        ),
    )
    return sort_array(with_sort_keys)["secret"]


def peak_entropy(
    candidate: Column, alphabet: str, window: int, enough: float = math.inf
) -> Column:
    """Return the maximum sliding-window entropy of a string over `alphabet`, in bits per character.

    With character counts `c`, a window's entropy is `log2(window) - sum(c * log2(c)) / window`.
    Sliding by one character changes only two counts, so the sum is updated incrementally. Updates
    stop once the entropy reaches `enough` bits, which keeps a megabyte of random data cheap to scan.
    """
    early_stop_total = (math.log2(window) - enough) * window

    def entropy_term(count: Column) -> Column:
        return count * log2(greatest(count, lit(1)))

    def make_state(
        counts: Column, total: Column, min_total: Column, n_seen: Column
    ) -> Column:
        fields = {"counts": counts, "total": total, "least": min_total, "seen": n_seen}
        return struct(*(value.alias(name) for name, value in fields.items()))

    def find_min_total(char_codes: Column) -> Column:
        def slide_window(acc: Column, incoming: Column) -> Column:
            n_seen, counts = acc["seen"], acc["counts"]
            outgoing = coalesce(get(char_codes, n_seen - window), lit(-1))
            n_out = coalesce(get(counts, outgoing), lit(0))
            n_in = counts[incoming] - (incoming == outgoing).cast("int")
            delta = (
                entropy_term(n_out - 1)
                - entropy_term(n_out)
                + entropy_term(n_in + 1)
                - entropy_term(n_in)
            )
            total = acc["total"] + delta

            def update_count(count: Column, code: Column) -> Column:
                return (
                    count
                    + (code == incoming).cast("int")
                    - (code == outgoing).cast("int")
                )

            min_total = least(acc["least"], when(n_seen + 1 >= window, total))
            next_state = make_state(
                transform(counts, update_count), total, min_total, n_seen + 1
            )
            return when(acc["least"] <= early_stop_total, acc).otherwise(next_state)

        zero_counts = array_repeat(lit(0), len(alphabet))
        initial_state = make_state(
            zero_counts, lit(0.0), lit(None).cast("double"), lit(0)
        )
        return aggregate(char_codes, initial_state, slide_window)["least"]

    char_codes = transform(
        split(candidate, ""), lambda char: instr(lit(alphabet), char) - 1
    )
    return F.round(math.log2(window) - let(char_codes, find_min_total) / window, 6)


def _find_assignments(text: Column) -> Column:
    def to_secret_span(match: Column) -> Column:
        name = regexp_extract(match["text"], ASSIGNED_NAME_PATTERN, 0)
        value_start = match["start"] + length(name)
        return span(
            match["start"], match["end"], kind=lit("assign"), value_start=value_start
        )

    secrets = transform(
        regex_spans(text, ASSIGNED_NAME_PATTERN + ASSIGNED_VALUE_PATTERN),
        to_secret_span,
    )
    return F.filter(
        secrets,
        lambda secret: secret["end"] - secret["value_start"] >= MIN_ASSIGNED_LENGTH,
    )


def _find_high_entropy_strings(text: Column, rules: SecretRules) -> Column:
    if not rules.classes:
        return array()
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in rules.allow_list) or "(?!)"

    def find_class_secrets(char_class: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            value = candidate["text"]
            min_bits = char_class.min_bits
            entropy = peak_entropy(
                value, char_class.alphabet, char_class.window, enough=min_bits
            )
            return ~value.rlike(allow_pattern) & (entropy >= min_bits)

        return _to_secret_spans(
            F.filter(regex_spans(text, char_class.pattern), is_secret), char_class.kind
        )

    # Prefilter with a single regex search, since most texts have no long run of any class.
    alphabet = "".join(
        sorted({char for char_class in rules.classes for char in char_class.alphabet})
    )
    union_class = CharacterClass(
        "any", alphabet, min(char_class.window for char_class in rules.classes), 0
    )
    secrets = concat(*map(find_class_secrets, rules.classes))
    return when(text.rlike(union_class.pattern), secrets).otherwise(array())


def _to_secret_spans(matches: Column, kind: str) -> Column:
    def to_secret_span(match: Column) -> Column:
        return span(
            match["start"], match["end"], kind=lit(kind), value_start=match["start"]
        )

    return transform(matches, to_secret_span)
