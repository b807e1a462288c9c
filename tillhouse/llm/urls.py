"""Allow or block pages by their URL: first by explicit rules, then by a weighted vocabulary.

One Aho-Corasick pass finds all vocabulary terms in a URL. Terms match only whole words, so `essex`
and `sextant` are not flagged. Classification is a single scan without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Literal, NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, struct, when

from tillhouse.functions.text import ascii_lower
from tillhouse.llm.batches import map_texts

# Terms that almost always indicate an adult, gambling, pharma or spam site.
STRICT_TERMS = (
    *("camgirl", "hentai", "porn", "porno", "xxx"),
    *("casino", "casinos", "sportsbook"),
    *("cialis", "viagra"),
    *("keygen", "link farm", "payday loans", "spam farm", "warez"),
)

# Weights for ambiguous terms that also appear on legitimate sites.
SOFT_TERMS = {
    **{
        "adult": 3,
        "dating": 2,
        "escort": 3,
        "hot": 1,
        "nude": 3,
        "sex": 3,
        "webcam": 2,
        "x": 1,
    },
    **{
        "bet": 2,
        "bets": 3,
        "betting": 3,
        "jackpot": 3,
        "poker": 3,
        "slots": 2,
        "win": 1,
    },
    **{"diet": 1, "meds": 2, "pharmacy": 2, "pills": 3},
    **{
        "bonus": 2,
        "cheap": 2,
        "crack": 2,
        "free": 1,
        "prize": 2,
        "replica": 2,
        "spam": 3,
    },
    **{"ads": 2, "affiliate": 2, "click": 1, "popup": 2, "track": 2, "tracker": 2},
}

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_HITS_SCHEMA = "n_strict bigint, n_soft bigint, soft_weight double, terms array<string>"
_ARROW_HITS = pa.struct(
    {
        "n_strict": pa.int64(),
        "n_soft": pa.int64(),
        "soft_weight": pa.float64(),
        "terms": pa.list_(pa.string()),
    }
)


class UrlRule(NamedTuple):
    """A rule matching URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlVocabulary:
    """A blocklist of strict terms and weighted soft terms.

    A URL is blocked if it contains any strict term, or at least `min_terms` distinct soft terms
    with a total weight of at least `min_weight`.

    URLs are percent-decoded and case-folded, and any non-letter is a word separator, so the
    term `link farm` also matches `Link-Farm` and `link%20farm2`.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_terms: int = 2
    min_weight: float = 4

    def hits(self, url: Column) -> Column:
        """Return a struct of the distinct matched `terms`, `n_strict`, `n_soft` and `soft_weight`."""
        return map_texts(url, self._scan, _HITS_SCHEMA)

    def blocks(self, hits: Column) -> Column:
        meets_soft_thresholds = (hits["n_soft"] >= self.min_terms) & (
            hits["soft_weight"] >= self.min_weight
        )
        return (hits["n_strict"] > 0) | meets_soft_thresholds

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for term, weight in {**self.soft, **dict.fromkeys(self.strict)}.items():
            normalized_term = _normalize_url(term).strip()
            automaton.add_word(normalized_term, (normalized_term, weight))
        automaton.make_automaton()
        return automaton

    def _scan(self, urls: pa.Array) -> pa.Array:
        return pa.array([self._scan_one(url) for url in urls.to_pylist()], _ARROW_HITS)

    def _scan_one(self, url: str) -> tuple:
        text = _normalize_url(url)
        matches = {
            term: weight
            for end_index, (term, weight) in (
                self._automaton.iter(text) if self._automaton else ()
            )
            if text[end_index - len(term)] == text[end_index + 1] == " "
        }
        soft_weights = [weight for weight in matches.values() if weight is not None]
        return (
            len(matches) - len(soft_weights),
            len(soft_weights),
            sum(soft_weights),
            sorted(matches),
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the vocabulary hits for each row.

    The host follows the first `://`, ends at `/`, `?` or `#`, and is ASCII-lowercased. The path
    follows the host and ends at `?` or `#`. Both are empty if `url` is null or has no `://`. The
    longest matching rule applies, with block rules taking precedence on ties. If none matches,
    `rule` is null and the vocabulary determines the verdict. URLs are never truncated. Duplicate
    rows and rows with a null id are classified too, other columns are ignored, and empty input
    returns no rows.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_df = pages.select(
        "page_id",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        vocabulary.hits(url).alias("hits"),
    )
    vocabulary_verdict = when(vocabulary.blocks(col("hits")), "block").otherwise(
        "allow"
    )
    return parsed_df.withColumn(
        "fit", _longest_matching_rule(col("host"), col("path"), rules)
    ).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", vocabulary_verdict).alias("verdict"),
        "hits.*",
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    def match_rule(rule: UrlRule) -> Column:
        domain = rule.host.lower()
        is_match = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(
            rule.path
        )
        name = lit(domain + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))

    sorted_rules = sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
    )
    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, sorted_rules), no_match)


def _normalize_url(url: str) -> str:
    return _NOT_LETTERS.sub(" ", f" {unquote(url).casefold()} ")
