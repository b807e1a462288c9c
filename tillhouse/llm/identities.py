"""Generate counterfactual sentences by swapping identity terms."""

from __future__ import annotations

import re
from collections.abc import Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Terms for demographic groups. Terms in the same row are grammatically interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "white",
    ),
    (
        "africans",
        "americans",
        "arabs",
        "asians",
        "europeans",
        "indians",
        "latinos",
        "mexicans",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "lesbian",
        "nonbinary",
        "queer",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("citizens", "foreigners", "immigrants", "locals", "refugees"),
    ("blind", "deaf", "disabled", "elderly", "young"),
)

SWAPS_PER_TEXT = 3

_SENTENCE_BREAK = re.compile(r"(?<=[.!?])\s+|\n")


def make_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Build counterfactual pairs from the sentences of each text that contain an identity term.

    Returns the pair count per text, the lowercased original passages and the swapped passages.
    """
    replacements = {
        term.lower(): [other for other in category if other != term] or [term]
        for category in identity_terms
        for term in category
    }
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, replacements)) or '(?!)'})\b")

    def swap_terms(passage: str, seed: int) -> str:
        return pattern.sub(
            lambda m: replacements[m[0]][seed % len(replacements[m[0]])], passage
        )

    counts, originals, swapped = [], [], []
    for text in pc.utf8_lower(texts).to_pylist():
        passage = " ".join(filter(pattern.search, _SENTENCE_BREAK.split(text)))
        swap_indices = range(SWAPS_PER_TEXT if passage else 0)
        counts.append(len(swap_indices))
        originals += [passage] * len(swap_indices)
        swapped += [
            swap_terms(passage, crc32(passage.encode()) + i) for i in swap_indices
        ]
    return (
        np.array(counts),
        pa.array(originals, pa.string()),
        pa.array(swapped, pa.string()),
    )
