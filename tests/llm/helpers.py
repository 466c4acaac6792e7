"""Synthetic text generators and reference implementations for testing the operators."""

import os
import random
from collections.abc import Hashable, Iterable
from pathlib import Path

SYLLABLES = "ba de ki lo mu na pe ri so tu va we".split()


def words(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(
    rng: random.Random, count: int, syllables: list[str] = SYLLABLES
) -> str:
    """Generate ``count`` synthetic words, grouped into sentences."""
    tokens = words(rng, count, syllables)
    return " ".join(
        " ".join(tokens[i : i + 9]).capitalize() + "." for i in range(0, count, 9)
    )


def reference_components(ids: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
