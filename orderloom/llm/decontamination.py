"""Detect and remove benchmark passages in training documents.

Benchmark items are indexed in a suffix automaton. Each task streams its documents' words through
it while tracking the longest match. Documents are not shuffled, so even a passage shared by a
third of them causes no skew. The automaton is broadcast, so its word count is capped; a larger
benchmark is sharded across several automata, with one pass over the corpus per shard.
"""

import re
import string
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.llm.common.automaton import WindowAutomaton
from orderloom.llm.common.rows import unwrap_rows, wrap_rows
from orderloom.llm.common.spans import replace_spans
from orderloom.llm.common.text import sanitize_text
from orderloom.llm.common.workers import prevent_reevaluation, share
from orderloom.skew.joins import lookup_join
from orderloom.sources.scratch import materialize

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_AUTOMATON_WORDS = 200_000
# The ellipsis counts as a word, so the text around a removed span cannot form a new match.
OMISSION_MARKER = "[…]"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_WORD = re.compile(WORD_PATTERN)
_WORD_BYTES = bytes(
    ord(character) if _WORD.match(character) else ord(" ")
    for character in bytes(range(256)).decode("latin-1").translate(_LOWER_CASE)
)
_RANGES_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_MATCHES_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("item_ids", pa.list_(pa.string())),
        ("spans", _RANGES_TYPE),
        ("word_spans", _RANGES_TYPE),
    ]
)


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _find_matches(
    automaton: WindowAutomaton, text: bytes, prior_matches: list[dict]
) -> tuple:
    words = text.translate(_WORD_BYTES).split()
    ranges, item_ids = automaton.scan(words)
    for match in prior_matches:
        ranges += [(span["start"], span["end"]) for span in match["word_spans"]]
        item_ids.update(match["item_ids"])
    ranges, spans = _merge_ranges(ranges), []
    if ranges:
        word_offsets = [word.span() for word in _WORD.finditer(text.lower().decode())]
        spans = [
            (word_offsets[start][0], word_offsets[end - 1][1]) for start, end in ranges
        ]
    n_hit = sum(end - start for start, end in ranges)
    return len(words), n_hit, sorted(item_ids - {None}), spans, ranges


def _match_segments(segments: DataFrame, prior_matches: Column) -> Column:
    """Match item segments against the ``text`` column and merge with ``prior_matches``."""
    items = [
        (row.item_id, row.words.encode().split(), row.window)
        for row in segments.collect()
    ]
    automaton = share(segments.sparkSession, WindowAutomaton(items))

    @F.arrow_udf(from_arrow_type(_MATCHES_TYPE))
    def benchmark_matches(texts: pa.Array, prior_results: pa.Array) -> pa.Array:
        matches = [
            _find_matches(automaton.value, text.as_py(), prior or [])
            for text, prior in zip(texts, prior_results.to_pylist())
        ]
        return pa.array(matches, _MATCHES_TYPE)

    return prevent_reevaluation(benchmark_matches)(
        F.col("text").cast("binary"), prior_matches
    )


def _split_segments(
    items: DataFrame, min_words: int, min_coverage: float, stride: int
) -> DataFrame:
    """Split each item's normalised words into segments so that every window fits within one."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(lowered, F.lit(WORD_PATTERN), 0)
    size = F.size("words")
    window = F.least(F.lit(min_words), F.ceil(F.round(size * min_coverage, 9))).cast(
        "int"
    )
    segment = F.slice("words", F.col("first"), F.col("window") + stride - 1)
    return (
        items.select("item_id", words.alias("words"))
        .where(size > 0)
        .withColumn("window", F.greatest(window, F.lit(1)))
        .withColumn(
            "first",
            F.explode(F.expr(f"sequence(1, size(words) - window + 1, {stride})")),
        )
        .select("item_id", "window", F.array_join(segment, " "), F.size(segment))
        .toDF("item_id", "window", "words", "size")
        .distinct()
    )


def _shard_segments(
    segments: DataFrame, max_words: int, depth: int = 0
) -> Iterator[DataFrame]:
    """Recursively hash-partition until each shard has at most ``max_words`` or a single segment."""
    n_words, n_segments = segments.agg(
        F.zeroifnull(F.sum("size")), F.count("*")
    ).first()
    if n_words <= max_words or n_segments == 1:
        yield segments
        return
    n_shards = n_words * 9 // (max_words * 8) + 1
    shard_id = F.pmod(
        F.xxhash64(F.lit(depth), "item_id", "words", "window"), F.lit(n_shards)
    )
    for i in range(n_shards):
        yield from _shard_segments(segments.where(shard_id == i), max_words, depth + 1)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_words: int = MAX_AUTOMATON_WORDS,
    text: str = "text",
) -> DataFrame:
    """Annotate each document with its matches against a benchmark's ``(item_id, text)`` rows.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A shared
    word sequence matches if it has at least ``min_words`` words or covers ``min_coverage`` of
    its item. The new columns are ``n_words``, ``n_hit`` (matched word count), ``item_ids``
    (matched item ids, as sorted strings) and ``spans`` (merged matches, as code point offsets).

    Null or empty documents and items have no words and match nothing. Long texts are not
    truncated. Duplicate documents are preserved, and item ids are deduplicated. An item with a
    null id can match but is omitted from ``item_ids``. An empty benchmark produces no matches.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    segments = _split_segments(
        items, min_words, min_coverage, stride=automaton_words // 16 + 1
    )
    *prior_shards, last_shard = _shard_segments(materialize(segments), automaton_words)

    rows = wrap_rows(docs, text=sanitize_text(text))
    prior_matches = F.lit(None).cast(from_arrow_type(pa.list_(_MATCHES_TYPE)))
    if prior_shards:
        rows = rows.withColumn("digest", F.sha2("text", 256))
        shard_results = (
            rows.select("digest", _match_segments(shard, prior_matches).alias("found"))
            for shard in prior_shards
        )
        hits = [
            materialize(result.where("found.n_hit > 0").distinct())
            for result in shard_results
        ]
        # Each distinct text has at most one entry per shard.
        hits_by_digest = (
            reduce(DataFrame.union, hits).groupBy("digest").agg(F.collect_list("found"))
        )
        rows = lookup_join(
            rows, materialize(hits_by_digest.toDF("digest", "earlier")), "digest"
        )
        prior_matches = F.col("earlier")
    match_columns = {
        name: F.col("found")[name] for name in ("n_words", "n_hit", "item_ids", "spans")
    }
    return unwrap_rows(
        rows.withColumn("found", _match_segments(last_shard, prior_matches)),
        **match_columns,
    )


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_words: int = 10,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Replace the spans found by ``find_benchmark_passages`` with ``[…]``.

    A document is dropped if its fraction of matched words exceeds ``max_hit_share``. Unmatched
    documents, including those with null text, and all other columns are left unchanged.
    """
    annotated_docs = find_benchmark_passages(
        wrap_rows(docs, text=text),
        benchmark,
        min_words=min_words,
        min_coverage=min_coverage,
    )
    filtered_docs = annotated_docs.where(
        F.col("n_hit") <= max_hit_share * F.col("n_words")
    )
    return unwrap_rows(
        filtered_docs,
        **{text: replace_spans(F.col("text"), F.col("spans"), OMISSION_MARKER)},
    )
