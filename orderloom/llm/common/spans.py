"""Find and replace text spans using built-in Spark functions, without a shuffle.

A span has a ``start`` and an exclusive ``end``, both zero-based code point offsets. All functions
run in near-linear time in the text length, regardless of the number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.columns import let

_UTF32_BOM = b"\x00\x00\xfe\xff"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log2(size) passes, doubling the offset each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda value, i: combine(value, F.zeroifnull(F.get(acc, i - offset)))
        )

    def scan(numbers: Column) -> Column:
        last_step = F.floor(F.log2(F.size(numbers) + 1)).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), numbers, scan_step)

    return let(values.cast("array<int>"), scan)


def regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping regex matches as structs of ``match`` and ``end``.

    The pattern must not match the empty string.
    """

    def add_end_offsets(matches: Column) -> Column:
        gaps = F.when(
            F.size(matches) > 0, F.slice(F.split(text, pattern), 1, F.size(matches))
        )
        offset_deltas = F.zip_with(
            gaps.otherwise(matches),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        return F.zip_with(
            matches,
            running(offset_deltas, lambda a, b: a + b),
            lambda match, end: F.struct(match.alias("match"), end.alias("end")),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_end_offsets)


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span with ``replacement``, merging overlapping and adjacent spans.

    The spans must be sorted by start offset.
    """
    length = F.length(F.make_valid_utf8(text))

    def find_gaps(running_max_ends: Column) -> Column:
        gaps = F.transform(
            spans,
            lambda span, i: F.struct(
                F.zeroifnull(F.get(running_max_ends, i - 1)).alias("start"),
                span["start"].alias("end"),
            ),
        )
        tail = F.struct(
            F.element_at(running_max_ends, -1).alias("start"), length.alias("end")
        )
        retained_gaps = F.filter(
            gaps, lambda gap, i: (i == 0) | (gap["end"] > gap["start"])
        )
        return F.array_append(retained_gaps, tail)

    def extract_gap_texts(encoded: Column) -> Column:
        def decode_gap(gap: Column) -> Column:
            gap_bytes = F.substring(
                encoded, gap["start"] * 4 + 1, (gap["end"] - gap["start"]) * 4
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), gap_bytes), "UTF-32")

        return F.transform(
            let(running(spans["end"], F.greatest), find_gaps), decode_gap
        )

    # UTF-32 allows constant-time indexing; in UTF-8 each span would rescan the preceding text.
    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32")
    replaced = F.array_join(let(utf32_text, extract_gap_texts), replacement)
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
