"""Extract the main text of web pages with a conditional random field over their leaf blocks.

Block features cover ancestor tags and names, the block's text, and its position relative to the
page's densest prose. A page's labels are decoded jointly, so a short line inside an article is
kept while a long one in the comments is dropped.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from orderloom.llm.common.html_blocks import (
    STRUCTURAL_TAGS,
    Block,
    Element,
    extract_text_blocks,
)
from orderloom.llm.common.sampling import sample_rows, limit_to_budget
from orderloom.llm.common.text import iter_strings, sanitize_text
from orderloom.llm.common.workers import prevent_reevaluation, share, ship_library
from orderloom.llm.learning.crf import LinearChainCRF

CONTENT_MARKERS = frozenset({"article", "main", ".content"})
# Text weight is multiplied by this if marked as content, and divided by it if marked otherwise.
MARKUP_TRUST = 1000
# Maximum number of wrapper elements to search for a container shared with neighbouring blocks.
WRAPPER_DEPTH = 4
_PAGE_START, _SAME_CONTAINER, _SAME_PART, _OTHER_PART = _EDGES = range(4)
_CHAIN = pa.list_(
    pa.struct(
        [
            ("features", pa.list_(pa.string())),
            ("edge", pa.int32()),
            ("label", pa.bool_()),
        ]
    )
)


def _find_containers(blocks: list[Block]) -> list[Element]:
    """Find each block's closest element that contains other blocks or is a page section."""

    def iter_ancestors(element: Element) -> Iterator[Element]:
        for _ in range(WRAPPER_DEPTH):
            yield element
            if not element.parent or element.nearest is not element.parent.nearest:
                return
            element = element.parent

    paths = [list(iter_ancestors(block.element.block)) for block in blocks]
    block_counts = Counter(element for path in paths for element in path)
    return [
        next((node for node in path if block_counts[node] > 1), path[-1])
        for path in paths
    ]


def _find_densest_range(
    blocks: list[Block], containers: list[Element]
) -> tuple[Element, int, int]:
    """Return the container with the most prose and its first and last block indices.

    Link text is excluded and boilerplate is down-weighted.
    """
    scores = Counter()
    for block, container in zip(blocks, containers):
        marks = block.element.marks
        nearest = block.element.nearest
        weight = MARKUP_TRUST if nearest else 1
        if nearest - CONTENT_MARKERS or ".comment" in marks:
            weight = 1 / MARKUP_TRUST
        scores[container] += weight * max(len(block.text) - block.link_chars, 0)
    ((main_container, _),) = scores.most_common(1)
    indices = [
        i for i, container in enumerate(containers) if container is main_container
    ]
    return main_container, indices[0], indices[-1]


@lru_cache(maxsize=4096)
def _ancestor_features(
    tag: str, marks: frozenset, nearest: frozenset, on_page: frozenset
) -> list[str]:
    boilerplate_marks = marks - CONTENT_MARKERS - STRUCTURAL_TAGS
    level = "title" if tag == "h1" else "text"
    return [
        f"tag={tag}",
        f"furniture={bool(boilerplate_marks)},nearest={bool(nearest - CONTENT_MARKERS)}",
        f"{level},in_content={bool(marks & CONTENT_MARKERS)}",
        *(f"in={mark}" for mark in sorted(marks)),
        *(f"{level},nearest={mark}" for mark in sorted(nearest)),
        *(f"outside={mark}" for mark in sorted(on_page - marks)),
    ]


def _extract_block_features(
    blocks: list[Block], containers: list[Element]
) -> Iterator[list[str]]:
    if not blocks:
        return
    on_page = CONTENT_MARKERS & frozenset().union(
        *{block.element.marks for block in blocks}
    )
    main_container, first, last = _find_densest_range(blocks, containers)
    for i, (block, container) in enumerate(zip(blocks, containers)):
        text = block.text
        element = block.element
        tag = block.element.block.tag
        position = "core" if container is main_container else "among"
        if not first <= i <= last:
            position = (
                f"before{min(first - i, 3)}"
                if i < first
                else f"after{min(i - last, 3)}"
            )
        link_density_bin = min(math.ceil(4 * block.link_chars / len(text)), 4)
        yield [
            *_ancestor_features(tag, element.marks, element.nearest, on_page),
            f"place={position}",
            f"place={position},tag={tag}",
            f"links={link_density_bin}",
            f"links={link_density_bin},tag={tag}",
            f"links={link_density_bin},marked={bool(element.nearest)}",
            f"length={min(len(text).bit_length(), 10)}",
            "sentence" if text[-1] in ".!?。" else "fragment",
            "copyright" if "©" in text else "no_copyright",
        ]


def _classify_edges(blocks: list[Block], containers: list[Element]) -> Iterator[int]:
    yield _PAGE_START
    for (prev_block, block), (prev_container, container) in zip(
        pairwise(blocks), pairwise(containers)
    ):
        if prev_block.element.nearest != block.element.nearest:
            yield _OTHER_PART
        else:
            yield _SAME_CONTAINER if prev_container is container else _SAME_PART


def _featurize_page(html: str) -> tuple[list[str], Iterator[list[str]], Iterator[int]]:
    """Parse a page and return the texts, features and edge types of its blocks."""
    blocks = extract_text_blocks(html)
    layout = blocks, _find_containers(blocks)
    return (
        [block.text for block in blocks],
        _extract_block_features(*layout),
        _classify_edges(*layout),
    )


def _build_labelled_chain(html: str, main_text: str) -> list[tuple]:
    texts, features, edges = _featurize_page(html)
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    return list(zip(features, edges, (text in lines for text in texts)))


def _predict_main_text(html: str, model: LinearChainCRF) -> str:
    texts, features, edges = _featurize_page(html)
    return "\n".join(compress(texts, model.decode(features, edges)))


def train_main_text_model(
    labelled_pages: DataFrame,
    *,
    max_pages: int = 2_000,
    max_blocks: int = 200_000,
    html: str = "html",
    main_text: str = "main_text",
) -> LinearChainCRF:
    """Train a CRF on a sample limited to ``max_pages`` pages and ``max_blocks`` total blocks.

    A block is labelled as main text if it equals a line of the page's ``main_text``. Parsing and
    feature extraction run on the executors, so raw pages are never collected to the driver. Pages
    with a null label are dropped and duplicates count once. With no training pages, the model
    extracts no text.
    """
    ship_library(labelled_pages.sparkSession)

    @F.arrow_udf(from_arrow_type(_CHAIN))
    def build_chains(pages: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            list(map(_build_labelled_chain, iter_strings(pages), iter_strings(texts))),
            _CHAIN,
        )

    training_pages = labelled_pages.where(F.isnotnull(main_text))
    training_pages = training_pages.select(
        sanitize_text(html).alias("html"), sanitize_text(main_text).alias("text")
    )
    sample = sample_rows(training_pages, max_pages).repartition("html")
    chains = sample.select(
        prevent_reevaluation(build_chains)("html", "text").alias("chain")
    )
    collected = limit_to_budget(chains, F.size("chain"), max_blocks).toArrow()
    return LinearChainCRF.fit(collected["chain"].combine_chunks(), len(_EDGES))


def extract_main_text(
    pages: DataFrame, model: LinearChainCRF, *, html: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's main blocks in order, one per line, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed. Null or empty
    pages, and pages without main text, produce an empty string. Malformed HTML is parsed on a
    best-effort basis, long pages are not truncated, and duplicate rows are preserved.
    """
    shared_model = share(pages.sparkSession, model)

    @F.arrow_udf("string")
    def predict_batch(html_batch: pa.Array) -> pa.Array:
        texts = (
            _predict_main_text(page, shared_model.value)
            for page in iter_strings(html_batch)
        )
        return pa.array(texts, pa.string(), size=len(html_batch))

    return pages.withColumn(
        "text", prevent_reevaluation(predict_batch)(sanitize_text(html))
    )
