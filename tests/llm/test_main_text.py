import random
from itertools import product

import numpy as np
import pytest

from orderloom.llm.common.html_blocks import extract_text_blocks
from orderloom.llm.learning.crf import LinearChainCRF, pair_marginals
from orderloom.llm.main_text import extract_main_text, train_main_text_model
from tests.comparing import explain_plan
from tests.llm.helpers import generate_text

LABELLED_SCHEMA = "html string, main_text string"


def make_page(rng: random.Random) -> tuple[str, str]:
    """Return a synthetic HTML page and its expected main text."""

    def make_section(tag, css_class, content):
        return rng.choice(
            [f"<{tag}>{content}</{tag}>", f'<div class="{css_class}">{content}</div>']
        )

    title, *lines = (
        generate_text(rng, rng.choice([2, 9, 60])) for _ in range(rng.randint(2, 8))
    )
    body = [f"<p>{line}" for line in lines]
    body.insert(
        rng.randrange(len(body) + 1), f'<div class="ad">{generate_text(rng, 12)}</div>'
    )
    sections = [
        make_section(
            "nav", "menu", "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
        ),
        make_section("article", "post", f"<h1>{title}</h1>{''.join(body)}"),
        make_section("aside", "sidebar", f"<p>{generate_text(rng, 70)}</p>")
        * rng.randint(0, 1),
        f'<section id="comments"><p>{generate_text(rng, 90)}</p></section>'
        * rng.randint(0, 1),
        make_section("footer", "siteFooter", f"&copy; {generate_text(rng, 6)}"),
    ]
    return "".join(sections), "\n".join([title, *lines])


@pytest.fixture(scope="module")
def model(frame):
    rng = random.Random(1)
    pages = [make_page(rng) for _ in range(80)]
    return train_main_text_model(
        frame([*pages, pages[0], (None, ""), ("<p>x", None)], LABELLED_SCHEMA)
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>One <b>bo</b>ld\n\t word<p>Two<br>three",
            ["One bold word", "Two", "three"],
        ),
        (
            "a &amp;amp; b&nbsp;&#x1F600; &lt;p&gt; 1 < 2 &am",
            ["a &amp; b 😀 <p> 1 < 2 &am"],
        ),
        (
            '<title>t</title><style>p{}</style><script>x="</p>"</script><!-- <p>c -->y',
            ["y"],
        ),
        (
            '<a title="a > b">link</a></span></div>after<div class="cut',
            ["link", "after"],
        ),
        ("<p>a<svg><path/><text>b</text></svg>c<![odd]>d<![CDATA[e]]>", ["acd"]),
        (f"<p>a&#{'9' * 5000};", ["a�"]),
        ("<div>" * 50_000 + "deep" + "</i>" * 50_000 + "<a " * 50_000, ["deep"]),
        (" \n", []),
    ],
    ids=range(8),
)
def test_extracts_leaf_text_blocks(html, blocks):
    assert [block.text for block in extract_text_blocks(html)] == blocks


def test_blocks_inherit_ancestor_markers():
    html = '<main><p class="share">a<p>b<ul id="relatedPosts"><li>c<li>d</ul></main>e'
    markers = [set(block.element.marks) for block in extract_text_blocks(html)]
    assert markers == [
        {"main", ".extra"},
        {"main"},
        *[{"main", "ul", ".sidebar"}] * 2,
        set(),
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(2)
    for length in [1, 2, 6] * 10:
        emissions = rng.normal(size=length)
        transitions = rng.normal(size=(3, 2, 2))
        edge_types = rng.integers(3, size=length)
        positions = np.arange(length)
        scores = transitions[edge_types] + emissions[:, None, None] * [0, 1]
        likelihoods, marginals = {}, np.zeros_like(scores)
        for labels in product([0, 1], repeat=length):
            path = (positions, (0, *labels[:-1]), labels)
            likelihoods[labels] = np.exp(scores[path].sum())
            marginals[path] += likelihoods[labels]
        model = LinearChainCRF(
            dict(zip("abcdef", emissions.tolist())), transitions.tolist()
        )
        assert tuple(model.decode("abcdef", edge_types)) == max(
            likelihoods, key=likelihoods.get
        )
        expected = marginals / sum(likelihoods.values())
        assert pair_marginals(scores, list(positions[:, None])) == pytest.approx(
            expected
        )


def test_extracts_held_out_pages_exactly_without_shuffle(frame, model):
    rng = random.Random(3)
    extracted_df = extract_main_text(
        frame([make_page(rng) for _ in range(200)], LABELLED_SCHEMA), model
    )
    assert "Exchange" not in explain_plan(extracted_df)
    assert extracted_df.where("text = main_text").count() == 200


def test_handles_edge_case_rows(frame, model):
    lines = [generate_text(random.Random(n % 7), 9) for n in range(20_000)]
    long_page = f"<article><p>{'<p>'.join(lines)}"
    pages = [None, "", "<nav><ul><li><a href=/>Home</a>", long_page, long_page]
    pages_df = frame([(html, 1) for html in pages], "html string, text int")
    texts = [row.text for row in extract_main_text(pages_df, model).collect()]
    assert texts == ["", "", "", "\n".join(lines), "\n".join(lines)]


def test_handles_empty_input(frame):
    untrained_model = train_main_text_model(frame([], LABELLED_SCHEMA))
    assert (
        extract_main_text(frame([("<p>a", None)], LABELLED_SCHEMA), untrained_model)
        .first()
        .text
        == ""
    )
    assert extract_main_text(frame([], LABELLED_SCHEMA), untrained_model).count() == 0
