"""Tests HTML parsing, exact message passing, and text extraction from held-out synthetic pages."""

from __future__ import annotations

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from countscape.llm import dom, main_text
from countscape.llm.corpus import read_table
from countscape.llm.tree_model import Evidence, Forest, TreeModel
from tests.comparison import assert_rows_equal
from tests.llm import corpora


def labelled_page(seed: int) -> tuple[str, str]:
    """Return a page of plain `div`s and its main text. User comments mimic article paragraphs."""
    rng = random.Random(seed)

    def make_texts(min_count: int, max_count: int) -> list[str]:
        sizes = [
            rng.choice([1, 5, 40, 90]) for _ in range(rng.randint(min_count, max_count))
        ]
        return [corpora.generate_text(rng.randrange(10**9), size) for size in sizes]

    title, *paragraphs = [corpora.generate_text(seed, 4), *make_texts(1, 6)]
    menu = "".join(f"<li><a href='/'>{word}</a>" for word in corpora.words(seed + 1, 5))
    article = "".join(f"<p>{text}</p>" for text in paragraphs)
    comments = "".join(f"<div><p>{text}</p></div>" for text in make_texts(0, 4))
    parts = [
        *make_texts(0, 1),
        f"<ul>{menu}</ul>",
        f"<h1>{title}</h1>{article}",
        comments,
        *make_texts(0, 1),
    ]
    return "".join(f"<div>{part}</div>" for part in parts), "\n\n".join(
        [title, *paragraphs]
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_page, range(300)), (None, "text"), ("<p>", None)]
    return main_text.fit_page_model(
        spark.createDataFrame(rows, ["html", "main_text"]), 200
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p> a\n <b>b</b>c &amp;&nbsp;&#233; <p>d", ["a bc & é", "d"]),
        ("<p><b>a<br>b<br> <br>c<br><p>d</b>e", ["a b", "c", "de"]),
        ("<title>t</title><script>'</p>'</script><style>s</style><!-- c -->a", ["a"]),
        (
            "<p>a<span hidden>x</span><button>x</button>b<div style='display: none'>x</div>",
            ["ab"],
        ),
        ("a<div>b</div>c</div></p><hr>d", ["a", "b", "c", "d"]),
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e<tr><td>f",
            list("abcdef"),
        ),
        ("<p>a &lt;b&gt; < c<![odd[ x ]]>", ["a <b> < c"]),
        ("<p>a<a href='x", ["a"]),
        ("<p>a<!-- cut <p>off", ["a"]),
        ("<p>a &amp", ["a &"]),
        ("<p>a <", ["a <"]),
        ("<p class='x>a<p class=\"y>b", ["a", "b"]),
        ("<!-->a<!--[if x]><!-->b<!-- x --!>c", ["abc"]),
    ],
)
def test_parses_pages_into_visible_text_blocks(page, blocks):
    assert [node.text for node in dom.parse(page) if node.text] == blocks


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "<a b=c ", '<a b=">" ', "<!-- >", "</", "<?"]
)
def test_long_unterminated_markup_is_skipped_without_hanging(opening):
    assert [
        node.text for node in dom.parse("<p>a" + opening * 100_000) if node.text
    ] == ["a"]


def test_hints_use_class_names_and_ignore_modifiers():
    nodes = dom.parse(
        '<div id="sideBar"></div><div class="post has-comments tag-ads"></div>'
    )
    assert [node.hints for node in nodes[1:]] == [
        dom.NodeHint.FURNITURE,
        dom.NodeHint.CONTENT,
    ]


@given(
    st.lists(
        st.sampled_from([*'<>/&#;"= a', "<p>", "</p>", "<li>", "<!--", "<![", "<svg>"])
    )
)
def test_arbitrary_markup_parses_to_a_valid_tree(fragments):
    nodes = dom.parse("".join(fragments))
    assert all(node.depth == nodes[node.parent].depth + 1 for node in nodes[1:])


def test_message_passing_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    parents = np.array([0, 0, 1, 1, 0, 4, 5, 7, 7])
    depths = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    evidence = Evidence(
        Forest(parents, depths), rng.normal(size=(9, 3)), np.arange(9) % 2
    )
    model = TreeModel(rng.normal(size=3), np.array([1.5, -0.7]))

    labelings = np.array(list(product([0, 1], repeat=9)))
    matches_parent = labelings == labelings[:, parents]
    couplings = model.couplings[evidence.edge_kinds] * (depths > 0)
    potentials = np.exp(
        labelings @ evidence.features @ model.weights + matches_parent @ couplings
    )
    beliefs = model.infer(evidence)
    assert beliefs.log_partition == pytest.approx(np.log(potentials.sum()))
    assert beliefs.on == pytest.approx(potentials @ labelings / potentials.sum())
    assert beliefs.agreeing == pytest.approx(
        potentials @ matches_parent / potentials.sum()
    )


def test_drops_comments_and_keeps_short_paragraphs_on_held_out_pages(spark, model):
    pages = {seed: labelled_page(seed) for seed in range(1000, 1200)}
    rows = [(seed, None, page) for seed, (page, _) in pages.items()]
    extracted = main_text.extract_main_text(
        corpora.frame(spark, rows, "pages"), model
    ).collect()
    assert sum(row.text == pages[row.page_id][1] for row in extracted) >= 0.97 * len(
        pages
    )
    assert model.couplings[dom.NodeKind.PARAGRAPH] > 0


def test_model_trained_on_markup_labels_generalizes_to_unseen_pages(spark, medium_data):
    pages = read_table(spark, medium_data, "pages")
    model = main_text.fit_page_model(
        main_text.label_by_markup(pages.filter("page_id % 2 = 0"))
    )
    expected = []
    for page_id, url, page in corpora.read(medium_data, "pages"):
        parts = re.split("<[^>]*>", re.search("<article>(.*)</article>", page, re.S)[1])
        blocks = filter(None, (" ".join(html.unescape(part).split()) for part in parts))
        expected.append((page_id, url, "\n\n".join(blocks)))
    assert_rows_equal(main_text.extract_main_text(pages, model), expected)


def test_extraction_handles_edge_case_pages(spark, model):
    page, text = labelled_page(5)
    long_text = corpora.generate_text(1, 200_000)
    cases = {
        None: "",
        "": "",
        "<div>" * 20_000: "",
        f"<a href='/'>&#{'9' * 5000};</a>": "",
        page: text,
        page.replace("</h1>", f"</h1><p>{long_text}</p>"): text.replace(
            "\n\n", f"\n\n{long_text}\n\n", 1
        ),
    }
    pages = corpora.frame(
        spark, [(None, None, page_html) for page_html in [*cases, page]], "pages"
    )
    expected = [(None, None, page_text) for page_text in [*cases.values(), text]]
    assert_rows_equal(main_text.extract_main_text(pages, model), expected)
    assert main_text.extract_main_text(pages.limit(0), model).collect() == []


def test_model_fitted_on_empty_input_extracts_no_text(spark):
    untrained = main_text.fit_page_model(
        spark.createDataFrame([], "html string, main_text string")
    )
    pages = corpora.frame(spark, [(1, "u", labelled_page(1)[0])], "pages")
    assert_rows_equal(main_text.extract_main_text(pages, untrained), [(1, "u", "")])
