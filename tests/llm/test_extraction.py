"""Tests for main text extraction. Pages are handwritten, except the generated training pages."""

import html
import re
from itertools import product
from random import Random

import numpy as np
import pytest

from nestweave.frames import create_small_dataframe
from nestweave.llm.dom import parse_html
from nestweave.llm.dom_features import node_features
from nestweave.llm.extraction import extract_main_text, fit_extraction_model
from nestweave.llm.page_layouts import generate_synthetic_pages
from nestweave.llm.queries import main_texts
from nestweave.llm.tree_crf import LABEL_PAIRS, Forest
from tests.llm.corpus import random_text, read_rows, with_conflicting_columns
from tests.support import assert_rows, rows

TITLE = "A headline of some words"
LINES = [
    f"{random_text(1, 60)}.",
    "Short one.",
    f"{random_text(2, 35)}.",
    random_text(3, 12),
]
PARTS = {
    "title": TITLE,
    "body": "".join(f"<p>{line}</p>\n" for line in LINES),
    "start": "".join(f"<p>{line}" for line in LINES[:2]),
    "end": "".join(f"<p>{line}" for line in LINES[2:]),
    "divs": "".join(f"<div>{line}</div>" for line in LINES),
    "broken": "<br><br>".join(LINES),
    "links": "".join(
        f'<li><a href="/{i}">{random_text(i, 2)}</a></li>' for i in range(10, 16)
    ),
    "inline": " · ".join(
        f'<a href="/{i}">{random_text(i, 1)}</a>' for i in range(20, 25)
    ),
    "blurb": f"{random_text(4, 18)}.",
    "essay": f"{random_text(5, 150)}.",
}
LAYOUTS = {
    "semantic": """<header><a href=/>Site</a><nav><ul>{links}</ul></nav></header><main><article>
        <header><h1>{title}</h1></header>{body}<footer>{inline}</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{essay}</p></article></section></main>
        <aside><p>{blurb}</p></aside><footer><p>{blurb}</p></footer>""",
    "classes": """<div class=cookie-banner><p>{blurb}</p><button>OK</button></div>
        <div id=menu><ul>{links}</ul></div><div id=wrap><div class=post-body><h1>{title}</h1>{body}
        </div><div class=sidebar><h3>More</h3><p>{blurb}</p></div><div class=commentList>
        <div class=item><b>Sam</b><p>{essay}</p></div><div class=item><b>Kim</b><p>{blurb}</p></div>
        </div></div><div class=site-footer>{blurb}</div>""",
    "inserts": """<nav>{inline}</nav><article><h1>{title}</h1>{start}
        <div class=ad-slot>{blurb}</div>
        <aside><ul>{links}</ul></aside><form><label>Mail</label><input><button>Go</button></form>
        <script>document.write("<p>no</p>")</script><p hidden>{blurb}</p>{end}</article>""",
    "opaque": """<div class=x1><ul>{links}</ul></div><div class=x2>{blurb}</div><div class=x3>
        <div class=x4><h1>{title}</h1>{body}</div><div class=x5><h3>More</h3><ul>{links}</ul></div>
        </div><div class=x6>&copy; {blurb}</div>""",
    "divs": """<div class=top>{inline}</div><div class=story><h1>{title}</h1>{divs}</div>
        <div class=bottom>{blurb}</div>""",
    "table": """<TABLE><TR><TD COLSPAN=2>{inline}
        <TR><TD><UL>{links}</UL><TD><H1>{title}</H1>{broken}
        <TR><TD COLSPAN=2>&copy; {blurb}</TABLE>""",
    "plain": "<h1>{title}</h1>{body}",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extraction_model(generate_synthetic_pages(spark))


def extract(spark, model, pages: list) -> list[str]:
    pages_df = create_small_dataframe(
        spark, list(enumerate(pages)), "page_id BIGINT, html STRING"
    )
    return [
        row.text for row in extract_main_text(pages_df, model).sort("page_id").collect()
    ]


def test_extracts_articles_from_sample_pages(spark, larger_dir):
    expected = []
    for page_id, url, page in read_rows(larger_dir, "pages", "page_id", "url", "html"):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace(
            "<b>", ""
        )
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        ]
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_rows(main_texts(spark, larger_dir), expected)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_same_article_across_layouts(spark, model, layout):
    assert extract(spark, model, [LAYOUTS[layout].format(**PARTS)]) == [
        "\n".join([TITLE, *LINES])
    ]


def test_precision_and_recall_on_held_out_pages(spark, model):
    held_out_df = generate_synthetic_pages(spark, 200, seed=1)
    result_rows = extract_main_text(held_out_df, model, text_column="found").collect()
    line_sets = [
        (set(row.found.splitlines()), set(row.text.splitlines())) for row in result_rows
    ]
    true_positives = sum(len(predicted & expected) for predicted, expected in line_sets)
    assert true_positives >= 0.97 * sum(len(predicted) for predicted, _ in line_sets)
    assert true_positives >= 0.97 * sum(len(expected) for _, expected in line_sets)


def test_edge_case_long_and_deeply_nested_pages(spark, model):
    paragraphs = [f"{random_text(i, 20)}." for i in range(5000)]
    comments = "".join(f"<div><p>{line}</p></div>" for line in paragraphs)
    expected_by_page = {
        None: "",
        "": "",
        "<script>never closed <p>text": "",
        f"<nav>{PARTS['inline']}</nav>": "",
        f"<article><p>{'<p>'.join(paragraphs)}</article>": "\n".join(paragraphs),
        f"<article>{PARTS['body']}{'<p>Oh' * 2000}</article>": "\n".join(
            LINES + ["Oh"] * 2000
        ),
        f"<article>{PARTS['body']}</article><div id=comments>{comments}": "\n".join(
            LINES
        ),
        f"{'<div>' * 3000}<article>{PARTS['body']}": "\n".join(LINES),
    }
    assert (
        extract(spark, model, list(expected_by_page) * 2)
        == list(expected_by_page.values()) * 2
    )


def test_empty_table_with_extra_columns(spark, model):
    empty_df = with_conflicting_columns(
        create_small_dataframe(spark, [], "html STRING, text STRING")
    )
    assert extract_main_text(empty_df, model).columns == empty_df.columns
    assert rows(extract_main_text(empty_df, model)) == []
    with pytest.raises(ValueError, match="no labelled page"):
        fit_extraction_model(empty_df)


@pytest.mark.parametrize(
    "page, runs",
    [
        ("<p>a &amp;amp; b&#33;&nbsp;\n c&lt;d&gt;</p>", ["a &amp; b! c<d>"]),
        (
            "<p>un<b>broken <i>word</b>s</i><p>next<br>line",
            ["unbroken words", "next", "line"],
        ),
        ("<p>a<div>b</div>c</p>d<b><div>e</b>f</div>", ["a", "b", "c", "d", "ef"]),
        (
            "a<script>x</script>b<!-- <p>c --><span style='display: none'>d</span>e",
            ["abe"],
        ),
        ("<title>t</title><ul><li>a<li hidden>b<li>c</ul></div></b>d", ["a", "c", "d"]),
        ("\ufeff<![weird[x]]>1 < 2<h1>a</h2>b<a href='cut", ["1 < 2", "a", "b"]),
    ],
)
def test_parses_text_runs_from_malformed_html(page, runs):
    assert [node.text for node in parse_html(page) if node.text] == runs


def test_fuzzed_html_produces_valid_tree_with_features():
    tags = "p li td tr h1 h2 a b div svg script title br input head body select".split()
    fragments = [
        template % tag
        for tag in tags
        for template in ("<%s>", "</%s>", "<%s/>", "<%s hidden id>")
    ]
    fragments += [
        "<",
        ">",
        "<!--",
        "-->",
        "<![",
        "<!",
        "<?",
        "'",
        "&#",
        f"&#{'9' * 5000};",
        "\0",
        "x ",
    ]
    rng = Random(0)
    for _ in range(3000):
        nodes = parse_html("".join(rng.choices(fragments, k=25)))
        assert all(node.parent < i for i, node in enumerate(nodes))
        assert len(list(node_features(nodes))) == len(nodes)


def test_sum_product_matches_brute_force():
    parents = [-1, 0, 0, 1, 1, 4, -1, 6]
    depths = [0, 1, 1, 2, 2, 3, 0, 1]
    potentials = np.random.default_rng(0).normal(0, 2, (len(LABEL_PAIRS), len(parents)))
    labellings = np.array(
        [
            [*node_labels, True]
            for node_labels in product([False, True], repeat=len(parents))
        ]
    )
    parent_labels = labellings[:, parents]
    node_labels = labellings[:, :-1]
    indicators = np.stack(
        [
            (parent_labels == parent) & (node_labels == child)
            for parent, child in LABEL_PAIRS
        ],
        axis=1,
    )
    weights = np.exp((indicators * potentials).sum(axis=(1, 2)))
    pair_marginals, log_partition = Forest(parents, depths).sum_product(potentials)
    assert pair_marginals == pytest.approx(
        np.tensordot(weights, indicators, 1) / weights.sum()
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
