"""Tests for HTML parsing and for main text extraction on held-out synthetic pages."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carbon_strata.llm.dom import MAX_DEPTH, parse
from carbon_strata.llm.main_text import PageForest, extract_main_text, fit_extractor
from carbon_strata.session import create_local_df
from tests.compare import assert_rows
from tests.llm.corpora import create_corpus_df, generate_text

HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <td> <h1> <a> </a> <b </ <!-- --> <script> <svg> <nav> = ' x &#x < >".split()


def page(seed: int) -> tuple[str, list[str]]:
    rng = random.Random(seed)
    blocks = [
        generate_text(seed + n, rng.choice([2, 30, 60]) if n else 5)
        for n in range(rng.randint(2, 6))
    ]
    sections = [
        f"<nav><ul><li><a>{generate_text(-seed - 1, 2)}</a><li><a>Home</a></ul></nav>",
        f"<div class='cookie-bar'><p>{generate_text(-seed - 2, 20)}</div>",
        f"<div id=comments><div><p>{generate_text(-seed - 3, 90)}</p></div></div>",
        f"<footer>{generate_text(-seed - 4, 12)}</footer>",
        f"<div><a>{generate_text(-seed - 5, 3)}</a> <a>More</a></div>",
    ]
    rng.shuffle(sections)
    body = f"<div class=ad>{generate_text(-seed - 6, 9)}</div>".join(
        f"<p>{block}" for block in blocks[1:]
    )
    template = rng.choice(["<article>{}</article>", "<div class=postBody>{}</div>"])
    sections.insert(rng.randint(0, 5), template.format(f"<h1>{blocks[0]}</h1>{body}"))
    return "".join(sections), blocks


def create_pages_df(spark, rows):
    return create_corpus_df(spark, rows).withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url", "key": "text"}
    )


@pytest.fixture(scope="module")
def extractor(spark):
    rows = [
        {"html": html, "main_text": "\n".join(blocks)}
        for html, blocks in map(page, range(0, 1500, 10))
    ]
    return fit_extractor(
        create_local_df(spark, [*rows, {}], "html string, main_text string")
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<P>a<b>b</b>\n c<br>d<p>&lt;i&gt; &amp;amp; &#233;&nbsp;x",
            ["ab c d", "<i> &amp; é x"],
        ),
        (
            '<title>t</title><script>"</p>"</script><STYLE>p{}</STYLE ><!-- <p>x --><![if]>y',
            ["y"],
        ),
        (
            '<a title="a>b">1 < 2</a><div hidden><p>x</div><span style="display: none">y</span>',
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b</ul></div>c<button>OK</button><svg><path/><text>t</text></svg><p class=",
            ["a", "b", "c"],
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c</table><!-- never closed <p>d",
            ["a", "b", "c"],
        ),
    ],
)
def test_parse_extracts_visible_text_blocks(html, blocks):
    assert [node.text for node in parse(html) if node.text] == blocks


@pytest.mark.parametrize("digits", [9, 5000])
def test_parse_decodes_character_references_of_any_length(digits):
    nodes = parse(f"<p>&#{'0' * digits}65;b &#{'9' * digits}; &#{'0' * digits}c")
    assert nodes[-1].text == "Ab \ufffd \ufffdc"


def test_parse_preserves_text_nested_beyond_max_depth():
    nodes = parse("<div>x" * 5000)
    assert (
        sum(bool(node.text) for node in nodes) == 5000
        and max(node.depth for node in nodes) == MAX_DEPTH + 1
    )


@settings(max_examples=300, deadline=None, database=None)
@given(html=st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=20).map("".join))
def test_marginals_sum_to_one_for_malformed_html(extractor, html):
    assert extractor.marginals(PageForest([html]).graph).sum(axis=1) == pytest.approx(1)


def test_extracts_article_without_boilerplate_from_held_out_pages(spark, extractor):
    pages = [page(seed) for seed in range(5000, 6000, 10)]
    result_df = extract_main_text(
        create_pages_df(
            spark, [(page_id, html) for page_id, (html, _) in enumerate(pages)]
        ),
        extractor,
    )
    assert (
        sum(row.text == " ".join(pages[row.page_id][1]) for row in result_df.collect())
        >= 98
    )


def test_null_empty_duplicate_and_long_pages_each_produce_one_row(spark, extractor):
    blocks = [generate_text(seed) for seed in range(3000)]
    long_html = "<article><p>" + "<p>".join(blocks)
    text = " ".join(blocks)
    rows = [
        (1, None, "u"),
        (None, "", None),
        (2, "<script>x", "u"),
        (3, long_html, "v"),
        (3, long_html, "v"),
    ]
    expected = [
        (1, "u", "", 0),
        (None, None, "", 0),
        (2, "u", "", 0),
        *[(3, "v", text, len(text))] * 2,
    ]
    assert_rows(extract_main_text(create_pages_df(spark, rows), extractor), expected)


def test_empty_input_returns_no_rows_and_untrained_model_extracts_no_text(spark):
    untrained_model = fit_extractor(
        create_local_df(spark, [], "html string, main_text string")
    )
    assert extract_main_text(create_pages_df(spark, []), untrained_model).isEmpty()
    assert (
        extract_main_text(create_pages_df(spark, [(1, "<p>a")]), untrained_model)
        .first()
        .text
        == ""
    )
