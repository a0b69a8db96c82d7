import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import queries
from tallymill.llm.corpus import load
from tallymill.llm.models.dom import parse_page
from tallymill.llm.models.main_text import (
    PRIOR,
    fit_main_text,
    label_by_markup,
    labels_from_text,
    extract_main_text,
)
from tests.helpers import row_multiset, collect_rows
from tests.llm.helpers import generate_text, with_conflicting_columns
from tests.llm.layouts import ABOUT_TEXT, LAYOUTS, COPYRIGHT_NOTICE, MENU, render_page

# Synthetic fragments for generating malformed HTML.
HTML_FRAGMENTS = "<p> </p> <div> </div> <a href=x> </a> <![x <!-- --> <script> </script> < & &#x <li> text"


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    return fit_main_text(label_by_markup(load(spark, larger_dir, "pages")))


@pytest.fixture
def extract(table, model):
    def extract(pages, model=model):
        pages_df = with_conflicting_columns(table("html string", zip(pages))).coalesce(
            1
        )
        return [
            text
            for (text,) in collect_rows(
                pages_df.select(extract_main_text("html", model))
            )
        ]

    return extract


def test_query_extracts_article_from_each_page(spark, larger_dir, stored):
    def get_article_text(markup):
        inner_html = re.search("(?s)<article>(.*)</article>", markup)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    assert row_multiset(queries.page_main_texts(spark, larger_dir)) == row_multiset(
        (row["page_id"], row["url"], text := get_article_text(row["html"]), len(text))
        for row in stored("pages")
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(extract, layout):
    lengths = [[60, 3, 80, 1, 40], [150], [25, 25, 30], [4, 90, 70, 2]]
    articles = [
        [f"{generate_text(n, num_words)}." for n, num_words in enumerate(word_counts)]
        for word_counts in lengths
    ]
    extracted = extract(
        [render_page(layout, "A quiet day", paragraphs) for paragraphs in articles]
    )
    assert extracted == [
        " ".join(["A quiet day", *paragraphs]) for paragraphs in articles
    ]


@pytest.mark.parametrize(
    "part",
    [
        "<div>{}</div><div>{}</div>",
        "{}<br><br>{}<br>",
        "<div><h2>{}</h2><p>{}</p></div>",
        "<p>{}</p><table><tr><td>{}</table>",
    ],
)
def test_extracts_article_from_varied_non_semantic_markup(extract, part):
    texts = [(generate_text(n, 3), generate_text(n, 30)) for n in range(3)]
    body = "".join(part.format(*pair) for pair in texts)
    markup = LAYOUTS["nameless divs"].format(title="Title", body=body)
    assert extract([markup]) == [" ".join(["Title", *map(" ".join, texts)])]


def test_handles_markup_inside_article(extract):
    markup = """<article><h1>T&eacute;st &amp;amp; more</h1><!-- <p>note</p> -->
        <p>un<b>break</b>able,\n\t <a href="/x">linked</a> and<br>broken&#33;<script>"</p>"</script>
        <ul><li>one<li>two</ul><table><tr><td>1<td>2</table><p hidden>secret<p>1 < 2
        <span class="ad">Buy</span><pre><span class="comment"># code</span></pre><style>p{}</style>
        <h2 id="comments">On comments</h2><p><a href="/y">A linked line</a></p><p>End<a href="cut"""
    assert extract([markup]) == [
        "Tést &amp; more unbreakable, linked and broken! one two 1 2 1 < 2 # code On comments "
        "A linked line End"
    ]


def test_handles_edge_case_pages(extract):
    paragraphs = [f"{generate_text(n, 12)}." for n in range(8000)]
    pages = {
        None: "",
        "": "",
        "<html><body><nav>Menu</nav><footer>Legal</footer>": "",
        "Plain text without any markup.": "Plain text without any markup.",
        "<div>" * 5000 + "<p>Deep<p>down.": "Deep down.",
        f"<article><p>&#{'9' * 5000};": "�",
        render_page("semantic", "Long", paragraphs): " ".join(["Long", *paragraphs]),
    }
    assert extract([*pages, *pages]) == [*pages.values()] * 2


def test_removes_boilerplate_from_deeply_nested_pages(extract):
    article_text = f"{generate_text(1, 60)}."
    body = f"""<nav>{MENU}</nav><article><h1>Title</h1><p>{article_text}</p><p hidden>secret</p>
        <aside><div><p>{ABOUT_TEXT}</p></div></aside></article><footer><p>{COPYRIGHT_NOTICE}</p></footer>"""
    pages = [
        tag * depth + body
        for tag in ("<font>", "<div>")
        for depth in (0, 254, 300, 5000)
    ]
    assert extract(pages) == [f"Title {article_text}"] * len(pages)


def test_parses_links_and_unmatched_end_tags_at_any_depth():
    markup = "<span>" * 20_000 + '<p><a href="/">link</a></i><p>text' * 5000
    blocks = [
        (node.text, node.linked) for node in parse_page(markup).nodes if node.text
    ]
    assert blocks == [("link", 1.0), ("text", 0.0)] * 5000


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS.split()) | st.text(max_size=3), max_size=30)
)
def test_arbitrary_input_parses_to_valid_tree(pieces):
    nodes = parse_page(" ".join(pieces)).nodes
    for position, node in enumerate(nodes[1:], start=1):
        assert 0 <= node.parent < position
        assert node.depth == nodes[node.parent].depth + 1
        assert 0 <= node.linked <= 1


def test_training_on_labelled_pages_corrects_prior(table, extract):
    # Simulate a site whose articles end with a list of links.
    def make_reading_list_page(seed):
        intro, *titles = (generate_text(10 * seed + n, 6) for n in range(5))
        links = "".join(f'<li><a href="/">{title}</a>' for title in titles)
        return f"<div><p>{intro}<ul>{links}</ul></div><div>©</div>", " ".join(
            [intro, *titles]
        )

    training_df = table(
        "html string, text string", map(make_reading_list_page, range(60))
    )
    fitted_model = fit_main_text(
        training_df.withColumn("block_labels", labels_from_text("html", "text"))
    )
    unseen_page, expected = make_reading_list_page(99)
    assert extract([unseen_page], PRIOR) != [expected]
    assert extract([unseen_page], fitted_model) == [expected]


def test_falls_back_to_prior_without_labelled_pages(table):
    fitted_model = fit_main_text(
        label_by_markup(table("html string", [(None,), ("<p>text",)]))
    )
    assert fitted_model.features.tolist() == PRIOR.features.tolist()
