import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartwise.llm import queries
from cartwise.llm.html_extraction import extract_main_text
from cartwise.llm.html_tree import match_trees, parse
from tests.comparison import assert_rows
from tests.llm.corpus import values_by_id, random_text, read_records, table

PAGES_SCHEMA = "page_id long, url string, html string"


def to_html_paragraphs(texts: list[str]) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c<br>d<p>\n e &amp;amp; &#x1F600;&lt;i&gt;",
            ["a bc d", "e &amp; 😀<i>"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- c --><style>p{}</style>seen',
            ["seen"],
        ),
        ("<ul><li>a<li>b<ul><li>c</ul>d</ul></div>e", ["a", "b", "c", "d", "e"]),
        (
            "<p hidden>a</p><div class=cookieBar>b</div><form>c</form><p>d<button>e</button>",
            ["d"],
        ),
        ("<form><div class=sidebar-left><h1>a</h1><p>b</div></form>", ["a", "b"]),
        (
            "<header>site</header><article><header><h1>a</h1></header>b</article>",
            ["a", "b"],
        ),
        ("<div>" * 5_000 + "deep<![x]>", ["deep"]),
        ("<div class='text has-comments'>a<br> <br>b</div>", ["a", "b"]),
        (
            "<pre>x <span class=comment># y</span></pre><span class=ad>z</span>",
            ["x # y"],
        ),
        ("<div>a<button><div>b</div>c</div><svg><svg></svg>d</svg><p>e", ["a", "e"]),
    ],
    ids=range(10),
)
def test_parse_extracts_text_blocks(markup, blocks):
    assert [block.text for block in parse(markup).blocks()] == blocks


@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[]&#;=\"' x9", "<p", "</p>", "<li>", "<svg>", "<!--", "<td>"]
        )
    )
)
def test_parse_handles_arbitrary_markup(fragments):
    assert all(
        block.text == block.text.strip() for block in parse("".join(fragments)).blocks()
    )


def test_tree_matching_preserves_order_and_prefers_larger_subtrees():
    pattern = parse("<div><h2>a</h2><ul><li>b</ul></div><pre>c</pre>")
    page = parse(
        "<pre>0</pre><div>1</div><div><h2>2</h2><p>3</p><ul><li>4<li>5</ul></div>"
    )
    assert sorted(node.text for _, node in match_trees(pattern, page) if node.text) == [
        "2",
        "4",
    ]


@pytest.mark.parametrize("route", ["spark", "no_broadcast"])
def test_learns_templates_per_host_without_semantic_markup(spark, request, route):
    request.getfixturevalue(route)
    pages, expected = [], []
    for i in range(12):
        article = [random_text(100 * i + k, 60 if i else 2) for k in range(1 + i % 4)]
        banner = "<table><tr><td>Sale today</table>" * (i % 2)
        layout = (
            f"<div><a href=/>Home</a> {random_text(1, 300)}</div>{banner}"
            f"<div><div>{to_html_paragraphs(article)}<p>Like what you read? Tell a friend.</p></div>"
            f"<div><h3>Read on</h3><div>{random_text(5_000 + i, 12)}</div></div></div>"
            "<div>All rights reserved</div>"
        )
        pages.append((f"https://user@Plain.example:8080/{i}", layout))
        expected.append("\n\n".join(article))

        paragraphs = [random_text(7_000 + i, 40), *["All rights reserved"] * (i % 2)]
        comments = f"<section class=comments><article><p>{random_text(i, 400)}</article></section>"
        body = f"<h1>No. {i}</h1>{to_html_paragraphs(paragraphs)}<div>Print this</div>"
        pages.append((f"//marked.example/{i}", f"<article>{body}</article>{comments}"))
        expected.append("\n\n".join([f"No. {i}", *paragraphs]))
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    assert (
        values_by_id(extract_main_text(table(spark, rows, PAGES_SCHEMA)), "text")
        == expected
    )


LAYOUTS = [
    "<div class=a>{menu}</div><div class=b>{title}{body}</div><div class=c>{talk}{talk}</div>",
    "<div><div>{title}</div><div>{body}</div><div>{aside}</div></div><div>{menu}</div>",
    "<div class=a>{title}{first}<div class=x>{advert}</div>{rest}<div>{talk}</div></div>",
    "<table><tr><td>{menu}<td>{title}{body}<td>{aside}<tr><td>Imprint</table>",
    "<h1>The Site</h1><main>{title}<section>{first}</section><section>{rest}</section></main>",
    "<div class=post><header>{title}</header>{body}<footer>{aside}</footer></div><div>{talk}</div>",
    "<div>We use cookies.</div><ul>{menu}</ul>{title}{body}<div>{talk}</div><p>Imprint</p>",
]


def test_removes_unmarked_comments_asides_and_ads(spark):
    rows, expected = [], []
    for page_id in range(12 * len(LAYOUTS)):
        title, *body = (
            random_text(10 * page_id + k, 40 if k else 5)
            for k in range(3 + page_id % 3)
        )
        comments = (
            f"<div><b>{random_text(-k, 1)}</b><p>{random_text(page_id * k, 35)}</div>"
            for k in (997, 991)
        )
        parts = {
            "title": f"<h1>{title}</h1>",
            "body": to_html_paragraphs(body),
            "first": to_html_paragraphs(body[:1]),
            "rest": to_html_paragraphs(body[1:]),
            "menu": "".join(
                f"<li><a href=/>{word}</a>" for word in random_text(-page_id, 9).split()
            ),
            "talk": f"<h3>Your views</h3>{''.join(comments)}",
            "aside": f"<div>{random_text(page_id + 5_000, 15)}</div>",
            "advert": random_text(page_id % 3 + 9_000, 10),
        }
        rows.append(
            (
                page_id,
                f"host{page_id // 12}/{page_id}",
                LAYOUTS[page_id // 12].format(**parts),
            )
        )
        expected.append("\n\n".join([title, *body]))
    texts = values_by_id(extract_main_text(table(spark, rows, PAGES_SCHEMA)), "text")
    assert {
        page_id // 12 for page_id, text in enumerate(texts) if text != expected[page_id]
    } == set()


@pytest.mark.parametrize("route", ["spark", "no_broadcast"])
def test_learns_templates_for_common_and_rare_layouts(spark, request, route):
    request.getfixturevalue(route)
    page_counts_by_layout = {
        "<div class=story>{}<div class=end>Print this story</div></div>": 300,
        "<div class=recipe><div class=top>Cook along with us</div>{}</div>": 6,
        "<section class=letter>{}<p>Letters may be shortened.</p></section>": 6,
        "<table><tr><td><div>From our archive</div>{}</table>": 5,
    }
    layouts = [
        layout for layout, count in page_counts_by_layout.items() for _ in range(count)
    ]
    articles = [
        [random_text(10 * n + k, 30) for k in range(2 + n % 3)]
        for n in range(len(layouts))
    ]
    rows = [
        (
            page_id,
            f"https://one.example/{page_id}",
            layout.format(to_html_paragraphs(article)),
        )
        for page_id, (layout, article) in enumerate(zip(layouts, articles))
    ]
    texts = values_by_id(extract_main_text(table(spark, rows, PAGES_SCHEMA)), "text")
    assert [n for n, text in enumerate(texts) if text != "\n\n".join(articles[n])] == []


def test_removes_host_boilerplate_from_duplicated_outlier_page(spark):
    template = "<article><h1>{}</h1>{}<div>Print this</div></article>"
    bodies = [(f"No. {n}", "<p>{}</p>", random_text(n, 30)) for n in range(12)]
    bodies += [("Figures", "<table><tr><td>{}</table>", random_text(99, 30))] * 8
    rows = [
        (page_id, "one.example", template.format(title, markup.format(text)))
        for page_id, (title, markup, text) in enumerate(bodies)
    ]
    texts = values_by_id(extract_main_text(table(spark, rows, PAGES_SCHEMA)), "text")
    assert texts == [f"{title}\n\n{text}" for title, _, text in bodies]


def test_preserves_text_for_duplicates_single_page_hosts_and_edge_cases(spark):
    article = [random_text(n, 30) for n in range(3)]
    long_article = [random_text(n, 8) for n in range(4_000)]
    rows = [
        (
            n,
            "http://a.example",
            f"<nav>{n}</nav><div>{to_html_paragraphs(article)}</div>",
        )
        for n in range(9)
    ]
    rows += [(None, None, to_html_paragraphs(article))] * 2 + [
        (10, "http://b.example", to_html_paragraphs(long_article))
    ]
    rows += [
        (11, "", None),
        (12, "http://a.example", ""),
        (13, "?", "<div>tie</div><div>too</div>"),
    ]
    pages = table(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS host", "2 AS text", "3 AS pattern"
    )
    texts = ["\n\n".join(article)] * 11 + [
        "\n\n".join(long_article),
        "",
        "",
        "tie\n\ntoo",
    ]
    expected = [(row[0], text) for row, text in zip(rows, texts)]
    assert_rows(extract_main_text(pages).select("page_id", "text"), expected)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_extracts_articles_from_sample_pages(spark, sample_data):
    expected = []
    for page in read_records(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows(queries.main_texts(spark, sample_data), expected)
