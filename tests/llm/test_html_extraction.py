"""Tests for main text extraction, using synthetic HTML pages."""

import random

import pytest

from fleetlake.llm.html_extraction import extract_main_text
from fleetlake.llm.page_tree import parse_page, unpack_page
from tests.builders import make_df, collect_rows
from tests.llm.texts import collect_by_id, generate_text

PAGES_SCHEMA = "page_id long, url string, html string"


def extract_text_by_id(spark, pages):
    return collect_by_id(
        extract_main_text(make_df(spark, PAGES_SCHEMA, pages)), "text", key="page_id"
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p><b>a \n b<br><P>c<i>d</i> &amp;lt; &#233;&nbsp;x",
            ["a b", "cd &lt; é\xa0x"],
        ),
        (
            '<script>t="</p>"</script><!-- <p>no --><p title="a>b">1 < 2</div>',
            ["1 < 2"],
        ),
        (
            "<title>no</title><style>p{}</style><svg/>yes<p>&nbsp;</p><script>no",
            ["yes"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table><a href=", ["a", "b", "c"]),
        ("<div>" * 5000 + "deep", ["deep"]),
    ],
    ids=["text", "markup", "unread", "table", "deep"],
)
def test_parses_text_blocks_from_arbitrary_markup(html, blocks):
    tree = parse_page(html)
    assert [block.text for block in tree.blocks] == blocks
    assert unpack_page(tree.pack()) == tree


def test_entropy_removes_site_template_without_semantic_markup(spark):
    rng = random.Random(1)
    header = generate_text(rng, 20)
    footer = generate_text(rng, 150)
    aside = generate_text(rng, 12)
    slogans = [generate_text(rng, 15) for _ in range(2)]
    pages = []
    expected = {}
    for page_id in range(16):
        content = [
            generate_text(rng, 5),
            "Every story has this line.",
            *(generate_text(rng, 40) for _ in range(2)),
        ]
        body = f"<h1>{content[0]}</h1><p>{content[1]}<p>{content[2]}<div>{aside}</div><p>{content[3]}"
        sections = (header, slogans[page_id % 2], body, footer)
        html = "".join(f"<div>{section}</div>" for section in sections)
        pages.append((page_id, f"https://Site.example:443/{page_id}#top", html))
        expected[page_id] = "\n".join(content)
    actual = extract_text_by_id(
        spark, [*pages, (99, "https://other.example/", pages[0][2])]
    )
    assert header in actual.pop(99)
    assert actual == expected


def test_removes_marked_up_boilerplate_that_varies_around_identical_articles(spark):
    rng = random.Random(2)
    article = generate_text(rng, 200)
    layouts = [
        '<header><h1>{}</h1></header><div class="cookie-bar">{}</div><main><article>'
        "<header><h1>Title</h1><span>{}</span></header><p>STORY<div class=adSlot>{}</div>"
        "<ul><li>One<li>Two</ul><section id=comments><article>{}</article></section></article>"
        "<form><p>{}</form></main><aside>{}</aside><footer>{}</footer>",
        '<form><div class="page has-sidebar"><div><a href=/>{}</a></div><div><h1>Title</h1>'
        "<p>STORY<p hidden>{}<ul><li>One<li>Two</ul></div><div class=sidebar>{}</div></div></form>",
    ]
    htmls = [
        layout.format(*(generate_text(rng, 9) for _ in range(8))).replace(
            "STORY", article
        )
        for layout in layouts * 3
    ]
    pages = [
        (n, f"http://s{n % 2}.example/{n}" if n < 4 else None, html)
        for n, html in enumerate(htmls)
    ]
    assert set(extract_text_by_id(spark, pages).values()) == {
        f"Title\n{article}\nOne\nTwo"
    }


def test_handles_non_semantic_class_names_and_duplicate_articles(spark):
    rng = random.Random(4)
    layouts = [
        (
            "<div class=a>TOP</div><div class=b><h1>HEAD</h1>BODY</div><div class=c>TALK</div>",
            "p",
        ),
        (
            "<div>TOP</div><div><h1>HEAD</h1><div class=k>BODY</div><div class=m>TALK",
            "p",
        ),
        ("<table><tr><td>TOP<tr><td><h1>HEAD</h1>BODY<td>TALK</table>", "p class=t"),
        (
            "<article><h1>HEAD</h1>BODY<div><h3>Have your say</h3>TALK</div></article>",
            "section",
        ),
        (
            "<div><h1>TOP</h1></div><div id=z><h2>HEAD</h2>BODY</div><div>TALK</div>",
            "div",
        ),
    ]
    pages, expected = [], {}
    for site, (layout, tag) in enumerate(layouts):
        articles = [
            [generate_text(rng, rng.randint(3, 60)) for _ in range(5 + n)]
            for n in range(8)
        ]
        for heading, *paragraphs in [*articles, articles[-1]]:
            body = "".join(f"<{tag}>{text}</{tag.split()[0]}>" for text in paragraphs)
            comments = "".join(
                f"<div><p>{generate_text(rng, 12)}</div>"
                for _ in range(rng.randint(1, 4))
            )
            html = (
                layout.replace("HEAD", heading)
                .replace("BODY", body)
                .replace("TALK", comments)
            )
            expected[len(pages)] = "\n".join([heading, *paragraphs])
            pages.append((len(pages), f"http://s{site}.example/", html))
    assert extract_text_by_id(spark, pages) == expected


def test_handles_edge_case_pages(spark):
    long_text = generate_text(random.Random(3), 100_000)
    rows = [
        (1, None, None),
        (2, "not a url", ""),
        (
            3,
            "http://a.example",
            "<nav>menu</nav><div class=ad>buy</div><article></article>",
        ),
        *[(4, "http://a.example", "just text")] * 2,
        (None, "http://a.example", f"<article><p>{long_text}"),
    ]
    pages_df = make_df(spark, PAGES_SCHEMA, rows).selectExpr(
        "*", "0 AS text", "1 AS page", "2 AS site"
    )
    result_df = extract_main_text(pages_df)
    assert collect_rows(result_df, "page_id", "text", "page", "site") == [
        (None, long_text, 1, 2),
        *((page_id, "", 1, 2) for page_id in (1, 2, 3)),
        *[(4, "just text", 1, 2)] * 2,
    ]
    empty_df = extract_main_text(pages_df.limit(0))
    assert empty_df.collect() == [] and empty_df.dtypes == result_df.dtypes
