"""Test main-text extraction on synthetic pages with various layouts and on the sample pages."""

import html
import re

from coldshelf.llm import queries
from coldshelf.llm.html_text import extract_main_text
from tests.llm.corpus import make_documents_df
from tests.support import fetch_rows, get_physical_plan, rows_of

LONG_TEXT = " ".join(
    ["The river rose in the night and by morning it was at the door of the mill."] * 3
)
OTHER_LONG_TEXT = LONG_TEXT.replace("river", "water")
MEDIUM_TEXT = "It is said that the miller slept through all of it, and that the cat did not at all."
KEYWORD_SPAM = " ".join(["cheap watches casino bonus jackpot"] * 8)
FOREIGN_TEXT = " ".join(
    ["Korva pelun dastri movel harnet sulvo trebin okasta miren."] * 4
)
UNSPACED_TEXT = "河水在夜里上涨了，到了早晨已经漫到磨坊的门口。" * 5
ARTICLE_HTML = f"<h1>T</h1><p>{LONG_TEXT}</p>"
SIDEBAR_HTML = f"<div class=sidebar><p>{OTHER_LONG_TEXT}</div>"
NAV_LINKS_HTML = (
    "<div><a href='/'>Home</a> | <a href='/news'>All the news of the day</a></div>"
)
BOILERPLATE_HTML = (
    f"<nav>{LONG_TEXT}</nav><aside><p>{LONG_TEXT}</aside><div class='cookie-notice'>{LONG_TEXT}</div>"
    f"<section id=readerComments><article><p>{LONG_TEXT}</p></article></section>"
    f"<form><p>{LONG_TEXT}</p><select><option>One</select></form><div role=navigation>{LONG_TEXT}</div>"
    f"<div class='x ad_slot'>{LONG_TEXT}</div><p hidden>{LONG_TEXT}</p><footer>{LONG_TEXT}</footer>"
)

PAGE_CASES = [
    (None, []),
    ("", []),
    ("<html><head><title>Only a title</title></head><body> </body></html>", []),
    ("plain words", ["plain words"]),
    (
        "<p>a &lt;b&gt; &amp;amp; &#233;&#x1F642;&nbsp; c&eacute;\n\t d",
        ["a <b> &amp; é🙂 cé d"],
    ),
    (
        "<p>un<b>bro</b>ken<br>line<br> <br>new block<!-- note -->",
        ["unbroken line", "new block"],
    ),
    (
        "<p>a<script>var p = '</p>';</script> b<style>p {}</style><svg><text>x</text></svg>",
        ["a b"],
    ),
    (
        "<p>open <![if x]><![broken <i>and</i></b></div> 1 < 2 <a href='x",
        ["open and", "1 < 2"],
    ),
    ("a&#" + "9" * 5000 + ";b", ["a\ufffdb"]),
    # Short blocks inherit the class of their nearest classified neighbours.
    (
        f"{NAV_LINKS_HTML}<p>{LONG_TEXT}<p>Yes.<p>No.<p>{OTHER_LONG_TEXT}{NAV_LINKS_HTML}",
        [LONG_TEXT, "Yes.", "No.", OTHER_LONG_TEXT],
    ),
    (
        f"{NAV_LINKS_HTML}<p>Log in{NAV_LINKS_HTML}<p>{LONG_TEXT}<p>Back to top{NAV_LINKS_HTML}",
        [LONG_TEXT],
    ),
    (
        f"{NAV_LINKS_HTML}<p>{LONG_TEXT}<p>Yes.<p>{MEDIUM_TEXT}{NAV_LINKS_HTML}<p>{MEDIUM_TEXT}{NAV_LINKS_HTML}",
        [LONG_TEXT, "Yes.", MEDIUM_TEXT],
    ),
    (
        f"{NAV_LINKS_HTML}<h1>The flood</h1><p>{LONG_TEXT}<h2>More links</h2>{NAV_LINKS_HTML}",
        ["The flood", LONG_TEXT],
    ),
    (f"<p>{KEYWORD_SPAM}<p>Short.<p>{LONG_TEXT}<p>© 2024 {MEDIUM_TEXT}", [LONG_TEXT]),
    (f"{NAV_LINKS_HTML}<td>{MEDIUM_TEXT}</td>{NAV_LINKS_HTML}", [MEDIUM_TEXT]),
    (NAV_LINKS_HTML, []),
    # Tags and attributes narrow down the candidate blocks.
    (
        f"<header>{LONG_TEXT}</header>{BOILERPLATE_HTML}<div>{OTHER_LONG_TEXT}</div>",
        [OTHER_LONG_TEXT],
    ),
    (
        f"<p>{LONG_TEXT}<article><h1>T</h1><p>Hm.{BOILERPLATE_HTML}<p>{KEYWORD_SPAM}",
        ["T", "Hm.", KEYWORD_SPAM],
    ),
    (
        f"<main><header><h1>T</h1>By someone</header><p>{LONG_TEXT}{NAV_LINKS_HTML}<p>End.",
        ["T", LONG_TEXT, "End."],
    ),
    (f"<body class=sidebar><div class=has-sidebar><p>{LONG_TEXT}", [LONG_TEXT]),
    (
        f"<div class=content-sidebar-wrap><main><p>Hm.</main><div>{LONG_TEXT}</div></div>",
        ["Hm."],
    ),
    (
        f"<main><article><h1>T</h1><p>Hm.</article><div>{LONG_TEXT}</div></main>",
        ["T", "Hm."],
    ),
    (
        f"<div><p>{LONG_TEXT}</div>{NAV_LINKS_HTML}<article>A teaser</article>",
        [LONG_TEXT],
    ),
    (
        f"<p>Log in<div><p>So.<p>{LONG_TEXT}<p>{KEYWORD_SPAM}</div>{NAV_LINKS_HTML}",
        ["So.", LONG_TEXT, KEYWORD_SPAM],
    ),
    (
        f"<div><p>{LONG_TEXT}<h3>2 Comments</h3><div>{OTHER_LONG_TEXT}</div></div><p>{LONG_TEXT}",
        [LONG_TEXT, LONG_TEXT],
    ),
    (f"<form>{NAV_LINKS_HTML}<p>{LONG_TEXT}</form>", [LONG_TEXT]),
    ("<form><label>Your name</label><button>Send</button></form>", []),
    (
        f"<article>{ARTICLE_HTML}<div aria-hidden=true>{OTHER_LONG_TEXT}</div></article>",
        ["T", LONG_TEXT],
    ),
    (
        f"<article><p>{LONG_TEXT} <span class=ad>Buy now<p>{OTHER_LONG_TEXT}</article>",
        [LONG_TEXT, OTHER_LONG_TEXT],
    ),
    (
        f"<div>{ARTICLE_HTML}</div><div><h3>Leave a comment</h3><p>{OTHER_LONG_TEXT}</div>",
        ["T", LONG_TEXT],
    ),
    (
        f"<div>{ARTICLE_HTML}</div><div>All rights reserved. {MEDIUM_TEXT}</div>",
        ["T", LONG_TEXT],
    ),
    # An element that wraps the main content is not boilerplate, regardless of its tag or class.
    (
        f"<div class='site sidebar-left'>{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div>{SIDEBAR_HTML}</div>",
        ["T", LONG_TEXT],
    ),
    (
        f"<div class=sidebar-wrap><article><h1>T</h1><p>Hm.</article>{SIDEBAR_HTML}",
        ["T", "Hm."],
    ),
    (
        f"<article class='post comments-open'>{ARTICLE_HTML}</article>{SIDEBAR_HTML}",
        ["T", LONG_TEXT],
    ),
    (
        f"<main><div class=widget><h1>T</h1></div><div class=widget>{LONG_TEXT}</div>",
        ["T", LONG_TEXT],
    ),
    (
        f"<a href=#top>Skip</a><form>{NAV_LINKS_HTML}<p>{LONG_TEXT}</p>{SIDEBAR_HTML}</form>",
        [LONG_TEXT],
    ),
    (
        f"<p>Welcome<form>{NAV_LINKS_HTML}<article><p>{MEDIUM_TEXT}</article></form>",
        [MEDIUM_TEXT],
    ),
    (f"<div class=sidebar>{ARTICLE_HTML}</div><article><p>Hm.</article>", ["Hm."]),
    (f"<div class=masthead><h1>Site</h1></div>{SIDEBAR_HTML}", []),
    # Classes and ids on code, links and headings do not mark them as boilerplate.
    (
        f"<article>{ARTICLE_HTML}<pre><span class=comment># sum</span> a+b</pre>",
        ["T", LONG_TEXT, "# sum a+b"],
    ),
    (f"<article><p>{LONG_TEXT} <a class=related href=/x>See</a>", [f"{LONG_TEXT} See"]),
    (
        f"<article><h2 id=social-life>Social life</h2><p>{LONG_TEXT}",
        ["Social life", LONG_TEXT],
    ),
    # The main article is identified by its title, which may be in a header or precede the body.
    (
        f"<article>{ARTICLE_HTML}<section><article><p>{OTHER_LONG_TEXT}</article></section></article>",
        ["T", LONG_TEXT],
    ),
    (
        f"<article>{ARTICLE_HTML}</article><article><h1><a href=/x>Next</a></h1>{MEDIUM_TEXT}",
        ["T", LONG_TEXT],
    ),
    (
        f"<article><h1>T</h1><article><p>{LONG_TEXT}</article></article>",
        ["T", LONG_TEXT],
    ),
    (
        f"{NAV_LINKS_HTML}<div><div class=post-header><h1>T</h1>By someone</div><p>{LONG_TEXT}",
        ["T", LONG_TEXT],
    ),
    (
        f"{NAV_LINKS_HTML}<h1>T</h1><p>By someone<div class=entry-content><p>{LONG_TEXT}</div>",
        ["T", LONG_TEXT],
    ),
    # Short articles, and articles in languages without a stop word list.
    (
        f"{NAV_LINKS_HTML}<div><h1>T</h1><p>Hm.<p>So</div>{NAV_LINKS_HTML}",
        ["T", "Hm.", "So"],
    ),
    (
        f"{NAV_LINKS_HTML}<p>{LONG_TEXT}<p>The end.<p>Version 1.2{NAV_LINKS_HTML}",
        [LONG_TEXT, "The end."],
    ),
    (
        f"{NAV_LINKS_HTML}<h1>T</h1><p>{FOREIGN_TEXT}{NAV_LINKS_HTML}<p>{KEYWORD_SPAM}",
        ["T", FOREIGN_TEXT],
    ),
    (
        f"{NAV_LINKS_HTML}<h1>T</h1><p>{UNSPACED_TEXT}<p>{UNSPACED_TEXT}{NAV_LINKS_HTML}",
        ["T", UNSPACED_TEXT, UNSPACED_TEXT],
    ),
    (
        f"<p>{LONG_TEXT}<p>{OTHER_LONG_TEXT}{NAV_LINKS_HTML}<p>{FOREIGN_TEXT}",
        [LONG_TEXT, OTHER_LONG_TEXT],
    ),
    # Very long and deeply nested pages are not truncated.
    (
        f"<p>{LONG_TEXT}<p>Yes." * 10_000 + f"<p>{LONG_TEXT}",
        [LONG_TEXT, "Yes."] * 10_000 + [LONG_TEXT],
    ),
    ("<div><span>" * 20_000 + LONG_TEXT + "</i>" * 20_000, [LONG_TEXT]),
]


def test_extracts_main_text_across_layouts(spark):
    rows = [(n, page, "old") for n, (page, _) in enumerate(PAGE_CASES)]
    pages_df = make_documents_df(
        spark,
        [*rows, rows[3], (None, "no id", None)],
        "n int, html string, text string",
    )
    result_df = extract_main_text(pages_df)
    assert sorted([*result_df.columns, "html"]) == sorted(pages_df.columns)
    expected = [(n, "\n\n".join(blocks)) for n, (_, blocks) in enumerate(PAGE_CASES)]
    assert rows_of(result_df, "n", "text") == [
        (None, "no id"),
        *sorted([*expected, expected[3]]),
    ]
    assert (
        get_physical_plan(result_df).split("Initial Plan")[0].count("ArrowEvalPython")
        == 1
    )


def test_text_filter_does_not_duplicate_extraction_expressions(spark):
    result_df = extract_main_text(
        spark.createDataFrame([(ARTICLE_HTML,), (NAV_LINKS_HTML,)], "html string")
    )
    non_empty_df = result_df.filter("text != ''")
    assert get_physical_plan(non_empty_df).count("lambdafunction") == get_physical_plan(
        result_df
    ).count("lambdafunction")
    assert rows_of(non_empty_df) == [(f"T\n\n{LONG_TEXT}",)]


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(make_documents_df(spark, [], "html string")).collect() == []
    )


def test_page_query_extracts_full_articles(spark, sample_dir):
    def extract_article(page):
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = fetch_rows(sample_dir, "SELECT page_id, url, html FROM pages ORDER BY 1")
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert rows_of(queries.extract_page_texts(spark, sample_dir)) == expected
