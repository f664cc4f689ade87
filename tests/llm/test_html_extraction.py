from random import Random

import pytest

from tests.llm.corpus import collect_sorted_rows, random_words, with_conflicting_columns
from tests.test_costs import counting_rows
from webtally.llm.html_blocks import parse_text_blocks
from webtally.llm.html_extraction import (
    extract_main_text,
    select_main_blocks,
    find_repetitions,
)
from webtally.session import create_local_dataframe

# All sites and pages in this module are synthetic.
PAGES_SCHEMA = "page_id bigint, url string, html string"


def prose(seed, count=30):
    return " ".join(random_words(seed, count))


def extract(htmls):
    pages = [parse_text_blocks(html) for html in htmls]
    return [
        " ".join(block.text for block in select_main_blocks(*page))
        for page in zip(pages, find_repetitions(pages))
    ]


def unmarked_page(number, site="a"):
    """Return the HTML and expected article text for a page whose markup does not identify its boilerplate."""
    title = prose(f"{site}t{number}", 4)
    first = prose(f"{site}p{number}")
    second = prose(f"{site}q{number}")
    html = f"""<div class=x1>{prose(site, 6)}</div><div class=w><div class=k><h1>{title}</h1><p>{first}</p>
        <div class=z>{prose(f"{site} offer {number % 2}", 9)}</div><p>{second}</p><div class=y>Print</div></div>
        <div class=s><p>{prose(f"{site} about", 150)}</p></div>
        <div class=r><div class=c><p>{prose(f"{site} reader {number}", 20)}</p></div></div></div>"""
    return html, f"{title} {first} {second}"


def test_infers_site_template_from_other_pages():
    htmls, articles = zip(*map(unmarked_page, range(6)))
    assert extract(htmls) == list(articles)
    assert extract(htmls[:1]) != list(articles[:1])


def test_removes_boilerplate_from_single_page_using_markup():
    html = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>var t="</p>";</script></head>
        <body class="sidebar"><header><h1>Site</h1></header><nav><ul><li><a href=/>Home</a></ul></nav><!-- note -->
        <div id="cookieNotice">We use cookies</div><div class="wrap has-sidebar"><article class="tag-ads">
        <header><h1>Fish &amp; chips</h1></header><p><b>One\n   t<i>w</i>o<br>three<p>caf&eacute; &#x1F600;&nbsp;1 < 2
        <div class="ad">Buy</div><ul><li>a<li>b</ul><p hidden>secret</p><h2 id="share-prices">Shares</h2>
        <table><tr><td>c<td>d<tr><td>e</table><ul><li><a href=/x>Next story</a></ul><form>Name<input></form>
        <article>First!</article><footer>Tags</footer></article><aside>More</aside>
        <section class="comments"><article>A reader writes at much greater length than the author did</article>
        </section></div><footer>&copy; us"""
    assert extract([html]) == [
        "Fish & chips One two three café 😀 1 < 2 a b Shares c d e"
    ]


def test_keeps_repeated_paragraphs_unless_on_nearly_every_page():
    quote, boilerplate = prose("quote"), prose("plea")
    articles = [
        f"{prose(number)} {quote}" if number < 4 else prose(number)
        for number in range(8)
    ]
    htmls = [
        f"<article><p>{text.replace(quote, f'<p>{quote}')}<p>{boilerplate}</article>"
        for text in articles
    ]
    assert extract(htmls) == articles


def test_duplicate_pages_are_not_treated_as_boilerplate():
    htmls, articles = zip(*map(unmarked_page, [0] * 40 + [1, 2, 3, 4, 5]))
    assert extract(htmls) == list(articles)
    assert (
        extract(
            [f"<div class=ad>{n}</div><article>{prose(0)}</article>" for n in range(9)]
        )
        == [prose(0)] * 9
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("just text", "just text"),
        ("<nav>only a menu</nav>", ""),
        (
            "<form><nav>Home</nav><article><h1>All in</h1><p>one form</article>Legal</form>",
            "All in one form",
        ),
        ("</div></p>stray<![if x]> ends<script>never closed", "stray ends"),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<p>a b</p>" * 20_000, " ".join(["a b"] * 20_000)),
    ],
    ids=["plain", "menu", "wrapped", "broken", "deep", "long"],
)
def test_handles_malformed_and_unusual_html(html, text):
    assert extract([html]) == [text]


@pytest.mark.parametrize("group_bytes", [1 << 22, 70_000])
def test_extracts_text_with_and_without_host_splitting(spark, group_bytes):
    pages = [
        (site, *unmarked_page(number, site))
        for site, count in (("a", 90), ("b", 6))
        for number in range(count)
    ]
    urls = [
        f"{('http://', 'HTTPS://')[n % 2]}{site}.example:80/{n}"
        for n, (site, _, _) in enumerate(pages)
    ]
    pages_df = create_local_dataframe(
        spark,
        [(n, urls[n], html) for n, (_, html, _) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    result_df = extract_main_text(pages_df, group_bytes=group_bytes).drop(
        "n_repeated_blocks"
    )
    assert collect_sorted_rows(result_df) == [
        (n, urls[n], text, len(text)) for n, (_, _, text) in enumerate(pages)
    ]


def extract_on_spark(spark, htmls_by_host, **options):
    pages = [
        (f"http://{host}/", html)
        for host, htmls in htmls_by_host.items()
        for html in htmls
    ]
    pages_df = create_local_dataframe(
        spark, [(n, *page) for n, page in enumerate(pages)], PAGES_SCHEMA
    )
    return collect_sorted_rows(
        extract_main_text(pages_df, **options).select(
            "page_id", "text", "n_repeated_blocks"
        )
    )


@pytest.mark.parametrize("group_bytes", [1, 1 << 22])
def test_single_page_groups_match_whole_host_extraction(spark, group_bytes):
    htmls, articles = zip(*map(unmarked_page, [0] * 9 + [1, 2, 3, 4, 5]))
    boilerplate_htmls = [
        f"<article><p>{prose(number)}<p>{prose('plea')}</article>"
        for number in range(5)
    ]
    htmls_by_host = {
        "template": htmls,
        "five": boilerplate_htmls,
        "four-and-copies": boilerplate_htmls[:4] * 3,
        "minority": boilerplate_htmls
        + [f"<article><p>{prose(number)}</article>" for number in range(5, 12)],
        "odd": [
            "",
            "<div>" * 5_000 + "deep",
            "<p>&lt;0> &lt;0> \x00",
            "<nav>only a menu</nav>",
        ],
    }
    actual = extract_on_spark(spark, htmls_by_host, group_bytes=group_bytes)
    texts = [text for _, text, _ in actual]
    assert texts[:20] == [
        *articles,
        *map(prose, range(5)),
        f"{prose(0)} {prose('plea')}",
    ]
    assert texts == [
        text for host_htmls in htmls_by_host.values() for text in extract(host_htmls)
    ]
    expected_repetitions = [
        page
        for host_htmls in htmls_by_host.values()
        for page in find_repetitions([parse_text_blocks(html) for html in host_htmls])
    ]
    assert [num_repeated for _, _, num_repeated in actual] == [
        sum(block.is_repeated for block in page) for page in expected_repetitions
    ]


def test_removes_small_section_template_but_keeps_quote_on_large_host(spark):
    section_template = f"<div class=z>{prose('section', 9)}</div>"
    quote = prose("quote")
    extra_blocks = {
        0: section_template,
        599: section_template,
        1: f"<p>{quote}",
        598: f"<p>{quote}",
    }
    htmls = [
        f"<article><p>{prose(number)}</p>{extra_blocks.get(number, '')}</article>"
        for number in range(600)
    ]
    articles = [
        f"{prose(number)} {quote}" if number in (1, 598) else prose(number)
        for number in range(600)
    ]
    assert extract(htmls) == articles
    assert [
        text
        for _, text, _ in extract_on_spark(spark, {"large": htmls}, group_bytes=20_000)
    ] == articles


def test_joining_duplicates_and_totals_does_not_shuffle_parsed_pages(
    spark, broadcast_threshold
):
    broadcast_threshold(-1)
    # Use very long synthetic words so the size of their hashes is negligible by comparison.
    articles = [
        Random(number % 30).randbytes(30_000).hex(" ", 1_000) for number in range(40)
    ]
    htmls = [
        f"<article><p>{article}<p>{prose('plea')}</article>" for article in articles
    ]
    tables_before = spark.catalog.listTables()
    with counting_rows(spark) as metrics:
        actual = extract_on_spark(spark, {"host": htmls}, group_bytes=200_000)
    assert [text for _, text, _ in actual] == articles
    # An input this small is repartitioned across the cores once, before parsing.
    assert 0 < metrics["shuffled_bytes"] < 1.1 * sum(map(len, htmls))
    assert spark.catalog.listTables() == tables_before


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None, "<p>😀"),
        (1, "no url", None),
        (2, None, ""),
        (3, "http://a", "<p>b"),
        (3, "http://a", "<p>b"),
    ]
    pages_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, PAGES_SCHEMA),
        "host",
        "group",
        "text",
        "n_chars",
    )
    assert collect_sorted_rows(
        extract_main_text(pages_df).select("page_id", "text", "n_chars")
    ) == [
        (None, "😀", 1),
        (1, "", 0),
        (2, "", 0),
        (3, "b", 1),
        (3, "b", 1),
    ]
    assert extract_main_text(pages_df.limit(0)).collect() == []
