"""Tests for main text extraction with site style trees. All pages are synthetic."""

import html
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortcast.llm.queries import extract_page_articles
from cohortcast.llm.style_tree import extract_main_text, build_site_style_trees
from tests.llm.support import prose, with_conflicting_columns
from tests.support import rows

SINGLE_PAGES = {
    "<p>a &amp;lt; &#233;&nbsp;\n b<br>c<p><b>d</b>e<ul><li>f<li>g</ul>": "a &lt; é b c\n\nde\n\nf\n\ng",
    '<title>t</title><script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>c --><p title="a>b">x < y': "x < y",
    "<header>h</header><nav>n</nav><main><article><header><h1>T</h1></header><p>x</article></main><footer>f": "T\n\nx",
    '<article><p>x<div class="ad-slot">a</div>y<aside>s</aside><form>f</form><section id="comments"><p>c': "x\n\ny",
    '<div class="cookieNotice">c</div><div role="navigation">n</div><p hidden>h<p>x <button>b</button>': "x",
    '<form><div class="page sidebar-left"><h1>T</h1><p>the text</p><div class="sidebar">s</form>': "T\n\nthe text",
    "<div><a href=/1>one</a> <a href=/2>two</a></div><div>text with a <a href=/3>link</a></div>": "text with a link",
    '<article class="tag-social"><pre><span class="comment"># why</span></pre><table><tr><td>1<td>2': "# why\n\n1\n\n2",
    "</div></p><svg/><p>x<p>cut <a href='": "x\n\ncut",
    '<h1>T</h1><article class="post comments-open"><p>the story</article>': "the story",
    '<article><section id="social-impact">a</section><h2 id="related">b</h2><div id="cookies">c': "a\n\nb\n\nc",
    '<article><p>closed at <span class="share-price">41.20</span> <i class="notice">today': "closed at 41.20 today",
    '<article><h2 id="a"><a href="#a">Part</a></h2><p>x<div><a href="#b">Next</a></div>': "Part\n\nx\n\nNext",
    "<div>" * 20_000 + "deep": "deep",
    "<p>" + "long " * 400_000: " ".join(["long"] * 400_000),
    f"&#{'9' * 5000};": "�",
    "<nav>only a menu</nav>": "",
    "": "",
    None: "",
}


def make_pages_df(spark, pages):
    records = [(page_id, *page) for page_id, page in enumerate(pages)]
    return spark.createDataFrame(
        records, "page_id long, url string, html string"
    ).coalesce(2)


def texts(df) -> list[str]:
    return [text for _, text in rows(df, "page_id", "text")]


def article(seed: int) -> list[str]:
    return [prose(100 * seed + n, 12) for n in range(1 + seed % 3)]


def unmarked_page(seed: int) -> str:
    """Build a page with no semantic markup, so boilerplate is detectable only by repetition across pages."""
    paragraphs = "".join(f"<p>{text}</p>" for text in article(seed))
    columns = f"<div>{paragraphs}</div><div>{prose(seed % 2, 80)}</div>"
    return f"<div>Welcome to our site</div><div>{columns}</div><div>Imprint</div>"


def test_single_page_is_cleaned_using_markup_alone(spark):
    df = make_pages_df(
        spark,
        [
            (f"http://{n}.example/" if n % 2 else None, page)
            for n, page in enumerate(SINGLE_PAGES)
        ],
    )
    assert texts(extract_main_text(df)) == list(SINGLE_PAGES.values())


@pytest.mark.parametrize("shipped_nodes", [0, 1000])
def test_removes_per_host_boilerplate_with_and_without_broadcast(spark, shipped_nodes):
    seeds = [*range(12), *[3] * 30]
    pages = [(f"https://user@Site.example:80/{n}", unmarked_page(n)) for n in seeds]
    other_pages = [
        ("https://other.example/", "<div>Welcome to our site</div>"),
        (None, None),
    ]
    df = with_conflicting_columns(
        make_pages_df(spark, pages + other_pages),
        "text",
        "page",
        "host",
        "node",
        "text_tree",
    )
    result_df = extract_main_text(df, trust_markup=False, shipped_nodes=shipped_nodes)
    assert result_df.columns == df.columns
    assert texts(result_df) == [
        *("\n\n".join(article(n)) for n in seeds),
        "Welcome to our site",
        "",
    ]


@pytest.mark.parametrize("shipped_nodes", [0, 1000])
def test_html_is_read_once_and_can_be_dropped(spark, shipped_nodes):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = make_pages_df(spark, [("//a.example", unmarked_page(n)) for n in range(12)])
    result_df = extract_main_text(
        df.mapInArrow(count_rows, df.schema),
        keep_html=False,
        shipped_nodes=shipped_nodes,
    )
    assert result_df.columns == ["page_id", "url", "text"]
    assert texts(result_df) == ["\n\n".join(article(n)) for n in range(12)]
    assert rows_read.value == 12
    assert not any(
        "<div>" in str(pq.read_table(path).to_pylist())
        for path in result_df.inputFiles()
    )


def test_importance_is_entropy_of_layout_and_content(spark):
    template = "<div>same</div><div>half {0}</div><div>own {1}</div><div>{2}same</div>"
    df = make_pages_df(
        spark,
        [("//a.example", template.format(n % 2, n, "<p></p>" * n)) for n in range(4)],
    )
    assert rows(
        build_site_style_trees(df), "pages", "presentation", "content", "importance"
    ) == [
        *[(4, 0, 0, 0)] * 2,
        (4, 0, 0.5, 0.5),
        (4, 0, 1, 1),
        (4, 1, 0, 1),
    ]


@pytest.mark.parametrize("shipped_nodes", [0, 1000])
def test_removes_rotating_boilerplate_but_keeps_headline_lead_and_subheading(
    spark, shipped_nodes
):
    def make_blocks(seed: int) -> list[str]:
        return [
            f"Title {seed % 35}",
            prose(1000 + seed, 8),
            f"Part {seed % 30}",
            prose(2000 + seed, 300),
        ]

    template = '<div>{}</div><div><h1>{}</h1></div><div>{}</div><div><h2 class="a">{}</h2><p class="b">{}</div>'
    df = make_pages_df(
        spark,
        [
            ("//a.example", template.format(prose(n % 30, 8), *make_blocks(n)))
            for n in range(40)
        ],
    )
    result_df = extract_main_text(df, trust_markup=False, shipped_nodes=shipped_nodes)
    assert texts(result_df) == ["\n\n".join(make_blocks(n)) for n in range(40)]


def test_style_tree_matches_reference_entropies_on_flat_pages(spark):
    def make_blocks(page: int, node: int) -> list[str]:
        return [
            f"{node} {page * (n + 1) % (2 + 3 * node)}"
            for n in range(1 + page % (node + 1))
        ]

    pages = [[make_blocks(page, node) for node in range(5)] for page in range(9)]

    def reference_scores(node: int) -> list[float]:
        style_counts = Counter(len(page[node]) for page in pages).values()
        block_counts = Counter(
            text for page in pages for text in set(page[node])
        ).values()
        presentation = -sum(
            n / len(pages) * math.log(n / len(pages), len(pages)) for n in style_counts
        )
        content = 1 - sum(math.log(n, len(pages)) for n in block_counts) / len(
            block_counts
        )
        return [
            round(value, 6)
            for value in (presentation, content, 1 - (1 - presentation) * (1 - content))
        ]

    sources = [
        "".join(f"<div><p>{'<p>'.join(blocks)}</div>" for blocks in page)
        for page in pages
    ]
    tree = build_site_style_trees(
        make_pages_df(spark, [("//a.example", source) for source in sources])
    )
    expected = sorted([[0, 0, 0], *map(reference_scores, range(5))])
    assert rows(tree, "presentation", "content", "importance") == [
        pytest.approx(row, abs=2e-6) for row in expected
    ]


def test_removing_unmarked_boilerplate_inside_article_requires_style_tree(spark):
    template = "<article><h1>Title {}</h1><p>{}<div>Support our work from one coin a month</div></article>"
    df = make_pages_df(
        spark, [("//a.example", template.format(n, prose(n, 40))) for n in range(6)]
    )
    assert texts(extract_main_text(df)) == [
        f"Title {n}\n\n{prose(n, 40)}" for n in range(6)
    ]
    assert all(
        "Support" in text
        for text in texts(
            extract_main_text(df, trees=build_site_style_trees(df).limit(0))
        )
    )


def test_keeps_article_republished_with_different_dates(spark):
    cases = [
        (size, tag, day)
        for size in (2, 9)
        for tag in ("article", "div")
        for day in range(size)
    ]
    template = "<{0}><div>May {1}</div><div>{2}</div></{0}>"
    pages = [
        (f"//{tag}{size}.example", template.format(tag, day, prose(1, 40)))
        for size, tag, day in cases
    ]
    assert texts(extract_main_text(make_pages_df(spark, pages))) == [
        f"May {day}\n\n{prose(1, 40)}" for *_, day in cases
    ]


def test_precomputed_style_trees_clean_unseen_page(spark):
    trees = build_site_style_trees(
        make_pages_df(spark, [("//a.example", unmarked_page(n)) for n in range(12)])
    )
    assert texts(
        extract_main_text(
            make_pages_df(spark, [("//a.example", unmarked_page(99))]), trees=trees
        )
    ) == article(99)


def test_host_with_only_duplicates_keeps_text_and_empty_input_returns_no_rows(spark):
    duplicates = [
        ("//a.example", f"<nav>{n}</nav><h1>Title</h1><p>Text") for n in range(5)
    ]
    assert (
        texts(extract_main_text(make_pages_df(spark, duplicates)))
        == ["Title\n\nText"] * 5
    )
    assert texts(extract_main_text(make_pages_df(spark, []))) == []


def marked_articles(data_dir) -> list[tuple]:
    expected = []
    for page in pq.read_table(data_dir / "pages.parquet").to_pylist():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        words = (html.unescape(re.sub("<.*?>", " ", block)).split() for block in blocks)
        text = "\n\n".join(map(" ".join, filter(None, words)))
        expected.append((page["page_id"], page["url"], text, len(text)))
    return sorted(expected)


def test_style_tree_extracts_sample_articles_without_semantic_markup(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    div_html = F.regexp_replace(
        "html",
        r"<(/?)(?:article|aside|div|footer|header|main|nav|section)\b[^>]*>",
        "<$1div>",
    )
    df = spark.read.parquet(str(data_dir / "pages.parquet")).withColumn(
        "html", div_html
    )
    actual = texts(extract_main_text(df))
    expected = marked_articles(data_dir)
    assert all(
        article in text
        for text, (_, _, article, _) in zip(actual, expected, strict=True)
    )
    assert sum(
        article == text for text, (_, _, article, _) in zip(actual, expected)
    ) > 0.9 * len(expected)


def test_extract_page_articles_matches_sample_articles_exactly(spark, sample_dir):
    data_dir = sample_dir.with_name("sf0.1")
    actual = rows(extract_page_articles(spark, str(data_dir)))
    assert [row[:-1] for row in actual] == marked_articles(data_dir)
    assert sum(num_removed > 0 for *_, num_removed in actual) > 0.99 * len(actual)
