import html
import re
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from tallyhouse.llm import queries
from tallyhouse.llm.corpus import read_table
from tallyhouse.llm.extraction.alignment import Slot, align, simple_tree_matching
from tallyhouse.llm.extraction.dom import parse_page
from tallyhouse.llm.extraction.pages import extract_main_text
from tallyhouse.llm.extraction.wrapper import extract_host_texts
from tallyhouse.operators.frames import create_small_df
from tests.comparing import rows_of
from tests.llm.corpora import random_text, with_clashing_columns


def make_pages_df(spark, rows):
    return create_small_df(spark, rows, "page_id long, url string, html string")


def render_paragraphs(blocks: list[str]) -> str:
    return "".join(f"<p>{block}</p>" for block in blocks)


def make_page_without_class_hints(rng, blocks: list[str]) -> str:
    """Build a page with opaque class names, so its template can only be detected by comparison with other pages."""
    replies = (
        f"<div class='r'><b>{random_text(rng, 1)}</b><p>{random_text(rng, 70)}</p></div>"
        for _ in blocks[1:]
    )
    return f"""
        <div class="k"><p>The Daily Kettle, brewing news since the day it was founded</p></div>
        <div class="w">
          <div class="t"><a href="/a">{random_text(rng, 3)}</a><br><br><a href="/b">{random_text(rng, 3)}</a></div>
          <div class="x"><h1>{blocks[0]}</h1>{render_paragraphs(blocks[1:])}<div class="z">Liked it? Tell a friend.</div></div>
          <div class="y">{random_text(rng, 12)}</div><div class="q">{"".join(replies)}</div></div>
        <div class="v">{"All rights are reserved, and then some. " * 30}</div>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&#233;\n\t c<b>d</b> <i>e</i></p><p> </p><p>f<br>g<br> <br>h",
            "a & b é cd e\nf g\nh",
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->plain <![if x]>text",
            "plain text",
        ),
        (
            "<article><p><b>open<p>next</i></p><ul><li>one<li>two</ul></article><footer>f",
            "open\nnext\none\ntwo",
        ),
        (
            "<nav>n</nav><div class='ad'>buy</div><footer>f</footer><form><p>Join</p><button>Go</button></form>",
            "",
        ),
        (
            "<header><h1>Site</h1></header><article><header><h1>Title</h1></header><p>Body</p></article>",
            "Title\nBody",
        ),
        (
            "<main><h1>Title</h1><article><p>Body</p><aside>s</aside><p hidden>h</p></article></main>",
            "Title\nBody",
        ),
        (
            "<article><p>Short</p></article><div id='comments'><article><p>A longer reply</p></article></div>",
            "Short",
        ),
        (
            "<form><div class='has-sidebar'><h1>Title</h1><p>A <a href='/'>link</a></p></div></form>",
            "Title\nA link",
        ),
        (
            "<main><p>The whole story</p></main><article>One</article><article>Two</article>",
            "The whole story",
        ),
        (
            "<div><a href='/'>Home</a> | <a href='/a'>About</a></div><pre><i class='comment'># x</i></pre>",
            "# x",
        ),
        ("<div>" * 5000 + "deep<p>er</p>", "deep\ner"),
    ],
    ids=range(11),
)
def test_extracts_single_page_using_markup_hints(page, text):
    assert extract_host_texts([page]) == [text]


def test_simple_tree_matching_preserves_order_and_prefers_larger_subtree():
    layout = Slot("body")
    align(
        parse_page(
            "<div class=a>1</div><div class=b><ul><li>2</ul><h1>3</h1></div><div class=c>4</div>"
        ),
        layout,
    )
    swapped = parse_page(
        "<div class=b><h1>3</h1></div><div class=a>1</div><div class=c>4</div>"
    )

    matched = [
        node.label
        for node, _ in simple_tree_matching(swapped, layout)
        if node.tag != "#text"
    ]
    assert matched == ["body", "div.b", "h1", "div.c"]
    align(swapped, layout)
    assert [slot.label for slot in layout.children] == [
        "div.a",
        "div.b",
        "div.a",
        "div.c",
    ]


def test_simple_tree_matching_is_optimal_for_long_sibling_lists(chance):
    def max_matching_size(node, slot) -> int:
        if node.label != slot.label:
            return 0
        row = [0] * (len(slot.children) + 1)
        for child in node.children:
            prev_row, row = row, [0]
            for i, child_slot in enumerate(slot.children):
                row.append(
                    max(
                        row[-1],
                        prev_row[i + 1],
                        prev_row[i] + max_matching_size(child, child_slot),
                    )
                )
        return row[-1] + 1

    def random_divs(max_children: int) -> str:
        names = chance.choices("abc", k=chance.randint(0, max_children))
        return (
            "".join(
                f"<div class={name}>{random_divs(min(max_children - 1, 3))}</div>"
                for name in names
            )
            or "text"
        )

    layout = Slot("body")
    for page in (parse_page(random_divs(150)) for _ in range(8)):
        assert len(simple_tree_matching(page, layout)) == max_matching_size(
            page, layout
        )
        slots = align(page, layout)
        assert len(set(slots.values())) == len(slots) and all(
            node.label == slots[node].label for node in slots
        )


def test_removes_shared_template_from_long_article_with_mixed_blocks(chance):
    articles = [
        [random_text(chance, 5), random_text(chance, 40), random_text(chance, 40)]
        for _ in range(8)
    ]
    pages = [make_page_without_class_hints(chance, blocks) for blocks in articles]
    extra_blocks = [
        (random_text(chance, 30), random_text(chance, 6)) for _ in range(300)
    ]
    extra_html = "".join(
        f"<p>{paragraph}</p><ul><li>{item}</li></ul>"
        for paragraph, item in extra_blocks
    )
    pages[0] = pages[0].replace('<div class="z">', f'{extra_html}<div class="z">')
    articles[0] += [block for pair in extra_blocks for block in pair]

    expected = ["\n".join(blocks) for blocks in articles]
    assert (
        extract_host_texts(pages) == expected
        and extract_host_texts(pages[::-1]) == expected[::-1]
    )


def test_induces_template_without_markup_hints(chance):
    articles = [
        [
            random_text(chance, 5),
            *(random_text(chance, 40) for _ in range(chance.randint(1, 6))),
        ]
        for _ in range(7)
    ]
    articles.append(["Brief", "Shorter than the advert."])
    articles[0].append(articles[1][1])
    pages = [make_page_without_class_hints(chance, blocks) for blocks in articles]

    assert extract_host_texts(pages) == ["\n".join(blocks) for blocks in articles]
    assert "All rights" in extract_host_texts(pages[-1:])[0]


@pytest.mark.parametrize("opening", ["<font>", "<div>", "<div class='has-sidebar'>"])
@pytest.mark.parametrize("depth", [70, 3000])
def test_element_roles_apply_at_any_nesting_depth(opening, depth):
    content = "<nav>Home</nav><article><h1>Title</h1><p>Body</p><div class='ad-box'>Buy</div></article><footer>End"
    assert extract_host_texts([opening * depth + content]) == ["Title\nBody"]


def test_induces_template_at_any_nesting_depth(chance):
    articles = [
        [random_text(chance, 5), *(random_text(chance, 40) for _ in range(count))]
        for count in range(1, 7)
    ]
    pages = [
        "<div>" * 2000 + make_page_without_class_hints(chance, blocks)
        for blocks in articles
    ]
    assert extract_host_texts(pages) == ["\n".join(blocks) for blocks in articles]


def test_block_element_closes_paragraph_with_many_unclosed_inline_elements():
    assert extract_host_texts(["<p class='ad'>Buy" + "<font>" * 100 + "<p>Body"]) == [
        "Body"
    ]


def test_article_duplicates_and_revisions_are_not_treated_as_template(chance):
    blocks = ["Title", random_text(chance, 300), random_text(chance, 30)]
    revisions = [[blocks[0], f"{blocks[1]} {edit}", blocks[2]] for edit in range(8)] + [
        blocks
    ] * 8
    articles = (
        f"<article><h1>{title}</h1>{render_paragraphs(body)}</article>"
        for title, *body in revisions
    )
    pages = [f"{article}<div>{random_text(chance, 5)}</div>" for article in articles]
    assert extract_host_texts(pages) == ["\n".join(revision) for revision in revisions]


def test_keeps_article_published_under_multiple_titles(chance):
    body = [random_text(chance, 50), random_text(chance, 50)]
    titles = [random_text(chance, 5) for _ in range(9)]
    pages = [
        f"<article><h1>{title}</h1>{render_paragraphs(body)}</article>"
        for title in titles
    ]
    assert extract_host_texts(pages) == ["\n".join([title, *body]) for title in titles]


def test_handles_edge_case_rows_and_host_spanning_multiple_cohorts(scattered, chance):
    articles = [
        [random_text(chance, 4), random_text(chance, 50), random_text(chance, 50)]
        for _ in range(60)
    ]
    urls = (
        "https://News.example.test/a",
        "http://reader@news.example.test:8080?b",
        "news.example.test/c",
    )
    rows = [
        (key, urls[key % 3], make_page_without_class_hints(chance, blocks))
        for key, blocks in enumerate(articles)
    ]
    long_article = [random_text(chance, 20) for _ in range(10_000)]
    edge_cases = [
        (70, None, "<p>No address</p>"),
        (71, urls[0], None),
        (72, "", ""),
        (None, "//other.test", render_paragraphs(long_article)),
    ]

    result_df = extract_main_text(
        with_clashing_columns(make_pages_df(scattered, [*rows, *edge_cases, rows[0]])),
        cohort_pages=20,
    )
    expected = [
        "\n".join(blocks) for blocks in (long_article, articles[0], *articles)
    ] + ["No address", "", ""]
    assert (
        result_df.columns == ["page_id", "url", "text"]
        and [text for *_, text in rows_of(result_df)] == expected
    )


def test_duplicate_rows_do_not_shrink_cohorts_or_skew_partitions(scattered, chance):
    articles = [
        [random_text(chance, 4), random_text(chance, 50), random_text(chance, 50)]
        for _ in range(12)
    ]
    rows = [
        (key, "//news.example.test", make_page_without_class_hints(chance, blocks))
        for key, blocks in enumerate(articles)
    ]
    copy_counts = [1001, 3, *[1] * 10]
    duplicated_rows = [
        row for row, count in zip(rows, copy_counts) for _ in range(count)
    ] + [(None, None, None)] * 30

    result_df = extract_main_text(
        make_pages_df(scattered, duplicated_rows), cohort_pages=20
    )
    actual = rows_of(
        result_df.select("page_id", "text", spark_partition_id().alias("task"))
    )
    expected = {
        (key, "\n".join(blocks)): copy_counts[key]
        for key, blocks in enumerate(articles)
    }
    assert Counter(row[:2] for row in actual) == expected | {(None, ""): 30}
    assert max(Counter(partition_id for *_, partition_id in actual).values()) < 500


def test_handles_empty_input(spark):
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, corpus_dir):
    expected = []
    for page_id, url, page in rows_of(read_table(spark, corpus_dir, "pages")):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search(r"(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page_id, url, text, len(text)))
    assert rows_of(queries.page_main_text(spark, corpus_dir)) == expected
