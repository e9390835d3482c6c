import html
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import random_text, with_conflicting_columns
from tests.support import create_df, collect_sorted
from tillhouse.llm.dom import PageParser
from tillhouse.llm.extraction import build_style_trees, extract_articles
from tillhouse.llm.main_text import extract_main_text
from tillhouse.llm.queries import page_articles

BODY = random_text(60)


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "page_id long, url string, html string", rows)
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("just   text", "just text"),
        ("<p>a<b>b</b> \n c&nbsp;&amp;&#233;&lt;p&gt;<p>d<br>e", "ab c &é<p>\nd\ne"),
        (
            "<P title='1>2'>1 < 2<!-- <p>no --></P><script>a='</p>'</script><style>p{}",
            "1 < 2",
        ),
        ("<ul><li>one<li>two</ul><table><tr><td>a<td>b</table>", "one\ntwo\na\nb"),
        (
            "<p>seen<span hidden>un<span>se</span>en</span><button>no</button><svg/> too",
            "seen too",
        ),
        ("<b><div>one</b> two</div></p></div>three<!-- open", "one two\nthree"),
        ("<nav>Home</nav><footer>Imprint</footer>", ""),
        (
            f"<form><h1>T</h1><p>{BODY}</p></form><form><p>Search</p></form>",
            f"T\n{BODY}",
        ),
        (
            "<header><h1>Site</h1></header>"
            "<div class='has-sidebar'><main><article><header><h1>T</h1>"
            f"<p>By me</p></header><p>{BODY}</p><div class='adSlot'>Buy</div><p><a>A link</a></p>"
            f"<ul><li><a>Share</a><li><a>Print</a></ul></article><section id='comments'><article>"
            f"{random_text(500)}</article></section></main></div>",
            f"T\n{BODY}\nA link",
        ),
        (
            f"<div><div><h1>T</h1></div><div><p>{BODY}</p></div><div><p>End</p></div></div>"
            f"<div>{9 * f'<div><p>{random_text(30)}</p></div>'}</div>",
            f"T\n{BODY}\nEnd",
        ),
    ],
)
def test_extracts_main_text_from_markup_without_style_tree(markup, text):
    assert extract_main_text(PageParser().parse(markup), {}, 0.5) == text


@pytest.mark.parametrize(
    "piece", "<div>|<b>|</x>|<a x='|<script |<!--|&#1|9".split("|")
)
def test_handles_pathological_markup_in_linear_time(piece):
    assert extract_main_text(
        PageParser().parse("start &#" + 100_000 * piece), {}, 0.5
    ).startswith("start")


def test_query_returns_article_content(spark, corpus_dir):
    def get_article_text(markup: str | None) -> str:
        inner_html = "".join(
            re.findall("<article>(.*?)</article>", markup or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    rows = pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    expected = [
        (
            r["page_id"],
            r["url"],
            get_article_text(r["html"]),
            len(get_article_text(r["html"])),
        )
        for r in rows
    ]
    assert collect_sorted(page_articles(spark, corpus_dir)) == expected


def test_style_tree_removes_boilerplate_without_markup_hints(spark, without_broadcast):
    def make_page(page_id: int) -> tuple:
        markup = (
            f"<div>{random_text(200, 'terms')}</div><div><p>{random_text(40, page_id)}</p>"
            f"<div>Read by {page_id} people. Try our app!</div><p>{random_text(9, -page_id)}</p></div>"
        )
        return page_id, f"https://News.example/{page_id}", markup

    style_trees = build_style_trees(
        create_pages_df(spark, map(make_page, range(1, 40)))
    )
    same_host_page = make_page(77)
    other_host_page = (78, "https://other.example/", make_page(78)[2])
    articles_df = extract_articles(
        create_pages_df(spark, [same_host_page, other_host_page]), style_trees
    )
    actual = dict(collect_sorted(articles_df, "page_id", "text"))
    assert actual[77] == f"{random_text(40, 77)}\n{random_text(9, -77)}"
    assert random_text(200, "terms") in actual[78]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_removes_boilerplate_from_rare_layouts_of_large_host(
    spark, setting, broadcast_bytes
):
    setting("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    layouts = 10 * [
        "<div>{terms}</div><div><h1>{title}</h1><div>Try our app!</div><p>{body}</p></div>",
        "<section><header><h1>{title}</h1></header><p>{body}</p></section>",
    ]
    layouts += 1500 * ["<article><h1>{title}</h1><p>{body}</p></article>"]
    terms = random_text(200, "terms")

    def make_case(page_id: int) -> tuple:
        title = random_text(5, (page_id, "title"))
        body = random_text(40, page_id)
        markup = layouts[page_id].format(title=title, body=body, terms=terms)
        return (page_id, "//big.example", markup), (page_id, f"{title}\n{body}")

    rows, expected = zip(*map(make_case, [0, *range(len(layouts))]))
    assert collect_sorted(
        extract_articles(create_pages_df(spark, rows)), "page_id", "text"
    ) == list(expected)


def test_extracts_articles_without_semantic_class_names(spark):
    layouts = [
        "{menu}<div class=a>{title}{body}{advert}{end}</div>{side}{thread}{foot}",
        "{foot}<div>{title}<div>{body}{advert}{end}</div>{thread}{side}</div>{menu}",
        "<table><tr><td>{menu}<td>{title}{body}{end}{thread}<td>{side}{advert}</table>{foot}",
        "<div class=b><div>{title}</div><div>{body}</div>{advert}<div>{end}</div></div>{thread}",
        "<div><h1>The Site</h1>{menu}</div><div><header>{title}</header>{body}{end}</div>{side}",
    ]

    def make_case(page_id: int) -> tuple:
        rng = random.Random(page_id)
        title, *body, end = (
            random_text(rng.randint(5, 80), (page_id, n))
            for n in range(3 + page_id % 7)
        )
        comments = "".join(
            f"<div class=c><b>reader {n}</b><p>{random_text(rng.randint(3, 300), rng.random())}</div>"
            for n in range(rng.choice([0, 2, 7]))
        )
        fragments = {
            "menu": "<ul><li><a>Home</a><li><a>News</a></ul>",
            "title": f"<h1>{title}</h1>",
            "body": "".join(f"<p>{line}</p>" for line in body),
            "end": f"<p class=d>{end}</p>",
            "advert": f"<div class=e>{random_text(12, rng.randrange(4))}</div>",
            "side": f"<div class=f><h3>See also</h3><a>{random_text(6, rng.random())}</a></div>",
            "thread": f"<div class=g><h3>{page_id} replies</h3>{comments}</div>",
            "foot": f"<div class=h>{random_text(150, 'legal')}</div>",
        }
        markup = layouts[page_id % 5].format(**fragments)
        return (page_id, f"//site{page_id % 5}.example", markup), "\n".join(
            [title, *body, end]
        )

    rows, expected = zip(*map(make_case, range(120)))
    actual = collect_sorted(
        extract_articles(create_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == list(enumerate(expected))


def test_handles_duplicate_rows_nulls_and_long_pages(spark):
    long_text = random_text(200_000)
    rows = 3 * [(1, "//a.example", f"<p>{BODY}")]
    rows += [(None, None, f"<p>{long_text}"), (2, "//a.example", None)]
    actual = collect_sorted(
        extract_articles(create_pages_df(spark, rows)), "page_id", "text"
    )
    assert actual == [(None, long_text), *3 * [(1, BODY)], (2, "")]


def test_handles_empty_input(spark):
    assert extract_articles(create_pages_df(spark, [])).isEmpty()
