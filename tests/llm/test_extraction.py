"""Test wrapper inference and article extraction. All pages defined here are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantloom.llm import queries
from grantloom.llm.extraction.content import extract_main_text
from grantloom.llm.extraction.markup import parse
from grantloom.llm.extraction.pages import extract_text, infer_wrappers, merge_wrappers
from grantloom.llm.extraction.wrappers import Pattern
from tests.comparing import to_records, rows
from tests.llm.corpus import make_random_text, read_parquet_rows

LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>x = "</p>"</script></head><body>
        <header><h1>Site</h1></header><nav><a href=/>Home</a></nav><main><article><header><h1>{title}</h1></header>
        {body}<div class="ad-slot">{noise}</div><section id="comments">{comments}</section></article></main>
        <aside><p>{noise}</aside><footer>{noise}</footer>""",
    "named": """<div id="masthead">Site</div><div class="page has-sidebar"><div class="post"><h1>{title}</h1>
        <div class="text">{body}</div></div><div class="sidebar">{noise}</div>
        <div class="comments">{comments}</div></div>""",
    "nameless": """<div><h1>Site</h1><ul><li><a href=/a>{noise}</a><li><a href=/b>News</a></ul></div>
        <div>We use cookies.</div><div><h1>{title}</h1><div><b>Subscribe</b> to our letter</div>{body}</div>
        <div>{comments}</div><div>(c) {noise}</div>""",
    "teasers": """<div class="entry-header"><h1>{title}</h1></div><div class="story">{body}</div>
        <div class="more"><article><p>{noise}</p></article><article><p>Read on</p></article></div>""",
    "headless": """<h1>Site</h1><main><h1>{title}</h1><p>{noise}</p><article>{body}</article>{comments}</main>""",
    "post-header": """<header><h1>Site</h1></header><div class=post><header><h1>{title}</h1></header>
        <div class=text>{body}</div></div><div>{comments}</div>""",
    "second-rank": """<div><h1>Site</h1></div><div class=content-sidebar-wrap><div class=post><h2>{title}</h2>
        <div class=text>{body}</div></div><div class=sidebar><h2>Recent</h2><p>{noise}</div></div>""",
    "one-division": """<div><h1>Site</h1><h2>{title}</h2>{body}<p>We use cookies.</div>""",
    "discussion": """<article><h1>{title}</h1><section id=discussion>{body}</section>
        <section id=related><h2>Related</h2><ul><li><a href=/r>{noise}</a></ul></section>
        <section id=responses><h2>Responses</h2>{comments}</section></article>""",
    "cryptic": """<table><tr><td class=xa><a href=/>{noise}</a><td class=xb><div class=xq><h1>{title}</h1></div>
        <div class=xc>{body}<ul><li><a href=/n>{noise}</a></ul></div><div class=xd>{comments}</div></table>""",
}


def make_site_pages(layout: str) -> list[tuple[str, str]]:
    """Return (HTML, expected article text) pairs. Some articles are much shorter than their comment sections."""
    pages = []
    for n in range(14):
        blocks = [
            make_random_text(n, 4),
            *(
                make_random_text(50 * n + k, 3 if n == 4 else 60)
                for k in range(1 + n % 4)
            ),
        ]
        comments = "".join(
            f"<div><p>{make_random_text(900 + 9 * n + k, 25)}</p></div>"
            for k in range(n % 5)
        )
        body = "".join(f"<p>{block}" for block in blocks[1:])
        page = LAYOUTS[layout].format(
            title=blocks[0],
            body=body,
            noise=make_random_text(700 + n, 8),
            comments=comments,
        )
        pages.append((page, "\n\n".join(blocks)))
    return pages


def induce_wrapper(*pages: str) -> Pattern:
    wrapper, *others = (Pattern.of(parse(page)) for page in pages)
    for other in others:
        wrapper.absorb(other)
    return Pattern.loads(wrapper.dumps())


def name(number: int) -> str:
    """Return a unique CSS class name for a number. Use letters because digits do not distinguish labels."""
    return "x" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def make_menu_html(item_ids: range) -> str:
    return (
        "<ul>"
        + "".join(f"<li class={name(n)}><a href=/{n}>{name(n)}</a>" for n in item_ids)
        + "</ul>"
    )


def make_crawl_df(spark, pages: list[str]):
    return spark.createDataFrame(
        [("//a.example", page) for page in pages], "url string, html string"
    )


def infer_wrapper(pages_df) -> Pattern:
    ((_, wrapper),) = rows(infer_wrappers(pages_df))
    return Pattern.loads(wrapper)


def test_mismatches_generalize_to_slots_optionals_and_repetitions():
    wrapper = induce_wrapper(
        "<h1>Books</h1><h2>Ann</h2><dl><dt>Title<dd>One</dl>",
        "<h1>Books</h1><h2>Bob</h2><pre>new</pre><dl><dt>Title<dd>Two<dt>Title<dd>Three</dl>",
    )
    titles_pattern = "<dl>((<dt>#fixed</>)?(<dd>#slot</>)?)+</>"
    assert (
        str(wrapper)
        == f"<body><h1>#fixed</><h2>#slot</>(<pre>#fixed</>)?{titles_pattern}</>"
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_articles_with_merged_partial_wrappers(layout):
    pages, articles = zip(*make_site_pages(layout))
    wrapper = induce_wrapper(*pages[5:])
    wrapper.absorb(induce_wrapper(*pages[:5]))
    assert tuple(extract_main_text(parse(page), wrapper) for page in pages) == articles


@pytest.mark.parametrize(
    "page, text",
    [
        (
            "<article><p>a &amp;amp; b&#233;&#x41; &lt;p&gt;<br>c\n\t d<p><b>e</b>f 1 < 2",
            "a &amp; béA <p> c d\n\nef 1 < 2",
        ),
        (
            '<P title="a>b">One<!-- <p>no --> two</P><style>p{}</style><p hidden>no</p><script>no',
            "One two",
        ),
        ("<form><main><p>Inside</p><form><p>Sign in</form></main></form>", "Inside"),
        (
            "<article><p>Story</p><article><p>A much longer reply</p></article></article>",
            "Story",
        ),
        ("<nav>Menu</nav><article></article><div>Left over</div>", ""),
        (
            "<div class=a><h1>Title</h1><div>The longest part</div><div>End</div></div>",
            "Title\n\nThe longest part\n\nEnd",
        ),
        (
            "<h2 id=related-work>Related work</h2><p>Text</p><div id=related>More</div>",
            "Related work\n\nText",
        ),
        (
            "<article><header><h2>Title</h2></header><p>Text</p><footer>Tags</footer></article>",
            "Title\n\nText",
        ),
        (
            "<p>One <span class=ad>Buy <span>this</span> now</span> two <button>Go</button><input>three",
            "One two three",
        ),
        ("<p>One <x-term>odd</x-term> <blink>ta</blink>g", "One odd tag"),
        ("<pre>x = 1 <span class=comment># why</span></pre>", "x = 1 # why"),
        (
            "<form id=form1><h1>Title</h1><p>Text</p><div class=sidebar>Longer text</div></form>",
            "Title\n\nText",
        ),
        ("<div class=a><p>Even one</div><div class=b><p>Even two</div>", "Even one"),
        ("just text", "just text"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(15),
)
def test_extracts_text_from_single_page(page, text):
    assert (
        extract_main_text(parse(page), induce_wrapper(page, page, page, page, page))
        == text
    )


@pytest.mark.parametrize("depth", [60, 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    replies = "<article><p>A much longer reply" * depth + "</article>" * depth
    article = f"<article><p>Story<div class=comments><p>A remark</div>{replies}<p>End</article>"
    page = (
        "<div>" * depth
        + f"<nav><p>Menu</nav>{article}"
        + "<footer><p>Small print" * depth
    )
    assert extract_main_text(parse(page), induce_wrapper(page, page)) == "Story\n\nEnd"


@pytest.mark.parametrize("layout", LAYOUTS)
def test_unclosed_outer_divs_do_not_affect_extraction(layout):
    pages, articles = zip(
        *(("<div>" * 1200 + page, article) for page, article in make_site_pages(layout))
    )
    wrapper = induce_wrapper(*pages)
    assert tuple(extract_main_text(parse(page), wrapper) for page in pages) == articles


def test_wrapper_size_is_bounded_for_dissimilar_pages_without_losing_text(spark):
    def make_page(seed: int) -> str:
        return "<article>" + "".join(
            f"<p class={word}>{word}" for word in make_random_text(seed, 60).split()
        )

    wrapper = infer_wrapper(
        make_crawl_df(spark, [make_page(seed) for seed in range(30)])
    )
    assert len(list(wrapper.walk())) <= 1000
    assert (
        extract_main_text(parse(make_page(7)), wrapper).split("\n\n")
        == make_random_text(7, 60).split()
    )


def test_element_seen_once_still_separates_adjacent_slots(spark):
    layout = "<article><li><a href=/>Home</a><li><a href=/n>News</a></li><h2 class={}>{}</h2><li>{}</li><p>{}</article>"
    articles = [
        [
            make_random_text(n, 2),
            make_random_text(10 + n, 5),
            make_random_text(20 + n, 40),
        ]
        for n in range(3)
    ]
    pages_df = make_crawl_df(
        spark, [layout.format(name(n), *blocks) for n, blocks in enumerate(articles)]
    )
    assert rows(extract_text(pages_df), "text") == sorted(
        ("\n\n".join(blocks),) for blocks in articles
    )


def test_extracts_articles_regardless_of_template_size(spark):
    base_pages = make_site_pages("nameless")
    large_pages = [
        (page.replace("<ul>", make_menu_html(range(600)) + "<ul>", 1), article)
        for page, article in base_pages
    ]
    pages_by_host = {
        "a": large_pages,
        "b": base_pages * 80 + large_pages,
        "c": base_pages,
    }
    cases = [
        (f"//{host}.example/{n}", *case)
        for host, pages in pages_by_host.items()
        for n, case in enumerate(pages)
    ]
    result_df = extract_text(
        spark.createDataFrame(cases, "url string not null, html string, article string")
    )
    assert rows(result_df, "url", "text") == sorted(
        (url, article) for url, _, article in cases
    )


def test_template_late_in_input_is_learned_from_all_its_pages(spark):
    early_pages = [make_menu_html(range(495))] * 100
    late_cases = make_site_pages("nameless") * 5
    pages_df = make_crawl_df(
        spark, early_pages + [page for page, _ in late_cases]
    ).coalesce(1)
    wrapper = infer_wrapper(pages_df)
    assert [extract_main_text(parse(page), wrapper) for page, _ in late_cases] == [
        article for _, article in late_cases
    ]


def test_patterns_that_recur_only_across_partial_wrappers_keep_their_statistics(
    spark, monkeypatch
):
    monkeypatch.setattr("grantloom.llm.extraction.pages._PAGES_PER_SHARE", 4)
    menus = [
        make_menu_html(range(400 * n, 400 * n + 400)).replace("href", "name")
        for n in range(32)
    ]
    pages = [f"{menu}<p>{variant}" for menu in menus for variant in ("first", "second")]
    wrapper = infer_wrapper(make_crawl_df(spark, pages).coalesce(1))
    assert [item.count for item in wrapper.children[0].children] == [2] * 12_800
    assert wrapper.children[0].size == 2 * sum(len(name(n)) for n in range(12_800))


def test_detects_repetition_of_twelve_block_record():
    def make_page(num_records: int) -> str:
        blocks = (
            f"<p class={name(k)}>{make_random_text(12 * n + k, 3)}"
            for n in range(num_records)
            for k in range(12)
        )
        return f"<h1>List</h1>{''.join(blocks)}<pre>End"

    record_pattern = "".join(f"(<p.{name(k)}>#slot</>)?" for k in range(12))
    for record_counts in [(1, 2), (5, 3)]:
        assert (
            str(induce_wrapper(*map(make_page, record_counts)))
            == f"<body><h1>#fixed</>({record_pattern})+<pre>#fixed</></>"
        )


def test_runtime_scales_linearly_with_sibling_count():
    def measure_cpu_seconds(width: int) -> float:
        pages = [
            "".join(f"<div><p>{n} {k}</div><h2>{k}</h2>" for k in range(width + n))
            for n in range(3)
        ]
        start_time = time.process_time()
        extract_main_text(parse(pages[0]), induce_wrapper(*pages)), extract_main_text(
            parse(pages[0]), induce_wrapper(pages[0])
        )
        return time.process_time() - start_time

    assert measure_cpu_seconds(8000) < 24 * measure_cpu_seconds(1000)


def make_random_site_pages(seed: int, num_pages: int) -> list[tuple[str, str]]:
    """Return (HTML, expected article text) pairs for a random template, with varied article block types."""
    rng = random.Random(seed)
    container = rng.choice(
        [
            "<article>{}</article>",
            "<main><div>{}</div></main>",
            "<div>{}</div>",
            "<div class=story>{}</div>",
            "<form id=form1>{}</form>",
            "<div class=content-sidebar-wrap>{}<div class=sidebar><p>NOISE</div></div>",
            "<table><tr><td><a href=/>Home</a><td>{}</table>",
        ]
    )
    notice = rng.choice(
        [
            "<p>We use cookies.</p>",
            "<div>Share this page</div>",
            "<ul><li>Print<li>Save</ul>",
            "",
        ]
    )
    boilerplate = [
        make_menu_html(range(rng.randint(3, 40))),
        "<header><h1>Site</h1></header>",
        "<div class=ad>NOISE</div>",
        "<div><p>All rights reserved.</p></div>",
        "<aside><h2>More</h2><p>NOISE</aside>",
        "<footer>NOISE</footer>",
        "<div id=comments><p>NOISE<p>NOISE</div>",
        "<form><p>Sign in <input></form>",
    ]
    prefix, suffix = ("".join(rng.sample(boilerplate, 3)) for _ in "ab")

    def make_text(num_words: int) -> str:
        return make_random_text(rng.getrandbits(32), num_words)

    def make_section() -> tuple[str, list[str]]:
        choices = [
            ("<p>{}</p>", [make_text(40)]),
            ("<h2>{}</h2><p>{}</p>", [make_text(3), make_text(30)]),
            (
                "<h2>{}</h2><ul><li>{}<li>{}<li>{}</ul>",
                ["Needs", *rng.sample("salt egg oil rye jam".split(), 3)],
            ),
            (
                "<table><tr><th>{}<tr><td>{}<td>{}</table>",
                ["Fits", *map(rng.choice, (["Yes", "No"], "0123456789"))],
            ),
            ("<p><x-term>{}</x-term><span class=ad>NOISE</span></p>", [make_text(20)]),
            (
                "<section id=aim><h2>{}</h2><p>{}</section><section id=discussion><h2>{}</h2><p>{}</section>",
                ["Aim", make_text(9), "Discussion", make_text(9)],
            ),
        ]
        markup, blocks = rng.choices(choices, [6, 2, 2, 2, 1, 1])[0]
        return markup.format(*blocks), blocks

    pages = []
    for page_index in range(num_pages):
        title, lead = make_text(4), make_text(40)
        sections = [
            make_section()
            for _ in range({0: 30, 1: 31, 2: 500}.get(page_index) or rng.randint(0, 6))
        ]
        body = f"<h1>{title}</h1><p>{lead}</p>{''.join(markup for markup, _ in sections)}{notice}"
        page = re.sub(
            "NOISE",
            lambda _: make_text(12),
            f"{prefix}{container.format(body)}<div>(c) NOISE</div>{suffix}",
        )
        pages.append(
            (
                page,
                "\n\n".join(
                    [
                        title,
                        lead,
                        *(block for _, blocks in sections for block in blocks),
                    ]
                ),
            )
        )
    return pages


@pytest.mark.parametrize("seed", range(60))
def test_extracts_expected_articles_from_random_templates(seed):
    pages, articles = zip(*make_random_site_pages(seed, 9))
    wrapper = induce_wrapper(*random.Random(seed).sample(pages, 9))
    assert tuple(extract_main_text(parse(page), wrapper) for page in pages) == articles


def test_large_hosts_extract_correctly_and_wrappers_are_independent_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("grantloom.llm.extraction.pages._PAGES_PER_SHARE", 90)
    cases = [
        (f"//{seed}.example/{n}", *case)
        for seed in range(8)
        for n, case in enumerate(make_random_site_pages(seed, 400))
    ]
    result_df = extract_text(
        spark.createDataFrame(cases, "url string, html string, article string")
    )
    assert [
        row["url"] for row in to_records(result_df) if row["text"] != row["article"]
    ] == [] and result_df.count() == len(cases)

    rng = random.Random(0)
    tokens = "<div>|</div>|<p>|<h1>|<li>|<ul>|</ul>|<div class=a>|one|two|three".split(
        "|"
    )
    malformed_df = make_crawl_df(
        spark, ["".join(rng.choices(tokens, k=40)) for _ in range(300)]
    )
    assert (
        len(
            {
                tuple(rows(infer_wrappers(malformed_df.repartition(num_partitions))))
                for num_partitions in (1, 4, 16)
            }
        )
        == 1
    )


def test_preserves_article_text_when_host_pages_are_near_duplicates():
    blocks = [
        [
            make_random_text(0, 4),
            make_random_text(1, 50),
            make_random_text(2 + n % 2, 9),
        ]
        for n in range(6)
    ]
    pages = [
        "<div class=ad>{}</div><article><h1>{}</h1><p>{}<p>{}".format(n, *texts)
        for n, texts in enumerate(blocks)
    ]
    assert [
        extract_main_text(parse(page), induce_wrapper(*pages)).split("\n\n")
        for page in pages
    ] == blocks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                "<div>|</div>|<p>|<h1>|<li>|<ul>|</ul>|<article>|<a href=x>|</a>|one|two|<|&".split(
                    "|"
                )
            ),
            max_size=80,
        ).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_alignment_and_extraction_handle_malformed_html(pages):
    wrapper = induce_wrapper(*pages)
    text_nodes = [
        element for page in pages for element in parse(page).walk() if element.text
    ]
    slots = [pattern for pattern in wrapper.walk() if pattern.label == "#text"]
    assert sum(slot.count for slot in slots) == len(text_nodes)
    assert sum(slot.size for slot in slots) == sum(
        element.size for element in text_nodes
    )
    assert all(
        isinstance(extract_main_text(parse(page), wrapper), str) for page in pages
    )


def test_extract_text_uses_per_host_wrappers_and_handles_edge_cases(spark):
    long_article = [make_random_text(seed, 20) for seed in range(5000)]
    cases = [
        (f"https://{layout.upper()}.example:80/a", *page)
        for layout in LAYOUTS
        for page in make_site_pages(layout)
    ]
    cases += [
        (None, None, ""),
        ("", "", ""),
        ("%%", "<p>Twin", "Twin"),
        ("%%", "<p>Twin", "Twin"),
    ]
    cases.append(
        (
            "//long.example",
            "<p>".join(["<article>", *long_article]),
            "\n\n".join(long_article),
        )
    )
    schema = "url string, html string, page string, text int, host int"
    pages_df = spark.createDataFrame([(*case, 1, 2) for case in cases], schema)
    actual = to_records(extract_text(pages_df))
    assert len(actual) == len(cases) and all(
        row["text"] == row["page"] and row["host"] == 2 for row in actual
    )
    empty_wrappers_df = infer_wrappers(pages_df.limit(0))
    assert extract_text(pages_df.limit(0)).isEmpty()
    assert rows(
        extract_text(pages_df.filter("url = '%%'"), empty_wrappers_df), "text"
    ) == [("Twin",), ("Twin",)]


def test_merge_wrappers_is_order_independent(spark):
    pages = [page for layout in LAYOUTS for page, _ in make_site_pages(layout)]
    partial_wrappers = [
        (host, induce_wrapper(page).dumps())
        for host in ("a.example", "b.example")
        for page in pages
    ]
    schema = "host string, wrapper string"
    merged = rows(merge_wrappers(spark.createDataFrame(partial_wrappers, schema)))
    assert merged == rows(
        merge_wrappers(
            spark.createDataFrame(partial_wrappers[::-1], schema).repartition(5)
        )
    )
    assert [Pattern.loads(wrapper).count for _, wrapper in merged] == [len(pages)] * 2


def test_supplied_page_text_matches_article_element(spark, supplied_dir):
    def extract_article_text(page: str) -> str:
        parts = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<br?>", " ", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (page["page_id"], text := extract_article_text(page["html"]), len(text))
        for page in read_parquet_rows(supplied_dir, "pages")
    ]
    assert rows(
        queries.page_texts(spark, supplied_dir), "page_id", "text", "n_chars"
    ) == sorted(expected)
