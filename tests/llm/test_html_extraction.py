"""Tests for per-host wrapper induction and main text extraction. All pages are synthetic."""

import collections
import html
import random
import re

import pytest
from pyspark.sql.functions import lit

from basketcast.llm import html_extraction, queries
from basketcast.llm.html_extraction import extract_main_text, infer_wrappers
from basketcast.llm.html_tokens import parse_page
from basketcast.llm.main_text import BlockFrequencies, select_main_text, block_checksums
from basketcast.llm.wrappers import Term
from basketcast.queries.data_folder import load
from basketcast.session import create_small_df
from tests.llm.support import generate_text
from tests.support import assert_same_rows


def build_wrapper(*pages):
    wrapper = Term.of(parse_page(pages[0]))
    for page in pages[1:]:
        wrapper.absorb(Term.of(parse_page(page)))
    return Term.unpack(wrapper.pack())


def build_wrapper_evidence(*pages):
    block_counts = collections.Counter(
        checksum for page in pages for checksum in block_checksums(parse_page(page))
    )
    frequent_blocks = {
        checksum: count
        for checksum, count in block_counts.items()
        if 2 * count > len(pages)
    }
    return build_wrapper(*pages), BlockFrequencies(len(pages), frequent_blocks)


def unmarked_page(seed):
    """Return the HTML and expected article text of a page without semantic markup.

    The article can only be identified by comparing the page with others from the same host.
    """
    rng = random.Random(seed)
    blocks = [
        generate_text(5, seed),
        *(
            generate_text(rng.randint(3, 90), rng.random())
            for _ in range(rng.randint(1, 6))
        ),
    ]
    menu = "".join(
        f"<li><a href='/{n}'>{generate_text(1, rng.random())}</a>"
        for n in range(rng.randint(2, 6))
    )
    comments = "".join(
        f"<div class=r><div class=w>{generate_text(1, rng.random())}</div><p>{generate_text(40, rng.random())}</div>"
        for _ in range(rng.randrange(4))
    )
    markup = (
        f"<div class=a>Daily Example</div><ul class=b>{menu}</ul><div class=c><p>{generate_text(300, 'fixed')}</div>"
        f"<div class=d><div class='e e-{seed}'><h1>{blocks[0]}</h1><div class=f>Tell your friends about us.</div>"
        f"{''.join(f'<p>{block}' for block in blocks[1:])}</div><div class=g>{comments}</div></div>"
        + f"<div class=h>{generate_text(8, rng.random())}</div>" * (seed % 2)
    )
    return markup, "\n\n".join(blocks)


def make_host_pages_df(spark, markups):
    rows = [
        {"page_id": page_id, "url": f"//example.org/{page_id}", "html": markup}
        for page_id, markup in enumerate(markups)
    ]
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(4)


def extract_texts(pages_df, wrappers_df=None):
    return [
        row.text for row in sorted(extract_main_text(pages_df, wrappers_df).collect())
    ]


def test_mismatches_become_slots_optionals_and_repeated_groups():
    wrapper = build_wrapper(
        "<h1>Shop</h1><dl><dt>a<dd>1</dl><p>x</p>",
        "<h1>Shop</h1><h2>Sale</h2><dl><dt>b<dd>2<dt>c<dd>3</dl>",
        "<h1>Shop</h1><dl><dt>d<dd>4</dl><p>y<p>z",
    )
    assert wrapper.expression() == (
        "<h1> #constant </h1> (<h2> #constant </h2>)? <dl> (<dt> #slot </dt> <dd> #slot </dd>)+ </dl> (<p> #slot </p>)*"
    )


@pytest.mark.parametrize(
    ("markup", "expected"),
    [
        ("just  text, 1 < 2 &amp;amp; &#x1F600;&eacute;", "just text, 1 < 2 &amp; 😀é"),
        (
            "<P title='a>b'>un<B>bro</B>ken<br>line\n<p>on<!-- <p>no --><script>'</p>'</script>",
            "unbroken line\n\non",
        ),
        (
            "<title>t</title><header>h</header><p>a <span class=ad>x</span><button>y</button>b<aside>s</aside>",
            "a b",
        ),
        (
            "<article><h1>t</h1><form>f</form><ul><li>a<li>b</ul><p id=userComments>c</article>z",
            "t\n\na\n\nb",
        ),
        (
            "<form><div class=has-sidebar><h1>t</h1><p>a</p></div><div class=sidebar>s</div></form>",
            "t\n\na",
        ),
        (
            "<article><p><a href=x>a link</a><p>same<p>same<p hidden>h</article>",
            "a link\n\nsame\n\nsame",
        ),
        ("<nav>menu</nav><div class=ad>buy</div><article></article><footer>end", ""),
        ("</div></p><p>cut off <a href='", "cut off"),
        (
            "<div class=has-sidebar><main><p>a whole story</main><div class=sidebar>s</div></div>end",
            "a whole story",
        ),
        (
            "<div class=header><h1>Site</h1></div><div><p>the story<p>goes on</div>",
            "the story\n\ngoes on",
        ),
        (
            "<article><p>a<h2 id=related-work>Related work</h2><p>b</article>",
            "a\n\nRelated work\n\nb",
        ),
        (
            "<article><pre>x = 1 <span class=comment># one</span></pre></article>",
            "x = 1 # one",
        ),
        ("<div>" * 5_000 + "deep", "deep"),
        ("<article>" + "<p>many" * 30_000, "\n\n".join(["many"] * 30_000)),
        (
            "<div>" * 100
            + "<article><p>a<div class=comments><div>b</div><p>c</div><p>d</article>e",
            "a\n\nd",
        ),
        (
            "<article><p>a<div class=comments>"
            + "<div>b" * 300
            + "</div>" * 300
            + "<p>c</div><p>d",
            "a\n\nd",
        ),
        (
            "<article><p>a<section id=market-share><h2>b</h2><p>c</section><div class=related-posts><p>d",
            "a\n\nb\n\nc",
        ),
        (
            "<article><p>a<div class=wp-block-comments><p>b</div><div class=my-share><a href=x>c</a></div>",
            "a",
        ),
        (
            "<article><table><tr><th>Name<th>Year<tr><td><a href=x>Ada</a><td>1815",
            "Name\n\nYear\n\nAda\n\n1815",
        ),
    ],
    ids=range(19),
)
def test_extracts_main_text_from_single_and_duplicated_pages(markup, expected):
    assert select_main_text(parse_page(markup), None) == expected
    assert (
        select_main_text(parse_page(markup), *build_wrapper_evidence(*[markup] * 6))
        == expected
    )


def test_free_form_articles_keep_all_blocks():
    rng = random.Random(1)
    block_templates = [
        "<p>{}</p>",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    articles = [
        [generate_text(6, rng.random()) for _ in range(rng.randint(1, 25))]
        for _ in range(150)
    ]
    pages = [
        "<article>"
        + "".join(rng.choice(block_templates).format(block) for block in blocks)
        for blocks in articles
    ]
    wrapper = build_wrapper(*pages[:70])
    wrapper.absorb(build_wrapper(*pages[70:]))
    assert [select_main_text(parse_page(page), wrapper) for page in pages] == [
        "\n\n".join(blocks) for blocks in articles
    ]


def test_blocks_unique_to_duplicated_page_are_not_boilerplate():
    def make_page(seed, extra=""):
        return f"<article><h1>{generate_text(4, seed)}</h1><div>Tell your friends.</div><p>{generate_text(60, -seed)}</p>{extra}"

    duplicate_page = make_page(
        1, "<ul><li>flour</ul><blockquote>so they say</blockquote>"
    )
    text = select_main_text(
        parse_page(duplicate_page),
        *build_wrapper_evidence(*map(make_page, range(2, 22)), *[duplicate_page] * 10),
    )
    assert text.split("\n\n") == [
        generate_text(4, 1),
        generate_text(60, -1),
        "flour",
        "so they say",
    ]


@pytest.mark.parametrize(
    "around",
    ["", "<!-- {0} --><div class=ad>offer {0}</div><ul><li><a href=x>see {0}</a></ul>"],
)
def test_duplicates_that_outnumber_other_pages_keep_their_blocks(spark, around):
    def make_page(seed, extra=""):
        return f"<article><h1>{generate_text(4, seed)}</h1><div>Tell your friends.</div><p>{generate_text(60, -seed)}</p>{extra}"

    markups = [
        *map(make_page, range(2, 22)),
        *[make_page(1, "<ul><li>flour</ul><blockquote>so they say</blockquote>")] * 21,
    ]
    pages_df = make_host_pages_df(
        spark, [around.format(i) + markup for i, markup in enumerate(markups)]
    )
    duplicate_text, *unique_texts = (
        f"{generate_text(4, seed)}\n\n{generate_text(60, -seed)}"
        for seed in range(1, 22)
    )

    wrappers_df = infer_wrappers(pages_df)

    assert (
        extract_texts(pages_df, wrappers_df)
        == unique_texts + [f"{duplicate_text}\n\nflour\n\nso they say"] * 21
    )
    assert [row.n_pages for row in wrappers_df.collect()] == [21]


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_wrappers_find_articles_without_semantic_markup(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    cases = [
        (seed, f"https://Example.org:80/{seed}", *unmarked_page(seed))
        for seed in [*range(40), 1]
    ]
    cases += [
        (None, None, "<p>no url", "no url"),
        (50, "::", "", ""),
        (51, "http://example.org", None, ""),
    ]
    rows = [
        {"page_id": page_id, "url": url, "html": markup}
        for page_id, url, markup, _ in cases
    ]
    pages_df = create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).repartition(4)

    result_df = extract_main_text(
        pages_df.withColumns({"host": lit(1), "text": lit(2)})
    )

    assert_same_rows(
        result_df,
        [
            {"page_id": page_id, "url": url, "text": text}
            for page_id, url, _, text in cases
        ],
    )
    assert select_main_text(parse_page(cases[1][2]), None) != cases[1][3]


@pytest.mark.parametrize(
    "entry",
    [
        "<li><a href=x>entry {}</a>",
        "<li>entry {}",
        "<li><div>{}</div><div>pieces</div>",
    ],
)
def test_large_static_menu_does_not_affect_extracted_text(entry):
    menu = f"<ul class=m>{''.join(map(entry.format, range(1_500)))}</ul>"
    cases = [(menu + markup, text) for markup, text in map(unmarked_page, range(12))]
    evidence = build_wrapper_evidence(*(markup for markup, _ in cases))
    assert [select_main_text(parse_page(markup), *evidence) for markup, _ in cases] == [
        text for _, text in cases
    ]


def test_large_pages_with_same_layout_share_single_wrapper(spark):
    menu = f"<ul class=m>{''.join(f'<li><a href=x>entry {i}</a>' for i in range(1_500))}</ul>"
    markups, texts = zip(*map(unmarked_page, range(20)), strict=True)
    pages_df = make_host_pages_df(spark, [menu + markup for markup in markups])
    wrappers_df = infer_wrappers(pages_df)
    assert extract_texts(pages_df, wrappers_df) == list(texts)
    assert [row.n_pages for row in wrappers_df.collect()] == [20]


def test_alignment_skips_arbitrarily_long_insertion():
    insertion = "".join(f"<x{i}>a</x{i}>" for i in range(2_500))
    assert (
        build_wrapper("<p>end", f"{insertion}<p>end")
        .expression()
        .endswith(")? <p> #constant </p>")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [1 << 20, 0])
def test_host_with_many_layouts_is_partitioned_without_losing_layouts(
    spark, monkeypatch, set_limits, max_broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    set_limits(minSliceRows=100)
    cases = []
    for seed in [*range(9 * 25), *[3] * 30]:
        markup, text = unmarked_page(seed)
        menu = "".join(f"<li><a href=x>entry {i}</a>" for i in range(100))
        cases.append((f"<x{seed % 25}><ul class=m>{menu}</ul>{markup}", text))
    pages_df = make_host_pages_df(spark, [markup for markup, _ in cases])
    pages_df = pages_df.union(spark.sql("SELECT 999L, NULL, '<p>no url'"))

    wrappers_df = infer_wrappers(pages_df)

    assert extract_texts(pages_df, wrappers_df) == [
        *(text for _, text in cases),
        "no url",
    ]
    assert sorted(row.part for row in wrappers_df.collect()) == [0, 1, 2, 3]


def test_repeating_patterns_of_any_length_become_repeated_groups():
    pattern = "".join(f"<x{i}>a</x{i}>" for i in range(9))
    assert (
        build_wrapper(*(pattern * n_repeats for n_repeats in range(1, 31))).size()
        == 2 + 2 * 9
    )


@pytest.mark.parametrize("tag", ["article", "div"])
def test_keeps_shared_table_headers_linked_cells_and_sections_with_boilerplate_like_ids(
    tag,
):
    def make_page(seed):
        blocks = [
            generate_text(30, seed),
            "Name",
            "Year",
            generate_text(2, seed),
            str(seed),
            "Related work",
            generate_text(20, -seed),
        ]
        layout = "<p>{}<table><tr><th>{}<th>{}<tr><td><a href=x>{}</a><td>{}</table>"
        layout += "<section id=related-work><h2>{}<p>{}"
        cookie_notice = "<section class=cookie-law><p>We like biscuits.</section>"
        return f"<{tag}>{cookie_notice}{layout.format(*blocks)}", "\n\n".join(blocks)

    markups, texts = zip(*map(make_page, range(1, 21)), strict=True)
    evidence = build_wrapper_evidence(*markups)
    assert [
        select_main_text(parse_page(markup), *evidence) for markup in markups
    ] == list(texts)


def test_near_duplicate_content_is_not_treated_as_boilerplate():
    def make_page(seed, extra=""):
        return f"<article><h1>{generate_text(4, seed)}</h1><div>Tell your friends.</div><p>{generate_text(60, -seed)}</p>{extra}"

    near_duplicates = [
        f"<div>{generate_text(2, i)}</div>"
        + make_page(1, "<ul><li>flour</ul><blockquote>so they say")
        for i in range(21)
    ]
    text = select_main_text(
        parse_page(near_duplicates[0]),
        *build_wrapper_evidence(*map(make_page, range(2, 22)), *near_duplicates),
    )
    assert text.split("\n\n") == [
        generate_text(4, 1),
        generate_text(60, -1),
        "flour",
        "so they say",
    ]


def test_host_partitioning_does_not_change_extracted_text(spark, monkeypatch):
    articles = [
        [generate_text(30, seed), "flour" if seed % 25 < 8 else generate_text(2, -seed)]
        for seed in range(200)
    ]
    layout = "<x{0}>menu</x{0}><article><div>Tell your friends.</div><p>{1}<ul><li>{2}"
    pages_df = make_host_pages_df(
        spark,
        [layout.format(i % 25 // 8, *blocks) for i, blocks in enumerate(articles)],
    )
    for max_terms, n_parts in ((2_000, 1), (2, 13)):
        monkeypatch.setattr(html_extraction, "MAX_TERMS", max_terms)
        monkeypatch.setattr(html_extraction, "PART_PAGES", 16)
        wrappers_df = infer_wrappers(pages_df)
        assert wrappers_df.count() == n_parts
        assert extract_texts(pages_df, wrappers_df) == [
            "\n\n".join(blocks) for blocks in articles
        ]


def test_extraction_query_matches_template_specific_regex_reference(spark, data):
    def extract_with_regex(page):
        blocks = re.split(
            "</?(?:h1|p)>",
            re.search("(?s)<article>(.*)</article>", page.html)[1].replace("<br>", " "),
        )
        blocks = [
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        ]
        text = "\n\n".join(filter(None, blocks))
        return {
            "page_id": page.page_id,
            "url": page.url,
            "text": text,
            "n_chars": len(text),
        }

    assert_same_rows(
        queries.html_extraction(spark, data),
        list(map(extract_with_regex, load(spark, data, "pages").collect())),
    )


def test_ignores_unmatched_end_tags_and_keeps_all_words_in_malformed_html():
    assert (
        select_main_text(
            parse_page("<article><p>a<div>b</div></p></div><p>c</article>d"), None
        )
        == "a\n\nb\n\nc"
    )
    rng = random.Random(2)
    tags = "p div li ul td tr table h2 b section dl dt".split()
    fragments = [
        *(f"<{tag}>" for tag in tags * 2),
        *(f"</{tag}>" for tag in tags),
        *[" {} "] * 12,
    ]
    layouts = [
        "<article>" + "".join(rng.choices(fragments, k=rng.choice([10, 60, 600])))
        for _ in range(60)
    ]
    words_by_page = [
        [f"w{i}x{position}" for position in range(layout.count("{}"))]
        for i, layout in enumerate(layouts)
    ]
    pages = [layout.format(*words) for layout, words in zip(layouts, words_by_page)]
    evidence = build_wrapper_evidence(*pages)
    assert [
        select_main_text(parse_page(page), *evidence).split() for page in pages
    ] == words_by_page
