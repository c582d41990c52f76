"""Tests for wrapper inference and main text extraction on synthetic pages with known articles."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playtally.llm import html_extraction, wrappers
from playtally.llm.html_article import extract_article_text
from playtally.llm.html_extraction import (
    extract_main_text,
    extract_host,
    infer_wrappers,
)
from playtally.llm.html_tokens import tokens
from playtally.llm.wrappers import Pattern
from tests.llm.samples import LONG_TEXT, prose, with_clashing_columns
from tests.support import assert_rows_equal

LAYOUTS = {
    "semantic": """<header><h1>Site</h1><nav>{menu}</nav></header>
        <div class=cookie-bar>{noise}</div>
        <main><article><header><h1>{title}</h1></header>{body}<div class="ad">{noise}</div>
        <footer>{noise}</footer><section id=comments>{comments}</section></article>
        <aside><article><p>{noise}</article></aside></main><footer>{noise}</footer>""",
    "meaningless names": """<div class=k>{menu}</div><div class=l><div class=m><h1>{title}</h1>
        <div class=n>{body}<div class=o>Tell your friends about it</div></div>{comments}</div>
        <div class=q><h3>Elsewhere</h3>{menu}</div></div><div class=r>{notice}</div>""",
    "no names": """<div>{menu}</div><div><p>{notice}</p></div><div><h1>{title}</h1>{body}</div>
        <div>{comments}</div><div>{noise}</div>""",
    "table": """<table><tr><td colspan=2>{notice}
        <tr><td>{menu}<td><h2>{title}</h2>{body}</table>""",
    "grid": """<div class=col-12><p>{notice}</div><div class=col-8><h2>{title}</h2>
        <div class=text>{body}</div></div><div class=col-4><p>{noise}</div>{comments}""",
    "inside a form": """<form><div id=menu>{menu}</div><div class="page has-sidebar">
        <h1>{title}</h1>{body}</div><div id=sideBar><p>{noise}</div></form>""",
    "comments within": "<article><h1>{title}</h1>{body}<div class=k>{comments}</div></article>",
    "counted comments": "<article><h1>{title}</h1>{body}<h3>{count} Comments</h3>{remarks}",
    "announced comments": "<div class=k><h1>{title}</h1>{body}<h3>Kommentare</h3>{remarks}</div>",
    "nested articles": "<article><h1>{title}</h1>{body}<section>{teasers}</section></article>",
    "comments as long": "<div class=k><h1>{title}</h1>{body}</div><div class=l>{remarks}</div>",
    "marked teasers": "<div class=k><h1>{title}</h1>{body}</div><div class=l>{teasers}</div>",
    "sections": """<main><section class=k><h1>{title}</h1>{body}</section>
        <section class=l>{comments}</section></main>""",
    "generated names": """<h1>{title}</h1><div class=c4ad1f id=p{serial}>{body}
        <div>Tell your friends about it</div></div><div class=k><p>{noise}</div>""",
    "inline adverts": """<article><h1>{title}<span hidden>{noise}</span></h1>
        <ins class=adsbygoogle>{noise}</ins>{body}<a class=share href=/>{noise}</a></article>""",
    "attributes": """<article><h1>{title}</h1>{body}<div aria-label=Advertisement>{noise}</div>
        <div data-ad-slot=1>{noise}</div><div role=alert>{noise}</div></article>""",
    "custom elements": """<site-header>{noise}</site-header><h1>{title}</h1>{body}
        <site-footer>{noise}</site-footer>""",
    "named after its sidebar": """<div class="layout sidebar-left"><div class=k><h2>{title}</h2>
        {body}</div><div class=sidebar><p>{noise}</div></div><div class=l>{count}</div>""",
    "lesser headline": "<h1>Site</h1><article><header><h2>{title}</h2></header>{body}</article>",
}


def pattern(page):
    return wrappers.build_page_pattern(tokens(page))


def infer_round_tripped_wrapper(pages):
    wrapper = pattern(pages[0])
    for page in pages[1:]:
        wrappers.generalise(wrapper, pattern(page))
    return wrappers.loads(wrappers.dumps(wrapper))


def make_synthetic_page(rng, layout):
    def random_text(num_words):
        return " ".join(prose(rng, num_words))

    title = random_text(5)
    paragraphs = [random_text(rng.randint(25, 60)) for _ in range(rng.randint(1, 6))]
    comments = (
        f"<div><div>{random_text(2)}</div><p>{random_text(30)}</div>"
        for _ in range(rng.randrange(9))
    )
    teasers = (
        f"<article><h3><a href=/>{random_text(4)}</a></h3><p>{random_text(70)}</article>"
        for _ in "abc"
    )
    page = LAYOUTS[layout].format(
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        comments="".join(comments),
        menu="<ul>"
        + "".join(f"<li><a href=/>{random_text(6)}</a>" for _ in range(40))
        + "</ul>",
        remarks="".join(f"<p>{random_text(50)}</p>" for _ in range(rng.randrange(12))),
        teasers="".join(teasers),
        count=rng.randrange(100),
        serial=rng.randbytes(3).hex(),
        noise=random_text(12),
        notice="The same legal notice stands on every page. " * 40,
    )
    return page, "\n".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<h1>a</h1><p>same", "<h1>b</h1><p>same"], "<h1>#TEXT</><p>#FIXED</>"),
        (["<h1>a</h1><p>b", "<p>c"], "(<h1>#FIXED</>)?<p>#TEXT</>"),
        (
            ["<ul><li>a</ul>", "<ul><li>b<li>c</ul>", "<ul></ul>"],
            "<ul>(<li>#TEXT</>)*</>",
        ),
        (["<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f"], "(<dt>#TEXT</><dd>#TEXT</>)+"),
        (["<div id=post-1>a</div>", "<div id=post-22>b</div>"], "<div #post>#TEXT</>"),
    ],
)
def test_generalises_mismatches_to_slots_optionals_and_repeats(pages, expression):
    assert (
        str(infer_round_tripped_wrapper(pages))
        == str(infer_round_tripped_wrapper(pages[::-1]))
        == expression
    )


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a<b>b</b>\n\t&amp;&nbsp;&#x41; &lt;i&gt; 1 < 2<br>c",
            "ab & A <i> 1 < 2\nc",
        ),
        (
            '<title>x</title><script>"</p>"</script><P title="a>b">one<!-- <p>x --> two',
            "one two",
        ),
        (
            "<article><p>a<p hidden>x<p>b <button>x</button><ul><li>c<li>d</ul><p cl",
            "a\nb\nc\nd",
        ),
        (
            "<article><h2>a</h2><p>b<h2>c</h2><p>d<p>e<table><tr><td>f<td>g",
            "a\nb\nc\nd\ne\nf\ng",
        ),
        (
            "<article><h2><a href=/>a</a></h2><p><a href=/>b</a><ul><li><a href=/>x</a>",
            "a\nb",
        ),
        ("<nav>x</nav><article></article><footer>a long footer</footer>", ""),
        (
            '<article class="comments-open"><h1>a</h1><h2 class=header>b</h2><p>c',
            "a\nb\nc",
        ),
        (
            "<p>x<div><h1>a</h1><div id=lead><p>b</div><div id=body><p>the body",
            "a\nb\nthe body",
        ),
        ("<div><p>a much longer text</div><article><h1>a</h1></article>", "a"),
        ("<div><p>a much longer text</div><main><p>a</main>", "a"),
        ("plain text", "plain text"),
        ("<div>" * 5000 + "deep", "deep"),
        (f"<p>&#{'1' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};", "\ufffd A \ufffd"),
        (
            "<p>a<span hidden>x<span>x</span>x</span>b<img hidden>c<i hidden>x<p>d",
            "abc\nd",
        ),
        (
            "<article><pre><span class=comment>a</span></pre>b <b class=search>c</b>",
            "a\nb c",
        ),
        ("<article><h1>a</h1><p>b<h2>Comments</h2><p>c", "a\nb\nComments\nc"),
        (
            "<article><p>a<h2>2 Responses</h2><p>b<h2>c</h2><p>d",
            "a\n2 Responses\nb\nc\nd",
        ),
        ("<article><h1>a</h1><p>b<article><p>c</article><p>d", "a\nb\nc\nd"),
        (
            "<article><h1>a</h1><article><p>b</article><article><p>c</article>",
            "a\nb\nc",
        ),
        (
            "<article><p>a<h2 id=binary-search>Binary search</h2><p>b",
            "a\nBinary search\nb",
        ),
    ],
    ids=range(20),
)
def test_extracts_text_from_single_page(page, text):
    assert (
        extract_article_text(infer_round_tripped_wrapper([page]), pattern(page)) == text
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extraction_is_independent_of_page_order(layout):
    rng = Random(layout)
    pages, articles = zip(*(make_synthetic_page(rng, layout) for _ in range(25)))
    for wrapper in (
        infer_round_tripped_wrapper(pages),
        infer_round_tripped_wrapper(pages[::-1]),
    ):
        assert (
            tuple(extract_article_text(wrapper, pattern(page)) for page in pages)
            == articles
        )


def test_elements_with_different_ids_align_only_with_shared_class():
    assert (
        len(
            infer_round_tripped_wrapper(
                ["<p class=k id=one>a", "<p class=k id=two>b"]
            ).children
        )
        == 1
    )
    assert (
        len(infer_round_tripped_wrapper(["<p id=one>a", "<p id=two>b"]).children) == 2
    )


@pytest.mark.parametrize(
    "body",
    [
        "<p>{long}"
        + "<div class=k><h2>{short}</h2><p>{long}<div>{short}</div></div>" * 2,
        "<p>{long}" + "<div class=k><p>{long}<ul><li>{short}</ul></div>" * 2,
        "<p>{short}" + "<div class=k><div>{short}</div><p>{long}</div>" * 3,
        "<p>{short}<article><p>{long}</article>",
        "<h4>{count} comments</h4><p>{long}",
    ],
    ids=["sections", "lists", "interview", "inner article", "count under the headline"],
)
def test_preserves_article_content_that_resembles_comments(body):
    rng, pages = Random(4), []
    for count in range(9):
        short, long = (" ".join(prose(rng, num_words)) for num_words in (2, 40))
        pages.append(
            f"<article><h1>{short}</h1>{body.format(short=short, long=long, count=count)}"
        )
    for page in pages:
        expected = "\n".join(filter(None, re.split("<.*?>", page)))
        assert (
            extract_article_text(infer_round_tripped_wrapper(pages), pattern(page))
            == expected
        )


def test_nested_comment_count_does_not_truncate_article():
    before, after = "a" * 40, "b" * 40
    page = f"<article><p>{before}<div><h4>12 comments</h4></div><p>{after}"
    assert (
        extract_article_text(infer_round_tripped_wrapper([page]), pattern(page))
        == f"{before}\n{after}"
    )


def test_extracts_both_short_summary_and_body():
    rng = Random(2)
    samples = []
    for count in [1, 2, 3] * 3:
        title, *summary, body = (
            " ".join(prose(rng, n)) for n in [4, *[10] * count, 400]
        )
        page = f"<h1>{title}</h1><div id=k><p>{'<p>'.join(summary)}</div><div id=l><p>{body}</div>"
        samples.append((page, "\n".join([title, *summary, body])))
    wrapper = infer_round_tripped_wrapper([page for page, _ in samples])
    assert [
        (page, extract_article_text(wrapper, pattern(page))) for page, _ in samples
    ] == samples


def test_extracts_article_when_all_pages_are_duplicates():
    page = "<article><h1>a</h1><p>b<p>c<blockquote>d</blockquote></article>"
    assert (
        extract_article_text(infer_round_tripped_wrapper([page] * 9), pattern(page))
        == "a\nb\nc\nd"
    )


def test_keeps_shared_heading_and_removes_boilerplate():
    pages = [
        f"<article><h2>Steps</h2><p>step {n}<div>Like us</div><h3>More"
        for n in range(5)
    ]
    assert (
        extract_article_text(infer_round_tripped_wrapper(pages), pattern(pages[0]))
        == "Steps\nstep 0"
    )


def extract_site_articles(pages):
    """Extract articles from one host's pages, inferring the wrapper as a Spark task would."""
    batch = pa.record_batch(
        {"host": [""] * len(pages), "html": [page.encode() for page in pages]}
    )
    (inferred,) = html_extraction._merge_pages([batch])
    wrapper = wrappers.loads(*inferred["wrapper"])
    return [extract_article_text(wrapper, pattern(page)) for page in pages]


def fill_template(rng, template):
    """Fill each placeholder with random words and return the page and its ``{own}`` text."""
    article_lines = []

    def fill_placeholder(match):
        text = " ".join(prose(rng, 2 if match[1] == "name" else 20))
        article_lines.extend([text] * (match[1] == "own"))
        return text

    return re.sub(r"\{(\w+)\}", fill_placeholder, template), "\n".join(article_lines)


def assert_extracts_articles(template, count=10):
    rng = Random(len(template))
    pages, articles = zip(*(fill_template(rng, template) for _ in range(count)))
    assert tuple(extract_site_articles(pages)) == articles


@pytest.mark.parametrize(
    "inner",
    [
        "<section id=related-work><h2>{own}</h2><p>{own}</section>",
        "<section id=binary-search><p>{own}</section>",
        "<section id=ad-hoc-queries><p>{own}</section>",
        "<table class=market-share><tr><td>{own}</table>",
        "<table><tr class=header><th>{own}<tr><td>{own}<tr class=footer><td>{own}</table>",
        "<div class=side-by-side><div class=left-side>{own}</div><div class=side>{own}</div></div>",
        "<section><header><h2>{own}</h2></header><p>{own}</section>",
        "<div class=cookie-recipe><span class=market-share>{own}</span></div>",
        "<div class=google-ad-slot>{other}</div><section class=newsletter><p>{other}</section>",
        "<div class=related-reading><h3>See also</h3><ul><li><a href=/>{other}</a></ul></div>",
        "<div class=share><h4>Share</h4><p>Tell your friends about it</div>",
    ],
)
def test_content_signals_override_ambiguous_names_within_article(inner):
    assert_extracts_articles(
        f"<nav>{{other}}</nav><article><h1>{{own}}</h1><p>{{own}}</p>{inner}<p>{{own}}"
    )


def test_ambiguous_class_name_does_not_remove_article_body():
    assert_extracts_articles(
        "<article><h1>{own}</h1><div class=side-by-side><p>{own}<p>{own}</div></article>"
    )


def test_form_wrapped_pages_are_not_treated_as_duplicates():
    assert_extracts_articles(
        "<form><div><h1>{own}</h1><p>{own}<div>Like us</div></div></form><div>Legal</div>"
    )


@pytest.mark.parametrize("depth", [64, 5000])
def test_removes_boilerplate_at_any_nesting_depth(depth):
    page = "<nav>{other}</nav><article><p>{own}<div>Like us</div></article><footer>{other}</footer>"
    assert_extracts_articles("<div>" * depth + page + "</li>" * depth, count=4)


def test_infers_wrapper_for_very_large_pages():
    rows = "".join(f"<div class=r{n}x><a href=/>link</a></div>" for n in range(3000))
    assert_extracts_articles(
        f"<div>{rows}</div><article><p>{{own}}<div>A fixed notice</div></article>",
        count=5,
    )


def test_pruning_rare_nodes_preserves_shared_template():
    layout = "<article><div class=g%dx>{own}</div><p>{own}<div>A fixed notice</div></article>"
    pages, articles = zip(*(fill_template(Random(n), layout % n) for n in range(2000)))
    assert tuple(extract_site_articles(pages)) == articles
    wrapper = infer_round_tripped_wrapper(pages[:200])
    wrappers.prune_rare_nodes(wrapper, 6)
    assert str(wrapper) == "<article><p>#TEXT</><div>#FIXED</></>"


@pytest.mark.parametrize("copies", [4, 500])
def test_preserves_lists_in_duplicate_articles_among_distinct_pages(copies):
    rng = Random(copies)
    template = "<div class=ad>{other}</div><article><h1>%s</h1><p>%s<div>Like us"
    recipe = template % (
        "Cake",
        "Bake it<ul><li>flour<li>eggs</ul><blockquote>Tasty</blockquote>",
    )
    layouts = [template % ("{own}", "{own}")] * 20 + [recipe] * copies
    texts = extract_site_articles([fill_template(rng, layout)[0] for layout in layouts])
    assert set(texts[20:]) == {"Cake\nBake it\nflour\neggs\nTasty"}


@pytest.mark.parametrize("count", [3, 12, 300])
def test_removes_any_number_of_comments_with_author_names(count):
    comments = "<div class=k><div>{name}</div><p>{other}</div>" * count
    assert_extracts_articles(
        f"<article><h1>{{own}}</h1><p>{{own}}</p>{comments}</article>"
    )


@pytest.mark.parametrize("length", [2, 5, 37])
def test_groups_repeating_unit_of_any_length(length):
    unit = "".join(f"<p class=k{n}>{n}" for n in range(length))
    (group,) = infer_round_tripped_wrapper([unit * 3, unit, unit * 2]).children
    assert group.repeated and not group.optional and len(group.children) == length


@given(st.text("abc", max_size=25), st.text("abcd", max_size=20))
def test_shortest_periods_match_brute_force(prefix, unit):
    keys = prefix + unit * 2
    assert wrappers.shortest_periods(keys) == [
        next(
            (n for n in range(1, len(keys)) if keys[pos:][:n] == keys[pos + n :][:n]), 0
        )
        for pos in range(len(keys))
    ]


@given(st.text("abcd", max_size=9), st.text("abcd", max_size=9))
def test_alignment_preserves_order_and_finds_longest_common_subsequence(left, right):
    def subsequences(keys):
        return {
            subseq
            for size in range(len(keys) + 1)
            for subseq in combinations(keys, size)
        }

    sides = [
        Pattern("", "", children=[Pattern(key, key) for key in keys])
        for keys in (left, right)
    ]
    pairs = list(wrappers.align(*sides))
    for i, side in enumerate(sides):
        assert [pair[i] for pair in pairs if pair[i]] == side.children
    matched = [(a.key, b.key) for a, b in pairs if a and b]
    assert all(a == b for a, b in matched)
    assert len(matched) == max(map(len, subsequences(left) & subsequences(right)))


def make_obfuscated_layout(rng):
    """Generate a random layout without semantic containers or meaningful class names."""

    def wrap_in_div(inner):
        return f"<div class=x{rng.randbytes(3).hex()}x>{inner}</div>"

    def make_boilerplate():
        links = "<ul>" + "<li><a href=/>{name}</a>" * rng.randint(3, 12) + "</ul>"
        notice = f"<p>{' '.join(prose(rng, rng.choice([8, 40, 200])))}"
        comments = wrap_in_div("<div>{name}</div><p>{other}") * rng.randint(2, 9)
        blocks = rng.sample(
            [links, notice, notice, "{other}", comments], rng.randint(1, 4)
        )
        return "".join(map(wrap_in_div, blocks))

    extras = [
        "<h2>{own}</h2><p>{own}</p>",
        "<ul><li>{own}<li>{own}</ul>",
        "<pre>{own}</pre>",
    ]
    extras += [
        wrap_in_div(" ".join(prose(rng, 12))),
        wrap_in_div("<a href=/>{other}</a>"),
    ]
    body = ["<p>{own}</p>"] * rng.randint(2, 5) + rng.sample(extras, 3)
    page = wrap_in_div("<h1>{own}</h1>" + "".join(rng.sample(body, len(body))))
    for _ in range(rng.randint(1, 3)):
        page = wrap_in_div(make_boilerplate() + page + make_boilerplate())
    return page


def precision_and_recall(extracted, articles):
    extracted, articles = (
        [set(text.splitlines()) for text in texts] for texts in (extracted, articles)
    )
    true_positives = sum(
        len(actual & expected) for actual, expected in zip(extracted, articles)
    )
    return true_positives / sum(map(len, extracted)), true_positives / sum(
        map(len, articles)
    )


def test_wrapper_improves_precision_and_recall_on_obfuscated_layouts():
    rng = Random(21)
    articles = []
    with_wrapper = []
    baseline = []
    for _ in range(100):
        layout = make_obfuscated_layout(rng)
        pages, site_articles = zip(*(fill_template(rng, layout) for _ in range(8)))
        articles += site_articles
        with_wrapper += extract_site_articles(pages)
        baseline += [
            extract_article_text(pattern(page), pattern(page)) for page in pages
        ]
    assert min(precision_and_recall(with_wrapper, articles)) > 0.97
    assert max(precision_and_recall(baseline, articles)) < 0.85


TAG_SOUP = "<p> </p> <div> </div> <ul> <li> <h1> <h2> <td> <section> <br> <a> < > x y &amp;".split()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TAG_SOUP), max_size=40).map(" ".join),
        min_size=1,
        max_size=3,
    )
)
def test_preserves_article_text_with_arbitrary_nesting(bodies):
    pages = [f"<nav>menu</nav><article>{body}</article>" for body in bodies]
    for page, body in zip(pages, bodies):
        words = [
            word.replace("&amp;", "&")
            for word in body.split()
            if word[0] + word[-1] != "<>"
        ]
        assert (
            extract_article_text(
                infer_round_tripped_wrapper(pages), pattern(page)
            ).split()
            == words
        )


def test_extracts_articles_from_multiple_sites(spark):
    rng = Random(11)
    samples = [
        (layout, *make_synthetic_page(rng, layout)) for layout in list(LAYOUTS) * 30
    ]
    rows = [
        (page_id, f"https://{layout.replace(' ', '-')}.example.com/{page_id}", page)
        for page_id, (layout, page, _) in enumerate(samples)
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    expected = [(*row[:2], text) for row, (*_, text) in zip(rows, samples)]
    assert_rows_equal(extract_main_text(pages_df), expected)
    wrappers_df = infer_wrappers(pages_df.filter(f"page_id < {10 * len(LAYOUTS)}"))
    assert wrappers_df.count() == len(LAYOUTS)
    assert_rows_equal(extract_main_text(pages_df, known_wrappers=wrappers_df), expected)


def test_handles_edge_case_rows(spark):
    rows = [(None, None, "<p>a"), *[(1, "::", "<p>b")] * 2, (2, "", None), (3, "x", "")]
    rows += [(4, "x", LONG_TEXT.replace(" ", "<p>"))]
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = ["a", "b", "b", "", "", LONG_TEXT.replace(" ", "\n")]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_rows_equal(extract_main_text(with_clashing_columns(pages_df)), expected)


def test_extracts_host_from_url(spark):
    urls = ["HTTP://me@Example.com:80/a?b", "//example.com", "example.com#top", None]
    hosts_df = spark.createDataFrame([(url,) for url in urls], "url string").select(
        extract_host("url")
    )
    assert_rows_equal(hosts_df, [("example.com",)] * 3 + [("",)])
