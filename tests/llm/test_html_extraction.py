"""Test wrapper inference and text extraction on synthetic sites with known article text."""

import html
import random
import re
import time
from html.parser import HTMLParser

import pytest

from metriclode.llm import html_wrappers, jobs
from metriclode.llm.html_content import extract_article_text
from metriclode.llm.html_extraction import extract_main_text, infer_wrappers
from metriclode.llm.html_tokens import parse_page
from metriclode.llm.html_wrappers import Term, generalize
from tests.llm.corpora import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows


def learn_round_tripped_wrapper(samples):
    wrapper = Term("page")
    for sample in samples:
        generalize(wrapper, parse_page(sample) if isinstance(sample, str) else sample)
    return html_wrappers.loads(html_wrappers.dumps(wrapper))


def make_article(seed):
    """Return a headline and a list of one to four paragraphs."""
    return generate_text(seed, 4), [
        generate_text(100 * seed + i, 10 + 9 * i) for i in range(1, 2 + seed % 4)
    ]


def unmarked_page(seed):
    """Build a page with no semantic tags or classes, so extraction must compare pages."""
    headline, paragraphs = make_article(seed)
    links = "".join(
        f"<li><a href='/{i}'>{generate_text(seed + i, 3)}</a>"
        for i in range(3 + seed % 3)
    )
    comments = "".join(
        f"<div class=c7><div>{generate_text(-seed - i, 1)}</div><p>{generate_text(seed * 7 + i, 30)}</div>"
        for i in range(seed % 5)
    )
    return (
        "<div>We are closed on Monday.</div>" * (seed % 2)
        + f"<div><ul>{links}</ul></div><div><div><h1>{headline}</h1>"
        + f"<div class=x1>Please tell your friends</div><p>{'<p>'.join(paragraphs)}</div>"
        + f"<div class=k2>{comments}</div></div><div><p>{generate_text(0, 150)}</p></div>"
    )


def marked_page(seed):
    headline, paragraphs = make_article(seed)
    body = "<div class='ad-slot'>buy</div>".join(
        f"<p>{text}</p>" for text in paragraphs
    )
    return (
        "<form id=all><header><h1>The Site</h1></header><div class='page has-sidebar'><main>"
        f"<article><header><h1>{headline}</h1><span>by {generate_text(seed, 1)}</span></header>"
        f"<div class=text>{body}</div><p hidden>secret</p><footer>{generate_text(-seed, 5)}</footer>"
        f"<section id=comments><article><p>{generate_text(seed + 50, 200)}</article></section></article>"
        f"</main><aside><p>{generate_text(seed + 99, 120)}</p></aside></div></form>"
    )


def split_page(seed):
    headline, paragraphs = make_article(seed)
    return (
        f"<table><tr><td><h1>The Site</h1><a href=/>{generate_text(seed, 40)}</a><td><h1>{headline}</h1>"
        f"<div>{'<br><br>'.join(paragraphs)}</div><tr><td>{generate_text(0, 90)}</table>"
    )


def expected_text(seed):
    headline, paragraphs = make_article(seed)
    return " ".join([headline, *paragraphs])


def test_mismatches_generalize_to_slots_optionals_and_repeats():
    wrapper = learn_round_tripped_wrapper(
        ["<h1>A</h1><dt>x<dd>1", "<h1>A</h1><p>new</p><dt>y<dd>2<dt>z<dd>3"]
    )
    assert (
        wrapper.pattern()
        == "<h1>#text</h1>(<p>#text</p>)?(<dt>#text</dt><dd>#text</dd>)+"
    )
    assert [len(term.digests) for term in wrapper.children] == [1, 1, 3, 3]


@pytest.mark.parametrize("seed", range(40))
def test_merged_wrapper_matches_every_page(seed):
    rng = random.Random(seed)

    def generate_markup(depth):
        tags = rng.choices(["div", "ul", "h2", "section"], k=rng.randrange(5))
        contents = (generate_markup(depth - 1) if depth else rng.random() for _ in tags)
        return "".join(
            f"<{tag}>{content}</{tag}>" for tag, content in zip(tags, contents)
        )

    pages = [generate_markup(1) for _ in range(6)]
    pattern = learn_round_tripped_wrapper(
        [learn_round_tripped_wrapper(pages[:3]), learn_round_tripped_wrapper(pages[3:])]
    ).pattern()
    assert all(re.fullmatch(pattern, parse_page(page).pattern()) for page in pages)


@pytest.mark.parametrize("page", [unmarked_page, marked_page, split_page])
def test_extracts_only_article_text(page):
    wrapper = learn_round_tripped_wrapper(map(page, range(1, 15)))
    for seed in range(1, 20):
        assert extract_article_text(parse_page(page(seed)), wrapper) == expected_text(
            seed
        )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a<b>b</b>c &amp;amp;\n&#x1F600;&nbsp;&lt;p&gt;<br>d",
            "abc &amp; 😀 <p> d",
        ),
        (
            "<script>x='</p>'</script><!-- <p>no --><P title='a>b'>1 < 2</p><style>",
            "1 < 2",
        ),
        (
            "<p>a <span class=ad><span>b</span>c</span> <a href=x>d</a> e</div></p>",
            "a d e",
        ),
        ("just text", "just text"),
        ("<p>&#" + "9" * 5_000 + "; <a href='", "�"),
        ("<div>" * 5_000 + "deep<nav>menu</nav>", "deep"),
        (
            "<article>" + "".join(f"<x-{i}>w</x-{i}>" for i in range(900)),
            " ".join("w" * 900),
        ),
        (marked_page(3), expected_text(3)),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_from_single_page_host(markup, text):
    assert (
        extract_article_text(
            parse_page(markup), learn_round_tripped_wrapper([markup] * 3)
        )
        == text
    )


def test_wrapper_retains_rare_terms_and_matches_every_node():
    pages = [
        f"<article><h1>t{i}</h1><x-{i}>rare{i}</x-{i}></article>" for i in range(300)
    ]
    wrapper = learn_round_tripped_wrapper(pages)
    for page in map(parse_page, pages):
        assert html_wrappers.match(wrapper, page).keys() == set(page.walk())
    assert extract_article_text(parse_page(pages[7]), wrapper) == "t7 rare7"


def make_page_with_notice(seed, variant):
    return unmarked_page(seed).replace(
        "Please tell your friends", f"Offer number {variant}"
    )


def make_single_host_df(spark, pages):
    rows = [(i, f"//a.example/{i}", page) for i, page in enumerate(pages)]
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def extract_page_texts(spark, pages, wrappers_df=None):
    rows = collect_rows(
        extract_main_text(make_single_host_df(spark, pages), wrappers_df)
    )
    return [row["text"] for row in sorted(rows, key=lambda row: row["page_id"])]


def test_notice_with_many_variants_is_removed_as_boilerplate(spark):
    pages = [make_page_with_notice(seed, seed % 20) for seed in range(1, 301)]
    assert extract_page_texts(spark, pages) == [*map(expected_text, range(1, 301))]


def test_prefers_article_over_long_rotating_block():
    pages = [
        f"<div class=a><p>{generate_text(i, 40)}</div><div class=b><p>{generate_text(1_000 + i % 60, 200)}</div>"
        for i in range(320)
    ]
    assert extract_article_text(
        parse_page(pages[7]), learn_round_tripped_wrapper(pages)
    ) == generate_text(7, 40)


def test_keeps_article_repeated_with_different_notices():
    pages = [
        make_page_with_notice(seed, variant)
        for seed in range(1, 31)
        for variant in range(20)
    ]
    assert extract_article_text(
        parse_page(pages[0]), learn_round_tripped_wrapper(pages)
    ) == expected_text(1)


@pytest.mark.parametrize(("texts", "error"), [(4_000, 0), (30_000, 0.05)])
def test_distinct_text_count_is_independent_of_partitioning(texts, error):
    pages = [
        "".join(f"<p>text {i + k}" for k in range(100)) for i in range(0, texts, 100)
    ]
    single_pass = learn_round_tripped_wrapper(pages)
    merged = learn_round_tripped_wrapper(
        [
            learn_round_tripped_wrapper(pages[10:]),
            learn_round_tripped_wrapper(pages[:30]),
        ]
    )
    html_wrappers.finalize_wrapper(merged)
    slot = html_wrappers.loads(html_wrappers.dumps(merged)).children[0]
    assert (
        slot.variety
        == single_pass.children[0].variety
        == pytest.approx(texts, rel=error)
    )
    assert slot.page_variety == len(pages)


def make_teaser(seed):
    return f"<div class=next><p>{generate_text(-seed - 1, 40)}</div>"


@pytest.mark.parametrize(
    "layout",
    [
        "<article><h1>{}</h1><p>{}</article>",
        "<h1>{}</h1><div class=story><p>{}</div>",
        "<div class=known><h1>{}</h1><p>{}</div>",
    ],
)
def test_prefers_unmatched_article_over_matched_teaser(layout):
    wrapper = learn_round_tripped_wrapper(
        "<div class=known><hr></div>" + make_teaser(i) for i in range(50)
    )
    texts = generate_text(1, 4), generate_text(2, 250)
    assert extract_article_text(
        parse_page(layout.format(*texts) + make_teaser(50)), wrapper
    ) == " ".join(texts)


def test_wrapper_retains_all_layouts_of_a_host(spark):
    texts = [(generate_text(i, 4), generate_text(i + 9_000, 60)) for i in range(2_100)]
    layout = "<x-{0}><article><h1>{1}</h1><p>{2}<div>Tell your friends</div></article></x-{0}>"
    pages = [
        layout.format(i % 700, *page_texts) + make_teaser(i)
        for i, page_texts in enumerate(texts)
    ]
    wrappers_df = infer_wrappers(make_single_host_df(spark, pages))
    wrapper = html_wrappers.loads(wrappers_df.first()["wrapper"])
    assert [term.count for term in wrapper.walk() if term.tag == "article"] == [3] * 700
    assert extract_page_texts(spark, pages, wrappers_df) == [*map(" ".join, texts)]


def crowded_page(seed):
    """Build a page with up to 12 unlabeled, structurally distinct menus, an article and a comment."""
    headline, paragraphs = make_article(seed)
    menus = "".join(
        f"<div><m{i}><a href=/{i}>{generate_text(seed * i, 2)}</a></m{i}></div>"
        for i in range(12)
        if (seed + i) % 7
    )
    article = f"<div><h1>{headline}</h1><p>{'<p>'.join(paragraphs)}</div>"
    return f"{menus}{article}<div><p>{generate_text(-seed, 25)}</div>"


def test_extraction_with_heterogeneous_siblings_is_independent_of_partitioning():
    pages = [*map(crowded_page, range(1, 31))]
    for num_partitions in (1, 2, 7, 30):
        shuffled = random.Random(num_partitions).sample(pages, len(pages))
        wrapper = learn_round_tripped_wrapper(
            learn_round_tripped_wrapper(shuffled[partition::num_partitions])
            for partition in range(num_partitions)
        )
        texts = [extract_article_text(parse_page(page), wrapper) for page in pages]
        assert texts == [*map(expected_text, range(1, 31))]


@pytest.mark.parametrize("page", [unmarked_page, marked_page])
def test_deep_nesting_does_not_affect_extraction(page):
    pages = ["<div>" * 1_500 + page(seed) for seed in range(1, 9)]
    assert extract_article_text(
        parse_page(pages[2]), learn_round_tripped_wrapper(pages)
    ) == expected_text(3)


def test_long_class_names_get_distinct_labels():
    page = parse_page(
        "".join(f"<div class={'x' * 50}{suffix}>text</div>" for suffix in "ab")
    )
    assert len({child.label for child in page.children}) == 2


INLINE_TAGS = ("a", "span", "code")


class ExpectedTextParser(HTMLParser):
    """Collect a page's text, excluding elements that the test marks with ``data-drop``."""

    def __init__(self, markup):
        super().__init__()
        self.parts, self.dropping = [], []
        self.feed(markup)

    def handle_starttag(self, tag, attrs):
        self.dropping.append("data-drop" in dict(attrs))
        self.parts.append("" if tag in INLINE_TAGS else " ")

    def handle_endtag(self, tag):
        self.dropping.pop()
        self.parts.append("" if tag in INLINE_TAGS else " ")

    def handle_data(self, data):
        self.parts.append("" if any(self.dropping) else data)


@pytest.mark.parametrize(
    "frame", ["<article>{}</article>", "<div class=story>{}</div>"]
)
@pytest.mark.parametrize(
    "layout",
    [
        "<h1>S</h1><p>L</p><section id=related-work><h2>S</h2><p>M</p></section>",
        "<h1>S</h1><p>L</p><h2 id=social-impact>S</h2><p>L</p><h2 id=comments>S</h2><p>M</p>",
        "<h1>S</h1><p>L</p><pre><code>S <span class=hljs-comment># S</span></code></pre>",
        "<h1>S</h1><p>L</p><h2>Ingredients</h2><ul><li>S</li></ul><h2>Method</h2><p>L</p>",
        "<h1>S</h1><p>L</p><ul><li>Hot: Y</li></ul><table><tr><th>Size</th><td>S</td></tr></table>",
        "<h1>S</h1>L<section><header><h2>S</h2><p data-drop>S</p></header><p>M</p></section>",
        "<h1>S</h1><p>L</p><h2><a href='#a'>S</a></h2><p>L</p>",
        "<h1>S</h1><div class=lead><p>L</p><p>L</p></div><div class=rest><p>M</p></div>",
        "<div id=a><h1>S</h1><p>M</p></div><p class=ad data-drop>S</p><div id=b><p>L</p></div>",
        "<h1>S</h1><p>L</p><p>M</p><p data-drop>We use cookies on this site.</p>",
        "<h1>S</h1><p>L</p><div class=inline-ad data-drop>M</div><p>M</p>",
        "<h1>S</h1><p>L</p><div class=comment-list data-drop><h3>S</h3><p>L</p></div>",
        "<h1>S</h1><p>L</p><div class=share-this data-drop><a href=/>S</a></div>",
        "<h1>S</h1><p>L</p><h3 data-drop>More</h3><ul data-drop><li><a href=/>S</a></li></ul>",
        "<h1>S</h1><h2 class=promo data-drop>S</h2><h2>S<button data-drop>S</button></h2><p>L</p>",
        "<h1>S</h1><section id=intro><p>L</p></section><section id=related-work><p>M</p></section>",
        "<h1>S</h1><p>L</p><ul data-drop><li>Print</li><li>Send</li></ul>",
    ],
)
def test_slot_statistics_identify_boilerplate_within_article(frame, layout):
    assert_only_marked_elements_removed(f"<nav data-drop>S</nav>{frame.format(layout)}")


def test_keeps_article_with_category_class_below_headline():
    assert_only_marked_elements_removed(
        "<h1>S</h1><article class='a category-social'><p>L</p></article>"
    )


@pytest.mark.parametrize(
    "layout",
    [
        "<div class=a><h1>S</h1><p>L</p></div><div class=b data-drop><p>S</p></div>",
        "<section id=a><h1>S</h1><p>L</p></section><section id=b data-drop><div>M</div></section>",
    ],
)
def test_excludes_short_or_dissimilar_sibling_from_article(layout):
    assert_only_marked_elements_removed(layout)


def assert_only_marked_elements_removed(layout):
    """Assert that extraction removes only the ``data-drop`` elements of the layout.

    Placeholders S, M and L expand to short, medium and long per-page text, and Y to yes or no.
    """
    rng = random.Random(layout)
    word_counts = {"S": 3, "M": 25, "L": 70}

    def fill_placeholder(match):
        word_count = word_counts.get(match[0])
        return (
            generate_text(rng.random(), word_count)
            if word_count
            else rng.choice(["yes", "no"])
        )

    pages = [re.sub(r"\b[SMLY]\b", fill_placeholder, layout) for _ in range(30)]
    wrapper = learn_round_tripped_wrapper(pages)
    for page in pages:
        expected = " ".join("".join(ExpectedTextParser(page).parts).split())
        assert extract_article_text(parse_page(page), wrapper) == expected


def test_keeps_paragraphs_shared_across_article_revisions():
    texts = [
        ("Same title", generate_text(1), generate_text(100 + i)) for i in range(20)
    ]
    pages = [
        "<article><h1>{}</h1><p>{}<p>{}</article>".format(*page_texts)
        for page_texts in texts
    ]
    assert extract_article_text(
        parse_page(pages[0]), learn_round_tripped_wrapper(pages)
    ) == " ".join(texts[0])


def test_runtime_scales_linearly_with_layout_count():
    def measure_cpu_seconds(layout_count):
        pages = [
            f"<div><h1>t{i}</h1><p>a{i}<x-{i}>b{i}</x-{i}><p>c{i}</div>"
            for i in range(layout_count)
        ]
        start = time.process_time()
        html_wrappers.finalize_wrapper(wrapper := learn_round_tripped_wrapper(pages))
        for i, page in enumerate(pages):
            assert (
                extract_article_text(parse_page(page), wrapper)
                == f"t{i} a{i} b{i} c{i}"
            )
        return time.process_time() - start

    assert measure_cpu_seconds(20_000) < 30 * measure_cpu_seconds(2_000)


def test_handles_skewed_host_and_edge_cases(spark, without_broadcasts):
    long_text = generate_text(1, 20_000)
    cases = [
        (i, f"//A.example:80/{i}", unmarked_page(i), expected_text(i))
        for i in range(1, 60)
    ]
    cases += [
        *cases[:2],
        (1, "//b.example", "<p>" + long_text.replace(" ", "<p>"), long_text),
        (None, None, marked_page(2), expected_text(2)),
        (70, "not an address", "", ""),
        (71, "http://a.example/empty", None, ""),
    ]
    pages_df = spark.createDataFrame(
        cases, "page_id long, url string, html string, text string"
    )
    assert_same_rows(
        extract_main_text(with_conflicting_columns(pages_df)),
        (
            {"page_id": i, "url": url, "text": t, "n_chars": len(t)}
            for i, url, _, t in cases
        ),
    )


def test_job_extracts_article_text_for_each_page(spark, tiny):
    def get_expected_text(page):
        article_html = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    actual = {
        row["page_id"]: row["text"]
        for row in collect_rows(jobs.main_texts(spark, tiny.dir))
    }
    assert actual == {
        page["page_id"]: get_expected_text(page) for page in tiny.rows("pages")
    }
