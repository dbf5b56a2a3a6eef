"""Tests for main text extraction on synthetic pages not seen during training."""

import html
import re
import time

import numpy as np
import pytest

from reqsift.llm import decision_tree, jobs, main_text
from reqsift.llm.block_features import FEATURES
from reqsift.llm.decision_tree import Tree
from reqsift.llm.html_blocks import flatten
from reqsift.llm.html_examples import (
    STORY,
    generate_example_page,
    generate_example_pages,
)
from reqsift.sources.tables import read_table
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import make_df, with_clashing_columns
from tests.llm.web_pages import HELD_OUT_PAGES, EDGE_CASE_PAGES, VARIED_PAGES

LONG_TEXT = " ".join(["The river rose all night and the town watched."] * 8)
ARTICLE = f"<h1>Flood</h1><p>{LONG_TEXT}<p>Yes.<h2>Next day</h2><p>See <a href=/m>the map</a> too.</p>"
EXPECTED_MAIN_TEXT = f"Flood\n\n{LONG_TEXT}\n\nYes.\n\nNext day\n\nSee the map too."
MENU = "<ul><li><a href=/>Home</a><li><a href=/n>News and views</a></ul>"
BOILERPLATE = "<p>We would like to tell you at some length about things that are not the story.</p>"
UNSEEN_LAYOUTS = [
    f"<body class='has-sidebar'><header>Daily{MENU}</header><div id=cookieBar>{BOILERPLATE}</div>"
    f"<article class='post tag-social'>{ARTICLE}<div class=comment-list>{BOILERPLATE}</div></article>"
    f"<aside><article>{BOILERPLATE}</article></aside><footer>{BOILERPLATE}</footer>",
    f"<div class=top>{MENU}</div><div class=x1><div class=entry-content>{ARTICLE}</div>"
    f"<div class=x2><h3>Your views</h3>{BOILERPLATE}</div></div><div class=x3>© Daily</div>",
    f"<div>{MENU}</div><div>{ARTICLE}</div><div>{MENU}</div><div>© Daily <a href=/>Terms</a></div>",
    f"<form id=page><div role=navigation>{MENU}</div><main>{ARTICLE}</main>{BOILERPLATE}</form>",
    f"<main>{ARTICLE}<form><label>Your mail</label><input><button>Go</button></form></main>",
    f"<section>{BOILERPLATE}</section><article>{ARTICLE}</article><section>{BOILERPLATE * 9}</section>",
]
BODY = ARTICLE.removeprefix("<h1>Flood</h1>")
SIDE_ARTICLES = f"<article><h3><a href=/x>Other</a></h3>{BOILERPLATE}</article>" * 3
MISLEADING_LAYOUTS = {
    "wrapper": f"<div class=content-sidebar-wrap><article>{ARTICLE}</article><aside>{BOILERPLATE}",
    "page state": f"<div class='site nav-closed'>{MENU}<div>{ARTICLE}</div><footer>{BOILERPLATE}",
    "article state": f"<article class='post comments-open'>{ARTICLE}</article><footer>{BOILERPLATE}",
    "page-wide form": f"<form><div>{MENU}</div><div>{ARTICLE}</div><div>© Daily</div></form>",
    "unclosed menu": f"<nav>{MENU}<article>{ARTICLE}</article><footer>{BOILERPLATE}</footer>",
    "unclosed anchor": f"<a name=top><div>{MENU}</div><article>{ARTICLE}</article>",
    "heading id": "<article>"
    + ARTICLE.replace("<h2>", "<h2 id=social-costs><a href='#x'>"),
    "section id": "<article>"
    + ARTICLE.replace("<h2>", "<section id=the-search-for-boats><h2>"),
    "inline advert": f"<article>{ARTICLE}<span class=advert>Buy boats</span></article>",
    "hidden": f"<article>{ARTICLE}<div aria-hidden='true'>{BOILERPLATE}</div></article>",
    "site header": f"<div id=main><div class=site-header>News for all{MENU}</div><div>{ARTICLE}",
    "headline outside": f"{MENU}<h1>Flood</h1><div class=entry-content>{BODY}</div><div>© Daily",
    "teasers": f"<article>{ARTICLE}</article><div><h2>More</h2>{SIDE_ARTICLES}</div>",
    "replies": f"<article>{ARTICLE}<section><h2>Replies</h2>{SIDE_ARTICLES}</section></article>",
    "comments": f"<main><div>{ARTICLE}</div><div><h3>3 Comments</h3>{BOILERPLATE * 3}</div></main>",
    "long comments": f"<div>{ARTICLE}</div><div class=comments><h1>Views</h1>{BOILERPLATE * 40}</div>",
}


@pytest.fixture(scope="module")
def tree(spark):
    return main_text.train(generate_example_pages(spark))


def extract_texts(spark, extractor, html_pages):
    pages_df = make_df(
        spark,
        [(page_id, None, page) for page_id, page in enumerate(html_pages)],
        "pages",
    )
    texts_df = main_text.extract_main_text(
        with_clashing_columns(pages_df, "text"), extractor
    ).select("page_id", "text")
    return [text for _, text in collect_sorted_tuples(texts_df)]


def test_extracts_exact_article_text_from_sample_pages(spark, sample_data):
    def parse_article(page):
        parts = re.split(
            r"</?(?:h1|p)>", re.search(r"<article>(.*)</article>", page, re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub(r"<br?>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, blocks))

    pages = collect_sorted_tuples(
        read_table(spark, sample_data, "pages").select("page_id", "url", "html")
    )
    expected = [
        (page_id, url, parse_article(page), len(parse_article(page)))
        for page_id, url, page in pages
    ]
    assert (
        collect_sorted_tuples(jobs.extract_main_texts(spark, sample_data)) == expected
    )


def test_extracts_article_from_unseen_layouts(spark, tree):
    assert extract_texts(spark, tree, UNSEEN_LAYOUTS) == [EXPECTED_MAIN_TEXT] * len(
        UNSEEN_LAYOUTS
    )


def test_misleading_markup_does_not_change_extracted_text(spark, tree):
    texts = extract_texts(spark, tree, MISLEADING_LAYOUTS.values())
    actual = dict(zip(MISLEADING_LAYOUTS, texts, strict=True))
    assert actual == dict.fromkeys(MISLEADING_LAYOUTS, EXPECTED_MAIN_TEXT)


def test_empty_article_does_not_fall_back_to_boilerplate(spark, tree):
    page = f"<header><h1>Daily</h1>{BOILERPLATE}</header><article></article><aside>{BOILERPLATE * 9}"
    assert extract_texts(spark, tree, [page]) == [""]


def get_marked_text(page):
    return "\n\n".join(
        block.text for block in flatten(page).blocks if "§" in block.text
    )


def accuracy(extractor, html_pages, marker, zeroed=()):
    """Return block classification accuracy, treating blocks that contain `marker` as main text."""
    pages = [flatten(page) for page in html_pages]
    features = main_text.compute_block_features(pages, extractor.scouts)
    features[:, [FEATURES.index(name) for name in zeroed]] = 0
    is_main = [marker in block.text for page in pages for block in page.blocks]
    return np.mean((decision_tree.predict(extractor.tree, features) >= 0.5) == is_main)


def test_extracts_exact_article_text_from_edge_case_pages(spark, tree):
    actual = dict(
        zip(
            EDGE_CASE_PAGES,
            extract_texts(spark, tree, EDGE_CASE_PAGES.values()),
            strict=True,
        )
    )
    assert actual == {
        name: get_marked_text(page) for name, page in EDGE_CASE_PAGES.items()
    }


@pytest.mark.parametrize(
    "pages", [VARIED_PAGES, HELD_OUT_PAGES], ids=["varied", "held out"]
)
def test_block_accuracy_is_high_on_other_layouts(tree, pages):
    assert accuracy(tree, pages.values(), "§") >= 0.97


def test_accuracy_holds_without_class_or_id_attributes(tree):
    stripped_pages = [
        re.sub(r" (class|id)=('[^']*'|[^\s>]+)", "", page)
        for page in EDGE_CASE_PAGES.values()
    ]
    assert accuracy(tree, stripped_pages, "§") >= 0.98


def test_held_out_accuracy_drops_without_word_count_and_link_density_features(tree):
    pages = [generate_example_page(i, seed=1)[0] for i in range(600)]
    assert accuracy(tree, pages, STORY) >= 0.98
    assert accuracy(tree, pages, STORY, zeroed=FEATURES[:6]) < 0.97


def test_sample_predictions_depend_on_word_count_and_link_density_not_markup(
    spark, sample_data, tree
):
    def classify_blocks(pages):
        return (
            decision_tree.predict(
                tree.tree, main_text.compute_block_features(pages, tree.scouts)
            )
            >= 0.5
        )

    def zero_text_features(page):
        return page._replace(
            blocks=[b._replace(words=0, link_density=0) for b in page.blocks]
        )

    html_pages = [row.html for row in read_table(spark, sample_data, "pages").collect()]
    stripped_pages = (
        re.sub(r"<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", page)
        for page in html_pages
    )
    expected = classify_blocks(map(flatten, html_pages))
    assert np.mean(classify_blocks(map(flatten, stripped_pages)) == expected) > 0.99
    assert (
        np.mean(
            classify_blocks(zero_text_features(flatten(page)) for page in html_pages)
            == expected
        )
        < 0.5
    )


def test_block_features_are_independent_of_other_pages_in_batch(tree):
    pages = [flatten(page) for page in EDGE_CASE_PAGES.values()]
    per_page_features = np.vstack(
        [main_text.compute_block_features([page], tree.scouts) for page in pages]
    )
    assert np.array_equal(
        main_text.compute_block_features(pages, tree.scouts), per_page_features
    )


def test_ties_select_first_article_and_keep_blocks_at_threshold(spark):
    page = f"<div>{ARTICLE}</div>" * 2
    sides = main_text.compute_block_features([flatten(page)], ())[
        :, FEATURES.index("side_of_core")
    ]
    assert sides.tolist() == [-1, 0, *[1] * 8]
    assert extract_texts(spark, main_text.MainTextExtractor((), Tree(0.5)), [page]) == [
        f"{EXPECTED_MAIN_TEXT}\n\n{EXPECTED_MAIN_TEXT}"
    ]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a<b>b</b> \n c&nbsp;&amp;&#233;&#x1F330;&lt;p&gt;", ["ab c &é🌰<p>"]),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        ("<script>x='</p><p>'</SCRIPT >a<style>p{}</style><!-- <p>b -->c", ["ac"]),
        ("<p title='1 > 0'>1 < 2 <3</p></div></b>z", ["1 < 2 <3", "z"]),
        (
            "<p hidden>a<p style='display: none'>b<p>c<svg><text>d</text></svg><svg/>e",
            ["ce"],
        ),
        ("<![if x]><?xml?>a&#" + "9" * 5_000 + ";<p", ["a�"]),
    ],
    ids=["references", "breaks", "raw text", "stray marks", "hidden", "broken"],
)
def test_flatten_returns_expected_blocks(page, blocks):
    assert [block.text for block in flatten(page).blocks] == blocks


def test_block_features_include_adjacent_blocks():
    _, middle, _ = main_text.compute_block_features(
        [flatten("<li><a>x y</a><p>ab <a>cd</a> efgh<p>z")], ()
    )
    assert tuple(middle[:6]) == (3, 0.25, 2, 1.0, 1, 0.0)


@pytest.mark.parametrize(
    "piece", ["<a ", '<a b="', "<!--", "<div><b>x", "</x>", "<", "<script>"]
)
def test_pathological_markup_is_processed_in_linear_time(piece):
    start_time = time.process_time()
    main_text.compute_block_features([flatten(piece * 50_000)], ())
    assert time.process_time() - start_time < 10


def test_handles_null_empty_plain_text_and_very_long_pages(spark, tree):
    long_page = "<article>" + f"<p>{LONG_TEXT}" * 8_000 + "<p>End."
    html_pages = [
        None,
        "",
        "<html></html>",
        f"<nav>{MENU}</nav>",
        "bare text",
        "bare text",
        long_page,
    ]
    full_text = f"{LONG_TEXT}\n\n" * 8_000 + "End."
    assert extract_texts(spark, tree, html_pages) == [
        "",
        "",
        "",
        "",
        "bare text",
        "bare text",
        full_text,
    ]
    assert extract_texts(spark, tree, []) == []
    assert main_text.train(generate_example_pages(spark, count=0)).tree == Tree(1.0)
