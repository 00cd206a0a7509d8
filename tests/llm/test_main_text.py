import html
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewtone.llm import jobs
from reviewtone.llm.html_blocks import split_blocks
from reviewtone.llm.main_text import MainTextExtractor, load_labelled_pages
from reviewtone.llm.page_layouts import jumbled_page, made_up_page
from tests.brute_force import read_rows
from tests.llm.corpus import make_dataframe, write_tables

# All test pages are synthetic, and none of their layouts appear in the labelled training pages.
FIRST_PARAGRAPH = "The bridge over the old canal opened on Saturday after two years of work by volunteers."
SECOND_PARAGRAPH = "Walkers no longer have to make the long detour along the main road to reach the village."
BOILERPLATE_TEXT = "I walked over it yesterday with my dog and we both thought that it wobbles quite a lot."
MENU = '<a href="/">Home</a> <a href="/news">News</a>'
LAYOUTS = [
    f"""<body class="sidebar-left"><div id="cookieBanner">{BOILERPLATE_TEXT}</div>
    <header><h1>Site</h1></header><nav>{MENU}</nav>
    <main><article><header><h1>New bridge</h1><time>Monday</time></header>
    <p>{FIRST_PARAGRAPH}<div class="ad-slot">{BOILERPLATE_TEXT}</div><p>{SECOND_PARAGRAPH}</article>
    <div class="comments"><article><p>{BOILERPLATE_TEXT}</article></div></main>
    <aside><article>{BOILERPLATE_TEXT}</article></aside><form><p>{BOILERPLATE_TEXT}</form>
    <footer>{BOILERPLATE_TEXT}</footer>""",
    f"""<div class="top">{MENU}</div><div class="wrap with-sidebar"><div class="entry-content">
    <h2>New bridge</h2><p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p></div><div class="x7">{BOILERPLATE_TEXT}</div></div>""",
    f"""<table><tr><td>{MENU}<td><h1>New bridge</h1>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<tr><td>{MENU}
    <td>Made with care</table>""",
    f"""<h1><a href="/">Site</a></h1><div class="content-sidebar-wrap">
    <article class="post comments-open"><h1><a href="/bridge">New bridge</a></h1><p>{FIRST_PARAGRAPH}
    <p>{SECOND_PARAGRAPH}<p>{MENU}</article><div class="sidebar"><p>{BOILERPLATE_TEXT}</div></div>""",
]


def extract_texts(spark, extractor, pages):
    pages_df = make_dataframe(spark, "html string", [(page,) for page in pages])
    return [
        text for (text,) in pages_df.select(extractor.extract(F.col("html"))).collect()
    ]


@pytest.fixture(scope="module")
def extractor(spark):
    return MainTextExtractor.fit(load_labelled_pages(spark))


def test_unseen_layouts(spark, extractor):
    assert extract_texts(spark, extractor, LAYOUTS) == [
        f"New bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ] * len(LAYOUTS)


def test_extractor_fits_hand_labelled_pages(spark, extractor):
    hand_labelled_df = load_labelled_pages(spark).where("weight > 1")
    pages = hand_labelled_df.withColumn(
        "text", extractor.extract(F.col("html"))
    ).collect()
    assert len(pages) == 19 and [page.text for page in pages] == [
        page.main_text for page in pages
    ]


def test_class_and_id_names_do_not_override_block_features(spark, extractor):
    start = f"<h1>New bridge</h1><p>{FIRST_PARAGRAPH}</p>"
    end = f"<p>{SECOND_PARAGRAPH}</p>"
    advert = '<span class="advert">Buy warm socks today</span>'
    pages = [
        f'<nav>{MENU}</nav><div class="layout sidebar-right"><article>{start}{end}</article></div>',
        f'<main><article id="chocolate-cookies">{start}{end}</article></main>',
        f'<article>{start}<div class="elementor-widget-container">{end}</div></article>',
        f'<article>{start}<section id="related-work">{end}</section></article>',
        f'<div>{MENU}</div><div class="comments">{start}{end}</div><div class="post">{MENU}</div>',
        f'<main><article>{start}{end}</article><div id="x"><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div></main>',
        f'<main>{start}{end}<div id="responses"><h2>Two</h2><p>{BOILERPLATE_TEXT}<p>{BOILERPLATE_TEXT}</div></main>',
        f"<article>{start.replace('canal ', f'canal {advert}')}{advert}{end}</article>",
    ]
    assert extract_texts(spark, extractor, pages) == [
        f"New bridge\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
    ] * len(pages)
    assert extract_texts(spark, extractor, ["<h1>Shut</h1><p>Back at two."]) == [
        "Shut\nBack at two."
    ]


def article_of(page):
    article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
    blocks = [
        re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
    ]
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def precision_and_recall(extracted, expected):
    pairs = [
        (Counter(a.split()), Counter(b.split())) for a, b in zip(extracted, expected)
    ]
    true_positives = sum((a & b).total() for a, b in pairs)
    return [
        true_positives / sum(counts.total() for counts in counters)
        for counters in zip(*pairs)
    ]


@pytest.mark.parametrize(
    "names", [[""], ["ad", "sidebar", "comments", "post", "main", "x7"]]
)
@pytest.mark.parametrize("boxes", ["div", "div|nav|article|footer"])
def test_pages_with_stripped_or_scrambled_markup(
    spark, extractor, sample_dir, names, boxes
):
    rng = random.Random(0)
    pages = [page["html"] for page in read_rows(sample_dir, "pages")]

    def obfuscate_markup(page):
        page = re.sub(rf"<(/?)(?:{boxes})\b[^>]*>", r"<\1div>", page)
        return re.sub(
            "<(div|article)>", lambda m: f'<{m[1]} id="{rng.choice(names)}">', page
        )

    extracted = extract_texts(spark, extractor, list(map(obfuscate_markup, pages)))
    assert min(precision_and_recall(extracted, map(article_of, pages))) > 0.95


def test_explicit_article_markup_keeps_all_content_blocks(spark, extractor):
    pages, expected = zip(*map(jumbled_page, range(1_000, 1_100)))
    assert extract_texts(spark, extractor, pages) == list(expected)


def test_tree_outperforms_length_baseline_on_uniform_markup(spark, extractor):
    pages, expected = zip(*map(made_up_page, range(1_000, 1_100)))
    flat_pages = [re.sub(r"<(?!/?a\b)[^>]*>", "<p>", page) for page in pages]
    blocks = list(map(split_blocks, flat_pages))

    def score_length_baseline(min_words):
        extracted = (
            " ".join(block.text for block in page if block.words >= min_words)
            for page in blocks
        )
        return min(precision_and_recall(extracted, expected))

    tree_score = min(
        precision_and_recall(extract_texts(spark, extractor, flat_pages), expected)
    )
    assert (
        tree_score > 0.85
        and tree_score > max(map(score_length_baseline, range(0, 60, 4))) + 0.1
    )


def test_extracts_exact_article_text_from_sample_pages(spark, large_sample_dir):
    expected = []
    for page in read_rows(large_sample_dir, "pages"):
        text = article_of(page["html"])
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(jobs.extract_main_text(spark, large_sample_dir).collect()) == sorted(
        expected
    )


def test_edge_case_long_and_duplicate_pages(spark, tmp_path):
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><script>x": "",
        "<article>🎬 &amp;lt; é": "🎬 &lt; é",
        "<article>" + "<p>Again." * 20_000: "\n".join(["Again."] * 20_000),
        "<article>" + "<div><b>" * 20_000 + "Deep" + "</i>" * 20_000: "Deep",
    }
    pages = [(i or None, None, page) for i, page in enumerate(expected)]
    rows = jobs.extract_main_text(
        spark, write_tables(tmp_path, pages=pages * 2)
    ).collect()
    assert [row[2:] for row in rows] == [
        (text, len(text)) for text in expected.values()
    ] * 2


def test_empty_table_returns_no_rows(spark, tmp_path):
    assert jobs.extract_main_text(spark, write_tables(tmp_path)).collect() == []


def test_tree_learns_from_neighbouring_block_features_alone(spark):
    def make_page(caption, line):
        return f'<p>Start here<p>{line}<p>Go on<p><a href="/">See this</a><p>{caption}<p>The end'

    text_template = "Start here\n{}\nGo on\nSee this\nThe end"
    rows = [
        (make_page("A photo", "It rained"), text_template.format("It rained")),
        (None, ""),
        ("x", None),
    ]
    model = MainTextExtractor.fit(
        make_dataframe(spark, "html string, main_text string", rows)
    )
    assert model.tree.feature == "previous_link_density"
    assert extract_texts(spark, model, [make_page("It rained", "A photo")]) == [
        text_template.format("A photo")
    ]
    assert (
        MainTextExtractor.fit(
            make_dataframe(spark, "html string, main_text string", [])
        ).tree
        is True
    )


@pytest.mark.parametrize(
    "page, blocks",
    [
        (
            "<title>a</title><style>p{}</style><script>t='</p>'</script><!-- <p>b -->c",
            ["c"],
        ),
        ("<p>un<b>believ</b>able<br>news<br><br>next", ["unbelievable news", "next"]),
        ("<p> a&nbsp;\n\t&#98;&#x63; &copy; &nosuch; 1 < 2", ["a bc © &nosuch; 1 < 2"]),
        ('<p title="a > b">c<p hidden>d<p style="display: none">e<p>f', ["c", "f"]),
        ("</p></div><![bogus]>a<svg/><?x?>b<select><option>c</select>", ["ab"]),
        ("\ufeff<ul><li>a<ul><li>b</ul>c<li>d", ["a", "b", "c", "d"]),
        ("R&D &amp", ["R&D &"]),
        pytest.param(
            "a&#" + "9" * 5_000 + ";b" + "<a " * 50_000, ["a\ufffdb"], id="endless"
        ),
    ],
)
def test_splits_html_into_blocks(page, blocks):
    assert [block.text for block in split_blocks(page)] == blocks


def test_word_counts_and_link_density():
    (block,) = split_blocks('<p>abc <a href="x">d ef</a> <a name="y">ghijkl</a>')
    assert (block.words, block.link_density) == (4, 0.25)
