import itertools
import random

from stockwise.llm.html_text import article_side, blocks, extract_pages, main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head>
<body><header><h1>Site</h1></header><nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- ad --><div class="ad">Buy now!</div>
<article><h1>A  title</h1><p>First &amp; best,<br>with <b>bold</b>&nbsp;words.<p>Short</p>
<blockquote>Quoted.</blockquote><section id="comments"><p>I liked this article a lot, thank you very much for it.</p></section>
<div class="share-buttons"><a>Share</a></div></article><aside>More</aside><form>Name <input></form>
<div class='cookie-notice'>We use cookies so that this site works as well as it can for all.</div><footer>&copy; Site</footer>"""


def test_article_without_boilerplate():
    assert main_text(PAGE) == "A title\nFirst & best, with bold words.\nShort\nQuoted."


def test_a_wrapper_around_the_page_is_no_boilerplate():
    text = main_text(PAGE)
    head, body = PAGE.split("<body>")
    for opening in (
        '<body class="has-sidebar">',
        '<body class="single-post"><form id="aspnetForm">',
        '<body><form><div class="layout with-sidebar">',
    ):
        assert main_text(head + opening + body) == text, opening
    assert main_text(f'{head}<div id="main"><form>{body}') == main_text(f'{head}<div id="main">{body}')
    plain = "A page without article markup has sentences that are long enough to be taken for its text."
    assert main_text(f'<body class="no-sidebar"><form><nav><a>Menu</a></nav><p>{plain}</p></form>') == plain


def test_long_boilerplate_stays_out():
    text = "The article has one sentence that is long enough to be taken for a text by itself."
    comment = "<article><p>I liked this a lot, thank you very much for it, and I will surely come back.</p></article>"
    for page in (
        f'<article><p>{text}</p></article><section id="comments">{comment * 9}</section>',
        f'<article><p>{text}</p><section id="comments">{comment * 9}</section></article>',
        f"<p>{text}</p><aside>{comment}</aside>",
    ):
        assert main_text(page) == text, page
    assert main_text('<div class="cookie-notice">We use cookies so that this site works as well as it can for all.</div>') == ""


def test_broken_and_empty_pages():
    assert main_text("") == main_text("<p 'x") == main_text("<p>a<") == main_text("<script>x") == ""
    line = "Plain text without any markup, long enough to be taken for an article by its wording."
    assert main_text(line) == line
    assert len(main_text("<article>" + "<p>A sentence of some words." * 3000).split("\n")) == 3000


def test_labels_are_a_minimum_cut():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randrange(2, 8)
        scores = [draw.randrange(-8, 9) / 2 + 0.25 for _ in range(n)]
        edges = {i: {} for i in range(n)}
        for i, j in itertools.combinations(range(n), 2):
            if draw.random() < 0.5:
                edges[i][j] = edges[j][i] = draw.randrange(1, 6) / 2

        def cost(side, edges={i: dict(e) for i, e in edges.items()}):
            lost = sum(abs(s) for s, x in zip(scores, side) if (s > 0) != x)
            return lost + sum(w for i, e in edges.items() for j, w in e.items() if side[i] and not side[j])

        best = min(map(cost, itertools.product((True, False), repeat=n)))
        assert abs(cost(article_side(scores, edges)) - best) < 1e-6


def test_odd_rows(spark):
    rows = [(1, "u", PAGE, "old"), (1, "u", PAGE, "old"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    found = extract_pages(pages)
    assert found.columns == ["page_id", "url", "text"]
    assert sorted((r["page_id"] or 0, len(r["text"])) for r in found.collect()) == [(0, 0), (1, 52), (1, 52)]
    assert extract_pages(pages.filter("false")).count() == 0


LINE = "The article has one sentence that is long enough to be taken for a text by itself."


def test_no_single_word_of_a_class_decides():
    menu = '<div class="main-nav">Home and away</div>'
    for opening in (
        '<article class="post type-post status-publish category-social tag-search">',
        '<div class="entry-content tag-search">',
        '<article class="post social">',
        '<div id="main-content" class="has-sidebar">',
    ):
        assert main_text(f"<body>{menu}{opening}<h2>A title</h2><p>{LINE}</p>") == f"A title\n{LINE}", opening
    assert main_text(f'<article><p>{LINE}</p></article><article class="comment"><p>{LINE}</p></article>') == LINE


def test_text_after_an_empty_drawing_stays():
    page = f'<article><p>{LINE}</p><p>An icon <svg class="x" viewBox="0 0 1 1"/> in a line.</p><svg><path d="M0"/><text>no</text></svg><p>{LINE}</p>'
    assert main_text(page) == f"{LINE}\nAn icon in a line.\n{LINE}"


def test_the_cut_corrects_blocks_by_their_surroundings():
    """Short lines between paragraphs belong to the text, a sentence among links doesn't, whatever each scores alone."""
    page = f"<div><p>{LINE}</p><p>Yes</p><p>{LINE}</p></div>"
    assert [b.score > 0 for b in blocks(page)] == [True, False, True]
    assert main_text(page) == f"{LINE}\nYes\n{LINE}"
    links = '<p><a href="/">Somewhere else on this site</a></p>'
    page = f"<div><p>{LINE}</p></div><div>{links * 2}<p>All of it.</p>{links * 2}</div>"
    assert main_text(page) == LINE


def test_pages_of_very_many_blocks():
    page = f"<main>{f'<p>{LINE}</p><ul><li><a>home</a></li></ul><div>tiny</div>' * 40_000}"
    assert main_text(page).count(LINE) == 40_000
