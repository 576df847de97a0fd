"""Article text of made-up pages."""

import time

from deskbook.llm.page_text import extract_text, main_text

BODY = ["The first paragraph, which is long enough, tells a story of some length about the sea.",
        "A second one follows; it has commas, clauses, and a <a href='/x'>link</a> within.", "Short end."]


def page(inner, before="", after=""):
    return (f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a='<p>no</p>'</script></head>"
            f"<body>{before}{inner}{after}</body></html>")


def test_article_without_what_surrounds_it():
    before = "<header><a href='/'>Home</a></header><nav><ul><li><a>One</a><li><a>Two</a></ul></nav><div class='cookie-notice'>We use cookies, many.</div>"
    after = "<div id='comments'><p>First, I say, a comment that is rather long, with commas, and more.</p></div><footer>&copy; me</footer>"
    want = "A title\n" + "\n".join(BODY).replace("<a href='/x'>", "").replace("</a>", "")
    for tag in ("article", "div class='post'", "main"):
        close = tag.split()[0]
        inner = f"<{tag}><h1>A title</h1>" + "".join(f"<p>{p}</p>" for p in BODY) + f"</{close}>"
        assert main_text(page(inner, before, after)) == want


def test_layout_names_do_not_hide_the_article():
    paragraphs = "".join(f"<p>{p}</p>" for p in BODY)
    want = "\n".join(BODY).replace("<a href='/x'>", "").replace("</a>", "")
    side = "<div class='sidebar'><p>Other things, in short.</p></div>"
    for name in ("content no-sidebar", "layout has-sidebar", "layout-sidebar-right"):
        for inner in (f"<article>{paragraphs}</article>", f"<div>{paragraphs}</div>"):
            assert main_text(page(f"<div class='{name}'>{inner}{side}</div>")) == want
    for head in ("<div class='entry-header'><h1>A title</h1></div>", "<header class='entry-header'><h1>A title</h1></header>",
                 "<h1>A title</h1>"):
        assert main_text(page(f"{head}<div>{paragraphs}</div>{side}")) == "A title\n" + want
    assert main_text(page(f"<div>{paragraphs}</div><ul><li>Salt<li>Water</ul>{side}")) == want + "\nSalt\nWater"


def test_character_references_space_and_unclosed_tags():
    html = page("<article><p>Caf&eacute; &amp;  bar,\n\n open &#8212; now<br>and later<p>Next <b>bold<p>Last</article>")
    assert main_text(html) == "Café & bar, open — now and later\nNext bold\nLast"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p>cut off <a hre"), (5, "<" * 3000), (6, "<div>" * 3000 + "deep, text"),
            (7, page("<article><p>" + "word, " * 50000 + "</p></article>")), (2, "")]
    pages = spark.createDataFrame(rows, "page_id long, html string").selectExpr("*", "1 AS text")
    got = [(r.page_id, r.text) for r in extract_text(pages).collect()]
    texts = dict(got)
    assert len(got) == len(rows) and (texts[1], texts[2], texts[3], texts[4]) == ("", "", "plain words", "cut off")
    assert texts[6] == "deep, text" and len(texts[7]) == 50000 * 6 - 1
    assert extract_text(pages.where("false")).count() == 0


def test_forms_links_and_names_keep_the_article():
    paragraphs = "".join(f"<p>{p}</p>" for p in BODY)
    want = "\n".join(BODY).replace("<a href='/x'>", "").replace("</a>", "")
    search = "<form><label>Search</label><input name='q'><p>Type here</p></form>"
    for inner in (f"<article>{paragraphs}</article>", f"<div>{paragraphs}</div>"):
        assert main_text(page(f"<form action='/page'>{inner}</form>")) == want
        assert main_text(page(search + inner)) == want
    assert main_text(page(f"<article><a href='/all'>{BODY[0]}</a></article>", "<nav><a>One</a></nav>")) == BODY[0]
    more = "<p class='related'>A related event took place at sea in the same year.</p>"
    links = "<p class='related'><a href='/1'>Read this too</a></p>"
    assert main_text(page(f"<article>{paragraphs}{more}{links}</article>")) == (
        want + "\nA related event took place at sea in the same year.")


def test_time_grows_with_the_length_of_nested_pages():
    def seconds(html):
        start = time.process_time()
        assert main_text(html)
        return time.process_time() - start

    for piece in ("<div>some text, ", "<b>bold</i> ", "<div class='menu'>x</span>"):
        short, long = (min(seconds(piece * n) for _ in range(3)) for n in (4000, 32000))
        assert long < 24 * short + 0.1
