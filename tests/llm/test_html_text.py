"""Main text of small made-up pages."""

from __future__ import annotations

import time

from clearbook.llm.html_text import extract_main_text, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head>
<body><header class="site-header"><p>My site</p></header><nav><ul><li><a href="/a">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site, and many of them.</div>
<article><header><h1>A &amp; B&nbsp;title</h1></header><p><b>First   line
goes on<br>here.<p>Short.</p><div class="ad">Buy now</div><p>See <a href="/x">this</a> &lt;page&gt;.</p></article>
<section id="comments"><p>I liked this long article very much, thank you for writing it.</p></section>
<form><label>Mail</label><button>Send</button></form><footer>&copy; me</footer></body></html>"""


def test_article_survives_and_furniture_goes(spark):
    rows = [(1, "u", PAGE, 5), (2, None, None, 5), (3, "u", "", 5), (None, "u", "<p>cut <b>of", 5),
            (4, "u", "<article><p>Cut off &am", 5), (4, "u", "<article><p>Cut off <foot", 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, n_chars int")
    got = extract_main_text(pages).collect()
    assert [r.text for r in got[:3]] == [
        "A & B title\nFirst line goes on here.\nShort.\nSee this <page>.", "", ""]
    assert [r.text for r in got[4:]] == ["Cut off &am", "Cut off"]
    assert all(r.n_chars == len(r.text) for r in got)
    assert extract_main_text(pages.limit(0)).count() == 0


def test_length_of_a_paragraph_does_not_decide_its_place(spark):
    lengths = [1, 70, 2, 98, 7, 220, 40, 3, 1000, 12, 65, 30]
    article = [" ".join(["word"] * n) for n in lengths]
    menu = "".join(f"<p>{' '.join(['menu'] * n)}</p>" for n in lengths)
    html = (f"<nav>{menu}</nav><article>{''.join(f'<p>{p}</p>' for p in article)}</article>"
            f"<footer>{menu}</footer>")
    pages = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert extract_main_text(pages).first().text == "\n".join(article)


def test_wrappers_of_the_whole_page_do_not_hide_the_article(spark):
    text = " ".join(["word"] * 60)
    menu = '<nav><a href="/">Home</a></nav><div class="ad">Buy now</div>'
    article = f'<div class="entry-header"><h1>The title</h1></div><p>{text}</p><p>{text}</p>'
    pages = [f'<form id="page">{menu}<div>{article}</div></form>',
             f'<form>{menu}<article>{article}</article></form>',
             f'<div class="content has-sidebar">{menu}<div>{article}</div></div>',
             f'<div class="sidebar-left">{menu}<main>{article}</main></div>']
    rows = [(i, "u", html) for i, html in enumerate(pages)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r.text.removeprefix("The title\n") for r in got] == [f"{text}\n{text}"] * 4
    assert all(got[i].text.startswith("The title") for i in (1, 3))      # in an article or main element


def texts(spark, pages):
    rows = [(i, "u", html) for i, html in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page_id").collect()]


def test_elements_without_end_tags_end_at_the_next_one(spark):
    text, more = " ".join(["word"] * 30), " ".join(["more"] * 9)
    assert texts(spark, [
        f"<article><p>{text}<p class=ad>Buy<p>{more}<p>{text}</article>",
        f"<article><ul><li>{text}<li class=ad>Buy<li>{more}</ul><dl><dt class=promo>Buy<dd>{more}</dl></article>",
        f"<article><table><tr><td class=ad>Buy<td>{text}<tr><td>{more}</table></article>",
        f"<article><ul class=ad><li>Buy<ul><li>Buy</ul><li>Buy</ul>{more}</article>",
    ]) == [f"{text}\n{more}\n{text}", f"{text}\n{more}\n{more}", f"{text}\n{more}", more]


def test_titles_and_lists_stay_and_lines_about_rights_go_without_an_article_element(spark):
    text = " ".join(["word"] * 40)
    assert texts(spark, [
        f"<div><h1>Title</h1><p>{text}</p><ul><li>one two<li>three four<li>five six</ul><p>{text}</p></div>",
        f"<div><p>{text}</p><p>{text}</p></div><div>Copyright 2021 Example Ltd. All rights reserved. "
        "No part may be copied or sold.</div>",
    ]) == [f"Title\n{text}\none two\nthree four\nfive six\n{text}", f"{text}\n{text}"]


def test_names_in_an_article_may_belong_to_its_subject(spark):
    text = " ".join(["word"] * 30)
    assert texts(spark, [
        f'<article><p class="share-price">The share price rose to a new high.</p><h2 id="search">Search</h2>'
        f'<p>{text}</p><section id="social"><h2>Social life</h2><p>{text}</p></section>'
        '<div class="share"><a href="x">Forum</a> <a href="y">Mail</a></div></article>',
    ]) == [f"The share price rose to a new high.\nSearch\n{text}\nSocial life\n{text}"]


def test_stray_end_tags_take_no_time(spark):
    started = time.monotonic()
    assert text_blocks("<div>" * 20_000 + "</p>" * 20_000 + "x")[0][0] == "x"
    assert text_blocks("<div><i><p>" + "<b>" * 20_000 + "</i>" * 20_000 + "x")[0][0] == "x"
    assert time.monotonic() - started < 5
