"""Main text of made-up web pages, with and without a template to deduce."""

import random

import pytest

from eventlake.llm.main_text import extract

SCHEMA = "page_id long, url string, html string, texts string, host string"


def words(rng, n=30):
    return " ".join(rng.choice(["river", "stone", "green", "walks", "over", "bridge"]) + str(rng.randrange(999)) for _ in range(n))


def texts(spark, pages, **options):
    rows = [(i, url, html, "clash", "clash") for i, (url, html) in enumerate(pages)]
    out = extract(spark.createDataFrame(rows, SCHEMA), ["page_id", "texts"], **options).collect()
    assert all(r.n_chars == len(r.text) and r.texts == "clash" for r in out)
    return [r.text for r in sorted(out, key=lambda r: r.page_id)]


@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("plain &lt;words&gt;", "plain <words>"),
    ("<p>one<p>two<br>lines &amp; more", "one\n\ntwo lines & more"),
    ("<title>T</title><nav>Menu</nav><article><h1>Title</h1><p>A\n  b&nbsp;c &am</article><footer>F</footer>", "Title\n\nA b c &am"),
    ("<header>Site</header><main><header><h1>Title</h1></header><p>Text</p><aside>See also</aside></main>", "Title\n\nText"),
    ("<article><script>var t='</p>'</script><p>Kept<!-- not --></p><style>p{}</style><form><input>Mail</form></article>", "Kept"),
    ("<article><p>Text</p><div class='comments'><article class='comment'><p>First!</p></article></div></article>", "Text"),
    ("<body class='has-sidebar'><div id='page-with-sidebar'><article><p>Text</p></article><div id='sidebar'>No</div></div>", "Text"),
    ("<div class='cookieNotice'>We use cookies</div><div><p>Text</p></div><ul><li><a href=x>Link</a></ul>", "Text"),
    ("<article><p>" + "long " * 300_000 + "</p></article>", ("long " * 300_000).strip()),
])
def test_single_pages(spark, html, text):
    assert texts(spark, [(None, html), ("http://a.example/x", html)]) == [text, text]


def site(rng, n, article=("<article>", "</article>")):
    """Pages of one host with unnamed menus and notices around and inside the text."""
    bodies = [[words(rng), words(rng)] for _ in range(n)]
    return bodies, [("https://Site.example/%d" % i,
                     "<body><div><a href=/>Home</a> <a href=/n>News</a></div><div>Read our paper daily</div>"
                     f"{article[0]}<p>{a}</p><p>Support us with a gift</p><p>{b}</p>{article[1]}<div>{words(rng, 1)}</div>")
                    for i, (a, b) in enumerate(bodies)]


@pytest.mark.parametrize("article", [("<article>", "</article>"), ("<div class='x1'>", "</div>")])
def test_template_of_a_host_goes(spark, article):
    bodies, pages = site(random.Random(1), 40, article)
    assert texts(spark, pages) == ["\n\n".join(body) for body in bodies]


def test_templates_too_large_to_broadcast_give_the_same(spark, monkeypatch):
    bodies, pages = site(random.Random(1), 40)
    monkeypatch.setattr("eventlake.llm.main_text.BROADCAST_BYTES", 0)
    assert texts(spark, pages) == ["\n\n".join(body) for body in bodies]


def test_copies_of_one_page_keep_their_text(spark):
    page = ("http://copies.example/", "<article><h1>Title</h1><p>Same text everywhere</p></article>")
    assert set(texts(spark, [page] * 30)) == {"Title\n\nSame text everywhere"}


def test_empty_table(spark):
    assert texts(spark, []) == []
