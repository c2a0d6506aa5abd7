from parcelhouse.llm import html_text as H

# Pages made up for these tests.
SOUP = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p>a{}</style></head><body class="home page">
<!-- <p>hidden</p> --><div id="cookieNotice">We use cookies, a lot of them, and more text here than in the article.</div>
<div class="menu"><ul><li><a href="/a>b">Home</a><li>About</ul></div>
<div class="post post-%d"><h1>Head&nbsp;line</h1><p>First <b>bold
 text<p>Second &lt;one&gt;<br>line<script>var p = "</p><p>no</p>";</script><ul><li>x<li>y</ul>
<form><label>Mail</label><input></form><span class="ad">Buy <span>this</span> now</span> tail</div>
<div class="comments"><article><p>A reader says a great deal, at more length than the article itself does it.</p></article></div>
<footer><p>&copy; someone</p></footer></body></html>"""
TEXT = "Head line\nFirst bold text\nSecond <one> line\nx\ny\ntail"


def texts(make, rows):
    out = H.extract_text(make(rows, "page_id long, url string, html string"))
    return {r.page_id: r.text for r in out.collect()}


def test_article_without_the_rest(make):
    article = "<nav>a</nav><article><h1>T</h1><p>b<br><p>c</article><footer>d</footer>"
    rows = [(i, "https://X.example/p", SOUP % i) for i in range(3)]
    rows += [(10, None, article), (11, "http://y.example", article[:-25]), (12, "http://y.example:80/q", article)]
    got = texts(make, rows)
    assert {got[i] for i in range(3)} == {TEXT}
    assert got[10] == got[12] == "T\nb\nc" and got[11] == "T\nb\nc"


def test_host_consensus_beats_a_long_aside(make):
    page = "<body><div class=main>%s</div><div class=extra>%s</div></body>"
    rows = [(i, "http://h.example/", page % (f"Article number {i} with text", "note")) for i in range(5)]
    rows.append((9, "http://h.example/", page % ("Short", "much longer text that is no article " * 3)))
    assert texts(make, rows)[9] == "Short"


def test_text_side_by_side_stays_whole(make):
    page = "<body><div class=top>Our site</div><div class=content><div class=intro><p>%s</div><div class=text><p>%s</div></div><div class=end>All rights</div>"
    intro, text = "The opening lines of the article say this.", "The longer rest of it follows in a box of its own. " * 5
    got = texts(make, [(i, "http://s.example/", page % (intro, text)) for i in range(2)])
    assert got[0] == got[1] == f"{intro}\n{text.strip()}"


def test_wrappers_named_after_other_parts(make):
    text = "An article with a number of words that fill the page. " * 4
    side = "<div class=sidebar><p>Read this other thing as well.</div>"
    rows = [
        (1, "http://a.example/", f'<body><div class="content has-sidebar"><h1>Title</h1><p>{text}</p>{side}</div>'),
        (2, "http://b.example/", f'<body><article class="post comments-open"><h1>Title</h1><p>{text}</p></article>{side}'),
        (3, "http://c.example/", f'<body><div class="has-sidebar"><h1>Title</h1><article class="comments-open"><p>{text}</p></article></div>{side}'),
        (4, "http://d.example/", '<body><div class="menu"><a href="/a">Home of this page</a> <a href="/b">About</a></div>'),
    ]
    got = texts(make, rows)
    assert got[1] == got[2] == f"Title\n{text.strip()}"
    assert got[3] == text.strip() and got[4] == ""


def test_words_inside_attribute_values_hide_nothing(make):
    text = "An article with a number of words that fill the page."
    tags = ['div style="overflow:hidden"', 'article title="The hidden valley"', 'article data-role="dialog"', 'div data-x=\'id="menu"\'', "form action=/save"]
    got = texts(make, [(i, None, f"<body><{tag}><p>{text}</p></{tag.split()[0]}></body>") for i, tag in enumerate(tags)])
    assert got == dict.fromkeys(range(len(tags)), text)
    hidden = f"<body><p>{text}</p><div hidden><p>{text}</div><div class=x HIDDEN=''><p>{text}</div></body>"
    assert texts(make, [(1, None, hidden)])[1] == text


def test_odd_pages(make):
    broken = '<p>a < b <a href="x>y</p><div ' + "<a href='" * 2000
    rows = [(1, "http://a.example", None), (2, "", ""), (3, "u", "plain  text"), (4, None, "<p></p>"), (5, None, broken), (6, "http://a.example", "</div></p>z<p"), (7, None, "<p>" + "w " * 300_000)]
    got = texts(make, rows)
    assert (got[1], got[2], got[3], got[4], got[6]) == ("", "", "plain text", "", "z")
    assert got[5].startswith("a < b") and len(got[7]) == 599_999
    assert texts(make, []) == {}
