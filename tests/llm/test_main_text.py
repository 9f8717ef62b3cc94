"""Main text of made-up pages."""

from __future__ import annotations

from cadence.llm.main_text import extract, main_text, parse

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a>b">Menu</a></ul></nav><div class="cookie-notice">We use cookies</div>
<article><header><h1>Big &amp; small</h1></header><p>One<br>two  <b>three</b><p>Four&nbsp;five
<form><input name=q><button>Go</button></form><div class="ad">Buy</div><ul><li>x<li>y</ul>
<section id="comments"><article>Nice!</article></section></article><aside>Side</aside><footer>&copy; me</footer>"""


def test_main_text_of_one_page():
    assert main_text(parse(PAGE), set()) == "Big & small\nOne two three\nFour five\nx\ny"
    assert main_text(parse("plain &lt;text&gt; < 3"), set()) == "plain <text> < 3"


def test_templates_of_a_site_go(spark):
    banner = "<div><span>Read us daily</span></div>"
    rows = [(i, f"http://a.org/{i}", f"<body>{banner}<div><p>Story {i} has its own words</p></div></body>", 1) for i in range(12)]
    rows += [(100 + i, "http://b.org/x", f"<body>{banner}<div><p>The same story</p></div></body>", 1) for i in range(12)]
    rows += [(50, "http://a.org/short", f"<body>{banner}<div><p>Brief</p></div></body>", 1)]
    rows += [(200, None, None, 1), (201, "", "", 1), (None, "http://a.org/", "<p>no id", 1)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert all(got[i] == f"Story {i} has its own words" for i in range(12))
    assert got[50] == "Brief"
    assert got[100] == "Read us daily\nThe same story"
    assert (got[200], got[201], got[None], len(got)) == ("", "", "no id", 28)
