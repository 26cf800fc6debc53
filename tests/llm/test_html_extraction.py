"""Main text of made-up pages."""

import random

import pytest

from pricelake.llm import html_extraction as h
from pricelake.llm.page_tree import _parse, align, read_page


def text(html):
    return "\n".join(b.text for b in h._wanted(read_page(html)[1]))


def test_only_the_article_remains():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="home">
      <header><h1>Site</h1></header><nav><ul><li><a href="/a">A</a></ul></nav><div id='cookie-notice'>We use cookies</div>
      <script>var t = "</p>";</script><!-- <p>old</p> -->
      <article><header><h1>Tom &amp; Jerry</h1></header><p>First <b>bo</b>ld
         line<br>goes on<p class=lead>Second&nbsp;one &#8364;5 &lt;tag&gt;
      <ul><li>x<li>y</ul><aside>More</aside><form>Name <input></form><div class="ad">Buy</div>
      <table><tr><td>1</td><td>2</td></tr></table><section class="comments"><p>Nice!</p></section></article>
      <div class="sidebar">Links</div><footer>&copy; me</footer>"""
    assert text(page) == "Tom & Jerry\nFirst bold line goes on\nSecond one €5 <tag>\nx\ny\n1 2"


def test_pages_without_a_main_element_and_broken_pages():
    assert text("<body><div>Hello <i>you</i></div><p>There</body>") == "Hello you\nThere"
    assert text("just text &am") == "just text &am"
    assert text("<article><p>cut off <b cla") == "cut off"
    assert text("") == text("<nav>only menu</nav>") == ""
    deep = "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after"
    assert text(deep) == "deep\nafter"


@pytest.mark.parametrize("wrapped", [
    "<div class='content-sidebar-wrap'>{}</div>", "<div class=has-sidebar><main>{}</main></div>", "<form id=page>{}</form>",
    "<form><div class='has-sidebar'><article>{}</article></div></form>", "<main class='with-header'>{}</main>"])
def test_wrappers_named_like_furniture_keep_their_content(wrapped):
    inner = "<p>The story is told here</p><div class=sidebar>Links</div>"
    assert text(f"<body><nav>Menu</nav>{wrapped.format(inner)}<footer>End</footer></body>") == "The story is told here"


def test_long_comments_and_adverts_stay_furniture():
    page = "<h1>Title</h1><p>Short</p><div class=comments><ol><li>{0}</ol><form>Reply</form></div><div class=ad>{0}</div>"
    assert text(page.format("many more words " * 9)) == "Title\nShort"


def test_a_teaser_is_not_the_main_text():
    assert text("<div><p>The long story is told here</p></div><article>Read on</article>") == "The long story is told here\nRead on"


def test_tree_matching_aligns_what_is_there():
    a = read_page("<body><div class=x><p>1<p>2</div><ul><li>3</ul></body>")[0]
    b = read_page("<body><h1>0</h1><div class=x><p>1</div><hr><ul><li>3<li>4</ul></body>")[0]
    assert a == "(body(div.x(p())ul(li())))" and b == "(body(h1()div.x(p())ul(li())))"
    assert align(a, b) == {0: 0, 1: 1, 2: 3, 3: 4, 4: 5, 5: 6}


def test_text_shared_by_a_hosts_pages_is_template(spark):
    page = "<body><div class=box><p>{}</p><p>{}</p></div><div class=end>Follow the river home</div></body>"
    rows = [(k, f"https://a.example/{k}", page.format(f"Story number {k} is told here at length", "Same second line" if k % 5 == 0 else k))
            for k in range(20)]
    # One article copied many times stays an article.
    rows += [(100 + k, f"https://copies.example/{k}", page.format("The very same story, told again and again", "x")) for k in range(12)]
    rows += [(200, None, page.format("No host", "y")), (201, "https://a.example/n", None), (202, "not a url", ""), (None, None, None)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, host string")
    found = {r.page_id: r.text for r in h.extract_main_text(pages).collect()}
    assert len(found) == len(rows)
    assert found[5] == "Story number 5 is told here at length\nSame second line"
    assert found[7] == "Story number 7 is told here at length\n7"
    assert found[103] == "The very same story, told again and again\nx\nFollow the river home"
    assert found[200] == "No host\ny\nFollow the river home"
    assert found[201] == found[202] == found[None] == ""
    assert h.extract_main_text(pages.limit(0)).count() == 0


def article(*parts):
    return "<body><article>" + "".join(parts) + "</article></body>"


@pytest.mark.parametrize("html, wanted", [
    (article("<p>One <svg/> two</p><p>three</p>"), "One two\nthree"),
    (article("<p>One <svg-icon></svg-icon> two</p><video-player src='x'></video-player><p>three</p>"), "One two\nthree"),
    (article("<p>One</p><video><source src='x'>", "<p>two</p>"), "One\ntwo"),
    (article("<p>One</p><svg><text>no</text></svg><script>no</script><p>two</p>"), "One\ntwo"),
    (article("<div>" * 70 + "deep" + "</div>" * 70, "<p>after</p>"), "deep\nafter"),
    (article("<div class='entry-header'><h1>Title</h1></div><p>Body</p>"), "Title\nBody"),
    (article("<p>Body</p><section id='related-work'><p>Earlier studies</p></section><p class='share-price'>Shares rose</p>"),
     "Body\nEarlier studies\nShares rose"),
    (article("<p>Let <math><mi>x</mi></math> be one</p>"), "Let x be one"),
    (article("<p>Body</p><div class='share-buttons'>Send</div><div class='related-posts'>More</div><ul class='comment-list'><li>First!</li></ul>"),
     "Body"),
])
def test_nothing_of_the_article_is_lost(html, wanted):
    assert text(html) == wanted


def plain_match(a, b):
    """Size of the largest match of two trees, by trying to leave out or pair the last children."""
    if a[0] != b[0]:
        return 0
    best = lambda x, y: 0 if not x or not y else max(best(x[:-1], y), best(x, y[:-1]), best(x[:-1], y[:-1]) + plain_match(x[-1], y[-1]))
    return 1 + best(a[2], b[2])


def test_alignment_matches_as_much_as_a_plain_search():
    rng = random.Random(1)
    tree = lambda depth: f"{rng.choice('ab')}({''.join(tree(depth - 1) for _ in range(rng.randint(0, 3) if depth else 0))})"
    for _ in range(200):
        one, other = f"r({tree(2)}{tree(2)})", f"r({tree(2)}{tree(2)})"
        found = align(one, other)
        assert len(found) == plain_match(_parse(one), _parse(other)) or one == other
        assert len(set(found.values())) == len(found)
