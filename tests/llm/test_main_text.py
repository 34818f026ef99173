"""Main text of invented pages of one host."""

from hypothesis import given, settings
from hypothesis import strategies as st

from cartwheel.llm.main_text import Node, align, extract, induce, main_text, parse


def page(title, *paragraphs, main="article", end="</body></html>"):
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (f"<!DOCTYPE html><html><head><title>{title}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<header>Site</header><nav><ul><li><a href=/x>{title} link</a></li></ul></nav><div class='ad'>Buy {title}</div>"
            f"<div>Our motto</div><{main}><h1>{title}</h1>{body}<form>Name <input></form>"
            f"<div class=\"comments\"><p>Reader of {title}</p></div></{main}><aside>More</aside><footer>&copy; us</footer>{end}")


def test_content_only():
    text = extract(page("A &amp; B", "one\n  <b>bo</b>ld<br>two", "&lt;p&gt; &eacute;&#233;", end=""))
    assert text == "A & B one bold two <p> éé"
    assert [extract(h) for h in ("", "plain  text", "<p>a<p>b", "<!-- <p>x</p> --><i>c", "<div a='>'>d</div>")] == [
        "", "plain text", "a b", "c", "d"]


def test_blocks_that_hold_the_article_stay():
    """Made-up pages with telling names in the wrong place."""
    assert extract('<body class="post no-sidebar"><p>Text</p></body>') == "Text"
    assert extract('<body><form><nav>Menu</nav><div>Text of the page</div></form></body>') == "Text of the page"
    assert extract('<div class="widget"><article><p>Text</p></article></div><div class="site-footer">Us</div>') == "Text"
    assert extract('<div class="with-ads"><p>Text</p></div><div class="ads">Buy</div>') == "Text"
    assert extract('<div>Post</div><div class="comments"><p>Much longer words of a reader</p></div>') == "Post"


def test_menus_without_names():
    menu = '<ul><li><a href="/">Home</a><li><a href="/a">About</a></ul>'
    assert extract(f"<div>{menu}</div><div><p>Text with a <a href=/>link</a></p></div>") == "Text with a link"
    assert extract(f"<article>{menu}<p>Text</p></article>") == "Home About Text"


def test_broken_tags_and_endless_pages():
    assert extract('<p class="x"">a</p><p title="b>c">d</p><a href="e>f</a>') == "a d f"
    assert extract("<div>" * 10_000 + "deep" + "</div>" * 10_000 + "<p>end</p>") == "deep end"
    deep = ["<div>" * 3000 + f"t{k}" for k in range(4)]
    assert extract(deep[0], induce(deep)) == "t0"
    long = ["<h1>Same</h1>" + "".join(f"<p>{k} {i}</p>" for i in range(1500 + k)) + "<div>Bye</div>" for k in range(4)]
    text = extract(long[1], induce(long))
    assert text.startswith("1 0 1 1 ") and text.endswith(" 1 1500")


def test_constant_nodes_are_template():
    pages = [page(f"T{k}", f"text {k}", "more " * k, main="div") for k in range(6)]
    template = induce(pages)
    assert "Our motto" in template and "text 1" not in template
    assert extract(pages[3]) == "Our motto T3 text 3 more more more"
    assert extract(pages[3], template) == "T3 text 3 more more more"
    assert induce(pages[:2]) == ""


def test_tree_matching_finds_the_most_shared_nodes():
    a, b = (parse(h) for h in ("<ul><li>1<li>2</ul><p>x</p><div><p>y</p></div>", "<p>x</p><h2>n</h2><div><p>y</p><p>z</p></div>"))
    size, pairs = align(a, b)
    assert size == len(pairs) == 4
    assert [(x.key, x.text(), y.text()) for x, y in pairs][0][0] == "page"


def test_long_lists_are_matched_like_short_ones():
    """Invented lists that differ at both ends and in the middle, short and long."""
    for n in (5, 400):
        a = parse("<h1>a</h1>" + "<p>x</p>" * n + "<h2>m</h2>" + "<p>x</p>" * n + "<h3>z</h3>")
        b = parse("<h4>b</h4>" + "<p>x</p>" * n + "<h2>m</h2><pre>c</pre>" + "<p>x</p>" * n + "<h5>y</h5>")
        size, pairs = align(a, b)
        assert size == len(pairs) == 2 * n + 2 and all(x.key == y.key for x, y in pairs)


@settings(max_examples=100, deadline=None)
@given(*[st.recursive(st.just(()), lambda t: st.lists(st.tuples(st.sampled_from("ab"), t), max_size=5), max_leaves=14)] * 2)
def test_matching_equals_a_plain_search(x, y):
    def tree(parts):
        return [(k, tree(c)) for k, c in parts]

    def most(p, q):
        if not p or not q:
            return 0
        (k, c), (m, d) = p[-1], q[-1]
        both = 1 + most(c, d) + most(p[:-1], q[:-1]) if k == m else 0
        return max(both, most(p[:-1], q), most(p, q[:-1]))

    def node(parts, key="page"):
        made = Node(key)
        made.children = [node(c, k) for k, c in parts]
        return made
    size, pairs = align(node(x), node(y))
    assert size == len(pairs) == 1 + most(tree(x), tree(y))


def test_pages(table):
    rows = [(k, f"https://www.Host.example/{k}", page(f"T{k}", f"text {k}", main="div"), "x") for k in range(9)]
    rows += [(20, None, None, "x"), (21, "nowhere", "", "x"), (None, "http://other.example", "<p>Alone</p>", "x"), rows[0]]
    got = main_text(table(rows, "page_id long, url string, html string, host string"))
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    expected = [(k, u, f"T{k} text {k}") for k, u, _, _ in rows[:9] + rows[-1:]] + [
        (20, None, ""), (21, "nowhere", ""), (None, "http://other.example", "Alone")]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(repr((*r, len(r[2]))) for r in expected)
    assert main_text(table([], "page_id long, url string, html string")).count() == 0
