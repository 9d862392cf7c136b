"""Main text of made-up pages."""

import random

from tidemark.llm import main_text
from tidemark.llm.main_text import extract_main_text, read_page, repeated_words

ARTICLE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="ad">Buy <div>now</div> cheap</div><article><h1>Title &amp; more</h1><p>First <b>bo</b>ld
line.<br>Next&nbsp;line<p class="notice">We use cookies<p>Second &lt;p&gt;<section id="comments"><p>Nice!</p></section>
<form>Mail <input> me</form><script>var x = "<p>no</p>";</script></article><footer>&copy; us</footer>"""


def test_marked_article(spark):
    pages = [(1, "http://a.example/x", ARTICLE), (2, None, None), (3, "", ""), (4, "http://a.example/y", ARTICLE),
             (5, "x", "<main>Cut &amp"), (6, "x", "<p>No closing <i>tag")]
    got = {r["page_id"]: r for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    expected = "Title & more First bold line. Next line Second <p>"
    assert {i: r["text"] for i, r in got.items()} == {1: expected, 2: "", 3: "", 4: expected, 5: "Cut &", 6: "No closing tag"}
    assert all(r["n_chars"] == len(r["text"]) for r in got.values()) and got[2]["url"] is None


def test_repeated_runs_leave_unmarked_pages(spark):
    same = "every page of this host begins with the same long greeting to all readers"
    pages = [(i, f"http://b.example/{i}", f"<div>{same}</div><p>{i} says something of its own {i}</p>") for i in range(5)]
    pages.append((9, "http://c.example/", f"<div>{same}</div>"))
    got = {r["page_id"]: r["text"] for r in extract_main_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"{i} says something of its own {i}" for i in range(5)}, 9: same}


def test_pages_fetched_again_keep_their_texts(spark, monkeypatch):
    same, other = "a text of ten words that stands on this page", "and twenty words which two different pages of this host have"
    rows = [(1, "http://d.example/1", f"<p>{same}"), (1, "http://d.example/1", f"<p>{same}"), (2, "http://d.example/1?", f"<p>{same}"),
            (3, "http://d.example/3", f"<p>{other} x"), (4, "http://d.example/3", f"<p>{other} y"), (5, None, f"<p>{same}")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for together in (2_000, 2):
        monkeypatch.setattr(main_text, "PAGES_TOGETHER", together)
        got = sorted((r["page_id"], r["text"]) for r in extract_main_text(pages).collect())
        assert got == [(1, same), (1, same), (2, same), (3, f"{other} x"), (4, f"{other} y"), (5, same)]
        more = pages.union(spark.createDataFrame([(6, "http://d.example/6", f"<p>{other} z")], pages.schema))
        got = {r["page_id"]: r["text"] for r in extract_main_text(more).collect()}
        assert [got[i] for i in (3, 4, 6)] == ["x", "y", "z"]
    assert extract_main_text(pages.where("false")).collect() == []


def test_repeats_equal_brute_force():
    rng = random.Random(2)
    for _ in range(60):
        streams = [rng.choices("abc", k=rng.randrange(0, 30)) for _ in range(rng.randrange(1, 6))]
        runs = [{tuple(s[i:i + 4]) for i in range(len(s) - 3)} for s in streams]
        for k, (stream, mask) in enumerate(zip(streams, repeated_words(streams, 4))):
            others = set().union(*(r for j, r in enumerate(runs) if j != k))
            starts = [i for i in range(len(stream) - 3) if tuple(stream[i:i + 4]) in others]
            assert mask.tolist() == [any(s <= i < s + 4 for s in starts) for i in range(len(stream))]


def test_large_hosts_lose_the_same_runs_as_small_ones(spark, monkeypatch):
    rng = random.Random(4)
    rare = "this passage stands on only two of the many pages of the host"
    pages = [(i, f"http://{'ab'[i % 2]}.example/{i}", "<p>" + " ".join(rng.choices("uvwxyz", k=rng.randrange(40))) + f"<p>{i} " +
              (rare if i in (3, 77) else "") + f" {i}") for i in range(90)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    small = sorted(map(tuple, extract_main_text(docs).collect()))
    monkeypatch.setattr(main_text, "PAGES_TOGETHER", 4)
    assert sorted(map(tuple, extract_main_text(docs).collect())) == small
    assert not any(rare in text for _, _, text, _ in small)


def test_valid_pages_keep_their_texts():
    head = "<!DOCTYPE html><html><head><meta charset=utf-8><title>T</title><noscript><img src=x>no</noscript><style>p{}</style>"
    assert read_page(f"{head}<body><article><p>Text</article>") == ("Text", True)
    assert read_page(f"{head}<p>Text") == ("Text", False)
    assert read_page(f"{head}</head><body><p>Text</body></html>") == ("Text", False)
    parts = "".join(f'<section id="{x}"><h2>{x}</h2></section>' for x in ("related-work", "notices", "related-posts", "comments"))
    assert read_page(f"<article>{parts}</article>") == ("related-work notices", True)
    for wrapper in ("layout has-sidebar", "site header-fixed", "no-comments post", "sidebar"):
        assert read_page(f'<div class="{wrapper}"><article>Text</article></div>') == ("Text", True)
    adverts = '<ul><li class="ad">Buy</li><li>One</li></ul><table><tr><td class="ad-slot">Buy</td><td>Two</td></tr></table>'
    assert read_page(f'<article>{adverts}</article><div class="comments"><article>Nice</article></div>') == ("One Two", True)
    assert read_page('<div id="cookie-notice-2">We use cookies</div><article>Text</article>') == ("Text", True)
