"""Operators on pages: main text, archives and URL verdicts. All pages are made up for these tests."""

from __future__ import annotations

import hashlib
import uuid

from matchform.llm import html_wrappers, url_filter, warc

SCHEMA = "page_id bigint, url string, html string, text string, data string"


def _pages(spark, rows):
    return spark.createDataFrame([(k, u, h, "old", "x") for k, u, h in rows], SCHEMA).repartition(2)


def test_main_text(spark):
    article = (
        "<html><head><title>T</title><script>var a='</p><p>no';</script></head><body><header>Site</header><nav><a>Menu</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Head &amp; more</h1><p>One <b>two</b>\n three<br>four"
        "<p>Five &#233;</p><form>Name</form><div class='comments'><p>Nice!</p></div></article><aside>Side</aside><footer>End</footer>")
    plain = "<body><div id='menu'>Home</div><div><p>Read our daily letter</p><p>{0} text</p></div></body>"
    rows = [(1, "http://a.example/1", article), (2, "http://a.example/2", None), (3, None, ""), (4, "x", "just text")]
    rows += [(10 + k, f"http://b.example/{k}", plain.format(name)) for k, name in enumerate(("First", "Second", "Third", "Fourth"))]
    got = {r.page_id: r.text for r in html_wrappers.extract_text(_pages(spark, rows)).collect()}
    assert got == {1: "Head & more\n\nOne two three four\n\nFive é", 2: "", 3: "", 4: "just text",
                   10: "First text", 11: "Second text", 12: "Third text", 13: "Fourth text"}


def test_copied_pages_keep_their_text(spark):
    page = "<body><div><h1>{0}</h1><p>Read our daily letter</p><p>Text of {0}</p><p>{1} readers</p></div></body>"
    rows = [(k, f"http://copies.example/{k}", page.format("one", 7 * k)) for k in range(4)]
    rows += [(10 + k, f"http://half.example/{k}", page.format("one" if k < 5 else f"page {'abcde'[k - 5]}", k)) for k in range(10)]
    got = {r.page_id: r.text for r in html_wrappers.extract_text(_pages(spark, rows)).collect()}
    assert [got[k] for k in range(4)] == [f"one\n\nRead our daily letter\n\nText of one\n\n{7 * k} readers" for k in range(4)]
    assert got[10] == "one\n\nText of one\n\n0 readers" and got[17] == "page c\n\nText of page c\n\n7 readers"


def test_side_words_of_outer_elements_do_not_hide_the_main_text():
    def main_text(page: str) -> list[str]:
        blocks = html_wrappers.page_blocks(page)
        kind = "article" if any(b.kind == "article" for b in blocks) else "plain"
        return [b.text for b in blocks if b.kind == kind]

    side = "<div class='sidebar'><article>Teaser</article></div>"
    assert main_text(f"<div class='content-sidebar-wrap'><main><p>Text</p></main>{side}</div>") == ["Text"]
    assert main_text("<div class='content-sidebar-wrap'>Menu<article><p>Text</p></article></div>") == ["Text"]
    assert main_text("<div class='page has-sidebar'><div><p>Text</p></div><div class='sidebar'>Links</div></div>") == ["Text"]
    assert main_text(f"<article>Text</article>{side}") == ["Text"]
    assert main_text("<div>Text</div><div class='comments'><article>Nice!</article></div>") == ["Text"]
    assert main_text("<div>Text</div><aside><main>Side</main></aside>") == ["Text"]


def test_whole_pages_give_the_story_alone(spark):
    story = "<h1>A day out</h1><p>We went to the sea.</p><p>It rained.</p>"
    pages = [
        f"<body><form id='aspnetForm' action='/'><nav>Menu</nav><div>{story}</div><footer>End</footer></form></body>",
        f"<body><nav>Menu</nav><div class='article-body share-enabled'>{story}</div></body>",
        f"<body><div title='the hidden gems'>{story}</div><div hidden>Secret</div><div style='display: none'>Gone</div></body>",
        f"<body><div>{story}</div><article class='comment'><p>Nice!</p></article></body>",
        f"<body><article>{story}<article><p>Nice!</p></article></article><article class='teaser'>More news</article></body>",
        f"<body><main>{story}<div class='comments'><article>Nice!</article></div></main><form><p>Your name</p></form></body>",
        f"<body><div class='story social'>{story}</div><div class='social'>Follow us</div></body>",
    ]
    rows = [(k, f"http://{k}.example/", page) for k, page in enumerate(pages)]
    got = {r.page_id: r.text for r in html_wrappers.extract_text(_pages(spark, rows)).collect()}
    assert got == dict.fromkeys(range(len(pages)), "A day out\n\nWe went to the sea.\n\nIt rained.")


def test_everyday_words_do_not_block_urls():
    def blocked(url: str) -> bool:
        strict, soft = url_filter.vocabulary_hits(url, url_filter.STRICT_TERMS, url_filter.SOFT_TERMS, url_filter.HOST_TERMS)
        return strict > 0 or soft >= url_filter.SOFT_LIMIT

    good = ("farm/buy-seeds", "free-click-and-collect", "track-record/loan-to-museum", "health/adult-social-care", "recipes/spam-musubi")
    assert not [path for path in good if blocked(f"https://www.example.org/{path}")]
    assert blocked("https://buy-ads.example.org/") and blocked("https://example.org/free-poker") and blocked("https://a.org/x?porn")


def test_wrappers_hold_optional_and_repeated_slots():
    read = html_wrappers._read
    assert html_wrappers._written(html_wrappers.align(html_wrappers.fold(read("h p p")), read("h p img p"))) == "h p+ img? p?"
    assert html_wrappers._written(html_wrappers.fold(read("h p h p h p"))) == "h+ p+"


def test_archive_round_trip(spark, scratch):
    long, huge = "<p>é</p>" * 200, "0123456789" * 80_000
    rows = [(1, "http://a", long), (5, "b\r\nX: y", long), (3, None, long), (2, "c", "short"), (4, "d", "short"), (6, "e", None),
            (7, "f", "\r\n\r\nWARC/1.1\r\n\r\n"), (8, "g", huge)]
    folder = f"{scratch}/{uuid.uuid4().hex}"
    chunks = warc.read_chunks(spark, warc.write_archives(_pages(spark, rows), folder)).collect()
    last = {r.page_id: r for r in chunks if r.last}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (last[page_id].payload_bytes, last[page_id].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        if last[page_id].record_type == "response":
            own = sorted((r for r in chunks if r.page_id == page_id), key=lambda r: r.chunk)
            assert b"".join(bytes(r.data) for r in own) == payload
    assert {k: r.refers_to for k, r in last.items() if r.record_type == "revisit"} == {1: 5, 3: 5}
    assert sum(r.page_id == 8 for r in chunks) > 2


def test_url_verdicts(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "example.com", "/en/"),
             url_filter.Rule("allow", "www.example.com", "/en/")]
    urls = {
        "http://www.Example.COM/en/x?y": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
        "http://m.example.com/en/": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "https://casino-win.example.net/": ("casino-win.example.net", "/", None, "block"),
        "https://occasinos.example.net/freedom": ("occasinos.example.net", "/freedom", None, "allow"),
        "https://x.net/free#free": ("x.net", "/free", None, "allow"),
        "https://x.net/free-bets": ("x.net", "/free-bets", None, "block"),
        "no host": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = _pages(spark, [(k, u, None) for k, u in enumerate(urls)])
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == urls


def test_empty_tables(spark, scratch):
    none = _pages(spark, [(1, "u", "h")]).filter("false")
    assert html_wrappers.extract_text(none).count() == 0
    assert url_filter.judge_urls(none).count() == 0
    assert warc.read_chunks(spark, warc.write_archives(none, f"{scratch}/{uuid.uuid4().hex}")).count() == 0
