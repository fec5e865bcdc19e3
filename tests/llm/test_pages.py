import gzip
import hashlib
import math
import re
import time

import pytest

from tabular_spark.llm import main_text, url_rules, warc

ARTICLE = ("<article><header><h1>A &amp; B</h1></header><p>First   paragraph,\n with <b>bold</b>face.<p>Second one &#8211; it "
           "ends&nbsp;here.<ul><li>point<li>other</ul></article>")
FRAME = ("<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body class='no-sidebar'><header>Site name</header>"
         "<nav><ul><li><a href='/'>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies, as everyone does, to watch you."
         "</div>{}<div id='comments'><p>I liked this very much, and so did all of my friends, thank you.</p></div>"
         "<form><label>Your mail</label></form><script>var a = '</p>';</script><footer>&copy; them</footer></body></html>")
TEXT = "A & B First paragraph, with boldface. Second one – it ends here. point other"


@pytest.mark.parametrize("page, text", [
    (FRAME.format(ARTICLE), TEXT),
    (FRAME.format("<div class=wrap>" + ARTICLE.replace("article>", "div>").replace("header>", "div>") + "</div>"), TEXT),
    (FRAME.format(ARTICLE).upper().replace("&AMP;", "&amp;").replace("&NBSP;", "&nbsp;"), TEXT.upper()),
    (FRAME.format(ARTICLE).split("<ul><li>point")[0], TEXT.split(" point")[0]),  # cut off
    ("<p>Only text", "Only text"), ("plain &lt; text", "plain < text"), ("", ""), (None, ""), ("<nav>menu</nav>", ""),
    ("<p>a < b and 'quoted\" <", "a < b and 'quoted\" <"),
])
def test_main_text(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("page, text", [
    ("<div><div><h1>Title</h1></div><p>The body, at last.</p></div>", "Title The body, at last."),
    ("<div><p>A long lead, with no heading of its own.</p></div><div><h2>One</h2><p>Short.</p><h2>Two</h2><p>Short.</p></div>",
     "A long lead, with no heading of its own. One Short. Two Short."),
    ("<div><h1><a href='/1'>Title</a></h1></div><div>by me</div><div>today</div><article><h2>One</h2><p>The body, at last.</p></article>",
     "Title by me today One The body, at last."),
    ("<div><h2>Site</h2></div><div>menu</div><div>more</div><article><h1>Title</h1><p>The body, at last.</p></article>",
     "Title The body, at last."),
])
def test_text_beside_a_wrapped_heading_stays(page, text):
    assert main_text.main_text(page) == text


@pytest.mark.parametrize("opening, closing", [
    ("<article class='post category-social'>", "</article>"),
    ("<div class='elementor-widget elementor-widget-theme-post-content'>", "</div>"),
    ("<div class='page comments-open'>", "</div>"),
])
def test_names_do_not_take_the_body_away(opening, closing):
    body = f"{opening}<h1>Title</h1><p>The body, in a few words.</p><div class='share'>Send it on</div>{closing}"
    comments = "<div id='comments'><p>" + "So true, all of it. " * 50 + "</p></div>"
    assert main_text.main_text(body) == main_text.main_text(body + comments) == "Title The body, in a few words."


@pytest.mark.parametrize("page", [
    "<div><p>A word before.</p></div><div>{}</div>", "<div>{}</div><div><p>And so it ended.</p></div>",
    "<p>In short: it rained.</p><div>{}</div><p>The end.</p>",
    "<div><p>It rained, and it rained, and then it rained again, all day.</p></div><article>{}</article>",
])
def test_short_first_and_last_sections_stay(page):
    page = page.format("<p>Then it rained, as it does here, for days.</p>" * 30)
    assert main_text.main_text(page) == " ".join(re.sub("<[^>]*>", " ", page).split())


def test_a_notice_longer_than_the_article_is_left_out():
    notice = "<div class='ad'>Buy this, and that, and all the rest of it.</div>"
    assert main_text.main_text(f"{notice}<div class='widget'><article><p>Brief.</p></article></div>") == "Brief."


def test_teasers_do_not_take_the_body_away():
    page = ("<div><h1>Title</h1></div><div class='post-widget'><p>The body, in full.</p><p>More of it.</p></div>"
            "<div><article><h3>Other</h3><p>A teaser.</p></article></div>")
    assert main_text.main_text(page).startswith("Title The body, in full. More of it.")


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>", "<head><link rel=x href=y>{}",
    "<body><form action='/page' id='main'><input type=hidden><div>{}</div></form></body>",
    "<form><header>Site</header><nav>Menu</nav>{}<label>Your mail</label><button>Send</button></form>",
])
def test_open_heads_and_forms_around_the_page(page):
    body = "<h1>Title</h1><p>The body, in full.</p><p>More of it.</p>"
    assert main_text.main_text(page.format(body)) == "Title The body, in full. More of it."
    assert main_text.main_text(page.format(f"<article>{body}</article>")) == "Title The body, in full. More of it."


@pytest.mark.parametrize("depth", [5, 260, 3000])
def test_lists_of_links_go_and_single_links_stay(depth):
    body = ("<h2><a href='/'>Title</a></h2><p>The body, in full.</p><p><a href='/s'>The source</a></p><p>See <a href='/t'>this</a>.</p>"
            "<ul><li><a href='/1'>Another story</a><li><a href='/2'>And another</a></ul><p>The <a href='/x' rel=sponsored>Buy!</a> end.</p>")
    page = "<article>" + "<div>" * depth + body + "</div>" * depth + "</article>"
    assert main_text.main_text(page) == "Title The body, in full. The source See this. The end."


def test_path_scores_follow_their_definition():
    pieces = main_text.parse("<div><p>One, two.</p><p>Three</p><ul><li><a>x</a><li><a>yy</a></ul></div><p>Four!</p>")
    own, smoothed = main_text.path_scores(pieces, reach=1)
    # Letters outside links and punctuation marks, both for each piece of a path.
    assert own.tolist() == [7 * 2, 7 * 2, 0, 0, 5 * 2]
    side = math.exp(-2)
    padded = [14, *own, 10]
    assert smoothed.tolist() == pytest.approx([(a * side + b + c * side) / (1 + 2 * side) for a, b, c in zip(padded, padded[1:], padded[2:])])


def test_time_grows_with_the_page():
    def seconds(n):
        start = time.process_time()
        main_text.main_text("<section>text</b></i></q>" * n)
        return time.process_time() - start

    assert seconds(16_000) < 10 * seconds(4000)


def test_left_out_text_keeps_the_words_around_it_apart():
    assert main_text.main_text("<p>one, two<br><span class=ad>Buy</span>three, four.</p>") == "one, two three, four."


def test_main_text_of_deep_and_long_pages():
    assert main_text.main_text("<div>" * 3000 + "deep text") == "deep text"
    assert len(main_text.main_text("<p>word word.</p>" * 20_000)) == 20_000 * 11 - 1


def _plain_verdict(url, rules, default="allow"):
    """Host, path, rule and verdict by trying all rules."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
    host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
    path = rest[cut:].split("?")[0].split("#")[0]
    fits = []
    for rule, verdict in rules:
        rule_host, slash, rule_path = rule.partition("/")
        if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
            fits.append((len(rule), len(rule_host), rule, verdict))
    return (host, path, *(max(fits)[2:] if fits else (None, default)))


def test_url_rules_match_a_scan_of_all_rules(spark, sf001):
    urls = {r.page_id: r.url for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = url_rules.page_verdicts(spark, sf001).collect()
    assert len(rows) == len(urls) and {r.verdict for r in rows} == {"allow", "block"}
    for r in rows:
        assert tuple(r)[1:] == _plain_verdict(urls[r.page_id], url_rules.SITE_RULES)


def test_nested_rules_and_odd_urls(spark):
    rules = [("net/", "block"), ("a.net/", "allow"), ("b.a.net/x", "block"), ("b.a.net/", "allow"), ("ab.net/y/", "allow"),
             ("zz/", "block")]
    urls = [None, "", "no scheme", "http://", "http://net", "http://net/", "HTTP://B.A.NET/x?q", "http://c.b.a.net/xy#z", "http://xnet/",
            "http://ab.net/y", "http://ab.net/y/1", "http://a-b.net/", "http://a.net?/", "ftp://É.net/é", "http://a.b.net./", "x://zz/\n/",
            "x://zz\n/"]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls * 30)], "page_id long, url string, key string")
    for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, rules)).collect():
        assert tuple(r)[1:] == _plain_verdict((urls * 30)[r.id], rules)
    assert {r.verdict for r in url_rules.judge_urls(pages, url_rules.rule_table(spark, []), "block").collect()} == {"block"}
    assert url_rules.judge_urls(pages.limit(0), url_rules.rule_table(spark, rules)).count() == 0


def test_archives_give_back_what_was_written(spark, scratch_dir):
    long_page = "é" * 600
    rows = [(1, "http://a/", long_page), (2, "http://b/\r\nX: y", long_page), (3, None, None), (4, "u", ""), (5, "u", "short"),
            (6, "u", "short"), (7, "u", "x" * 300_000), (None, "u", long_page), (2, "http://b/\r\nX: y", long_page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.archive_pages(pages, f"{scratch_dir}/warc")
    found = warc.read_archive(spark, f"{scratch_dir}/warc").collect()
    assert len(found) == len(rows)
    by_id = {r.record_id: r for r in found}
    for page_id, url, page in rows:
        r, payload = by_id[f"<urn:record:{'' if page_id is None else page_id}>"], (page or "").encode()
        revisit = page == long_page and page_id != 2
        assert (r.type, r.refers_to) == (("revisit", "<urn:record:2>") if revisit else ("response", None))
        assert (r.payload_bytes, r.digest) == (len(payload), "sha1:" + hashlib.sha1(payload).hexdigest())
        assert r.payload is None if revisit else r.payload == payload
        assert r.uri == (None if url is None else url.replace("\r\n", "  "))
    revisits = warc.read_archive(spark, f"{scratch_dir}/warc", payloads=False).where("type = 'revisit'")
    assert revisits.count() == 2 and "payload" not in revisits.columns


def test_archives_from_elsewhere_are_read(spark, scratch_dir):
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: application/warc-fields\r\nContent-Length: 4\r\n\r\na: b\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nContent-Length: 5\r\n\r\nhello"
    page = (b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a/\r\nContent-Type: application/http; msgtype=response\r\n"
            b"Content-Length: %d\r\n\r\n" % len(http)) + http + b"\r\n\r\n"
    with open(f"{scratch_dir}/other.warc.gz", "wb") as file:
        file.write(gzip.compress(info) + gzip.compress(page))
    rows = warc.read_archive(spark, scratch_dir).collect()
    assert [(r.type, r.uri, r.payload) for r in rows] == [("warcinfo", None, b"a: b"), ("response", "http://a/", b"hello")]


def test_empty_and_unreadable_archives(spark, scratch_dir):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    warc.archive_pages(pages, f"{scratch_dir}/none")
    assert warc.read_archive(spark, f"{scratch_dir}/none").count() == 0
    warc.archive_pages(spark.createDataFrame([(1, "u", "x")], pages.schema), f"{scratch_dir}/some/below")
    assert warc.read_archive(spark, f"file:{scratch_dir}/some").count() == 1
    with open(f"{scratch_dir}/some/plain.warc", "wb") as file:
        file.write(b"WARC/1.0\r\n\r\n")
    with pytest.raises(Exception, match="compressed record by record"):
        warc.read_archive(spark, f"{scratch_dir}/some").count()


def test_folders_keep_their_file_system(monkeypatch):
    asked = []
    seen = type("Store", (), {"from_uri": staticmethod(asked.append)})
    monkeypatch.setattr(warc, "pafs", type("Arrow", (), {"FileSystem": seen}))
    for path in ("s3a://bucket/a", "hdfs:/a", "hdfs://host:9000/a", "file:/a", "file:///a"):
        warc._folder(path)
    assert asked == ["s3://bucket/a", "hdfs:///a", "hdfs://host:9000/a", "file:///a", "file:///a"]
    for path in ("/a", "ftp://host/a", "a/b"):
        with pytest.raises(ValueError, match="scheme"):
            warc._folder(path)


def test_archive_of_a_page_table(spark, sf001):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    last = {p: i for i, p in sorted(pages.items())}
    rows = warc.page_archive(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        payload = pages[r.page_id]
        first = last[payload] if len(payload) >= 1000 else r.page_id
        want = ("response", None) if first == r.page_id else ("revisit", first)
        assert tuple(r)[1:] == (len(payload), hashlib.sha1(payload).hexdigest(), *want)
