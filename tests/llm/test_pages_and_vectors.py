import base64
import gzip
import hashlib
import io
import time

import numpy as np
import pytest

from tillroll.llm import html_text, pivot_index, url_filter, warc
from tillroll.session import shared_dir

# Made-up pages; one is cut off within a tag.
PAGE = """<html><head><title>T</title></head><body><div id="masthead">Site <a href=/>Home</a></div>
<div class="menu"><ul><li><a>One</a></li></ul></div><div id=content><h1>Hi</h1><p>A first <b>bo</b>ld text &amp; more
words here for all of us.</p><div class="ad-box">Buy now this and that</div><p>Second part, 1 < 2 of course too.</p></div>
<div class=comments><p>I like this one very much, said a reader.</p></div><script>if (a</p>b) x()</script><div>Copyright</div>"""
PAGES = [(1, "https://A.example.net/en/x?q", PAGE), (2, "http://b.org/fr/", PAGE), (3, None, None), (4, "no scheme", ""),
         (5, "http://c.com/\n", "<p>cut <b"), (5, "http://c.com/\n", "<p>cut <b"), (None, "http://x.net", PAGE)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    shared_dir(spark)
    path = tmp_path_factory.mktemp("pages")
    spark.createDataFrame(PAGES, "page_id long, url string, html string").write.parquet(str(path / "pages.parquet"))
    return str(path)


def test_main_text(spark, folder):
    texts = {r.page_id: r for r in html_text.page_texts_job(spark, folder).collect()}
    assert texts[1].text == ("Hi\nA first bold text & more words here for all of us.\nSecond part, 1 < 2 of course too.")
    assert texts[3].text == texts[4].text == "" and texts[1].n_chars == len(texts[1].text)


def test_marked_articles_are_returned_whole():
    page = html_text.Page("<nav>menu words here</nav><article><h1>A</h1><p>Long text of many words in it.</p><footer>tags</footer>"
                          "<p>B</p></article><aside>other words that are many too</aside>")
    assert page.text(html_text.DEFAULT_WEIGHTS) == "A\nLong text of many words in it.\nB"


@pytest.mark.parametrize("before, after", [
    ("<form>", "</form>"), ('<div class="has-sidebar">', "</div>"), ('<div class="sidebar">', "</div>")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_an_article_is_kept_whatever_is_around_it(before, after, tag):
    article = '<h2 id="related-work">Related work</h2><p id="social-impact">Many words of a long text stand here.</p>'
    page = html_text.Page(f'<body>{before}<div class="nav-bar">Home</div><{tag}>{article}</{tag}>{after}</body>')
    assert page.text(html_text.DEFAULT_WEIGHTS) == "Related work\nMany words of a long text stand here."


@pytest.mark.parametrize("tag", ["article", "div"])
@pytest.mark.parametrize("name", ["comments", "sidebar", "footer"])
def test_parts_beside_a_short_text_are_left_out_however_long(tag, name):
    part = f'<div class="{name}">' + "<p>A reader says many words here.</p>" * 40 + "</div>"
    for page in (f"<body><{tag}><p>A short text of some words.</p></{tag}>{part}</body>",
                 f"<body><{tag}><p>A short text of some words.</p>{part}</{tag}></body>"):
        assert html_text.Page(page).text(html_text.DEFAULT_WEIGHTS) == "A short text of some words."


def test_pages_of_comments_alone_have_no_text():
    assert html_text.Page('<div class="comments"><p>A reader says many words here.</p></div>').text(html_text.DEFAULT_WEIGHTS) == ""


@pytest.mark.parametrize("unit", ["<div>", '<p title=">word ', "<p '>x' ", "<p ", "<div></td>", "<form>", '<div class="sidebar">', "<!-- <b"])
def test_time_grows_with_the_length_of_broken_pages(unit):
    def seconds(times):
        start = time.process_time()
        html_text.Page(unit * times + "some words" + "</div></form>" * times).text(html_text.DEFAULT_WEIGHTS)
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 8 * seconds(4_000) + 0.5


def test_best_region_equals_a_search_of_all_regions():
    rng = np.random.default_rng(6)
    for _ in range(200):
        parts = rng.choice(["<p>", "</p>", "<div>", "</div>", "<br>", "word ", "two words ", "<a>link</a>"], rng.integers(1, 25))
        page = html_text.Page("".join(parts))
        weights = dict(zip(("word", "linked word", "p", "div", "br", "a"), rng.integers(1, 5, 2).tolist() + rng.integers(-6, 0, 4).tolist(), strict=True))
        score = [weights[kind] * (len(text.split()) if text else 1) for kind, text, _ in page.items]
        first, last = page.best_region(weights)
        assert sum(score[first:last]) == max([0] + [sum(score[a:b]) for a in range(len(score)) for b in range(a, len(score) + 1)])


def test_long_comments_beside_an_article_are_left_out():
    comments = '<div id="comments"><article class="comment-body">' + "a reader says " * 50 + "</article></div>"
    page = html_text.Page(f"<main><article><p>A short text of some words.</p></article>{comments}</main>")
    assert page.text(html_text.DEFAULT_WEIGHTS) == "A short text of some words."


def test_url_rules_and_parts(spark, folder):
    rows = {r.page_id: r for r in url_filter.url_verdicts_job(spark, folder).collect()}
    assert (rows[1].host, rows[1].path, rows[1].rule, rows[1].verdict) == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert rows[2].rule == "org/fr/" and rows[2].verdict == "allow"
    assert (rows[3].host, rows[3].path, rows[3].rule) == (rows[4].host, rows[4].path, rows[4].rule) == ("", "", None)
    # The path of http://x.net is empty and does not start with the rule's slash.
    assert rows[None].rule is None and all(r.verdict in ("allow", "block") for r in rows.values())


def test_url_model_tells_unseen_urls_apart(spark):
    shared_dir(spark)
    urls = [(f"{w}{i}.example.com", f"/{p}/{i}", v, 1) for i in range(60)
            for w, p, v in (("news", "story", "allow"), ("win", "casino", "block"))]
    urls += [("news999.example.com", "/story/999", None, 1), ("win999.example.com", "/casino/999", None, 1)]
    scores = url_filter.url_scores(spark.createDataFrame(urls, "host string, path string, verdict string, n long")).cache()
    least = url_filter.threshold(scores)
    new = {r.host[:3]: r.score for r in scores.where("verdict IS NULL").collect()}
    assert new["new"] > least > new["win"]


def test_archived_pages_are_read_back(spark, folder):
    rows = warc.archived_pages_job(spark, folder).collect()
    assert len(rows) == len(PAGES)
    sizes = {i: (h or "").encode() for i, _, h in PAGES}
    for r in rows:
        assert r.payload_bytes == len(sizes[r.page_id])
        assert r.payload_digest == base64.b32encode(hashlib.sha1(sizes[r.page_id]).digest()).decode()
    assert {(r.page_id, r.record_type, r.refers_to) for r in rows} == {
        (1, "response", None), (2, "revisit", 1), (None, "revisit", 1), (3, "response", None), (4, "revisit", 3), (5, "response", None)}


def test_a_whole_file_stream_is_cut_into_records():
    records = [warc.record(i, "http://a b", bytes([65 + i]) * (i * 400_000), None, "2024-01-01T00:00:00Z") for i in range(4)]
    for packed in (gzip.compress(b"".join(records)), b"".join(map(gzip.compress, records))):
        assert list(warc.split_records(warc.inflate(io.BytesIO(packed)))) == records
    assert warc.read_record(gzip.compress(records[2]))["payload"] == b"C" * 800_000


def test_near_vectors_equal_brute_force(spark):
    shared_dir(spark)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16))
    vectors = [(c + rng.normal(size=16) * s).tolist() for c in centres for s in (0, 0.05, 0.2, 0.4, 0.8)]
    vectors += [vectors[0]] * 3 + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    rows = list(enumerate(vectors)) + [(0, vectors[0])]
    got = {r.vec_id: r for r in pivot_index.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    good = [i for i, v in enumerate(vectors) if v and None not in v and len(v) == 16 and np.isfinite(v).all() and any(v)]
    unit = pivot_index.unit(np.array([vectors[i] for i in good], np.float32).astype(float))
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    found = sum(got[i].n_links for i in good)
    assert 0.9 * near.sum() <= found <= near.sum() and near.sum() > 50
    assert all(got[i].n_links <= n for i, n in zip(good, near.sum(axis=1), strict=True))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(len(vectors)) if i not in good)


def test_links_within_a_large_group_of_near_vectors(spark, monkeypatch):
    shared_dir(spark)
    monkeypatch.setattr(pivot_index, "ROWS_PER_PIVOT", 3)  # as many pivots in the group as in one of a large table
    rng = np.random.default_rng(4)
    centre = pivot_index.unit(rng.normal(size=(1, 64)))
    vectors = np.concatenate([centre + 0.33 * pivot_index.unit(rng.normal(size=(1000, 64))), rng.normal(size=(2000, 64))])
    rows = spark.createDataFrame([*enumerate(vectors.tolist())], "vec_id long, embedding array<double>")
    unit = pivot_index.unit(vectors)
    links = (unit @ unit.T >= 0.9).sum() - len(unit)
    assert 0.9 * links <= sum(r.n_links for r in pivot_index.near_duplicates(rows).collect()) <= links
