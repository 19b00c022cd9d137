"""Tokens, benchmark passages, quality, page text, URL verdicts and licences on small made-up rows."""

import os

import numpy as np
from tokenizers import Tokenizer

from autovalue.llm.bpe import decode, encode, read_spec
from autovalue.llm.decontamination import contamination, phrase_matches
from autovalue.llm.page_text import main_text
from autovalue.llm.quality import document_quality, quality_model, with_quality
from autovalue.llm.url_filter import judge_urls, with_domain


def test_ids_and_text_equal_the_tokenizer_librarys(odd_docs, texts):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in decode(encode(odd_docs, read_spec()), read_spec()).collect():
        ids = library.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False)


def test_benchmark_phrases_are_found_whole(spark, odd_docs):
    tests = spark.createDataFrame(
        [(1, "C, d: e f g h i j K l m"), (2, "one"), (3, None), (4, "never seen"), (5, "c d e f g h i j k l")], "item_id int, text string"
    )
    got = {r.doc: r for r in contamination(*phrase_matches(odd_docs, tests)).collect()}
    assert len(got) == odd_docs.count()
    assert (got[14].n_words, got[14].n_hit, got[14].items) == (16, 11, ["1", "5"])
    assert got[5].n_hit == 1 and got[5].items == ["2"] and got[0].n_hit == 0


def test_words_moved_apart_are_proximity_matches(spark):
    docs = spark.createDataFrame([(1, "alpha beta so gamma delta")], "doc_id int, text string")
    tests = spark.createDataFrame([(7, "alpha beta gamma delta")], "item_id int, text string")
    assert phrase_matches(docs, tests)[1].count() == 0
    assert [(r.item, r.exact) for r in phrase_matches(docs, tests, slack=2)[1].collect()] == [(7, False)]


def test_held_out_documents_are_judged_well(spark, data_root):
    scored = document_quality(spark, f"{data_root}/sf0.1").where("held_out")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    right = scored.join(labels, "doc_id").selectExpr("avg(cast(predicted = quality as int)) as share").first().share
    assert right > 0.97


def test_without_labels_every_text_is_good(odd_docs, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert with_quality(odd_docs, quality_model(odd_docs, labels)).where("score < 0.7").count() == 0


def test_page_text_leaves_out_what_repeats(spark):
    page = lambda i: (
        f'<html><head><title>t</title></head><body><nav>Home</nav><div class="x9">Buy at shop</div><article><h1>Title {i}</h1>'
        f"<p>Fish &amp;\n chips {i}<br><p>end <b>of</b> {i}</article><script>var a='<p>';</script><footer>f</footer>"
    )
    rows = [(i, "http://a.b/c", page(i)) for i in range(6)] + [(6, None, None), (7, "x", "")]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[3] == "Title 3\nFish & chips 3\nend of 3" and got[6] == got[7] == ""


def test_a_name_on_the_whole_page_does_not_silence_it(spark):
    story = "A long story about fish that swim in the river, number {}."
    pages = [
        "<html><head><title>t</title><body class='has-sidebar'><nav>Home</nav><p>{}</p></body></html>", "<body class='comments-open'><p>{}</p><div id=comments>Nice</div>",
        "<html><body><form action=x><div class=ad>Buy</div><p>{}</p></form></body></html>",
    ]
    rows = [(i, f"http://h{i}.x/", page.format(story.format(i))) for i, page in enumerate(pages)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: story.format(i) for i in range(len(pages))}


def test_long_comments_go_and_headings_with_listed_words_stay(spark):
    """Made-up pages: comments longer than the article, and a heading whose id holds a word that also names side matters."""
    comment = "<article class='comment'><p>I liked this a lot and have much to say about it, number {}.</p></article>"
    page = (
        "<html><body><article><h1>Fish</h1><p>They swim in river {0}.</p><h2 id='social-life'>Life of {0}</h2><p>In schools {0}.</p></article>"
        "<div id='comments'>" + comment * 6 + "</div></body></html>"
    )
    rows = [(i, f"http://h{i}.x/", page.replace("{}", "{0}").format(i)) for i in range(3)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Fish\nThey swim in river {i}.\nLife of {i}\nIn schools {i}." for i in range(3)}


def test_notices_deep_in_a_page_go_and_repeated_headings_stay(spark):
    """Made-up pages of one site and of sites with a page each; the notice stands eight elements deep."""
    page = (
        "<html><body><div><div><div><main><article><h2>Summary</h2><p>Fish swim in river {0}.</p>"
        "<div class='x9'><span>Buy at our shop</span></div><h2>Sources</h2><ul><li>Book {0}</li></ul></article></main></div></div></div></body></html>"
    )
    rows = [(i, f"http://{'a' if i < 6 else i}.b/", page.format(i)) for i in range(12)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got == {i: f"Summary\nFish swim in river {i}.\nSources\nBook {i}" for i in range(12)}


def test_copied_pages_keep_their_headlines_and_tables(spark):
    words = lambda name, n=150: " ".join(f"{name}{i * 7 % 97}x{i}" for i in range(n))
    page = lambda title, text, more="": f"<html><body><div>All our shops</div><article><h1>{title}</h1><p>{text}</p>{more}</article></body></html>"
    pages = [page(f"Title {i}", words(f"w{i}q")) for i in range(30)]
    pages += [page("Same title", words("copied") + f" edit{i}") for i in range(60)]
    pages += [page("Prices", words("prices"), "<table><tr><td>Price list</table>")] * 2
    rows = [(i, "http://a.b/c", html) for i, html in enumerate(pages)]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert got[3] == f"Title 3\n{words('w3q')}" and got[40].startswith("Same title\n")
    assert got[90] == got[91] == f"Prices\n{words('prices')}\nPrice list"


def test_rules_then_reputation_decide(spark):
    urls = ["http://A.com/x", "https://example.com/en/1", "https://www.example.com/en/1", "http://q.net/es/", "http://bad.org/1", "http://ok.org/1", None, "x"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    votes = spark.createDataFrame([("http://bad.org/", True)] * 60 + [("http://ok.org/", False)] * 60, "url string, bad boolean")
    got = {r.page_id: (r.rule, r.verdict) for r in judge_urls(pages, votes).collect()}
    assert got == {
        0: ("com/", "allow"), 1: ("example.com/en/", "block"), 2: ("www.example.com/en/", "allow"), 3: ("net/es/", "block"),
        4: (None, "block"), 5: (None, "allow"), 6: (None, "allow"), 7: (None, "allow"),
    }


def test_sites_below_a_suffix_of_several_labels_are_apart(spark):
    votes = [("http://bad.co.uk/", True)] * 60 + [(f"http://g{i}.co.uk/", False) for i in range(10)] * 10
    votes += [("http://new.bad.co.uk/", None), ("http://other.co.uk/", None)]
    pages = spark.createDataFrame([("http://new.bad.co.uk/",), ("http://other.co.uk/",)], "url string")
    got = {r.host: r.verdict for r in judge_urls(pages, spark.createDataFrame(votes, "url string, bad boolean")).collect()}
    assert got == {"new.bad.co.uk": "block", "other.co.uk": "allow"}
    domains = {
        "a.b.co.uk:80": ("b.co.uk", "co.uk"), "x.me.github.io": ("me.github.io", "github.io"), "a.b.c.ck": ("b.c.ck", "c.ck"),
        "a.www.ck": ("www.ck", "ck"), "a.b.example.com": ("example.com", "com"), "localhost": ("localhost", "localhost"),
        "a.b.unlisted": ("b.unlisted", "unlisted"), "10.0.0.1": ("10.0.0.1", ""), "co.uk": ("co.uk", "co.uk"),
    }
    hosts = spark.createDataFrame([(h, 1, 0) for h in domains], "key string, n long, bad long")
    assert {r.key: (r.parent, r.suffix) for r in with_domain(hosts).collect()} == domains
