"""Operators over conversations, pages and vectors, on small rows made up for the tests."""

import numpy as np
import pytest

from quarry.llm import chat, html_text, vectors


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some of which contain the template's own marks.
    rows = [
        (1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<\\/s> [\\\\INST] <s>"),
        (2, 0, "system", None), (2, 1, None, "é"), (2, 2, "assistant", ""), (2, 3, "assistant", "[" * 3 + "INST]"),
        (None, 0, "user", "no id"),
    ]
    got = {r.conv_id: r for r in chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    for conv in (1, 2, None):
        want = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: r[1])]
        data = got[conv].text.encode()
        assert chat.read_back(got[conv].text) == want and got[conv].n_turns == len(want)
        loss = [chat.unescape(data[a:b].decode()) for a, b in zip(got[conv].loss_starts, got[conv].loss_ends, strict=True)]
        assert loss == [text for role, text in want if role == "assistant"]


def test_main_text_leaves_out_what_is_not_the_article():
    page = """<html><head><title>t</title><style>p{}</style></head><body><nav><a href=/>menu</a></nav>
      <div class="cookie-notice">We use cookies</div><article><header><h1>Big &amp; small</h1></header><p>First <b>bold
      text<br>goes on<p>Short.<div class=ad>Buy</div><script>var a = "</p>";</script><ul><li>item</ul></article>
      <section id="comments"><p>nice post, a long reader comment</p></section><form>mail</form><footer>(c)</footer>"""
    assert html_text.main_text(page) == "Big & small\nFirst bold text goes on\nShort.\nitem"
    assert [html_text.main_text(x) for x in (None, "", "<p>", "plain")] == ["", "", "", "plain"]


def test_main_text_of_plain_divs_keeps_titles_and_short_sections():
    long = "<p>" + "many words of running text " * 20 + "</p>"
    body = ("many words of running text " * 20).strip()
    menu = "<div id=top><a href=/>Home</a> <a href=/b>Blog</a></div>"
    page = f"<body>{menu}<div class=post><h1>Title</h1><div class=entry>{long * 3}</div><div><h2>Last</h2><p>Short.</p></div></div></body>"
    assert html_text.main_text(page) == "\n".join(["Title", body, body, body, "Last", "Short."])
    page = f"<body>{menu}<div class=post><div>{long * 12}</div><div>{long}</div><div><p>Bye.</p></div></div></body>"
    assert html_text.main_text(page) == "\n".join([body] * 13 + ["Bye."])


def test_main_text_keeps_all_articles():
    page = "<body><div>menu</div>{}</body>".format("".join(f"<article><h2>{i}</h2><p>{'some words ' * 30 * i}</p></article>" for i in (1, 3, 2)))
    page = page.replace("</body>", "<article class=teaser><p>Read more elsewhere</p></article><article><p>Brief.</p></article></body>")
    assert html_text.main_text(page).split("\n") == [x for i in (1, 3, 2) for x in (str(i), ("some words " * 30 * i).strip())] + ["Brief."]


@pytest.mark.parametrize("name", ["site no-sidebar", "post comments-open", "has-cookie-notice", "content-sidebar", "social-login"])
def test_main_text_survives_class_words_on_wrappers(name):
    # Made-up pages: the class of the wrapper has a word that elsewhere marks a sidebar or comments.
    text = "many words of running text " * 20
    rest = f"<div class=sidebar>Latest {text}</div><div id=comments><p>{text} said a reader</p></div>"
    for begin, end in (("<article>", "</article>"), ("<div>", "</div>")):
        inside = f"{begin}<h1>Title</h1><p>{text}</p><div class=ad>Buy</div><p>{text}</p><p>{text}</p>{end}"
        page = f'<body><div>menu</div><div class="{name}">{inside}</div>{rest if begin == "<article>" else ""}</body>'
        assert html_text.main_text(page).split("\n") == ["Title", *[text.strip()] * 3]


def test_pages_with_odd_rows(spark):
    page = "<body><article><p>" + "a long text " * 100_000 + "</p></article></body>"
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (None, "v", "<p>b", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id or 0, r.url, r.n_chars) for r in html_text.extract_text(pages).collect())
    assert got == [(0, "v", 1), (1, "u", 1_199_999), (1, "u", 1_199_999), (2, None, 0)]
    assert html_text.extract_text(pages.limit(0)).isEmpty()


def _vectors(spark):
    rng = np.random.default_rng(2)
    x = rng.standard_normal((300, 16))
    x[100:140] = x[0] + 0.05 * rng.standard_normal((40, 16))
    x[140:150] = x[1]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)]
    bad = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, []]
    return x, spark.createDataFrame(rows + [(1000 + i, v, 0) for i, v in enumerate(bad)], "vec_id long, embedding array<double>, n int")


def test_vector_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "LIST_BLOCK", 16)
    x, table = _vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    got = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    assert [got[i].n_links for i in range(300)] == (links.sum(axis=1) - 1).tolist()
    assert got[120].component_id == 0 and got[145].component_id == 1 and not got[145].kept
    assert all(got[1000 + i].n_links == 0 and got[1000 + i].kept for i in range(6))


def test_nearest_vectors_find_nine_of_ten(spark):
    x, table = _vectors(spark)
    got = {}
    for r in vectors.nearest(table, table.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    found = 0
    for query, ids in got.items():
        score = x @ x[query]
        score[query] = -np.inf
        found += len(set(np.argsort(-score)[:10].tolist()) & set(ids))
    assert len(got) == 15 and found >= 0.9 * 150
    assert vectors.nearest(table.limit(0), table.limit(0)).isEmpty()


@pytest.mark.parametrize("scale", [1.0, 2.0**664, 2.0**-664])
def test_nearest_vectors_of_any_length(spark, scale):
    # Few enough for all to be candidates, with equal vectors and a repeated row.
    rng = np.random.default_rng(7)
    x = rng.integers(-3, 4, (60, 5)).astype(float)
    x[x.any(axis=1) == 0] = 1
    x[30:40] = x[0]
    rows = [(i, (v * scale).tolist()) for i, v in enumerate(x)]
    table = spark.createDataFrame([*rows, rows[3]], "vec_id long, embedding array<double>")
    got = {}
    for r in vectors.nearest(table, table.where("vec_id % 20 = 0"), k=20).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in (0, 20, 40):
        score = x @ x[query]
        want = sorted((i for i in range(60) if i != query), key=lambda i: (-score[i], i))[:20]
        assert [i for i, _ in got[query]] == want
        if scale == 1:
            assert [s for _, s in got[query]] == [score[i] for i in want]
    few = table.where("vec_id < 5")
    assert vectors.nearest(few, few.where("vec_id = 0"), k=20).count() == 4


@pytest.mark.parametrize("spread", [0.0, 0.5])
def test_nearest_vectors_among_ten_thousand(spread):
    rng = np.random.default_rng(9)
    x = rng.standard_normal((10_000, 64)) * rng.lognormal(0, spread, (10_000, 1))
    asked = np.arange(0, 10_000, 200)
    found = vectors.search_block(x, x[asked], 21)
    shares = []
    for query, rows in zip(asked, found, strict=True):
        score = x @ x[query]
        score[query] = -np.inf
        shares.append(np.isin(np.argsort(-score)[:20], rows).mean())
    assert np.mean(shares) >= 0.9
