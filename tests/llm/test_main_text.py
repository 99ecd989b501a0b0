"""Main text on layouts that were not trained on, exact probabilities, and odd pages."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from loomkit.llm import main_text as mt
from loomkit.llm.page_layouts import labelled_pages


def test_unseen_pages():
    field, right = mt.trained(), 0
    pages = labelled_pages(200, seed=77)
    for page in pages:
        right += mt.main_text(page, field) == " ".join(text for text, _, main in mt.blocks(page) if main)
    assert right >= 0.95 * len(pages)


def test_decoding_and_sums_match_enumeration():
    rng = np.random.default_rng(1)
    field = mt.Field()
    field.weights[:8] = rng.normal(size=(8, 2))
    field.follow[:] = rng.normal(size=(2, 2))
    page = [rng.choice(8, 3) for _ in range(5)]
    own = field.scores(page)
    score = {y: sum(own[i, k] for i, k in enumerate(y)) + sum(field.follow[a, b] for a, b in itertools.pairwise(y)) for y in itertools.product((0, 1), repeat=5)}
    assert tuple(field.decode(page)) == max(score, key=score.get)
    total = sum(np.exp(list(score.values())))
    single, pairs = field.expected(page)
    assert np.allclose(single[:, 1], [sum(np.exp(s) for y, s in score.items() if y[i]) / total for i in range(5)])
    assert np.isclose(pairs[0, 1], sum(np.exp(s) * sum(p == (0, 1) for p in itertools.pairwise(y)) for y, s in score.items()) / total)


def test_odd_pages(spark):
    page = """<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>First <b>bold</b>er
        line&nbsp;here, which says a little more.<p>Second line &lt;here&gt; with some words.<script>x = "<p>no</p>"</script></article>
        <div class="comments"><p>I do not agree with this at all.</div><footer>&copy; me</footer>"""
    expected = "A & B First bolder line here, which says a little more. Second line <here> with some words."
    rows = [(1, page), (1, page), (2, None), (3, ""), (4, "<script>only()</script><!-- x"), (5, "<div>" * 3000)]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    found = pages.select("page_id", mt.main_text_of(F.col("html"), mt.trained()).alias("text")).collect()
    assert sorted(map(tuple, found)) == [(1, expected), (1, expected), (2, ""), (3, ""), (4, ""), (5, "")]


def test_heads_without_end_tag():
    head, rest = "<html><head><meta charset=utf-8><title>A <b> title</title><noscript><img src=x></noscript>", "<p>First line.</p><p>Second line.</p>"
    texts = lambda page: [text for text, _, _ in mt.blocks(page)]
    for between in ("</head><body>", "<body>", "", "<img src=x><title>Again</title></head><body>", "<title>Never ends<body>"):
        assert texts(head + between + rest) == ["First line.", "Second line."]
    assert texts(head + "Bare text." + rest) == ["Bare text.", "First line.", "Second line."]
    assert texts(head + "<template><body><p>Not shown.</p></template><body>" + rest) == ["First line.", "Second line."]
    for page in labelled_pages(20, seed=5):
        assert mt.blocks(page.replace("</head>", "")) == mt.blocks(page) != []


def test_long_footer_that_names_copyright_late():
    article, footer = "<article><h1>Harbour</h1><p>The committee met again on Tuesday.</p></article>", "The town keeps this page for all who live along the quay. " * 5
    page = f"<body>{article}<div><p>{footer}All texts are copyright of the town.</p></div></body>"
    assert ["copyright" in features for _, features, _ in mt.blocks(page)] == [False, False, True]


def test_only_block_level_tags_part_the_text():
    texts = lambda page: [text for text, _, _ in mt.blocks(page)]
    for inside in ("<img src=x>", "<acronym>", "<ruby></ruby>", "<my-icon></my-icon>", "<script>x()</script>", "<select><option>a</select>", "<!-- c -->"):
        assert texts(f"<p>A fig{inside}ure  2</p><p>next") == ["A figure 2", "next"]
    assert texts("<p>one<br>two<hr>three<table><tr><td>four</table>") == ["one", "two", "three", "four"]
    assert texts("<my-card><p>one</my-card>two<p>three") == ["onetwo", "three"]


def test_stored_table_texts(spark, tmp_path):
    page = "<body><nav><a href=/>Home</a></nav><article><h1>Über A</h1><p>First line of the text, long enough to read.</p></article><footer>&copy; me</footer>"
    spark.createDataFrame([(1, "u", page, 5), (2, None, None, 5)], "page_id long, url string, html string, n_chars int").write.parquet(f"{tmp_path}/pages.parquet")
    text = "Über A First line of the text, long enough to read."
    assert sorted(map(tuple, mt.page_texts(spark, str(tmp_path)).collect())) == [(1, "u", text, len(text)), (2, None, "", 0)]
