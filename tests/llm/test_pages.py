import html
import re

import numpy as np

from curbside.llm.pages import BlockLabeller, blocks, extract_text, gradient, learn_blocks, page_texts, read


def article(page):
    inner = re.search(r"<article>(.*)</article>", page, re.S)[1]
    lines = [" ".join(html.unescape(re.sub(r"<[^>]*>", "", re.sub(r"<br>", " ", part))).split()) for part in re.split(r"</?(?:p|h1)>", inner)]
    return "\n\n".join(line for line in lines if line)


def test_article_text_of_every_page(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    assert np.mean([r.text == article(pages[r.page_id]) for r in rows]) > 0.99


def test_blocks():
    page = '<nav><a href="x">Home</a></nav><script>"</p>"</script><p>A &amp; <b>b</b><br>c<p>d<!-- e --></p><ul class="menu"><li>f<li>g</ul>h'
    assert [text for _, text, _ in blocks(page)] == ["Home", "A & b c", "d", "f", "g", "h"]
    assert "menu" in blocks(page)[3][0] and blocks(page)[0][2] == 1
    assert blocks(None) == [] and [t for _, t, _ in blocks("1 < 2 <p")] == ["1 < 2 <p"]


def test_gradient_of_one_weight():
    rng = np.random.default_rng(0)
    weights = BlockLabeller().weights[0]
    x, mask, out = rng.normal(size=(5, 3, weights.shape[0] - 16)), np.arange(5)[:, None] < [5, 2, 4], rng.normal(size=(5, 3, 16))
    exact = gradient(weights, read(weights, x, mask, range(5))[1], out)
    weights[7, 9] += 1e-5
    above = (read(weights, x, mask, range(5))[0] * out).sum()
    weights[7, 9] -= 2e-5
    assert np.isclose((above - (read(weights, x, mask, range(5))[0] * out).sum()) / 2e-5, exact[7, 9], rtol=1e-4)


def test_odd_pages(spark):
    frame = spark.createDataFrame([(1, None, 1), (2, "", 1), (2, "", 1)], "page_id long, html string, text int")
    assert [r.text for r in extract_text(frame, BlockLabeller()).collect()] == ["", "", ""]
    assert extract_text(frame.limit(0), BlockLabeller()).count() == 0


def test_learns_from_distinct_pages_that_name_a_main_part(spark):
    copies = [("<div><p>no part has a name</p></div>",)] * 400
    named = [(f"<nav><a>Home {i}</a></nav><article><p>The story number {i} is told here</p></article><footer>Imprint {i}</footer>",) for i in range(40)]
    pages = spark.createDataFrame([*copies, *named, *named, (None,)], "html string")
    for sample in (3, 256):
        alone = learn_blocks(spark.createDataFrame(named, "html string"), sample)
        assert all((a == b).all() for a, b in zip(learn_blocks(pages, sample).weights, alone.weights))
    assert {r.text for r in extract_text(spark.createDataFrame(named, "html string"), learn_blocks(pages)).collect()} == {f"The story number {i} is told here" for i in range(40)}


def test_no_page_names_a_main_part(spark):
    pages = spark.createDataFrame([("<div class='menu'>Home</div><div><p>A text</p><p>and more</p></div>",), (None,)], "html string")
    assert learn_blocks(pages) is None
    assert [r.text for r in extract_text(pages, None).collect()] == ["A text\n\nand more", ""]
