import html
import os
import re

from tests.conftest import data_root

from swapkit.llm.main_text import extract_main_text, main_text, page_texts

# All pages here are made up for the tests.
LONG = "The station was out of charged packs for most of the day, and riders had to wait in the heat. "
OTHER = "We asked for the numbers of the last month and they show that it is not the only one. "


def test_news_page_with_everything_around_it():
    page = f"""<html><head><title>Packs</title><style>p {{}}</style><script>if (a < b) "</p>"</script></head>
    <body class="with-sidebar"><header><h1>Daily Volt</h1><p>{LONG}</p></header>
    <div id="top-menu"><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></div>
    <div class="cookie-notice"><p>{LONG}</p></div>
    <article><header><h1><a href="/1">No packs &amp; no power</a></h1></header><p>By A.&nbsp;Writer
    <p>{LONG}<b>{OTHER}</b><p>Short.<p>{OTHER}<div class="advert">{LONG}</div><ul><li>One</li><li>Two</li></ul>
    <form>{LONG}<textarea>x</textarea></form><!-- {LONG} --></article>
    <section id="comments"><h2>Comments</h2><article><p>{LONG}</p></article></section>
    <aside>{LONG}</aside><footer>{LONG}"""
    assert main_text(page) == f"No packs & no power By A. Writer {LONG}{OTHER}Short. {OTHER}One Two"


def test_page_without_semantic_elements():
    links = "".join(f"<a href={i}>some words here</a> | " for i in range(9))
    page = f"<div>{links}</div><div><h2>Heat</h2><div>{LONG}</div><div>Then it rained.</div><div>{OTHER}</div><div>The end.</div></div><div>{links}<div>Top</div></div>"
    assert main_text(page) == f"Heat {LONG}Then it rained. {OTHER}The end."


def test_other_language_and_short_pages():
    russian = "Станция весь день стояла без заряженных батарей и водители ждали на жаре до самого вечера. "
    assert main_text(f"<nav>{LONG}</nav><p>{russian}<p>{russian}") == (russian * 2).strip()
    assert main_text("<nav>Home</nav><article><h1>Hi.</h1><p>Hi.</article><footer>Us</footer>") == "Hi. Hi."
    assert main_text("just text &lt;b&gt; &#8364; &unknown;") == "just text <b> € &unknown;"


def test_odd_rows(spark):
    deep = "<div><b>" * 20_000 + LONG + "</div>" * 30_000
    rows = [None, "", " \n ", "<", "<p", "<!-- open", "<script>open", "</p></div>", deep, LONG * 5_000, LONG, LONG]
    pages = spark.createDataFrame([(i, x, 1) for i, x in enumerate(rows)], "page_id long, html string, text int")
    found = [r.found for r in pages.select("page_id", extract_main_text("html").alias("found")).orderBy("page_id").collect()]
    assert found[:3] == ["", "", ""] and found[5:8] == ["", "", ""]
    assert found[8:] == [LONG.strip(), (LONG * 5_000).strip(), LONG.strip(), LONG.strip()]
    assert pages.limit(0).select(extract_main_text("html")).isEmpty()


def test_articles_of_the_sample_pages(spark):
    folder = os.path.join(data_root(), "sf0.01")
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    for row in page_texts(spark, folder).collect():
        article = re.search("<article>(.*)</article>", pages[row.page_id], re.DOTALL)[1]
        want = " ".join(html.unescape(re.sub(r"</?[a-z0-9]+>", " ", article)).split())
        assert (row.text, row.n_chars) == (want, len(want))
