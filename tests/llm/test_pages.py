import random

from retailscope.llm import html_wrappers

# Pages made up for this test.
PAGE = ('<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div class="ad">Buy</div>'
        "<article><h1>Title &amp;  more</h1><p>First <b>bold</b>\n text.<p>a &lt; b</p>{}</article>"
        '<div class="comments"><p>Reader</p></div><footer>Foot</footer></body></html>')


def test_main_text_leaves_out_everything_around_the_article(spark):
    rows = [(1, "https://a.example/1", PAGE.format("")), (2, "https://a.example/2", PAGE.format("<ul><li>x</li><li>y</li></ul>")),
            (3, None, None), (4, "https://b.example/", ""), (5, "https://b.example/", "<div><p>Plain words</p></div>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page.page_id: r.text for r in html_wrappers.extract_main_text(pages).collect()}
    assert found == {1: "Title & more\nFirst bold text.\na < b", 2: "Title & more\nFirst bold text.\na < b\nx\ny",
                     3: "", 4: "", 5: "Plain words"}


def test_wrappers_mark_repeated_and_optional_slots():
    first = html_wrappers.folded(["h1", "p", "p", "p"])
    assert first == ["h1", "(p)+"]
    assert html_wrappers.aligned(first, ["h1", "p", "table"]) == ["h1", "(p)+", "(table)?"]


def texts_of(spark, pages):
    rows = [(i, f"https://a.example/{i}", page) for i, page in enumerate(pages)]
    found = html_wrappers.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r.text for r in found.orderBy("page.page_id").collect()]


def test_text_on_every_page_of_a_host_is_template(spark):
    # Pages made up for this test; no class tells the notice and the menu from the article.
    page = ('<body><main><div class="x1f"><p>Home</p><p>Offers</p></div><p>We use a notice.</p>'
            "<p>Story {0} begins.</p><p>Story {0} ends.</p><p>Call us.</p></main></body>")
    assert texts_of(spark, [page.format(i) for i in range(5)]) == [f"Story {i} begins.\nStory {i} ends." for i in range(5)]


def test_article_survives_layout_names_around_it(spark):
    # Pages made up for this test.
    for name in ("has-sidebar", "content-with-sidebar", "no-sidebar", "sidebar-left"):
        page = (f'<body><div class="{name}"><article><p>Long story {{}}.</p></article>'
                '<div class="sidebar"><p>Links</p></div></div></body>')
        assert texts_of(spark, [page.format(1), page.format(2)]) == ["Long story 1.", "Long story 2."]


def test_pages_with_ids_of_their_own_share_slots(spark):
    # Pages made up for this test.
    page = '<body><p>Around {0}</p><article id="post-{0}" class="post-{0}"><p>Story {0}</p></article><p>Below {0}</p></body>'
    assert texts_of(spark, [page.format(i) for i in range(4)]) == [f"Story {i}" for i in range(4)]
    slots = {tuple(slot for slot, _ in html_wrappers.text_slots(page.format(i).replace("article", "div"))) for i in range(4)}
    assert len(slots) == 1


def test_articles_keep_what_their_pages_share(spark):
    # Pages made up for this test.
    headed = ("<body><article><h2>History</h2><p>Story {0} begins here.</p><h2>See also</h2><ul><li>Story {0}b</li></ul>"
              "<h2>Notes</h2></article></body>")
    assert texts_of(spark, [headed.format(i) for i in range(5)]) == [
        f"History\nStory {i} begins here.\nSee also\nStory {i}b\nNotes" for i in range(5)]
    story = "One long story that all versions of this page tell in the very same words."
    assert texts_of(spark, [f"<body><article><p>{story}</p><p>Read {i} times.</p></article></body>" for i in range(5)]) == [
        f"{story}\nRead {i} times." for i in range(5)]


def test_sections_of_an_article_go_only_by_their_whole_class():
    # A page made up for this test.
    page = ('<article><p>a</p><section class="social-history"><p>b</p></section><div class="text search-algorithms">c</div>'
            '<div class="share-buttons">d</div><div class="related-posts">e</div><div id="comments-list">f</div></article>'
            '<div class="social-history">g</div>')
    inside = [text for slot, text in html_wrappers.text_slots(page) if not slot.startswith("-")]
    assert inside == ["a", "b", "c"]


def test_wrappers_grow_with_slots_and_not_with_pages():
    chosen = random.Random(5)
    streams = [["h1", *chosen.choices(["p", "h2", "ul/li", "figure", "table", "pre"], k=chosen.randint(5, 79))] for _ in range(200)]
    wrapper = html_wrappers.folded(streams[0])
    for stream in streams[1:]:
        wrapper = html_wrappers.aligned(wrapper, html_wrappers.folded(stream))
        assert len(" ".join(wrapper).split()) <= 80
    assert wrapper[0] == "h1"


def test_odd_tables_of_pages(spark):
    """Empty tables, repeated rows, clashing column names and a very long page, made up for this test."""
    schema = "page_id long, url string, html string, text string, host string, region string, page string"
    assert html_wrappers.extract_main_text(spark.createDataFrame([], schema)).count() == 0
    long = "<p>Many words here.</p>" * 50_000
    rows = [(1, "https://a.example/", f"<article>{long}</article>", "t", "h", "r", "p")] * 2 + [(None, None, "<p>x", None, None, None, None)]
    found = html_wrappers.extract_main_text(spark.createDataFrame(rows, schema)).collect()
    assert sorted(len(r.text) for r in found) == [1] + [50_000 * 17 - 1] * 2
    assert {r.page.host for r in found} == {"h", None}


def test_many_streams_are_aligned_in_levels(spark):
    rows = [("a", [f"s{i}", "p"]) for i in range(300)] + [("b", ["p"])]
    found = html_wrappers.align_streams(spark.createDataFrame(rows, "host string, stream array<string>")).collect()
    wrappers = {r.host: r.wrapper for r in found}
    assert len(found) == 2 and wrappers["b"] == ["p"] and {f"(s{i})?" for i in range(300)} <= set(wrappers["a"])
