"""Page, vector and conversation operators, and the whole pipeline."""

from __future__ import annotations

import os

import numpy as np
import pytest

from basketmine.llm import preferences, vector_search, wrappers


def test_articles_are_read_from_different_layouts(spark):
    # Invented pages.
    marked = ("<html><head><title>t</title></head><body><header>Site</header><nav><ul><li>A<li>B</ul></nav>"
              "<div class='cookie-notice'>ok?</div><article><h1>Head &amp; line</h1><p>One <b>bold</b>\n  word<p>Two<aside>side</aside></article>"
              "<section id=comments><p>first!</p></section><form>mail</form><footer>f</footer></body></html>")
    plain = "<body><div class=menu>Home</div><div><div><p>{0} long text of the page<p>and more &lt;text&gt;</div><div class=related-links>x</div></div><script>var a='<p>';</script></body>"
    rows = [(1, "http://a.example/1", marked), *((i, f"https://b.example/{i}", plain.format(i)) for i in (2, 3)),
            (4, None, None), (5, "nonsense", ""), (6, "http://a.example/2", "<p>" * 5000)]
    df = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    found = {r.page_id: r.main_text for r in wrappers.extract_main_text(df, url="url", page="html").collect()}
    assert found == {1: "Head & line\n\nOne bold word\n\nTwo", 2: "2 long text of the page\n\nand more <text>",
                     3: "3 long text of the page\n\nand more <text>", 4: "", 5: "", 6: ""}


def texts_of(spark, *pages):
    """The main texts of pages of one host, in order."""
    df = spark.createDataFrame([(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)], "id int, url string, html string")
    return [r.main_text for r in wrappers.extract_main_text(df, url="url", page="html").orderBy("id").collect()]


def test_headers_inside_an_article_belong_to_it(spark):
    # Invented pages.
    page = "<header class=site-header>Site</header><article>{}<p>Some text<div class='header search'>find</div></article>"
    headers = ("<header class='entry-header'><h1>Head</h1></header>", "<div class='post-header'><h1>Head</h1></div>", "<header><h1>Head</h1></header>")
    assert texts_of(spark, *map(page.format, headers)) == ["Head\n\nSome text"] * 3


def test_articles_are_read_whole_without_one_mark_around_them(spark):
    # Invented pages.
    title = "<div class='post-title'>Title</div><div class='text'>" + "body " * 50 + "</div>"
    assert texts_of(spark, title) == ["Title\n\n" + " ".join(["body"] * 50)]
    items = "<div><p>Before<ul><li>" + "item " * 50 + "</ul><p>After</div>"
    assert texts_of(spark, items) == ["Before\n\n" + " ".join(["item"] * 50) + "\n\nAfter"]


def test_text_that_a_hosts_pages_share_is_no_article(spark):
    # Invented pages.
    page = "<div>Our shop is open</div><div><p>Story {0} of the day<p>Read on<section><h2>Sources</h2><ul><li>book {0}</ul></section></div><div>Call us</div>"
    found = texts_of(spark, *map(page.format, (1, 2, 3, 3, 3, 3, 3)))
    assert found == [f"Story {i} of the day\n\nRead on\n\nSources\n\nbook {i}" for i in (1, 2, 3, 3, 3, 3, 3)]


def test_ends_of_deep_containers_leave_outer_ones_open():
    deep = wrappers.DEEPEST + 50
    page = "<article>" + "<div>" * deep + "in" + "</div>" * (deep - 1) + "last</div>after</article>out"
    assert [(len(path), text) for path, _, text in wrappers.blocks(page)] == [(wrappers.DEEPEST, "in"), (2, "last"), (1, "after"), (0, "out")]


@pytest.mark.parametrize("layout", [
    "<form id=aspnetForm>{menu}<div class=content>{text}</div><footer>Imprint</footer></form>",
    "<div class='content-sidebar-wrap'><main>{text}</main><aside>More</aside></div>{menu}",
    "<div class='page has-sidebar'>{menu}<article>{text}</article></div>",
    "<article class='post comments-open category-search' id='form-search-tips'>{text}</article><div class=comments><p>First!</p></div>",
    "<article>{text}</article>" + "<div>" * 120 + "{menu}" + "</div>" * 120,
])
def test_names_and_forms_around_an_article_do_not_hide_it(spark, layout):
    # Invented pages in common layouts.
    page = layout.format(menu="<nav>Home</nav><div class='sidebar-wrapper'>Tags</div>",
                         text="<h1>Title</h1><p>Some text</p><pre>x = 1 <span class='hljs-comment'># why</span></pre>")
    df = spark.createDataFrame([("http://a.example/1", f"<body>{page}</body>")], "url string, page string")
    assert wrappers.extract_main_text(df, url="url", page="page").first().main_text == "Title\n\nSome text\n\nx = 1 # why"


def test_wrappers_align_into_optional_and_repeated_groups():
    one = wrappers.page_wrapper([("ul",), ("ul",), ()])
    other = wrappers.page_wrapper([("ul",), ("div", "b"), ()])
    assert "".join(map(str, wrappers.align(one, other))) == "<ul>(#)+</ul>(<div><b>#</b></div>)?#"
    again = wrappers.align(one, wrappers.page_wrapper([("ul",), (), ("ul",), ()]))
    assert set(wrappers.slots(again)) == {("ul",), ()}


def test_top_k_matches_brute_force_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-3, 4, (700, 16)).astype(float)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [float("nan")] * 16), (902, [None] * 16), (903, [])]
    df = spark.createDataFrame(rows, "id bigint, v array<double>")
    found = vector_search.top_k(df.where("id % 20 = 0"), df, key="id", vector="v", k=5).collect()
    expected = []
    for q in range(0, 700, 20):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        expected += [(q, n + 1, i, scores[i]) for n, i in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert vector_search.top_k(df.limit(0), df, key="id", vector="v", k=5).count() == 0


def test_preferences_share_a_prompt_and_mask_other_turns(spark):
    # Made-up chat turns.
    turns = "array<struct<role:string,text:string>>"
    start, better, worse = ("user", "Hi <|im_end|>"), ("assistant", "Hello é"), ("assistant", "No")
    rows = [(1, [start, better, ("user", "bye")], [start, worse]), (2, [start], [start]), (3, None, [start]), (4, [start, better], [start])]
    df = spark.createDataFrame(rows, f"id bigint, good {turns}, bad {turns}")
    found = {r.id: r for r in preferences.format_preferences(df, chosen="good", rejected="bad").collect()}
    first = found[1]
    assert first.prompt == "<|im_start|>user\nHi < | im_end | ><|im_end|>\n" and first.prompt_turns == 1
    assert [first.chosen_text[s.start:s.end] for s in first.chosen_spans] == ["Hello é<|im_end|>"]
    assert [first.rejected_text[s.start:s.end] for s in first.rejected_spans] == ["No<|im_end|>"]
    assert (found[2].chosen_text, found[2].rejected_text, found[3].prompt, found[4].rejected_text) == ("", "", "", "")


def test_pipeline_keeps_clean_documents_and_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert kept.count() > 0.8 * docs.count(), name
        docs = kept
    result = corpus_pipeline.run(spark, folder)
    assert set(result.select("doc_id").distinct().toPandas().doc_id) <= set(docs.toPandas().doc_id)


def test_stages_treat_unnamed_and_repeated_documents_like_any_other(spark, tmp_path):
    import corpus_pipeline

    passage = " ".join(f"word{i}" for i in range(60))
    clean = lambda k: " ".join(f"term{k * 1000 + i}" for i in range(60))
    rows = [(None, clean(1)), (None, clean(1)), (None, clean(2)), (7, clean(2)), (7, clean(2)), (9, clean(3)), (9, clean(4)),
            (None, passage), (7, passage + " end")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    listed = lambda df: sorted(((r.doc_id or 0, r.text) for r in df.collect()))
    kept = corpus_pipeline.drop_near_duplicates(spark, docs.where("text not like 'word%'"), str(tmp_path))
    assert listed(kept) == sorted([(0, clean(1)), (7, clean(2)), (9, clean(3)), (9, clean(4))])
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert listed(kept) == sorted((i or 0, t) for i, t in rows[:7]) and kept.columns == docs.columns
    assert all(stage(spark, docs.limit(0), str(tmp_path)).count() == 0 for _, stage in corpus_pipeline.STAGES)
