"""Preference texts, page layout and the whole pipeline; all talk and markup is made up for the tests."""

import time

from tillwise.llm.chat import format_preferences
from tillwise.llm.pages import build_tree, extract_text, render

PAIRS = "pair_id long, chosen array<struct<role:string,text:string>>, rejected array<struct<role:string,text:string>>, prompt string"


def test_common_turns_become_the_prompt(spark):
    ask, good, bad = ("user", "Hi?"), ("assistant", "Yes"), ("assistant", "No")
    rows = {r.pair_id: r for r in format_preferences(spark.createDataFrame([
        (1, [ask, good, ask, good], [ask, good, ask, bad], "x"), (2, [ask, good], [ask, good], None), (3, [ask, good], [ask], None),
        (4, None, [], None), (5, [good], [bad], None), (6, [(None, None)], [ask], None)], PAIRS)).collect()}
    assert rows[1].prompt == "<|im_start|>user\nHi?<|im_end|>\n<|im_start|>assistant\nYes<|im_end|>\n<|im_start|>user\nHi?<|im_end|>\n"
    assert [tuple(s) for s in rows[1].rejected] == [("<|im_start|>assistant\n", False), ("No<|im_end|>\n", True)]
    assert rows[2].prompt_turns == 2 and rows[2].chosen == rows[2].rejected == []
    assert rows[3].prompt_turns == 1 and rows[3].rejected == [] and len(rows[3].chosen) == 2
    assert rows[4].prompt == "" and rows[4].chosen == []
    assert rows[5].prompt_turns == 0 and rows[5].chosen[1].trained
    assert rows[6].chosen[1].text == "<|im_end|>\n"


def test_page_layout():
    page = """<title>no</title><h1>A &amp; b</h1><p>one <b>two</b><br>three<p>four<ul><li>a<li>b<ol><li>c</ol></ul>
        <div hidden>no</div><i style="display: none">no</i><table><tr><th>Name<th>N<tr><td>apple pie<td>3</table>
        <pre>x\n  y</pre><script>"<p>no</p>"</script>end"""
    assert render(build_tree(page)) == (
        "A & b\n\none two\nthree\n\nfour\n\n- a\n- b\n  1. c\n\nName       N\napple pie  3\n\nx\n  y\n\nend")


def test_only_attributes_that_hide_hide():
    for attributes in ('title="The hidden cost of debt"', 'class="nav hidden md:block"', "data-x='display:none'", 'data-hidden="1"', "class=hidden",
                       'style="color: red" alt="visibility:hidden"', 'href="/a?b= hidden"', 'style="display:none; display:block"', 'href=/hidden'):
        assert render(build_tree(f"<a {attributes}>text</a>")) == "text", attributes
    for attributes in ("hidden", "HIDDEN=''", "class=x hidden/", 'hidden="until-found"', 'style="color:red;display : none!important"', "style=visibility:hidden",
                       "title='a' style='DISPLAY:NONE'"):
        assert render(build_tree(f"<a {attributes}>text</a>")) == "", attributes


def test_heads_end_where_the_body_begins():
    for page in ("<head><title>T</title><p>Text", "<html><head><meta charset=x><title>T</title>\n<div>Text</div></html>", "<head><title>T</title>Text",
                 "<head><script>x</script></head><body>Text", "<head><style>x</style><body>Text"):
        assert render(build_tree(page)) == "Text", page


def test_broken_pages_take_no_longer_than_sound_ones():
    started = time.perf_counter()
    for part in ("<a ", "<!x ", "<a 'b", '<a "b> ', "<script></script ", "</b ", "<b></i>", "<a href='x>y"):
        render(build_tree(part * 200_000))
    assert time.perf_counter() - started < 60  # some of these took hours
    assert render(build_tree("<p>one <a href='x>two</a> three")) == "one two three"


def test_drawn_text_and_spanning_cells():
    assert render(build_tree("<svg><title>no</title><desc>no</desc><text>bar</text></svg> <math><mi>x</mi></math>")) == "bar x"
    assert render(build_tree("<table><tr><th>a<th>b<th>c<tr><td colspan='2'>wide<td>3</table>")) == "a     b  c\nwide     3"


def test_odd_pages(spark):
    pages = [(1, None, "x"), (2, "", "x"), (3, "<b>" * 20_000 + "deep", "x"), (4, "a < b <a href='", "x"), (5, "<td>cell", "x")]
    found = dict(extract_text(spark.createDataFrame(pages, "page_id long, html string, text string")).select("page_id", "text").collect())
    assert found == {1: None, 2: "", 3: "deep", 4: "a < b <a href='", 5: "cell"}


def test_pipeline_packs_what_its_stages_keep(spark, small_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    names = {r.doc_id for r in docs.select("doc_id").collect()}
    kept = {r.doc_id for r in corpus_pipeline.run(spark, small_dir).collect()}
    assert kept < names and len(kept) > len(names) / 2
