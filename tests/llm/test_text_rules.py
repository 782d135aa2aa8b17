"""Quality rules, languages, web pages and tool calls."""

import json
import math
import os
import re

from pyspark.sql import functions as F

from strata.llm.language import UNKNOWN, document_languages, fit, in_known_language
from strata.llm.pages import extract_text, main_text
from strata.llm.quality import binomial_tail, certified_cutoffs, judge, measured
from strata.llm.tool_calls import canonical, link_tool_calls, schema_errors

LABELS = "doc_id long, quality int"


def test_quality_counts_match_brute_force(spark):
    texts = [None, "", " \t\n", "a b c a b c", "x\nx\n \n\nX\ny x\ny x", "#1 $x && <b> É", "a a a a", " ".join("abcdefab" * 9), "one two"]
    rows = measured(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), ["id"]).collect()
    for r in rows:
        text = texts[r.id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_binomial_tail_is_exact(spark):
    cases = [(0, 100), (3, 400), (9, 1000), (12, 1000), (100, 10_000), (20, 1000), (5, 5), (0, 0)]
    p = 0.0125
    found = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_tail(F.col("k"), F.col("n"), p).alias("t"))
    for r in found.collect():
        exact = math.fsum(math.comb(r.n, i) * p**i * (1 - p) ** (r.n - i) for i in range(r.k + 1))
        assert math.isclose(r.t, 1.0 if r.k > r.n * p else exact, rel_tol=1e-7)


def test_rules_reject_bad_texts_only_where_certified(spark):
    good = " ".join(f"word{k}" for k in range(60))
    shouting = " ".join(f"LOUD{k}##" for k in range(60))
    rows = [(i, good, "en") for i in range(3000)] + [(3000, shouting, "en"), (3001, shouting, None), (3002, "short", "en"), (3003, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(3000)], LABELS)
    found = {r.doc_id: (r.base_failed, r.kept) for r in judge(docs, labels).collect()}
    assert len(found) == len(rows) and all(found[i] == (False, True) for i in range(3000))
    # Nobody labelled documents without a language, so nothing is certified for them.
    assert [found[i] for i in range(3000, 3004)] == [(False, False), (False, True), (True, False), (True, False)]
    assert judge(docs, labels.limit(0)).where("kept").count() == 3002
    few = measured(docs.limit(50), ["lang"])
    assert certified_cutoffs(few, "lang").first().max_symbols is None


def test_languages_of_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(truth, "doc_id").where("held_out and lang is not null")
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_languages_of_mixed_odd_and_foreign_texts(spark):
    english = "the quick brown fox jumps over the lazy dog while they were watching with their friends"
    german = "der schnelle braune Fuchs springt über den faulen Hund während sie mit ihren Freunden zuschauen"
    russian = "быстрая коричневая лиса прыгает через ленивую собаку"
    rows = [(k, text, lang) for k, (text, lang) in enumerate([(english, "en"), (german, "de"), (russian, "ru"), (None, "en"), ("x", None)] * 8)]
    model = fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.languages == ["de", "en", "ru"]
    lang, score, spans = model.label(f"{english} {german} {german}")
    assert lang == "de" and 0.5 < score < 0.8 and [s["lang"] for s in spans] == ["en", "de"]
    assert abs(spans[0]["last"] - 15) <= 1
    assert [model.label(t)[0] for t in ("собаку", None, "", "12 ?!")] == ["ru", UNKNOWN, UNKNOWN, UNKNOWN]
    assert model.label("漢字")[0] in model.languages
    assert fit(spark.createDataFrame([], "doc_id long, text string, lang string")).label("word") == (UNKNOWN, 0.0, [])


def test_texts_of_an_unlabelled_corpus_are_kept(spark):
    texts = ["some words", "漢字", None, "", "12 ?!", "3 é"] * 4
    docs = spark.createDataFrame([(k, text, None) for k, text in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in in_known_language(docs).collect()) == [k for k in range(24) if k % 6 in (0, 1, 5)]


def test_main_text_of_pages(spark):
    body = "A sentence with commas, and words, long enough to read like an article of some length."
    page = f"""<!doctype html><html><head><title>No</title><script>var a="</p><p>no";</script></head><body>
      <header>Site</header><nav><ul><li><a href=/>Home</a></ul></nav><div class="side-bar sidebar">Aside, with, many, commas.</div>
      <article><header><h1>Title &amp; more</h1></header><p><b>{body}<br>Same   block<p>Caf&eacute; {body}<ul><li>One<li>Two</ul>
      <form>Name <input></form><div class="ad">Buy</div></article><section id="comments"><p>{body} {body}</section>
      <footer>&copy; 2020</footer>"""
    assert main_text(page).split("\n") == ["Title & more", f"{body} Same block", f"Café {body}", "One", "Two"]
    assert [main_text(t) for t in (None, "", "<p>", "plain  text", "<div><p>a<p>b")] == ["", "", "", "plain text", "a\nb"]
    assert main_text("<div>" * 5000 + "deep" + "</div>" * 5000) == "deep"
    rows = extract_text(spark.createDataFrame([(1, "<p>a", "old"), (2, None, "old")], "id int, html string, text string"))
    assert [tuple(r) for r in rows.orderBy("id").collect()] == [(1, "<p>a", "a"), (2, None, "")]


def test_parts_beside_the_article_are_left_out_at_any_depth():
    inner = "<script>no</script><div><nav>no</nav></div><p>yes</p>"
    assert main_text("<div>" * 300 + inner + "</div>" * 300) == "yes"
    replies = "<div>" * 300 + "reply" + "</div>" * 300
    assert main_text(f"<div><p>yes</p><div hidden>{replies}<p>no</p></div></div>") == "yes"


def test_names_do_not_remove_the_article():
    body = "A sentence with commas, and words, long enough to read like an article of some length."
    for start, end in [("<div class='content has-sidebar'>", "</div>"), ("<main class='no-sidebar'>", "</main>"), ("<div class='modal'><main>", "</main></div>"),
                       ("<div class='search'>", "</div>"), ("<section id='related-work'>", "</section>")]:
        assert main_text(f"{start}<p>{body}</p><p>{body}</p>{end}<div class='ad'>Buy</div>") == f"{body}\n{body}"
    assert main_text(f"<article><p>{body}</p><section id='search-engines'><p>Short</p></section></article>") == f"{body}\nShort"
    assert main_text(f"<article><p>{body}</p></article><div class='comments'>{f'<p>{body}</p>' * 9}</div>") == body


def test_short_parts_of_long_pages_are_kept():
    body = "A sentence with commas, and words, long enough to read like an article of some length."
    long = f"<p>{body}</p>" * 20
    text = "\n".join([body] * 20)
    assert main_text(f"<article><section>{long}</section><section><h2>End</h2><p>short end</p></section></article>") == f"{text}\nEnd\nshort end"
    page = f"<div><div>Short lead</div>Bare <a href=/a>and</a> linked text<div>{long}</div><ul><li><a href=/b>More</a></ul></div>"
    assert main_text(page) == f"Short lead\nBare and linked text\n{text}"


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # Made-up chat turns: calls in a circle, without a result, with broken arguments, and a result without a call.
    schema = {"find": {"type": "object", "required": ["q"], "properties": {"q": {"type": "string"}}, "additionalProperties": False}}
    needs = lambda i: json.dumps({"q": {"$call": i}})
    calls = [("c", "find", needs("b")), ("b", "find", needs("a")), ("a", "find", '{"q": "é"}'), ("x", "find", needs("y")),
             ("y", "find", needs("x")), ("bad", "find", '{"p": 1}'), ("text", "find", "{"), ("who", "other", None)]
    answers = [("a", "1"), ("b", "2"), ("c", "3"), ("lost", "4")]
    rows = [("k", 1, "assistant", None, calls, None)] + [("k", 2, "tool", text, None, i) for i, text in answers]
    messages = spark.createDataFrame(
        rows, "conv_id string, turn int, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")
    found = {r.call_id: r for r in link_tool_calls(messages, schema).collect()}
    assert {i: r.level for i, r in found.items()} == {
        "a": 0, "b": 1, "c": 2, "x": None, "y": None, "bad": 0, "text": 0, "who": 0, "lost": None}
    assert {i: r.status for i, r in found.items() if r.status != "unanswered"} == {"a": "linked", "b": "linked", "c": "linked", "lost": "orphan"}
    assert found["a"].record == '{"arguments":{"q":"é"},"id":"a","name":"find","result":"1"}'
    assert found["bad"].errors == ["$.q: missing", "$.p: unknown"]
    assert found["text"].errors == ["arguments are not JSON"] and found["who"].errors == ["unknown tool"]
    assert link_tool_calls(messages.limit(0), schema).count() == 0


def test_every_use_of_a_call_id_is_kept(spark):
    # Made-up chat turns: an id used three times, one that names itself, and calls and results without an id.
    needs = json.dumps({"q": {"$call": "a"}})
    rows = [("k", 1, "assistant", None, [("a", "find", "1"), (None, "find", "2"), (None, "find", needs)], None),
            ("k", 2, "tool", "first", None, "a"), ("k", 3, "assistant", None, [("b", "find", needs), ("a", "find", needs)], None),
            ("k", 4, "tool", "second", None, "a"), ("k", 5, "assistant", None, [("a", "find", "5")], None),
            ("k", 6, "tool", "lost", None, None), ("k", 7, "tool", "lost", None, None)]
    messages = spark.createDataFrame(
        rows, "conv_id string, turn int, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")
    found = link_tool_calls(messages, {"find": {}}).collect()
    assert sorted((r.call_id or "", r.call_turn or 0, r.result_turn or 0, r.status, r.level, r.errors) for r in found if r.call_id) == [
        ("a", 1, 2, "linked", 0, []), ("a", 3, 4, "linked", 1, ["id used again"]), ("a", 5, 0, "unanswered", 0, ["id used again"]),
        ("b", 3, 0, "unanswered", 2, [])]
    assert sorted((r.status, r.call_turn or r.result_turn, r.level or 0, json.loads(r.record)["result"] or "") for r in found if not r.call_id) == [
        ("orphan", 6, 0, "lost"), ("orphan", 7, 0, "lost"), ("unanswered", 1, 0, ""), ("unanswered", 1, 1, "")]


def test_schema_rules():
    schema = {"type": "array", "items": {"type": ["integer", "null"], "minimum": 0, "maximum": 9}}
    assert schema_errors([1, None, 9], schema) == []
    assert schema_errors([True, 10, "a"], schema) == ["$[0]: not integer or null", "$[1]: out of bounds", "$[2]: not integer or null"]
    assert canonical({"b": [1.0, " "], "a": None}) == '{"a":null,"b":[1," "]}'
    assert canonical(-0.0) == "0" and canonical(1e300) == "1e+300" and canonical({"k": [2.5, True]}) == '{"k":[2.5,true]}'


def test_tool_calls_with_odd_json(spark):
    # Made-up arguments: half of a character pair as a value and as a name, and a whole number with a fraction.
    calls = [("a", "find", '{"q": "\\ud800"}'), ("b", "find", '{"\\udc00": 1}'), ("c", "find", '{"n": 1.0}')]
    schema = {"find": {"properties": {"q": {}, "n": {"type": "integer"}}, "additionalProperties": False}}
    messages = spark.createDataFrame(
        [("k", 1, "assistant", None, calls, None)],
        "conv_id string, turn int, role string, text string, tool_calls array<struct<id: string, name: string, arguments: string>>, tool_call_id string")
    found = {r.call_id: r for r in link_tool_calls(messages, schema).collect()}
    assert json.loads(found["a"].record)["arguments"] == {"q": "\ud800"} and found["a"].errors == []
    assert found["b"].errors == ["$.\\udc00: unknown"]
    assert '"arguments":{"n":1}' in found["c"].record and found["c"].errors == []


def test_pages_may_leave_out_end_tags():
    for head in ("<head><title>T</title>", "<title>T</title><meta charset=utf-8>", "<head><script>no</script><noscript><img src=x></noscript>", "<head>"):
        for start in ("<body>", ""):
            assert main_text(f"<html>{head}{start}<article><p>One<p>Two<ul><li>a<li>b</ul></article>") == "One\nTwo\na\nb"
    assert main_text("<head><title>T</title>Bare text") == "Bare text"
    assert main_text("<main><table><thead><tr><th>a<th>b<tbody><tr><td>c<td>d</table><dl><dt>e<dd>f</dl></main>").split("\n") == ["a", "b", "c", "d", "e", "f"]
