import pytest

from nightrate.llm.mixing import leaf_budgets, mix_sources
from nightrate.llm.url_filter import RULES, filter_urls
from rows import SCHEMA, documents, words_of


def test_rules_decide_first_and_models_the_rest(spark):
    urls = [f"http://a{k}.com/x" for k in range(40)] + [f"http://b{k}.net/es/casino" for k in range(40)]
    urls += ["HTTP://WWW.Example.COM/en/1?q", "http://m.example.com/en/", "http://notexample.com/en/", "http://x.com", "no address", "", None,
             "http://c.org/es/casino", "http://a7.co/x", "://Host#a://b/"]
    pages = spark.createDataFrame([(k, u, None) for k, u in enumerate(urls)] + [(None, "http://a.com/", None)], "page_id long, url string, host string")
    got = {r.page_id: r for r in filter_urls(pages, RULES).collect()}
    assert len(got) == len(urls)
    assert [(got[k].host, got[k].path, got[k].rule) for k in range(80, 87)] == [
        ("www.example.com", "/en/1", "www.example.com/en/"), ("m.example.com", "/en/", "example.com/en/"), ("notexample.com", "/en/", "com/"),
        ("x.com", "", None), ("", "", None), ("", "", None), ("", "", None)]
    assert [got[k].verdict for k in (0, 40, 80, 81, 87, 88)] == ["allow", "block", "allow", "block", "block", "allow"]
    assert (got[89].host, got[89].path) == ("host", "")
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_shortages_go_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", "1", 10), ("a", "x", "2", 100), ("a", "y", "3", 100), ("b", "x", "4", 30)],
                                   "domain string, lang string, source string, tokens long")
    got = {r.source: r.budget for r in leaf_budgets(leaves, {"a/x": 3.0}, 120, 1).collect()}
    # b is full at 30, so a has 90: 67.5 for x, of which source 1 takes 10 and its sibling the rest.
    assert got == pytest.approx({"1": 10, "2": 57.5, "3": 22.5, "4": 30})


def test_mix_stays_within_budgets(spark):
    docs = spark.createDataFrame(documents(), SCHEMA).withColumnRenamed("label", "domain")
    size = {r[0]: len(words_of(r[1])) for r in documents() if r[0] is not None}
    total = sum(len(words_of(r[1])) for r in documents() if r[0] is not None)
    got = mix_sources(docs, {}, 0.5, 2).collect()
    assert all(r.n_tokens == size[r.doc_id] and 1 <= r.epochs <= 2 for r in got)
    assert 0.2 * total < sum(r.n_tokens * r.epochs for r in got) <= 0.5 * total
    assert len(mix_sources(docs, {}, 1.0).collect()) == len(documents()) - 1
    assert mix_sources(docs.limit(0), {}, 1.0).count() == 0
