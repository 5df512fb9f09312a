"""Operators on tables whose columns are named like their helpers, over rows made up for the test."""

from tidelake.llm.extraction import read_page
from tidelake.llm.mixing import mix_sources
from tidelake.llm.near_duplicates import keep_one_per_class
from tidelake.llm.personal_data import example_spans, find_personal_data, fit_span_model

SCHEMA = "doc_id long, text string, source string, n_chars long, _block int, _source string, _passes int, _copies int, _of int, _id int, _digest int, _text string, _rest int, input_x int"


def test_columns_named_like_helpers_keep_their_values(spark):
    rows = [(i, f"text number {i} mail a{i}@b.org", "s" if i % 3 else "t", 20, i, "x", i, i, i, i, i, "y", i, i) for i in range(9)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = fit_span_model(example_spans(spark, rows=400))
    for found in (mix_sources(docs), keep_one_per_class(docs), find_personal_data(docs, model)):
        kept = found.select(docs.columns).distinct().collect()
        assert sorted(map(tuple, kept)) == rows


def test_comments_go_and_forms_around_the_page_stay():
    article = "<article><p>An article of some length.</p></article>"
    for name in ("user-comment-list", "reader-responses", "comments"):
        page = read_page(f"<body>{article}<div class='{name}'>{'A comment longer than the article. ' * 3}</div></body>")
        assert page.text_at(page.best_path()[0]) == "An article of some length."
    page = read_page(f"<body><form action='/'><div class='nav'>Menu</div>{article}<input name='state'></form></body>")
    assert page.text_at(page.best_path()[0]) == "An article of some length."
    page = read_page(f"<body><form>Search <input></form>{article}</body>")
    assert page.text_at(page.best_path()[0]) == "An article of some length."
