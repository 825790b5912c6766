"""Page text behind untidy markup, and in time that grows with the length of the page."""

import time

import pytest

from folio.llm import page_text


@pytest.mark.parametrize("page, texts", [
    ("<a title=it's>link</a><p>More text, don't lose</p>", ["link", "More text, don't lose"]),
    ('<p>a<img alt="5" tall">b</p>', ["ab"]),
    ("<!--><p>x</p>", ["x"]), ("<!---><p>x</p>", ["x"]), ("<!-- a > b --><p>x</p><!-- never ends", ["x"]),
    ("<p>1 < 2 and a<b", ["1 < 2 and a<b"]), ("x <a href='q>z'>l</a> y", ["x l y"]),
    ("<script>if(a<b) '<p>'</script ><p>t", ["t"]), ('<p class="a>b">n</p>', ["n"]), ("<p>&lt;b&gt;</p>", ["<b>"]),
    ("<p>one</p><a href='never closed><p>two</p>", ["one", "two"]),
])
def test_untidy_markup(page, texts):
    assert [t for _, t in page_text.page_blocks(page)] == texts


@pytest.mark.parametrize("part", ["if x<b then ", "<a x='", '<a x="> ', "<a =", "<!-", "<!-- ", "<svg ", "=\"'<b", "<p>word</p>", "<", "</"])
def test_time_grows_with_length(part):
    started = time.process_time()
    page_text.page_blocks(part * (1_000_000 // len(part)))
    assert time.process_time() - started < 10


def test_a_page_of_several_megabytes_is_read_whole(spark):
    page = "<nav><a>Home</a></nav><article>" + "<p>This sentence belongs to the article and ends here.</p>" * 40_000 + "</article>"
    pages = spark.createDataFrame([(1, "u", page), (None, None, None)], "page_id long, url string, html string")
    labeller = page_text.train_labeller(pages, n_layouts=600)
    text = {r["page_id"]: r for r in page_text.extract_text(pages, labeller).collect()}
    assert text[1]["text"].count("belongs") == 40_000 and text[None]["n_chars"] == 0
