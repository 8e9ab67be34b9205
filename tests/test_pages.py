from halyard.functions.html_text import extract_article


def test_unclosed_p_and_article_scope():
    # made-up page: unclosed paragraphs, script text, comment, entity
    html = ("<html><head><script>var t='</p>'</script></head><body><p>outside</p>"
            "<article><h1> Big <b>News</b> </h1><p><b>One &amp; two<br><p>Three<!-- x --> four"
            "<div>not p</div></article><p>after</p></body></html>")
    title, text, n = extract_article(html)
    assert title == "BigNews"
    assert text == "One & two Threefour" and n == 2


def test_no_h1_skipped_and_all_p_without_article():
    assert extract_article("<p>a</p>") is None
    assert extract_article(None) is None
    t, text, n = extract_article("<h1>T</h1><p>a</p><p></p></p><p>b")
    assert (t, text, n) == ("T", "a b", 2)


def test_text_after_wrongly_nested_tags():
    # made-up pages
    assert extract_article("<h1>T</h1><b><p>one</b> two</p>")[1] == "onetwo"
    assert extract_article("<h1>Title<h2>Part</h2><p>text</p>")[:2] == ("Title", "text")
    page = "<h1>T</h1><ul><li><article><ul><li>a<li>b</ul><p>kept</p></article><li><p>outside</p></ul>"
    assert extract_article(page)[1:] == ("kept", 1)
