"""News files of different layouts."""

from halyard.plans.news_sources import TRUTH_LABELS, NewsFiles, import_news


def test_layouts(spark, tmp_path):
    # articles made up for this test
    (tmp_path / "a.tsv").write_text('1\ttrue\t"tab\tand ""quotes"""\tSite\n2\tpants-fire\tNA\t\n3\tfalse\t\tSite\n')
    (tmp_path / "b.csv").write_text('article_id,title,url\n4," Größe,\nzwei Zeilen ",u\n5,null,""\n6,,u\n')
    (tmp_path / "c.csv").write_text("label,dataset,text,article_id\n1,feeds,x,7\n")
    sources = [NewsFiles(str(tmp_path / "a.tsv"), "statements", "\t", ["article_id", "label", "text", "source"], words=TRUTH_LABELS),
               NewsFiles(str(tmp_path / "b.csv"), "headlines", mapping={"text": "title", "source": "url"}, label=0),
               NewsFiles(str(tmp_path / "c.csv"))]
    got = import_news(spark, sources, str(tmp_path / "out"))
    title = " Größe,\nzwei Zeilen "
    assert [tuple(r) for r in got.orderBy("article_id").collect()] == [
        (1, None, 'tab\tand "quotes"', "Site", None, "statements", 1), (2, None, "NA", None, None, "statements", 0),
        (4, title, title, "u", None, "headlines", 0), (5, "null", "null", None, None, "headlines", 0),
        (7, None, "x", None, None, "feeds", 1)]
