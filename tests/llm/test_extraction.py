import html

from apptally.llm import extraction

SCHEMA = "page_id long, url string, html string, text int"


def page(blocks, head="", after="", article="article"):
    body = "".join(f"<p>{html.escape(b)}</p>" for b in blocks)
    return (f"<!DOCTYPE html><html><head><title>Not this title</title><style>p{{}}</style><script>var t='</p>';</script></head>"
            f"<body><nav><ul><li><a href='/x'>Menu item</a></li></ul></nav>{head}<{article}>{body}</{article}>{after}"
            f"<footer>&copy; somebody with quite a few words to say about rights reserved here</footer></body></html>")


def test_region_is_the_article(spark):
    long_ad = "<div class=\"ad\">" + "buy this thing now " * 60 + "</div>"
    blocks = ["One & only <b>", "word", "a\n  b\tc", "é 漢字"]
    plain = "One & only <b>\n\nword\n\na b c\n\né 漢字"
    cases = {
        1: (page(blocks, head=long_ad), plain),
        2: (page(["Tiny."], head=long_ad), "Tiny."),
        3: (page(blocks, after="<section class='comments'><p>" + "first comment " * 30 + "</p></section>"), plain),
        4: (page(blocks, head="<form><label>Name</label><input></form><aside>Old news</aside>"), plain),
        5: ("<body><article><h1>Head</h1><p><b>Open.<br>next<p>Second</p></article><footer>x y z</footer>", "Head\n\nOpen. next\n\nSecond"),
        6: (None, ""), 7: ("", ""), 8: ("<p", ""), 9: ("only words", "only words"), 10: (page([]), ""),
        11: (page(["w " * 100_000]), ("w " * 100_000).strip()),
        12: (page(blocks, article="div"), plain),
        13: (page(blocks, head="<!-- a <p>comment</p> -->"), plain),
    }
    df = spark.createDataFrame([(i, "u", h, 1) for i, (h, _) in cases.items()] * 2, SCHEMA)
    rows = extraction.main_text(df).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert (r.page_id, r.text) == (r.page_id, cases[r.page_id][1])
        assert r.n_chars == len(r.text)
    assert extraction.main_text(df.limit(0)).count() == 0
