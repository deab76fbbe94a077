"""Web archives and main text."""

import hashlib

import pytest

from bookwright.llm import main_text, web_archive


def test_archives_return_every_page(spark, scratch_dir):
    rows = [(3, "http://a", "z" * 150), (1, None, "z" * 150), (2, "b", "short"), (4, "b", "short"), (5, "c", None),
            (None, "d", "é\r\n\r\n\0" * 50), (7, "e", "\0" * (17 << 20))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archives(pages, f"{scratch_dir}/warc")
    found = {r.page_id: r for r in web_archive.read_archives(spark, f"{scratch_dir}/warc").collect()}
    assert len(found) == len(rows)
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert found[page_id].payload_bytes == len(data)
        assert found[page_id].payload_digest == hashlib.sha256(data).hexdigest()
        assert found[page_id].payload == (None if page_id == 3 else data)
    assert {k: r.refers_to for k, r in found.items() if r.record_type == "revisit"} == {3: 1}


def test_pages_move_once_into_their_archives(spark):
    pages = spark.createDataFrame([(i, "u", f"{i:0150d}") for i in range(50)], "page_id long, url string, html string")
    packed = web_archive.packed_records(pages)
    assert len(packed.collect()) == 50
    plan = packed._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("REPARTITION_BY_NUM") == 1


def test_damaged_records_are_refused():
    good = web_archive.record(1, "u", b"payload", hashlib.sha256(b"payload").hexdigest(), None)
    assert web_archive.parse_record(next(web_archive.members(good + b"\0" + good)))[1] == b"payload"
    wrong = web_archive.record(1, "u", b"payload", hashlib.sha256(b"other").hexdigest(), None)
    with pytest.raises(ValueError):
        web_archive.parse_record(next(web_archive.members(wrong)))
    with pytest.raises(ValueError):
        list(web_archive.members(good[:-9]))


ARTICLE = "A first paragraph that is long enough to be the body of an article, with a few more words."

LONG = ARTICLE * 4


@pytest.mark.parametrize("html, text", [
    (f"<nav><a>Home</a></nav><article><h1>Hi &amp;  you</h1><p>{ARTICLE}<br>x</p></article><footer>f</footer>",
     f"Hi & you\n{ARTICLE} x"),
    (f"<div class='menu'>Menu</div><div>{ARTICLE}</div><p>End</p><ul><li><a href=x>Other page</a></ul>"
     "<div id=comments><p>Nice</p></div>", f"{ARTICLE}\nEnd"),
    ("<article><p>short</p><aside><div>ad</div></aside><p>end</article><scr", "short\nend"),
    ("<script>var a='<article>';</script><!-- <p>x -->", ""),
    ("", ""),
    (f"<div><p>{ARTICLE}</p><p>{ARTICLE}</p></div><article><a href=x>Other page</a><p>Teaser</p></article>",
     f"{ARTICLE}\n{ARTICLE}"),
    (f"<div class='content has-sidebar'><h1>Hi</h1><p>{ARTICLE}</p><div class=sidebar>{ARTICLE}</div></div>",
     f"Hi\n{ARTICLE}"),
    (f"<div class=no-sidebar><article><p>{ARTICLE}</p><p>End</p></article></div>", f"{ARTICLE}\nEnd"),
    (f"<ul><li class=share>Share<li>{ARTICLE}<li>{ARTICLE}</ul><p class=promo>Buy<p>{ARTICLE}",
     f"{ARTICLE}\n{ARTICLE}\n{ARTICLE}"),
    (f"<main><table><tr><td>a<td>b</table><p>{ARTICLE}</main>", f"a b\n{ARTICLE}"),
    ("<article><p>Closed.</p></article>", "Closed."),
    ("<nav><a href=x>Home</a></nav><div><p>No.</p></div><footer>All rights reserved</footer>", "No."),
    (f"<p>{ARTICLE}<p>Why?<p>Well.<p>Because.<p><a href=x>Read how it went on</a><p>{ARTICLE}<p><a href=x>Next</a>",
     f"{ARTICLE}\nWhy?\nWell.\nBecause.\nRead how it went on\n{ARTICLE}"),
    (f"<article><p>{ARTICLE}</p></article><section class=comments><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></section>"
     f"<footer>{LONG}</footer>", ARTICLE),
    (f"<p>{ARTICLE}</p><div id=comment-list><div>{LONG}</div></div><div class=site-footer>{LONG}</div>", ARTICLE),
    (f"<div class='page with-comments'><p>{ARTICLE}</div><footer>All rights reserved</footer>", ARTICLE),
])
def test_main_text(html, text):
    assert main_text.main_text(html) == text


def test_null_and_repeated_pages(spark):
    rows = [(1, "u", None), (2, "v", f"<main>{ARTICLE}</main>"), (2, "v", f"<main>{ARTICLE}</main>")]
    found = main_text.extracted_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [
        (1, "", 0), (2, ARTICLE, len(ARTICLE)), (2, ARTICLE, len(ARTICLE))]


def test_no_pages_and_clashing_columns(spark, scratch_dir):
    pages = spark.createDataFrame([(1, "u", "z" * 200, "a"), (2, "u", "z" * 200, "b")],
                                  "page_id long, url string, html string, digest string")
    for name, df in (("some", pages), ("none", pages.limit(0))):
        web_archive.write_archives(df, f"{scratch_dir}/{name}")
        assert web_archive.read_archives(spark, f"{scratch_dir}/{name}").count() == df.count()
        assert main_text.extracted_texts(df.withColumn("text", df.html)).count() == df.count()
