"""Main texts of pages made up for the tests."""

from __future__ import annotations

import random

import pytest

from fleetgrowth.llm.main_text import main_text, main_texts

PROSE = "The bridge was closed for the winter, and most of the traffic went by the old road to the north of the town."
MORE = "It is not known when the work will be done, but the council hopes that it can open in the spring of the next year."
SPAM = "Buy tyres brakes filters lamps horns seats belts pumps hoses valves springs bolts nuts wipers mirrors batteries"


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("Short &amp; plain", "Short & plain"),
        (f"<nav><a href=/>Home</a></nav><p>{PROSE}<p>So it\nis&nbsp; said.<p>{MORE}", f"{PROSE}\nSo it is said.\n{MORE}"),
        (f"<ul><li><a href=a>One of the many</a><li><a href=b>Two</a></ul><h1>Bridge</h1><p>{PROSE}</p>", f"Bridge\n{PROSE}"),
        (f"<p>{PROSE}</p><p>{MORE}</p><p>{SPAM}</p><p>Ask us</p>", f"{PROSE}\n{MORE}"),
        (f"<div class='SideBar'><p>{MORE}</div><div id=main-text><p>{PROSE}</div><form><p>{MORE}</form>", PROSE),
        (f"<article><header><h1>Bridge</h1></header><p>Yes.<p>{PROSE}</article><div><p>{MORE}</div>", f"Bridge\nYes.\n{PROSE}"),
        (f"<article><p>{PROSE}</article><section id=comments><article><p>{MORE}</article></section>", PROSE),
        (f"<div class=with-sidebar><article><p>{PROSE}</article></div>", PROSE),
        (f"<p title='a > b'>{PROSE}<script>if (a < b) '<p>'</script><!-- <p>{MORE} --><style>p {{}}</style>", PROSE),
        (f"<article><h1>Title</h1><p>{PROSE} <b>bold</b><br>end</article", f"Title\n{PROSE} bold end"),
        ("<article><p>" + "橋は冬の間は閉鎖された。" * 20 + "</article>", "橋は冬の間は閉鎖された。" * 20),
    ],
)
def test_keeps_the_article_alone(page, text):
    assert main_text(page) == text


def test_reads_broken_and_very_long_pages():
    bits = ["<", ">", "<!", "<![", "<!--", "-->", '<a href="', '"', "'", "</", "<div class=ad>", "</div>", "<article>", "<script>", "&#x110000;", "&", "a b"]
    rng = random.Random(1)
    for _ in range(2000):
        main_text("".join(rng.choices(bits, k=20)))
    assert main_text(f"<p>{PROSE}" * 20_000).count("\n") == 19_999
    for open_tag in ("<a ", '<div "', "<div>", "<!--", "<button>"):
        main_text(open_tag * 100_000)


def test_rows_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, f"<p>{PROSE}", "old", 5), (1, f"<p>{PROSE}", "old", 5), (None, None, None, None)], "page_id long, html string, text string, `a.b` int")
    found = main_texts(pages)
    assert found.columns == ["page_id", "a.b", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, 5, PROSE, len(PROSE))] * 2 + [(None, None, "", 0)], key=str)
    assert main_texts(pages.limit(0)).count() == 0
