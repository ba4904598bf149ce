"""Main text of awkward pages, and templates where no tag name helps."""

import pytest

from tallakit.llm import html


def text(page):
    return "\n".join(html.blocks(html.main_part(html.parse(page))))


@pytest.mark.parametrize("page, expected", [
    ("<div>" * 3000 + "deep<p>text</p>" + "</div>" * 2999 + "<p>after</p>", "deep\ntext\nafter"),
    ("<div>" * 200 + "<nav>menu<div>more</div></nav>text" + "</div>" * 200, "text"),
    ("<form action=x><nav>menu</nav><article><p>words</p></article></form>", "words"),
    ("<form><div class='top'>first</div><p>second</p></form>", "first\nsecond"),
    ("<div class='page has-sidebar'><div class=sidebar>links</div><article>words</article></div>", "words"),
    ("<div class='page has-sidebar'><p>words</p><div class=sidebar>links</div></div>", "words"),
    ("<p title=it's>one</p><p>two</p><p class='a'>it's</p>", "one\ntwo\nit's"),
    ("<p title='a > b' data-x=\"<p>\">one</p>", "one"),
    ("<article>words</article><div class=comments><article>a longer comment on it</article></div>", "words"),
    ("<nav>menu</nav><footer>foot</footer>", ""), (None, ""), ("", ""), ("<p", "<p"),
])
def test_main_text(page, expected):
    assert text(page) == expected


def test_a_constant_block_is_found_behind_long_texts():
    def page(n, name):
        return html.parse("".join(f"<p>{name}{k}</p>" for k in range(n)) + "<p>always the same</p>")

    pairs = html.match(page(150, "a"), page(190, "b"))[1]
    assert [a.text for a, b in pairs if a.text and a.text == b.text] == ["always the same"]


def test_the_template_alone_removes_boilerplate(spark):
    rows = []
    for host in ("one", "two"):
        for k in range(12):
            body = "".join(f"<div>{host} story {k} part {p}</div>" for p in range(2 + k % 3))
            rows.append((len(rows), f"https://{host}.example/{k}", f"<div><div>Home of {host}</div><div>Latest</div></div><div>{body}</div><div>All rights of {host}</div>"))
    found = {r.page_id: r.text for r in html.extract(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(7)).collect()}
    for number, url, _ in rows:
        host, k = url[8:11], int(url.rsplit("/", 1)[1])
        assert found[number] == "\n".join(f"{host} story {k} part {p}" for p in range(2 + k % 3))


def test_no_pages(spark):
    assert html.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
