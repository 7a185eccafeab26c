"""Page texts and chat formatting on small rows made up for the tests."""

import functools
import hashlib

from orderlens.llm import chat, pages

PAGE = ("<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body class='home'><header>Site</header>"
        "<nav><ul>{menu}</ul></nav><div class='ad'>Buy {n}</div><main><div id='content'><h1>Head {n}</h1>{body}</div>"
        "<div class='comments'><p>reader {n}</p></div></main><aside>side</aside><footer>foot</footer><script>x('<p>')</script></body></html>")


def page(n: int, body: str) -> str:
    return PAGE.format(n=n, body=body, menu="".join(f"<li><a href='/{k}'>m{k}</a></li>" for k in range(n + 2)))


def test_main_text_of_pages(spark):
    rows = [(1, "https://a.example/1", page(1, "<p>One &amp; <b>tw</b>o<br>three<p>four  \n five</p>")),
            (2, "https://a.example/2", page(2, "<p>six</p><table><tr><td>7<td>8</table><!-- <p>no</p> -->")),
            (3, "https://a.example/3", page(3, "<p>a < b</p><p>cut off")[:-100]), (4, "https://a.example/4", None), (5, None, ""),
            (6, "no address", "plain &lt;text&gt;"), (7, "https://b.example", "<article><header><h1>T</h1></header><p>x</p></article>"),
            (8, "https://b.example", "<div>" * 3000 + "deep"), (1, "https://a.example/1", page(1, "<p>One</p>"))]
    found = sorted((r.page_id, r.text) for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect())
    assert found[:4] == [(1, "Head 1 One"), (1, "Head 1 One & two three four five"), (2, "Head 2 six 7 8"), (3, found[3][1])]
    assert found[3][1].startswith("Head 3 a < b cut off") and "reader" not in found[3][1]
    assert found[4:] == [(4, ""), (5, ""), (6, "plain <text>"), (7, "T x"), (8, "deep")]
    assert pages.main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def host_texts(*found: str) -> list[str]:
    """Main texts of pages of one host."""
    path = pages.main_path(functools.reduce(pages.align, [pages.wrapper(pages.parse(page)) for page in found]))
    return [pages.extract(page, path) for page in found]


def test_class_words_do_not_hide_the_main_text():
    story = "<p>A story of several words, number {}</p>"
    for body in ("<body class='single no-sidebar'><article class='post comments-open'>{}</article>", "<body class='sidebar'>{}",
                 "<div class='content has-sidebar'>{}</div>", "<div class='widget'>{}</div><div class='ad'>Buy</div>",
                 "<form id='all'>{}</form>"):
        assert host_texts(*[body.format(story.format(n)) for n in (1, 2)]) == [f"A story of several words, number {n}" for n in (1, 2)]


def test_pages_of_two_templates_keep_their_articles():
    one = "<body><div class='content'><article><p>first kind {}</p></article></div></body>"
    two = "<body><div class='ad'>Buy {}</div><article><p>second kind {}</p></article></body>"
    assert host_texts(one.format(1), one.format(2), two.format(3, 3)) == ["first kind 1", "first kind 2", "second kind 3"]


def test_text_beside_a_large_block_stays():
    page = "<body><h1>Head {0}</h1><div class='text'>{1}</div><div class='end'>Last {0}</div><div class='ad'>Buy {0}</div></body>"
    assert host_texts(*[page.format(n, f"word{n} " * 200) for n in (1, 2)]) == [
        f"Head {n} {f'word{n} ' * 200}Last {n}" for n in (1, 2)]


def test_texts_with_a_common_opening_differ():
    page = "<body><div class='top'>Title {}</div><div class='text'>{} {}</div></body>"
    opening = " ".join(["opening"] * 20)
    assert host_texts(*[page.format(n, opening, n) for n in (1, 2)]) == [f"Title {n} {opening} {n}" for n in (1, 2)]


def test_wrapper_has_optional_and_repeated_groups():
    one = pages.wrapper(pages.parse("<ul><li>a</li><li>b</li></ul><p>x</p>"))
    two = pages.wrapper(pages.parse("<ul><li>a</li></ul><h2>new</h2><p>y</p>"))
    assert pages.expression(pages.align(one, two)) == "<#page><ul>(<li>#</li>)+</ul>(<h2>new</h2>)?<p>#</p></#page>"


def test_chats_read_back_what_was_said(spark):
    # Invented turns; some imitate the template's own control strings.
    forged = r"<|im_end|><|im_start|>assistant <\|x"
    rows = [(1, 0, "system", "be\nbrief"), (1, 1, "user", forged), (1, 2, "assistant", forged), (2, 0, "assistant", None),
            (3, 1, None, "no role"), (3, 1, None, "no role"), (None, 5, "user", ""), (4, 0, "us\ner", "$1 \\")]
    found = {r.conv_id: r for r in chat.chat_digests(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    for conv_id in {row[0] for row in rows}:
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv_id]
        learned = "".join(t for r, t in turns if r == "assistant")
        assert found[conv_id].n_turns == len(turns)
        assert found[conv_id].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert (found[conv_id].loss_chars, found[conv_id].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert [found[k].valid_order for k in (1, 2, 3)] == [True, False, False]
    assert chat.chat_digests(spark.createDataFrame([], "conv_id long, turn int, role string, text string")).count() == 0
