"""Main text of made-up pages, and made-up chats seen from each side."""

from shelfscope.llm.dialogues import rotate_perspectives
from shelfscope.llm.pages import extract_text, main_text


def test_article_without_its_surroundings():
    html = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>m</a></nav>
    <div class="cookie-notice">C</div><article><h1>A &amp; B</h1><p>one <b>two</b>
    three<br>four<p>five &lt;x&gt; <script>var t="</p>";</script><div class='ad big'>buy</div><form>f</form>
    <section id="comments"><p>me too</p></section><ul><li>a<li>b</ul></article><aside>s</aside><footer>f</footer></body></html>"""
    assert main_text(html, set()) == "A & B\none two three four\nfive <x>\na\nb"
    assert main_text("", set()) == main_text("<nav>only", set()) == ""
    assert main_text("a < b <b>c", set()) == "a < b c"


def test_templates_of_a_site_are_deleted(spark):
    page = lambda i: f"<body><div><p>About us</p></div><div><p>story {i}</p></div></body>"
    rows = [(i, f"http://A.example/{i}", page(i), "x") for i in range(8)] + [(9, "http://b.example/", page(9), "x"), (10, None, page(10), None), (11, "nonsense", None, None)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, host string")).collect()}
    assert found == {i: f"story {i}" for i in range(8)} | {9: "About us\nstory 9", 10: "About us\nstory 10", 11: ""}


def test_templates_are_told_from_copies_and_from_articles(spark):
    story = lambda i: f"<p>story {i}</p>"
    pages = {
        "copies": ["<body><div><p>One</p><p>Two</p></div></body>"] * 6 + [f"<body>{story(i)}</body>" for i in range(6)],
        "teaser": [f"<body><article><p>teaser {i}</p></article><div>{story(i)}</div></body>" for i in range(6)],
        "main": [f"<body><main><p>All rights</p>{story(i)}</main></body>" for i in range(6)],
        "section": [f"<body>{'<div><a>Up</a> <a>Down</a></div>' if i < 60 else ''}{story(i)}</body>" for i in range(400)],
    }
    rows = [(f"http://{host}/{i}", html) for host, all_ in pages.items() for i, html in enumerate(all_)]
    found = {r.url[7:]: r.text for r in extract_text(spark.createDataFrame(rows, "url string, html string")).collect()}
    assert {found[f"copies/{i}"] for i in range(6)} == {"One\nTwo"}
    assert all(found[f"teaser/{i}"] == f"teaser {i}\nstory {i}" and found[f"main/{i}"] == f"story {i}" for i in range(6))
    assert all(found[f"section/{i}"] == f"story {i}" for i in range(400))


def test_an_article_at_several_addresses_keeps_its_text(spark):
    # Made-up articles; one is served at many addresses, with a counter that changes.
    body = [f"paragraph {i} of the article that many addresses serve, word for word" for i in range(6)]
    menu = "<div><p>About this site</p></div>"
    page = lambda lines: f"<body>{menu}{''.join(f'<p>{x}</p>' for x in lines)}</body>"
    for copies in (5, 300):
        pages = [page([*body, f"Viewed {i} times"]) for i in range(copies)]
        pages += [page([f"story {i} has this first line", f"and here ends story {i}, as all do"]) for i in range(15 + copies)]
        rows = [(i, f"http://a.example/{i}", html) for i, html in enumerate(pages)]
        found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
        assert all(found[i].startswith("\n".join(body)) for i in range(copies))
        assert not any("About" in text for text in found.values())
    assert extract_text(spark.createDataFrame(rows[:1], "page_id long, url string, html string").limit(0)).count() == 0


def test_each_speaker_becomes_the_assistant(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "ann", "hi"), (1, 2, "bob", "hello"), (1, 2, "bob", "hello"), (1, 3, "ann", None),
             (2, 0, "system", "alone"), (None, 0, "ann", "lost"), (None, 0, "ann", "found"), (3, None, None, "?"), (4, 0, "ann", "a"), (4, 500, "ann", "b")]
    out = rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    by = {(r.conv_id, r.speaker): r for r in out if r.conv_id == 1}
    ann = by[1, "ann"]
    assert ann.text == ("<|im_start|>system\nbe kind<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
                        "<|im_start|>user name=bob\nhello<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n")
    assert [ann.text[s.start : s.end] for s in ann.trained] == ["hi<|im_end|>\n", "<|im_end|>\n"]
    assert [by[1, "bob"].text[s.start : s.end] for s in by[1, "bob"].trained] == ["hello<|im_end|>\n"]
    assert sorted((str(r.conv_id), r.speaker, r.n_turns) for r in out if r.conv_id != 1) == [
        ("3", "unknown", 1), ("4", "ann", 2), ("None", "ann", 1), ("None", "ann", 1)]


def test_long_dialogues_stay_whole(spark):
    # Made-up chat of 700 turns, with numbers below zero and two turns without one.
    turns = [(7, i - 200, ("ann", "bob", "cy")[i % 3], f"line {i} 🙂") for i in range(700)] + [(7, None, "bob", "b"), (7, None, "ann", None)]
    told = sorted(turns, key=lambda t: (t[1] is not None, t[1] or 0, t[2]))
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = rotate_perspectives(table.repartition(5)).collect()
    assert sorted(r.speaker for r in out) == ["ann", "bob", "cy"]
    for r in out:
        name = lambda role: "assistant" if role == r.speaker else f"user name={role}"
        assert r.text == "".join(f"<|im_start|>{name(role)}\n{text or ''}<|im_end|>\n" for _, _, role, text in told)
        assert [r.text[s.start : s.end] for s in r.trained] == [f"{text or ''}<|im_end|>\n" for _, _, role, text in told if role == r.speaker]
        assert r.n_turns == 702
    assert rotate_perspectives(table.limit(0)).count() == 0
