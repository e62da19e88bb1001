import numpy as np

from cellmirror.llm.leaks import find_leaks
from cellmirror.llm.pages import extract_main_text, main_text, text_blocks
from cellmirror.llm.quality import isotonic, score_quality
from cellmirror.llm.quotations import link_quotations
from cellmirror.llm.vectors import near_duplicate_vectors


def test_isotonic_levels_never_fall():
    knots, levels = isotonic(np.arange(5.0), np.array([0, 2, 1, 3, 3.0]), np.array([3, 3, 3, 3, 4.0]))
    assert (np.diff(levels) > 0).all() and (np.diff(knots) > 0).all()


def test_quality_on_held_out_documents(spark, documents):
    rng = np.random.default_rng(2)
    texts, labels = [], []
    for i in range(400):
        words = ["".join(rng.choice(list("aeinrst"), rng.integers(2, 9))) for _ in range(rng.integers(20, 80))]
        labels.append((i, int(i % 3 > 0), None))
        texts.append(" ".join(words) if i % 3 else "!! ".join(w.upper() for w in words))
    table = documents([*texts, None, ""])
    labels = spark.createDataFrame([*labels, (0, None, None)], "doc_id long, quality int, toxic int")
    rows = score_quality(table, labels).collect()
    held_out = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(rows) == 402 and all(0 <= r.score <= 1 for r in rows)
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in held_out]) > 0.95
    assert {r.score for r in score_quality(table, labels.limit(0)).collect()} == {0.5}
    assert score_quality(table.limit(0), labels).count() == 0


def test_leaks_need_question_and_answer(spark, documents):
    item = "Which river runs through the old northern town of Aldermere? The winding Teal does."
    items = spark.createDataFrame([(1, item), (2, None), (3, "Name a colour. Deep crimson red.")], "item_id long, text string")
    filler = " ".join(f"filler{i}" for i in range(200))
    table = documents([None, "", f"{filler} {item} {filler}", item.upper().replace("?", ""), item.split("?")[0], filler])
    found = find_leaks(table.union(table.where("doc_id = 3")), items).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(2, 1), (3, 1)]
    assert find_leaks(table, items.limit(0)).count() == 0 and find_leaks(table.limit(0), items).count() == 0


def test_leaks_with_any_white_space(spark, documents):
    item = "Which river runs through the old northern town of Aldermere? The winding Teal does."
    spaces = [chr(i) for i in range(0x3001) if chr(i).isspace()]
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert find_leaks(documents([item.replace(" ", space) for space in spaces]), items).count() == len(spaces)


ARTICLE = "<article><h1>T &amp; U</h1><p><b>One\n  two<br><p>three<ul><li>four<li>five</ul></article>"


def page(body):
    return f"<!DOCTYPE html><html><head><title>x</title></head><body><nav><a>menu</a></nav>{body}<footer>&copy;</footer></body></html>"


def test_main_text(spark):
    noise = "<div class='ad-1'>buy</div><div class=comments><p>first!</p></div><script>var a='</p>';</script><aside>side</aside>"
    links = "<div class=box{}><a href=x>one more</a> <a href=y>another</a></div>"
    rows = [(0, "http://a.example/1", page(noise + ARTICLE)), (1, None, None), (2, "x", "")]
    rows += [(i, "http://B.example/p", page(f"<div class=body-{i}><p>a page with more text than its box has</p></div>{links.format(i)}")) for i in (4, 5)]
    # the text of this box is no link, but the host's other pages vote the box out
    rows += [(3, "http://b.example", page("<div class=body-12><p>long text of the page itself</p></div><div class=box>teaser</div>"))]
    rows += [(7, "http://c.example", page("<div class=body-12><p>long text of the page itself</p></div><div class=box>teaser</div>"))]
    rows += [(6, "http://b.example", "<p>cut &am")]
    found = {r.page_id: r for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0].text == "T & U\nOne two\nthree\nfour\nfive" and found[0].n_chars == 29
    assert (found[1].text, found[2].text, found[6].text) == ("", "", "cut &am")
    assert found[3].text == "long text of the page itself"
    assert found[4].text == "a page with more text than its box has"
    assert found[7].text == "long text of the page itself\nteaser"


def test_repeated_containers_lose_but_articles_stay(spark):
    """Made-up pages: a box with the same text on every page of its host, and copies of one article."""
    box = "<div class=box>the same on all pages</div>"
    rows = [(i, "http://a.example", page(f"<div class=post><p>{'word ' * 9}{i}</p></div>{box}")) for i in range(8)]
    rows += [(i, "http://b.example", page(f"<div class=post><p>{'word ' * 9}</p></div><div class=more>{'text ' * (i - 9)}</div>")) for i in range(10, 18)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == f"{'word ' * 9}0" and found[10] == f"{('word ' * 9).strip()}\ntext"


def test_whole_article_is_kept():
    """Made-up pages whose text is spread over several elements."""
    words = ("many words of the article " * 20).strip()
    apart = f"<div class=post><h1>Title</h1><div class=lead>Lead</div><div class=body><p>{words}</p></div></div>"
    table = f"<article><h1>Title</h1><p>Intro</p><table><tr><td>{words}<td>{words}</table></article>"
    two = f"<div class=body>Short</div><div class=story><p>{words}</p></div>"
    head = f"<article><header><h1>Title</h1></header><div class=entry-header>Lead</div><p>{words}</p><footer>tags</footer></article>"
    form = f"<form id=all><div class=search-box>find</div><h1>Title</h1><p>{words}</p></form>"
    expected = [["Title", "Lead", words], ["Title", "Intro", words, words], ["Short", words], ["Title", "Lead", words], ["find", "Title", words]]
    for body, texts in zip((apart, table, two, head, form), expected, strict=True):
        assert main_text(page(body), ()).split("\n") == texts
    # ASP-like pages have the menu in the form as well
    whole = f"<body><form><header>site</header><nav>menu</nav><article>{words}</article></form>"
    assert main_text(whole, ()) == words
    assert main_text(page("<form><label>Name</label> <input> send</form>"), ()) == ""


def test_many_unclosed_tags():
    html = "".join(f"<div class=ad{i % 2 or ''}x><b>t{i}</i>" for i in range(10_000))
    assert main_text(html, ()).count("\n") == 9_999


def test_names_and_open_heads_leave_no_page_empty():
    """Made-up pages."""

    def texts(html):
        return [block.text for block in text_blocks(html)]

    side = "<div class=sidebar>side</div><div id=comments><article class=comment-body>a long comment on the article</article></div>"
    for inner in ("<article>the article</article>", "<div><p>the article</p></div>"):
        assert texts(page(f"<div class='site has-banner'><div class='content with-sidebar'>{inner}</div></div>")) == ["the article"]
    assert texts(page(f"<div class='content with-sidebar'><article>the article</article>{side}</div>")) == ["the article"]
    for start in ("<body>", "<div>", "", "</head>"):
        assert texts(f"<html><head><meta charset=utf-8><title>x</title> <style>p</style>{start}the article") == ["the article"]
    assert texts(page("<div class=ad>buy</div><p>the article</p>")) == ["the article"]


def test_cut_off_tag_is_dropped():
    assert [block.text for block in text_blocks("<p>text</p><p class='a")] == ["text"]


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    vectors = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.05, np.repeat(base[:1], 30, 0), base[1:2] * 3])
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 0), (n + 1, [0.0] * 16, 0), (n + 2, [float("nan")] * 16, 0), (n + 3, rows[0][1], None), (n + 4, [1.0, None], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(n) % 2
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label) & ~np.eye(n, dtype=bool)
    component = np.arange(n)
    for _ in range(n):
        component = np.minimum(component, np.where(linked, component, n).min(1))
    for part_rows in (4096, 4):
        found = near_duplicate_vectors(table, part_rows=part_rows).orderBy("vec_id").collect()
        assert [r.n_links for r in found] == [*linked.sum(1).tolist(), 0, 0, 0, 0, 0]
        assert [r.component_id for r in found] == [*component.tolist(), *range(n, n + 5)]
    assert near_duplicate_vectors(table.limit(0)).count() == 0


def test_vector_links_count_for_both_ends(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(600, 64))
    vectors = np.concatenate([base, base + rng.normal(size=base.shape) * 0.35])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(table, depth=3, min_shared=1).orderBy("vec_id").collect()
    links = np.array([r.n_links for r in found]).reshape(2, -1)
    assert links.sum() > 600 and (links[0] == links[1]).all()


def test_quotation_links(spark):
    """Made-up mail threads."""
    rows = [
        (1, 0, "Shall we meet on Monday? Bring the plans."),
        (1, 1, "Another subject."),
        (1, 2, "Ann wrote:\n> Shall we meet\n> on monday?\nYes, at nine."),
        (1, 3, "> > Bring the plans.\n> Yes, at nine.\nI will."),
        (1, 4, None),
        (1, 5, "> never written by anyone\n  kept"),
        (2, 0, "> Another subject."),
        (2, None, "no turn"),
    ]
    table = spark.createDataFrame([(c, t, "user", x) for c, t, x in rows], "conv_id long, turn int, role string, text string")
    found = {(r.conv_id, r.turn): (r.text, r.reply_to, r.thread) for r in link_quotations(table).collect()}
    assert found[1, 2] == ("Yes, at nine.", 0, 0) and found[1, 3] == ("I will.", 2, 0)
    assert found[1, 1] == ("Another subject.", None, 1) and found[1, 4] == (None, None, 4)
    assert found[1, 5] == ("kept", None, 5) and found[2, 0] == ("", None, 0) and found[2, None] == ("no turn", None, None)
    assert link_quotations(table.limit(0)).count() == 0


def test_quoted_lines_without_end_marks(spark):
    """Made-up mail threads."""
    rows = [
        (1, 0, "Hi Ann,\nWhere is the file? Thanks"),
        (1, 1, "- the red one\n- the blue one\n- the green one"),
        (1, 2, "> Where is the file?\nHere."),
        (1, 3, "> the red one\nyes\n> the green one\nno"),
        (1, 4, "> Hi Ann,\nHi"),
        (1, 5, "> - the blue one\n> - the green one"),
    ]
    table = spark.createDataFrame([(c, t, "user", x) for c, t, x in rows], "conv_id long, turn int, role string, text string")
    found = {r.turn: r.reply_to for r in link_quotations(table).collect()}
    assert found == {0: None, 1: None, 2: 0, 3: 1, 4: 0, 5: 1}
