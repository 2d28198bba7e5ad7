"""Main texts of small pages and turns of small transcripts, all made up for the test."""

from __future__ import annotations

from tarmac.llm.chat_format import format_chats
from tarmac.llm.page_text import extract_pages


def texts_of(spark, pages):
    rows = [(i, url, page, "x") for i, (url, page) in enumerate(pages)]
    return {r.page_id: r.text for r in
            extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}


def test_labelled_parts_go_and_the_article_stays(spark):
    page = """<html><head><title>T</title></head><body><header>Top</header><nav><ul><li>Menu</ul></nav><div class="ad">Buy</div>
      <article><h1>Head &amp; more</h1><p>One <b>two<br>three</b>
        four<p>Five<script>var x = "</p>"</script><!-- no --><aside>Aside</aside><form>Mail <input></form>
        <section class="comments"><p>First!</p></section><p>Last &copy;</article><footer>End</footer>"""
    got = texts_of(spark, [("https://a.example/1", page), (None, None), ("https://a.example/2", ""), ("x", "<p")])
    assert got == {0: "Head & more\n\nOne two three four\n\nFive\n\nLast ©", 1: "", 2: "", 3: "<p"}


def test_articles_in_containers_with_telling_names_stay(spark):
    pages = ['<main class="content with-sidebar"><p>One</p><div class="sidebar">Side</div></main>',
             '<div class="post has-comments"><p>Two</p></div>',
             '<form id="page"><div class="widget"><article class="promo"><p>Three is the longest</p></article></div></form>'
             '<div class="comments"><article><p>First!</p></article></div>',
             "<head><title>T</title><meta charset=utf-8><body><p>Four</p>", "<head><title>T</title><p>Five</p>"]
    got = texts_of(spark, [(f"https://d{i}.example/", page) for i, page in enumerate(pages)])
    assert got == {0: "One", 1: "Two", 2: "Three is the longest", 3: "Four", 4: "Five"}


def test_unlabelled_templates_go_and_unique_runs_stay(spark):
    template = "<div>all rights to this text are reserved by its owner since long ago</div>"
    own = [f"<div>{i} pages tell {i + 1} its {i + 2} own story {i + 3} here {i + 4}</div>" for i in range(0, 60, 10)]
    got = texts_of(spark, [("http://b.example/", template + part) for part in own])
    assert all(got[i] == part[5:-6] for i, part in enumerate(own))


def test_copies_and_quotations_stay(spark):
    copy = "this text of some length stands on more than one page of the host"
    pages = [("http://e.example/", f"<p>{copy}</p>")] * 2 + [("http://f.example/", f"<article>{copy}</article>")] * 12
    pages += [("http://g.example/", f"<p>{i} says</p><p>{copy}</p>") for i in range(2)]
    got = texts_of(spark, pages)
    assert {got[i] for i in range(14)} == {copy} and got[14] == f"0 says\n\n{copy}"


def test_pages_are_compared_across_their_whole_host(spark):
    notice = "this notice in plain words stands on some of the many pages here"
    pages = [("http://h.example/", f"<p>{notice}</p><p>{i} is its number</p>" if i < 60 or i >= 1140 else f"<p>{i} is its number</p>")
             for i in range(1200)]
    got = texts_of(spark, pages)
    assert all(got[i] == f"{notice}\n\n{i} is its number" for i in [*range(60), *range(1140, 1200)])
    pages = [("http://i.example/", f"<p>{notice}</p><p>{i} is its number</p>") for i in range(1200)]
    assert all(text == f"{i} is its number" for i, text in texts_of(spark, pages).items())


def test_shared_passages_stay_in_articles(spark):
    passage = "a well known passage that some of the pages quote in full length here"
    pages = [("http://c.example/", f"<article><p>{passage if i < 4 else 'text'} {i}</p></article>") for i in range(20)]
    assert texts_of(spark, pages)[0] == passage + " 0"


def chats(spark, rows):
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return [(r.conv_id, r.turn, r.role, r.text) for r in format_chats(df).orderBy("conv_id", "turn", "part").collect()]


def test_missing_and_other_names_of_roles_are_recovered(spark):
    rows = [(1, 0, "human", "Why?"), (1, 1, None, "Because. " * 40), (1, 2, None, "And how?"), (1, 3, "gpt", "So."),
            (2, 0, None, "User: hello\nAssistant: hi\nthere")]
    assert chats(spark, rows) == [(1, 0, "user", "Why?"), (1, 1, "assistant", "Because. " * 40), (1, 2, "user", "And how?"),
                                  (1, 3, "assistant", "So."), (2, 0, "user", "hello"), (2, 0, "assistant", "hi\nthere")]


def test_long_conversations_null_fields_and_repeated_rows(spark):
    rows = [(3, t, ["user", "assistant"][t % 2], f"t{t}") for t in range(3000)] + [(4, None, None, None)] * 2
    got = chats(spark, rows)
    assert [r[2] for r in got[:3000]] == ["user", "assistant"] * 1500 and len(got) == 3002
    assert chats(spark, rows[:0]) == []


def test_labels_inside_rows_with_a_given_role_are_text(spark):
    # Turns are made up for the test.
    rows = [(5, 0, "user", "Which one?\nModel: X100"), (5, 1, "assistant", "Agent: ammonia\nUser: you"),
            (5, 2, "user", "User: thanks"), (5, 3, None, "Note: fine")]
    assert chats(spark, rows) == [(5, 0, "user", rows[0][3]), (5, 1, "assistant", rows[1][3]), (5, 2, "user", "thanks"),
                                  (5, 3, "assistant", "Note: fine")]


def test_chunks_follow_the_best_path_through_the_whole_conversation(spark, monkeypatch):
    import random

    import tarmac.llm.chat_format as chat_format
    # Turns are made up for the test: few rows name their role, so evidence has to travel far.
    rng = random.Random(4)
    rows = [(c, t, rng.choice([None] * 12 + ["user", "assistant"]), rng.choice(["Why?", "So. " * 90, "well", "User: a\nBot: b"]))
            for c in range(12) for t in range(rng.choice([3, 40, 90]))]
    rows += [(None, 1, None, "x"), (3, None, "bot", "y")]
    whole = chats(spark, rows)
    monkeypatch.setattr(chat_format, "CHUNK", 4)
    cut = chats(spark, rows)
    assert [r[:2] for r in whole] == [r[:2] for r in cut]

    def score(found):
        total = 0
        for conv in range(12):
            own = [r for r in rows if r[0] == conv]
            lines = chat_format.read_lines([r[2] for r in own], [r[3] for r in own])
            path = []
            for row in own:
                for _, turn, role, text in [f for f in found if f[:2] == row[:2]]:
                    path += [chat_format.ROLES.index(role)] * (text.count("\n") + 1)
            total += chat_format._FIRST[path[0]] + sum(e[p] for e, p in zip(lines.emissions, path))
            total += sum((chat_format._NEXT_ROW if new else chat_format._SAME_ROW)[a, b]
                         for a, b, new in zip(path, path[1:], lines.new_row[1:]))
        return total

    assert score(whole) == score(cut)


def test_an_unclosed_control_ends_at_the_next_block():
    from tarmac.llm.page_text import page_blocks
    assert page_blocks("<article><p>One</p><button>Like<p>Two</p><p>Three</p></article>")[0] == ["One", "Two", "Three"]
    assert page_blocks("<p>One</p><button>Like<p>Two</p><button><div>Share</div></button><p>Three")[0] == ["One", "Two", "Three"]
    assert page_blocks("<p>One <select><option>x</option></select></p><select><option>y")[0] == ["One"]


def test_time_grows_with_the_length_of_odd_pages():
    import time

    from tarmac.llm.page_text import page_blocks
    n = 1 << 20
    for part in ("<a ", "<a \"", "<div>", "<article>", "<main>", "<button>", "<!", "<a '\"", "<script"):
        start = time.process_time()
        page_blocks(part * (n // len(part)))
        assert time.process_time() - start < 5, part
    start = time.process_time()
    page_blocks("<div>" * 100_000 + "</section>" * 50_000)
    assert time.process_time() - start < 5


def test_a_large_host_is_searched_in_chunks(spark, monkeypatch):
    import tarmac.llm.page_text as page_text
    menu = "Home News Sport Weather Travel Money Culture Science Letters Archive"
    pages = [(i, "http://a.example/", f"<p>{menu}</p><p>" + " ".join(f"w{i}x{j}" for j in range(40)) + "</p>") for i in range(30)]
    pages += [(30 + i, *pages[0][1:]) for i in range(20)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4)
    whole = sorted(map(tuple, page_text.extract_pages(table).collect()))
    monkeypatch.setattr(page_text, "CHUNK", 100)
    monkeypatch.setattr(page_text, "CHUNK_PAGES", 5)
    monkeypatch.setattr(page_text, "PACKED", 1000)
    assert sorted(map(tuple, page_text.extract_pages(table).collect())) == whole
    assert all(text.startswith(f"w{i % 30 if i < 30 else 0}x0 ") for i, _, text in whole)


def test_repeated_runs_equal_a_plain_count():
    import random
    from collections import defaultdict

    import numpy as np

    from tarmac.llm.page_text import RUN, repeated_runs
    rng = random.Random(5)
    for letters, length in ((1, 12), (2, 40), (2, 3), (30, 60)):
        shared = rng.choices(range(letters), k=12)
        pages = [rng.choices(range(letters), k=rng.randint(0, length)) + shared * rng.randint(0, 2) for _ in range(12)]
        seen = defaultdict(set)
        for i, page in enumerate(pages):
            for at in range(len(page) - RUN + 1):
                seen[tuple(page[at:at + RUN])].add(i)
        tokens = np.array(sum(pages, []), dtype=np.uint64)
        for least in (1, 2, 4):
            starts = repeated_runs(tokens, np.repeat(np.arange(12), [len(page) for page in pages]), least)
            found = [tuple(tokens[at:at + RUN].tolist()) for at in starts]
            assert sorted(found) == sorted(run for run, on in seen.items() if len(on) >= least)


def test_an_empty_table_of_pages(spark):
    assert texts_of(spark, []) == {}
