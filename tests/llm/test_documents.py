"""Quality model, page text, source mix, URL rules and chat format on small made-up rows."""

import itertools

from walletguard.llm import chat_format, mixing, quality, site_style, url_rules


def test_quality_on_held_out_documents(spark):
    # Made-up prose and shouting; labels follow the kind.
    good = [(i, f"The small house near river {i} was quiet, and nobody came by for days. It rained on most of them.") for i in range(120)]
    bad = [(200 + i, f"BUY!! NOW!! CHEAP!! {i}!! BUY!! NOW!! CHEAP!! WIN!!") for i in range(120)]
    docs = spark.createDataFrame([*good, *bad, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 200)) for i, _ in good + bad], "doc_id long, quality int")
    rows = {r.doc_id: r for r in quality.score_documents(docs, labels).collect()}
    held = [r for r in rows.values() if r.held_out and r.doc_id < 900]
    assert len(held) > 20 and all(r.predicted == (r.doc_id < 200) for r in held)
    assert rows[900].score == rows[901].score and 0 <= rows[900].score <= 1
    assert quality.score_documents(docs.limit(0), labels.limit(0)).count() == 0


def test_page_text(spark):
    page = """<html><body><header>Site</header><div id=menu>x</div><div class="content"><h2>T&eacute;st</h2><p>One <b>two</b><br>three</p>text
      <ul><li>a<li>b</ul><form>f<input></form><div class="user-comments"><p>nice</p></div></div><aside>s</aside><script>if(a<b){"</div>"}</script></body>"""
    pages = spark.createDataFrame([(1, "http://a.b/c", page), (2, None, None), (3, "x", "")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in site_style.extract_main_text(pages).collect()}
    assert got == {1: ("Tést\nOne two three\ntext\na\nb", 27), 2: ("", 0), 3: ("", 0)}


def test_branches_that_repeat_over_a_site_go(spark):
    rows = [(i, "http://a.b/c", f"<body><div class=x>Same words on every page</div><div class=y><p>Story {i} of {i * i} and what came after it</p></div>") for i in range(20)]
    got = site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert all(r.text == f"Story {r.page_id} of {r.page_id ** 2} and what came after it" for r in got)


def test_wrappers_named_after_side_matter_keep_the_article(spark):
    side = "<nav>Home</nav><div class=ad>Buy</div>"
    pages = [f'<body>{side}<div id="page" class="{c}"><article><p>The story</p></article></div></body>' for c in ("with-header", "header-wide", "content has-sidebar", "sidebar-left")]
    pages += [f"<body>{side}<form><p>The story of a page that is one form</p></form></body>"]
    rows = [(i, f"http://{i}.b/c", page) for i, page in enumerate(pages)]
    # Of equal class words, the texts that differ from page to page stay.
    rows += [(10 + i, "http://w.b/c", f"<body><div class='widget x'>Same words</div><div class='widget y'>Part {i}</div><div class='widget z'>And part {i * i}</div></body>") for i in range(20)]
    got = {r.page_id: r.text for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(5)] == ["The story"] * 4 + ["The story of a page that is one form"]
    assert all(got[10 + i] == f"Part {i}\nAnd part {i * i}" for i in range(20))


def test_long_side_matter_is_not_the_story(spark):
    # Made-up pages whose menus, footers and comments are longer than the story.
    long = "<p>" + "Great read, thanks a lot! " * 20 + "{}</p>"
    pages = {
        "<body><nav>" + "<a>Section</a> " * 50 + "</nav><p>The story</p></body>": "The story",
        "<body><p>The story</p><footer>" + "All rights reserved. " * 50 + "</footer></body>": "The story",
        "<body><div><p>The story</p></div><div class=comments><article>" + long + "</article></div></body>": "The story",
        "<body><main><p>The story</p><section id=replies><article>" + long + "</article></section></main></body>": "The story",
        "<body><article><p>The story</p></article><aside><article>" + long + "</article></aside></body>": "The story",
        "<body class='post comments-open'><div class='post comments-open'><article><p>The story</p></article></div></body>": "The story",
    }
    rows = [(i, f"http://{i}.b/c", page.format(i)) for i, page in enumerate(pages)]
    rows += [(100 + i, "http://w.b/c", f"<body><div><p>Story {i}</p></div><div class=comments>{long.format(i)}</div></body>") for i in range(30)]
    got = {r.page_id: r.text for r in site_style.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(len(pages))] == list(pages.values())
    assert all(got[100 + i] == f"Story {i}" for i in range(30))


def test_hidden_elements_without_end_tag_hide_no_article():
    # Made-up pages, some with markup left open on purpose.
    for page, text in {
        "<p>a<svg class='x'/>b<p>c": "ab\nc",
        "<div><button>Menu</div><p>a</p><button>More</button><p>b": "a\nb",
        "<body>x<button>Menu<article><p>a</p></article><button>More</button><p>b": "x\na\nb",
        "<select><option>1<option>2<p>a<p>b": "a\nb",
        "<object data=x><div>a</div>b": "a\nb",
        "a <button><div>x</div><p>y</p></button> b": "a b",
        "<p>a<svg><title>t</title><g><svg><text>u</text></svg></g>v</svg>b": "ab",
        "<noscript><div>x</noscript>a<script>if(a<b)'</p>'</script>b": "ab",
    }.items():
        assert site_style.Page(page).main_text(set()) == text, page


def test_entropy_counts_more_on_more_pages(spark):
    rows = [(f"{n}.b", f"<body><div class=x>Same words</div><div class=y>Story {i}</div></body>") for n in (1, 2, 5, 7, 8, 40) for i in range(n)]
    tree = site_style.branch_importance(spark.createDataFrame(rows, "host string, html string")).where("branch like '%.x'").collect()
    same = [r.importance for r in sorted(tree, key=lambda r: r.n_pages)]
    assert same == sorted(same, reverse=True) and len(set(same)) == 6 and same[1] >= 0.5 > same[2] and same[3] - same[4] < 0.05


def test_shares_stop_at_three_times_a_source():
    got = mixing.share_out({"a": 10, "b": 1000, "c": 1000}, {"a": 1.0, "b": 1.0, "c": 2.0})
    assert got["a"] == 30 and abs(got["c"] - 2 * got["b"]) < 1e-6 and abs(sum(got.values()) - 2010) < 1e-6


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, "w " * (i % 37), ["a", "b", "c", None][i % 4]) for i in range(1200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = {r.doc_id: r for r in mixing.mix_report(docs).collect()}
    assert all(report[i].size == i % 37 and report[i].taken % max(1, i % 37) == 0 and report[i].taken <= 3 * (i % 37) for i, _, _ in rows)
    for source in ("a", "b", "c", None):
        mine = [report[i] for i, _, s in rows if s == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.01 * mine[0].target
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == sum(r.taken for r in report.values())
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_one_very_long_document_leaves_no_gap_in_a_mix(spark):
    # Made-up sources: `a` gives two fifths of its words, `c` nearly all, which takes its long document, and `b` the others.
    rows = [(i, 50 + i * 37 % 850, "ab"[i % 2]) for i in range(4000)] + [(5000, 1_000_000, "a")]
    rows += [(10_000 + i, 50 + i * 37 % 850, "c") for i in range(250)] + [(15_000, 1_000_000, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, n int, source string").selectExpr("doc_id", "repeat('w ', n) as text", "source")
    size = {s: sum(n for _, n, x in rows if x == s) for s in "abc"}
    weights = {"a": 0.4 * size["a"], "c": 0.95 * size["c"]}
    weights["b"] = sum(size.values()) - sum(weights.values())
    for seed in range(3):
        _, plan = mixing.plan_mix(docs, lambda _: weights, seed)
        taken = mixing.copies(docs, plan, seed).selectExpr("source", "mix_target as target", "size(mix_shards) * regexp_count(text, 'w') as words")
        sums = taken.groupBy("source", "target").sum("words").collect()
        assert len(sums) == 3 and all(0 <= r.target - r["sum(words)"] <= 0.001 * r.target for r in sums), sums


def test_url_rules(spark):
    rules = spark.createDataFrame([("org", "/", "allow"), ("a.org", "/x", "block"), ("a.org", "/xy/", "allow"), (None, "/", "block")], "host string, path string, verdict string")
    urls = ["http://A.org/x?q", "http://b.a.org/xy/1", "http://ba.org/x", "http://a.org", "a.org/x", None, "http://net/", "http://b.a.org/x#/"]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert got == {0: ("a.org", "/x", "a.org/x", "block"), 1: ("b.a.org", "/xy/1", "a.org/xy/", "allow"), 2: ("ba.org", "/x", "org/", "allow"), 3: ("a.org", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("net", "/", None, "allow"), 7: ("b.a.org", "/x", "a.org/x", "block")}


def test_conversations_parse_back_whatever_they_hold(spark):
    # Made-up turns that spell the template's own marks.
    parts = ["<", "|", "\\", "<|im_start|>", "<|im_end|>", "\n", "a", "<|newline|>", "<\\|im_end|>"]
    turns = [(1, i, "".join(a), "".join(reversed(a))) for i, a in enumerate(itertools.product(parts, repeat=2))]
    turns += [(2, None, None, None), (2, 0, "assistant", "é<|im_end|>"), (2, 1, "assistant", "b")]
    told = chat_format.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    back = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in told.select("conv_id", chat_format.parse(told["formatted"]).alias("turns")).collect()}
    assert back == {1: [t[2:] for t in turns if t[0] == 1], 2: [("assistant", "é<|im_end|>"), ("assistant", "b"), ("", "")]}
    assert chat_format.read_back(told).where("conv_id = 2").first().loss_chars == len("é<|im_end|>b")
