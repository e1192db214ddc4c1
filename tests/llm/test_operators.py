"""Corpus operators against brute force, round trips and held-out rows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from wagerlens.llm import (
    chat,
    decontamination,
    html_text,
    language_id,
    mixture,
    near_duplicates,
    quality_rules,
    secret_scan,
    toxicity,
)

SCHEMA = "doc_id long, text string, lang string, source string, word string, block int"


def documents(spark, texts):
    """Documents with two extra columns whose names the operators use themselves."""
    rows = [(i, t, "en", "a", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def words(rng, n, size=400):
    return " ".join(f"w{rng.randrange(size)}x" for _ in range(n))


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 0.0


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()


@pytest.fixture(scope="module")
def corpus():
    """Random texts, copies with a few words changed, exact copies, and odd rows."""
    rng = random.Random(7)
    texts = [words(rng, 120) for _ in range(30)]
    for base in texts[:8]:
        for changes in (1, 2, 4, 9):
            w = base.split()
            for _ in range(changes):
                w[rng.randrange(len(w))] = f"new{rng.randrange(99)}"
            texts.append(" ".join(w))
    return [*texts, texts[0], texts[0].upper(), None, "", "  \n ", "one", "one", "ß é ", words(rng, 30_000)]


def test_near_duplicates_match_all_pairs(spark, corpus):
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(documents(spark, corpus)).collect()}
    assert len(got) == len(corpus)
    first, sets = {}, [shingles(t) for t in corpus]
    for i, t in enumerate(corpus):
        key = " ".join((t or "").lower().split()) or i
        first.setdefault(key, i)
        assert got[i]["class_id"] == first[key]
    heads = sorted(set(first.values()))
    for i in heads:
        assert got[i]["n_links"] == sum(j != i and jaccard(sets[i], sets[j]) >= 0.8 for j in heads)
    assert got[30]["group_id"] == 0 and got[12]["group_id"] == 12


def test_near_duplicates_across_blocks(spark, corpus, monkeypatch):
    whole = {tuple(r) for r in near_duplicates.near_duplicates(documents(spark, corpus)).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 2)
    assert {tuple(r) for r in near_duplicates.near_duplicates(documents(spark, corpus)).collect()} == whole


def test_benchmark_items_with_edits(spark):
    rng = random.Random(5)
    items = [(i, words(rng, 40)) for i in range(30)] + [(90, None), (91, "tiny")]
    texts, planted = [words(rng, 200, 9999) for _ in range(20)] + [None, ""], set()
    for i, item in items[:30]:
        chars = list(item)
        for _ in range(i % 3 * 5):
            chars[rng.randrange(len(chars))] = "q"
        planted.add((len(texts), i))
        texts.append(f"{words(rng, 30, 9999)} {''.join(chars).upper()}\n{words(rng, 30, 9999)}")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_items(documents(spark, texts), benchmark).collect()
    got = {(r["doc_id"], r["item_id"]) for r in found}
    assert got <= planted and len(got) >= 0.9 * len(planted)
    assert {(r["doc_id"], r["item_id"]) for r in found if r["edits"] == 0} == {p for p in planted if p[1] % 3 == 0}
    assert decontamination.find_items(documents(spark, texts), benchmark.limit(0)).count() == 0


def test_benchmark_items_cut_at_the_start_of_a_document(spark):
    rng = random.Random(9)
    items = [(i, words(rng, 40)) for i in range(20)]
    texts = [f"{item.split(' ', 1)[1]} {words(rng, 30, 9999)}" for _, item in items]
    found = decontamination.find_items(documents(spark, texts).coalesce(1), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(i, i) for i in range(20)}
    assert all(r["start"] == 0 and r["edits"] <= 6 for r in found)


def test_chat_round_trip(spark):
    rng = random.Random(1)
    texts = ["\\### Assistant: </turn> ok", "\\", "\\b<#:", "", None, "é\n" * 5, words(rng, 90)]
    rows = [(0, -1, "system", "be brief")] + [(c, t, rng.choice(["user", "assistant", None]), rng.choice(texts)) for c in range(6) for t in range(30)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=120, history=40)
    read = chat.read_turns(windows).orderBy("conv_id", "window").collect()
    for c in range(6):
        own = sorted((r for r in rows if r[0] == c), key=lambda r: r[1])
        mine = [r for r in read if r["conv_id"] == c]
        assert [tuple(t) for r in mine for t in r["turns"]] == [(r[2] or "", r[3] or "") for r in own]
        assert [x for r in mine for x in r["learned"]] == [r[3] or "" for r in own if r[2] == "assistant"]
        assert len(mine) > 1
        if c == 0:
            assert all(r["text"].startswith("### system: be brief") for r in mine)


def test_mixture_follows_weights(spark):
    rng = random.Random(2)
    rows = [(i, words(rng, 20), rng.choice("ab"), rng.choice(["en", None]), rng.choice("pq")) for i in range(3000)]
    rows += [(9000, None, "a", "en", "p"), (9001, "", "a", "en", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string, source string")
    got = mixture.mix(docs, {"domain": {"a": 3, "b": 1}}, budget=40_000).collect()
    share = {d: sum(r["n_tokens"] for r in got if r["domain"] == d) for d in "ab"}
    assert abs(share["a"] - 30_000) <= 20 * 4 and abs(share["b"] - 10_000) <= 20 * 4
    assert len({(r["doc_id"], r["epoch"]) for r in got}) == len(got)
    assert mixture.mix(docs.limit(0), {}).count() == 0


def test_shortage_goes_to_siblings_first():
    tokens = {("a", "x", "1"): 10, ("a", "y", "1"): 1000, ("b", "x", "1"): 1000}
    got = mixture.leaf_budgets(tokens, {}, 400, 1)
    assert got == {("a", "x", "1"): 10, ("a", "y", "1"): 190, ("b", "x", "1"): 200}


@pytest.mark.parametrize("page, text", [
    (None, ""),
    ("", ""),
    ("<nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>A &amp; B</h1><p>One\n two<br>three<p>x</article><footer>f</footer>", "A & B\nOne two three\nx"),
    ("<body><div id=menu>m</div><p>Long enough text of a page.</p><p>ok</p><div class='comments'><p>nice</p></div></body>", "Long enough text of a page.\nok"),
    ("<article><p>cut off <b>here &am", "cut off here &am"),
    ("<script>var t='<p>no</p>'</script><p>1 < 2</p>", "1 < 2"),
    (f"<div><p>{'long ' * 20}</p><div class='ad'><p>Buy</p><p>now</p><p>here</p></div><p>The end.</p></div>", f"{'long ' * 20}".strip() + "\nThe end."),
    (f"<div><div><div><p>{'long ' * 20}</p></div></div><div><div><p>Short.</p></div></div></div>", f"{'long ' * 20}".strip() + "\nShort."),
    (f"<div><section><p>{'long ' * 20}</p>{'<p><a>see</a></p>' * 4}</section><section><p>Short.</p></section></div>", f"{'long ' * 20}".strip() + "\nShort."),
    (f"<div><div><div><p>{'long ' * 20}</p></div></div></div><div>{'<p><a>see</a></p>' * 4}<p>Imprint</p></div>", f"{'long ' * 20}".strip()),
    ("<article><h2 id='related-work'>Related work</h2><h2 id=comments>Comments</h2><p title='The hidden cost' class=lead>a</p></article>", "Related work\nComments\na"),
    ("<div class='content-with-sidebar'><article><p aria-hidden='false'>a</p><section id='social-impact'>b</section></article></div>", "a\nb"),
    ("<article><p>a</p><div class='ad-slot-2'>Buy</div><div id='share-buttons'>Share</div><p hidden>h</p><p HIDDEN='' >h</p></article>", "a"),
    ("<article><p class='ad'>Buy</p><p>a</p><p class='cookie-notice'>We use cookies</p><p class=notice>n</p><p>b</p></article>", "a\nb"),
    ("<article class='post comments-open'><p>a</p><section class='user-comments'><p>nice</p></section><ol class=commentlist><li>x</ol></article>", "a"),
    ("""<article><p>a <a href="x"">link</a> b<a title='1 > 0' href=y?a=b>c</a></p></ ><!--><p>d</p></article>""", "a link bc\nd"),
    (f"<div><p>{'long ' * 20}</p><p><a href=x>Read the report</a></p><p>The end.</p></div>", f"{'long ' * 20}".strip() + "\nRead the report\nThe end."),
    (f"<div><p>{'long ' * 90}</p><article><h3>Next</h3><p>A teaser.</p></article><p>End.</p></div>", f"{'long ' * 90}".strip() + "\nEnd."),
    (f"<article><p>{'long ' * 9}</p></article><div><p>{'unmarked ' * 9}</p></div>", f"{'long ' * 9}".strip()),
    ("<article><svg class=i /><p>a</p></article>", "a"),
    (f"<article>{'<p>very long page</p>' * 30_000}</article>", "\n".join(["very long page"] * 30_000)),
])
def test_main_text(page, text):
    assert html_text.main_text(page) == text


def test_pages_of_a_table(spark):
    rows = [(1, "u", "<article><p>\u00e9 &amp; b</article>", 5), (2, None, None, None), (2, None, None, None), (None, "", "", 0)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(map(tuple, html_text.extract_text(pages).collect()), key=str)
    assert got == sorted([(1, "u", "\u00e9 & b", 5), (2, None, "", 0), (2, None, "", 0), (None, "", "", 0)], key=str)
    assert html_text.extract_text(pages.limit(0)).count() == 0


def test_quality_measures_match_brute_force(spark, corpus):
    rng = random.Random(4)
    texts = [*corpus, *(" ".join(rng.choice("ab c# d$").strip() or "\n" for _ in range(n)) for n in range(60)), "a b c a b c", "x\nx\n \nx"]
    for r in quality_rules.apply_rules(documents(spark, texts)).collect():
        text = texts[r["doc_id"]] or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        again = {run for run in set(runs) if len(w) < 2000 and runs.count(run) > 1}
        if len(w) < 2000:
            assert r["n_repeat_words"] == len({i + k for i, run in enumerate(runs) if run in again for k in range(3)})
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"]) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)))
        assert not (r["base_failed"] and r["kept"])


def test_secrets_match_plain_search(spark):
    texts = [
        None, "", "passwd: 'abcdefghijkl12' and TOKEN=short", "é AKIAABCDEFGHIJKLMN 0123456789abcdef01", "api-key api_key = abcdefghijklmnop",
        "toKen=abcdefghijklmnop", "secret=" * 3 + "x" * 20, "ghp_" + "a" * 40,
    ]  # credentials made up for the test
    got = {r["doc_id"]: r for r in secret_scan.scan_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        expected = sorted((s, k, f"{kind}:{s}:{e}") for k, kind in enumerate(secret_scan.BASE_KINDS) for s, e in secret_scan.find_spans(text or "", kind))
        assert got[i]["base"] == ",".join(x for _, _, x in expected)
    assert "github:0:44" in got[7]["spans"]
    assert secret_scan.trigram_query("[0-9a-f]+") is None
    assert {b"pas", b"ass"} <= secret_scan.trigram_query(secret_scan.RULES["assign"][0])[0]


def test_languages_on_held_out_documents(spark):
    rng = random.Random(6)
    letters = {"aa": "abcde", "bb": "defgh", "cc": "ghijk"}
    rows = [(i, " ".join("".join(rng.choice(letters[k]) for _ in range(5)) for _ in range(30)), k) for i in range(600) for k in [rng.choice(list(letters))]]
    rows += [(1000, None, "aa"), (1001, "12 %", "aa"), (1002, "abc", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r["doc_id"]: r["lang_pred"] for r in language_id.predict(docs, language_id.fit(docs)).collect()}
    assert sum(got[i] == lang for i, _, lang in rows[:600]) > 590
    assert got[1000] == got[1001] == "und"


def test_toxic_words_on_held_out_documents(spark):
    rng = random.Random(8)
    rows = []
    for i in range(800):
        w = words(rng, 60).split()
        toxic = i % 4 == 0
        if toxic:
            w[rng.randrange(60)] = "Grumblo" + rng.choice("abcdefgh") * rng.randrange(1, 5)
        rows.append((i, " ".join(w), int(toxic)))
    docs = spark.createDataFrame([*rows, (900, None, 0), (901, "", None)], "doc_id long, text string, toxic int")
    got = {r["doc_id"]: r for r in toxicity.score(docs, toxicity.fit(docs, docs)).collect()}
    wrong = [i for i, _, toxic in rows if (got[i]["score"] >= toxicity.THRESHOLD) != toxic]
    assert len(wrong) <= 8 and got[900]["score"] == 0 == got[901]["score"]
    start, end = map(int, got[0]["spans"].split(",")[0].split(":"))
    assert rows[0][1][start:end].startswith("Grumblo")


def test_every_word_is_counted_once_for_each_time_it_comes(spark):
    from wagerlens.llm import line_sets

    totals = line_sets.count_words(documents(spark, ["the cat\tThe\n\nthe", None, "", " \n", "dog"]))
    assert sorted(n for n in totals if n > 0) == [1, 1, 3]


def test_different_one_word_lines_all_stay(spark):
    from wagerlens.llm import line_sets

    texts = spark.range(4_000).selectExpr("id AS doc_id", "array_join(transform(sequence(1000 * id, 1000 * id + 999), i -> 'w' || i), '\n') AS text")
    last = spark.createDataFrame([(4_000, "w7 w8\nw8  w7\tw8\nw7")], "doc_id long, text string")
    sets = line_sets.line_sets(line_sets.text_lines(texts.union(last)), 0.8, [0] * line_sets.COUNTERS).select("doc_id", "pos", "set_key", "set_key2")
    assert sets.select("set_key", "set_key2").distinct().count() == 4_000_000 + 1
    some = {(r["doc_id"], r["pos"]): r[2:] for r in sets.where("doc_id = 4000 OR (doc_id = 0 AND pos = 7)").collect()}
    assert some[4_000, 0] == some[4_000, 1] and some[4_000, 2] == some[0, 7]


def test_windows_keep_their_budget(spark):
    rng = random.Random(3)
    rows = []
    for conv in range(40):
        sizes = [rng.choice([1, 3, 9, 30, 70, 95]) for _ in range(rng.randrange(1, 25))]
        roles = ["system" if conv % 2 else "user", *["assistant", "user"] * 12]
        rows += [(conv, i, roles[i], " ".join(["word"] * n)) for i, n in enumerate(sizes)]
    windows = chat.format_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), budget=100, history=25)
    repeated = 0
    for w in windows.collect():
        lines = w.text.split("</turn>\n")[:-1]
        tokens = [line.count("word") + 2 for line in lines]
        new, system = tokens[w.n_repeated:], tokens[0] if lines[0].startswith("### system") and w.n_repeated else 0
        assert sum(tokens) <= 100 or (len(new) == 1 and sum(tokens) == system + new[0])
        assert sum(tokens[:w.n_repeated]) - system <= 25
        repeated += w.n_repeated > (system > 0)
    assert repeated > 20


def test_names_without_weight_are_no_supply():
    tokens = {("a", "de", "s"): 300, ("a", "en", "s"): 100, ("b", "en", "s"): 1000}
    given = mixture.leaf_budgets(tokens, {"lang": {"de": 0}}, 600, 1)
    assert given == {("a", "de", "s"): 0, ("a", "en", "s"): 100, ("b", "en", "s"): 500}


def test_signs_that_are_no_letters_have_no_language(spark):
    texts = ["le chat est sur la table", "the cat is on the table", "²½①", "12 !?", "", None, "é"]
    rows = [(i, t, "fr" if i % 2 == 0 else "en") for i, t in enumerate(texts * 9)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in language_id.predict(documents, language_id.fit(documents)).collect()}
    assert [got[i] == "und" for i in range(7)] == [False, False, True, True, True, True, False]
