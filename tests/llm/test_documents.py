"""Operators that judge documents, against brute force or known answers."""
import random
import re
import textwrap
from collections import Counter, defaultdict

from tardy.llm.contamination import benchmark_hits, contamination_report, drop_contaminated
from tardy.llm.licenses import find_licenses
from tardy.llm.line_rules import clean_lines
from tardy.llm.mixing import mix_sources
from tardy.llm.page_text import extract_main_text, main_text
from tardy.llm.quality import score_quality
from tardy.llm.secrets import find_secrets, redact_secrets
from tardy.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_near_duplicates_match_brute_force(corpus):
    rows = [(r.doc_id, r.text) for r in corpus.collect()]
    prints = [fingerprint(text, 4) for _, text in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for (doc, _), g in zip(rows, group):
        least[g] += [doc] if doc is not None else []
    expected = Counter((doc, min(least[g])) for (doc, _), g in zip(rows, group))
    assert Counter((r.doc_id, r.component_id) for r in near_duplicates(corpus).collect()) == expected
    assert drop_near_duplicates(corpus).count() == len(set(group))


def test_contamination_matches_brute_force(spark, corpus):
    texts = [r.text for r in corpus.where("length(text) > 300").orderBy("doc_id").collect()]
    items = [(1, " ".join(texts[0].split()[5:25])), (2, "One, TWO"), (3, ""), (4, None), (None, "ab"),
             (5, " ".join(texts[1].split()[:13]) + " other words"), (6, " ".join(texts[0].split()[7:21])),
             (7, " ".join(texts[0].split()[9:12])), (None, " ".join(texts[2].split()[:20]))]
    table = spark.createDataFrame(items, "item_id bigint, text string")
    windows = defaultdict(set)
    for item, text in items:
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
        for i in range(max(len(words) - 12, 1) if words else 0):
            windows[tuple(words[i:i + 13])] |= {str(item)} if item else set()
    expected = Counter()
    for row in corpus.collect():
        words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", (row.text or "").lower())
        hit, found = set(), set()
        for w, ids in windows.items():
            for i in range(len(words) - len(w) + 1):
                if tuple(words[i:i + len(w)]) == w:
                    hit.update(range(i, i + len(w)))
                    found |= ids
        expected[row.doc_id, len(words), len(hit), ",".join(sorted(found))] += 1
    for block in (200_000, 20):  # one automaton, then several
        report = contamination_report(benchmark_hits(corpus, table, block_words=block))
        assert Counter((r.doc_id, r.n_words, r.n_hit, ",".join(r["items"])) for r in report.collect()) == expected
    clean = drop_contaminated(corpus, table)
    assert clean.columns == corpus.columns
    assert clean.count() == report.where("NOT contaminated").count()


def test_benchmark_passages_are_cut_from_long_documents(spark):
    item = " ".join(f"item{i}" for i in range(37))
    before, after = (" ".join(f"{name}{i}" for i in range(500)) for name in ("é", "after"))
    docs = spark.createDataFrame([(1, f"{before}. {item.title()}! {after}", 7), (2, item, 7), (3, before, 7), (4, None, 7)],
                                 "doc_id long, text string, hit_spans int")
    items = spark.createDataFrame([(1, item), (2, "after1 after2")], "item_id long, text string")
    rows = {r.doc_id: (r.text, r.hit_spans) for r in drop_contaminated(docs, items).collect()}
    assert rows == {1: (f"{before}. ! {after}", 7), 3: (before, 7), 4: (None, 7)}


def test_line_rules_match_brute_force(spark, corpus):
    # Lines made up for the test: repeated, with symbols, and of repeated words only.
    lines = ["a # line\n\nb\na # line\n \n b\nb\n<$%> |&*", "one two three four five six " * 3, "x " * 9, "x y " * 5]
    extra = [(1000 + i, text, "en", "s", None, None) for i, text in enumerate(lines)]
    docs = corpus.unionByName(spark.createDataFrame(extra, corpus.schema))
    expected = Counter()
    for row in docs.collect():
        text = row.text or ""
        words = WORD.findall(text)
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        counts, hit = Counter(grams), set()
        for i, gram in enumerate(grams):
            hit.update(range(i, i + 5) if counts[gram] > 1 else ())
        full = [line for line in text.split("\n") if WORD.search(line)]
        expected[row.doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                 len(full) - len(set(full)), len(hit), len(words) < 10 or 100 * len(hit) > 20 * len(words)] += 1
    got = clean_lines(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                   "base_failed").collect()
    assert Counter(map(tuple, got)) == expected


def test_boilerplate_phrases_may_stand_in_prose(spark):
    prose = ["Read more widely before you judge the poem, my old teacher used to say.",
             "She asked him to click here and there until the lamp came on."]
    notices = ["Read more", "Click here now", "Accept all cookies", "© 2020 Mill. All rights reserved."]
    docs = spark.createDataFrame([(1, "\n".join(prose + notices))], "doc_id long, text string")
    assert clean_lines(docs).first().clean_text == "\n".join(prose)


def test_line_rules_drop_lines_then_documents(spark):
    prose = ("The river runs past an old mill.\nNobody has lived there since the flood, they say.\n"
             "In spring, children climb over its wall to pick apples.")
    menu = "Home | News | Sport | Weather | Shop |"
    junk = "Buy### now!! more### things$$$\n" + menu + "\nAccept cookies to read on\nCheap%%% and*** good&&&"
    docs = spark.createDataFrame([(1, prose + "\n" + menu), (2, "A short start.\n" + junk)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r for r in clean_lines(docs).collect()}
    assert rows[1].clean_text == prose and rows[1].kept
    assert not rows[2].kept and not rows[2].base_failed


def test_licenses(spark):
    texts = ["Under the MIT license, under  the mit\nLicense.", "Apache License, Version 2.0", "nothing", None, "",
             "a line\nThis work is licensed under the GNU General Public License, version 3.\nmore",
             "licensed under general terms"]
    docs = spark.createDataFrame(list(enumerate(texts)) * 2, "doc_id long, text string")
    got = {(r.doc_id, r.n_words, tuple(p.word for p in r.places), ",".join(r.labels), r.score)
           for r in find_licenses(docs).collect()}
    assert got == {(0, 8, (0, 4), "mit", 1.0), (1, 5, (0,), "apache-2", 1.0), (2, 1, (), "", 0.0),
                   (3, 0, (), "", 0.0), (4, 0, (), "", 0.0), (5, 15, (), "gpl", 1.0), (6, 4, (), "", 0.0)}


def test_notices_across_line_ends(spark):
    notice = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
              "associated documentation files (the \"Software\"), to deal in the Software without restriction,")
    wrapped = textwrap.fill(notice, 72, initial_indent=" * ", subsequent_indent=" * ")
    filler = " ".join(f"word{i}" for i in range(40))
    scattered = f" {filler} ".join(notice.split())
    texts = [f"{' '.join(filler.split()[:n])}\n{wrapped}\n{filler}" for n in range(40)] + [wrapped, scattered]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.labels, r.score) for r in find_licenses(docs).collect()}
    assert got == {n: (["mit"], 1.0) for n in range(41)} | {41: ([], 0.0)}


def test_secrets_are_found_and_masked(spark):
    # All credentials here are made up for the test.
    rng = random.Random(1)
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    texts = [f"some text with token = \"{key(40)}\" in it" for _ in range(60)]
    texts += [f"mail user.{i}@mail.example.com about order 2024-01-{i}" for i in range(60)]
    texts += ["password: abc", "AKIA" + "Q7" * 8, None, "", f"é {key(30)}"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    found = {r.doc_id: [(f.kind, f.start, f.stop) for f in r.found] for r in find_secrets(docs).collect()}
    assert all({k for k, *_ in found[i]} == {0, 2} for i in range(60))
    assert sum(map(len, (found[i] for i in range(60, 120)))) <= 2
    assert found[120] == found[122] == found[123] == []
    assert found[121] == [(1, 0, 20)] and found[124] == [(2, 2, 32)]
    masked = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert masked[0] == "some text with [secret]\" in it" and masked[124] == "é [secret]" and masked[122] is None


def test_keys_beyond_the_rules_are_found_anywhere_in_a_candidate(spark):
    # All credentials and addresses here are made up for the test.
    rng = random.Random(8)
    key = lambda n, chars="0123456789abcdef": "".join(rng.choices(chars, k=n))
    texts = [f"some text with token = \"{key(40)}\" in it" for _ in range(150)]
    texts += [f"mail user.{i}@mail.example.com or see 10.0.{i}.17 at 2024-01-02T10:{i % 60:02}:00" for i in range(150)]
    mixed = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    texts += [f"the value {key(36, mixed)} is in use" for _ in range(40)]
    texts += [f"from store://files.example.com/reports/of/all/the/years/and/months/{key(36, mixed)} today" for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: len(r.found) for r in find_secrets(docs).collect()}
    assert sum(found[i] > 0 for i in range(300, 340)) >= 36
    assert sum(found[i] > 0 for i in range(340, 380)) >= 36
    assert sum(found[i] for i in range(150, 300)) <= 15


def test_quality_on_held_out_documents(spark):
    rng = random.Random(2)
    words = ["alpha", "beta", "gamma", "delta", "water", "house", "river", "light"]
    rows = []
    for i in range(400):
        text = " ".join(rng.choices(words, k=60))
        rows.append((i, text.capitalize() + "." if i % 3 else text.replace(" ", "### "), "en", f"s{i % 5}", i))
    rows += [(1000, None, None, None, None), (1001, "", "en", "s1", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, good long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.good for r in score_quality(docs, labels).collect()}
    assert sum(got[i] == (i % 3 > 0) for i in range(200, 400)) >= 195
    assert not got[1000] and not got[1001]
    assert score_quality(docs, labels.where("quality = 1")).where("good").count() == 400


def test_toxic_documents_are_bad_whatever_their_quality(spark):
    # The texts and the insult are made up for the test.
    rng = random.Random(6)
    words = ["alpha", "beta", "gamma", "delta", "water", "house", "river", "light"]
    texts = [" ".join(rng.choices(words + ["blockhead"] * (i % 4 == 0), k=60)) for i in range(400)]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, 1 if i % 4 == 0 else rng.choice([0, None])) for i in range(200)],
                                   "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.good for r in score_quality(docs, labels).collect()}
    assert sum(good[i] == (i % 4 > 0) for i in range(200, 400)) >= 190


def test_few_insults_decide_among_many_words(spark):
    # The texts and their insults are made up for the test.
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randint(3, 8))) for _ in range(4000)]
    insults = ["blockhead", "nitwit", "dimwit", "numpty"]
    rows, labels = [], []
    for i in range(1200):
        text = rng.choices(words, k=150)
        for at in rng.sample(range(150), 3 if i % 5 == 0 else 0):
            text[at] = rng.choice(insults) + rng.choice(["", ",", "."])
        rows.append((i, " ".join(text), "en", f"s{i % 7}"))
        labels.append((i, 1, 1 if i % 5 == 0 else rng.choice([0, None])))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame(labels[:800], "doc_id long, quality int, toxic int")
    good = {r.doc_id: r.good for r in score_quality(docs, known).collect()}
    assert sum(good[i] for i in range(800, 1200, 5)) <= 4
    assert sum(good[i] for i in range(800, 1200) if i % 5) >= 310


def test_mix_follows_targets(corpus):
    rows = mix_sources(corpus).collect()
    assert Counter((r.doc_id, r["size"]) for r in rows) == Counter(
        (r.doc_id, len(WORD.findall(r.text or ""))) for r in corpus.collect())
    total = sum(r["size"] for r in rows)
    targets = {r.source: r.target for r in rows}
    largest = max(r["size"] for r in rows)
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for source, target in targets.items():
        own = [r for r in rows if r.source == source]
        assert target <= 3 * own[0].source_size + 1e-6
        assert abs(sum(r.taken for r in own) - target) <= 2 * largest
    assert all(r.taken <= 3 * r["size"] for r in rows)
    assert Counter(rows) == Counter(mix_sources(corpus.repartition(5)).collect())


def test_main_text(spark):
    page = ("<html><head><title>t</title></head><body class='has-sidebar'><nav><a href='/'>Home</a></nav>"
            "<div class='cookie-notice'>We use cookies</div><div><h1>A <b>ti</b>tle</h1><div class='content'>"
            "<p>First  paragraph &amp; more words to read here.<p>Second one<br>with a break &lt;3."
            "<form>Your mail <input></form><script>var a = '<p>no</p>';</script></div></div>"
            "<div id=comments><p>Great post, thanks a lot for all of this text!</p></div><footer>c</footer></body>")
    assert main_text(page) == "A title First paragraph & more words to read here. Second one with a break <3."
    pages = spark.createDataFrame([(1, "u", page, 1), (1, "u", page, 1), (2, None, None, 2), (3, "v", "", 3),
                                   (4, "w", "<a href='x", 4)], "page_id long, url string, html string, text long")
    rows = extract_main_text(pages).collect()
    assert [r.n_chars for r in rows] == [len(r.text) for r in rows] and len(rows) == 5
    assert [r.text for r in rows[2:]] == ["", "", ""]


def test_labels_of_wrappers_do_not_hide_the_article():
    story = "<h1>A title</h1><p>The first paragraph has a good many words to read.</p><p>The second has some more of them.</p>"
    text = "A title The first paragraph has a good many words to read. The second has some more of them."
    around = "<div class='sidebar'><p>Other things</p></div>"
    for wrapper in ("div class='layout with-sidebar'", "article class='post no-comments'", "div class='header-layout'",
                    "div id=share", "section class='related comments'"):
        tag = wrapper.split()[0]
        assert main_text(f"<body>{around}<{wrapper}><div>{story}</div></{tag}></body>") == text, wrapper
    thread = "<p>I do not agree with any of this, and I will say so at length.</p>" * 20
    assert main_text(f"<body><div>{story}</div><div class='comments'>{thread}</div></body>") == text


def test_empty_tables(spark, no_documents):
    items = spark.createDataFrame([(1, "some item")], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (near_duplicates(no_documents), drop_near_duplicates(no_documents), clean_lines(no_documents),
                   benchmark_hits(no_documents, items), find_licenses(no_documents), find_secrets(no_documents),
                   mix_sources(no_documents), score_quality(no_documents, labels)):
        assert result.collect() == []
