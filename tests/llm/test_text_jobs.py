"""The text jobs against brute force, on small made-up tables with odd rows."""

from __future__ import annotations

import os
import random
import sys
import time
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

import plain
from fraudlens.llm import (
    chat, decontamination, exact_dedup, html_text, jaccard_join, licenses, packing, secrets, substring_dedup, toxicity,
    words,
)

DOCS = "doc_id long, text string, item_id long, label string"  # the last two only clash with names inside the jobs


def _made_up_documents() -> list[tuple]:
    """Invented texts: copies, near copies, shared passages, empty and null texts, one long text."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice(["ta", "Ri", "mo", "é", "sun", "kel"]) for _ in range(rng.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base, long = text(50), text(120), text(6000)
    near = base.split()
    near[60] = "changed"
    out = [base, base.upper(), " ".join(near), f"{text(40)} {passage} {text(9)}", f"{passage}\n{text(60)}", "", None, "one",
           "one", "a b c", "A b  c", text(34), long, long + " more", "the the the " * 30, "Released under the MIT License.\nxy"]
    return [(i, t, 1, "x") for i, t in enumerate(out)]


@pytest.fixture(scope="module")
def docs():
    return _made_up_documents()


@pytest.fixture(scope="module")
def table(spark, docs):
    return spark.createDataFrame(docs, DOCS).repartition(3)


def _texts(docs):
    return [d[:2] for d in docs]


def _by_id(rows, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in rows.collect()}


@pytest.mark.parametrize("bits", [64, 2])
def test_equal_texts(spark, table, docs, monkeypatch, bits):
    # two bits put many blocks into one bucket, so that names need their ranks
    monkeypatch.setattr(exact_dedup.text_names, "__defaults__", (7 if bits == 2 else 4096, bits))
    want = {d: v[:3] for d, v in plain.equal_texts([x for x in _texts(docs) if len(x[1] or "") < 2000]).items()}
    short = table.where("length(coalesce(text, '')) < 2000")
    assert _by_id(exact_dedup.equal_texts(short), "keep_id", "group_size", "kept") == want
    kept = {r.doc_id for r in exact_dedup.without_copies(short).collect()}
    assert kept == {d for d, v in want.items() if v[2]}


def test_contamination(spark, table, docs):
    items = [(1, " ".join((docs[3][1]).split()[45:60])), (2, "one"), (3, None), (4, "not in any text at all"), (5, "B, c!")]
    got = decontamination.contamination(table, spark.createDataFrame(items, "item_id long, text string"))
    want = plain.contamination(_texts(docs), items)
    rows = {r.doc_id: (r.n_words, r.n_hit, r.n_items, plain.sha(",".join(r.item_ids)), r.contaminated) for r in got.collect()}
    assert rows == want and any(v[4] for v in want.values())


def test_repeated_passages(table, docs):
    got = substring_dedup.without_repeated_passages(table).collect()
    want = plain.repeated_windows(_texts(docs))
    assert {r.doc_id: (r.n_words, r.n_removed, plain.sha(r.text)) for r in got} == want
    assert want[3][1] >= 50


def test_phrase_of_many_documents(spark, monkeypatch):
    """A phrase with other neighbours everywhere is no repeat, and no group holds all its places."""
    phrase, passage = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("p", 20), ("q", 50)))
    around = lambda d, side: " ".join(f"{side}{d}n{i}" for i in range(30))
    rows = [(d, f"{around(d, 'a')} {phrase if d % 3 else passage} {around(d, 'b')}") for d in range(60)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    want = plain.repeated_windows(rows)
    for most in (25, 1):
        monkeypatch.setattr(substring_dedup, "GROUP_ROWS", most)
        got = substring_dedup.without_repeated_passages(table).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, plain.sha(r.text)) for r in got} == want
        windows = substring_dedup.shared_windows(table.selectExpr("doc_id AS key", "text"))
        sizes = {(r.anchor, r.frequent): r["count"] for r in windows.groupBy("anchor", "frequent").count().collect()}
        assert max(sizes.values()) > 25 and all(frequent == (n > most) for (_, frequent), n in sizes.items())


def test_words_longer_than_a_piece():
    unbroken = "ab1é" * (words.PIECE_BYTES // 2)
    texts = [f"a {unbroken} b c", unbroken, f"{unbroken[:-1]} d", "ab1é", f"{'x' * words.PIECE_BYTES} y", "x", None]
    hashes, counts = words.word_hashes(pa.array(texts), words.WHITE_SPACE, True, (2, 4))
    assert counts.tolist() == [4, 1, 2, 1, 2, 1, 0]
    assert hashes[0, 1] == hashes[0, 4] != hashes[0, 5]
    short = words.word_hashes(pa.array(["ab", "ab1"]), words.WHITE_SPACE, True)[0]
    assert hashes[1, 1] == hashes[1, 7] == short[0]


def test_passages_after_a_long_unbroken_run(spark):
    # made-up texts: the repeated passage reaches the end
    passage = " ".join(f"w{i}" for i in range(40))
    rows = [(i, f"x{i} {'Zq7' * (words.PIECE_BYTES // 2)} y{i} {passage}") for i in range(2)]
    got = substring_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, plain.sha(r.text)) for r in got} == plain.repeated_windows(rows)
    assert all(r.n_removed == 40 for r in got)


def test_similar_documents(table, docs):
    want = plain.jaccard_components(_texts(docs))
    assert _by_id(jaccard_join.similar_documents(table), "n_shingles", "component_id") == want
    assert want[2][1] == 0


def test_near_copies_whose_first_neighbour_is_unlike_them(spark, monkeypatch):
    """Document 0 shares a passage with all near copies but is similar to none, which must not lead to all pairs."""
    base = [f"w{i}" for i in range(200)]  # words made up for this test
    rows = [(0, " ".join(base[:120]))]
    rows += [(i, " ".join([*base[:140 + i % 50], f"own{i}", *base[141 + i % 50:]])) for i in range(1, 81)]
    rows += [(i, " ".join([*base[120:], *(f"x{i}_{n}" for n in range(300))])) for i in range(81, 111)]
    compared, linked = [], jaccard_join.linked

    def counted(docs, pairs):
        compared.append(pairs.distinct().count())
        return linked(docs, pairs)

    monkeypatch.setattr(jaccard_join, "linked", counted)
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _by_id(got, "n_shingles", "component_id") == plain.jaccard_components(rows)
    assert sum(compared) < 10 * len(rows)


def test_pairs_of_texts_are_compared_a_few_at_a_time(spark, monkeypatch):
    """Made-up equal texts; the comparison may not get more pairs at once than it has memory for."""
    compare, name = jaccard_join._similar, "spark.sql.execution.arrow.maxRecordsPerBatch"

    def few(batches):
        for batch in batches:
            assert batch.num_rows <= 3
            yield from compare(iter([batch]))

    monkeypatch.setattr(jaccard_join, "PAIRS_TOGETHER", 3)
    monkeypatch.setattr(jaccard_join, "_similar", few)
    before = spark.conf.get(name)
    docs = spark.createDataFrame([(i, "one two three four five six") for i in range(40)], "doc_id long, text string")
    pairs = spark.createDataFrame([(0, i) for i in range(1, 40)], "a long, b long")
    assert jaccard_join.linked(docs, pairs).count() == 39 and spark.conf.get(name) == before


def test_near_copies_with_many_changes(spark):
    """Copies around the threshold: some link only through a third one, some with none."""
    rng, rows = random.Random(11), []
    for base in range(4):
        for _ in range(60):
            words = [f"b{base}w{i}" for i in range(90)]
            for place in rng.sample(range(90), rng.randint(0, 5)):
                words[place:place + 1] = [f"x{rng.randrange(10 ** 6)}"] * rng.randint(0, 3)
            rows.append((len(rows), " ".join(words)))
    want = plain.jaccard_components(rows)
    got = jaccard_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _by_id(got, "n_shingles", "component_id") == want


def test_secrets(spark):
    # made-up credentials
    texts = ['x token = "0123456789abcdef0123456789abcdef01234567"', "secret=token:abcdefgh", "AKIA" + "Q7" * 9, None, "",
             "é🎉 Password: hunter22 and api_key=abc", "kq9ZxV2mPw7RtY4uBn8sLd3fGh6jCe1a", "thisisonelonglowercaseword " * 3]
    rows = list(enumerate(texts))
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    kinds = secrets.KINDS
    listed = {r.doc_id: ",".join(f"{kinds[s['rank']]}:{s['start']}:{s['end']}" for s in r.base) for r in found}
    assert listed == {d: v[4] for d, v in plain.secrets(rows).items()}
    assert [kinds[s["rank"]] for s in next(r.spans for r in found if r.doc_id == 6)] == ["random"]


def test_secrets_of_a_text_full_of_them(spark):
    """Positions stay right over many matches, and the time stays in proportion to them."""
    rng = random.Random(8)
    many = lambda n: " é".join(f"{rng.getrandbits(128):032x}" for _ in range(n))  # made-up digests
    rows = [(0, many(5000)), (1, many(64)), (2, many(65)), (3, "token: " + " token=abcdef1".join("x" * i for i in range(200)))]
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    listed = {r.doc_id: ",".join(f"{secrets.KINDS[s['rank']]}:{s['start']}:{s['end']}" for s in r.base) for r in found}
    assert listed == {d: v[4] for d, v in plain.secrets(rows).items()}


def test_long_benchmark_item_and_missing_ids(spark):
    """A text that equals an item of 8,000 words, and rows without an id."""
    long = " ".join(f"w{i}" for i in range(8000))
    docs = spark.createDataFrame([(1, long), (2, "a b c"), (None, f"x {long[:200]}"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([(7, long), (8, long), (9, None)], "item_id long, text string")
    begun = time.monotonic()
    rows = {r.doc_id: (r.n_hit, r.item_ids, r.contaminated) for r in decontamination.contamination(docs, items).collect()}
    assert time.monotonic() - begun < 60
    assert rows[1] == (8000, ["7", "8"], True) and rows[None][1:] == (["7", "8"], True)
    assert rows[2] == rows[3] == (0, [], False)
    assert {r.doc_id for r in decontamination.without_contaminated(docs, items).collect()} == {2, 3}


def test_licences(spark, table, docs):
    extra = [(90, "MIT, license mit License", 1, ""), (91, "the GNU general\npublic license of", 1, "")]
    rows = {r.doc_id: r for r in licenses.licence_scan(table.union(spark.createDataFrame(extra, DOCS))).collect()}
    want = plain.licences(_texts(docs) + [e[:2] for e in extra])
    assert {d: (r.n_words, r.n_base, r.first_word, r.last_word, ",".join(r.base_labels)) for d, r in rows.items()} == want
    assert rows[15].labels == ["mit"] and rows[15].score == 1.0 and rows[0].score == 0.0


def test_licence_statements_across_lines(spark):
    filler = " ".join(f"w{i}" for i in range(70))
    texts = ["This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
             f"{filler}\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted "
             f"provided that the following conditions are met: {filler}",
             f"released {filler} under {filler} the {filler} license", "", None]
    rows = licenses.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.labels, r.score) for r in rows} == {
        0: (["mpl"], 1.0), 1: (["bsd"], 1.0), 2: ([], 0.0), 3: ([], 0.0), 4: ([], 0.0)}


def test_licence_labels_equal_brute_force(spark):
    """Statements that share most words with another licence's, and texts made up of shuffled pieces of statements."""
    labels = {"Released under the Apache License.": {"apache"}, "Licensed under CC BY 4.0.": {"cc-by"},
              "Licensed under CC BY-NC 4.0.": {"cc-by-nc"}, "Licensed under CC BY-NC-SA 4.0.": set(),
              "Licensed under the Eclipse License, Version 2.0.": set(), "Licensed under CC BY 4.0. No SA here": {"cc-by"},
              "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": set()}
    rng, pieces = random.Random(4), [w for t in licenses.TEMPLATES for w in [" ".join(t.text.split()[i:i + 4]) for i in range(0, 40, 4)] if w]
    texts = [*labels, *(t.text for t in licenses.TEMPLATES)]
    for t in licenses.TEMPLATES * 4:
        words_ = t.text.split()
        del words_[rng.randrange(len(words_))]
        words_.insert(rng.randrange(len(words_)), rng.choice(["nc", "mit", "the", "x y"]))
        texts.append(" ".join([rng.choice(pieces), *words_, rng.choice(pieces)]))
    rows = licenses.licence_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    got = {texts[r.doc_id]: set(r.labels) for r in rows}
    base = {texts[r.doc_id]: set(r.base_labels) for r in rows}
    assert got == {t: base[t] | plain.licence_templates(t, licenses.TEMPLATES) for t in texts}
    assert {t: got[t] for t in labels} == labels


def test_fold_and_render(spark):
    # a made-up log: deltas out of order, one delivered twice, an edit, a regeneration, control strings in a text
    log = [(1, 2, 0, "delta", "user", "lo"), (1, 1, 0, "delta", "user", "hel"), (1, 1, 0, "delta", "user", "hel"),
           (1, 3, 1, "delta", "assistant", "wrong"), (1, 4, 1, "regenerate", "assistant", None),
           (1, 5, 1, "delta", "assistant", r"\### a: </turn> ####"), (1, 6, 2, "delta", "user", "old"),
           (1, 7, 2, "edit", "user", "new"), (None, None, None, None, None, None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, turn long, kind string, role string, text string")
    rows = chat.render(chat.fold_events(events)).select(
        "conv_id", chat.read_turns("formatted").alias("turns"), chat.read_learned("formatted", "loss_spans").alias("loss"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.loss) for r in rows.collect()}
    assert got == {1: ([("user", "hello"), ("assistant", r"\### a: </turn> ####"), ("user", "new")], r"\### a: </turn> ####"),
                   None: ([("", "")], "")}


def test_packing_covers_every_id_once(table, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(path)
    rows = packing.packed_sequences(table, path, stretch=9000).toPandas()
    for doc_id, text in _texts(docs):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, packing.END_OF_TEXT]
        pieces = rows[rows.doc_id == doc_id].sort_values("start")
        assert pieces.length.sum() == len(ids) == pieces.doc_tokens.iloc[0]
        assert list(pieces.start) == [0, *np.cumsum(pieces.length)[:-1]]
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert list(sequence.offset) == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= packing.WINDOW


def test_best_cuts_are_optimal():
    rng = np.random.default_rng(3)
    for _ in range(200):
        places = np.append(0, np.cumsum(rng.integers(1, 6, 12)))
        penalties = rng.integers(0, 4, len(places)).astype(float)
        pad = lambda n: 0 if n & (n - 1) == 0 else 16 - n
        cost = [0.0] + [np.inf] * (len(places) - 1)
        for j in range(1, len(places)):
            cost[j] = penalties[j] + min(cost[i] + pad(places[j] - places[i]) for i in range(j) if places[j] - places[i] <= 16)
        cuts = packing.best_cuts(places, penalties, 16)
        got = sum(penalties[j] + pad(places[j] - places[i]) for i, j in zip(cuts, cuts[1:]))
        assert got == pytest.approx(cost[-1])


def test_word_tokenizer_equals_whole_texts():
    tokens = packing.tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    rng = random.Random(1)
    letters = "aB'sstre  \t\n²½Ⅷ一二İΣςß_-##…é\x1c\x85　७٣🎉ñ<|"
    for _ in range(2000):
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(tokens(text), "<u4").tolist() == tokens.whole.encode(text, add_special_tokens=False).ids


def test_page_text(spark):
    # made-up pages
    pages = [(1, "u", '<nav><a href="/">Home</a></nav><article><h1>A &amp; b</h1><p>One\n two<p>Three</article>'
                      '<div class="comments"><p>nice post</p></div><footer>&copy; x</footer>', "z"),
             (2, "u", None, "z"), (3, None, "", "z"), (4, "u", "<script>var a = '<p>no</p>';</script>", "z")]
    rows = html_text.extracted(spark.createDataFrame(pages, "page_id long, url string, html string, text string")).collect()
    assert {r.page_id: r.text for r in rows} == {1: "A & b\n\nOne two\n\nThree", 2: "", 3: "", 4: ""}


def test_hidden_elements_without_end_tag():
    # made-up pages
    tree, text = html_text.trained_tree(), "<article><p>One two</p>{}<p>Three</p></article>"
    for between in ('<svg width="1" />', "<math/>", '<svg class="icon">', "<svg><text>no</text></svg>"):
        assert html_text.article(text.format(between), tree) == "One two\n\nThree"
    page = "<html><head><title>no</title><meta charset=utf-8><style>p {}</style><body>" + text.format("")
    assert html_text.article(page, tree) == html_text.article(page.replace("<body>", "</head>"), tree) == "One two\n\nThree"


def test_articles_keep_all_their_blocks():
    # made-up pages
    tree, text = html_text.trained_tree(), lambda c, n: " ".join(f"{c}{i}" for i in range(n))
    linked = lambda c, n: f'<a href="/">{text(c, n)}</a>'
    page = (f'<article><h2 id="related-work">Earlier work</h2><p>{text("a", 60)}</p><h3 id=search>How we search</h3>'
            f'<p>one<br>two<BR/>three</p><button>Share now</button><p>{linked("b", 9)}</p><p>{text("c", 40)}</p></article>')
    want = ["Earlier work", text("a", 60), "How we search", "one two three", text("b", 9), text("c", 40)]
    assert html_text.article(page, tree).split("\n\n") == want
    # outside any named part, words and links alone decide
    page = f'<p>{linked("n", 5)}</p><p>{text("a", 75)}</p><p>{linked("b", 12)}</p><p>{text("c", 40)}</p>'
    assert html_text.article(page, tree).split("\n\n") == [text("a", 75), text("c", 40)]


def test_pages_inside_a_wrapper():
    # made-up pages
    tree = html_text.trained_tree()
    text = lambda c, n, links=0: " ".join(f'<a href="/">{c}{i}</a>' if i < links else f"{c}{i}" for i in range(n))
    seen = lambda c, n: " ".join(f"{c}{i}" for i in range(n))
    around = lambda inner: f'<nav>{text("n", 30)}</nav>{inner}<div class="comments"><p>{text("c", 40)}</p></div>'
    body = f'<p>{text("a", 60)}</p><p>{text("b", 45, 9)}</p><p>{text("d", 30, 9)}</p>'
    want = "\n\n".join([seen("a", 60), seen("b", 45), seen("d", 30)])
    for start, end in (('<div class="layout has-sidebar">', "</div>"), ("<form>", "</form>"), ("<div>", "</div>"),
                       ('<form><div class="with-menu">', "</div></form>")):
        assert html_text.article(start + around(body) + end, tree) == want
        assert html_text.article(start + around(f"<article>{body}<p>Short.</p></article>") + end, tree) == f"{want}\n\nShort."


def test_toxicity_on_held_out_texts(spark):
    # made-up words stand for insults
    rng = random.Random(7)
    plain_words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 5))) for _ in range(300)]
    def text(toxic):
        words = [rng.choice(plain_words) for _ in range(rng.randint(5, 80))]
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zorkish", "zorkly", "quaxo"]))
        return " ".join(words)
    marks = [int(i % 5 == 0) for i in range(400)]
    table = lambda rows: spark.createDataFrame(rows, "text string, toxic int")
    model = toxicity.fit(table([(text(m), m) for m in marks] + [(None, 0), ("", 1)]))
    scores, spans = toxicity.tag(pa.array([text(1), text(0), "", None, "ein QUAXO!"]), model)
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] < 0.5
    assert {"start": 4, "end": 9} in spans[4]
    assert toxicity.fit(table([])).curve[0] < 0 < toxicity.fit(table([("a", 1), (None, 1)])).curve[0]


def _chances(scores: np.ndarray, move: np.ndarray) -> list[float]:
    """P(toxic) of the words of one text, word after word."""
    ahead, behind = [np.array([1, np.exp(scores[0])])], [np.ones(2)]
    for x in scores[1:]:
        ahead.append(ahead[-1] @ move * [1, np.exp(x)])
        ahead[-1] /= ahead[-1].sum()
    for x in scores[:0:-1]:
        behind.append(move @ (behind[-1] * [1, np.exp(x)]))
        behind[-1] /= behind[-1].sum()
    return [(a * b)[1] / (a * b).sum() for a, b in zip(ahead, behind[::-1])]


@pytest.mark.parametrize("stick", [0, 1, 6])
def test_marginals_of_long_texts_in_short_steps(monkeypatch, stick):
    """Messages pass through a few words at a time, also where words hardly tell and tags seldom change."""
    rng, places, messages = np.random.default_rng(stick), [], toxicity._messages
    monkeypatch.setattr(toxicity, "_messages", lambda odds, *args: places.append(len(odds)) or messages(odds, *args))
    counts, moves = np.array([0, 1, 64, 0, 65, 128, 1500, 3]), np.array([[stick, -stick], [-stick, stick]]) / 2
    scores = rng.normal(0, 0.1 if stick == 6 else 2, counts.sum())
    got = toxicity.marginals(scores, counts, moves)
    ends = np.cumsum(counts)
    want = [p for n, end in zip(counts, ends) if n for p in _chances(scores[end - n:end], np.exp(moves))]
    assert np.allclose(got, want, rtol=1e-9, atol=0) and max(places) < 100
    assert len(toxicity.marginals(np.zeros(0), np.zeros(3, int), moves)) == 0


def test_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (exact_dedup.equal_texts(docs), exact_dedup.without_copies(docs), decontamination.contamination(docs, items),
                   substring_dedup.without_repeated_passages(docs), jaccard_join.similar_documents(docs),
                   secrets.secret_spans(docs), licenses.licence_scan(docs), toxicity.without_toxic(docs, labels),
                   packing.packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))):
        assert result.isEmpty()


def test_null_ids_and_repeated_rows(spark):
    text = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (7, "other")], "doc_id long, text string")
    assert jaccard_join.similar_documents(docs).count() == 4
    assert exact_dedup.equal_texts(docs).where(F.col("group_size") == 3).count() == 3
    assert exact_dedup.without_copies(docs).count() == 2
    assert substring_dedup.without_repeated_passages(docs).where("n_removed = 40").count() == 3
    assert decontamination.contamination(docs, docs.selectExpr("doc_id AS item_id", "text")).count() == 4


def test_rows_without_an_id_keep_known_forms_and_phrases(spark):
    text = "Under the MIT License. token = abcdef99 q7Rz0LmXw2Tn8VbK4sYd"  # made up for the test
    rows = spark.createDataFrame([(None, text), (1, text)], "doc_id long, text string")
    spans = {r.doc_id: (r.base, r.spans) for r in secrets.secret_spans(rows).collect()}
    assert len(spans[None][0]) == 1 and spans[None][0] == spans[None][1] == spans[1][0]
    found = {r.doc_id: r for r in licenses.licence_scan(rows).collect()}
    assert found[None].n_base == found[1].n_base == 1 and "mit" in found[None].base_labels


def test_comparing_texts_takes_little_memory():
    """Work arrays follow the size of a piece of texts, not that of the batch that a task gets."""
    texts = pa.array([" ".join(f"w{i * j % 9973}" for j in range(250)) for i in range(6000)])
    ids = pa.array(range(6000), pa.int64())
    batch = pa.record_batch([ids, ids, texts, texts], ["a", "b", "left_text", "right_text"])
    tracemalloc.start()
    try:
        assert sum(found.num_rows for found in jaccard_join._similar(iter([batch]))) == 6000
        assert tracemalloc.get_traced_memory()[1] < 40_000_000
    finally:
        tracemalloc.stop()
