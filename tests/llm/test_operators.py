"""Corpus operators against plain versions, on small texts made up for these tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from seatrace.llm import (hamming_search, html_text, jaccard_join, language_model, mixing, packing, quality, repeats,
                          textbytes, toxicity, url_trust)
from seatrace.llm.elias_fano import EliasFano

DOCS = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def rows():
    """Invented texts: near copies, a shared passage, repeats, nulls, blanks, one very long text."""
    pick = random.Random(7)
    word = lambda: "".join(pick.choice("abcdeé") for _ in range(pick.randrange(2, 8)))
    base = [word() for _ in range(120)]
    passage = " ".join(word() for _ in range(60))
    texts = [None, "", " \n\t ", "One two", "one TWO", "x " * 300, " ".join(word() for _ in range(20_000))]
    for k in range(12):
        copy = list(base)
        copy[k * 9] = word()
        texts.append(" ".join(copy))
    texts += [f"{word()} {passage} {word()}" for _ in range(4)] + [" ".join(base)] * 3
    return [(i, t, (None, "a", "b")[i % 3], "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_copies_equal_all_pairs(docs, empty, rows):
    sets = {i: shingles(t) for i, t, *_ in rows}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
                old, new = max(part[a], part[b]), min(part[a], part[b])
                part = {k: new if v == old else v for k, v in part.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.link_components(docs).collect()}
    assert found == {i: (len(s), part[i]) for i, s in sets.items()}
    assert jaccard_join.link_components(empty).count() == 0


@pytest.mark.parametrize("common", [5000, 2])
def test_repeats_equal_every_string(docs, empty, rows, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    raw = {i: (t or "").encode() for i, t, *_ in rows}
    starts = Counter(t[i:i + 200] for t in raw.values() for i in range(len(t) - 199))
    expected = {}
    for i, t in raw.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 199):
            if starts[t[k:k + 200]] > 1:
                gone[k:k + 200] = True
        kept = bytes(b for b, g in zip(t, gone) if not g)
        expected[i] = (len(t), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.repeat_report(docs).collect()}
    assert found == expected
    cut = repeats.cut_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(rows)
    assert repeats.repeat_report(empty).count() == 0


def test_packing_holds_every_token_once(docs, empty, rows):
    pieces = packing.pack_documents(docs, with_ids=True).collect()
    sizes = {p.doc_id: p.doc_tokens for p in pieces}
    assert set(sizes) == {r[0] for r in rows} and sizes[0] == 1
    assert all(sum(p.length for p in pieces if p.doc_id == i) == n for i, n in sizes.items())
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id] and len(p.ids) == p.length
        filled[p.sequence_id] += p.length
    assert max(filled.values()) <= 2048
    assert packing.pack_documents(empty).count() == 0


def test_language_model_prefers_seen_text(docs, empty, rows):
    trie, counts = language_model.train_model(docs)
    found = {r.doc_id: r for r in language_model.score_texts(docs, trie, counts).collect()}
    words = {i: [*"".join(c.lower() if c < "a" else c for c in t or "").split(), None] for i, t, *_ in rows}
    seen = Counter(w for t in words.values() for w in t)
    total = sum(seen.values())
    for i, t in words.items():
        base = sum(np.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t)
        assert (found[i].n_tokens, found[i].n_known) == (len(t), len(t))
        assert found[i].base_score == pytest.approx(base)
    assert found[7].score > found[7].base_score
    nothing, none = language_model.train_model(empty)
    assert all(r.score == 0 for r in language_model.score_texts(docs, nothing, none).collect())


def test_language_model_keeps_what_occurs_twice(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 1000)
    pick = random.Random(5)
    texts = [" ".join(f"w{int(pick.paretovariate(0.7)) % 300}" for _ in range(60)) for _ in range(200)] + ["rare pair here"] * 2
    docs = spark.createDataFrame(list(enumerate([*texts, "w1 unseen rare pair w2"])), "doc_id long, text string").repartition(3)
    # With this share no word of the pair is frequent; it counts all the same.
    trie, counts = language_model.train_model(docs.filter(f"doc_id < {len(texts)}"), share=0.01)
    found = {r.doc_id: r.score for r in language_model.score_texts(docs, trie, counts).collect()}

    one, two, three = Counter(), Counter(), Counter()
    for text in texts:
        t = ["", *text.split(), ""]
        one.update(t[1:])
        two.update(zip(t, t[1:]))
        three.update(zip(t, t[1:], t[2:]))
    two, three = ({k: n for k, n in c.items() if n >= 2} for c in (two, three))
    after = {}
    for gram in [*two, *three]:
        after.setdefault(gram[:-1], []).append(gram[-1])

    def chance(word, context):
        if not context:
            return (one[word] + 1) / (sum(one.values()) + len(one) + 1)
        counted, whole = (two, one[context[0]]) if len(context) == 1 else (three, two.get(context))
        if (*context, word) in counted:
            return (counted[*context, word] - 0.5) / whole
        kept = after.get(context, [])
        rest = 1 - sum((counted[*context, w] - 0.5) / whole for w in kept)
        return rest / (1 - sum(chance(w, context[1:]) for w in kept)) * chance(word, context[1:])

    for i in (0, 7, len(texts) - 1, len(texts)):
        t = ["", *([*texts, "w1 unseen rare pair w2"][i]).split(), ""]
        expected = sum(np.log10(chance(t[k], tuple(t[max(k - 2, 0):k]))) for k in range(1, len(t)))
        assert found[i] == pytest.approx(expected, abs=1e-3)


def test_elias_fano_round_trip():
    values = np.sort(np.random.default_rng(1).integers(0, 90_000, 3000))
    coded = EliasFano.encode(values, 90_001)
    assert (coded.get(np.arange(3000)) == values).all()
    wanted = np.arange(90_000)
    assert ((coded.find(wanted) >= 0) == np.isin(wanted, values)).all()


def test_mix_meets_targets(docs, empty):
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == docs.count() and all(0 <= r.repeats <= 3 for r in plan)
    assert sum({r.source: r.target for r in plan}.values()) == pytest.approx(sum({r.source: r.source_size for r in plan}.values()))
    assert mixing.mix(docs).count() == sum(r.repeats for r in plan)
    assert mixing.mix(empty).count() == 0


def test_toxicity_learns_a_word(spark, docs, empty):
    texts = [(i, f"plain words number {i} here" + " vile" * (i % 2), None, None) for i in range(200)]
    known = spark.createDataFrame(texts, DOCS)
    model = toxicity.fit(known, spark.createDataFrame([(i, i % 2) for i in range(200)] + [(3, None)], "doc_id long, toxic int"))
    assert all((r.score >= 0.5) == bool(r.doc_id % 2) for r in toxicity.score(known, model).collect())
    assert toxicity.drop_toxic(known, model).count() == 100
    assert toxicity.score(docs, toxicity.fit(empty, spark.createDataFrame([], "doc_id long, toxic int"))).count() == docs.count()


def test_quality_counts(spark):
    text = "a b c d e f g h\na b c d e f g h\n\n# é"
    row = quality.ledger(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert (row[0].n_words, row[0].word_chars, row[0].n_symbols, row[0].n_dup_lines, row[0].n_repeat_words) == (18, 18, 1, 1, 16)
    assert row[1].n_words == 0 and row[1].failed_rules & 1


def test_page_text(spark):
    page = ("<nav><a href='/'>Home</a></nav><article><h1>A &amp; B</h1><p>Two\n words<p>End</article>"
            "<div class='comments'><p>I like it</p></div>")
    pages = spark.createDataFrame([(1, "u", page), (2, None, None)], "page_id long, url string, html string")
    assert [r.text for r in html_text.extract_text(pages).orderBy("page_id").collect()] == ["A & B\nTwo words\nEnd", ""]


def test_page_text_keeps_parts_with_names_of_surroundings(spark):
    long = "The keeper of the museum showed us {} old maps, which had been drawn by hand long before the first road was built."
    article = ("<article><h1 id='banner'>Maps</h1><h2 id='search'>Search</h2><p>" + long.format("ten") + "</p><h2 id='related-work'>"
               "Related work</h2><section class='related'><p>" + long.format("six") + "</p></section>"
               "<div class='comments'><p>" + long.format("no") + "</p></div></article>")
    wrapped = ("<body class='has-sidebar'><div class='with-header'><h1>Maps</h1><p>" + long.format("ten") + "</p><p>" + long.format("six")
               + "</p><div class='sidebar'><p>" + long.format("no") + "</p></div></div></body>")
    plain = wrapped.replace("has-sidebar", "").replace("with-header", "")
    pages = spark.createDataFrame([(1, "u", article), (2, "u", wrapped), (3, "u", plain)], "page_id long, url string, html string")
    found = [r.text.split("\n") for r in html_text.extract_text(pages).orderBy("page_id").collect()]
    assert found[0] == ["Maps", "Search", long.format("ten"), "Related work", long.format("six")]
    assert found[1] == found[2] and found[1][-2:] == [long.format("ten"), long.format("six")]


def test_trust_walks_until_settled(spark):
    # Each host links to the next; only the last is known to be bad.
    pages = spark.createDataFrame([(k, f"http://h{k}/", f"<a href='http://h{k + 1}/'>") for k in range(15)],
                                  "page_id long, url string, html string")
    rules = spark.createDataFrame([("h14/", "block")], "rule string, verdict string")
    assert {r.verdict for r in url_trust.judge_urls(pages, rules).collect()} == {"block"}

    numbers = np.random.default_rng(2)
    weights = numbers.random((12, 12)) * (numbers.random((12, 12)) < 0.3) + np.roll(np.eye(12), 1, 1)
    weights /= weights.sum(1, keepdims=True)
    edges = [("a", str(i), str(j), float(weights[i, j])) for i, j in zip(*np.nonzero(weights))]
    found = url_trust.spread(spark.createDataFrame(edges, "walk string, src string, dst string, weight double"),
                             spark.createDataFrame([("a", "0", 1.0)], "walk string, host string, score double"))
    settled = np.linalg.solve(np.eye(12) - 0.85 * weights.T, 0.15 * np.eye(12)[0])
    assert {int(r.host): r.score for r in found.collect()} == pytest.approx(dict(enumerate(settled)), rel=1e-4)


def test_url_rules_and_links(spark):
    pages = spark.createDataFrame(
        [(1, "http://Good.org/a", "<a href='http://friend.net/x'>"), (2, "http://bad.com/", ""), (3, "http://friend.net", ""),
         (4, "http://fan.info/", "<a href='http://bad.com/'>"), (5, None, None)], "page_id long, url string, html string")
    rules = spark.createDataFrame([("org/", "allow"), ("bad.com/", "block")], "rule string, verdict string")
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in url_trust.judge_urls(pages, rules).collect()}
    assert found == {1: ("good.org", "org/", "allow"), 2: ("bad.com", "bad.com/", "block"), 3: ("friend.net", None, "allow"),
                     4: ("fan.info", None, "block"), 5: ("", None, "allow")}


def test_nearest_codes_equal_brute_force(spark):
    numbers = np.random.default_rng(3).normal(size=(400, 40))
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(numbers)] + [(400, None), (401, numbers[0].tolist())],
                                    "vec_id long, embedding array<double>")
    found = hamming_search.nearest_codes(vectors, vectors.filter("vec_id % 50 = 0"), 5).collect()
    signs = np.vstack([numbers, numbers[:1]]) > 0
    ids = np.append(np.arange(400), 401)
    for q in range(0, 400, 50):
        far = (signs != signs[q]).sum(1)
        order = [k for k in np.lexsort((ids, far)) if ids[k] != q][:5]
        assert [(r.vec_id, r.distance) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [(ids[k], far[k]) for k in order]


def test_toxicity_weights_depend_on_the_count_ratios():
    pick = np.random.default_rng(1)
    toxic = pick.integers(0, 2, 300)
    x = (pick.random((300, 4)) * (1 + toxic[:, None] * [1, 1, 0, 0])).astype(np.float32)
    one, _ = toxicity.fit_weights([x[:5], x[5:]], toxic, np.array([2.0, 0.5, 0.5, 0.5]))
    other, _ = toxicity.fit_weights([x[:5], x[5:]], toxic, np.ones(4))
    assert one[0] / one[1] > 1.02 * other[0] / other[1] > 0


def test_merging_ngrams_adds_counts_and_lets_go_of_its_input():
    def block(words, grams):
        return {"words": np.array(words, np.uint64), "codes": np.array([g[:3] for g in grams]).T, "n": np.array([g[3] for g in grams])}

    blocks = [block([5, 7, 9], [(0, 1, 2, 2), (1, 1, 0, 1)]), block([7, 9, 11], [(2, 0, 1, 4), (0, 0, 1, 3)]),
              block([5, 7, 9], [(0, 1, 2, 5)])]
    merged = language_model._merged(blocks)
    assert blocks == []
    found = [(*merged["words"][codes].tolist(), int(n)) for codes, n in zip(merged["codes"].T, merged["n"])]
    assert found == [(7, 7, 5, 1), (5, 7, 9, 7), (7, 7, 9, 3), (11, 7, 9, 4)]


def test_ngrams_of_one_block_are_counted_like_merged_ones():
    pick = np.random.default_rng(1)
    block = {"words": np.arange(9, dtype=np.uint64), "codes": pick.integers(0, 9, (3, 2000))}
    counted = language_model._counted(block)
    merged = language_model._merged([block | {"n": np.ones(2000, np.int64)}])
    assert counted["n"].sum() == 2000 and all((counted[name] == merged[name]).all() for name in merged)


def test_blocks_name_frequent_words_by_their_place():
    pick = np.random.default_rng(1)
    words = np.unique(pick.integers(1, 1 << 63, 4000, dtype=np.uint64))
    frequent = words[::2]
    sent = language_model._sent_words(words, language_model.look_up(frequent, words))
    assert (language_model._received_words(sent, frequent) == words).all()
    assert len(language_model._packed(**sent)) < 0.7 * words.nbytes
    none = np.zeros(0, np.uint64)
    assert (language_model._received_words(language_model._sent_words(words, language_model.look_up(none, words)), none) == words).all()


def test_ngrams_reach_the_model_in_batches_of_bounded_size(spark, monkeypatch):
    monkeypatch.setitem(language_model.SETTINGS, language_model.BATCH_BYTES, str(1 << 16))
    blocks = spark.range(0, 64, 1, 1).selectExpr("id", "repeat('x', 10000) as data")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": pa.array([batch.nbytes], pa.int64())})

    found = [r["size"] for r in language_model._kept(blocks.mapInArrow(sizes, "size long")).collect()]
    assert sum(found) >= 640_000 and max(found) < 100_000


def test_sums_of_texts_sent_together_make_one_row_each(spark, monkeypatch):
    monkeypatch.setattr(language_model, "PART_TOKENS", 500)
    docs = spark.createDataFrame([(k, " ".join(f"w{(k + j * j) % 50}" for j in range(60))) for k in range(100)], "doc_id long, text string")
    trie, _ = language_model.train_model(docs)
    assert trie.n_parts > 10
    assert language_model._part_gains(docs.coalesce(1), trie).count() == 100


def test_word_hashes_depend_on_the_bytes_of_the_word_alone():
    found = {}
    for text in ("a ab abcdefgh abcdefghi " + "x" * 70, "x" * 70 + " abcdefghi b abcdefgh ab a", "abcdefgh" * 2 + " abcdefgh"):
        data, offsets = textbytes.as_bytes(pa.array([text]))
        starts, ends, _ = textbytes.words(data, offsets)
        for word, value in zip(text.split(), textbytes.word_hashes(data, starts, ends).tolist()):
            assert found.setdefault(word, value) == value
    assert len(set(found.values())) == len(found) == 7
