"""The other corpus operators on small made-up rows."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.llm import (
    decontaminate,
    main_text,
    mixing,
    near_duplicates,
    passage_dedup,
    repeats,
    repetition,
    sharding,
    toxicity,
    url_filter,
)

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def test_repetition_counts(docs, corpus, no_docs):
    got = {r.doc_id: r for r in repetition.repetition_quality(docs).collect()}
    for i, text, _ in corpus:
        text = text or ""
        words, lines, seen, dup = WORDS.findall(text), text.split("\n"), set(), 0
        for line in lines:
            if WORDS.search(line):
                dup += line in seen
                seen.add(line)
        grams = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        repeated = {p for k in range(len(words) - 2) if grams[tuple(words[k : k + 3])] > 1 for p in range(k, k + 3)}
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))

        def share(places):
            return sum(len(words[p]) for p in places) / max(sum(map(len, words)), 1)

        shares, again, at, seen = {}, set(), 0, set()
        for n in (5, 10):
            grams = Counter(tuple(words[k : k + n]) for k in range(len(words) - n + 1))
            shares[n] = share({p for k in range(len(words) - n + 1) if grams[tuple(words[k : k + n])] > 1 for p in range(k, k + n)})
        for line in lines:
            size = len(WORDS.findall(line))
            again |= set(range(at, at + size)) if line in seen else set()
            seen.add(line)
            at += size
        assert (r.repeat_share_5, r.repeat_share_10, r.dup_line_share) == pytest.approx((shares[5], shares[10], share(again)))
        assert r.kept == (not r.base_failed and r.repeat_share_5 <= 0.3 and r.repeat_share_10 <= 0.2 and r.dup_line_share <= 0.3)
    assert repetition.repetition_quality(no_docs).count() == 0


def test_url_rules_and_exact_host_list(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "KEYS_PER_SHARD", 300)
    monkeypatch.setattr(url_filter, "BROADCAST_BYTES", 400)
    urls = ["http://A.b.NET/x?y", "https://example.net/en/1", "http://www.example.com/de/", "http://x.org/fr/a#b", "http://x.org/fr",
            "no scheme", None, "", "http://notexample.com/de/1", "http://net"] + [f"http://h{i}.io/p" for i in range(2000)]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    listed = spark.createDataFrame([(f"h{i}.io",) for i in range(0, 2000, 7)], "host string")
    got = {r.page_id: r for r in url_filter.filter_urls(pages, listed).collect()}
    assert [(got[i].host, got[i].path, got[i].rule, got[i].verdict) for i in range(10)] == [
        ("a.b.net", "/x", "net/", "block"), ("example.net", "/en/1", "example.net/en/", "allow"),
        ("www.example.com", "/de/", "example.com/de/", "block"), ("x.org", "/fr/a", "org/fr/", "allow"), ("x.org", "/fr", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("notexample.com", "/de/1", None, "allow"), ("net", "", None, "allow")]
    assert all((got[i + 10].verdict == "block") == (i % 7 == 0) for i in range(2000))


def test_toxicity_on_held_out_texts():
    # made-up labelled features: feature 7 marks toxic rows, the others are noise
    rng = np.random.default_rng(1)
    toxic = (np.arange(600) % 5 == 0).astype(float)
    pairs = [(i, f) for i in range(600) for f in {*rng.integers(10, 60, 12).tolist(), *([7] if toxic[i] else [])}]
    rows, features = np.array(pairs).T
    train = rows < 400
    chain = toxicity.fit_chain(rows[train], features[train], [toxic[:400], toxic[:400]])
    assert chain[1].dense[0] > 0  # the later model uses the earlier one's probability
    p = toxicity.score_chain(chain, rows, features, 600)[400:, -1]
    assert ((p > 0.5) == (toxic[400:] == 1)).all()


def test_toxicity_end_to_end(spark, docs, no_docs):
    # "vilewort" is an invented insult
    rows = [(i, f"plain text number {i} about w{i % 9}" + (" Vileworts!" if i % 4 == 0 else "")) for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    chain = toxicity.train_toxicity(texts, labels)
    assert chain[-1].dense.max() > 0  # toxic ids follow a pattern, and yet every fold holds some
    assert {r.doc_id for r in toxicity.score_toxicity(texts, chain).filter("rejected").collect()} == set(range(0, 200, 4))
    assert toxicity.drop_toxic(docs, chain).count() == docs.count()
    assert toxicity.score_toxicity(no_docs, toxicity.train_toxicity(no_docs, labels)).count() == 0


def test_main_text(spark):
    page = ('<html><head><title>t</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class="ad-slot">Buy this</div>'
            '<article><h1>A  &amp; B</h1><p>First<br>line<p>Be.</article><section class="comments"><p>I liked it very much</p></section></body></html>')
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", ""), (4, "w", "<script>x = '<p>'")], "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(pages).collect()}
    assert got == {1: ("A & B\nFirst line\nBe.", 20), 2: ("", 0), 3: ("", 0), 4: ("", 0)}


def test_main_text_of_pages_without_telling_names():
    # Made-up blocks (tag, words, whether linked, whether main text); no name says what they are.
    link, short = ("li", 2, True, False), ("p", 2, False, True)
    pages = [
        [("div", 30, True, False), ("h1", 4, False, True), ("p", 70, False, True), short, ("p", 25, False, True), ("div", 17, True, False)],
        [link, link, link, ("p", 33, False, True), short, short, ("p", 41, False, True), ("div", 4, False, False), link, link],
        [short, ("p", 18, False, True), short], [short],
    ]
    tree = main_text.labelled_tree()
    for blocks in pages:
        texts = [" ".join([f"w{i}"] * n) for i, (_, n, _, _) in enumerate(blocks)]
        page = "".join(f"<{tag}>{f'<a href=/>{t}</a>' if linked else t}</{tag}>" for t, (tag, _, linked, _) in zip(texts, blocks))
        assert main_text.main_text(page, tree) == "\n".join(t for t, b in zip(texts, blocks) if b[3])

    def used(node):
        return set() if isinstance(node, bool) else {node[0]} | used(node[2]) | used(node[3])

    assert {2, 6} <= used(tree)  # link density of the block and of the one after it


def test_main_text_of_odd_pages(spark):
    quoted = "<p title=it's>Hello there</p><p class=\"a>b\" lang = 'x>y'>it's fine</p><p>a &lt; b</p>"
    long_ = "<p>" + "long text " * 200_000 + "</p><p>end</p>"
    rows = [(1, "u", quoted, "x"), (1, "u", quoted, "x"), (2, "v", long_, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = sorted((r.page_id, r.text) for r in main_text.extract_main_text(pages).collect())
    assert got == [(1, "Hello there\nit's fine\na < b")] * 2 + [(2, ("long text " * 200_000).strip() + "\nend")]
    assert main_text.extract_main_text(pages.limit(0)).collect() == []


def test_near_duplicates_against_all_pairs(docs, corpus, no_docs):
    sets = {}
    for i, text, _ in corpus:
        w = WORDS.findall((text or "").lower())
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    label = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == label
    assert near_duplicates.keep_one_per_class(docs).count() == len(set(label.values()))
    assert near_duplicates.near_duplicate_classes(no_docs).count() == 0


def test_near_duplicates_in_groups_larger_than_one_set_of_leaders(spark):
    """Copies with one changed word share a class; texts that share half their words do not (all invented)."""
    assert near_duplicates.LEADERS < 40
    base = [f"w{i}" for i in range(200)]
    copies = [(i, " ".join([*base[: 4 * i], f"x{i}", *base[4 * i + 1 :]])) for i in range(40)]
    halves = [(100 + i, " ".join([*(f"h{k}" for k in range(140)), *(f"y{i}-{k}" for k in range(60))])) for i in range(40)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(copies + halves, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {**{i: 0 for i in range(40)}, **{100 + i: 100 + i for i in range(40)}}


def test_true_pairs_within_a_family_of_similar_texts(spark, monkeypatch):
    """Texts on one template agree to 0.787 with each other, but each to 0.809 with one partner, which alone shares its class (all invented)."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 64, raising=False)
    template = [f"w{k}" for k in range(204)]
    family = [(i, " ".join([*template, *(f"pair{i // 2}-{k}" for k in range(3)), *(f"own{i}-{k}" for k in range(24))])) for i in range(300)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(family, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i - i % 2 for i in range(300)}


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    element, a, b = np.arange(400, dtype=np.uint64), rng.random(400) * 3, rng.random(400) * 3
    signature = near_duplicates.dart_signatures(np.repeat([0, 1], 400), np.tile(element, 2), np.concatenate([a, b]), 2, 4000)
    assert (signature[0] == signature[1]).mean() == pytest.approx(np.minimum(a, b).sum() / np.maximum(a, b).sum(), abs=0.04)


def test_contained_items_are_found_at_any_length(spark, docs, corpus, no_docs):
    words = corpus[46][1].split()
    items = [(1, " ".join(words[900:930])), (2, " ".join(words[10:20]).upper()), (3, "never seen in any of these texts at all"),
             (4, None), (5, ""), (6, "two words"), (7, " ".join(words[50:75] + ["other"] * 3))]
    items = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.contained_items(docs, items).collect()}
    assert found == {(i, k) for k in (1, 2, 7) for i in (corpus[46][0], corpus[47][0])} | {(corpus[48][0], k) for k in (7,) if corpus[48][1].find(" ".join(words[50:75])) >= 0} | {
        (i, 6) for i, text, _ in corpus if "two words" in (text or "")}
    assert decontaminate.contained_items(no_docs, items).count() == 0
    assert decontaminate.drop_contaminated(docs, items).count() == docs.count() - len({d for d, _ in found})


def test_mix_meets_targets(spark, docs, corpus, no_docs):
    rows = [(i, "w " * (i % 50), f"s{i % 4}" if i % 3 else "hot") for i in range(3000)]
    many = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for table in (many, docs):
        mixed = mixing.mix_sources(table).collect()
        assert len(mixed) == table.count() and all(0 <= r.taken <= 2 * r["size"] for r in mixed)
        by = defaultdict(list)
        for r in mixed:
            by[r.source_size, r.target].append(r)
        assert sum(t for _, t in by) == pytest.approx(1.5 * sum(s for s, _ in by))
        for (size, target), own in by.items():
            assert target <= 2 * size and abs(sum(r.taken for r in own) - target) <= max(r["size"] for r in own)
    assert sorted(map(tuple, mixing.mix_sources(many.repartition(7)).collect())) == sorted(map(tuple, mixing.mix_sources(many).collect()))
    assert mixing.mix_sources(no_docs).count() == 0


def test_rows_without_an_own_id_keep_their_copies(spark):
    rows = [(None if i % 2 else i % 10, f"t{i} " * (1 + i % 30), f"s{i % 3}") for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    count = lambda text: len(text.split())
    taken, targets = Counter(), {r.source: r.target for r in mixing.source_targets(table.selectExpr("source", "size(split(trim(text), ' ')) size")).collect()}
    for r in mixing.take_mix(table).collect():
        taken[r.source] += count(r.text)
    assert all(abs(taken[s] - target) <= 30 for s, target in targets.items())


def test_shards_are_level_and_slots_gapless(spark, corpus, docs, no_docs, scratch):
    rows = spark.createDataFrame([(i, "t" * (i % 97)) for i in range(5000)] + [(5000 + i, "copy") for i in range(2500)], "doc_id long, text string")
    out = sharding.shard_documents(rows, scratch + "/map").cache()
    loads = [r.s for r in out.groupBy("shard").agg(F.sum("size").alias("s")).collect()]
    assert len(loads) == 24 and max(loads) < 1.02 * min(loads)
    assert all(r.n == r.m + 1 == r.d for r in out.groupBy("shard").agg(F.count("*").alias("n"), F.max("slot").alias("m"), F.countDistinct("slot").alias("d")).collect())
    known = {i: (len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, _ in corpus}
    assert {r.doc_id: (r["size"], r.text_crc32) for r in sharding.shard_documents(docs, scratch + "/map2").collect()} == known
    assert sharding.shard_documents(no_docs, scratch + "/map3").count() == 0


def test_equal_texts_share_a_shard_and_a_second_call_continues(spark, scratch):
    rows = [(i, "t" * (i % 97) + str(i)) for i in range(4000)] + [(4000 + i, f"copy {i % 9}") for i in range(900)] + [(7, "t")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    first = sharding.shard_documents(docs, scratch + "/map").collect()
    shards = defaultdict(set)
    for r in first:
        shards[r.text_crc32].add(r.shard)
    assert len(first) == len(rows) and all(len(s) == 1 for s in shards.values())
    loads = Counter()
    for r in first:
        loads[r.shard] += r["size"]
    assert max(loads.values()) < 1.02 * min(loads.values())
    second = sharding.shard_documents(docs, scratch + "/map").collect()
    assert {r.map_version for r in second} == {2} and len(second) == len(rows)
    place = lambda rows: Counter((r.doc_id, r.text_crc32, r.shard) for r in rows)
    assert place(first) == place(second)


def test_one_long_document_does_not_move_its_source_off_target(spark):
    rows = [(i, "w " * (5000 if i == 0 else 20 + i % 30), "a") for i in range(900)] + [(900 + i, "w " * 40, "b") for i in range(900)]
    for seed in range(3):
        mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), seed=seed).collect()
        for target in {r.target for r in mixed}:
            assert abs(sum(r.taken for r in mixed if r.target == target) - target) <= 50


def test_passages_compare_whole_words(monkeypatch):
    # made-up word codes that agree in one half only, as two different words may
    words = np.arange(1, 14, dtype=np.uint64) << np.uint64(32)
    other = words.copy()
    other[-1] += np.uint64(1)
    doc, count = np.array([1, 2]), np.array([1, 1])
    assert passage_dedup.parse_block(doc, count, np.concatenate([words, other])).tolist() == [0, 0]
    assert passage_dedup.parse_block(doc, count, np.concatenate([words, words])).tolist() == [0, 1]
    segments = repeats.Segments(*[np.array([3]) for _ in range(6)])
    chunk = type("OneDocument", (), {"codes": other, "first": np.array([0] * 4)})()
    segments.start, segments.count = np.array([0]), np.array([1])
    (_, _, sent), = [repeats.unpack_segments(passage_dedup._send(chunk, segments), np.uint8, np.uint64)]
    assert sent.tolist() == other.tolist()


def test_rebalancing_moves_few_slots():
    weights = {s: 100 + s % 7 for s in range(2000)}
    before = sharding.assign_slots(weights, 10)
    after = sharding.rebalance(before, weights, 11)
    load = Counter()
    for slot, shard in after.items():
        load[shard] += weights[slot]
    assert max(load.values()) < 1.05 * min(load.values())
    assert sum(before[s] != after[s] for s in weights) < 2000 / 11 * 1.2
