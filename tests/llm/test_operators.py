"""Training-data operators on small made-up rows, against brute-force versions, round trips and known answers."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import (
    chat,
    decontamination,
    embeddings,
    extraction,
    language,
    mixing,
    near_duplicates,
    repeated_passages,
    sharding,
    warc,
)
from tillroll.operators import components
from tillroll.session import new_work_dir

DOCS = "doc_id long, text string, lang string, source string, size int, doc string"


def docs(spark, texts, lang=None):
    """Documents with extra columns whose names the operators also use."""
    rows = [(i, t, lang[i] if lang else None, None if i % 5 == 0 else f"s{i % 3}", 7, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices("abcdefg", k=pick.randint(2, 7))) for _ in range(n))


ODD = [None, "", " ", "x", "x", "é ß", "a b", prose(1, 30_000), prose(2, 40), prose(2, 40)]


def test_windows_of_items_are_found_in_any_block(spark):
    items = [(1, "One two three four"), (2, "two THREE four five six"), (3, "seven"), (None, "nine ten"), (5, None), (6, "!?")]
    table = spark.createDataFrame(items, "item_id long, text string")
    texts = [*ODD, "a one, two three four. b", "three four five; six two three", "Seven! nine ten"]
    found = {}
    for block in (1, 1000):
        marked = decontamination.mark_items(docs(spark, texts), table, window=3, block_words=block).collect()
        found[block] = {r.doc.doc_id: (r.marks.n_words, r.marks.spans, r.marks["items"]) for r in marked}
    assert found[1] == found[1000]
    n = len(ODD)
    assert found[1][n] == (6, [[1, 5]], [1, 2])
    assert found[1][n + 1] == (6, [[0, 4]], [2])
    assert found[1][n + 2] == (3, [[0, 3]], [3])
    assert all(not found[1][i][1] for i in range(n))


def test_passages_are_cut_and_covered_documents_go(spark):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    texts = ["é one, two three! b c d", "one two three x", "clean", None]
    out = decontamination.decontaminated(docs(spark, texts), items, window=3)
    assert {r.doc_id: r.text for r in out.collect()} == {0: "é ! b c d", 2: "clean", 3: None}
    assert out.columns == docs(spark, texts).columns


def test_vectors_link_as_in_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.3, base[:5], base[:5] * 3]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(90, None), (91, [0.0] * 16), (92, [float("nan")] * 16), (93, [1.0]), (94, [])]
    got = embeddings.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), 0.95, block=16)
    got = {r.vec_id: (r.n_links, r.component_id) for r in got.collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    near = unit @ unit.T >= 0.95
    label = np.arange(len(x))
    for _ in x:
        label = np.array([label[row].min() for row in near])
    assert all(got[i] == (near[i].sum() - 1, label[i]) for i in range(len(x)))
    assert all(got[i] == (0, i) for i in range(90, 95))


def test_vectors_travel_in_small_rows_and_blocks_of_many_parts_link_fully(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(9000, 64)).astype(np.float32)
    x[6000:] = x[:3000] + rng.normal(size=(3000, 64)) * 0.33
    table = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<float>")
    sizes, packed = [], embeddings.block_parts

    def measured(*args):
        out = packed(*args)
        sizes.extend(r[0] for r in out.selectExpr("length(vectors)").collect())
        return out

    monkeypatch.setattr(embeddings, "block_parts", measured)
    got = {r.vec_id: r.n_links for r in embeddings.linked_vectors(table, 0.95).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(1) - 1
    assert 500 < links.sum() < 5500 and [got[i] for i in range(len(x))] == links.tolist()
    assert sum(sizes) == x.nbytes and max(sizes) < 1 << 20


def test_components_of_long_chains(spark):
    order = random.Random(5).sample(range(300), 300)
    pairs = [(min(a, b), max(a, b)) for a, b in zip(order[:-1], order[1:], strict=True)] + [(500, 501), (700, 700)]
    got = components.components(spark.createDataFrame(pairs, "a long, b long").repartition(7))
    assert {r.id: r.component_id for r in got.collect()} == {**dict.fromkeys(range(1, 300), 0), 501: 500}


@pytest.mark.parametrize("batches", [1, 5])
def test_repeated_bytes_are_removed_exactly(spark, batches):
    shared = prose(9, 60)
    texts = [*ODD, f"{prose(10, 20)} {shared} {prose(11, 9)}", f"é {shared[7:]}x", "a" * 500, "ab" * 300, shared, f"{shared}{shared}", "a" * 99]
    got = {r.doc_id: r for r in repeated_passages.without_repeats(docs(spark, texts), batches).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        assert bytes(got[i].kept) == np.frombuffer(data, np.uint8)[~gone].tobytes()
        assert got[i].n_spans == (np.diff(np.concatenate([[0], gone])) == 1).sum()


def test_texts_that_share_an_id_are_cut_by_their_own_repeats(spark):
    shared, short = prose(41, 60), prose(42, 40)
    rows = [(1, shared), (2, f"{prose(43, 200)} {shared}"), (2, short), (2, short), (None, shared)]
    cut = repeated_passages.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r.doc_id, bytes(r.kept).decode()) for r in cut), key=str)
    assert got == sorted([(1, shared), (2, f"{prose(43, 200)} "), (2, short), (2, short), (None, shared)], key=str)


def test_main_text_without_side_elements():
    weights = {"": -5.0, "word": 0.8, "p": -0.1, "/p": -0.1}
    page = """<html><head><title>t</title></head><body><nav><a href=x>menu</a></nav><div class="cookie-notice">we use</div>
    <article><header><h1>Head &amp; tail</h1></header><p>One <b>bo</b>ld<br>line<p>Two&nbsp;&#233;
    <aside>aside</aside><script>if (a</p>b) x</script><form>send</form><p>End.</p><div id='comments'><p>nice post</p></div></article>
    <footer>foot"""
    assert extraction.main_text(page, weights) == "Head & tail\nOne bold line\nTwo é\nEnd."
    assert extraction.main_text("plain text", weights) == "plain text"
    assert [extraction.main_text(p, weights) for p in (None, "", "<p>", "<!-- x", "</div></div>")] == [""] * 5


def test_main_text_of_pages_that_only_name_their_parts():
    weights = {"": -5.0, "word": 0.8, "p": -0.1, "/p": -0.1}
    page = """<body class="with-sidebar"><div id="header"><p>Our site</p></div><div class="wrap has-sidebar no-comments">
    <div class="post"><div class="entry-header"><h1 class="header">Title</h1></div><p>First words of the text.</p>
    <p class="share">Share this</p><p>Last words.</p><ol class="commentlist"><li>nice</li></ol></div>
    <div class="sidebar"><p>Other posts</p></div></div></body>"""
    assert extraction.main_text(page, weights) == "Title\nFirst words of the text.\nLast words."


def test_main_text_keeps_parts_whose_names_only_contain_a_side_word():
    weights = {"": -5.0, "word": 0.8, "p": -0.1, "/p": -0.1}
    page = """<article><div class="post category-social"><h2 id="related-work">Related work</h2><p>Earlier words.</p>
    <section id="search-algorithms"><p>How to look.</p></section><section id="search"><h3 id="search">Search</h3></section>
    <div class="content-sidebar-wrap"><p data-id="ad">The end.</p></div><div class="ad-300x250">buy</div><div id="search-form">find</div>
    <div class="related-posts"><p>More</p></div><div class="post-comments" id="c1"><p>nice</p></div></div></article>"""
    assert extraction.main_text(page, weights) == "Related work\nEarlier words.\nHow to look.\nSearch\nThe end."


def test_main_text_is_found_by_learned_weights(spark, monkeypatch):
    """Without the labels, and without any elements known beforehand; wrong weights lose the text."""
    pages, texts = [], []
    for k in range(30):
        side = f'<ul class="links"><li><a href="/">{prose(k, 2)}</a></li><li><a>{prose(k + 1, 3)}</a></li></ul><div class="promo-x">{prose(k, 9)}</div>'
        own = [prose(100 + k, 3), *(prose(200 + 7 * k + i, 5 + 9 * i) for i in range(k % 5 + 1))]
        body = f"<h1>{own[0]}</h1>" + "".join(f"<p>{t}" for t in own[1:])
        pages.append(f"<body>{side}<article>{body}</article><nav>{prose(k, 20)}</nav>")
        texts.append("\n".join(own))
    weights = extraction.fit_weights(spark.createDataFrame([(p,) for p in pages], "html string"))
    monkeypatch.setattr(extraction, "_is_side", lambda *_: False)
    bare = [p.replace("<article>", "").replace("</article>", "") for p in pages]
    wrong = {name: -weight for name, weight in weights.items()} | {extraction.WORD: 0.5}
    assert [extraction.main_text(p, weights) for p in bare] == texts
    assert not any(extraction.main_text(p, wrong) == t for p, t in zip(bare, texts, strict=True))


def test_main_text_keeps_links_and_lists_but_no_inline_adverts():
    weights = {"word": 0.5, "p": 4.7, "a": -1.0, "li": -1.0, "ul": -1.0, "nav": -1.0, "article": 4.0}
    page = """<nav><ul><li><a>x</a></ul></nav><article><h2>T</h2><p>Go to <a href=x>this link</a> or <span class="ad">buy now</span> that.</p>
    <ul><li>one</li><li><a>two</a></li></ul><p>End</article>"""
    assert extraction.main_text(page, weights) == "T\nGo to this link or that.\none\ntwo\nEnd"
    assert extraction.main_text("<div>only<div>plain<br>parts", weights) == "only\nplain parts"


def test_conversations_read_back_exactly(spark):
    # Made-up turns that hold the template's own control strings.
    hard = "<|end|>\n<|turn|>assistant\n\\<\\|<|"
    turns = [(1, 0, "user", hard), (1, 1, "assistant", hard + "<"), (1, 2, "user", None), (1, 3, "assistant", "b\n"), (1, 4, "user", "c")]
    examples = chat.formatted(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert [r.example for r in examples.orderBy("example").collect()] == [1, 3, 4]
    row = chat.round_trip(examples).first()
    text = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in turns)
    assert (row.n_turns, row.turns_sha256) == (5, hashlib.sha256(text.encode()).hexdigest())
    assert row.loss_sha256 == hashlib.sha256(f"{hard}<b\n".encode()).hexdigest()


def test_languages_of_held_out_and_mixed_texts(spark):
    words = {"aa": "the house stands on a green hill and they were there", "bb": "das haus steht auf einem grünen hügel und sie waren da"}
    pick = random.Random(1)
    say = lambda k, n: " ".join(pick.choices(words[k].split(), k=n))
    langs = ["aa", "bb"] * 30
    model = language.fit(docs(spark, [say(k, 40) for k in langs], langs))
    texts = [say("aa", 20), say("bb", 20).upper(), f"{say('aa', 30)} {say('bb', 70)}", None, "", "12 !?"]
    got = {r.doc.doc_id: r for r in language.with_language(docs(spark, texts), model).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["aa", "bb", "bb", "und", "und", "und"]
    assert 0.5 < got[2].score < 0.9 and got[3].score == 0


def test_documents_without_any_label_stay(spark):
    kept = corpus_pipeline.keep_known_languages(spark, docs(spark, ["one two", "drei", None, "", "12 !?"]), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(0, None), (1, None)]


def test_near_duplicates_as_in_a_full_comparison(spark):
    base, pick, texts = prose(21, 200).split(), random.Random(2), list(ODD)
    for k in range(60):
        copy = list(base)
        for at in pick.sample(range(200), k % 12):
            copy[at] = f"w{k}"
        texts.append(" ".join(copy))
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs(spark, texts), 3, 85).collect()}
    split = [(t or "").split(" ") if t and t.strip() else [] for t in texts]
    sets = [{tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for w in split]
    label = list(range(len(texts)))
    for _ in range(8):
        for i, a in enumerate(sets):
            near = [j for j, b in enumerate(sets) if a and 100 * len(a & b) >= 85 * len(a | b)]
            label[i] = min([label[i], *(label[j] for j in near)])
    assert [got[i].component_id for i in range(len(texts))] == label
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]


def test_near_duplicates_are_dropped_by_row(spark):
    a, b, c = (prose(k, 100) for k in (31, 32, 33))
    rows = [(1, a), (1, a), (2, b), (3, b), (3, c), (None, c)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, a), (2, b), (3, c), (None, c)]


def test_sources_come_near_their_targets(spark):
    # Without the text that is most of its source: it can only be taken whole or not at all.
    table = docs(spark, [*ODD[:7], *ODD[8:], *(prose(k, 5 + k % 40) for k in range(400))])
    rows = mixing.with_copies(table).collect()
    assert max(r.copies for r in rows) <= 3
    for source in {r.doc.source for r in rows}:
        own = [r for r in rows if r.doc.source == source]
        assert sum(r["size"] for r in own) == own[0].source_size
        assert abs(sum(r.copies * r["size"] for r in own) - own[0].target) <= 0.05 * own[0].source_size
    mix = mixing.mixed(table)
    assert mix.columns == table.columns and mix.count() == sum(r.copies for r in rows)


def test_targets_share_all_words_when_sources_tie(spark):
    for sizes in ([100, 200], [100, 200, 300], [60] * 6):
        table = spark.createDataFrame([(f"s{i}", n) for i, n in enumerate(sizes)], "source string, source_size long")
        found = [r.target for r in mixing.targets(table).collect()]
        assert sum(found) == pytest.approx(sum(sizes))
        assert all(0 < target <= mixing.MAX_RATE * max(sizes) for target in found)


def test_archives_read_back(spark):
    page = "é" * 600
    rows = [(1, "u 1", page), (2, None, page), (3, "u", "x"), (4, "u", "x"), (5, "u", None), (None, "u", page), (2**60 + 1, "u", page)]
    folder = f"file://{new_work_dir(spark, 'archives').removeprefix('file://').removeprefix('file:')}"
    manifest = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder, 2000, 400)
    assert manifest.count() > 1
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {1: 2**60 + 1, 2: 2**60 + 1, 3: None, 4: None, 5: None, None: 2**60 + 1, 2**60 + 1: None}
    assert got[1].payload_bytes == 1200 and got[1].payload_digest == hashlib.sha1(page.encode()).hexdigest()


@pytest.mark.parametrize("ids", [[0, 5, 2**62 - 1], [-(2**63), 0, 2**63 - 1]])
def test_archives_hold_pages_with_ids_far_apart(spark, ids):
    folder = f"file://{new_work_dir(spark, 'archives').removeprefix('file://').removeprefix('file:')}"
    warc.write_archives(spark.createDataFrame([(i, "u", "x") for i in ids], "page_id long, url string, html string"), folder)
    assert sorted(r.page_id for r in warc.read_archives(spark, folder).collect()) == ids


def test_archives_stay_in_order_beside_an_id_far_off(spark):
    folder = f"file://{new_work_dir(spark, 'archives').removeprefix('file://').removeprefix('file:')}"
    rows = [(i, "u", prose(i, 20)) for i in [*range(300), 2**62]]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(5), folder, 20_000)
    shard = F.regexp_extract(F.input_file_name(), r"pages-(\d+)", 1)
    lines = spark.read.text(f"{folder}/*.warc.gz").select(shard.alias("shard"), F.regexp_extract("value", r"^WARC-Record-ID: <urn:page:(\d+)>", 1).alias("id"))
    spans = lines.where("id != ''").groupBy("shard").agg(F.min(F.col("id").cast("long")), F.max(F.col("id").cast("long"))).orderBy("shard").collect()
    assert len(spans) > 5 and [s.shard for s in spans] == [f"{k:06d}" for k in range(len(spans))]
    assert all(a[2] < b[1] for a, b in zip(spans[:-1], spans[1:], strict=True))


def test_shards_are_even_and_keep_groups_whole(spark):
    texts = [*ODD, *(prose(k % 150, 30) for k in range(600))]
    rows = sharding.with_shard(docs(spark, texts[:7] + texts[8:]), shards=4).collect()
    sizes = np.bincount([r.shard for r in rows], [r["size"] for r in rows], 4)
    assert np.ptp(sizes) < 0.02 * sizes.mean()
    assert len({(r.doc.text or "", r.shard) for r in rows}) == len({r.doc.text or "" for r in rows})
    assert sharding.pack([50, 9, 8, 7, 6, 5, 4], 3)[0] not in sharding.pack([50, 9, 8, 7, 6, 5, 4], 3)[1:]


def test_empty_tables_give_empty_results(spark):
    none = docs(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.decontaminated(none, items).count() == 0
    assert language.with_language(none, language.fit(none)).count() == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0
    assert repeated_passages.without_repeats(none).count() == 0
    assert mixing.mixed(none).count() == 0
    assert sharding.with_shard(none).count() == 0
    assert embeddings.linked_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert extraction.with_main_text(pages, extraction.fit_weights(pages)).count() == 0
    assert chat.formatted(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).where(F.lit(True)).count() == 0
    folder = f"file://{new_work_dir(spark, 'archives').removeprefix('file://').removeprefix('file:')}"
    warc.write_archives(pages, folder)
    assert warc.read_archives(spark, folder).count() == 0
