"""Corpus operators on small made-up texts, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fluxcast.llm import chat, decontaminate, jaccard_join, main_text, mixing, sharding, subwords, token_counts, top_k, toxicity, warc

WORDS = [a + b for a in "ba de fi go ku la mo ne pi ro su ta".split() for b in "n r s t la mi no".split()]
LETTERS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Made-up documents: near copies, a shared passage, copies, nulls, blanks and one long text."""
    draw, out = random.Random(5), [None, "", " \n\t ", "one", "One", "one two", "É a b c d", "é a b c d", prose(1, 30_000)]
    core, passage = prose(2, 80).split(), prose(3, 60)
    for _ in range(60):
        words = list(core)
        for _ in range(draw.randint(0, 4)):
            words[draw.randrange(len(words))] = draw.choice(WORDS)
        out.append(" ".join(words))
    out += [f"{prose(100 + k, 70)} {passage}" for k in range(40)] + [prose(200, 50)] * 30
    return out + [prose(300 + k, draw.randint(3, 90)) for k in range(60)]


def documents(spark, texts, first: int = 0):
    rows = [(first + k, text, "clash", 1.5) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, score double")


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LETTERS))
    return frozenset(tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))) if words else frozenset()


def test_components_equal_brute_force(spark, texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = [low if r == high else r for r in root]
    found = {r["doc_id"]: r for r in jaccard_join.link_documents(documents(spark, texts)).collect()}
    assert [found[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert [found[k]["component_id"] for k in range(len(texts))] == root
    kept = jaccard_join.keep_one_of_each_group(documents(spark, texts)).select("doc_id").collect()
    assert sorted(r["doc_id"] for r in kept) == sorted(set(root))


def test_components_of_many_short_families_equal_brute_force(spark):
    draw, texts, root = random.Random(12), [], []
    for family in range(1500):
        core, first, own = prose(20_000 + family, 22).split(), len(texts), []
        for _ in range(6):
            start, size = draw.randint(0, 5), draw.randint(12, 20)
            texts.append(" ".join(core[start:start + size]))
            own.append(shingles(texts[-1]))
        names = list(range(first, first + 6))
        for a in range(6):
            for b in range(a):
                if 100 * len(own[a] & own[b]) >= 75 * len(own[a] | own[b]):
                    low, high = sorted((names[a], names[b]))
                    names = [low if x == high else x for x in names]
        root += names
    found = {r["doc_id"]: r["component_id"] for r in jaccard_join.link_documents(documents(spark, texts)).collect()}
    assert [found[k] for k in range(len(texts))] == root


def test_fewest_shared_ngrams_hold_for_all_sizes_of_a_group(spark):
    sizes = spark.range(1, 41)
    rows = (sizes.toDF("n").crossJoin(sizes.toDF("low")).crossJoin(sizes.toDF("high")).crossJoin(sizes.toDF("m"))
            .where("low <= m and m <= high"))
    fewest = jaccard_join._fewest(F.col("n"), F.col("low"), F.col("high"), 75)
    assert rows.where(fewest > jaccard_join._common(F.col("n"), F.col("m"), 75)).count() == 0


def test_empty_tables(spark):
    none = documents(spark, [])
    assert jaccard_join.link_documents(none).count() == 0
    assert sharding.shard(none, 4).count() == 0
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.find_leaks(documents(spark, ["a b c"]), benchmark).count() == 0
    assert top_k.top_inner_products(spark.createDataFrame([], "vec_id long, vector array<double>"), F.col("vec_id") == 0, 3).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.drop_toxic(documents(spark, ["a b c", None]), toxicity.fit_labels(none, labels, "toxic")).count() == 2
    assert main_text.extract(None) == ""


def test_chunked_token_counts_equal_whole_texts():
    from tokenizers import Tokenizer
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    parts, draw = ["'re", "'", " ", "  ", "\n", "a", "the", "é", "12", "<|endoftext|>", "<|endof", "text|>", "!!", "x" * 30, " " * 25], random.Random(1)
    for _ in range(500):
        text = "".join(draw.choice(parts) for _ in range(draw.randint(1, 120)))
        got = token_counts.count_in_chunks(tokenizer, text, draw.randint(5, 60), draw.randint(1, 30))
        assert got == len(tokenizer.encode(text, add_special_tokens=False))


def test_leaks_are_found_and_clean_texts_left(spark):
    items = [prose(900 + k, 20 + 2 * k) for k in range(15)]
    changed = items[14].split()
    changed[3] = "changed"
    texts = [f"{prose(k, 50)} {item.upper()} {prose(50 + k, 9)}" for k, item in enumerate(items)] + [" ".join(changed), None, "", *[prose(k, 300) for k in range(70, 90)]]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate([*items, None, " "])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(k, k) for k in range(15)} | {(15, 14)}


def test_edited_items_are_found_down_to_the_threshold(spark):
    def grams(words):
        return Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))

    def similarity(item, words):
        windows = (grams(words[k:k + len(item)]) for k in range(len(words) - 4))
        return max((grams(item) & w).total() / (grams(item) | w).total() for w in windows)

    draw, items, texts, expected = random.Random(8), [], [], set()
    for k in range(400):
        item = prose(5000 + k, draw.randint(15, 60)).split()
        changed = list(item)
        if k % 2:
            last = draw.randint(1, len(item) // 7)
            changed[-last:] = prose(6000 + k, last).split()
        else:
            changed[draw.randrange(len(item))] = "changed"
            changed[draw.randrange(len(item))] = "edited"
        changed = prose(7000 + k, draw.randint(0, 9)).split() + changed + prose(8000 + k, draw.randint(0, 9)).split()
        items.append((k, " ".join(item)))
        texts.append(" ".join(changed))
        if similarity(item, changed) >= 0.75:
            expected.add((k, k))
    found = decontaminate.find_leaks(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"))
    assert 100 < len(expected) < 300 and {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_top_k_equals_brute_force_over_several_shards(spark, monkeypatch):
    monkeypatch.setattr(top_k, "SHARD_ROWS", 90)
    monkeypatch.setattr(top_k, "LEAF_ROWS", 16)
    vectors = np.random.default_rng(3).integers(-3, 4, (400, 6)).astype(float)
    vectors[100:200] = vectors[7]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(None, [1.0] * 6), (900, None)]
    found: dict[int, list] = {}
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    for r in top_k.top_inner_products(table, F.col("vec_id") % 20 == 0, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        best = sorted((k for k in range(400) if k != query), key=lambda k: (-scores[k], k))[:7]
        assert found[query] == [(k, int(scores[k])) for k in best]


def test_shards_are_even_and_slots_gapless(spark, texts):
    docs = documents(spark, [t for t in texts if not t or len(t) < 5000] * 3)
    rows = sharding.shard(docs, 5).collect()
    sizes, slots = [0] * 5, [[] for _ in range(5)]
    for r in rows:
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == docs.count() and max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)
    assert all(sorted(s) == list(range(len(s))) for s in slots)


def test_chat_layouts_and_marks_survive_formatting(spark):
    # Made-up chat records; the texts hold the format's own marks and backslashes.
    hard = "a <|end|> \\\\ <\\|text|> <|turn|>user\\"
    from json import dumps
    records = [dumps({"prompt": hard, "response": "yes"}), dumps({"messages": [{"role": "user", "content": None}, {"role": "assistant", "content": hard}]}),
               dumps({"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": hard}]}), "no json", dumps({"other": 1}), None]
    done = chat.format_turns(chat.canonical_turns(spark.createDataFrame(list(enumerate(records)), "id long, record string")))
    rows = done.select("turns", chat.read_turns(done["formatted"]).alias("back"), chat.read_loss(done["spans"]).alias("loss")).orderBy("id").collect()
    assert [r["loss"] for r in rows] == ["yes", hard, hard, None, None, None]
    assert all(r["back"] == r["turns"] for r in rows) and [t["role"] for t in rows[2]["turns"]] == ["user", "assistant"]


def test_digests_of_long_conversations_equal_hashlib(spark):
    # Made-up chat turns, generated on the executors; texts of one conversation repeat one letter.
    from hashlib import sha256
    shapes = [(1, 2, 25_000_000), (2, 150, 1_000_000), (3, 3, 5), (4, 0, 0)]
    turns = F.transform(F.sequence(F.lit(1), F.col("turns")), lambda k: F.struct(
        F.when(k % 2 == 1, "human").otherwise("gpt").alias("from"), F.repeat(F.lit("x"), F.col("length")).alias("value")))
    rows = spark.createDataFrame(shapes, "conv_id long, turns int, length int").repartition(4)
    records = rows.select("conv_id", F.struct(F.when(F.col("turns") > 0, turns).otherwise(F.array().cast(
        "array<struct<from:string,value:string>>")).alias("conversations"), F.lit(None).cast("string").alias("prompt")).alias("record"))
    found = {r["conv_id"]: r for r in chat.formatted_digests(records).collect()}
    for name, count, length in shapes:
        whole, learnt = sha256(), "x" * length * (count // 2)
        for k in range(count):
            whole.update(f"{('user', 'assistant')[k % 2]}\n{'x' * length}\n".encode())
        row = found[name]
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"]) == (count, whole.hexdigest(), len(learnt))
        assert row["loss_sha256"] == sha256(learnt.encode()).hexdigest()


def test_structs_and_json_texts_give_the_same_turns(spark):
    # Made-up chat records.
    rows = ["{'prompt': 'a', 'response': 'b'}", "{'system': 's', 'instruction': 'a', 'output': 'b'}", "{'messages': [{'role': 'bot', 'content': 'x'}]}", "{'response': 'b'}"]
    texts = spark.createDataFrame([(k, r.replace("'", '"')) for k, r in enumerate(rows)], "conv_id long, record string")
    kind = "prompt string, response string, system string, instruction string, output string, messages array<struct<role:string,content:string>>, extra int"
    structs = texts.withColumn("record", F.from_json("record", kind))
    one, other = (chat.canonical_turns(x).orderBy("conv_id").select("turns").collect() for x in (texts, structs))
    assert one == other and [r["turns"] and len(r["turns"]) for r in one] == [2, 3, 1, None]


def test_json_beyond_the_parser_raises_an_error(spark):
    # A made-up chat record.
    text = F.concat(F.lit('{"prompt": "'), F.repeat(F.lit("x"), F.lit(21_000_000)), F.lit('", "response": "b"}'))
    with pytest.raises(Exception, match="too large for the JSON parser"):
        chat.formatted_digests(spark.range(1).select(F.col("id").alias("conv_id"), text.alias("record"))).collect()


def test_archives_keep_payloads_and_filter_by_header(spark, tmp_path):
    # Made-up pages, one of which imitates a record.
    pages = [(3, "u", "same"), (1, "a\r\nb", "same"), (2, None, None), (5, "v", "WARC/1.1\r\n\r\nWARC-Type: response\r\n\r\n"), (6, "w", "é\n\n")]
    path = str(tmp_path / "archive")
    warc.write_warc(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    records = warc.read_warc(spark, path)
    found = {r["page_id"]: r for r in warc.archived_pages(records).collect()}
    assert {k: (r["record_type"], r["refers_to"], r["payload_bytes"]) for k, r in found.items()} == {
        1: ("response", None, 4), 2: ("response", None, 0), 3: ("revisit", 1, 4), 5: ("response", None, 35), 6: ("response", None, 4)}
    assert {bytes(r["payload"]).decode() for r in records.where("record_type = 'response'").collect()} == {p[2] or "" for p in pages}
    assert records.where("record_type = 'revisit'").count() == 1


def test_archived_payloads_are_measured_as_read(spark, tmp_path):
    # The second payload is damaged on purpose: its header tells the digest of the first.
    digest = base64.b32encode(hashlib.sha1("é <p>".encode()).digest()).decode()
    records = [f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{k}>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
               f"Content-Length: {len(text.encode())}\r\n\r\n{text}\r\n\r\n" for k, text in ((1, "é <p>"), (2, "e! <p>"))]
    (tmp_path / "pages.warc").write_bytes("".join(records).encode())
    found = {r["page_id"]: r for r in warc.archived_pages(warc.read_warc(spark, str(tmp_path / "pages.warc"))).collect()}
    assert (found[1]["payload_bytes"], found[1]["payload_digest"]) == (6, digest)
    assert found[2]["payload_digest"] == base64.b32encode(hashlib.sha1(b"e! <p>").digest()).decode() != digest


def test_main_text_leaves_boilerplate_out():
    # A made-up page.
    page = ("<html><body><header><a href=/>Site</a></header><nav><ul><li><a>Home</a></ul></nav><div id='cookie-notice'>We use cookies</div>"
            f"<div><h2>Title &amp; more</h2><p>{'word ' * 60}<p>One<br>two</p><aside>beside</aside></div>"
            f"<div class='comments'><p>{'No! ' * 90}</p></div><form>mail</form><footer>end</footer></body></html>")
    assert main_text.extract(page) == f"Title & more\n{('word ' * 60).strip()}\nOne two"


@pytest.mark.parametrize("tag", ["article", "main"])
def test_main_text_keeps_all_parts_of_an_article(tag):
    # A made-up page; its article has parts of very unequal length.
    parts = [["lead " * 12], ["long " * 100] * 8, ["short " * 50] * 3]
    inside = "".join(f"<{kind}>{''.join(f'<p>{p}</p>' for p in part)}</{kind}>" for kind, part in zip(("div", "section", "section"), parts))
    links = "<div>" + "<a href='/more'>Another story</a> " * 9 + "</div>"
    page = f"<html><body><div><a href='/'>Site</a></div><{tag}>{inside}{links}</{tag}><div>tiny</div></body></html>"
    assert main_text.extract(page).split("\n") == [p.strip() for part in parts for p in part]


@pytest.mark.parametrize("content", [
    "<main class='has-sidebar'>{}</main>",
    "<article class='post comments-open'>{}</article>",
    "<div class='with-sidebar'><article class='post comments-open'>{}</article></div>",
    "<article>{}<article class='comment'><p>Nice!</p></article></article>",
    "<article class='post comments-open'>{}</article><article class='comment'><p>Nice!</p></article>",
    "<article class='post comments-open'>{}<div id='comments'><article class='comment-body'><p>Nice!</p></article></div></article>",
    "<div>{}</div><div id='comments'><article class='comment-body'><p>Nice!</p></article></div>",
])
@pytest.mark.parametrize("title", ["", "<div class='entry-header'><h1>Title</h1><div class='share'>Share</div></div>"])
def test_names_alone_take_out_no_article_and_no_title(content, title):
    # Made-up pages and reader comments.
    page = f"<html><body><header><h1>Site</h1></header>{content.format(title + f'<p>{"word " * 60}</p>')}<footer>end</footer></body></html>"
    assert main_text.extract(page).split("\n") == ["Title"] * bool(title) + [("word " * 60).strip()]


def test_formulas_and_literal_text_stay():
    # A made-up page.
    formula = "<math><semantics><mrow><mi>x</mi><mo>&lt;</mo><mn>1</mn></mrow><annotation>x &lt; 1</annotation></semantics></math>"
    page = f"<article><p>Let {formula} be.</p><xmp>a <b> &amp; c</xmp><p>{'word ' * 30}</p></article>"
    assert main_text.extract(page).split("\n")[:2] == ["Let x<1 be.", "a <b> &amp; c"]


@pytest.mark.parametrize("many", ["<div>{}</b>", "<div><b></i>", "<p><div><b>", "<b><h2>", "<li><i>", "</td>"])
def test_time_grows_with_the_page_and_not_its_square(many):
    # Made-up pages of stray and unclosed tags.
    from time import process_time
    start = process_time()
    assert main_text.extract(f"<article><p>text</p></article>{many * 100_000}").startswith("text")
    assert process_time() - start < 30


def test_posts_of_a_list_stay():
    # A made-up page.
    posts = "".join(f"<article class='post comments-open'><p>{word * 50}</p></article>" for word in ("one ", "two ", "six "))
    assert main_text.extract(f"<body><main>{posts}</main></body>").split() == ["one"] * 50 + ["two"] * 50 + ["six"] * 50


def test_classifier_knows_misspellings_of_held_out_texts():
    # Made-up insults, spelt differently in the texts that are held out.
    def sample(seeds, insult):
        labels = np.array([s % 3 == 0 for s in seeds]).astype(int)
        return pa.array([prose(s, 60) + (f" {insult}" * 2 if bad else "") for s, bad in zip(seeds, labels)]), labels
    model = subwords.train(*sample(range(600), "grumblefink"), 2)
    texts, labels = sample(range(1000, 1300), "grumblefinck")
    assert ((model.predict(texts)[:, 1] >= 0.5) == labels).mean() > 0.9


def test_as_many_unseen_texts_reach_the_cut_as_have_the_label():
    # Made-up insults that only some labelled texts hold, and some others too.
    def sample(seeds):
        labels = np.array([s % 8 == 0 for s in seeds]).astype(int)
        return pa.array([prose(s, 60) + " grumblefink" * (2 if bad and s % 3 else s % 40 == 1) for s, bad in zip(seeds, labels)]), labels
    (texts, labels), model = sample(range(5000, 7000)), subwords.train(*sample(range(2000)), 2, cut=0.7)
    chosen = model.predict(texts)[:, 1] >= 0.7
    assert 0.6 * labels.sum() < chosen.sum() < 1.5 * labels.sum() and chosen[labels == 1].mean() > 0.6


def test_classifier_learns_from_thousands_of_labels():
    assert toxicity.TRAINING_TEXTS >= 6_000


def test_labels_of_missing_documents_take_no_places(spark):
    docs = documents(spark, [prose(k, 40) + " bad" * 5 * (k % 2) for k in range(60)])
    labels = spark.range(900).selectExpr("id as doc_id", "cast(id % 2 as int) as toxic")
    some, own = (toxicity.fit_labels(docs, x, "toxic", 60) for x in (labels, labels.where("doc_id < 60")))
    assert own.buckets.any() and np.array_equal(some.buckets, own.buckets)


def test_pipeline_leaves_the_columns_of_documents_alone(spark, tmp_path):
    # Made-up documents and labels.
    import corpus_pipeline
    names = ["keys", "cell", "before", "part", "rate", "tokens", "chances", "copies", "toxic_score", "score", "node", "first_slot", "sort_key", "mixture_draw", "0"]
    texts = [prose(k, 40 + k % 50) + " nastyword" * 4 * (k % 4 == 0) for k in range(300)] + [prose(1, 41), prose(1, 41), None, ""]
    items = [prose(5000 + k, 60) for k in range(3)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts + items)], "doc_id long, text string")
    docs.withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names}).write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(300).selectExpr("id doc_id", "int(id % 4 = 0) toxic", "int(id % 3 > 0) quality").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in rows}
    assert len(rows) == len(ids) > 100 and all(r[name] == f"{name}{r['doc_id']}" for r in rows for name in names)
    assert all(r["text"] == (texts + items)[r["doc_id"]] for r in rows) and {r["shard"] for r in rows} == set(range(40))
    assert not ids & {300, 301, 304, 305, 306} and sum(k % 4 == 0 for k in ids if k < 300) < 10


def test_mixture_meets_its_targets(spark):
    good = subwords.train(pa.array([prose(k, 40) + " fine" * 9 * (k % 2) for k in range(300)]), np.arange(300) % 2, 2)
    docs = documents(spark, [prose(1000 + k, 40) + " fine" * 9 * (k % 3 == 0) for k in range(600)])
    rows = mixing.mix(docs, good, (0.4, 0.6)).collect()
    totals = np.sum([np.array(r["chances"]) * r["tokens"] * r["rate"] for r in rows], axis=0)
    assert len(rows) == 600 and abs(totals[1] / totals.sum() - 0.6) < 0.03
    assert all(r["copies"] in (0, 1) for r in rows)
