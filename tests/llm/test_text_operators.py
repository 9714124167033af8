"""Text operators against plain versions, exact round trips and labels; all texts are made up."""

import os
import struct

import numpy as np
import pytest

from cadenza.llm import attribution, contamination, importance, main_text, toxicity, unigram
from cadenza.llm.word_encoder import word_encoder

ODD_TEXTS = [None, "", " ", "  a", "a  ", "a   b", "x\n \ny", "it's 'twas a\n\nb ", "<|endoftext|> x", "é  b\tc 漢字 😀",
             "\n\n x", "don't  'say \t\t y's", "z" * 5000, "word " * 3000, "word " * 3000]
ODD_DOCS = [(i if i % 5 else None, t, "kept", i) for i, t in enumerate(ODD_TEXTS)]
ODD_SCHEMA = "doc_id long, text string, score string, hits int"


def test_page_text_leaves_out_what_is_not_the_article():
    page = ('<html><head><title>T</title></head><body><header class="site">Site</header><div class="menu"><a href=x>Home</a></div>'
            "<main><header><h1>Title words</h1><span>by X</span></header><p>First &amp; text &lt;b&gt; here  that\ngoes on.</p>"
            "<aside>not this</aside><form><label>Mail</label></form><p>Second <i>para</i>graph<br>more.</p>"
            '<div class="ad-slot">Buy now</div></main><section id="comments"><p>I loved it so much and more</p></section></body>')
    weights = main_text.learn_weights([])
    assert main_text.main_text(page, weights) == "Title words\nFirst & text <b> here that goes on.\nSecond paragraph more."
    assert [main_text.main_text(h, weights) for h in ("", "<nav><a>x</a></nav>", "plain", "<p>Cut <b>off")] == ["", "", "plain", "Cut off"]
    assert main_text.best_region([-1, 2, -1, 3, -9, 4]) == (1, 4) and main_text.best_region([-1, 0]) is None


@pytest.mark.parametrize("opening", ['<div class="content has-sidebar">', '<div class="post no-comments">', '<div class="post related-topic">',
                                     '<form action="/x">', '<div class="comments-open post">', '<div id="a"><section class="share">'])
@pytest.mark.parametrize("inner", ["{}", "<article>{}</article>"])
def test_wrappers_with_common_names_keep_the_article(opening, inner):
    text = "<h1>Title here</h1><p>An article that goes on for some words.</p><p>It ends here.</p>"
    page = (f'<body><div class="nav"><a href=x>Home</a> menu</div>{opening}{inner.format(text)}<div class="sidebar">Elsewhere</div>'
            '<div class="comments"><p>So true</p></div>' + ("</form>" if "form" in opening else "</div>") + "<footer>(c)</footer></body>")
    want = "Title here\nAn article that goes on for some words.\nIt ends here."
    assert main_text.main_text(page, main_text.learn_weights([])) == want


def test_long_comments_are_left_out():
    page = '<body><div class="post"><h1>Short</h1><p>Few words here.</p></div><div class="comments">' + "<p>much to say about it</p>" * 40 + "</div></body>"
    assert main_text.main_text(page, main_text.learn_weights([])) == "Short\nFew words here."


def test_pages_of_all_kinds(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<article><p>a b c</p></article>" * 2), (3, "u", "<div>" * 3000 + "deep text")]
    pages = spark.createDataFrame(rows, "page_id long, text string, html string")
    got = main_text.extract_main_text(pages, output="main").collect()
    assert [r.main for r in got] == ["", "", "a b c\na b c", "deep text"]
    assert main_text.extract_main_text(pages.limit(0), output="main").count() == 0


def test_word_encoder_equals_the_library():
    encoder = word_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [t or "" for t in ODD_TEXTS]
    for text, ids in zip(texts, encoder.encode(texts)):
        whole = encoder.splitter.encode(text, add_special_tokens=False)
        assert whole.ids == ids.tolist(), text[:40]
        assert encoder.lengths[ids].sum() == len(text.encode())


def test_tokens_are_allocated_to_sections(spark):
    ends = np.array([3, 5, 9, 10])  # tokens 0-3, 3-5, 5-9, 9-10
    assert attribution.allocate(ends, [(0, 4), (4, 9)]).tolist() == [2, 1, 1]  # 3-5 is a tie: the earlier one
    assert attribution.allocate(ends, [(0, 6), (6, 6), (6, 10)]).tolist() == [2, 0, 2, 0]
    docs = spark.createDataFrame(ODD_DOCS, ODD_SCHEMA)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    total = attribution.section_tokens(docs, path).groupBy().sum("n_tokens", "n_bytes").first()
    texts = [t or "" for t in ODD_TEXTS]
    assert list(total) == [sum(map(len, word_encoder(path).encode(texts))), sum(len(t.encode()) for t in texts)]


def _field(number, kind, data):
    head = bytes([(number << 3 | kind) & 127 | (128 if number > 15 else 0)]) + (bytes([number >> 4]) if number > 15 else b"")
    return head + (bytes([len(data) & 127 | 128, len(data) >> 7]) + data if kind == 2 else data)


def test_unigram_pieces_equal_the_sentencepiece_library():
    from sentencepiece import SentencePieceProcessor

    rng = np.random.default_rng(4)
    spans = sorted({"".join(rng.choice(list("abcé▁"), 1)) + "".join(rng.choice(list("abcé"), n)) for n in rng.integers(0, 5, 300)} | set("abcé▁"))
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{b:02X}>", 0.0, 6) for b in range(256)]
    pieces += [(s, -float(np.float32(rng.uniform(1, 9))), 1) for s in spans]
    model = b"".join(_field(1, 2, _field(1, 2, p.encode()) + _field(2, 5, struct.pack("<f", s)) + _field(3, 0, bytes([k]))) for p, s, k in pieces)
    model += _field(2, 2, _field(3, 0, b"\1") + _field(35, 0, b"\1"))  # unigram, byte fallback
    model += _field(3, 2, _field(1, 2, b"identity") + _field(3, 0, b"\1") + _field(4, 0, b"\0") + _field(5, 0, b"\1"))
    library = SentencePieceProcessor(model_proto=model)
    own = unigram.UnigramModel([p for p, *_ in pieces], [s for _, s, _ in pieces], 0, 3)
    texts = ["".join(rng.choice(list("abcé  x\n漢"), n)) for n in rng.integers(0, 60, 400)] + [" a", "a ", "", "  "]
    for text, ids in zip(texts, own.encode(texts)):
        assert ids.tolist() == library.encode(text), text
        assert own.decode(ids) == text
    for size in (unigram.LONG_WORD, 3000):
        text = "".join(rng.choice(list("abcé漢\n"), size))
        assert own.encode([text])[0].tolist() == library.encode(text)


def test_long_texts_without_spaces_are_cut_in_stretches(monkeypatch):
    model = unigram.unigram_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "".join(np.random.default_rng(5).choice(list("thequickbrownfoxéü漢字😀的是"), 2000))
    whole = model._viterbi_of_one(b" " + text.encode())
    assert model.decode(whole) == text
    monkeypatch.setattr(unigram, "STRETCH", 97)
    assert np.array_equal(model._viterbi_of_one(b" " + text.encode()), whole)


def test_pieces_of_odd_documents(spark):
    docs = spark.createDataFrame(ODD_DOCS, ODD_SCHEMA)
    got = unigram.encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).collect()
    assert all(r.restored for r in got) and got[0].piece_ids == [] and len(got) == len(ODD_TEXTS)


def test_benchmark_items_against_brute_force(spark):
    rng = np.random.default_rng(6)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choice(words, n))) for i, n in enumerate(rng.integers(3, 40, 30))]
    docs = []
    for i in range(60):
        text = list(rng.choice(words, rng.integers(0, 400)))
        item = items[i % 30][1].split()
        for _ in range(i % 3):
            item[rng.integers(len(item))] = "other"
        docs.append((i, " ".join(text + [w.upper() + "," for w in item] + text)))
    docs += [(None, docs[0][1]), (61, None), (62, ""), (63, items[0][1])]
    want = set()
    for d, text in docs:
        for i, item in items:
            n = min(5, len(item.split()))  # short items count as sequences of their own length
            a, b = (contamination.shingle_set(t or "", n) for t in (item, text))
            if a and len(a & b) / len(a) >= 0.8:
                want.add((d, i, len(a & b) / len(a)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items + [(98, None), (99, "?!"), items[3]], "item_id long, text string")
    assert {tuple(r) for r in contamination.contaminated(table, benchmark).collect()} == want and len(want) > 20
    clean = contamination.drop_contaminated(table.selectExpr("*", "1 AS hits"), benchmark)
    assert clean.columns == ["doc_id", "text", "hits"] and clean.count() == len(docs) - len({d for d, *_ in want})
    assert contamination.contaminated(table, benchmark.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    docs = spark.createDataFrame([(1, "before it, Red green BLUE! and much more after that"), (2, "red green and blue"), (3, "red green"),
                                  (4, "前の文章です。今日はとても良い天気ですね。次の文章です。"), (5, "今日は雨です"), (6, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red green blue"), (2, "今日はとても良い天気"), (3, "天気"), (4, "...")], "item_id long, text string")
    assert {tuple(r) for r in contamination.contaminated(docs, items).collect()} == {(1, 1, 1.0), (4, 2, 1.0), (4, 3, 1.0)}


def test_importance_resampling_keeps_what_looks_like_the_target(spark):
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("abcdefgh"), rng.integers(2, 8)))
    good = [" ".join(word() for _ in range(60)) + "." for _ in range(150)]
    poor = [" ".join(word() + "###" for _ in range(60)) for _ in range(30)] + [" ".join([word()] * 60) for _ in range(30)]
    rows = [(i, t, "x") for i, t in enumerate(good + poor)]
    docs = spark.createDataFrame(rows + [(None, None, None), (5000, "", None)], "doc_id long, text string, key string")
    labels = spark.createDataFrame([(i, int(i < 150), None) for i in range(0, 210, 2)] + [(None, 1, None)], "doc_id long, quality int, toxic int")
    kept = importance.resample(docs, importance.train_importance(docs, labels))
    assert kept.columns[:3] == docs.columns
    got = {r.doc_id for r in kept.collect() if r[-1]}
    assert got - {None, 5000} == set(range(150))
    everything = importance.resample(docs, importance.train_importance(docs, labels.limit(0)))
    assert all(r[-1] for r in everything.collect())


def test_kth_largest(spark, monkeypatch):
    monkeypatch.setattr(importance, "LAST_KEYS", 10)
    values = np.random.default_rng(1).standard_normal(3000).round(2).tolist()
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    for k in (1, 77, 3000):
        assert importance.kth_largest(keys, "key", k) == sorted(values, reverse=True)[k - 1]


def test_toxicity_on_held_out_and_disguised_insults(spark):
    rng = np.random.default_rng(9)
    word = lambda: "".join(rng.choice(["ra", "to", "mi", "lu", "en", "sha"], rng.integers(1, 4)))
    rows = []
    for i in range(600):
        text = [word() for _ in range(30)]
        if i % 4 == 0:
            text[rng.integers(30)] = str(rng.choice(["blorgface", "zukkwit"]))  # invented insults
        rows.append((i, " ".join(text), None))
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.train_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs.filter("doc_id >= 400"), model).collect()
    assert all((r.toxicity >= 0.3) == (r.doc_id % 4 == 0) for r in scored)
    texts = ["ra to b l o r g f a c e mi", "ra blo*rg*face to", "zukk-wit", "bl0rgf4ce", "blorgxface", "to " + "x".join("blorgface"), "zqupkykzwaibt", "ra to mi", "rxaxtxoxmxi", ""]
    assert (model.scorer()(texts) >= 0.3).tolist() == [True] * 7 + [False] * 3
    odd = toxicity.score_toxicity(spark.createDataFrame(ODD_DOCS, ODD_SCHEMA), model).collect()
    assert len(odd) == len(ODD_DOCS) and all(0 <= r.toxicity <= 1 for r in odd)


@pytest.mark.parametrize("labels", [[], [(1, 1)], [(1, 0), (None, 1)]])
def test_toxicity_with_labels_of_one_kind(spark, labels):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    model = toxicity.train_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert all(0 <= r.toxicity <= 1 for r in toxicity.score_toxicity(docs, model).collect())
