"""Token shards and archive audits: exact round trips, and damage that must be found."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cadenza.llm import fixity, token_store
from cadenza.llm.word_encoder import word_encoder

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_token_store_round_trip(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_store, "partitions_for", lambda *_: 4)
    texts = [f"text number {i} " * (i % 9) for i in range(200)] + [None, "last"]
    rows = [(i * 7 % 1000 if i != 50 else None, t) for i, t in enumerate(texts)] + [(7, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    store = token_store.write_tokens(docs, f"file:{tmp_path}/store", TOKENIZER, end_id=0)
    index = store.index(spark)
    got = token_store.with_corpus_start(token_store.read_documents(index, store.folder), index).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) for r in got[:-1])]).tolist()
    want = sorted((i or -1, [*word_encoder(TOKENIZER).encode([t or ""])[0].tolist(), 0]) for i, t in rows)
    assert sorted((r.doc_id or -1, r.ids) for r in got) == want
    one = token_store.read_documents(index.filter("doc_id = 14"), store.folder, lambda ids: (len(ids),), "n long").collect()
    assert [(r.doc_id, r.n) for r in one] == [(14, len(dict(want)[14]))]


def test_encoder_equals_the_library():
    texts = ["x <|endoftext|> y", "a  <|endoftext|>b", "<|endoftext|>", "", "it's  two\n lines ", "naïve 日本語  x", "a <|endoftext| b"]
    library = Tokenizer.from_file(TOKENIZER)
    for some in (texts, texts[4:], texts[:1], []):
        want = [e.ids for e in library.encode_batch(some, add_special_tokens=False)]
        assert [ids.tolist() for ids in word_encoder(TOKENIZER).encode(some)] == want


def test_damaged_frame_is_reported(spark, tmp_path):
    docs = spark.createDataFrame([(1, "some words to store"), (2, "more")], "doc_id long, text string")
    store = token_store.write_tokens(docs, f"file:{tmp_path}/store", TOKENIZER)
    path = next(p for p in (tmp_path / "store").iterdir() if p.suffix == ".zst")
    data = bytearray(path.read_bytes())
    data[len(data) - 12] ^= 1  # the last frame's checksum
    path.write_bytes(data)
    with path.open("rb") as file:
        file_size = os.path.getsize(path)
        file_like = type("File", (), {"size": lambda s: file_size, "seek": lambda s, n: file.seek(n), "read": lambda s, n: file.read(n)})()
        reader = token_store.ShardReader(file_like)
        assert len(reader.ids(0))
        with pytest.raises(ValueError):
            reader.ids(1)


def test_audit_locates_damage(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(fixity, "partitions_for", lambda *_: 3)
    rows = [(f"http://h/{i:04d}", f"<p>page {i}</p>" * (i % 40)) for i in range(500)] + [(None, None), ("http://h/0001", "x")]
    first, second = tmp_path / "one", tmp_path / "two"
    index = fixity.write_archives(spark.createDataFrame(rows, "url string, html string"), f"file:{first}")
    second.mkdir()
    files = {r.archive: r.file for r in index.select("archive", "file").distinct().collect()}
    for name in files.values():
        (second / name).write_bytes((first / name).read_bytes())
    same = fixity.audit(spark, index, f"file:{first}", f"file:{second}")
    assert same.count() == 0
    archive, name = sorted(files.items())[1]
    with (first / name).open("rb") as file:
        spots = list(fixity.stored_records(file))
    data = bytearray((first / name).read_bytes())
    assert len(spots) == index.filter(index.archive == archive).count()
    assert b"WARC-Target-URI" in zlib.decompress(data[:spots[0][1]], 31)
    for k in (5, 77):
        data[spots[k][0] + spots[k][1] // 2] ^= 255
    (second / name).write_bytes(data[:spots[-1][0]])  # the last record is gone
    found = fixity.audit(spark, index, f"file:{first}", f"file:{second}").collect()
    assert {(r.archive, r.position, r.damage) for r in found} == {
        (archive, 5, "changed"), (archive, 77, "changed"), (archive, len(spots) - 1, "missing in second")}

    data = bytearray((first / name).read_bytes())
    data[spots[60][0] + spots[60][1] // 2] ^= 255
    (second / name).write_bytes(data[:spots[40][0]] + data[spots[41][0]:])  # a lost record, and a changed one behind it
    found = fixity.audit(spark, index, f"file:{first}", f"file:{second}").collect()
    assert {(r.position, r.damage) for r in found if r.damage != "moved"} == {(40, "missing in second"), (60, "changed")}
    assert {r.position for r in found if r.damage == "moved"} == set(range(41, len(spots))) - {60}
    back = fixity.audit(spark, index, f"file:{second}", f"file:{first}").collect()
    assert {(r.position, r.damage) for r in back if r.damage != "moved"} == {(40, "missing in first"), (59, "changed")}
