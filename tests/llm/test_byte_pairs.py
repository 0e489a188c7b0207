"""Byte-pair encoding against the public tokenizers library, and the way back to the text."""

from __future__ import annotations

import hashlib
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from tillroll.llm import byte_pairs

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), byte_pairs.VOCABULARY_FILE)
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="no vocabulary file")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def vocabulary():
    with open(PATH, encoding="utf-8") as file:
        return byte_pairs.Vocabulary(file.read())


def _ids(encoder, texts):
    return [memoryview(p).cast("i").tolist() for p in encoder(texts)]


def test_tokens_equal_the_library_on_odd_texts(vocabulary, library):
    # Made up for the test: runs of one letter, contractions, control characters, many scripts, a special token.
    texts = ["", " ", "aaaaaaa aaaa", "don't we'll I'M 'sock", "a  b   \n\n c\t", "x²½ 12٣ ½", "naïve café Œuvre ßẞ", "\x1c\x1d\x85\xa0  x",
             "日本語 текст עברית ไทย 👩‍👩‍👧 ͸\U0003fc3b", "a<|endoftext|> b <|endoftext|><|endoftext|>", "<|endoftext", "_a_b__ --x", "\x00\x7f­", "ab" * 20_000]
    pick = random.Random(5)
    letters = [*" '  \nstaeéß1²!_.-", "’", " ", "я", "<|endoftext|>"]
    texts += ["".join(pick.choices(letters, k=pick.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(pick.choices(byte_pairs.SETTLED, k=30)) for _ in range(2000)]
    got = _ids(byte_pairs.Encoder(vocabulary), texts)
    want = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [t for t, a, b in zip(texts, got, want) if a != b] == []


def test_a_full_memory_changes_nothing(vocabulary, monkeypatch):
    texts = [" ".join(random.Random(i).choices(["tea", "cup", "kettle", "unwritten", "spoon"], k=9)) for i in range(50)]
    whole = _ids(byte_pairs.Encoder(vocabulary), texts)
    monkeypatch.setattr(byte_pairs, "WORDS_KEPT", 3)
    monkeypatch.setattr(byte_pairs, "INDEXED_BYTES", 4)
    encoder = byte_pairs.Encoder(vocabulary)
    assert [_ids(encoder, [t])[0] for t in texts] == whole


def test_columns_go_through_and_tokens_spell_the_text(spark, library):
    shared = byte_pairs.read_vocabulary(spark, PATH)
    rows = [(1, "tea for two", "x"), (2, None, None), (2, "", "y"), (3, "größer 🫖", "z"), (3, "größer 🫖", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string")
    encoded = byte_pairs.with_tokens(docs, shared)
    assert encoded.columns == ["doc_id", "text", "tokens"]
    back = byte_pairs.with_text(encoded, shared, into="again").collect()
    assert [(r.text or "") == r.again for r in back] == [True] * 5
    assert [r.tokens for r in back] == [library.encode(t or "", add_special_tokens=False).ids for _, t, _ in rows]
    assert not byte_pairs.with_text(byte_pairs.with_tokens(docs.limit(0), shared), shared).count()
    broken = spark.createDataFrame([([library.encode("é").ids[0], 162, None, 99_999_999, -5],), (None,)], "tokens array<int>")
    assert [r.text for r in byte_pairs.with_text(broken, shared).collect()] == [library.decode([library.encode("é").ids[0], 162], skip_special_tokens=False), ""]


def test_every_document_matches_the_library(spark, folder, library):
    got = {r.doc_id: tuple(r)[1:] for r in byte_pairs.document_tokens(spark, folder).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    for doc in docs[:400]:
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        assert got[doc.doc_id] == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False)))
    assert len(got) == len({d.doc_id for d in docs})


def test_other_vocabularies_are_refused():
    with open(PATH, encoding="utf-8") as file:
        whole = json.load(file)
    whole["model"]["merges"] = whole["model"]["merges"][::-1]
    with pytest.raises(ValueError):
        byte_pairs.Vocabulary(json.dumps(whole))
