import hashlib
import random
import time

from tokenizers import Tokenizer

from storelens.llm.packing import word_vocabulary
from storelens.llm.word_pieces import WordPieces, decode_ids, encode_documents, encode_texts
from storelens.sources.tables import load_table

# Texts made up for the test.
ODD = [None, "", "  ", "Don't we'll   STOP'S", "a b\x1cc\td\r\ne", "<|endoftext|> x<|endoftext|>y<|startoftext|>", "naïve É é 100km/h it's2",
       "Ünï%%% the,and", "same", "same", "ΑΣ ΣΑΣ.", "x́ ́y", "İstanbul ǅ ﬁ", "漢字かな 한국어", "👩‍👩‍👧 ​\x00\x07", "a" * 300, "ab" * 5000, "word " * 9000]


def test_ids_and_decoded_text_equal_the_library(spark):
    library = Tokenizer.from_file(word_vocabulary())
    df = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(ODD)], "doc_id long, text string, ids int, decoded string")
    encoded = encode_texts(df, word_vocabulary())
    rows = {r.doc_id: r for r in encoded.withColumn("again", decode_ids(word_vocabulary())("ids")).collect()}
    assert len(rows) == len(ODD) and all(r.again == r.decoded for r in rows.values())
    for k, text in enumerate(ODD):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert rows[k].ids == ids, text
        assert rows[k].decoded == library.decode(ids, skip_special_tokens=False), text


def test_random_letters_equal_the_library():
    library, words, rng = Tokenizer.from_file(word_vocabulary()), WordPieces(word_vocabulary()), random.Random(5)
    texts = ["".join(rng.choices("aeinorst'é1Σ .-ñ中", k=rng.randint(1, 40))) for _ in range(3000)]
    texts += ["".join(rng.choices("aeinorst", k=k)) for k in range(1, 200)]
    for text, ids in zip(texts, words.encode(texts), strict=True):
        assert memoryview(ids).cast("i").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_a_word_ten_times_as_long_takes_about_ten_times_as_long():
    words, rng = WordPieces(word_vocabulary()), random.Random(6)
    taken = []
    for size in (20_000, 200_000):
        text = "".join(rng.choices("etaoinshr", k=size))
        start = time.process_time()
        list(words.encode([text]))
        taken.append(time.process_time() - start)
    assert taken[1] < 40 * taken[0]


def test_every_document_of_a_folder(spark, sf_small):
    library = Tokenizer.from_file(word_vocabulary())
    rows = {r.doc_id: r for r in encode_documents(spark, sf_small).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for doc in load_table(spark, sf_small, "documents").collect():
        ids = library.encode(doc.text or "", add_special_tokens=False).ids
        want = (len(ids), sha(" ".join(map(str, ids))), sha(library.decode(ids, skip_special_tokens=False)))
        assert (rows[doc.doc_id].n_tokens, rows[doc.doc_id].ids_sha256, rows[doc.doc_id].decoded_sha256) == want


def test_empty_table(spark):
    assert encode_texts(spark.createDataFrame([], "doc_id long, text string"), word_vocabulary()).collect() == []
