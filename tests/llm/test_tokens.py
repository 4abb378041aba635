"""Encoding, decoding and the token store against the tokenizers library, text by text."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from walletguard.llm import bpe, token_store
from walletguard.llm.staging import shared_path

PIECES = ["a", "the", "ing", " ", "  ", "\n", "\n\n", "\t", " \n", "<|endoftext|>", "<|end", "'s", "'", "1", "23", "é", "日本", "!", "==", "aaaa", "\r\n", "\x1c",
          "\x85", "՘", "\U000107bb", "я"]


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with runs of white space, special tokens and rare scripts."""
    pick = random.Random(1)
    return ["", None, "a" * 5000, "word " * 3000, *("".join(pick.choice(PIECES) for _ in range(pick.randint(1, 14))) for _ in range(800))]


def packed(library, text, end=()):
    return np.array([*library.encode(text or "", add_special_tokens=False).ids, *end], "<u4").tobytes()


def test_ids_and_decoded_text_equal_the_library(spark, tokenizer_file, library, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in bpe.encode_documents(docs, tokenizer_file, decoded="back").collect():
        assert bytes(r.token_ids) == packed(library, r.text)
        assert r.back == (r.text or "")


def test_last_stage_decodes_its_ids(spark, tokenizer_file, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    coded = corpus_pipeline.tokenise(spark, docs, "")
    assert coded.columns == ["doc_id", "token_ids", "lossless"]
    assert coded.where("lossless").count() == len(texts)


def test_new_columns_replace_those_of_the_same_name(spark, tokenizer_file):
    docs = spark.createDataFrame([(1, "a b", "old")], "doc_id long, text string, token_ids string")
    assert bpe.encode_documents(docs, tokenizer_file).dtypes == [("doc_id", "bigint"), ("text", "string"), ("token_ids", "binary")]


def test_store_gives_back_every_document_in_id_order(spark, tokenizer_file, library, texts):
    folder = shared_path(spark, "store")
    docs = spark.createDataFrame([(7 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    token_store.write_tokens(docs, folder, tokenizer_file, end_id=2)
    start = 0
    for i, r in enumerate(token_store.read_tokens(spark, folder).orderBy("doc_id").collect()):
        assert (r.doc_id, r.start, bytes(r.token_ids)) == (7 * i, start, packed(library, texts[i], [2]))
        start += r.n_tokens
    assert bytes(token_store.read_document(spark, folder, 14).first().token_ids) == packed(library, texts[2], [2])


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    folder = shared_path(spark, "store")
    token_store.write_tokens(docs, folder, tokenizer_file, end_id=2)
    assert token_store.read_tokens(spark, folder).count() == 0
    assert bpe.encode_documents(docs, tokenizer_file).count() == 0
