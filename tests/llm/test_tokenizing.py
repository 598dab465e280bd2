import os

import pyarrow
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablecare.errors import ConfigurationError
from tablecare.llm.tokenizing import TOKENIZER_DIR_ENV_VAR, Encoder, TokenizerFile
from tests.llm.corpus import make_edge_case_rows, prose
from tests.support import to_multiset

EDGE_CASE_FRAGMENTS = [
    *"ab1 ,.'sé×я中😀\n\t\r\x0b\x1c\x85\u00a0\u2003\u3000\u0301",
    "  ",
    "'ll",
    "<|endoftext|>",
]
edge_case_texts = st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map(
    "".join
)


def encode_all(encoder, texts):
    ids, offsets = encoder.encode(pyarrow.array(texts, pyarrow.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@settings(max_examples=500)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=1, max_size=5))
def test_piecewise_encoding_matches_full_text_tokenization(tokenizer, plain_ids, texts):
    assert encode_all(tokenizer.encoder(), texts) == list(map(plain_ids, texts))


def test_encodes_all_two_byte_characters_at_line_and_sentence_boundaries(
    tokenizer, plain_ids
):
    texts = [
        f'a\n{char}b\n {char}..\n\n{char}," 1{char}.)\n{char}'
        for char in map(chr, range(0x800))
    ]
    assert encode_all(tokenizer.encoder(), texts) == list(map(plain_ids, texts))


def test_cache_eviction_does_not_change_token_ids(tokenizer, plain_ids):
    encoder = Encoder(tokenizer.definition, remembered_pieces=50)
    for seed in range(5):
        assert encode_all(encoder, [prose(seed, 300)]) == [plain_ids(prose(seed, 300))]


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    word_bpe = TokenizerFile.read(
        os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], "word_bpe_49k.json")
    )
    texts = ["Hello,  World.", "", " ", prose(1, 50)]
    expected = Tokenizer.from_str(word_bpe.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_all(word_bpe.encoder(), texts) == [
        encoding.ids for encoding in expected
    ]


def test_token_count_column_handles_edge_case_texts(odd_docs, tokenizer, plain_ids):
    token_counts = odd_docs.select("doc_id", tokenizer.token_count("text"))
    assert to_multiset(token_counts) == to_multiset(
        [(doc_id, len(plain_ids(text))) for doc_id, text in make_edge_case_rows()]
    )


def test_malformed_bytes_count_as_replacement_characters(spark, tokenizer, plain_ids):
    # The text deliberately contains invalid UTF-8 (0xFF).
    malformed_docs = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    assert malformed_docs.select(tokenizer.token_count("text")).first()[0] == len(
        plain_ids("a\ufffdb")
    )


def test_read_raises_when_no_tokenizer_is_configured(monkeypatch):
    monkeypatch.delenv(TOKENIZER_DIR_ENV_VAR)
    with pytest.raises(ConfigurationError):
        TokenizerFile.read()
