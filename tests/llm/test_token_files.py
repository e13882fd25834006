"""Tests for token file round trips, random access and task retries."""

import pyarrow as pa
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

from seatlake.llm import encoding, token_files
from seatlake.llm.token_files import TokenFile, audit_token_files, write_token_files
from tests.llm import plain
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import assert_rows

TEXTS = [generate_text(seed, seed % 40) for seed in range(60)]


def test_sequences_are_zero_copy_and_match_tokenized_corpus(spark, tmp_path):
    vocab_path = plain.get_vocabulary_path("byte_bpe_50k.json")
    eos_id = 70_000
    manifest_df = write_token_files(
        create_documents_df(spark, TEXTS),
        str(tmp_path / "a b"),
        vocab_path,
        eos_id,
        sequence_length=32,
    )
    actual_ids = []
    tokenizer = Tokenizer.from_file(vocab_path)
    for part in manifest_df.orderBy("part").collect():
        allocated_before = pa.total_allocated_bytes()
        token_file = TokenFile(part.path)
        assert pa.total_allocated_bytes() <= allocated_before
        assert (len(token_file), len(actual_ids)) == (part.n_sequences, part.start)
        for ids, mask in token_file:
            assert len(ids) == len(mask) == 32 and not ids.flags.owndata
            actual_ids += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert actual_ids == [
        token
        for text in TEXTS
        for token in (*tokenizer.encode(text, add_special_tokens=False).ids, eos_id)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(
            create_documents_df(spark, TEXTS), str(tmp_path / "a b"), vocab_path, eos_id
        )


def test_manifest_excludes_failed_attempts_and_documents_can_span_batches(
    spark, tmp_path, monkeypatch
):
    original_write_file = token_files._write_file
    original_chunks = token_files.chunks

    def write_and_fail_first_attempt(*args):
        counts = original_write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("machine lost")
        return counts

    monkeypatch.setattr(token_files, "_write_file", write_and_fail_first_attempt)
    monkeypatch.setattr(
        token_files, "chunks", lambda batches: original_chunks(batches, 100)
    )
    monkeypatch.setattr(encoding, "MEMO_IDS", 200)
    monkeypatch.setattr(encoding, "MEMO_SLOTS", 16)
    manifest_df = write_token_files(
        create_documents_df(spark, TEXTS),
        str(tmp_path),
        plain.get_vocabulary_path(),
        2,
        16,
        by_word=True,
    )
    assert len(list(tmp_path.glob("*.arrows"))) == 2 * manifest_df.count()
    assert_rows(
        audit_token_files(manifest_df), plain.tokenize_documents(list(enumerate(TEXTS)))
    )


def test_by_word_mode_rejects_tokenizer_that_encodes_whitespace(spark, tmp_path):
    with pytest.raises(ValueError, match="white space"):
        write_token_files(
            spark.range(0),
            str(tmp_path),
            plain.get_vocabulary_path("byte_bpe_50k.json"),
            0,
            by_word=True,
        )
