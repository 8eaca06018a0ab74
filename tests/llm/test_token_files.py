import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tally.llm import id_coder, token_files


def test_coded_ids_come_back():
    rng = np.random.default_rng(5)
    repeats = np.tile(rng.integers(0, 900, 700), 20)
    for ids in (np.zeros(1, int), np.zeros(5000, int), rng.integers(0, 3, 17), rng.integers(0, 40000, 9000), rng.zipf(1.3, 20000) % 5000, repeats):
        alphabet, dense, counts = np.unique(ids, return_inverse=True, return_counts=True)
        for block in (7, 1000, id_coder.BLOCK_IDS):
            blocks = id_coder.encode_blocks(dense, id_coder.shares(counts), block)
            assert (alphabet[id_coder.decode_blocks(blocks, len(ids), id_coder.shares(counts), block)] == ids).all()
    assert sum(map(len, id_coder.encode_blocks(dense, id_coder.shares(counts)))) < len(ids)  # repeated ids cost less than a byte


def odd_texts():
    """Made-up texts: control characters, marks and end tokens typed out, foreign scripts, very long words and texts."""
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgiklmnorstuéß") for _ in range(rng.randrange(1, 12)))
    texts = [None, "", " ", "\n\n \t", "a<|endoftext|>b <|endoftext|> c", "mark \x01 here\x01too", "ΣΑΣ ΟΔΟΣ.\x1cx\x85y　z", "don't DON'T 12 34ab ½ ﬁ é ́x", "x" * 30000]
    return texts + [" ".join(word() for _ in range(rng.choice([3, 40, 400]))) for _ in range(60)] + ["".join(rng.choice([word(), " ", "\n", "!?"]) for _ in range(90000))]


@pytest.mark.parametrize("run", [50, token_files.RUN_IDS])
def test_files_hold_what_the_tokenizer_gives(spark, workdir, monkeypatch, run):
    monkeypatch.setattr(token_files, "RUN_IDS", run)
    texts, file = odd_texts(), token_files.read_tokenizer()
    rows = [(i * 7 % 71, text, "extra") for i, text in enumerate(texts)] + [(3, "twice", "x"), (3, "twice", "x"), (None, "no key", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").repartition(5)
    path = os.path.join(workdir, "ids")
    token_files.write_token_files(docs, path, file, 2)
    got = sorted(((r.start, r.doc_id, r.n_tokens, bytes(r.ids)) for r in token_files.read_token_files(spark, path).collect()))
    tokenizer, start = Tokenizer.from_str(file.decode()), 0
    for (at, key, n, ids), (own, text, _) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1])), strict=True):
        wanted = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (at, key, n) == (start, own, len(wanted)) and ids == np.array(wanted, "<u4").tobytes()
        start += n


def test_a_damaged_block_is_noticed(spark, workdir):
    path, broken = os.path.join(workdir, "ids"), os.path.join(workdir, "broken")
    token_files.write_token_files(spark.createDataFrame([(1, "one two three four")], "doc_id long, text string"), path, token_files.read_tokenizer(), 2)
    runs = spark.read.parquet(path).selectExpr("* EXCEPT (checksums)", "transform(checksums, c -> c + 1) AS checksums")
    runs.write.parquet(broken)
    with pytest.raises(Exception, match="damaged"):
        token_files.read_token_files(spark, broken).collect()


def test_empty_table(spark, workdir):
    path = os.path.join(workdir, "ids")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, token_files.read_tokenizer(), 2)
    assert token_files.read_token_files(spark, path).count() == 0


@pytest.mark.parametrize("words, chars", [(30, 1 << 26), (400, 1 << 26), (400, 50)])
def test_forgotten_words_are_learned_again(monkeypatch, words, chars):
    monkeypatch.setattr(token_files, "KNOWN_WORDS", words)
    monkeypatch.setattr(token_files, "KNOWN_CHARS", chars)
    file, texts = token_files.read_tokenizer(), [text or "" for text in odd_texts()]
    plain, known = Tokenizer.from_str(file.decode()), token_files.WordTokenizer(file, 2)
    for first in [*range(0, len(texts), 5)] * 2:
        ids, lengths = known.encode(texts[first : first + 5])
        assert [own.tolist() for own in np.split(ids, np.cumsum(lengths)[:-1])] == [plain.encode(text, add_special_tokens=False).ids + [2] for text in texts[first : first + 5]]


def test_forms_of_a_word_pass_the_tokenizer_once(monkeypatch):
    file, passed = token_files.read_tokenizer(), []
    plain, known = Tokenizer.from_str(file.decode()), token_files.WordTokenizer(file, 2)
    ids = known._ids
    monkeypatch.setattr(known, "_ids", lambda texts: passed.extend(texts) or ids(texts))
    text = "Früher, FRÜHER früher). It's İt ǅ ẞa x́, Ⱥb; a.b don't' end<| |>"
    found, lengths = known.encode([text, "früher!", ""])
    expected = [[*plain.encode(t, add_special_tokens=False).ids, 2] for t in (text, "früher!", "")]
    assert found.tolist() == sum(expected, []) and lengths.tolist() == list(map(len, expected))
    assert " ".join(passed).lower().count("früher") == 1


def test_a_repeated_word_is_looked_up_once():
    class Counting(token_files.WordTokenizer):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    known = Counting(token_files.read_tokenizer(), 2)
    ids, lengths = known.encode(["one two Two, " * 1000] * 3)
    assert lengths.tolist() == [4001] * 3 and len(ids) == 12003
    assert known.looked_up < 10


def test_every_latin_letter_and_white_space_gives_the_ids_of_the_whole_text():
    file = token_files.read_tokenizer()
    letters = [chr(code) for code in range(0x21, 0x250) if chr(code).strip()]
    texts = [f"{a} b{a} {a}b, {a}{a.upper()}{a.lower()}! H{a}̱" for a in letters] + [f"one{space}Two.{space}{space}́x" for space in " \t\n\v\f\r\x1c\x85\xa0　"]
    plain, known = Tokenizer.from_str(file.decode()), token_files.WordTokenizer(file, 2)
    ids, lengths = known.encode(texts)
    for text, own in zip(texts, np.split(ids, np.cumsum(lengths)[:-1]), strict=True):
        assert own.tolist() == [*plain.encode(text, add_special_tokens=False).ids, 2], text


def test_a_normalizer_that_changes_lower_case_letters_is_kept():
    spec = json.loads(token_files.read_tokenizer())
    spec["normalizer"]["normalizers"] += [{"type": "NFD"}, {"type": "StripAccents"}]
    file, text = json.dumps(spec).encode(), "Früher été, ÉTÉ ete"
    ids, _ = token_files.WordTokenizer(file, 2).encode([text])
    assert ids.tolist() == [*Tokenizer.from_str(file.decode()).encode(text, add_special_tokens=False).ids, 2]
