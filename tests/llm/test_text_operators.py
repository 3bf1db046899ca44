"""Operators on whole texts, against plain Python or the tokenizers library."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postflow.llm import bpe, idcoder, idfiles, lines, lmscore, toxicity
from postflow.llm.queries import vocabulary_file
from postflow.llm.textbytes import Texts, span_hashes
from postflow.session import run_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = ["", None, " ", "a", "it's we'll <|endoftext|> x", "x" * 5000, "日本語 🙂👍🏽\n\n é  ", "a b c d a b c d\n\na b c d", "\x1c\x85 1½²"]


@pytest.fixture(scope="module")
def definition():
    return vocabulary_file()


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "clash") for i, t in enumerate(ODD)] + [(1, None, None), (None, "no id", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


def test_words_and_lines_equal_plain_splits():
    texts = Texts.of(ODD)
    starts, ends, owner = texts.words()
    got = [(int(o), bytes(texts.data[a:b]).decode()) for a, b, o in zip(starts, ends, owner)]
    assert got == [(i, w) for i, t in enumerate(ODD) for w in WORD.findall(t or "")]
    starts, ends, owner = texts.lines()
    got = [(int(o), bytes(texts.data[a:b]).decode()) for a, b, o in zip(starts, ends, owner)]
    assert got == [(i, line) for i, t in enumerate(ODD) for line in (t or "").split("\n")]


def test_equal_words_have_equal_hashes_and_others_do_not():
    words = [f"{a}{b}" for a in "abcxyz" for b in range(300)] + ["ab", "ba", "ab"]
    texts = Texts.of([" ".join(words)])
    starts, ends, _ = texts.words()
    assert len(set(span_hashes(texts.data, starts, ends).tolist())) == len(set(words))


def test_ids_and_texts_equal_the_library(definition):
    ours, library = bpe.BytePairTokenizer(definition), Tokenizer.from_str(definition)
    texts = [t or "" for t in ODD] + ["".join(map(chr, range(1, 0x3000)))]
    for text, ids in zip(texts, ours.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert ours.decode(ids) == text


def test_encoding_odd_rows(spark, odd, definition):
    found = bpe.decode_documents(bpe.encode_documents(odd, definition), definition).collect()
    assert sorted(r.text for r in found) == sorted([*(t or "" for t in ODD), "", "no id"])
    assert bpe.encode_documents(odd.limit(0), definition).count() == 0


@pytest.mark.parametrize("sizes", [[], [0], [1], [5, 0, 3000], [70_000]])
def test_id_blocks_round_trip_and_notice_damage(sizes):
    chance = np.random.default_rng(1)
    documents = [np.minimum(chance.geometric(0.001, n), 50_000).astype(np.uint32) for n in sizes]
    block = idcoder.encode_block(documents, 50_257)
    assert [d.tolist() for d in idcoder.decode_block(block, 50_257)] == [d.tolist() for d in documents]
    if sizes:
        with pytest.raises(idcoder.DamagedBlock):
            idcoder.decode_block(block[:-1] + bytes([block[-1] ^ 1]), 50_257)


def test_id_files_hold_every_document_in_order(spark, definition):
    texts = {i: "word " * (i % 7) + str(i) for i in range(60)}
    folder = run_folder(spark, "id-files")
    idfiles.write_ids(spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3), definition, folder)
    library, start = Tokenizer.from_str(definition), 0
    for row in sorted(idfiles.read_ids(spark, folder, 50_257).collect()):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert (row.start, ids) == (start, library.encode(texts.pop(row.doc_id)).ids + [0])
        start += len(ids)
    assert not texts


def test_ids_of_pieces_equal_the_library(definition):
    # Texts made up for this test: characters at which a piece may or may not begin.
    characters = [*"aZéß×µŉ1½²\n\t\x0b\r\x1c\x1f\x7f\x85\xa0\u1680\u2003\u2028\u3000'!#日、🙂\u0301Ж™", "'re", "<|endoftext|>", "<|", "|>", *"    "]
    chance = np.random.default_rng(4)
    texts = [*ODD, *("".join(chance.choice(characters, n)) for n in chance.integers(0, 30, 5000))]
    library, encoder = Tokenizer.from_str(definition), idfiles.PieceEncoder(definition)
    for text, ids in zip(texts, encoder.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_a_word_is_encoded_once_whatever_marks_follow_it(definition):
    encoder, asked = idfiles.PieceEncoder(definition), []
    ask = encoder._ask
    encoder._ask = lambda pieces: asked.extend(pieces) or ask(pieces)
    for text in ["A word, a word. A word!", "A word? a word###"]:
        encoder.encode(pa.array([text]))
    assert sorted(asked) == sorted([b"A", b" A", b" a", b" word", b",", b".", b"!", b"?", b"###"])


def test_line_counts_equal_brute_force():
    found = lines.Measured(Texts.of(ODD))
    for i, text in enumerate(ODD):
        words = WORD.findall(text or "")
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        repeats = {j + k for j, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        rows = (text or "").split("\n")
        copies = sum(bool(WORD.search(row)) and row in rows[:j] for j, row in enumerate(rows))
        assert found.n_words[i] == len(words)
        assert found.word_chars[i] == sum(map(len, words))
        assert found.n_repeat_words[i] == len(repeats)
        assert found.n_dup_lines[i] == copies


def test_line_field_decodes_the_best_sequence():
    field = lines.LineField(np.arange(lines.N_FEATURES) - 3.5, np.array([[0.5, -0.5], [-1.0, 1.0]]))
    features = np.random.default_rng(2).standard_normal((9, lines.N_FEATURES))
    owner = np.array([0, 0, 0, 0, 1, 2, 2, 2, 2])
    label = field.decode(features, owner)

    def value(labels, x):
        return sum(y * (f @ field.weights) for y, f in zip(labels, x)) + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))

    for text in range(3):
        x, got = features[owner == text], label[owner == text].tolist()
        every = [[n >> k & 1 for k in range(len(x))] for n in range(1 << len(x))]
        assert value(got, x) == pytest.approx(max(value(y, x) for y in every))


def test_line_field_learns_to_tell_junk():
    good, junk = "A line of plain words stands here.\nAnd one more of them.", "buy | now | ### | $$$\nbuy | now | ### | $$$"
    texts = Texts.of([good, junk])
    found = lines.Measured(texts)
    field = lines.LineField.fit([(found.features[found.owner == i], 1 - i) for i in (0, 1)] * 20)
    assert field.decode(found.features, found.owner).tolist() == [1, 1, 0, 0]


def test_partial_matching_gives_probabilities_that_sum_to_one():
    contexts = np.array([0x000061, 0x006162, 0x616200, 0x006163])
    model = lmscore.PartialMatching(contexts, np.array([3, 2, 2, 1]))
    assert np.allclose((10.0 ** model.table.astype(float)).sum(1), 1, atol=1e-4)
    seen, new = model.score(Texts.of(["ab", "zq"]))
    assert seen > new


def _plain_partial_matching(learned, text):
    """log10 probability of a text, byte by byte, from contexts of five bytes down to none."""
    spelled = lambda t: bytes(5) + (t or "").encode().lower() + b"\0"
    seen = {}
    for data in map(spelled, learned):
        for i in range(5, len(data)):
            for size in range(6):
                seen.setdefault(data[i - size : i], Counter())[data[i]] += 1
    data, total = spelled(text), 0.0
    for i in range(5, len(data)):
        refused, chance = set(), 1.0
        for size in range(5, -1, -1):
            counts = {b: n for b, n in seen.get(data[i - size : i], {}).items() if b not in refused}
            whole = sum(counts.values()) + len(counts)
            if data[i] in counts:
                chance *= counts[data[i]] / whole
                break
            chance *= len(counts) / whole if counts else 1
            refused |= set(counts)
        else:
            chance /= 256 - len(refused)
        total += math.log10(chance)
    return total


@pytest.mark.parametrize("block_bytes", [lmscore.BLOCK_BYTES, 40])
def test_language_scores_use_contexts_of_five_bytes(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lmscore, "BLOCK_BYTES", block_bytes)
    # The texts are made up for the test.
    texts = ["the cat sat on the mat", "The cats sit on that hat", "é the 🙂 then", "", None, "a", "the cat sits on the hat", "zebra the é hat"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in lmscore.score_documents(rows, F.col("doc_id") < 6).collect()}
    assert found == {i: pytest.approx(_plain_partial_matching(texts[:6], t), rel=1e-5) for i, t in enumerate(texts)}


def test_language_scores_count_all_words(spark, odd):
    found = lmscore.score_documents(odd, odd.doc_id != 0).collect()
    assert len(found) == odd.count()
    texts = [t for i, t in enumerate(ODD) if i] + [None]
    assert {r.train_tokens for r in found} == {sum(len(WORD.findall(t or "")) + 1 for t in texts)}
    assert lmscore.score_documents(odd.limit(0), odd.doc_id != 0).count() == 0


def test_toxicity_on_unseen_texts():
    # The insults and texts are made up for the test.
    chance = np.random.default_rng(4)
    plain = [f"w{i}" for i in range(400)]
    say = lambda bad: " ".join([*chance.choice(plain, 60), *(["nitwit"] if bad else []), *chance.choice(plain, 60)])
    truth = np.arange(400) % 4 == 0
    network = toxicity.fit(Texts.of([say(b) for b in truth]), truth, 0.25, steps=120)
    score = network.score(Texts.of([say(b) for b in truth] + ["", None]))
    assert ((score[:-2] >= 0.5) == truth).mean() > 0.97
    assert (score[-2:] < 0.5).all()


def test_toxicity_without_labels(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    network = toxicity.train(odd, labels, F.col("doc_id") > 0)
    assert {r.score for r in toxicity.score_documents(odd, network).collect()} == {0.0}
    assert toxicity.without_toxic(odd, network).columns == odd.columns


