"""Operations on texts against brute-force versions on small made-up tables."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from splitlens.llm.encoding import TextEncoder, WordEncoder, text_encoder
from splitlens.llm.near_dedup import near_duplicates, signatures, without_near_duplicates
from splitlens.llm.packing import hilbert_index, pack_documents
from splitlens.llm.pii import KINDS, Field, find_personal_data, fit_field, masked, pattern_spans, personal_spans
from splitlens.llm.quality import judge_quality
from splitlens.llm.substring_dedup import remove_repeats
from splitlens.llm.token_counts import count_tokens
from splitlens.llm.toxicity import score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, row string, kept string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def made_up_texts() -> list[tuple]:
    """Random words with shared passages, copies, odd white space, nulls, an
    empty and a very long text, and columns named like results."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(50)
    texts = [text(rng.randint(5, 120)) for _ in range(40)]
    texts += [f"{text(20)} {passage} {text(9)}" for _ in range(6)] + [texts[0]] * 3
    texts += [texts[1] + " more", texts[2].upper(), "same " * 90, text(40_000), "", None, " \n\t ", "one two",
              "a  b\n \nc\x1cd <|endoftext|> 'll x", " wide space　", "naïve œuvre ΣΑΣ 12³"]
    rows = [(i, t, "en", "r", "k") for i, t in enumerate(texts)]
    return [*rows, rows[3], (None, texts[4], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_encode_like_the_tokenizer():
    words = ["it's", "I'LL", "don't!!", "x1.5", "Straße", "œuvre", "<|endoftext|>", "¿qué?", "µ"]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        with open(tokenizer_file(name), encoding="utf-8") as file:
            encoder = WordEncoder(file.read())
        ids, at = encoder.encode(words)
        for word, a, b in zip(words, at, at[1:]):
            assert ids[a:b].tolist() == encoder.whole(word if encoder.marks_ends else " " + word)


def test_texts_encode_like_the_tokenizer_and_each_word_once(monkeypatch):
    with open(tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer_json = file.read()
    own = Tokenizer.from_str(tokenizer_json)
    texts = [t for _, t, *_ in made_up_texts()]
    want = [own.encode(t or "", add_special_tokens=False).ids for t in texts]
    forgetful = TextEncoder(tokenizer_json, most_words=100)
    for column in (pa.array(texts), pa.array(["cut off", *texts])[1:], pa.array(texts, pa.large_string())):
        ids, at = forgetful.encode(column)
        assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == want
    encoded = []
    encode = WordEncoder.encode
    monkeypatch.setattr(WordEncoder, "encode", lambda self, words: encoded.extend(words) or encode(self, words))
    for _ in range(2):  # as two tasks of one process do
        text_encoder(str(tokenizer_json)).encode(pa.array(["again and again", "and once"]))
    assert sorted(encoded) == ["again", "and", "once"]


def test_token_counts_equal_the_tokenizers(docs, none):
    own = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    want = Counter((i, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids)) for i, t, *_ in made_up_texts())
    got = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in got.collect()) == want
    assert count_tokens(none, tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    place = hilbert_index(grid, 3)
    assert sorted(place.tolist()) == list(range(512))
    path = grid[np.argsort(place)]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def test_packed_pieces_restore_every_document(docs, none):
    own = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    rows = pack_documents(docs, tokenizer_file("word_bpe_49k.json"), length=256).collect()
    want = Counter((i, tuple([*own.encode(t or "", add_special_tokens=False).ids, 2])) for i, t, *_ in made_up_texts())
    sequences, got, open_docs = {}, Counter(), {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        ids = np.frombuffer(r.ids, "<u4").tolist()
        sequences[r.sequence_id] = r.offset + len(ids)
        joined = open_docs.pop(r.doc_id, []) + ids if r.start else ids
        if len(joined) == r.doc_tokens:
            got[(r.doc_id, tuple(joined))] += 1
        else:
            open_docs[r.doc_id] = joined
    assert got == want and max(sequences.values()) == 256
    assert sum(n < 256 for n in sequences.values()) <= 8
    assert pack_documents(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_repeated_windows_are_removed_everywhere(docs, none):
    split = [(i, WORD.findall(t or "")) for i, t, *_ in made_up_texts()]
    seen = Counter(tuple(w[j:j + 35]) for _, w in split for j in range(len(w) - 34))
    want = Counter()
    for i, words in split:
        gone = [False] * len(words)
        for j in range(len(words) - 34):
            if seen[tuple(words[j:j + 35])] > 1:
                gone[j:j + 35] = [True] * 35
        want[(i, len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))] += 1
    got = remove_repeats(docs).select("row.doc_id", "n_words", "n_removed", "kept")
    assert Counter(map(tuple, got.collect())) == want
    assert remove_repeats(none).count() == 0


def shingles(text: str | None) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_duplicate_groups_equal_all_pairs(spark, none):
    rng = random.Random(8)
    texts = []
    for _ in range(12):
        base = [str(rng.randint(0, 10**6)) for _ in range(150)]
        for edits in (0, 1, 3, 5, 8, 12):
            copy = base.copy()
            for _ in range(edits):
                copy[rng.randrange(150)] = "x"
            texts.append(" ".join(copy))
    # One passage fills most of many documents; only some have more in common.
    passage = " ".join(str(rng.randint(0, 10**6)) for _ in range(80))
    ends = [" ".join(str(rng.randint(0, 10**6)) for _ in range(12)) for _ in range(60)]
    texts += [f"{end} {passage} {ends[i // 2]}" for i, end in enumerate(ends)] + [f"{ends[7]} {passage} x"]
    rows = [(i, t) for i, t in enumerate([*texts, texts[0], "", None, "a b", "A  b", " "])]
    sets, group = [shingles(t) for _, t in rows], list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [got[i].component_id for i, _ in rows] == group
    assert [got[i].n_shingles for i, _ in rows] == [len(s) for s in sets]
    assert sorted(r.doc_id for r in without_near_duplicates(docs).collect()) == sorted(set(group))
    assert near_duplicates(none).count() == 0


def test_odd_rows_survive_near_dedup(docs):
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns
    assert left.where("doc_id = 3").count() == 1 and left.where("text is null and doc_id is null").count() == 1


def test_texts_that_share_an_id_are_separate_documents(spark):
    rows = [(1, "a b c d e f"), (1, "u v w x y z"), (2, "a b c d e f"), (3, ""), (3, None), (3, "k l m n o p")]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter(map(tuple, left)) == Counter(r for r in rows if r[0] != 2)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 2**63, 900, dtype=np.uint64)
    both = np.concatenate([codes[:600], codes[300:]])
    one, two = signatures(both, np.array([0, 600, 1200]), 256)
    assert abs((one == two).mean() - 1 / 3) < 0.1


def test_personal_data_patterns_and_repeats(spark, docs, none):
    # Made-up addresses and numbers.
    text = "write to jo@mail.example or +1 (555) 010-9999, card 4539 5787 6362 1486, host 10.0.0.255 not 1.2.3.256"
    assert [(KINDS[k], text[a:b]) for k, a, b in pattern_spans(text)] == [
        ("email", "jo@mail.example"), ("ip", "10.0.0.255"), ("card", "4539 5787 6362 1486"), ("phone", "+1 (555) 010-9999")]
    assert pattern_spans("a@b.c_d@e.f") == [(0, 0, 5), (0, 5, 11)]
    assert pattern_spans("1" * 200_000 + "a" * 200_000 + "@") == []
    rows = [(i, f"call +4930{i:07d} soon or 4930{i:07d} later", None, None, None) for i in range(60)]
    found = find_personal_data(spark.createDataFrame(rows, SCHEMA), mask=True).collect()
    assert all(r.masked == "call <phone> soon or <phone> later" for r in found)
    assert find_personal_data(docs).count() == docs.count() and find_personal_data(none).count() == 0


@pytest.mark.parametrize("times", [2, 10, 100])
def test_every_repeat_of_a_found_number_is_found(times):
    # Made-up numbers.
    texts = [f"call +4930{i:07d} soon" + f" or 4930{i:07d} at 9" * times for i in range(20)]
    for model in (fit_field(texts), fit_field([])):
        assert all(masked(t, personal_spans(t, model)) == "call <phone> soon" + " or <phone> at 9" * times for t in texts)


@pytest.mark.parametrize("found, again, kind", [
    ("+1 (555) 010-9999", ["555-010-9999", "15550109999", "555 010 9999", "(555) 010 9999", "010-9999", "555\n010\n9999"], "phone"),
    ("+44 20 7946 0958", ["020 7946 0958", "442079460958", "0044 (0)20 7946 0958", "7946 0958"], "phone"),
    ("4539 5787 6362 1486", ["4539.5787.6362.1486", "4539  5787  6362  1486", "4539/5787/6362/1486"], "card"),
])
def test_repeats_in_other_groups_of_digits_are_found(found, again, kind):
    # Made-up numbers.
    model = fit_field([])
    for other in again:
        for text in ("on 12 May {0}, then {1}; {1} x 3, not 555 010 1234", "{1} and {1} are {0} of 2024-01-02"):
            assert masked(text.format(found, other), personal_spans(text.format(found, other), model)) == text.format(*[f"<{kind}>"] * 2)


def test_quality_measures_and_held_out_verdicts(spark, docs, none):
    rng = random.Random(4)
    good = lambda: " ".join(rng.choices(["river", "stone", "walks", "under", "green", "light", "seven", "house"], k=60))
    junk = lambda: " ".join(rng.choices(["$$$", "buy###", "%%now", "click&&", "zz**", "w|n", "<a>", "<<b"], k=60))
    rows = [(i, junk() if i % 3 == 0 else good(), None, None, None) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (7, None), (8, 5)], "doc_id bigint, quality int")
    found = judge_quality(spark.createDataFrame(rows, SCHEMA), labels).where("row.doc_id >= 200").collect()
    assert sum(r.kept == (r.row.doc_id % 3 > 0) for r in found) >= 0.97 * len(found)
    measured = {r.row.doc_id: r for r in judge_quality(docs, labels.limit(0)).where("row.doc_id is not null").collect()}
    for i, text, *_ in made_up_texts()[:-2]:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        times, again = Counter(tuple(words[j:j + 5]) for j in range(len(words) - 4)), set()
        for j in range(len(words) - 4):
            again |= set(range(j, j + 5)) if times[tuple(words[j:j + 5])] > 1 else set()
        r = measured[i]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))
    assert judge_quality(none, labels).count() == 0


def test_toxicity_on_held_out_texts(spark, docs, none):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    rows = []
    for i in range(1400):  # made-up texts; "grubbish" stands for an insult
        text = rng.choices(words, k=rng.randint(20, 90))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = "grubbish"
        rows.append((i, " ".join(text), None, None, None))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1000)], "doc_id bigint, toxic int")
    found = score_toxicity(spark.createDataFrame(rows, SCHEMA), labels).where("row.doc_id >= 1000").collect()
    assert sum(r.predicted == (r.row.doc_id % 4 == 0) for r in found) >= 0.95 * len(found)
    odd = score_toxicity(docs, labels)
    assert odd.count() == docs.count() and odd.where("score is null or score < 0 or score > 1").count() == 0
    assert score_toxicity(none, labels).count() == 0


def test_the_field_finds_data_where_no_pattern_matches():
    field = Field({"+9": 6.0}, -9.0, 1.0, 1.0, {"+9": KINDS.index("phone")})
    assert personal_spans("ring +1 (555) soon", field) == [(KINDS.index("phone"), 5, 7, False)]
    assert personal_spans("no numbers here", field) == []


def test_other_columns_may_have_any_name(spark):
    # The addresses and numbers are made up for the test.
    rows = [(i, f"text {i} mail a{i}@example.org " + "word " * i, "x", "y", "z") for i in range(12)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id string, __node string, `a.b` string")
    left = without_near_duplicates(docs)
    assert left.columns == docs.columns and {(r.id, r["__node"], r["a.b"]) for r in left.collect()} == {("x", "y", "z")}
    assert left.select("doc_id").distinct().count() == left.count() <= 12
    found = find_personal_data(docs, ["doc_id", "id", "a.b"]).collect()
    assert len(found) == 24 and all(r.row.id == "x" and len(r.spans) == 1 for r in found)
