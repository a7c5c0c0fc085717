"""Operators on documents against brute-force versions."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendwave.llm.language_model import score_texts
from trendwave.llm.near_duplicates import keep_one_of_each, near_duplicate_groups, similarity
from trendwave.llm.packing import Packer, Piece, pack
from trendwave.llm.personal_data import find_personal_data, mask_personal_data
from trendwave.llm.quality_rules import MEASURES, POLICIES, ablation, add_ledger, fit_word_weights, keep_good, mask
from trendwave.llm.repeated_text import remove_repeated_text
from trendwave.llm.source_mix import in_training_order, mix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_repeated_text_equals_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 99):
            if (piece := hashlib.blake2b(data[p:p + 100]).digest()) in seen:
                gone[p:p + 100] = b"\1" * 100
            seen.add(piece)
        want[i] = bytes(itertools.compress(data, (not g for g in gone)))
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_text(docs).collect()}
    assert got == want
    assert all(len(want[i]) < len(texts[i]) for i in range(51, 56))


def test_near_duplicates_link_similar_texts_only(docs, texts):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))}
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(docs).collect()}
    assert group.keys() == texts.keys()
    for a, b in itertools.combinations(texts, 2):
        similarity = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if similarity >= 0.85:
            assert group[a] == group[b]
        elif similarity < 0.5:
            assert group[a] != group[b]
    kept = keep_one_of_each(docs)
    assert kept.columns.sort() == docs.columns.sort() and {r.doc_id for r in kept.collect()} == set(group.values())


def test_links_start_at_the_exact_similarity(spark):
    # Made-up pairs share 80 shingles; with 10 more in each text their similarity is 0.8, with 11 it is 0.784.
    rows = []
    for pair in range(80):
        shared = [f"p{pair}w{i}" for i in range(84)]
        rows += [(2 * pair + k, " ".join(shared + [f"p{pair}t{k}-{i}" for i in range(10 + pair % 2)])) for k in range(2)]
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [group[2 * pair] == group[2 * pair + 1] for pair in range(80)] == [True, False] * 40


def test_large_groups_are_linked_exactly(spark):
    # Made-up families whose texts all have a similarity of 0.8 to each other, or all 0.784.
    rows = [(100 * family + k, " ".join([f"f{family}w{i}" for i in range(84)] + [f"f{family}t{k}-{i}" for i in range(10 + family)]))
            for family in range(2) for k in range(40)]
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert group == {i: i if i >= 100 else 0 for i, _ in rows}


def test_splitting_buckets_loses_no_link(spark):
    # Made-up families of texts: each differs from the one before by a word, so that the first and last have little in common.
    rows, words = [], [f"w{i}" for i in range(400)]
    for family in range(3):
        text = [f"{w}f{family}" if i % 20 == 0 else w for i, w in enumerate(words)]
        for step in range(60):
            text[(step * 37 + family) % 400] = f"new{family}-{step}"
            rows.append((family * 100 + step, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = [{tuple(r) for r in near_duplicate_groups(docs, part_size=size).collect()} for size in (4096, 7)]
    assert groups[0] == groups[1]
    assert len({g for _, g in groups[0]}) == 3


def test_quality_measurements_and_policies(docs, texts):
    judged = add_ledger(docs).collect()
    for row in judged:
        text = texts[row.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.ledger.n_words, row.ledger.word_chars, row.ledger.n_dup_lines, row.ledger.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert (row.ledger.failed & 3 > 0) == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    passing = lambda policy: {r.doc_id for r in judged if not r.ledger.failed & mask(POLICIES[policy])}
    assert {r.doc_id for r in keep_good(docs).collect()} == passing("v3")
    assert {r.doc_id for r in keep_good(docs, "v2").collect()} == passing("v2")
    bits = mask(POLICIES["v2"])
    only = {r.rule: r.n_only for r in ablation(add_ledger(docs), "v2").collect()}
    assert only["short"] == sum(r.ledger.failed & bits == 1 for r in judged)
    assert len(MEASURES) == 10


def test_symbols_that_stand_alone_are_no_words(spark):
    # Made-up junk, and prose with few symbols.
    junk = " | ".join(f"word{i}" for i in range(40))
    prose = " ".join(f"word{i}" for i in range(40)) + " for $5 & 3%"
    docs = spark.createDataFrame([(1, junk), (2, prose), (3, "| " * 30)], "doc_id long, text string")
    assert [r.doc_id for r in keep_good(docs).collect()] == [2]


def test_toxic_words_are_learned_in_any_language(spark):
    # Made-up words stand for the insults of two languages; each text has other endings.
    rng = random.Random(3)
    plain = {lang: ["".join(rng.choices(letters, k=6)) for _ in range(300)] for lang, letters in (("a", "aeinrst"), ("b", "éàouvlm"))}
    insults = {"a": ("grobzak", "flegwic"), "b": ("çhiffèr", "zùtaque")}
    rows = []
    for i in range(400):
        lang, toxic = "ab"[i % 2], i % 10 < 2
        words = rng.choices(plain[lang], k=80)
        for at in rng.sample(range(80), 4 if toxic else 0):
            words[at] = rng.choice(insults[lang]).capitalize() + rng.choice(("", "en", "s,"))
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 200").select("doc_id", "toxic")
    kept = {r.doc_id for r in keep_good(docs, weights=fit_word_weights(docs, labels)).collect()}
    assert kept == {i for i, _, toxic in rows if not toxic}
    assert fit_word_weights(docs, labels.where("toxic = 0")).starts == {}


def test_personal_data_spans_and_mask(spark):
    # Made-up addresses and numbers; the card and account numbers are published examples.
    text = "😀 write a.b@c.example or +1 (555) 010-9999, card 4111 1111 1111 1111 not 4111 1111 1111 1112, 10.0.0.1 not 256.1.1.1, GB82 WEST 1234 5698 7654 32"
    rows = find_personal_data(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")).collect()
    assert [(s.kind, text[s.start:s.end]) for s in rows[0].personal] == [
        ("email", "a.b@c.example"), ("phone", "+1 (555) 010-9999"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert rows[0].personal[0].score > rows[0].personal[3].score
    assert rows[1].personal == rows[2].personal == []
    masked = mask_personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id int, text string")).collect()
    assert masked[0].text == "😀 write [email] or [phone], card [card] not 4111 1111 1111 1112, [ip] not 256.1.1.1, [iban]"
    assert masked[1].text is None


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers in made-up sentences.
    german, british = "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"
    texts = [f"{german} BIC COBADEFFXXX", "DE89370400440532013000 EUR 500", f"{british} 5 May", f"AT12 {german} and {british} {german}", f"{german}1", "DE88 3704 0044 0532 0130 00"]
    masked = mask_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    assert [r.text for r in masked] == ["[iban] BIC COBADEFFXXX", "[iban] EUR 500", "[iban] 5 May", "AT12 [iban] and [iban] [iban]", *texts[4:]]


def test_mix_reaches_targets(docs, texts):
    rows = mix(docs).collect()
    total, taken, target = 0, defaultdict(int), {}
    for r in rows:
        size = len(WORD.findall(texts[r.doc_id] or ""))
        assert r.mix.size == size and 0 <= r.mix.taken <= 2 * size
        assert r.mix.positions == sorted(r.mix.positions) and all(0 <= p <= 1 for p in r.mix.positions)
        total, target[r.source] = total + size, r.mix.target
        taken[r.source] += r.mix.taken
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert math.isclose(sum(target.values()), 1.5 * total)
    assert [r.doc_id for r in mix(docs.repartition(2)).collect() if r.mix.positions] == [r.doc_id for r in rows if r.mix.positions]
    read = Counter(r.doc_id for r in in_training_order(docs).collect())
    assert read == {r.doc_id: len(r.mix.positions) for r in rows if r.mix.positions}


@pytest.mark.parametrize("order", [None, 2])
def test_scores_equal_relational_definition(docs, texts, order):
    longest = order or 3
    counts, n = Counter(), 0
    words = {i: WORD.findall(t or "") for i, t in texts.items()}
    for w in words.values():
        n += len(w)
        counts.update((a,) for a in w)
        for size in range(2, longest + 1):
            counts.update(tuple(w[i:i + size]) for i in range(len(w) - size + 1))
    for row in (score_texts(docs, order=order, chunk_bytes=10_000) if order else score_texts(docs)).collect():
        want, w = 0.0, words[row.doc_id]
        for i, word in enumerate(w):
            most = min(i + 1, longest)
            size = next((s for s in range(most, 1, -1) if counts[tuple(w[i - s + 1:i + 1])] > 1), 1)
            gram = tuple(w[i - size + 1:i + 1])
            share = (counts[gram] - 1) / (counts[gram[:-1]] - 1) if size > 1 else max(counts[gram] - 1, 0.5) / n
            want += math.log(0.4 ** (most - size) * share)
        assert row.log_score == pytest.approx(want) and row.n_words == len(w)


def test_packed_pieces_rebuild_every_document(docs, texts, tokenizer_path):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer_path).encode
    rows = pack(docs, tokenizer_path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, bytes(r.ids)))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in texts.items():
        ids = np.frombuffer(b"".join(p for _, p in sorted(pieces[i])), dtype="<u4").tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 2]
    for parts in sequences.values():
        used = 0
        for offset, length in sorted(parts):
            assert offset == used
            used += length
        assert used <= 4096
    # Whole documents, but for the long ones and a few that fill gaps; no scraps, and little padding.
    tokens = {i: sum(len(p) // 4 for _, p in parts) for i, parts in pieces.items()}
    assert sum(len(parts) > 1 for i, parts in pieces.items() if tokens[i] <= 4096) <= len(tokens) // 8
    assert all(len(p) >= 4 * 64 for i, parts in pieces.items() if len(parts) > 1 for _, p in parts)


def test_sequences_are_nearly_full():
    # Made-up lengths: many short documents, some of about half a sequence, some longer than one.
    rng, packer, sequences = random.Random(9), Packer(4096, 64), []
    lengths = [int(rng.lognormvariate(6, 1.2)) + 1 for _ in range(5000)] + [2049] * 50 + [1] * 100 + [20_000] * 5
    for i, n in enumerate(lengths):
        packer.add(Piece(i, np.zeros(n, "<u4"), 0, n))
        if i % 500 == 0:
            sequences += packer.full()
    sequences += packer.rest()
    found = defaultdict(list)
    for sequence in sequences:
        assert sum(map(len, sequence)) <= 4096
        for piece in sequence:
            found[piece.key].append((piece.start, piece.end))
    for i, n in enumerate(lengths):
        ends = [0, *(end for _, end in sorted(found[i]))]
        assert [start for start, _ in sorted(found[i])] == ends[:-1] and ends[-1] == n
    assert sum(lengths) > 0.99 * 4096 * len(sequences)
    assert sum(len(found[i]) > 1 for i, n in enumerate(lengths) if n <= 4096) < 0.12 * len(lengths)


def test_empty_tables(docs, tokenizer_path):
    none = docs.where(F.lit(False))
    for result in (remove_repeated_text(none), near_duplicate_groups(none), add_ledger(none), find_personal_data(none), mix(none), score_texts(none), pack(none, tokenizer_path)):
        assert result.collect() == []


def test_one_row_stays_of_each_repeated_document(spark):
    # Made-up rows: a repeated row, one key under two texts, a near copy, and rows without a key.
    long = " ".join(f"word{i}" for i in range(60))
    rows = [(1, long, "x"), (1, long, "x"), (2, f"{long} more", "y"), (3, "quite another text of some words", "y"), (3, "and one more under its key", "z"), (None, long, "x"), (None, None, "x")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, n string"))
    assert sorted((r.doc_id or 0 for r in kept.collect())) == [0, 0, 1, 3] and kept.columns == ["doc_id", "text", "n"]


def test_repeated_shingles_count_by_their_weight(spark):
    # Made-up texts that repeat lines: the exact similarity weighs each shingle by how often it occurs.
    rng, rows = random.Random(6), []
    for pair in range(40):
        line, rest = " ".join(f"p{pair}l{i}" for i in range(8)), " ".join(f"p{pair}w{i}" for i in range(60))
        rows += [(2 * pair, f"{rest} {' '.join([line] * rng.randrange(1, 9))}"), (2 * pair + 1, f"{rest} {' '.join([line] * rng.randrange(1, 9))}")]
    sets = {i: np.array([hash(tuple(t.split()[k:k + 5])) for k in range(len(t.split()) - 4)]) for i, t in rows}
    group = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    want = [similarity(sets[2 * pair], sets[2 * pair + 1]) >= 0.8 for pair in range(40)]
    assert [group[2 * pair] == group[2 * pair + 1] for pair in range(40)] == want and 0 < sum(want) < 40


def test_base_spans_equal_plain_patterns(spark):
    # Made-up texts of the signs that make up mail addresses, network addresses, cards and phone numbers.
    rng = random.Random(12)
    bits = ["@", ".", "-", " ", "+", "(", ")", "é", "a", "b.c", "x_y", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "4242424242424242", "+49 30 1234567", "0", "7", "12", "\n", "DE89 3704 0044 0532 0130 00"]
    texts = {i: "".join(rng.choices(bits, k=rng.randrange(60))) for i in range(1500)}
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)}
    want = {i: {(m.start(), m.end(), kind) for kind, (pattern, valid) in kinds.items() for m in re.finditer(pattern, t) if valid(m[0])} for i, t in texts.items()}
    rows = find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: {(s.start, s.end, s.kind) for s in r.personal if s.kind != "iban"} for r in rows} == want
    assert min(sum(k == kind for spans in want.values() for *_, k in spans) for kind in kinds) > 20


def test_masking_takes_the_first_of_overlapping_spans(spark):
    # Made-up data, among many numbers that are none.
    numbers = ", ".join(str(i) for i in range(10_000, 40_000))
    docs = spark.createDataFrame([(1, f"call +49 30 1234567 or é@b.co, {numbers}, 4242424242424242"), (2, "a.10.0.0.1@b.co"), (3, "")], "doc_id long, text string")
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked == {1: f"call [phone] or é@b.co, {numbers}, [card]", 2: "[email]", 3: ""}
