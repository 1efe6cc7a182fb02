"""Document operators on small made-up texts with odd rows, against brute force."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fleetwise.llm import lm_scoring, near_dedup
from fleetwise.llm.fingerprints import WIDTH, fingerprint_documents, fingerprints, likeness
from fleetwise.llm.lm_scoring import score_documents
from fleetwise.llm.mixing import mix_sources, schedule
from fleetwise.llm.near_dedup import keep_one_of_each, link_near_duplicates
from fleetwise.llm.personal_data import find_personal_data, mask_personal_data
from fleetwise.llm.quality_rules import BUCKETS, apply_quality_rules, gap_grams, keep_good_documents, log_ratios, text_grams
from fleetwise.llm.repeated_text import remove_repeated_text
from fleetwise.llm.rule_classifier import score_quality

SCHEMA = "doc_id long, text string, source string, score string, node long"


def _prose(rng, n):
    return " ".join(rng.choice(["the", "river", "of", "stone", "and", "light", "ran", "over", "hills", "by", str(rng.randint(0, 999))]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, edits and shared passages, and null, empty and blank ones, in columns with clashing names."""
    rng = random.Random(8)
    texts = [_prose(rng, rng.randint(60, 200)) for _ in range(40)]
    passage = _prose(rng, 60)
    texts += [texts[0], texts[0], texts[1] + " end", texts[2].upper(), _prose(rng, 9) + passage, passage + _prose(rng, 20)]
    texts += [None, "", " \n\t", "one", "one", "a b", " | ".join(f"x{i}###" for i in range(90)), "say it " * 60, "é" * 700]
    return [(i * 7 % 101, text, f"s{i % 3}" if i % 5 else None, "x", 1) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_statistics(spark, docs, rows, empty):
    trusted = spark.createDataFrame([(r[0],) for r in rows[:30]], "doc_id long")
    got = {r.doc_id: r for r in apply_quality_rules(docs, trusted).collect()}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (got[doc_id].n_words, got[doc_id].n_repeat_words) == (len(words), len(repeated))
        assert got[doc_id].base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
    kept = keep_good_documents(docs, trusted)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in got.items() if r.kept}
    assert apply_quality_rules(empty, trusted).count() == 0


def test_near_duplicates(docs, rows, empty):
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if all(group[group[i]] == group[i] for i in group):
            break
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in link_near_duplicates(docs, width=2).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert keep_one_of_each(docs, width=2).count() == len(set(group.values()))
    assert link_near_duplicates(empty).count() == 0


@pytest.mark.parametrize("crowd", [1_000, 20])
def test_near_duplicates_among_many_near_misses(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_dedup, "CROWD", crowd)
    # Made-up texts of one family: any two share 78 % of their shingles, and those of a couple 81 %.
    def text(couple, side):
        words = [f"all{i}" for i in range(700)] + [f"couple{couple}-{i}" for i in range(16)]
        return " ".join(words + [f"own{couple}-{side}-{i}" for i in range(83)])

    docs = spark.createDataFrame([(2 * c + side, text(c, side)) for c in range(100) for side in (0, 1)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in link_near_duplicates(docs, width=1).collect()}
    assert got == {i: i - i % 2 for i in range(200)}


@pytest.mark.parametrize("crowd", [3_000, 1])
def test_repeated_text(docs, rows, empty, crowd):
    length, content = 120, {r[0]: (r[1] or "").encode() for r in rows}
    strings = [b[i:i + length] for b in content.values() for i in range(len(b) - length + 1)]
    seen, twice = set(), set()
    for s in strings:
        (twice if s in seen else seen).add(s)
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_text(docs, length, 16, 2_000, crowd, (53, 7, 1)).collect()}
    for doc_id, b in content.items():
        gone = {i + k for i in range(len(b) - length + 1) if b[i:i + length] in twice for k in range(length)}
        assert got[doc_id] == bytes(c for i, c in enumerate(b) if i not in gone)
    assert remove_repeated_text(empty).count() == 0


def test_only_long_passages_are_removed(spark):
    rng = random.Random(2)
    # Made-up passages that many documents share, one just long enough to go and one just too short.
    long, short = ("".join(rng.choices("abcdefgh ", k=n)) for n in (400, 399))
    texts = [f"{i:>5}{_prose(rng, 40)}{chr(33 + i)}{long if i % 2 else short}{chr(33 + i)}{_prose(rng, 30)}" for i in range(60)]
    got = remove_repeated_text(spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.kept.decode() for r in got} == {i: text.replace(long, "") for i, text in enumerate(texts)}


def test_fingerprints_follow_the_next_document(docs, rows, empty):
    ordered = sorted(((r[0], r[1] or "") for r in rows), reverse=True)
    got = {r.doc_id: r for r in fingerprint_documents(docs).collect()}
    for i, (doc_id, text) in enumerate(ordered):
        half, after = len(text) // 2, ordered[(i + 1) % len(ordered)][1]
        assert got[doc_id].edited_sha256 == hashlib.sha256((text[:len(text) - half] + after[:half]).encode()).hexdigest()
    assert got[rows[0][0]].fingerprint == got[rows[40][0]].fingerprint
    assert fingerprint_documents(empty).count() == 0


def test_likeness_follows_the_shared_shingles():
    rng, texts, sets = random.Random(3), [], []
    for n in [*range(1, 11), 40, 300] * 6:
        words = [f"w{rng.randint(0, 10**6)}" for _ in range(n)]
        edited = [f"x{i}" if rng.random() < 0.5 / n else w for i, w in enumerate(words)]
        for side in (words, edited, [f"y{rng.randint(0, 10**6)}"]):
            texts.append(" ".join(side))
            sets.append({tuple(side[i:i + WIDTH]) for i in range(max(1, len(side) - WIDTH + 1))})
    prints = fingerprints(texts)
    pairs = [(i, j) for i in range(0, len(texts), 3) for j in (i + 1, i + 2)]
    near = likeness(*(prints[[p[side] for p in pairs]] for side in (0, 1)))
    for (i, j), estimate in zip(pairs, near):
        assert abs(estimate - len(sets[i] & sets[j]) / len(sets[i] | sets[j])) < 0.2


def test_personal_data(spark, empty):
    # Invented addresses and numbers.
    text = "é mail a.b@c.example.org, call +1 (555) 010-0199 or 10.0.0.256 10.0.0.7; card 4111 1111 1111 1111."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "12345 @ nothing")], "doc_id long, text string")
    found = {r.doc_id: [(s.kind, text[s.start:s.end]) for s in r.strict_spans] for r in find_personal_data(docs).collect()}
    assert found == {1: [("email", "a.b@c.example.org"), ("ip", "10.0.0.7"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-0199")], 2: [], 3: []}
    masked = {r.doc_id: r.text for r in mask_personal_data(docs).collect()}
    assert masked[1] == "é mail [email], call [phone] or 10.0.0.256 [ip]; card [card]." and masked[2] is None
    assert find_personal_data(empty).count() == 0


def test_learned_kinds_of_personal_data(spark):
    # Keys and texts are made up for the test; the account numbers are the usual published examples.
    rng = random.Random(4)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(30)]
    rows = [(i, f'set token = "{key}" here', "set token = \"[secret]\" here") for i, key in enumerate(keys)]
    for i in range(30):
        rows += [(100 + i, "IBAN: DE89 3704 0044 0532 0130 00.", "IBAN: [account]."), (130 + i, "our bank GB82WEST12345698765432", "our bank [account]"),
                 (160 + i, "mail a.b (at) example.org now", "mail [email] now")]
    # The check digits are wrong.
    rows.append((190, "IBAN: DE88 3704 0044 0532 0130 00", None))
    rows += [(200 + i, f"see the notes-of-the-meeting-in-{2000 + i} and Donaudampfschifffahrtsgesellschaft", None) for i in range(20)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    assert {r.doc_id: r.text for r in mask_personal_data(docs).collect()} == {i: masked or text for i, text, masked in rows}


def test_stages_keep_columns_named_like_their_own(spark):
    names = ["spans", "strict_spans", "email_found", "loose_spans", "document", "null_text", "by_start", "removed_id", "removed_text", "kept", "score"]
    rows = [(1, "write to a@example.org " + "word " * 9, *names), (2, "write to a@example.org " + "word " * 9, *names), (None, None, *names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{n} string" for n in names))
    masked = mask_personal_data(keep_one_of_each(docs))
    assert masked.columns == docs.columns
    assert sorted((tuple(r) for r in masked.collect()), key=str) == sorted([(1, "write to [email] " + "word " * 9, *names), (None, None, *names)], key=str)


def test_every_trusted_document_is_counted(spark):
    docs = spark.range(20_500).selectExpr("id AS doc_id", "concat('w', id, ' x', id % 97) AS text")
    assert max(map(abs, log_ratios(docs, docs))) < 1e-9


def test_gaps_around_words_of_one_letter(spark):
    grams = spark.sql("SELECT 'was a  dog' AS t, array('as a', 'a  d') AS g").select(
        gap_grams(F.col("t")).alias("found"), F.transform("g", lambda g: F.pmod(F.xxhash64(g), F.lit(BUCKETS)).cast("int")).alias("expected")).first()
    assert grams.found == grams.expected


def test_ngrams_take_in_whole_words(spark):
    expected = F.transform(F.array(*map(F.lit, ["was", "a", "dog", "as a", "a  d"])), lambda g: F.pmod(F.xxhash64(g), F.lit(BUCKETS)).cast("int"))
    grams = spark.range(1).select(text_grams(F.lit("was a  dog")).alias("found"), expected.alias("expected")).first()
    assert grams.found == grams.expected


def test_schedule_stays_within_one_block():
    weights = {"a": 5, "b": 3, None: 1.5, "c": 0.01}
    total, n = sum(weights.values()), 5000
    order = list(schedule(weights, {s: math.ceil(n * w / total) + 1 for s, w in weights.items()}))
    assert len(set(order)) == len(order)
    counts = Counter()
    for t, (source, block) in enumerate(order[:n], 1):
        assert block == counts[source]
        counts[source] += 1
        assert all(abs(counts[s] - t * w / total) < 1 for s, w in weights.items())
    assert list(schedule({"a": 1, "b": 0}, {"a": 2, "b": 1})) == [("a", 0), ("a", 1), ("b", 0)]


def test_long_mixture_keeps_the_given_weights(spark):
    weights = {f"s{i}": 1 / 3 if i == 0 else 2 / 57 for i in range(20)}
    # Every made-up text fills one block.
    rows = [(i, s, "x") for i, s in enumerate(s for s, w in weights.items() for _ in range(math.ceil(6000 * w) + 1))]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string"), weights, block_chars=2)
    counts = Counter()
    for t, row in enumerate(mixed.orderBy("mix_slot").collect()[:6000], 1):
        counts[row.source] += 1
        assert all(abs(counts[s] - t * w) < 1 for s, w in weights.items())


def test_mixing_places_every_row(docs, rows, empty):
    mixed = mix_sources(docs, {"s0": 1, "s1": 2, "s2": 1, None: 1}, block_chars=300)
    assert sorted(r.doc_id for r in mixed.collect()) == sorted(r[0] for r in rows)
    assert mixed.where("mix_slot IS NULL").count() == 0
    assert mix_sources(empty, {}).count() == 0


def test_scores_tell_prose_from_noise(spark):
    rng = random.Random(5)
    texts = [_prose(rng, 80) + "." if i % 3 else " ".join(f"Q{rng.randint(0, 99)}$$ |" for _ in range(60)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, None), (None, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)], "doc_id long, quality int")
    scored = [r for r in score_quality(docs, labels).collect() if r.held_out and r.doc_id < 300]
    assert len(scored) > 30 and all(r.predicted == (r.doc_id % 3 > 0) for r in scored)
    losses = {r.doc_id: r.score for r in score_documents(docs, labels.where("quality = 1 AND doc_id < 150")).collect()}
    assert losses[300] is None and max(losses[i] for i in range(151, 300) if i % 3) < min(losses[i] for i in range(0, 300, 3))


def test_language_model_scores_match_counting_by_hand(spark, docs, rows, empty, monkeypatch):
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", 5_000)
    good = {r[0] for r in rows[:12]}
    words = {r[0]: re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").lower()) for r in rows}
    vocabulary = len({w for text in words.values() for w in text})
    assert len(words) == len(rows)

    def loss(doc_id, members):
        others = [text for i, text in words.items() if i in members and i != doc_id]
        single = Counter(w for text in others for w in text)
        pairs = Counter(p for text in others for p in zip(text, text[1:]))
        total, before = 0.0, None
        for word in words[doc_id]:
            p = (single[word] + 0.1) / (single.total() + 0.1 * vocabulary)
            if before is not None and single[before]:
                p = 0.5 * pairs[before, word] / single[before] + 0.5 * p
            total, before = total - math.log(p), word
        return total / len(words[doc_id])

    target = spark.createDataFrame([(i,) for i in good] * 2 + [(None,), (999,)], "doc_id long")
    got = {r.doc_id: r for r in score_documents(docs, target).collect()}
    assert set(got) == set(words)
    for doc_id, text in words.items():
        row = got[doc_id]
        assert (row.n_words, row.in_target) == (len(text), doc_id in good)
        if text:
            assert row.target_loss == pytest.approx(loss(doc_id, good)) and row.background_loss == pytest.approx(loss(doc_id, set(words)))
        else:
            assert row.score is None
    assert score_documents(empty, target).count() == 0
