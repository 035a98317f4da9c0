from __future__ import annotations

import math
import sys
import tracemalloc
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from sobremesa.llm import context_counts, context_mixing, jobs, weight_join
from sobremesa.llm.batches import Ragged
from sobremesa.llm.context_counts import context_keys
from sobremesa.llm.context_mixing import score_with_context_mixer, train_context_mixer
from sobremesa.llm.corpus import read_table
from sobremesa.llm.kneser_ney import discounts, compute_perplexities, train_kneser_ney
from sobremesa.llm.mixer import build_decision_table, init_uniform_weights, mix
from tests.llm.corpora import documents, get_edge_case_texts, generate_text, words_of
from tests.tables import rows


class ReferenceKneserNey:
    """The textbook recursion, on dictionaries."""

    def __init__(self, texts: list[str], order: int) -> None:
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(gram for text in texts for gram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = (
                0,
                *discounts([Counter(counts.values())[times] for times in (1, 2, 3, 4)]),
            )
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)

    def grams(self, text: str) -> list[tuple[str, ...]]:
        padded = ["START"] * (self.order - 1) + words_of(text) + ["END"]
        return list(zip(*(padded[shift:] for shift in range(self.order)), strict=False))

    def probability(self, gram: tuple[str, ...]) -> float:
        if not gram:
            return 1 / (len(self.followers[()]) + 1)
        lower = self.probability(gram[1:])
        counts = self.followers[gram[:-1]]
        cut = self.discounts[len(gram)]
        own = counts.get(gram[-1], 0)
        spare = sum(cut[min(count, 3)] for count in counts.values())
        return (
            (own - cut[min(own, 3)] + spare * lower) / sum(counts.values())
            if counts
            else lower
        )


@pytest.mark.parametrize(("order", "hot_keys"), [(3, 1 << 21), (2, 2), (1, 16)])
def test_perplexities_are_those_of_the_textbook_recursion(
    spark, monkeypatch, order, hot_keys
):
    monkeypatch.setattr(weight_join, "HOT_KEYS", hot_keys)
    random = Random(order)
    trusted = [generate_text(random, random.randint(0, 80)) for _ in range(60)]
    texts = [
        *trusted[:3],
        "",
        "never seen",
        *(generate_text(random, 30) for _ in range(6)),
    ]
    plain = ReferenceKneserNey(trusted, order)
    context = plain.grams(trusted[0])[0][:-1]
    assert sum(
        plain.probability((*context, word)) for word in [*plain.followers[()], "new"]
    ) == pytest.approx(1)

    found = compute_perplexities(
        documents(spark, texts),
        train_kneser_ney(documents(spark, trusted), order=order),
    )
    means = [
        np.mean([math.log10(plain.probability(gram)) for gram in plain.grams(text)])
        for text in texts
    ]
    assert [row[-1] for row in rows(found)] == pytest.approx(
        10 ** -np.array(means), rel=1e-4
    )


def test_discounts_follow_the_counts_of_counts():
    assert discounts([100, 50, 20, 10]) == pytest.approx((0.5, 1.4, 2.0))
    assert discounts([5, 0, 0, 0]) == discounts([1, 1, 50, 1]) == (0.5, 1.0, 1.5)


def test_the_quality_filter_keeps_good_documents_and_drops_most_junk(spark, sample):
    verdicts = jobs.quality_classifier(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    outcomes = Counter(rows(verdicts, "quality", "kept"))
    assert outcomes[1, False] <= 0.02 * outcomes[1, True]
    assert outcomes[0, False] > outcomes[0, True]


def test_thresholds_are_quantiles_of_each_language(spark, odd_corpus):
    found = jobs.quality_classifier(spark, odd_corpus).collect()
    assert sorted(row.doc_id for row in found) == list(get_edge_case_texts())
    for row in found:
        steps = [
            math.floor(1000 * math.log10(other.perplexity))
            for other in found
            if other.lang == row.lang
        ]
        below = sum(
            step < math.floor(1000 * math.log10(row.perplexity)) for step in steps
        ) / len(steps)
        assert row.quantile == pytest.approx(below)
        assert row.kept == (
            below < 0.9 and bool(words_of(get_edge_case_texts()[row.doc_id]))
        )


def test_base_scores_are_add_one_estimates_from_the_other_folds(spark, odd_corpus):
    tokens = {
        doc_id: [*words_of(text), None]
        for doc_id, text in get_edge_case_texts().items()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in tokens}
    counts = Counter(
        token for doc_id, own in tokens.items() if not held_out[doc_id] for token in own
    )
    total = counts.total()
    found = rows(jobs.language_model_scores(spark, odd_corpus))
    by_tokens = {}
    assert any(held_out.values()) and [row[0] for row in found] == list(tokens)
    for doc_id, *base, score, _, bits_per_byte in found:
        own = tokens[doc_id]
        expected = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1)) for token in own
        )
        known = sum(token in counts for token in own)
        assert base == [
            held_out[doc_id],
            len(own),
            known,
            total,
            pytest.approx(expected, rel=1e-9),
        ]
        assert score == by_tokens.setdefault(tuple(own), score) < 0 < bits_per_byte < 30


def test_the_mixer_gives_all_bit_strings_probabilities_that_add_up_to_one():
    def decision(string: int, step: int) -> int:
        """Contexts are the two bits before."""
        return string << 2 >> step & 7

    odds = np.random.default_rng(0).normal(size=(2, 4)).astype(np.float32)
    contexts = np.arange(8) % 4
    bits = np.arange(8) // 4
    decisions = build_decision_table(np.hstack([-odds, odds]), contexts, contexts, bits)
    strings = np.array(
        [decision(string, step) for string in range(4096) for step in range(12)]
    )
    nats, _ = mix(
        Ragged.of_lengths(strings, np.full(4096, 12)),
        decisions,
        init_uniform_weights(2),
    )
    assert np.exp(-nats).sum() == pytest.approx(1, abs=1e-4)


def test_the_mixer_remembers_a_whole_text_and_nothing_of_the_others():
    once = np.arange(5000)
    nothing = np.zeros(5000, np.uint8)
    decisions = build_decision_table(
        [nothing], nothing, once, np.random.default_rng(1).integers(2, size=5000)
    )
    nats, _ = mix(
        Ragged.of_lengths(np.tile(once, 4), np.array([5000, 10_000, 0, 5000])),
        decisions,
        init_uniform_weights(1),
    )
    assert (
        nats[0] == nats[3] == pytest.approx(5000 * math.log(2), rel=1e-4)
        and nats[2] == 0
    )
    assert nats[1] < 1.1 * nats[0]
    assert (
        mix(
            Ragged.of_lengths(np.tile(once, 2), np.array([10_000])),
            decisions,
            init_uniform_weights(1),
        )[0]
        == nats[1]
    )


def test_lanes_give_the_costs_of_mixing_one_step_after_another():
    random = np.random.default_rng(2)
    lengths = [700, 0, 3, 1500]
    votes = random.normal(1, 6, (2, sum(lengths)))
    confidence = random.integers(4, size=sum(lengths))
    # No context comes twice, so the memory is silent and the confidence alone picks the weights.
    texts = Ragged.of_lengths(np.arange(sum(lengths)), np.array(lengths))
    expected = np.zeros(len(lengths))
    for text in range(len(texts)):
        weights, gains = np.full((4, 2), 0.5), np.ones(13)
        for step in texts[text]:
            odds = np.clip(weights[confidence[step]] @ votes[:, step], -12, 12)
            weights[confidence[step]] += 0.003 * votes[:, step] / (1 + math.exp(odds))
            surprise = 1 + math.exp(-gains[int(abs(odds))] * odds)
            gains[int(abs(odds))] += 0.01 * odds * (1 - 1 / surprise)
            expected[text] += math.log(surprise)
    nats, _ = mix(
        texts,
        build_decision_table(votes, confidence, texts.values, texts.values & 1),
        init_uniform_weights(2),
    )
    assert nats == pytest.approx(expected, rel=1e-5, abs=1e-5)


def test_scoring_takes_little_memory_beyond_its_table_of_decisions():
    # Made-up digits, in which hardly any context comes twice.
    random = Random(12)
    texts = pa.array(
        ["".join(random.choices("0123456789", k=1000)) for _ in range(400)]
    )
    contexts = context_mixing.Contexts.fitted((2, 3, 5), texts[:20])
    nothing = contexts.bit_counts(
        pa.table([np.zeros(0, np.int64)] * 3, ["key", "rest", "uses"])
    )
    tracemalloc.start()
    try:
        steps, decisions = context_mixing._encode_as_decisions(
            context_mixing._extract_grams(texts, 5), contexts, nothing, nothing
        )
        mix(steps, decisions, init_uniform_weights(3))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 3 * decisions.nbytes


def test_context_mixing_learns_from_the_corpus_and_from_the_text_itself(spark):
    random = Random(9)
    model = train_context_mixer(
        documents(spark, (generate_text(random, 200) for _ in range(150)))
    )
    unseen = generate_text(random, 600)
    foreign = generate_text(random, 600, "es")
    texts = [
        unseen,
        "".join(random.sample(unseen, len(unseen))),
        foreign,
        foreign[:20] * 100,
    ]
    scores = rows(
        score_with_context_mixer(documents(spark, texts), model),
        "doc_id",
        "bits_per_byte",
    )
    plain, scrambled, strange, repeated = (bits for _, bits in scores)
    assert plain < 0.75 * 8 * len(zlib.compress(unseen.encode(), 9)) / len(unseen)
    assert 2 * plain < min(scrambled, strange)
    assert repeated < 0.6 * strange


def test_contexts_keep_their_own_counts_however_much_other_text_is_learned(spark):
    # Made-up noise with a great many contexts, none of which occurs in the prose.
    random = Random(10)
    texts = [f"a {generate_text(random, 100)}" for _ in range(40)]
    noise = [
        "".join(random.choices("0123456789+-*/=<>()[]", k=100_000)) for _ in range(2)
    ]
    little, much = (
        train_context_mixer(
            documents(spark, [*texts, *(text[:size] for text in noise)]),
            tuning_passages=0,
        )
        for size in (10, None)
    )
    unseen = documents(spark, [generate_text(random, 100) for _ in range(5)])
    assert rows(score_with_context_mixer(unseen, much)) == rows(
        score_with_context_mixer(unseen, little)
    )


@pytest.mark.parametrize("hot_counts", [0, 2000])
def test_joined_counts_score_like_broadcast_ones(spark, monkeypatch, hot_counts):
    random = Random(11)
    texts = [generate_text(random, random.randint(0, 80)) for _ in range(60)]
    training = documents(spark, texts[:50])
    docs = documents(spark, [*texts[40:], None, generate_text(random, 30, "es")])
    whole = train_context_mixer(training)
    expected = rows(score_with_context_mixer(docs, whole))
    monkeypatch.setattr("sobremesa.llm.context_counts.HOT_COUNTS", hot_counts)
    monkeypatch.setattr("sobremesa.llm.context_mixing.SCORING_BYTES", 1000)
    split = train_context_mixer(training)
    assert (
        whole.cold is None and len(split.hot_keys) <= hot_counts and split.cold.count()
    )
    assert rows(score_with_context_mixer(docs, split)) == expected


def test_memory_and_streaks_give_the_costs_of_a_plain_loop():
    random = np.random.default_rng(3)
    lengths = np.array([900, 0, 7, 17, *[40] * 300, 0])
    votes, confidence, context, bit = (
        random.normal(1, 2, (2, 12)),
        np.arange(12) % 4,
        *np.divmod(np.arange(12), 2),
    )
    steps = 2 * random.integers(6, size=lengths.sum()) + (
        random.random(lengths.sum()) < 0.04
    )
    texts = Ragged.of_lengths(steps.astype(np.int32), lengths)
    expected = np.zeros(len(lengths))
    for text in range(len(texts)):
        weights = np.full((3, 4, 3), 0.5)
        gains = np.ones(13)
        last = {}
        streak = 0
        for row in texts[text]:
            recalled = {None: 0, bit[row]: 1}.get(last.get(context[row]), -1)
            inputs = np.append(votes[:, row], recalled)
            own = weights[min(streak // 8, 2), confidence[row]]
            odds = min(max(own @ inputs, -12), 12)
            own += 0.003 * inputs / (1 + math.exp(odds))
            surprise = 1 + math.exp(-gains[int(abs(odds))] * odds)
            gains[int(abs(odds))] += 0.01 * odds * (1 - 1 / surprise)
            expected[text] += math.log(surprise)
            last[context[row]], streak = bit[row], (streak + 1) * (recalled == 1)
    nats, _ = mix(
        texts,
        build_decision_table(votes, confidence, context, bit),
        init_uniform_weights(2),
    )
    assert nats == pytest.approx(expected, rel=1e-5, abs=1e-5)
    assert (texts.values == steps).all()


def test_the_counts_of_many_contexts_are_exact_and_take_little_memory():
    # Made-up digits, in which hardly any context comes twice.
    texts = pa.array(["".join(Random(13).choices("0123456789", k=300_000))])
    contexts = context_mixing.Contexts.fitted((5,), texts)
    grams, uses = np.unique(
        context_mixing._extract_grams(texts, 5).values, return_counts=True
    )
    keys = context_keys(grams, 5)
    rests = (grams >> 56 << 16).view(np.int64)
    steps = contexts.steps(grams)
    followers = pa.table({"key": keys, "rest": rests, "uses": uses}).sort_by("key")
    tracemalloc.start()
    try:
        counts = contexts.bit_counts(followers)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 32 * len(steps.values)

    cells = list(zip(keys[steps.owners].tolist(), steps.values.tolist()))
    expected = Counter()
    for cell, times in zip(cells, uses[steps.owners].tolist()):
        expected[cell] += times
    agreeing, opposing = counts.look_up(keys, steps)
    assert agreeing.tolist() == [expected[cell] for cell in cells]
    assert opposing.tolist() == [expected[key, step ^ 1] for key, step in cells]
    assert not np.any(counts.look_up(context_keys(grams, 4), steps))


def test_a_batch_holds_texts_of_nearly_one_size_and_copies_are_spread(
    spark, monkeypatch
):
    monkeypatch.setattr(context_mixing, "SCORING_BYTES", 40_000)
    texts = documents(
        spark, ["a" * size for size in [*range(1000, 2000, 4), *[1500] * 250]]
    ).select("doc_id", "text")
    sizes = defaultdict(list)
    for batch, text in rows(context_mixing._assign_batches(texts), "batch", "text"):
        sizes[batch].append(len(text))
    assert sum(map(len, sizes.values())) == 500
    assert all(
        max(own) < 1.35 * min(own) and sum(own) < 80_000 for own in sizes.values()
    )


def test_varied_texts_are_scored_in_parts_with_the_same_costs(monkeypatch):
    random, parts = Random(14), []
    texts = pa.array(
        [generate_text(random, words) for words in (5, 0, 400, 8, 3, 9, 60)]
    )
    contexts = context_mixing.Contexts.fitted((2, 3, 5), texts[:1])
    nothing = contexts.bit_counts(
        pa.table([np.zeros(0, np.int64)] * 3, ["key", "rest", "uses"])
    )
    whole = context_mixing._compute_log_losses(
        texts, contexts, nothing, nothing, init_uniform_weights(3)
    )

    def recording(steps, *others, **options):
        parts.append(len(steps))
        return mix(steps, *others, **options)

    monkeypatch.setattr(context_mixing, "mix", recording)
    monkeypatch.setattr(context_mixing, "SCORING_GRAMS", 150)
    assert (
        context_mixing._compute_log_losses(
            texts, contexts, nothing, nothing, init_uniform_weights(3)
        ).tolist()
        == whole.tolist()
    )
    assert len(parts) > 2 and sum(parts) == len(texts)


def test_scoring_sorts_no_more_than_one_narrow_key_per_decision():
    random, sorted_bytes = Random(15), []
    texts = pa.array([generate_text(random, 200) for _ in range(50)])
    contexts = context_mixing.Contexts.fitted((2, 3, 5), texts[:1])
    nothing = contexts.bit_counts(
        pa.table([np.zeros(0, np.int64)] * 3, ["key", "rest", "uses"])
    )

    def watch(_frame, event, function):
        if event == "c_call" and function.__name__ == "sort":
            sorted_bytes.append(getattr(function.__self__, "nbytes", 0))

    previous = sys.getprofile()
    sys.setprofile(watch)
    try:
        context_mixing._compute_log_losses(
            texts, contexts, nothing, nothing, init_uniform_weights(3)
        )
    finally:
        sys.setprofile(previous)
    assert (
        0
        < sum(sorted_bytes)
        <= 4
        * len(contexts.steps(context_mixing._extract_grams(texts, 5).values).values)
    )


def test_the_memory_tells_contexts_apart_however_large_their_numbers_are():
    random, (context, bit) = np.random.default_rng(4), np.divmod(np.arange(64), 2)
    votes = random.normal(1, 2, (2, 64))
    texts = Ragged.of_lengths(random.integers(64, size=900), np.array([600, 300]))
    small, *large = (
        mix(
            texts,
            build_decision_table(votes, context % 4, context << shift, bit),
            init_uniform_weights(2),
        )[0].tolist()
        for shift in (0, 17, 18, 24)
    )
    assert large == [small] * 3


def test_grams_that_share_a_slot_keep_their_own_places():
    values = (
        np.random.default_rng(5).integers(60_000, size=150_000, dtype=np.uint64) ** 3
    )
    grams = Ragged(values, np.array([0, len(values)]))
    places, listed = context_mixing._dictionary_encode(grams, math.inf)
    assert (listed[places.values] == grams.values).all()
    assert len(set(grams.values.tolist())) < len(listed) < 90_000
    assert context_mixing._dictionary_encode(grams, len(listed) - 1) is None


def test_a_task_adds_up_its_grams_as_far_as_it_has_room(monkeypatch):
    random = Random(16)
    texts = pa.array(
        [generate_text(random, words) for words in (30, 40, 900, 0, 50, 20, 60, 40, 30)]
    )
    expected = Counter(
        context_mixing._extract_grams(texts, 5).values.view(np.int64).tolist()
    )

    def counted() -> pa.Table:
        return pa.Table.from_batches(
            context_mixing._count_grams([pa.record_batch({"text": texts})], 5)
        )

    monkeypatch.setattr(context_mixing, "COUNTING_BYTES", 100)
    assert sorted(zip(*counted().to_pydict().values())) == sorted(expected.items())
    monkeypatch.setattr(context_mixing, "COUNTING_GRAMS", 300)
    sums = counted().group_by("gram").aggregate([("uses", "sum")]).to_pydict()
    assert (
        len(counted()) > len(expected)
        and dict(zip(sums["gram"], sums["uses_sum"])) == expected
    )


def test_parcels_carry_every_follower_with_its_exact_count(spark):
    grams = np.unique(
        context_mixing._extract_grams(pa.array(["añil y azul", "", "anís"]), 7).values
    )
    uses = [1 + (number << 50) for number in range(len(grams))]
    expected = Counter()
    for order, kept in ((1, 0xFF00FF), (7, 0xFF0000)):
        for key, gram, times in zip(
            context_keys(grams, order).tolist(), grams.tolist(), uses
        ):
            expected[key, gram >> 40 & kept] += times
    counted = spark.createDataFrame(
        pa.table({"gram": grams.view(np.int64), "uses": uses})
    )
    table, _ = context_counts.count_contexts(counted, (1, 7))
    parcels = context_counts.answer(
        table.selectExpr("0L AS asker", "key"), table
    ).toArrow()
    for found in (
        context_counts.unpack_counts(parcels),
        context_counts.explode_followers(table.toArrow()),
    ):
        assert sorted(zip(*found.to_pydict().values())) == sorted(
            (*cell, times) for cell, times in expected.items()
        )
