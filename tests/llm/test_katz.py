import functools
import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from airlens.llm import katz, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    lower_ascii,
    read_parquet_rows,
    with_clashing_columns,
    words_of,
)

START, END = "\n<start>", "\n<end>"


def _tokenize(text):
    return [*words_of(lower_ascii(text)), END]


class ReferenceKatzModel:
    """Dictionary-based Katz backoff model that assumes a vocabulary twice the observed size."""

    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for history, token in (event for text in texts for event in self.events(text)):
            for start in range(order):
                self.after[history[start:]][token] += 1
        self.discounts = []
        for history_length in range(order):
            contexts = [
                token_counts
                for history, token_counts in self.after.items()
                if len(history) == history_length
            ]
            counts_of_counts = Counter(
                count for token_counts in contexts for count in token_counts.values()
            )
            self.discounts.append(
                katz.good_turing_discounts(
                    [counts_of_counts[count] for count in range(7)]
                )
            )
        self.context = functools.cache(self.context)

    def events(self, text):
        tokens = [START] * (self.order - 1) + _tokenize(text)
        return [
            (tuple(tokens[end - self.order + 1 : end]), tokens[end])
            for end in range(self.order - 1, len(tokens))
        ]

    def context(self, history):
        token_counts = self.after[history]
        discounted = {
            token: count * self.discounts[len(history)][min(count, 6)]
            for token, count in token_counts.items()
        }
        total = token_counts.total() + (discounted == token_counts)
        backoff_norm = (
            1 - sum(self.probability(history[1:], token) for token in token_counts)
            if history
            else len(token_counts)
        )
        return {token: count / total for token, count in discounted.items()}, (
            1 - sum(discounted.values()) / total
        ) / backoff_norm

    def probability(self, history, token):
        probabilities, backoff_weight = self.context(history)
        return probabilities.get(token) or backoff_weight * (
            self.probability(history[1:], token) if history else 1
        )

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def _generate_zipf_texts(seed, count):
    rng = random.Random(seed)
    words = [f"W{rank}" for rank in range(400)]
    weights = [rank**-1.3 for rank in range(1, 401)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randint(0, 30)))
        for _ in range(count)
    ]


def test_good_turing_discounts_reserve_singleton_mass():
    frequencies = [0, 1000, 300, 140, 80, 50, 35]
    discounts = katz.good_turing_discounts(frequencies)
    assert (
        discounts[1] == pytest.approx((0.6 - 0.21) / (1 - 0.21)) and discounts[6] == 1
    )
    assert sum(
        count * frequency * (1 - discounts[count])
        for count, frequency in enumerate(frequencies)
    ) == pytest.approx(1000)
    for degenerate_frequencies in ([0, 0, 9, 0, 0, 0, 0], [0, 9, 0, 0, 0, 0, 0]):
        assert katz.good_turing_discounts(degenerate_frequencies) == [1] * 7


@pytest.mark.parametrize(
    "order, layout",
    [(1, {}), (2, {"batch_bytes": 1500, "fanout": 4}), (3, {"batch_bytes": 4000})],
)
def test_scores_match_normalised_reference_model(spark, work, order, layout):
    train = _generate_zipf_texts(0, 150) + EDGE_CASE_TEXTS + ["only this"] * 20
    reference = ReferenceKatzModel(train, order)
    vocabulary = [
        *reference.after[()],
        *(f"unseen-{i}" for i in range(len(reference.after[()]))),
    ]
    for history in [*list(reference.after)[:50], ("only",)[: order - 1]]:
        assert sum(
            reference.probability(history, token) for token in vocabulary
        ) == pytest.approx(1)

    katz.save_model(
        katz.fit_katz(
            documents(spark, train, ids=[None] * len(train)), order, **layout
        ),
        work,
    )
    texts = (
        _generate_zipf_texts(1, 50)
        + EDGE_CASE_TEXTS
        + ["only that", "never seen words", " ".join(_generate_zipf_texts(2, 3000))]
    )
    docs = with_clashing_columns(
        documents(spark, texts + texts[:1], ids=[None, *range(1, len(texts)), None]),
        "score",
    )
    rows = katz.score_documents(
        docs, katz.load_model(work), batch_bytes=30_000
    ).collect()
    assert len(rows) == len(texts) + 1
    assert [row.score for row in rows] == pytest.approx(
        [reference.score(texts[row.doc_id or 0]) for row in rows], rel=1e-9
    )


def test_scores_rank_seen_text_above_shuffled_above_out_of_vocabulary(spark):
    model = katz.fit_katz(
        documents(spark, _generate_zipf_texts(0, 150) + ["w5 w6 w7 w8 w9"] * 9)
    )
    scores = collect_by_doc_id(
        katz.score_documents(
            documents(spark, ["w5 w6 w7 w8 w9", "w8 w6 w9 w7 w5", "q r s t u"]), model
        )
    )
    assert scores[0]["score"] > scores[1]["score"] > scores[2]["score"]


def test_fit_and_score_handle_empty_input(spark):
    model = katz.fit_katz(documents(spark, []))
    assert list(
        map(tuple, katz.score_documents(documents(spark, ["a b"]), model).collect())
    ) == [(0, 3, 0, 0.0, 0.0)]
    assert katz.score_documents(documents(spark, []), model).collect() == []


def test_query_counts_all_training_tokens(spark, small_dir):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_parquet_rows(small_dir, "documents")
    }
    held_out = {doc_id for doc_id in texts if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    reference = ReferenceKatzModel(
        [text for doc_id, text in texts.items() if doc_id not in held_out],
        katz.DEFAULT_ORDER,
    )
    unigram_counts = reference.after[()]
    rows = collect_by_doc_id(queries.language_model_scores(spark, small_dir))
    for doc_id, text in texts.items():
        token_counts = [unigram_counts[token] for token in _tokenize(text)]
        unigram_score = sum(
            math.log10((count + 1) / (unigram_counts.total() + len(unigram_counts) + 1))
            for count in token_counts
        )
        expected = [
            doc_id,
            doc_id in held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            unigram_counts.total(),
            unigram_score,
        ]
        assert list(rows[doc_id].values()) == pytest.approx(
            [*expected, reference.score(text)], rel=1e-9
        )
