import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from barriometer.llm.lm_scoring import cross_entropy_difference
from tests.llm.corpus import make_edge_case_rows, generate_text, table


def brute_force(rows, target, in_target, order, smoothing):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    vocab = {
        word
        for word, n in Counter(
            word for text in target for word in tokenize(text)
        ).items()
        if n >= 2
    }

    def get_ngrams(text):
        tokens = (
            ["<s>"] * (order - 1)
            + [word if word in vocab else "<?>" for word in tokenize(text)]
            + ["</s>"]
        )
        return [
            tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)
        ]

    def count_ngrams(texts):
        suffixes = [
            ngram[start:]
            for text in texts
            for ngram in get_ngrams(text)
            for start in range(order)
        ]
        return Counter(suffixes), Counter(ngram[:-1] for ngram in suffixes)

    def compute_loss(text, model, scale, leave_one_out):
        doc_ngrams, doc_contexts = count_ngrams([text] * leave_one_out)
        token_losses = []
        for ngram in get_ngrams(text):
            probability = 1 / (len(vocab) + 2)
            weight = len(vocab) + 2
            for suffix in (ngram[start:] for start in reversed(range(order))):
                count = model[0][suffix] - doc_ngrams[suffix]
                context_count = model[1][suffix[:-1]] - doc_contexts[suffix[:-1]]
                probability = (count * scale + weight * probability) / (
                    context_count * scale + weight
                )
                weight = smoothing
            token_losses.append(-math.log2(probability))
        return sum(token_losses) / len(token_losses)

    target_lm = count_ngrams(target)
    general_lm = count_ngrams(text for _, text in rows)
    for doc_id, text in rows:
        losses = compute_loss(text, target_lm, 1, in_target(doc_id)), compute_loss(
            text, general_lm, target_lm[1][()] / general_lm[1][()], True
        )
        yield doc_id, len(get_ngrams(text)), *losses, losses[0] - losses[1]


def assert_close(result, expected):
    result, expected = (
        sorted(rows, key=lambda r: (str(r[0]), r[1], round(r[3], 6)))
        for rows in (result, expected)
    )
    assert [tuple(row) for row in result] == [
        pytest.approx(row, abs=1e-9) for row in expected
    ]


ROWS = [
    *(
        (n, generate_text(n, n % 60, 12 if n % 2 else 300).replace("w1 ", "W1, "))
        for n in range(400)
    ),
    *make_edge_case_rows(),
]


def test_trigram_losses_match_brute_force_when_target_is_corpus_subset(
    spark, many_pieces
):
    def in_target(doc_id):
        return doc_id is not None and doc_id % 4 == 1

    result = cross_entropy_difference(
        table(spark, ROWS), F.col("doc_id") % 4 == 1, order=3, smoothing=7.0
    ).collect()
    assert_close(
        result,
        brute_force(
            ROWS, [text for i, text in ROWS if in_target(i)], in_target, 3, 7.0
        ),
    )


def test_documents_similar_to_separate_target_corpus_score_lower(spark):
    target = [generate_text(-seed, 50, 12) for seed in range(40)] + [None]
    result = cross_entropy_difference(
        table(spark, ROWS), table(spark, list(enumerate(target)))
    ).collect()
    assert_close(result, brute_force(ROWS, target, lambda _: False, 2, 100.0))
    in_domain, out_of_domain = (
        [
            r.score
            for r in result
            if r.doc_id in range(parity, 400, 2) and r.n_tokens > 9
        ]
        for parity in (1, 0)
    )
    assert max(in_domain) < 0 < min(out_of_domain)


def test_all_scores_are_zero_when_target_is_empty(spark):
    result = cross_entropy_difference(
        table(spark, make_edge_case_rows()), table(spark, []), order=1
    ).collect()
    assert [row.score for row in result] == [0] * len(make_edge_case_rows())
