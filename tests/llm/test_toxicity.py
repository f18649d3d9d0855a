"""Tests for the toxicity classifier chain. The toxic words used here are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    prose,
    read_pandas_table,
)
from tillhouse.llm import toxicity
from tillhouse.llm.queries import read_table, toxicity_scores
from tillhouse.llm.toxicity import fit_chain, score_toxicity, train_toxicity_chain
from tillhouse.llm.training import in_fold

NUMBERS = np.arange(300)
RUDE, THREAT = NUMBERS % 7 == 0, NUMBERS % 11 == 0
TEXTS = pa.array(
    [
        prose(40, n) + " Zibble!" * int(RUDE[n]) + f" quaxx{n}" * int(THREAT[n])
        for n in NUMBERS
    ]
)
LABELS = {"rude": RUDE, "threat": THREAT, "toxic": RUDE | THREAT}


@pytest.fixture(scope="module")
def chain():
    return fit_chain(TEXTS, LABELS, folds=3)


def test_detects_each_category_from_words_and_stems_at_any_position(spark, chain):
    texts = [LONG_TEXT, f"{LONG_TEXT} ZIBBLE", "lo quaxxing mi"]
    scores_df = score_toxicity(create_documents_from_texts(spark, texts), chain)
    predictions_df = scores_df.selectExpr(
        "doc_id", "rude_score > .5", "threat_score > .5", "flagged"
    )
    assert collect_sorted_rows(predictions_df) == [
        (0, False, False, False),
        (1, True, False, True),
        (2, False, True, True),
    ]
    assert (chain.links["toxic"].earlier_weights > 0.5).all()


def test_downstream_classifiers_train_on_out_of_fold_predictions(monkeypatch):
    def capture_upstream_predictions(labels):
        calls, original_fit_link = [], toxicity._fit_link
        with monkeypatch.context() as patch:
            patch.setattr(
                toxicity,
                "_fit_link",
                lambda *args: calls.append(args) or original_fit_link(*args),
            )
            fit_chain(TEXTS, labels, folds=3)
        return calls[-1][1][:, 0]

    before, after = map(
        capture_upstream_predictions,
        (LABELS, LABELS | {"rude": RUDE | (NUMBERS == 11)}),
    )
    assert before[11] == after[11] and 0.5 < (before != after).mean() < 0.8


def test_edge_case_rows_are_scored_and_not_flagged(spark, chain):
    result_df = score_toxicity(
        create_documents_df(spark, EDGE_CASE_ROWS, "flagged", "toxic_score", "note"),
        chain,
    )
    assert collect_sorted_rows(result_df, "flagged", "note") == [
        (False, "extra")
    ] * len(EDGE_CASE_ROWS)
    assert score_toxicity(create_documents_df(spark, []), chain).collect() == []


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_ROWS], ids=["no examples", "only harmless examples"]
)
def test_flags_nothing_when_trained_without_toxic_examples(spark, rows):
    documents_df = create_documents_df(spark, rows)
    chain = train_toxicity_chain(
        documents_df, documents_df.selectExpr("doc_id", "0 AS toxic")
    )
    assert collect_sorted_rows(
        score_toxicity(create_documents_from_texts(spark, ["zibble"]), chain), "flagged"
    ) == [(False,)]


def test_adjacent_toxic_words_score_higher_than_distant_ones(chain):
    texts = pa.array(
        ["zibble", f"zibble {'lo ' * 100} zibble", f"{'lo ' * 100} zibble zibble"]
    )
    single_score, distant_score, adjacent_score = chain.probabilities(texts)["rude"]
    assert (
        single_score == pytest.approx(distant_score) and distant_score < adjacent_score
    )


@pytest.fixture(scope="module")
def held_out(spark, medium_export):
    export_dir = medium_export.with_name("sf0.1")
    documents_df, labels_df = (
        read_table(spark, str(export_dir), name) for name in ("documents", "labels")
    )
    chain = train_toxicity_chain(documents_df, labels_df.where(~in_fold(3, 1)))
    scores_df = score_toxicity(
        documents_df.join(labels_df.where(in_fold(3, 1)), "doc_id"), chain
    )
    return scores_df.select("toxic", "quality", "flagged").toPandas()


def test_held_out_false_positive_rate(held_out):
    assert held_out.query("toxic == 0").flagged.mean() <= 0.005


def test_held_out_recall_on_high_quality_documents(held_out):
    assert held_out.query("toxic == 1 and quality == 1").flagged.mean() >= 0.95


@pytest.mark.xfail(
    strict=True,
    reason="Recall is 0.94: junk has overwritten the abuse in texts still labelled toxic",
)
def test_held_out_recall_on_all_documents(held_out):
    assert held_out.query("toxic == 1").flagged.mean() >= 0.95


def test_job_scores_every_document(spark, small_export):
    result_df = toxicity_scores(spark, str(small_export))
    assert result_df.columns == [
        "doc_id",
        "insult_score",
        "contempt_score",
        "toxic_score",
        "flagged",
    ]
    assert len(result_df.collect()) == len(read_pandas_table(small_export, "documents"))
