"""Tests for language identification. The toy languages defined here are synthetic."""

import math
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    prose,
    read_pandas_table,
    words,
)
from tillhouse.llm.language import identify_languages, train_language_model
from tillhouse.llm.queries import document_languages

MIN_SHARE = 1e-3
TRAINING_TEXTS = {
    "aa": prose(900, 1),
    "bb": " ".join(words(500, 2, ("zé", "qu", "ïx", "ff", "ka", "ça"))),
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [*TRAINING_TEXTS.items(), (None, "ignored"), ("cc", None), ("dd", "12 + 34")]
    return train_language_model(
        spark.createDataFrame(rows, ["lang", "text"]).selectExpr("*", "0 AS count"),
        MIN_SHARE,
    )


def extract_ngrams(word, size):
    padded = f" {word} " if size > 1 else word
    return (
        [padded[start : start + size] for start in range(len(padded) - size + 1)]
        if size
        else [word]
    )


def compute_reference_scores(word):
    for size in (0, 5, 4, 3, 2, 1):
        score_tables = []
        for text in TRAINING_TEXTS.values():
            counts = Counter(
                ngram
                for training_word in re.findall(r"\w+", text)
                for ngram in extract_ngrams(training_word, size)
            )
            frequencies = {
                ngram: count / counts.total() for ngram, count in counts.items()
            }
            frequent_ngrams = {
                ngram: frequency
                for ngram, frequency in frequencies.items()
                if frequency >= MIN_SHARE
            }
            score_tables.append(
                {
                    ngram: math.log(10 * frequency / MIN_SHARE)
                    for ngram, frequency in frequent_ngrams.items()
                }
            )
        if known_ngrams := [
            ngram
            for ngram in extract_ngrams(word, size)
            if any(ngram in table for table in score_tables)
        ]:
            return [
                sum(table.get(ngram, 0) for ngram in known_ngrams) / len(known_ngrams)
                for table in score_tables
            ]
    return [0, 0]


def test_word_scores_back_off_to_shorter_ngrams(model):
    sample_words = [
        "ka",
        "zé",
        "kazéquïxffçalo",
        "jjzéqujj",
        "jjvorjj",
        "jjqujj",
        "jéj",
        "jjj",
        "数",
    ]
    assert model.languages == ["aa", "bb"]
    for word, scores in zip(sample_words, model.word_scores(pa.array(sample_words)).T):
        assert list(scores) == pytest.approx(
            compute_reference_scores(word), rel=1e-5
        ), word


def test_prediction_uses_the_full_text(spark, model):
    text = f"{prose(3000, 3)}\n{TRAINING_TEXTS['bb'].upper() * 12}"
    assert collect_sorted_rows(
        identify_languages(create_documents_from_texts(spark, [text]), model),
        "lang_pred",
    ) == [("bb",)]


def test_texts_without_letters_are_undetermined_and_ties_resolve_to_majority_language(
    spark, model
):
    rows = [*EDGE_CASE_ROWS, (8, "数据"), (9, "\u0301 — ½")]
    predictions = identify_languages(
        create_documents_df(spark, rows, "score", "lang_pred"), model
    ).collect()
    assert {row.text for row in predictions if row.lang_pred == "und"} == {
        None,
        "",
        " \t\r\n",
        "12 + 34",
        "\u0301 — ½",
    }
    assert len(predictions) == len(rows) and all(
        (row.score == 0) == (row.lang_pred == "und") for row in predictions
    )
    assert [(row.lang_pred, row.score) for row in predictions if row.doc_id == 8] == [
        ("aa", 0.5)
    ]


def test_language_is_undetermined_without_training_data(spark):
    empty_df = create_documents_df(spark, [], "lang")
    model = train_language_model(empty_df)
    assert collect_sorted_rows(
        identify_languages(create_documents_from_texts(spark, ["text"]), model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(empty_df, model).collect() == []


def test_held_out_accuracy_meets_threshold(spark, medium_export):
    predictions_pdf = (
        document_languages(spark, str(medium_export))
        .toPandas()
        .merge(read_pandas_table(medium_export, "documents"))
    )
    assert list(predictions_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in predictions_pdf.doc_id
    ]
    assert (predictions_pdf.lang_pred == predictions_pdf.lang)[
        predictions_pdf.held_out
    ].mean() >= 0.98 and predictions_pdf.score.between(0, 1).all()
