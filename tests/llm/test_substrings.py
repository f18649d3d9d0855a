"""Tests for content-defined chunking and passage deduplication."""

import re
from collections import Counter
from itertools import groupby
from operator import itemgetter
from textwrap import fill

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    prose,
    read_pandas_table,
)
from tillhouse.llm.queries import deduplicated_passages
from tillhouse.llm.substrings import (
    GEAR,
    find_chunk_boundaries,
    gear_hashes,
    remove_repeated_passages,
)


def folded(text):
    return re.sub(rb"\s", b" ", text.encode().lower())


def split_into_chunks(*texts):
    data = "".join(texts).encode()
    offsets = np.cumsum([0, *(len(text.encode()) for text in texts)])
    boundaries = find_chunk_boundaries(folded("".join(texts)), offsets, 16).tolist()
    return [data[start:end].decode() for start, end in zip(boundaries, boundaries[1:])]


@settings(deadline=None)
@given(st.binary(max_size=100))
def test_gear_hashes_match_bytewise_rolling_hash(data):
    expected = [0]
    for byte in data:
        expected.append(((expected[-1] << 1) + int(GEAR[byte])) % 2**16)
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=200) | st.sampled_from(["数" * 300, prose(50, 1)]), max_size=4
    )
)
def test_chunks_align_to_characters_and_are_independent_of_adjacent_texts(texts):
    chunks = split_into_chunks(*texts)
    assert "".join(chunks) == "".join(texts) and all(
        0 < len(chunk.encode()) < 260 for chunk in chunks
    )
    assert chunks == [chunk for text in texts for chunk in split_into_chunks(text)]


def test_insertion_changes_only_nearby_chunks():
    text = prose(2000, "shift")
    assert (
        len(
            set(split_into_chunks(text))
            - set(split_into_chunks(text[:5000] + "!" + text[5000:]))
        )
        <= 3
    )


def test_keeps_only_first_occurrence_of_repeated_passage(spark):
    passages = [prose(51, f"passage {index}") for index in range(60)]
    texts = [
        f"{prose(30 + n, (n, passage))} {passage} {prose(20, (passage, n))}"
        for n in (0, 1)
        for passage in passages
    ]
    texts += [
        f"{prose(80, 'own')} {prose(9, 'between')} {prose(80, 'own')}",
        prose(500, "clean"),
    ]
    rows = (
        remove_repeated_passages(create_documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.repeated_bytes > 0, row.removed_bytes > 0) for row in rows] == (
        [(True, False)] * 60 + [(True, True)] * 61 + [(False, False)]
    )
    for row, text, passage in zip(rows[60:], texts[60:], [*passages, prose(80, "own")]):
        ((start, end),) = row.removed_spans
        assert (
            text[start:end].strip() in passage and row.text == text[:start] + text[end:]
        )


def test_space_delimited_text_is_split_at_word_boundaries():
    chunks = split_into_chunks(prose(2000, "whole words"))
    assert len(chunks) > 300 and all(chunk.endswith(" ") for chunk in chunks[:-1])


def test_deduplication_ignores_case_and_line_wrapping(spark):
    passage = prose(60, "wrapped")
    texts = [
        f"{prose(30, 1)} {passage}",
        f"{prose(20, 2).title()}\n{fill(passage.upper(), 40)}\t{prose(20, 3)}",
    ]
    first, second = (
        remove_repeated_passages(create_documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    ((start, end),) = second.removed_spans
    assert first.text == texts[0] and second.text == texts[1][:start] + texts[1][end:]
    assert end - start > len(passage) / 2 and texts[1][start:end].isupper()


def test_detects_repeated_word_run_at_any_offset(spark):
    texts = [
        f"{prose(20 + count, count)} {'the ' * count}{prose(20, -count)}"
        for count in range(51, 70)
    ]
    rows = (
        remove_repeated_passages(create_documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )
    assert all(
        row.repeated_bytes >= 100 and row.n_chunks < len(text) / 16
        for row, text in zip(rows, texts)
    )


def test_job_matches_sequential_reference_implementation(spark, small_export):
    documents_pdf = read_pandas_table(small_export, "documents").sort_values("doc_id")
    counts = Counter(map(folded, split_into_chunks(*documents_pdf.text)))
    seen = set()
    expected = []
    for document in documents_pdf.itertuples():
        chunks, seen_flags = split_into_chunks(document.text), []
        for chunk in chunks:
            seen_flags.append(folded(chunk) in seen)
            seen.add(folded(chunk))
        runs = [
            (was_seen, "".join(chunk for _, chunk in run))
            for was_seen, run in groupby(zip(seen_flags, chunks), itemgetter(0))
        ]
        runs_by_repetition = groupby(chunks, lambda chunk: counts[folded(chunk)] > 1)
        repeated_runs = [
            "".join(run).encode()
            for is_repeated, run in runs_by_repetition
            if is_repeated
        ]
        deduplicated_text = "".join(
            run for was_seen, run in runs if not was_seen or len(run.encode()) < 100
        )
        expected.append(
            (
                document.doc_id,
                sum(len(run) for run in repeated_runs if len(run) >= 100),
                deduplicated_text,
            )
        )
    assert (
        collect_sorted_rows(
            deduplicated_passages(spark, str(small_export)),
            "doc_id",
            "repeated_bytes",
            "text",
        )
        == expected
    )


def test_edge_case_rows_are_unchanged_except_for_intra_document_duplicates(spark):
    documents_df = create_documents_df(
        spark, EDGE_CASE_ROWS, "digest", "first", "removed_bytes"
    )
    result_df = remove_repeated_passages(documents_df)
    columns = ("doc_id", "text", "digest", "first")
    unchanged_filter = "NOT doc_id <=> 5"
    assert collect_sorted_rows(
        result_df.where(unchanged_filter), *columns
    ) == collect_sorted_rows(documents_df.where(unchanged_filter), *columns)
    assert result_df.where("doc_id = 5").first().removed_bytes > 69_000
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
