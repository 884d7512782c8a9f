import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starflow.llm.queries import word_piece_counts
from starflow.llm.token_counts import LongestMatch, count_tokens
from starflow.llm.vocabulary import Pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    read_column_by_id,
    split_words,
)

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=15)


def greedy_count(word, initial_pieces, continuation_pieces):
    count, start = 0, 0
    while start < len(word):
        candidates = continuation_pieces if start else initial_pieces
        ends = [
            end for end in range(start + 1, start + 20) if word[start:end] in candidates
        ]
        if not ends:
            return 0
        count, start = count + 1, ends[-1]
    return count


@pytest.fixture(scope="module")
def counted_by_hand():
    pieces = Pieces.load().ids
    initial_pieces = {
        piece.lstrip(" ") for piece in pieces if piece[0] == " " or len(piece) == 1
    }

    def count(text):
        counts = [
            greedy_count(word, initial_pieces, pieces) for word in split_words(text)
        ]
        return len(counts), sum(counts) + counts.count(0), counts.count(0)

    return count


@given(PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=12), max_size=30))
@settings(deadline=None, max_examples=300)
def test_automaton_matches_greedy_reference(initial_pieces, continuation_pieces, words):
    automaton = LongestMatch(initial_pieces, continuation_pieces)
    for word in [
        *words,
        *(
            prefix + suffix
            for prefix in initial_pieces
            for suffix in continuation_pieces
        ),
    ]:
        assert automaton.count(word) == greedy_count(
            word, initial_pieces, continuation_pieces
        )


def test_loads_word_piece_vocabulary_file(tmp_path):
    (tmp_path / "vocab.txt").write_text("a\nabcdx\n##b\n##c\n##cdy\n##dz\n")
    automaton = LongestMatch.from_word_piece_file(str(tmp_path / "vocab.txt"))
    assert list(map(automaton.count, ["abcdz", "abcdx", "abcdy", "abcd", "b"])) == [
        4,
        1,
        3,
        0,
        0,
    ]


def test_counts_tokens_in_edge_case_and_long_texts(spark, counted_by_hand):
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 30_000), "ab" * 50_000]
    rows = collect_sorted_by_id(count_tokens(documents(spark, texts)))
    assert [row[2:] for row in rows] == list(map(counted_by_hand, texts))
    assert any(row.n_unknown for row in rows)


def test_token_count_job_matches_reference(spark, small_data, counted_by_hand):
    texts = read_column_by_id(small_data, "documents", "text")
    actual = {
        row.doc_id: row[1:] for row in word_piece_counts(spark, small_data).collect()
    }
    assert actual == {doc_id: counted_by_hand(text) for doc_id, text in texts.items()}
