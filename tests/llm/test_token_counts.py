"""Tests that the WordPiece automaton's counts match greedy longest-match-first tokenization."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from docledger.llm import queries
from docledger.llm.token_counts import (
    build_automaton,
    count_pieces,
    count_tokens,
    read_vocabulary,
)
from docledger.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, build_documents_df, generate_prose

PIECES = st.tuples(
    st.sampled_from(["", "##"]), st.text("ab", min_size=1, max_size=5)
).map("".join)


def count_tokens_greedily(vocabulary, word):
    count = 0
    while word:
        match_lengths = [
            n
            for n in range(1, len(word) + 1)
            if "##" * bool(count) + word[:n] in vocabulary
        ]
        if not match_lengths:
            return 0
        word, count = word[max(match_lengths) :], count + 1
    return count


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.sets(PIECES, min_size=4),
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=5),
)
def test_matches_greedy_tokenization_for_any_vocabulary(vocabulary, words):
    automaton = build_automaton(vocabulary)
    for word in words:
        assert count_pieces(automaton, word) == count_tokens_greedily(vocabulary, word)


def test_matches_tokenizers_library_on_edge_case_rows(spark):
    vocabulary = read_vocabulary(resolve_tokenizer_path(queries.WORD_PIECE_MODEL_FILE))
    token_to_id = {
        token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(models.WordPiece(token_to_id, max_input_chars_per_word=10**6))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [
            pre_tokenizers.Split(Regex(r"[\x20\x09-\x0D]+"), "removed"),
            pre_tokenizers.Split(Regex(r"[!-/:-@\[-`{-~]"), "isolated"),
        ]
    )

    def get_expected_counts(doc_id, text):
        encoded = tokenizer.encode(text or "")
        return (
            doc_id,
            len(set(encoded.word_ids)),
            len(encoded.ids),
            encoded.ids.count(0),
        )

    # Skip the very long word because the library takes cubic time on it. It is tested separately.
    rows = [row for row in EDGE_CASE_ROWS if row[0] != 9007] + [
        (1, generate_prose(1, 99) + " ##a, \U0010fffdb")
    ]
    result = count_tokens(build_documents_df(spark, rows), vocabulary).collect()
    assert Counter(map(tuple, result)) == Counter(
        get_expected_counts(*row) for row in rows
    )
    assert any(row.n_unknown_words for row in result)


def test_counts_million_character_word_without_truncation(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text(f"x\n##x\n##{'x' * 999}y\n")
    vocabulary = read_vocabulary(str(tmp_path / "vocab.txt"))
    counts_df = count_tokens(build_documents_df(spark, [(1, "x" * 10**6)]), vocabulary)
    assert counts_df.first() == (1, 1, 10**6, 0)


def test_empty_input(spark, folder_of):
    assert queries.token_counts(spark, folder_of([])).collect() == []
