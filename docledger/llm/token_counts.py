"""Count greedy WordPiece tokens in a single pass over each word, without materializing them.

The vocabulary is compiled into a trie with failure links (Song et al., 2021). On a mismatch, the
failure link gives the state to resume from and a precomputed count gives the number of completed
tokens, so no backtracking is needed.
"""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from docledger.llm.batches import (
    build_byte_class_table,
    map_texts,
    split_words,
    sum_runs,
)
from docledger.llm.rows import select_keyed_texts

CONTINUATION_PREFIX = "##"

# Per state: transitions by character, the failure link and the number of tokens emitted on failure.
Automaton = tuple[list[dict[str, int]], list[int | None], list[int]]

_WORD_ROOT, _SUFFIX_ROOT = 0, 1
_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_PUNCTUATION = build_byte_class_table(rb"[!-/:-@\[-`{-~]")
_BATCH_BYTES = 8 << 20


def count_tokens(documents: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_tokens`` and ``n_unknown_words`` for each row.

    Words are split on ASCII whitespace, and each ASCII punctuation mark is a separate word.
    Continuation pieces start with ``##``. There is no word length limit; a word that cannot be
    tokenized counts as one unknown token. Null and empty texts have zero counts. Null and duplicate
    ids are preserved, empty input gives empty output, and other columns are ignored.
    """
    automaton_broadcast = documents.sparkSession.sparkContext.broadcast(
        build_automaton(vocabulary)
    )

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        automaton = automaton_broadcast.value
        words = split_words(texts, alone=_PUNCTUATION)
        unique_words, word_ids = words.encoded()
        counts = np.array(
            [count_pieces(automaton, word) for word in unique_words.to_pylist()], int
        )
        n_unknown = sum_runs((counts == 0)[word_ids], words.bounds)
        return [
            words.counts,
            sum_runs(counts[word_ids], words.bounds) + n_unknown,
            n_unknown,
        ]

    schema = "n_words long, n_tokens long, n_unknown_words long"
    return map_texts(
        select_keyed_texts(documents).drop("text_hash"),
        count_batch,
        schema,
        _BATCH_BYTES,
    )


def read_vocabulary(path: str) -> list[str]:
    """Read word pieces from a text file (one per line) or a SentencePiece ``.model``.

    SentencePiece pieces with the word-start marker become word-initial pieces, and the rest become
    continuation pieces. Single characters are added as both.
    """
    if not path.endswith(".model"):
        return Path(path).read_text(encoding="utf-8").split("\n")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = set()
    for piece_id in range(model.vocab_size()):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        chars = piece.lstrip(_WORD_START)
        if len(chars) == 1:
            pieces.update([chars, CONTINUATION_PREFIX + chars])
        elif chars:
            pieces.add(CONTINUATION_PREFIX + chars if chars == piece else chars)
    return sorted(pieces)


def build_automaton(vocabulary: Iterable[str]) -> Automaton:
    """Build tries for word-initial and continuation pieces, connected by failure links."""
    transitions, terminal_states = [{}, {}], set()
    for piece in filter(None, vocabulary):
        chars = piece.removeprefix(CONTINUATION_PREFIX) or piece
        state = _WORD_ROOT if chars == piece else _SUFFIX_ROOT
        for char in chars:
            if char not in transitions[state]:
                transitions[state][char] = len(transitions)
                transitions.append({})
            state = transitions[state][char]
        terminal_states.add(state)

    failure_links = [None] * len(transitions)
    failure_pops = [0] * len(transitions)
    queue = deque([_WORD_ROOT, _SUFFIX_ROOT])
    while queue:
        parent = queue.popleft()
        for char, state in transitions[parent].items():
            queue.append(state)
            if state in terminal_states:
                failure_links[state], failure_pops[state] = _SUFFIX_ROOT, 1
                continue
            link = failure_links[parent]
            n_popped = failure_pops[parent]
            while link is not None and char not in transitions[link]:
                link, n_popped = failure_links[link], n_popped + failure_pops[link]
            if link is not None:
                failure_links[state], failure_pops[state] = (
                    transitions[link][char],
                    n_popped,
                )
    return transitions, failure_links, failure_pops


def count_pieces(automaton: Automaton, word: str) -> int:
    """Count the longest-match-first pieces in ``word``, or return 0 if it cannot be tokenized."""
    transitions, failure_links, failure_pops = automaton
    state, count = _WORD_ROOT, 0
    for char in word:
        while char not in transitions[state]:
            count = count + failure_pops[state]
            state = failure_links[state]
            if state is None:
                return 0
        state = transitions[state][char]
    while state != _SUFFIX_ROOT:
        count = count + failure_pops[state]
        state = failure_links[state]
        if state is None:
            return 0
    return count
