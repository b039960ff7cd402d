"""Repeated passages (in words) and repeated strings (in bytes)."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from text_fixtures import no_docs, odd_docs, unique_docs

from tidemark.llm import repeated_passages, repeated_strings


def _without_windows(rows, split, width, within):
    """Brute force: (items, removed, what is left) of every document."""
    seen, out = {}, {}
    for r in sorted(rows, key=lambda r: r.doc_id):
        items = split((r.text or "").encode())
        keep = [True] * len(items)
        for i in range(len(items) - width + 1):
            owner = seen.setdefault(tuple(items[i:i + width]), (r.doc_id, i))
            if owner < (r.doc_id, i if within else 0):
                keep[i:i + width] = [False] * width
        out[r.doc_id] = len(items), keep.count(False), [x for x, k in zip(items, keep) if k]
    return out


@pytest.mark.parametrize("block_bytes", [400, 8 << 20])
def test_passages_match_brute_force(unique_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 1000)
    found = repeated_passages.remove_repeated_passages(unique_docs).collect()
    want = _without_windows(unique_docs.collect(), bytes.split, 13, within=False)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text.encode().split()) for r in found} == want


@pytest.mark.parametrize("block_bytes", [400, 8 << 20])
def test_strings_match_brute_force(unique_docs, monkeypatch, block_bytes):
    monkeypatch.setattr(repeated_strings, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(repeated_strings, "BUCKET_BYTES", 1000)
    found = repeated_strings.remove_repeated_strings(unique_docs).collect()
    want = _without_windows(unique_docs.collect(), list, 100, within=True)
    assert {r.doc_id: (r.n_bytes, r.n_removed, list(r.kept)) for r in found} == want


def test_odd_and_empty_tables(odd_docs, no_docs):
    for remove in (repeated_passages.remove_repeated_passages,
                   repeated_strings.remove_repeated_strings):
        assert remove(odd_docs).count() == odd_docs.count()
        assert remove(no_docs).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("ab", min_size=6, max_size=6), min_size=1, max_size=30))
def test_blind_trie_groups_equal_strings(strings):
    trie = repeated_strings.BlindTrie(6)
    for i, s in enumerate(strings):
        trie.add(s.encode(), i)
    groups = {}
    for i, s in enumerate(strings):
        groups.setdefault(s, []).append(i)
    assert sorted(trie.groups) == sorted(groups.values())
