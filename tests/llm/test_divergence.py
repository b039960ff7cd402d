"""Differences between sources, against counting all terms in Python."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from text_fixtures import no_docs, odd_docs

from tidemark.llm.source_divergence import _term_counts, source_divergence


def _expected(docs, least_docs, ranks):
    counts, n_docs = defaultdict(Counter), defaultdict(Counter)
    for r in docs:
        lang, source, text = (r[c] or "" for c in ("lang", "source", "text"))
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text)
        counts[lang, source].update(terms)
        n_docs[lang].update(set(terms))
    rows = []
    for lang, source in counts:
        kept = [t for t, n in n_docs[lang].items() if n >= least_docs]

        def frequencies(*groups):
            n = {t: sum(counts[g][t] for g in groups) for t in kept}
            return {t: 1 + 10 ** 9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}

        others = [g for g in counts if g[0] == lang]
        p, of_lang = frequencies((lang, source)), frequencies(*others)
        pairs = []
        for other in others:
            q = frequencies(other)
            pairs.append((-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other[1]))
        pairs = sorted(x for x in pairs if x[1] != source)
        terms = sorted((-((p[t] - of_lang[t]) ** 2 // of_lang[t]), t) for t in kept
                       if counts[lang, source][t] and p[t] > of_lang[t])[:ranks]
        for part, found in (("pair", pairs), ("term", terms)):
            rows += [(lang, source, part, item, -v, i) for i, (v, item) in enumerate(found, 1)]
    return sorted(rows)


@pytest.mark.parametrize("digest", [F.xxhash64, F.length], ids=["hash", "colliding"])
@pytest.mark.parametrize("least_docs, ranks", [(3, 200), (1, 4)])
def test_divergence_matches_counting(odd_docs, digest, least_docs, ranks):
    docs = odd_docs.withColumn("term", F.lit("x"))
    found = source_divergence(docs, least_docs, ranks, digest)
    assert sorted(map(tuple, found.collect())) == _expected(odd_docs.collect(), least_docs, ranks)


def test_a_task_sends_a_term_once_for_all_sources(spark):
    docs = spark.createDataFrame([("en", 1, "One two"), ("en", 2, "two two, one"), ("en", 2, "two"), ("de", 1, "two")],
                                 "lang string, source int, text string").coalesce(1)
    found = {(r.lang, r.term): sorted(zip(r.source, r.n, r.n_docs)) for r in _term_counts(docs).collect()}
    assert found == {("en", "one"): [(1, 1, 1), (2, 1, 1)], ("en", "two"): [(1, 1, 1), (2, 3, 2)],
                     ("de", "two"): [(1, 1, 1)]}
    assert _term_counts(docs).count() == len(found)


def test_no_documents(no_docs):
    assert source_divergence(no_docs).count() == 0
