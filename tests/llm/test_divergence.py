"""Source divergence against counts of every term."""

import random
import re
from collections import Counter, defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from txnrisk.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_divergence(docs):
    """All rows, worked out from a table of every term of each language's vocabulary."""
    documents, counts, rows = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter)), set()
    for text, lang, source in docs:
        found = [t.translate(LOWER) for t in TERM.findall(text or "")]
        documents[lang or ""].update(set(found))
        counts[lang or ""][source or ""].update(found)
    for lang, sources in counts.items():
        vocabulary = [t for t, n in documents[lang].items() if n >= divergence.LEAST_DOCUMENTS]

        def shares(used):
            total = sum(used[t] for t in vocabulary) + 5 * len(vocabulary)
            return {t: 1 + 10**9 * (used[t] + 5) // total for t in vocabulary}

        own = {source: shares(used) for source, used in sources.items()}
        whole = shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in vocabulary), other.encode()) for other, q in own.items() if other != source]
            terms = [(whole[t] - p[t], t.encode()) for t in vocabulary if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[: divergence.LISTED])):
                rows |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


def test_all_pairs_and_typical_terms(spark):
    """Made-up texts over 300 words that three sources use differently, one source having most of them."""
    rng = random.Random(2)
    words = [f"Wört{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(300)]
    docs = []
    for i in range(400):
        source = rng.choice(["a", "a", "a", "b", None, "é"])
        docs.append((" ".join(rng.choices(words, [1 + (j * len(source or "xyz") * 7) % 50 for j in range(300)], k=80)) + " rare-1word", rng.choice(["en", "en", None]), source, i))
    docs += [(None, "en", "no text", 0), ("x", "de", "a", 0), ("", "de", "b", 0), ("The the THE", "fr", "alone", 0), docs[0], docs[0]]
    found = divergence.source_divergence(spark.createDataFrame(docs, "text string, lang string, source string, term int")).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == plain_divergence([d[:3] for d in docs])


def test_no_documents_give_no_rows(spark, odd_docs):
    assert divergence.source_divergence(odd_docs.limit(0)).count() == 0


def test_terms_of_a_text_in_pieces(monkeypatch):
    text = "Ärger mit 3 langen Wörtern, and  some-more ".encode() * 5
    whole = [t for piece in divergence.terms(text) for t in piece]
    monkeypatch.setattr(divergence, "PIECE_BYTES", 3)
    assert [t for piece in divergence.terms(text) for t in piece] == whole == [t.translate(LOWER).encode() for t in TERM.findall(text.decode())]


def test_shares_of_huge_counts_are_exact(spark):
    n, total = 3 * 10**15 + 7, 10**18 - 11
    share = spark.range(1).select(divergence.share(F.lit(n), F.lit(total))).first()[0]
    assert share == 1 + 10**9 * (n + 5) // total == 1 + int(Decimal(10**9) * (n + 5) // total)
