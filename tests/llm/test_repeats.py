import random

import numpy as np

from kindred.llm import repeats


def slow_removal(docs):
    """Every window looked up in the set of those that started in earlier documents."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs.items()):
        raw = (text or "").encode()
        windows = [raw[i:i + 50] for i in range(len(raw) - 49)]
        covered = np.zeros(len(raw) + 1, bool)
        for i, window in enumerate(windows):
            if window in seen:
                covered[i:i + 50] = True
        seen.update(windows)
        kept = bytes(b for b, c in zip(raw, covered) if not c)
        out[doc_id] = (kept, len(raw), int(covered.sum()), int((covered[1:] < covered[:-1]).sum()))
    return out


def test_equals_looking_up_every_window(documents):
    rng = random.Random(4)
    words = ["the", "of", "ünd", "tion", "é", "stone", "a"]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [text(n) for n in (9, 12, 15, 40, 60)]
    docs = {i: " ".join(rng.choice([text(rng.randrange(30)), rng.choice(shared)]) for _ in range(rng.randrange(6))) for i in range(80)}
    docs |= {100: "a" * 300, 101: "a" * 49, 102: "b" + "a" * 120, 103: None, 104: docs[3], 105: docs[3] + "!", 106: shared[3] * 2}
    got = repeats.remove_repeats(documents([(i, t, "en", "s") for i, t in docs.items()])).collect()
    assert {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in got} == slow_removal(docs)


def test_odd_rows(odd_documents):
    got = repeats.remove_repeats(odd_documents)
    assert got.count() == 7 and got.agg({"n_removed": "sum"}).first()[0] == 0
    assert repeats.remove_repeats(odd_documents.limit(0)).count() == 0
