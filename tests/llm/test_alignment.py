"""Edit distances against the plain table of all prefixes."""

import random

import numpy as np

from petstar.llm.alignment import edit_distance, most_differences, pairs_within, within
from tests.llm.test_text_dedup import _distance


def test_distance_and_bound():
    rng = random.Random(1)
    for _ in range(500):
        a = [rng.randrange(2048, rng.choice([2052, 2500])) for _ in range(rng.randint(4, 50))]
        b = [rng.choice(a) if rng.random() < 0.2 else w for w in a if rng.random() > 0.2] + [2048] * 4
        want = _distance(a, b)
        assert edit_distance(np.array(a), np.array(b), 100) == want
        assert (edit_distance(np.array(a), np.array(b), want - 1) <= want - 1) is False
        assert most_differences(np.array(a), np.array(b)) >= want
        for allowed in (want - 1, want):
            assert within("".join(map(chr, a)), "".join(map(chr, b)), allowed) == (want <= allowed)
    assert within("", "ab", 2) and not within("", "abc", 2)


def test_many_pairs_at_once_equal_single_ones():
    rng = random.Random(2)
    texts = []
    for length in (1, 5, 63, 64, 65, 130, 200):
        base = [rng.randrange(2048, 2100) for _ in range(length)]
        texts += [base] + [[rng.randrange(2048, 2100) if rng.random() < share else w for w in base if rng.random() > share / 2] + [2048] for share in (0.05, 0.1, 0.2)]
    a, b = (side.ravel() for side in np.meshgrid(range(len(texts)), range(len(texts))))
    allowed = np.array([max(len(texts[x]), len(texts[y])) // 5 for x, y in zip(a, b)])
    want = [_distance(texts[x], texts[y]) <= n for x, y, n in zip(a, b, allowed)]
    assert pairs_within([np.array(t) for t in texts], a, b, allowed).tolist() == want
