"""Properties of thresholds, rates and features over generated inputs."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from voltsift.functions.features import normalized_features
from voltsift.operators import forest_kernel as K

LEVELS = [(1, 10), (1, 4), (3, 10), (9, 20)]


@given(st.lists(st.floats(min_value=0.0, max_value=1.0), min_size=1, max_size=300))
@settings(max_examples=200, deadline=None)
def test_raising_contamination_never_unflags(scores):
    s = np.asarray(scores)
    flagged_before = np.zeros(len(s), dtype=bool)
    for num, den in LEVELS:
        thr = K.kth_threshold(s, num, den)
        flagged = s > thr
        assert flagged.sum() <= (len(s) * num) // den
        assert not (flagged_before & ~flagged).any()
        flagged_before = flagged


def _half_even_percent(part: int, whole: int) -> float:
    x = Fraction(10000 * part, whole)
    q, r = divmod(x.numerator, x.denominator)
    if 2 * r > x.denominator or (2 * r == x.denominator and q % 2 == 1):
        q += 1
    return q / 100


def test_features_sum_to_one_and_ignore_scale(spark):
    rng = np.random.default_rng(8)
    base = rng.uniform(-5, 50, size=(200, 7))
    rows = [tuple(float(x) for x in v) + (float(c),) for v, c in zip(base, rng.uniform(0.1, 100, 200))]
    cols = [f"c{i}" for i in range(7)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", k double")
    scaled = df.select(*[(df[c] * df["k"]).alias(c) for c in cols])
    a = [r[0] for r in df.select(normalized_features(cols)).collect()]
    b = [r[0] for r in scaled.select(normalized_features(cols)).collect()]
    for u, v in zip(a, b):
        if u is None:
            continue
        assert abs(sum(u) - 1) < 1e-9 * max(1.0, max(abs(x) for x in u))
        assert np.allclose(u, v, rtol=1e-9, atol=1e-12)
