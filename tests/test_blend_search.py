"""The search for the best blend: AUCs against a count of all pairs, and scores that do not know their own user's label."""

import pytest

from tripseq.plans import blend_search as B
from tripseq.sources.tables import Tables


def tables(spark, root):
    t = Tables(spark, root)
    return [t.user_actions, t.order_log, t.user_reviews, t.user_profiles, t.future_orders, t.external_features]


def test_auc_of_each_blend(spark):
    """Made-up scores with ties."""
    rows = [(float(i % 3 == 0), [(i * k) % 7 * 100 for k in (1, 2, 3, 5)]) for i in range(40)]
    found = {r.blend: r.auc for r in B.blend_aucs(spark.createDataFrame(rows, "label double, scores array<int>")).collect()}
    assert len(found) == len(B.BLENDS) == 286
    for i, weights in enumerate(B.BLENDS):
        values = [(label, sum(w * s for w, s in zip(weights, scores))) for label, scores in rows]
        pairs = [(a > b) + (a == b) / 2 for x, a in values if x for y, b in values if not y]
        assert found[i] == pytest.approx(sum(pairs) / len(pairs))
