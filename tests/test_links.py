"""Identities, redirects and references, over small made-up rows and against SQL."""

from __future__ import annotations

import datetime

from quarry.plans.accounts import identity_clusters
from quarry.plans.audit import STAR_REFERENCE_AUDIT_SQL, star_reference_audit
from tests.oracle import assert_same, duck


def test_identities(spark):
    rows = [(5, "a@x"), (3, " A@X "), (3, "b@x"), (9, "b@x"), (7, None), (8, ""), (6, "c@x"), (6, "d@x"), (6, "c@x")]
    got = identity_clusters(spark.createDataFrame(rows, "user_id long, email string")).collect()
    assert {tuple(r) for r in got} == {(5, 3, 3, 2), (3, 3, 3, 2), (9, 3, 3, 2), (7, 7, 1, 0), (8, 8, 1, 0), (6, 6, 1, 2)}
    assert len(got) == 6


def test_references(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(star_reference_audit(spark, folder), duck(folder), STAR_REFERENCE_AUDIT_SQL)
